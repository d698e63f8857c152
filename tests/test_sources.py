"""Tests for reading sheets, loading CSV exports and writing tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from splitbook.jobs import JOBS
from splitbook.operators.checks import DataQualityError, assert_no_violations
from splitbook.plans.marts.fact import commission_summary, fact_commission_payout
from splitbook.session import map_concurrently
from splitbook.sources import files, keyed_table
from splitbook.sources.csv_exports import export_sheet, load_exports
from splitbook.sources.schemas import SHEET_SCHEMAS
from splitbook.sources.tables import (
    REPLACED_FOLDER,
    read_source,
    read_table,
    write_table,
)
from splitbook.sources.workspace import (
    CHECKPOINT_SETTING,
    discarding_intermediates,
    materialize,
    new_scratch_path,
)
from tests.support import assert_tables_equal, recording_intermediates, format_rows


@pytest.fixture
def exports(tmp_path):
    """Return a function that writes one CSV per sheet: a header plus any given lines."""

    def write_exports(**lines_by_sheet):
        export_dir = tmp_path / "exports"
        export_dir.mkdir(exist_ok=True)
        for sheet, schema in SHEET_SCHEMAS.items():
            text = "\n".join([",".join(schema.names), *lines_by_sheet.get(sheet, ())])
            (export_dir / f"{sheet}.csv").write_text(text + "\n", encoding="utf-8")
        return export_dir

    return write_exports


def test_csv_export_round_trip_is_lossless(spark, hostile, tmp_path, target):
    export_dir = str(tmp_path / "exports")
    for sheet in SHEET_SCHEMAS:
        export_sheet(
            read_source(spark, hostile, sheet).repartition(2), export_dir, sheet
        )
    summary_df = load_exports(spark, export_dir, target=target)
    assert format_rows(summary_df, "quarantined_rows") == ["0"] * 7
    for sheet in SHEET_SCHEMAS:
        assert_tables_equal(
            read_source(spark, target, sheet), read_source(spark, hostile, sheet)
        )


def test_export_splits_large_partition_into_size_limited_files(spark, tmp_path):
    # Synthetic skewed data: 80 MB of notes, all in the first tenth of a single partition.
    note_expr = "if(id < 20000, repeat('é', 2000), null) as note"
    export_sheet(
        spark.range(0, 200_000, 1, 1).selectExpr("id", note_expr),
        str(tmp_path),
        "notes",
    )
    part_files = list((tmp_path / "notes.csv").glob("part-*"))
    assert max(part_file.stat().st_size for part_file in part_files) <= 64 * 2**20
    ids = []
    for part_file in part_files:
        header, *lines = part_file.read_bytes().splitlines()
        assert header == b"id,note"
        ids += (int(line.partition(b",")[0]) for line in lines)
    assert sorted(ids) == list(range(200_000))


def test_malformed_rows_are_quarantined_with_raw_text(spark, exports, target):
    # Synthetic data: each row after the second violates the schema in a different way.
    export_dir = exports(
        config_commission=[
            '1,"Ana ""A"", Li","",1,0,10.5,0.25,2026-01-01',
            "2,,,,,,,",
            "3,Ben,,1,0,10,0.25,#REF!",
            "4,Ben,,1.5,0.001,10,0.25,2026-02-30",
            "5,Ben,,1,0,10,1000,2026",
            "6,Ben",
            "7,Ben,,1,0,10,0.25,2026-01-01,extra",
        ]
    )
    summary_df = load_exports(spark, str(export_dir), target=target)
    assert "config_commission | 2 | 5 | 7 | 11" in format_rows(summary_df)
    assert format_rows(read_source(spark, target, "config_commission")) == [
        '1 | Ana "A", Li |  | 1 | 0.00 | 10.50 | 0.250000 | 2026-01-01',
        "2 | None | None | None | None | None | None | None",
    ]
    assert format_rows(read_table(spark, target, "quarantine_config_commission")) == [
        "3 | effective_from | 3,Ben,,1,0,10,0.25,#REF!",
        "4 | commission_tier,lower_amount,effective_from | 4,Ben,,1.5,0.001,10,0.25,2026-02-30",
        "5 | commission_percentage,effective_from | 5,Ben,,1,0,10,1000,2026",
        "6 |  | 6,Ben",
        "7 |  | 7,Ben,,1,0,10,0.25,2026-01-01,extra",
    ]


def test_header_mismatch_fails_load_before_any_table_is_replaced(
    spark, exports, target
):
    load_exports(
        spark, str(exports(form_payment=["1,J1,2026-01-01,Ana"])), target=target
    )
    export_dir = exports(form_payment=["2,J2,2026-01-01,Ben"])
    swapped_header = (
        "source_order,email_address,form_timestamp,activity_bonus_month,recipients"
    )
    (export_dir / "form_activity.csv").write_text(f"{swapped_header}\n1,,,,\n")
    with pytest.raises((PySparkException, Py4JJavaError), match="header"):
        load_exports(spark, str(export_dir), target=target)
    assert format_rows(
        read_source(spark, target, "form_payment"), "job_order_number"
    ) == ["J1"]


def test_sheets_and_marts_support_catalog_tables(spark, hostile):
    spark.sql("create database agency")
    for sheet in ("form_response", "config_commission_relationship"):
        write_table(read_source(spark, hostile, sheet), "catalog:agency", sheet)
    fact_commission_payout(spark, "catalog:agency", target="catalog:agency")
    assert_tables_equal(
        spark.table("agency.fact_commission_payout"), commission_summary(spark, hostile)
    )


@pytest.fixture(params=["folder", "catalog"])
def location(request, spark, target):
    if request.param == "folder":
        return target
    database = f"marts_{uuid4().hex}"
    spark.sql(f"create database {database} location '{target}'")
    return f"catalog:{database}"


@pytest.mark.parametrize("partition_by", [None, "odd"])
def test_table_is_replaced_only_after_write_and_check_succeed(
    spark, location, target, partition_by
):
    def write_values(value_expr, **options):
        df = spark.range(4).selectExpr(f"{value_expr} as value", "int(id % 2) as odd")
        write_table(df, location, "numbers", partition_by, **options)

    def read_values():
        return "".join(
            format_rows(read_table(spark.newSession(), location, "numbers"), "value")
        )

    write_values("id")
    with pytest.raises((PySparkException, Py4JJavaError), match="made-up fault"):
        write_values("if(id < 3, 9, raise_error('made-up fault'))")
    with pytest.raises(DataQualityError):
        write_values(
            "9",
            check=lambda df: assert_no_violations(df.filter("value = 9"), "no nines"),
        )
    assert read_values() == "0123" and len(list(Path(target).iterdir())) == 1
    write_values("id + 4")
    assert read_values() == "4567"


def test_failed_table_swap_is_rolled_back(spark, target, monkeypatch):
    write_table(spark.range(1), target, "numbers")
    original_move = files.move

    def fail_on_draft_move(session, src, dst):
        if "_draft_" in src:
            raise OSError("made-up fault")
        original_move(session, src, dst)

    monkeypatch.setattr(files, "move", fail_on_draft_move)
    with pytest.raises(OSError, match="made-up"):
        write_table(spark.range(5), target, "numbers")
    assert read_table(spark, target, "numbers").count() == 1


def test_overwriting_table_from_itself_backs_up_previous_version(spark, target):
    original_df = write_table(spark.range(2), target, "numbers")
    assert format_rows(
        write_table(original_df.union(original_df), target, "numbers")
    ) == list("0011")
    (backup_dir,) = Path(target, REPLACED_FOLDER).iterdir()
    assert format_rows(spark.read.parquet(str(backup_dir))) == ["0", "1"]


@pytest.fixture
def table(spark, target, monkeypatch):
    monkeypatch.setattr(keyed_table, "SNAPSHOT_EVERY", 3)
    return keyed_table.KeyedTable(
        spark, target, ["key"], StructType.fromDDL("key string, n int")
    )


def reopen_table(table):
    return keyed_table.KeyedTable(table.spark, table.path, table.keys, table.schema)


def apply_changes(table, upserts, deletes=(), **options):
    upserts_df = table.spark.createDataFrame(list(upserts.items()), table.schema)
    deletes_df = table.spark.createDataFrame([(key,) for key in deletes], "key string")
    table.apply(upserts_df, deletes_df, **options)


def test_keyed_table_upserts_and_deletes_match_dict_semantics(table):
    batches = [
        ({"a": 1, "b": 1, None: 1}, []),
        ({"a": 2}, ["b", "unknown"]),
        ({}, []),
        ({"b": 3}, [None]),
        ({None: 4}, ["a"]),
    ]
    expected_states = [{}]
    for upserts, deletes in batches:
        apply_changes(reopen_table(table), upserts, deletes)
        expected_states.append(
            {
                k: v
                for k, v in (expected_states[-1] | upserts).items()
                if k not in deletes
            }
        )
    assert [
        dict(table.read(before=n).collect()) for n in range(len(expected_states))
    ] == expected_states


def test_keyed_table_removes_only_its_own_obsolete_batches(table, target):
    apply_changes(reopen_table(table), {"first": 0})
    for batch_id in range(1, 8):
        apply_changes(table, {"a": batch_id})
    retained_batches = sorted(path.name for path in Path(target).iterdir())
    assert retained_batches == ["batch=0", "batch=6", "batch=7"]
    assert table.obsolete_folders() == [f"{target}/batch=0"]
    assert format_rows(table.read(before=7)) == ["a | 6", "first | 0"]


def test_keyed_table_ignores_uncommitted_and_replayed_batches(table, target):
    apply_changes(table, {"a": 1})
    apply_changes(table, {"a": 2, "lost": 2})
    Path(target, "batch=1", "kind=changes", "_SUCCESS").unlink()
    assert format_rows(table.read()) == ["a | 1"]
    apply_changes(table, {"a": 3}, number=1)
    apply_changes(table, {"a": 4}, number=1)
    assert format_rows(table.read()) == ["a | 3"]


def test_intermediates_use_checkpoint_dir_and_are_deleted_on_context_exit(spark):
    def write_intermediate(row_count):
        return Path(
            urlparse(
                materialize(spark.range(row_count), "numbers").inputFiles()[0]
            ).path
        )

    unscoped_path = write_intermediate(1)
    with discarding_intermediates(spark):
        scoped_paths = [
            write_intermediate(2),
            *map_concurrently(spark, write_intermediate, [3, 4]).values(),
        ]
        assert all(path.exists() for path in scoped_paths)
    assert not any(path.parent.exists() for path in scoped_paths)
    assert unscoped_path.exists() and unscoped_path.is_relative_to(
        spark.conf.get(CHECKPOINT_SETTING)
    )


@pytest.mark.parametrize(
    "name", ["fact_commission_payout", "stream_recruiter_credit_totals"]
)
def test_job_with_target_cleans_up_intermediates(spark, hostile, target, name):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    paths_before = set(checkpoint_dir.iterdir())
    assert JOBS[name](spark, hostile, target=target).count() > 0
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_quality_checks_retain_only_findings(spark, hostile):
    with recording_intermediates(spark) as intermediates:
        assert JOBS["quality_failures"](spark, hostile).count() > 0
    assert set(intermediates) == {"findings"}


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(session, "anything")
