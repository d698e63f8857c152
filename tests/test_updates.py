"""Test that arrival order, batching and restarts do not affect incremental or streaming results."""

import random
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from splitbook.definitions import get_definition_sql
from splitbook.jobs import JOBS
from splitbook.plans.history.incremental import CreditStore, merge_resubmitted_deals
from splitbook.sources.keyed_table import KeyedTable
from splitbook.sources.tables import read_source
from tests.hostile import generate_adversarial_sheets
from tests.support import (
    assert_tables_equal,
    deal,
    activity_row,
    run_sql,
    make_sheet_table,
    format_rows,
)

STREAMS = [name for name in JOBS if name.startswith("stream_")]
FORMS = ("form_response", "form_payment", "form_activity")


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_after_write(number):
    """Simulate a crash after `number` batches have been written to keyed tables."""
    original_apply = KeyedTable.apply
    written_paths = []

    def apply_then_crash(table, *args, **kwargs):
        original_apply(table, *args, **kwargs)
        written_paths.append(table.path)
        if len(written_paths) == number:
            raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (SimulatedCrash, StreamingQueryException)
    ):
        patch.setattr(KeyedTable, "apply", apply_then_crash)
        yield
    assert len(written_paths) == number


@pytest.fixture
def arrive(tmp_path):
    """Return a function that lands the shuffled adversarial forms in three batches.

    Each call writes the given batch as new files and returns the source path.
    """
    rng = random.Random(4)
    forms = generate_adversarial_sheets(seed=1)
    shuffled_forms = {
        sheet: rng.sample(forms[sheet], len(forms[sheet])) for sheet in FORMS
    }

    def write_batch(batch_index):
        for sheet, rows in shuffled_forms.items():
            sheet_dir = tmp_path / "arrivals" / f"{sheet}.parquet"
            sheet_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_sheet_table(sheet, rows[batch_index::3]),
                sheet_dir / f"{batch_index}.parquet",
            )
        return str(tmp_path / "arrivals")

    return write_batch


@pytest.mark.parametrize("name", STREAMS)
def test_stream_resumes_with_new_files(
    spark, arrive, hostile, target, monkeypatch, name
):
    monkeypatch.setattr("splitbook.sources.keyed_table.SNAPSHOT_EVERY", 2)
    for batch_index in range(3):
        JOBS[name](spark, arrive(batch_index), target=target)
    # Delete the last commit so Spark replays the last micro-batch, as it would after a crash.
    for commit_file in Path(target).glob("*/checkpoint/commits/*2*"):
        commit_file.unlink()
    assert_tables_equal(
        JOBS[name](spark, arrive(2), target=target),
        run_sql(get_definition_sql(name), hostile),
    )


@pytest.mark.parametrize(
    "name", ["stream_recruiter_credit_totals", "stream_payment_matching"]
)
def test_stream_recovers_from_crash_between_table_writes(
    spark, arrive, hostile, target, name
):
    source = [arrive(batch_index) for batch_index in range(3)][-1]
    with stop_after_write(3):
        JOBS[name](spark, source, target=target)
    assert_tables_equal(
        JOBS[name](spark, source, target=target),
        run_sql(get_definition_sql(name), hostile),
    )


def test_growing_single_file_sheet_is_streamed_in_micro_batches(spark, sheets, target):
    def run_daily_intake(submission_count):
        source = sheets(form_response=[deal("A")] * submission_count)
        return format_rows(
            JOBS["stream_daily_intake"](spark, source, target=target), "submissions"
        )

    assert run_daily_intake(3) == ["3"]
    assert len(list(Path(target).glob("*/checkpoint/commits/[0-9]"))) > 1
    assert run_daily_intake(3) == ["3"]
    assert run_daily_intake(4) == ["4"]


def test_stream_starts_on_empty_dir_and_keeps_latest_submission_per_job_order(
    spark, tmp_path
):
    def run_stream():
        latest_df = JOBS["stream_latest_submissions"](
            spark, str(tmp_path), target=str(tmp_path)
        )
        aggregate_columns = ("submission_count", "first_submitted")
        return format_rows(
            latest_df, "job_order_number", "source_order", *aggregate_columns
        )

    sheet_dir = tmp_path / "form_response.parquet"
    sheet_dir.mkdir()
    assert run_stream() == []
    submissions = [
        ("A", "2026-02-01"),
        ("A", "2026-02-01"),
        ("A", "2026-01-01"),
        ("A", None),
    ]
    rows = [
        deal(job_order, form_timestamp=ts)
        for job_order, ts in [*submissions, (None, None), (None, None)]
    ]
    pq.write_table(make_sheet_table("form_response", rows), sheet_dir / "first.parquet")
    assert run_stream() == ["A | 2 | 4 | 2026-01-01 00:00:00", "None | 6 | 2 | None"]


def test_awards_are_deduplicated_by_exact_name_and_month(spark, sheets):
    forms = [
        activity_row("Ana, ana,,\tAna", "2026-02-01"),
        activity_row("Ana", "2026-02-28", sent="2027-06-01"),
        activity_row("Ben", "2025-12-31", sent="2026-01-01 00:00:01"),
        activity_row("Cy", "2025-12-31", sent="2026-01-01 00:00:00"),
        activity_row("Dee", None),
        activity_row(None, "2026-02-01"),
    ]
    awards_df = JOBS["stream_activity_recipients"](spark, sheets(form_activity=forms))
    assert format_rows(awards_df) == [
        "Ana | 2026-02-01",
        "Ben | 2025-12-01",
        "ana | 2026-02-01",
    ]


@pytest.mark.parametrize(
    "name", ["merge_resubmitted_deals", "refresh_credits_incrementally"]
)
def test_incremental_job_is_idempotent(spark, hostile, target, name):
    JOBS[name](spark, hostile, target=target)
    assert_tables_equal(
        JOBS[name](spark, hostile, target=target),
        run_sql(get_definition_sql(name), hostile),
    )


def test_refresh_recovers_from_crash_between_table_writes(spark, hostile, target):
    name = "refresh_credits_incrementally"
    with stop_after_write(3):
        JOBS[name](spark, hostile, target=target)
    assert_tables_equal(
        JOBS[name](spark, hostile, target=target),
        run_sql(get_definition_sql(name), hostile),
    )


def test_merge_reads_only_new_submissions(spark, sheets, target):
    def run_merge(since, *deals):
        source = sheets(form_response=deals)
        merged_df = merge_resubmitted_deals(spark, source, target=target, since=since)
        return format_rows(
            merged_df, "job_order_number", "candidate_s_base_salary", "merge_action"
        )

    run_merge(datetime(2026, 2, 1), deal("A", "1"), deal("B", "1"))
    correction = deal("A", "2", form_timestamp="2026-03-01")
    undated_deals = [deal(job_order, "3", form_timestamp=None) for job_order in "BC"]
    assert run_merge(datetime(2026, 3, 1), correction, *undated_deals) == [
        "A | 2.00 | updated",
        "B | 1.00 | unchanged",
        "C | 3.00 | inserted",
    ]


def test_withdrawal_restates_running_totals_and_supersedes_late_arriving_row(
    spark, sheets, target
):
    store = CreditStore(spark, target)

    def run_refresh(*deals):
        store.refresh(read_source(spark, sheets(form_response=deals), "form_response"))
        return format_rows(store.table.read(), "job_order_number", "running_credited")

    assert run_refresh(deal("A", "10"), deal("B", "5", "2026-02-01")) == [
        "A | 10.00",
        "B | 15.00",
    ]
    assert run_refresh(deal("A", None, form_timestamp="2026-04-01")) == ["B | 5.00"]
    assert run_refresh(deal("A", "70", form_timestamp="2026-03-01")) == ["B | 5.00"]
