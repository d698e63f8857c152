"""Test sharding guarantees: sort order, balanced sizes, key co-location and contiguous slots."""

import random
from collections import Counter, defaultdict
from pathlib import Path
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from splitbook.llm.queries import balanced_shards
from splitbook.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, make_documents_df
from tests.support import LARGE_DATA_SETTINGS, data_folder, rows_of, settings

RECORD_SCHEMA = "doc_id long, key string, size long"
SHARDS, TOLERANCE = 8, 0.1


def run_sharding(df, num_shards=SHARDS, **options):
    key, size = F.col("key"), F.col("size")
    return assign_shards(
        df, num_shards, key=key, size=size, tolerance=TOLERANCE, **options
    )


def assert_balanced(rows, num_shards, tolerance):
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    mean = sizes.total() / num_shards
    max_row_size = max(row.size for row in rows)
    assert sizes.keys() == set(range(num_shards))
    assert all(
        abs(size - mean) <= tolerance * mean + max_row_size for size in sizes.values()
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.fixture(scope="module")
def records(spark):
    """Return skewed records: a third share one hot key, and sizes tend to increase with the key."""
    rng = random.Random(1)
    key_ids = [500 if i % 3 == 0 else rng.randrange(1000) for i in range(6000)]
    rows = [
        (doc_id, f"k{n:03}", rng.randint(1, 2 + n // 10))
        for doc_id, n in enumerate(key_ids)
    ]
    return make_df(spark, rows, RECORD_SCHEMA)


@pytest.fixture(scope="module")
def placed(records):
    return run_sharding(records)


def test_shards_are_balanced_and_sorted_by_key(placed):
    rows = placed.orderBy("shard", "slot").collect()
    assert len(rows) == 6000 and rows == sorted(
        rows, key=lambda row: (row.key, row.doc_id)
    )
    assert_balanced(rows, SHARDS, TOLERANCE)


def test_only_hot_key_is_split_across_shards(placed):
    shards_per_key = placed.groupBy("key").agg(
        F.count_distinct("shard").alias("shards")
    )
    assert [row.key for row in shards_per_key.filter("shards > 1").collect()] == [
        "k500"
    ]


def test_boundary_refinement_compensates_for_undersampling(records):
    assert_balanced(run_sharding(records, oversampling=1).collect(), SHARDS, TOLERANCE)


def test_sharding_is_independent_of_partitioning(spark, records, placed):
    with settings(spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "3"}):
        assert rows_of(run_sharding(records.repartition(7))) == rows_of(placed)


def test_plan_has_no_python_udfs_or_nested_loop_or_cartesian_joins(placed):
    plan = placed._jdf.queryExecution().executedPlan().toString()
    assert not any(
        name in plan for name in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


def test_shard_files_are_written_in_slot_order(placed, tmp_path):
    write_shards(placed, str(tmp_path / "shards"))
    for shard, count in placed.groupBy("shard").count().collect():
        files = sorted(Path(tmp_path, "shards", f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(count))


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    rows = [
        (None, None, None),
        (1, None, 0),
        (2, "a", 1),
        (2, "a", 1),
        (None, "b", 2),
        (3, "b", 2),
    ]
    df = make_df(spark, rows, RECORD_SCHEMA).selectExpr(
        "*", "'x' as SHARD", "7 as _range", "8 as range"
    )
    actual = (
        run_sharding(df, 4)
        .orderBy("shard", "slot")
        .select("doc_id", "shard", "slot", "_range")
    )
    expected = [(None, 0, 0), (1, 0, 1), (2, 1, 0), (2, 1, 1), (None, 2, 0), (3, 3, 0)]
    assert actual.collect() == [(*assignment, 7) for assignment in expected]


def test_accepts_empty_input_and_rejects_infeasible_settings(spark):
    assert run_sharding(make_df(spark, [], RECORD_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="tolerance"):
        run_sharding(make_df(spark, [], RECORD_SCHEMA), 10**6)


def test_sizes_and_checksums_of_edge_case_and_long_texts(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "é" * 1_000_000]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = (
        balanced_shards(spark, str(tmp_path))
        .orderBy("doc_id")
        .select("size", "text_crc32")
    )
    encoded = [(text or "").encode() for text in texts]
    assert actual.collect() == [(len(data) + 16, crc32(data)) for data in encoded]


def test_shards_are_balanced_on_provided_dataset(spark):
    assert_balanced(balanced_shards(spark, data_folder("sf0.1")).collect(), 40, 0.02)
