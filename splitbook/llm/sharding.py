"""Size-balanced sharding by sample-based range partitioning, using only the DataFrame API.

Keys are sampled with probability proportional to record size, and the sample's quantiles split the
key space into ranges much smaller than a shard. The ranges are then measured, and oversized ones
are resampled and split again. Each shard consists of consecutive ranges.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitbook.llm.frames import unused_column_names
from splitbook.sources.workspace import materialize

# All range bounds are sent to every task, so their number is capped.
MAX_RANGES = 1 << 20


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    key: Column,
    size: Column,
    id_col: str = "doc_id",
    tolerance: float = 0.02,
    oversampling: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Add each row's `shard` and `slot`, its 0-based position in the shard ordered by key and id.

    Args:
        key: The sort key, of any orderable type; nulls sort first. Rows with the same key share a
            shard unless they exceed `tolerance` times the shard size, when they are split by id.
        size: The row's weight. Nulls and values below 1 are treated as 1.
        tolerance: A shard's size deviates from the mean by at most this fraction of the mean plus
            the largest record. Rows with the same key and id count as one record. If there are
            fewer records than shards, some shards are empty.
        oversampling: The number of samples per range.

    All rows are preserved, and existing `shard` or `slot` columns are overwritten. The result does
    not depend on the input partitioning. `df` is read twice, so materialize it first if it is
    expensive to compute. Empty input returns no rows.
    """
    if num_shards < 1 or tolerance <= 0 or 2 * num_shards / tolerance > MAX_RANGES:
        raise ValueError(
            f"2 * shards / tolerance must be positive and at most {MAX_RANGES}."
        )
    position = _sort_position(key, F.lit(False), df[id_col])
    weighted = df.select(
        position.alias("position"), F.greatest(size, F.lit(1)).alias("size")
    )
    agg_exprs = [F.sum("size").cast("double").alias("size"), F.count("*").alias("rows")]
    records = materialize(weighted.groupBy("position").agg(*agg_exprs), "records")
    total_size = records.agg(F.sum("size")).first()[0] or 1.0
    bounds, ranges = _compute_range_bounds(
        records, total_size / num_shards * tolerance, oversampling, seed
    )

    range_window = Window.orderBy("range")
    midpoint = F.sum("size").over(range_window) - F.col("size") / 2
    first_slot = F.sum("rows").over(range_window.partitionBy("shard")) - F.col("rows")
    layout = ranges.withColumn(
        "shard", F.floor(midpoint / total_size * num_shards).cast("int")
    )

    position_col, range_col, shard_col, offset_col = unused_column_names(
        df, "position", "range", "shard", "first"
    )
    layout = layout.select("range", "shard", first_slot).toDF(
        range_col, shard_col, offset_col
    )
    slot = (
        F.col(offset_col)
        + F.row_number().over(Window.partitionBy(range_col).orderBy(position_col))
        - 1
    )
    return (
        _with_range_id(
            df.withColumn(position_col, position), position_col, bounds, range_col
        )
        .join(F.broadcast(layout), range_col)
        .withColumns({"shard": F.col(shard_col), "slot": slot})
        .drop(position_col, range_col, shard_col, offset_col)
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard.

    Multiple tasks may write one shard. Reading its files in name order yields rows in slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _sort_position(key: Column, after_key: Column, record_id: Column) -> Column:
    """Build a composite sort key. A null id sorts before the key's rows, or after if `after_key`."""
    return F.struct(key.alias("key"), after_key.alias("past"), record_id.alias("id"))


def _compute_range_bounds(
    records: DataFrame, max_size: float, oversampling: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return (bounds, ranges) with no range above `max_size`, excluding its largest record."""
    bounds = records.select("position").limit(0)
    key_hash = F.xxhash64("position.key")
    for attempt in count():
        bucketed = _with_range_id(records, "position", bounds, "range")
        range_stats = bucketed.groupBy("range").agg(
            F.sum("size").alias("size"),
            F.sum("rows").alias("rows"),
            (F.sum("size") - F.max("size") > max_size).alias("overfull"),
            (F.min(key_hash) == F.max(key_hash)).alias("one_key"),
        )
        ranges = materialize(range_stats.hint("rebalance"), "ranges")
        oversized_ranges = ranges.filter("overfull").select("range", "one_key")
        if oversized_ranges.isEmpty():
            return bounds, ranges
        records_to_split = bucketed.join(F.broadcast(oversized_ranges), "range")
        sample = _weighted_sample(
            records_to_split, max_size / 2 / oversampling, F.lit([seed, attempt])
        )
        new_bounds = _quantile_splitters(sample, max_size / 2)
        bounds = materialize(bounds.union(new_bounds).hint("rebalance"), "splitters")


def _weighted_sample(records: DataFrame, stride: float, seed: Column) -> DataFrame:
    """Sample about one record per `stride` of total size, setting `size` to the sample weight."""
    uniform = F.shiftrightunsigned(F.xxhash64(seed, "position"), 11) / float(1 << 53)
    sample = records.filter(uniform * stride < F.col("size"))
    return sample.withColumn("size", F.greatest("size", F.lit(stride)))


def _quantile_splitters(sample: DataFrame, step: float) -> DataFrame:
    """Return a bound wherever a range's cumulative sample weight crosses a multiple of `step`.

    Multi-key ranges are split only between keys, and on both sides of a hot key. Single-key ranges
    are split between ids. The window runs only on the sample, which has about `oversampling` rows
    per resulting range, regardless of table size or key skew.
    """
    key = F.col("position.key")
    record_id = F.col("position.id")
    split_position = _sort_position(
        key, F.lit(False), F.when(F.col("one_key"), record_id)
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("range").orderBy("position")
    )
    is_hot_key = ~F.col("one_key") & (F.col("size") >= step)
    key_bounds = F.array("position", _sort_position(key, F.lit(True), record_id))
    return (
        sample.groupBy("range", "one_key", split_position.alias("position"))
        .agg(F.sum("size").alias("size"))
        .withColumn("through", cumulative_size)
        .filter(
            F.floor(F.col("through") / step) > F.floor(F.expr("through - size") / step)
        )
        .select(
            F.explode(F.when(is_hot_key, key_bounds).otherwise(F.array("position")))
        )
    )


def _with_range_id(
    df: DataFrame, position_col: str, bounds: DataFrame, range_col: str
) -> DataFrame:
    """Add the range id (the number of bounds <= position) by binary search, with no shuffle."""
    sorted_bounds = bounds.agg(F.sort_array(F.collect_list("position"))).scalar()
    bucketed = df.withColumn(range_col, F.lit(0))
    for bit in reversed(range(bounds.count().bit_length())):
        probe = F.col(range_col) + (1 << bit)
        can_advance = F.try_element_at(sorted_bounds, probe) <= F.col(position_col)
        bucketed = bucketed.withColumn(
            range_col, F.when(can_advance, probe).otherwise(F.col(range_col))
        )
    # Spark traces join key lineage by inlining, which triples the expression size at each step.
    # The explode acts as an optimizer barrier.
    return bucketed.withColumn(range_col, F.explode(F.array(range_col)))
