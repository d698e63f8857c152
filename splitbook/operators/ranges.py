"""Range lookups that scale to keys with many ranges.

A join on a key and a range condition compares each row with every range for that key. This is
fastest when keys have few ranges, but quadratic for a key that is skewed on both sides. These
operators take `most_per_key`, a guaranteed upper bound on ranges per key (e.g. from
`max_group_size`), and add skew handling only when it is large.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitbook.operators.joins import lookup_join, disable_broadcast
from splitbook.operators.ordered import with_window_columns
from splitbook.operators.skew import max_group_size
from splitbook.sources.workspace import materialize

# Maximum number of ranges a row is compared with in a single step.
PAGE_SIZE = 256

# Bounds passed to `flatten_ranges` must lie between -2**BOUND_BITS and 2**BOUND_BITS.
BOUND_BITS = 47


class RangeIndex:
    """Multi-level index of ranges from column `start` to `end` that don't overlap within a key.

    Ranges for large keys are grouped into pages, which are in turn paged recursively. A lookup
    traverses the index top-down with one join per level. Keys with a single page are omitted from
    the upper levels, so those tables are small and Spark can usually join them without a shuffle.
    """

    def __init__(
        self,
        ranges: DataFrame,
        keys: Sequence[str],
        start: str,
        end: str,
        most_per_key: int,
    ) -> None:
        self.keys = keys
        self.bounds = (start, end)
        self.ranges = ranges
        self.levels: list[DataFrame] = []
        if most_per_key > PAGE_SIZE:
            self.ranges = materialize(ranges, "ranges")
            self._build_pages(max_group_size(self.ranges, keys))

    def find(self, rows: DataFrame, condition: Column) -> DataFrame:
        """Left join each row to the range that contains it.

        `condition` must compare a column of `rows` with the `start` and `end` columns only.
        """
        if not self.levels:
            return lookup_join(rows, self.ranges, self.keys, condition)
        join_keys = [*self.keys, "_page"]
        rows = rows.withColumn("_page", F.lit(0))
        for pages in reversed(self.levels):
            joined = lookup_join(rows, _with_page_id(pages), join_keys, condition)
            rows = joined.withColumn("_page", F.zeroifnull("_place")).drop(
                "_place", *self.bounds
            )
        return lookup_join(rows, _with_page_id(self.ranges), join_keys, condition).drop(
            "_page", "_place"
        )

    def _build_pages(self, max_entries: int) -> None:
        if max_entries <= PAGE_SIZE:
            return
        start, end = self.bounds
        row_counter = {"_place": F.lit(1)}
        numbered = with_window_columns(
            self.ranges,
            self.keys,
            [start],
            totals_before=row_counter,
            most_per_key=max_entries,
        )
        self.ranges = level = materialize(numbered, "numbered_ranges")
        while max_entries > PAGE_SIZE:
            # Unmatched rows default to page 0, so that page needs no index entry.
            pages = (
                _with_page_id(level)
                .filter("_page > 0")
                .groupBy(*self.keys, "_page")
                .agg(F.min(start).alias(start), F.max_by(end, "_place").alias(end))
            )
            level = materialize(
                pages.withColumnRenamed("_page", "_place"), "range_pages"
            )
            self.levels.append(level)
            max_entries = math.ceil(max_entries / PAGE_SIZE)


def _with_page_id(entries: DataFrame) -> DataFrame:
    return entries.withColumn("_page", F.expr(f"_place div {PAGE_SIZE}"))


def flatten_ranges(
    ranges: DataFrame, keys: Sequence[str], most_per_key: int
) -> DataFrame:
    """Split each key's overlapping ranges at every boundary into disjoint intervals.

    Each range has an `offer` and covers the integers in [`low`, `high`), where a null `high` is
    unbounded. Returns each interval's `low` and the maximum `offer` covering it, or a null `offer`
    for a gap. The first interval of a key lies below all its ranges and has a null `low`.
    """
    ranges = ranges.select(*keys, "low", "high", "offer")
    if most_per_key <= PAGE_SIZE:
        return _flatten_small_groups(ranges, keys)
    sizes = ranges.groupBy(*keys).count()
    skewed_keys = materialize(
        sizes.filter(F.col("count") > PAGE_SIZE).select(*keys), "crowded_keys"
    )
    regular = _flatten_small_groups(
        lookup_join(ranges, skewed_keys, keys, how="anti"), keys
    )
    skewed = _flatten_large_groups(
        lookup_join(ranges, skewed_keys, keys, how="semi"), keys
    )
    return materialize(regular.unionByName(skewed), "pieces")


def _flatten_small_groups(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    covering = "filter(ranges, each -> each.low <= at and (each.high is null or at < each.high))"
    return (
        ranges.groupBy(*keys)
        .agg(F.collect_list(F.struct("low", "high", "offer")).alias("ranges"))
        .selectExpr(
            "*",
            "explode(array_union(array(null), concat(ranges.low, ranges.high))) as at",
        )
        .selectExpr(*keys, "at as low", f"array_max({covering}.offer) as offer")
    )


def _flatten_large_groups(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join intervals to ranges on aligned power-of-two blocks to avoid pairwise comparisons.

    A range is fully covered by the first and last complete block of each size it contains, and
    every integer belongs to exactly one block of each size.
    """
    bits = F.explode(F.sequence(F.lit(0), F.lit(BOUND_BITS))).alias("bits")
    blocks = (
        ranges.select("*", bits)
        .withColumn("first", F.expr("-shiftright(-low, bits)"))
        .withColumn(
            "last", F.expr(f"shiftright(coalesce(high, {2**BOUND_BITS}), bits) - 1")
        )
        .filter("first <= last")
        .withColumn("block", F.explode(F.array("first", "last")))
        .groupBy(*keys, "bits", "block")
        .agg(F.max("offer").alias("offer"))
    )
    bounds = ranges.selectExpr(
        *keys, "explode(array(null, low, high)) as at"
    ).distinct()
    probes = bounds.select("*", bits).withColumn(
        "block", F.expr("shiftright(at, bits)")
    )
    return (
        lookup_join(probes, disable_broadcast(blocks), [*keys, "bits", "block"])
        .groupBy(*keys, F.col("at").alias("low"))
        .agg(F.max("offer").alias("offer"))
    )
