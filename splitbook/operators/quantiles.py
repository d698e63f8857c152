"""Exact medians of groups that are too large to hold in memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitbook.operators.joins import lookup_join
from splitbook.operators.ordered import with_window_columns
from splitbook.sources.workspace import materialize


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the exact `median` of each group, using the lower middle value for even counts.

    Nulls are ignored. `value_count` is the number of non-null values in the group.
    """
    counts = materialize(
        df.dropna(subset=value_col).groupBy(*keys, value_col).count(), "value_counts"
    )
    group_sizes = counts.groupBy(*keys).agg(F.sum("count").alias("value_count"))
    cumulative = with_window_columns(
        counts, keys, [value_col], totals_before={"smaller": "count"}
    )
    is_median = F.expr(
        "2 * smaller < value_count and value_count <= 2 * (smaller + count)"
    )
    medians = lookup_join(cumulative, group_sizes, keys, is_median, how="inner")
    return medians.select(*keys, F.col(value_col).alias("median"), "value_count")
