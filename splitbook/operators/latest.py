"""Deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    keep: Column | None = None,
) -> DataFrame:
    """Return the latest row per key by `order_by`. Null is a valid key and sorts as the oldest.

    If `keep` is given, keys whose latest row fails that predicate are dropped. Failing rows are
    still ranked, but their other columns are set to null before the shuffle.

    Spark plans this as a window group limit on both sides of the shuffle. Each map task emits one
    row per key, so a heavily skewed key costs no more than any other.
    """
    if keep is not None:
        select_exprs = (
            (
                f"`{name}`"
                if name in (*keys, *order_by)
                else f"if(_keep, `{name}`, null) as `{name}`"
            )
            for name in df.columns
        )
        masked = df.withColumn("_keep", keep).selectExpr(*select_exprs, "_keep")
        return latest_per_key(masked, keys, order_by).filter("_keep").drop("_keep")
    recency_window = Window.partitionBy(*keys).orderBy(
        *map(F.desc_nulls_last, order_by)
    )
    ranked = df.withColumn("_recency", F.row_number().over(recency_window))
    return ranked.filter("_recency = 1").drop("_recency")
