"""DataFrame join and union helpers."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    extra_condition: Column | None = None,
    how: str = "left",
) -> DataFrame:
    """Join `lookup` on `join_keys` and an optional `extra_condition`, adding its non-key columns.

    The join is null-safe; to prevent nulls from matching, drop null keys from `lookup`.

    Use this wherever `df` may be skewed. Adaptive query execution can split a hot key only if both
    sides come directly from a shuffle. A plain join would reuse the partitioning of a preceding
    `groupBy(join_keys)`, but null-safe keys are hashed differently, so `lookup` is reshuffled.
    """
    key_aliases = {key: f"_other_{key}" for key in join_keys}
    conditions = [
        F.expr(f"`{key}` <=> `{alias}`") for key, alias in key_aliases.items()
    ]
    if extra_condition is not None:
        conditions.append(extra_condition)
    joined = df.join(
        lookup.withColumnsRenamed(key_aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*key_aliases.values())


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Force a sort-merge join for the next join of `df`, regardless of Spark's size estimate.

    The estimate is based on size on disk and doesn't account for exploded rows.
    """
    return df.hint("merge")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
