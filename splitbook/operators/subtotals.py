"""Subtotals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitbook.operators.joins import union_by_name


def rollup_with_total(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Apply `rollup` over non-null keys, returning a grand total row even for empty input.

    An all-null row is added to the input, so the aggregates must ignore nulls.
    """
    padded = union_by_name([df, df.sparkSession.range(1, numPartitions=1).select()])
    is_valid_group = F.isnotnull(keys[0]) | (F.grouping(keys[0]) == 1)
    subtotals = padded.rollup(*keys).agg(*aggregates, is_valid_group.alias("_is_real"))
    return subtotals.filter("_is_real").drop("_is_real")
