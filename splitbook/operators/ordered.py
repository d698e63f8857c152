"""Skew-tolerant window functions over ordered groups.

Skewed groups are range-partitioned into slices. Window results are computed within each slice,
then combined with one-row aggregates of the surrounding slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from splitbook.functions import ColumnOrName
from splitbook.operators.joins import lookup_join
from splitbook.operators.skew import shuffle_partitions, split_skewed_groups
from splitbook.sources.workspace import materialize


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    totals_before: Mapping[str, ColumnOrName] | None = None,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    most_per_key: int | None = None,
) -> DataFrame:
    """Add running totals and lag/lead values within each ordered group.

    Args:
        keys: Partition columns; if empty, the whole table is one group.
        order_by: Columns that order a group's rows without ties, ascending with nulls first.
        totals_before: Maps output names to values to sum over preceding rows; 0 on the first row.
        previous: Columns to lag into the `previous` struct, which is null on the first row.
        following: Columns to lead into the `following` struct, which is null on the last row.
        most_per_key: A guaranteed upper bound on group size. A small bound skips skew detection.

    Group sizes are computed eagerly, so materialize `df` first if it is expensive to compute.
    """
    totals = dict(totals_before or {})
    offset_cols = {"previous": previous, "following": following}
    window_inputs = totals | {
        direction: F.struct(*names) for direction, names in offset_cols.items() if names
    }

    non_skewed, skewed = split_skewed_groups(df, keys, most_per_key)
    result = non_skewed.withColumns(
        _window_expressions(Window.partitionBy(*keys).orderBy(*order_by), window_inputs)
    )
    if skewed is not None:
        result = result.unionByName(
            _apply_sliced_window(skewed, keys, order_by, window_inputs)
        )
    return result.withColumns({name: F.coalesce(name, F.lit(0)) for name in totals})


def with_rank(df: DataFrame, keys: Sequence[str], amount_col: str) -> DataFrame:
    """Rank each group's rows by the non-null `amount_col`, descending. Scans `df` several times.

    Adds `rank`, 1 plus the number of rows with a greater amount, and `cumulative`, the sum of all
    amounts greater than or equal to the row's. Ties are aggregated first and share both values.
    """
    totals_by_amount = df.groupBy(*keys, amount_col).agg(
        F.count("*").alias("_rows"), F.sum(amount_col).alias("_sum")
    )
    ranks = with_window_columns(
        totals_by_amount.withColumn("_negated", -F.col(amount_col)),
        keys,
        ["_negated"],
        totals_before={"_rows_above": "_rows", "_sum_above": "_sum"},
    ).selectExpr(
        *keys, amount_col, "_rows_above + 1 as rank", "_sum_above + _sum as cumulative"
    )
    return lookup_join(df, ranks, [*keys, amount_col])


def _window_expressions(
    window: WindowSpec, window_inputs: Mapping[str, ColumnOrName]
) -> dict[str, Column]:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    offset_funcs = {"previous": F.lag, "following": F.lead}
    return {
        name: (
            offset_funcs[name](value).over(window)
            if name in offset_funcs
            else F.sum(value).over(preceding_window)
        )
        for name, value in window_inputs.items()
    }


def _apply_sliced_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    window_inputs: Mapping[str, ColumnOrName],
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both downstream steps the same slice IDs.
    repartitioned = df.repartitionByRange(shuffle_partitions(df), *keys, *order_by)
    sliced = materialize(
        repartitioned.withColumn("_slice", F.spark_partition_id()), "slices"
    )

    sort_key = F.struct(*order_by)
    boundary_aggs = {"previous": F.max_by, "following": F.min_by}
    slice_summaries = sliced.groupBy(*keys, "_slice").agg(
        *(
            (
                boundary_aggs[name](value, sort_key)
                if name in boundary_aggs
                else F.sum(value)
            ).alias(name)
            for name, value in window_inputs.items()
        )
    )
    group_window = Window.partitionBy(*keys)
    cross_slice = (
        slice_summaries.withColumns(
            _window_expressions(
                group_window.orderBy("_slice"), {name: name for name in window_inputs}
            )
        )
        .withColumn("_slices", F.count("*").over(group_window))
        .filter("_slices > 1")
        .select(*keys, "_slice", F.struct(*window_inputs).alias("_outside"))
    )
    within_slice = sliced.withColumns(
        _window_expressions(
            Window.partitionBy(*keys, "_slice").orderBy(*order_by), window_inputs
        )
    )
    # Only a slice's first and last groups can span slices, so at most two rows each are broadcast.
    joined = lookup_join(within_slice, F.broadcast(cross_slice), [*keys, "_slice"])
    merged_columns = {
        name: (
            F.coalesce(name, f"_outside.{name}")
            if name in boundary_aggs
            else F.zeroifnull(name) + F.zeroifnull(f"_outside.{name}")
        )
        for name in window_inputs
    }
    return (
        joined.withColumns(merged_columns)
        .to(within_slice.schema.toNullable())
        .drop("_slice")
    )
