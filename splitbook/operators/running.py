"""Running totals by day. Null dates sort first, and each total includes all rows of its day.

`totals` maps output column names to the columns to sum.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitbook.operators.joins import lookup_join
from splitbook.operators.skew import split_skewed_groups


def with_totals_to_date(
    df: DataFrame, keys: Sequence[str], date_col: str, totals: Mapping[str, str]
) -> DataFrame:
    """Add running totals to every row. Reads `df` more than once, so materialize it first.

    Non-skewed keys need a single shuffle. Skewed keys are pre-aggregated by day and joined back.
    """
    regular, skewed = split_skewed_groups(df, keys)
    result = with_windowed_totals(regular, keys, date_col, totals)
    if skewed is None:
        return result
    daily = skewed.groupBy(*keys, date_col).agg(
        *(F.sum(col).alias(name) for name, col in totals.items())
    )
    running_totals = with_windowed_totals(
        daily, keys, date_col, {name: name for name in totals}
    )
    return result.unionByName(lookup_join(skewed, running_totals, [*keys, date_col]))


def with_windowed_totals(
    df: DataFrame, keys: Sequence[str], date_col: str, totals: Mapping[str, str]
) -> DataFrame:
    """Add running totals with a plain window. Use for small groups, e.g. one row per date."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumns(
        {name: F.sum(col).over(window) for name, col in totals.items()}
    )
