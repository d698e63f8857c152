"""Totals and balances for every period of a year, including periods with no activity."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitbook.functions import ColumnOrName
from splitbook.functions.dates import month_ends_in_year
from splitbook.functions.money import MONEY_TYPE, sum_money


def fill_periods(
    totals: DataFrame, keys: Sequence[str], period_col: str, periods: Column
) -> DataFrame:
    """Return one row per key and element of the `periods` array, filling missing totals with 0.

    `totals` must have at most one row per key and period, and no periods outside `periods`. Each
    key's totals then fit in a small map, so gaps are filled without a second pass or a join.
    """
    metric_cols = totals.drop(*keys, period_col).columns
    entry = F.struct(period_col, F.struct(*metric_cols))
    totals_by_key = totals.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(entry)).alias("known")
    )
    period_totals = F.try_element_at("known", period_col)
    return totals_by_key.withColumn(period_col, F.explode(periods)).select(
        *keys,
        period_col,
        *(F.zeroifnull(period_totals[name]).alias(name) for name in metric_cols)
    )


def roll_forward(
    items: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    added_on: ColumnOrName,
    settled_on: ColumnOrName,
    year: int,
) -> DataFrame:
    """Return twelve rows per key with `month_end`, `opening`, `added`, `settled` and `closing`.

    Each amount enters the balance on `added_on` and leaves on `settled_on`; null means never.
    """
    # Clamp out-of-year dates to one month on either side, so a key has at most 14 x 14 movements.
    min_month = F.lit(date(year - 1, 12, 31))
    max_month = F.lit(date(year + 1, 1, 31))

    def to_posting_month(date_col: ColumnOrName) -> Column:
        return F.least(
            F.greatest(F.last_day(F.coalesce(date_col, max_month)), min_month),
            max_month,
        )

    def sum_where(condition: str) -> Column:
        return sum_money("amount", F.expr(condition))

    movements = items.groupBy(
        *keys,
        to_posting_month(added_on).alias("added_in"),
        to_posting_month(settled_on).alias("settled_in")
    ).agg(F.sum(amount_col).alias("amount"))
    return (
        movements.withColumn("month_end", F.explode(month_ends_in_year(year)))
        .groupBy(*keys, "month_end")
        .agg(
            (
                sum_where("added_in < month_end") - sum_where("settled_in < month_end")
            ).alias("opening"),
            sum_where("added_in = month_end").alias("added"),
            sum_where("settled_in = month_end").alias("settled"),
        )
        .withColumn("closing", F.expr("opening + added - settled").cast(MONEY_TYPE))
    )
