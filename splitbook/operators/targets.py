"""Find when a running total first reaches a target, for many periods of the same series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitbook.functions.dates import month_start
from splitbook.operators.joins import lookup_join
from splitbook.operators.running import with_windowed_totals
from splitbook.sources.workspace import materialize

# Up to this many periods per key, joining periods directly to daily rows is the cheapest plan.
MAX_DIRECT_JOIN_PERIODS = 64


def progress_to_target(
    amounts: DataFrame, periods: DataFrame, keys: Sequence[str], most_per_key: int
) -> DataFrame:
    """Return each period that contains amounts for its key, along with their `total`.

    `reached_on` is the first day that ends with the period's running total at or above its target,
    and `total_at_reach` is the total on that day. Both are null if the target is never reached.
    The total may later drop below the target again.

    Args:
        amounts: Rows with the keys, a `day` and a non-null `amount`.
        periods: Distinct rows with the keys, `first_day`, `last_day` (null if open) and `target`.
        keys: The columns that identify a series.
        most_per_key: A guaranteed upper bound on the number of periods per key.
    """
    daily = (
        amounts.dropna(subset="day")
        .groupBy(*keys, "day")
        .agg(F.sum("amount").alias("amount"))
    )
    strategy = (
        _progress_by_day
        if most_per_key <= MAX_DIRECT_JOIN_PERIODS
        else _progress_by_month
    )
    return strategy(daily, periods, keys)


def _in_period_sql(date_expr: str) -> str:
    return f"({date_expr} between first_day and coalesce(last_day, {date_expr}))"


def _progress_by_day(
    daily: DataFrame, periods: DataFrame, keys: Sequence[str]
) -> DataFrame:
    period_days = lookup_join(
        daily, periods, keys, F.expr(_in_period_sql("day")), how="inner"
    )
    reached_day = F.expr("if(to_date >= target, day, null)")
    return (
        with_windowed_totals(period_days, periods.columns, "day", {"to_date": "amount"})
        .groupBy(*periods.columns)
        .agg(
            F.sum("amount").alias("total"),
            F.min(reached_day).alias("reached_on"),
            F.min_by("to_date", reached_day).alias("total_at_reach"),
        )
    )


def _progress_by_month(
    daily: DataFrame, periods: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Use monthly totals and peaks to find the month the target is met, then scan only its days."""
    monthly = materialize(_aggregate_by_month(daily, keys), "monthly_amounts")
    overlaps = F.expr(
        "first_day <= last_day(month) and coalesce(month <= last_day, true)"
    )
    period_months = _clip_to_period(
        lookup_join(periods, monthly, keys, overlaps, how="inner")
    )
    reached_month = F.expr("if(to_date - total + peak >= target, month, null)")
    period_totals = (
        with_windowed_totals(
            period_months, periods.columns, "month", {"to_date": "total"}
        )
        .groupBy(*periods.columns)
        .agg(
            F.sum("total").alias("total"),
            F.min(reached_month).alias("month"),
            F.min_by(F.expr("to_date - total - skipped"), reached_month).alias(
                "carried"
            ),
        )
    )
    first_match = "get(filter(days, it -> it.day >= first_day and carried + it.after >= target), 0)"
    return (
        lookup_join(
            period_totals, monthly.select(*keys, "month", "days"), [*keys, "month"]
        )
        .withColumn("hit", F.expr(first_match))
        .select(
            *periods.columns,
            "total",
            F.col("hit.day").alias("reached_on"),
            F.expr("carried + hit.after").alias("total_at_reach"),
        )
    )


def _aggregate_by_month(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each month's `total`, `peak` running total and `days` array.

    `days` has up to 31 entries, each with the month-to-date total before and after that day.
    """
    month_keys = [*keys, "month"]
    with_month = daily.withColumn("month", month_start("day"))
    return (
        with_windowed_totals(with_month, month_keys, "day", {"after": "amount"})
        .groupBy(*month_keys)
        .agg(
            F.sum("amount").alias("total"),
            F.max("after").alias("peak"),
            F.expr(
                "sort_array(collect_list((day, after - amount as before, after))) as days"
            ),
        )
    )


def _clip_to_period(period_months: DataFrame) -> DataFrame:
    """Clip monthly aggregates to the period. `skipped` is the month's total before the period."""
    is_full_month = f"{_in_period_sql('month')} and {_in_period_sql('last_day(month)')}"
    clipped_days = (
        f"if({is_full_month}, null, filter(days, it -> {_in_period_sql('it.day')}))"
    )
    return (
        period_months.withColumn("part", F.expr(clipped_days))
        .filter("part is null or size(part) > 0")
        .withColumn("skipped", F.expr("coalesce(get(part, 0).before, 0)"))
        .withColumn(
            "total", F.expr("coalesce(try_element_at(part, -1).after, total) - skipped")
        )
        .withColumn("peak", F.expr("coalesce(array_max(part.after), peak) - skipped"))
        .drop("days", "part")
    )
