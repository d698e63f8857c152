"""Date dimension with calendar, fiscal and payroll attributes."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from splitbook.functions.dates import (
    month_start,
    next_pay_date,
    pay_cycle_start,
    pay_date,
    week_start,
)
from splitbook.functions.fiscal import FiscalCalendar, fiscal_periods
from splitbook.periods import CALENDAR_END, CALENDAR_START

# A 52-week offset gives the same weekday in the prior year.
YEAR_OVER_YEAR_DAYS = 364

_MONDAY = 2


def dim_date(
    spark: SparkSession,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
    fiscal: FiscalCalendar = FiscalCalendar(),
) -> DataFrame:
    """Build the date dimension with one row per day from `start` to `end`, inclusive."""
    return with_calendar(date_spine(spark, start, end), "date_day", fiscal)


def date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Generate one `date_day` row per day from `start` to `end`, inclusive."""
    offsets = spark.range((end - start).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day")
    )


def with_calendar(
    df: DataFrame, date_col: str, fiscal: FiscalCalendar = FiscalCalendar()
) -> DataFrame:
    """Add all date attributes. They are computed rather than joined, so no date is out of range."""
    calendar_df = df.withColumns(calendar_attributes(date_col))
    return attach_fiscal_periods(calendar_df, date_col, fiscal).withColumns(
        pay_cycle_attributes(date_col)
    )


def attach_fiscal_periods(
    df: DataFrame, date_col: str, fiscal: FiscalCalendar = FiscalCalendar()
) -> DataFrame:
    """Add the fiscal year, week, period and quarter of a date column."""
    with_fiscal_week = df.withColumns(fiscal.year_and_week(date_col))
    return with_fiscal_week.withColumns(fiscal_periods("fiscal_week_of_year"))


def pay_cycle_attributes(date_col: str) -> dict[str, Column]:
    """Return expressions for a date's semi-monthly pay cycle and next pay date."""
    return {
        "pay_date": pay_date(date_col),
        "pay_cycle_start": pay_cycle_start(date_col),
        "pay_cycle_end": pay_date(date_col),
        "next_pay_date": next_pay_date(date_col),
    }


def calendar_attributes(date_col: str) -> dict[str, Column]:
    """Return expressions for relative dates and day, week, month, quarter and year attributes."""
    year_ago = F.add_months(date_col, -12)
    same_weekday_year_ago = F.date_sub(date_col, YEAR_OVER_YEAR_DAYS)
    quarter_start = F.trunc(date_col, "quarter")
    year_start = F.trunc(date_col, "year")
    return {
        "prior_date_day": F.date_sub(date_col, 1),
        "next_date_day": F.date_add(date_col, 1),
        "prior_year_date_day": year_ago,
        "prior_year_over_year_date_day": same_weekday_year_ago,
        "day_of_week": F.dayofweek(date_col),
        "day_of_week_iso": F.weekday(date_col) + 1,
        "day_of_week_name": F.date_format(date_col, "EEEE"),
        "day_of_week_name_short": F.dayname(date_col),
        "day_of_month": F.dayofmonth(date_col),
        "day_of_year": F.dayofyear(date_col),
        **_week_attributes(F.col(date_col)),
        **_week_attributes(same_weekday_year_ago, "prior_year_"),
        "month_of_year": F.month(date_col),
        "month_name": F.date_format(date_col, "MMMM"),
        "month_name_short": F.monthname(date_col),
        "month_start_date": month_start(date_col),
        "month_end_date": F.last_day(date_col),
        "prior_year_month_start_date": month_start(year_ago),
        "prior_year_month_end_date": F.last_day(year_ago),
        "quarter_of_year": F.quarter(date_col),
        "quarter_start_date": quarter_start,
        "quarter_end_date": F.last_day(F.add_months(quarter_start, 2)),
        "year_number": F.year(date_col),
        "year_start_date": year_start,
        "year_end_date": F.last_day(F.add_months(year_start, 11)),
    }


def _week_attributes(date_col: Column, prefix: str = "") -> dict[str, Column]:
    sunday = week_start(date_col)
    monday = week_start(date_col, _MONDAY)
    attributes = {
        "week_start_date": sunday,
        "week_end_date": F.date_add(sunday, 6),
        # The days before the year's first Sunday are week 0.
        "week_of_year": ((F.dayofyear(date_col) + 7 - F.dayofweek(date_col)) / 7).cast(
            "int"
        ),
        "iso_week_start_date": monday,
        "iso_week_end_date": F.date_add(monday, 6),
        "iso_week_of_year": F.weekofyear(date_col),
    }
    return {prefix + name: value for name, value in attributes.items()}
