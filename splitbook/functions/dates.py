"""Date arithmetic and the semi-monthly payroll calendar, all independent of time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from splitbook.functions import ColumnOrName, column

# Payroll runs on this day of the month and on the month's last day, weekends included.
MID_MONTH_PAY_DAY = 15

_EPOCH = date(1970, 1, 1)


def timestamp_literal(value: date) -> Column:
    """Return a `timestamp_ntz` literal, matching form timestamps. Dates map to midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_day(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return column(timestamp).cast("date")


def is_null_or_on_or_before(
    timestamp: ColumnOrName, cutoff: date | Column | None
) -> Column:
    """Check if the timestamp is null or on or before the cutoff date; true if `cutoff` is None."""
    return (
        F.lit(True)
        if cutoff is None
        else F.isnull(timestamp) | (to_day(timestamp) <= cutoff)
    )


def month_start(day: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(day, "month")


def week_start(day: ColumnOrName, first_weekday: int = 1) -> Column:
    """Return the first day of the week, for weeks starting on `first_weekday` (1 is Sunday)."""
    return F.date_sub(day, F.pmod(F.dayofweek(day) - first_weekday, F.lit(7)))


def shift_date(day: ColumnOrName, days: ColumnOrName) -> Column:
    """Add a user-entered number of days; null if the result is outside years 1 to 9999."""
    epoch_day = F.unix_date(day).cast("bigint") + column(days)
    in_range = epoch_day.between((date.min - _EPOCH).days, (date.max - _EPOCH).days)
    return F.when(in_range, F.date_add(day, days))


def pay_date(day: ColumnOrName) -> Column:
    """Return the first payroll date on or after `day`, which is the last day of its pay cycle."""
    mid_month = F.date_add(month_start(day), MID_MONTH_PAY_DAY - 1)
    return F.when(F.dayofmonth(day) <= MID_MONTH_PAY_DAY, mid_month).otherwise(
        F.last_day(day)
    )


def pay_cycle_start(day: ColumnOrName) -> Column:
    """Return the start of the pay cycle containing `day`: the 1st or the 16th."""
    offset = F.when(F.dayofmonth(day) <= MID_MONTH_PAY_DAY, 0).otherwise(
        MID_MONTH_PAY_DAY
    )
    return F.date_add(month_start(day), offset)


def next_pay_date(day: ColumnOrName) -> Column:
    """Return the first payroll date strictly after `day`."""
    return pay_date(F.date_add(day, 1))


def count_pay_dates_between(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Count the payroll dates between `start_date` and `end_date`, inclusive."""

    def get_cycle_number(day: ColumnOrName) -> Column:
        second_half = (F.dayofmonth(day) > MID_MONTH_PAY_DAY).cast("bigint")
        return (F.year(day) * 12 + F.month(day)) * 2 + second_half

    return get_cycle_number(F.date_add(end_date, 1)) - get_cycle_number(start_date)


def month_ends_in_year(year: int) -> Column:
    """Return a sorted array of the year's 12 month-end dates."""
    return F.array(*(F.last_day(F.lit(f"{year:04}-{month}")) for month in range(1, 13)))


def pay_dates_in_year(year: int) -> Column:
    """Return a sorted array of the year's 24 payroll dates."""
    mid_months = F.lit(
        [f"{year:04}-{month}-{MID_MONTH_PAY_DAY}" for month in range(1, 13)]
    )
    return F.sort_array(
        F.concat(mid_months.cast("array<date>"), month_ends_in_year(year))
    )
