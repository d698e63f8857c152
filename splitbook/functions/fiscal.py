"""The retail 4-5-4 fiscal calendar, computed arithmetically for any date."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from splitbook.functions import ColumnOrName, column
from splitbook.functions.dates import week_start

WEEKS_PER_QUARTER = 13


@dataclass(frozen=True)
class FiscalCalendar:
    """A 52/53-week calendar whose years end at the week boundary nearest the end of `year_end_month`.

    Weeks begin on `week_start_day` (1 is Sunday). A year is labelled with the calendar year in
    which it ends, minus `shift_year`.
    """

    year_end_month: int = 1
    week_start_day: int = 1
    shift_year: int = 1

    def year_and_week(self, day: ColumnOrName) -> dict[str, Column]:
        """Return the fiscal year and 1-based fiscal week of `day`."""
        # Ending at the nearest week boundary is equivalent to assigning each week by its midpoint.
        midweek = F.date_add(week_start(day, self.week_start_day), 3)
        shifted = F.add_months(midweek, -self.year_end_month)
        first_month = F.add_months(F.trunc(shifted, "year"), self.year_end_month)
        return {
            "fiscal_year": F.year(shifted) + (1 - self.shift_year),
            "fiscal_week_of_year": (F.datediff(midweek, first_month) / 7).cast("int")
            + 1,
        }


def fiscal_periods(week_of_year: ColumnOrName) -> dict[str, Column]:
    """Map a fiscal week to its 4-5-4 period and quarter. Week 53 belongs to the last period."""
    week = column(week_of_year)
    quarter_index = F.least(((week - 1) / WEEKS_PER_QUARTER).cast("int"), F.lit(3))
    week_of_quarter = week - quarter_index * WEEKS_PER_QUARTER
    period = F.when(week_of_quarter <= 4, 1).when(week_of_quarter <= 9, 2).otherwise(3)
    return {
        "fiscal_week_of_period": week_of_quarter
        - F.element_at(F.lit([0, 4, 9]), period),
        "fiscal_period_number": quarter_index * 3 + period,
        "fiscal_quarter_number": quarter_index + 1,
        "fiscal_period_of_quarter": period,
    }
