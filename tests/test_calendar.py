"""Test the date dimension against Python's datetime and a reference fiscal calendar."""

from datetime import date, timedelta

import pytest

from splitbook.functions.fiscal import FiscalCalendar
from splitbook.models.calendar import dim_date
from tests.support import format_rows

ONE_DAY = timedelta(days=1)
FISCAL_COLUMNS = [
    "fiscal_week_of_year",
    "fiscal_week_of_period",
    "fiscal_period_number",
    "fiscal_quarter_number",
    "fiscal_period_of_quarter",
]


@pytest.fixture(scope="module")
def days(spark):
    return dim_date(spark).orderBy("date_day").collect()


def test_dim_date_has_one_row_per_day_for_three_years(days):
    assert [row.date_day for row in days] == [
        date(2024, 1, 1) + n * ONE_DAY for n in range(1096)
    ]


def test_date_attributes_match_python_datetime(days):
    for row in days:
        day = row.date_day
        assert (row.day_of_week_name, row.month_name_short) == (
            f"{day:%A}",
            f"{day:%b}",
        )
        assert (row.day_of_year, row.week_of_year) == (
            int(f"{day:%j}"),
            int(f"{day:%U}"),
        )
        assert (row.iso_week_of_year, row.day_of_week_iso) == day.isocalendar()[1:]
        assert row.week_start_date.isoweekday() == 7 and row.week_start_date <= day
        assert day <= row.week_end_date == row.week_start_date + 6 * ONE_DAY
        assert (
            row.month_end_date + ONE_DAY
        ).day == 1 and row.month_end_date.month == day.month


def test_pay_cycles_end_on_the_15th_and_at_month_end(days):
    candidates = (date(2023, 12, 1) + n * ONE_DAY for n in range(1200))
    pay_dates = [day for day in candidates if day.day == 15 or (day + ONE_DAY).day == 1]
    for row in days:
        day = row.date_day
        assert (
            row.pay_date == row.pay_cycle_end == min(d for d in pay_dates if d >= day)
        )
        assert row.next_pay_date == min(d for d in pay_dates if d > day)
        assert row.pay_cycle_start == max(d for d in pay_dates if d < day) + ONE_DAY


def test_week_53_belongs_to_last_fiscal_period(spark):
    year_boundary = dim_date(spark, date(2024, 2, 3), date(2024, 2, 4))
    assert format_rows(year_boundary, "date_day", "fiscal_year", *FISCAL_COLUMNS) == [
        "2024-02-03 | 2023 | 53 | 5 | 12 | 4 | 3",
        "2024-02-04 | 2024 | 1 | 1 | 1 | 1 | 1",
    ]


@pytest.mark.parametrize(
    "fiscal",
    [FiscalCalendar(), FiscalCalendar(12, 2, 0), FiscalCalendar(6, 7, 0)],
    ids=repr,
)
def test_fiscal_years_end_on_week_end_nearest_month_end(spark, fiscal):
    def year_end(year):
        month_end = (date(year, fiscal.year_end_month, 28) + 4 * ONE_DAY).replace(
            day=1
        ) - ONE_DAY
        candidates = (month_end + n * ONE_DAY for n in range(-3, 4))
        first_weekday = fiscal.week_start_day - 1
        return next(
            day
            for day in candidates
            if (day + ONE_DAY).isoweekday() % 7 == first_weekday
        )

    weeks = [
        (week, period, (period + 2) // 3, (period - 1) % 3 + 1)
        for period, week_count in enumerate(
            [4, 5, 4, 4, 5, 4, 4, 5, 4, 4, 5, 5], start=1
        )
        for week in range(1, week_count + 1)
    ]
    expected = [
        (year - fiscal.shift_year, n // 7 + 1, *weeks[n // 7])
        for year in range(2001, 2031)
        for n in range((year_end(year) - year_end(year - 1)).days)
    ]
    calendar = dim_date(
        spark, year_end(2000) + ONE_DAY, year_end(2030), fiscal
    ).orderBy("date_day")
    assert calendar.select("fiscal_year", *FISCAL_COLUMNS).collect() == expected
