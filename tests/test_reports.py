"""Tests for the fee and recruiter reports, using hand-calculated cases."""

from splitbook.plans.reports.fees import (
    compute_client_concentration,
    build_client_retention_cohorts,
    build_fiscal_sales_rollup,
    compare_weekly_sales_year_over_year,
)
from splitbook.plans.reports.recruiters import (
    build_pay_cycle_sales_series,
    build_recruiter_leaderboard,
    compute_role_credit_mix,
    compute_tier_attainment,
)
from splitbook.plans.sales.registers import build_invoice_calendar
from tests.support import deal, shared_deal, format_rows, tier


def invoiced(fees_by_date):
    return [deal(str(day), fee, day) for day, fee in fees_by_date.items()]


def test_fiscal_sales_rollup(spark, sheets):
    # Fiscal 2025 ends on Saturday 31 January 2026; the next period ends four weeks later.
    deals = invoiced({"2026-01-31": 1, "2026-02-01": 20, "2026-03-01": -300, None: 9})
    deals.append(deal("nameless", 4000, "2026-02-28", client_name=None))
    assert format_rows(
        build_fiscal_sales_rollup(spark, sheets(form_response=deals))
    ) == [
        "period | 2025 | 4 | 12 | 1 | 1.00 | 1",
        "period | 2026 | 1 | 1 | 2 | 4020.00 | 1",
        "period | 2026 | 1 | 2 | 1 | -300.00 | 1",
        "quarter | 2025 | 4 | None | 1 | 1.00 | 1",
        "quarter | 2026 | 1 | None | 3 | 3720.00 | 1",
        "total | None | None | None | 4 | 3721.00 | 1",
        "year | 2025 | None | None | 1 | 1.00 | 1",
        "year | 2026 | None | None | 3 | 3720.00 | 1",
    ]


def test_weekly_sales_year_over_year(spark, sheets):
    fees = {
        "2023-01-07": 8,
        "2025-01-05": 100,
        "2026-01-04": 70,
        "2026-01-10": 80,
        None: 9,
    }
    weekly_df = compare_weekly_sales_year_over_year(
        spark, sheets(form_response=invoiced(fees))
    )
    assert weekly_df.count() == 157
    assert format_rows(weekly_df.filter("invoice_count + prior_year_count > 0")) == [
        "2023-12-31 | 0 | 0.00 | 1 | 8.00 | -1.0",
        "2025-01-05 | 1 | 100.00 | 0 | 0.00 | None",
        "2026-01-04 | 2 | 150.00 | 1 | 100.00 | 0.5",
    ]


def test_client_concentration(spark, sheets):
    fees = [("Acme", 70), ("Acme", -10), ("acme", 25), (None, 25), ("Bolt", -10)]
    deals = [
        deal(str(job_order), fee, client_name=name)
        for job_order, (name, fee) in enumerate(fees)
    ]
    deals.append(deal("old", offer_signature_date="2025-12-31"))
    assert format_rows(
        compute_client_concentration(spark, sheets(form_response=deals))
    ) == [
        "Acme | 2 | 60.00 | 1 | 60.00 | 0.6",
        "Bolt | 1 | -10.00 | 4 | 100.00 | 1.0",
        "None | 1 | 25.00 | 2 | 110.00 | 1.1",
        "acme | 1 | 25.00 | 2 | 110.00 | 1.1",
    ]


def test_client_retention_cohorts(spark, sheets):
    signed_on = {
        "Acme": "2025-10-01",
        "Bolt": "2025-12-31",
        "ACME ": "2026-04-01",
        "Cog": None,
    }
    signed_on |= {"Dyn": "2026-01-01", None: "2026-01-01"}
    deals = [
        deal(name, client_name=name, offer_signature_date=day)
        for name, day in signed_on.items()
    ]
    assert format_rows(
        build_client_retention_cohorts(spark, sheets(form_response=deals))
    ) == [
        "2025-10-01 | 2025-10-01 | 0 | 2 | 2 | 1.0 | 2 | 2000.00",
        "2025-10-01 | 2026-04-01 | 2 | 2 | 1 | 0.5 | 1 | 1000.00",
        "2026-01-01 | 2026-01-01 | 0 | 1 | 1 | 1.0 | 1 | 1000.00",
    ]


def test_pay_cycle_sales_series(spark, sheets):
    fees = {"2026-01-15": 1, "2026-01-16": 20, "2027-01-01": 300, None: 4000}
    cycles = format_rows(
        build_pay_cycle_sales_series(spark, sheets(form_response=invoiced(fees)))
    )
    assert [cycles[index] for index in (0, 1, 5, 6, 23)] == [
        "Ana | 2026-01-15 | 1 | 1.00 | 1.00 | 1.00",
        "Ana | 2026-01-31 | 1 | 20.00 | 21.00 | 21.00",
        "Ana | 2026-03-31 | 0 | 0.00 | 21.00 | 21.00",
        "Ana | 2026-04-15 | 0 | 0.00 | 20.00 | 21.00",
        "Ana | 2026-12-31 | 0 | 0.00 | 0.00 | 21.00",
    ]


def test_recruiter_leaderboard(spark, sheets):
    sales = [(name, fee, "2026-01-31") for name, fee in zip("ABCD", (9, 5, 5, 1))]
    sales += [("D", 3, "2026-02-01"), ("A", 2, "2026-03-01"), ("E", 99, None)]
    deals = [
        deal(str(job_order), fee, day, agreement_job_order_recruiter=name)
        for job_order, (name, fee, day) in enumerate(sales)
    ]
    assert format_rows(
        build_recruiter_leaderboard(spark, sheets(form_response=deals), top=2)
    ) == [
        "2026-01-01 | A | 1 | 9.00 | 1 | None",
        "2026-01-01 | B | 1 | 5.00 | 2 | None",
        "2026-01-01 | C | 1 | 5.00 | 2 | None",
        "2026-02-01 | D | 1 | 3.00 | 1 | 4",
        "2026-03-01 | A | 1 | 2.00 | 1 | None",
    ]


def test_role_credit_mix(spark, sheets):
    deals = [
        shared_deal("A", "10.01", "Ana", "Ana"),
        shared_deal("B", "10.01", "Ana", None, work_start_date=None),
        deal(
            "C",
            "8",
            candidate_ownership_percentage_="25",
            candidate_ownership_recruiter="Ben",
        ),
    ]
    assert format_rows(compute_role_credit_mix(spark, sheets(form_response=deals))) == [
        "Ana | 3 | 1 | 18.01 | 5.01 | 0.00 | 0.00 | 0.00",
        "Ben | 1 | 0 | 0.00 | 0.00 | 0.00 | 2.00 | 0.00",
    ]


def test_tier_attainment(spark, sheets):
    source = sheets(
        form_response=invoiced({None: 40, "2026-06-30": 60, "2026-07-01": 900}),
        config_commission=[
            tier(None, "100", "0.1", commission_tier=1),
            tier("100", "250", "0.2", commission_tier=2),
            tier("250", None, "0.3", commission_tier=3),
            tier(None, None, "0.9", effective_from="2026-07-01"),
            tier("5", None, "0.1", employee_name="Ben"),
        ],
    )
    assert format_rows(compute_tier_attainment(spark, source)) == [
        "Ana | 100.00 | 2 | 0.200000 | 250.00 | 150.00",
        "Ben | 0.00 | None | None | 5.00 | 5.00",
    ]


def test_invoice_calendar(spark, sheets):
    # The first date ends a 53-week fiscal year; the second is outside the date dimension.
    deals = [
        *invoiced({"2024-02-03": 1, "2027-01-31": 20, None: 9}),
        deal("A", 2, "2024-02-03"),
    ]
    calendar_df = build_invoice_calendar(spark, sheets(form_response=deals))
    fiscal_columns = ("fiscal_year", "fiscal_week_of_year", "fiscal_period_number")
    columns = (
        "date_day",
        "invoiced_amount",
        "day_of_week_name",
        *fiscal_columns,
        "next_pay_date",
    )
    assert format_rows(calendar_df, *columns) == [
        "2024-02-03 | 3.00 | Saturday | 2023 | 53 | 12 | 2024-02-15",
        "2027-01-31 | 20.00 | Sunday | 2027 | 1 | 1 | 2027-02-15",
    ]
