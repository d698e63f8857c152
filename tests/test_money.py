"""Tests for credits, margins, accruals and receivables, with hand-calculated results."""

import pytest

from splitbook.plans.payouts.commissions import (
    compare_commission_methods,
    compute_deal_margins,
)
from splitbook.plans.payouts.ledger import (
    compute_commission_accruals,
    commission_report,
)
from splitbook.plans.receivables.payments import (
    summarize_client_payment_behavior,
    reconcile_payments,
    build_receivables_roll_forward,
)
from splitbook.plans.sales.registers import compute_credited_sales
from tests.support import (
    deal,
    plan,
    receipt,
    rule,
    shared_deal,
    format_rows,
    tier,
    write_sheets,
)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write source tables for a small agency.

    Ana's second dated credit brings her running total exactly to the higher tier's threshold.
    Ben has no commission schedule.
    """
    return write_sheets(
        tmp_path_factory.mktemp("agency"),
        form_response=[
            shared_deal("A", "1000.01", "Ana", "Ben"),
            deal("B", "399.99", "2026-01-31"),
            deal("C", "100", None, client_name=None),
            deal(
                "D",
                "300",
                "2026-03-01",
                client_name=None,
                agreement_job_order_recruiter=" ",
            ),
            deal("old", "50", "2025-12-31", offer_signature_date="2025-12-31"),
            deal("unpriced", None),
        ],
        config_commission=[tier("0", "1000", "0.1"), tier("1000", None, "0.3")],
        config_commission_relationship=[
            rule("Ana", secondary_employee_name="Cy", commission_rate="0.02"),
            rule("Ana", commission_hold_days=5),
        ],
        config_bonus=[plan("900", "25")],
        form_payment=[
            receipt("A", "2026-02-09 23:00:00"),
            receipt("A", "2026-03-16"),
            receipt("A", None),
            receipt("D", "2026-02-27", "Dee"),
            receipt("old", "2026-01-31"),
            receipt("unpriced", "2026-04-01"),
            receipt(None, None, None),
        ],
    )


def test_credited_sales(spark, source):
    credit_cols = (
        "split_share",
        "credited_amount",
        "is_valid_split",
        "running_credited",
    )
    credits_df = compute_credited_sales(spark, source)
    assert format_rows(
        credits_df, "recruiter_name", "inv_date", "inv_due_date", *credit_cols
    ) == [
        "Ana | 2026-01-10 | 2026-02-09 | 0.500000 | 500.01 | True | 600.01",
        "Ana | 2026-01-31 | 2026-03-02 | 1.000000 | 399.99 | True | 1000.00",
        "Ana | None | None | 1.000000 | 100.00 | True | 100.00",
        "Ben | 2026-01-10 | 2026-02-09 | 0.500000 | 500.01 | True | 500.01",
    ]


def test_commission_report(spark, source):
    report_df = commission_report(spark, source)
    amount_cols = (
        "commissionable_sales",
        "total_sales_ytd",
        "comm_percent",
        "commission_amount",
    )
    assert format_rows(
        report_df, "job_order_number", "recruiter_name", *amount_cols, "bonus_amount"
    ) == [
        "A | Ana | 500.01 | 600.01 | 0.100000 | 50.00 | None",
        "A | Ben | 500.01 | 500.01 | None | None | None",
        "B | Ana | 399.99 | 1000.00 | 0.300000 | 120.00 | None",
        "C | Ana | 100.00 | 100.00 | None | None | None",
        "None | Ana | None | None | None | None | 25.00",
    ]
    assert format_rows(
        report_df, "guarantee_period_end", "date_received", "date_paid", "notes"
    ) == [
        "2026-01-10 | None | 2026-01-15 | 50.0% credit — Account Manager",
        "2026-01-15 | 2026-03-16 | 2026-03-31 | 50.0% credit — Agreement/Job Order",
        "2026-02-05 | None | 2026-02-15 | 100.0% credit — Agreement/Job Order",
        "None | None | 2026-01-31 | Plan",
        "None | None | None | 100.0% credit — Agreement/Job Order",
    ]


def test_commission_accrual(spark, source):
    monthly_accruals = format_rows(compute_commission_accruals(spark, source))
    assert len(monthly_accruals) == 12
    assert monthly_accruals[:4] == [
        "Ana | 2026-01-31 | 0.00 | 170.00 | 0.00 | 170.00",
        "Ana | 2026-02-28 | 170.00 | 0.00 | 120.00 | 50.00",
        "Ana | 2026-03-31 | 50.00 | 0.00 | 50.00 | 0.00",
        "Ana | 2026-04-30 | 0.00 | 0.00 | 0.00 | 0.00",
    ]


def test_commission_method_comparison(spark, source):
    assert format_rows(compare_commission_methods(spark, source)) == [
        "Ana | 1000.00 | 170.00 | 90.00 | 80.00",
        "Ben | 500.01 | 0.00 | 0.00 | 0.00",
    ]


def test_deal_margin(spark, source):
    assert format_rows(compute_deal_margins(spark, source)) == [
        "1 | A | Acme | 1000.01 | 50.00 | 10.00 | 1 | 940.01",
        "2 | B | Acme | 399.99 | 120.00 | 8.00 | 0 | 271.99",
        "3 | C | None | 100.00 | 0.00 | 0.00 | 1 | 100.00",
        "4 | D | None | 300.00 | 0.00 | 0.00 | 0 | 300.00",
    ]


def test_payment_reconciliation(spark, source):
    assert format_rows(reconcile_payments(spark, source)) == [
        "A | Ana | matched | 500.01 | 3 | 2026-02-09 | 2026-03-16",
        "A | Ben | unpaid | 500.01 | 0 | None | None",
        "B | Ana | unpaid | 399.99 | 0 | None | None",
        "C | Ana | unpaid | 100.00 | 0 | None | None",
        "D | Dee | not_credited | None | 1 | 2026-02-27 | 2026-02-27",
        "None | None | unknown_job | None | 1 | None | None",
        "old | Ana | matched | 50.00 | 1 | 2026-01-31 | 2026-01-31",
        "unpriced | Ana | unknown_job | None | 1 | 2026-04-01 | 2026-04-01",
    ]


def test_receivables_roll_forward(spark, source):
    balances_df = build_receivables_roll_forward(spark, source).filter(
        "month_end <= '2026-03-31'"
    )
    assert format_rows(balances_df) == [
        "Acme | 2026-01-31 | 50.00 | 1400.00 | 50.00 | 1400.00",
        "Acme | 2026-02-28 | 1400.00 | 0.00 | 1000.01 | 399.99",
        "Acme | 2026-03-31 | 399.99 | 0.00 | 0.00 | 399.99",
        "None | 2026-01-31 | 0.00 | 0.00 | 0.00 | 0.00",
        "None | 2026-02-28 | 0.00 | 0.00 | 0.00 | 0.00",
        "None | 2026-03-31 | 0.00 | 300.00 | 300.00 | 0.00",
    ]


def test_client_payment_behavior(spark, source):
    # Acme pays one invoice on its due date, after 30 days, and one a day late.
    assert format_rows(summarize_client_payment_behavior(spark, source)) == [
        "Acme | 3 | 2 | 1 | 30.5 | 30 | 31",
        "None | 1 | 1 | 0 | -2.0 | -2 | -2",
    ]
