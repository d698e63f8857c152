"""Test billing, plan audits and payroll funding on synthetic data with hand-calculated results."""

from datetime import date

from splitbook.plans.audits.plan_sheets import (
    audit_backdated_plans,
    build_employee_directory,
    audit_plan_rows,
)
from splitbook.plans.payouts.funding import (
    compute_draw_exposure,
    compute_payroll_cash_coverage,
)
from splitbook.plans.receivables.billing import build_invoice_dispatch
from tests.support import deal, draw, receipt, rule, format_rows, tier


def test_invoice_dispatch_uses_form_recipient_and_shows_salary_only_on_request(
    spark, sheets
):
    deals = [
        deal(
            "A",
            "80000",
            billing_percentage_rate="0.225",
            remit_client_billing_=" ap@acme.example\t",
            include_fee_calculation=" yes",
            new_client_needing_w9_="Yes",
        ),
        deal("B", remit_client_billing_="Portal", include_fee_calculation="Not sure"),
        deal("C", client_billing_address="1 Main St", include_fee_calculation="Yes"),
        deal("D", "0", None, client_name=" ", invoice_payment_terms="Net30"),
    ]
    result = build_invoice_dispatch(spark, sheets(form_response=deals))
    unblocked = result.filter("blockers = ''")
    assert format_rows(
        unblocked, "channel", "send_to", "attach_tax_form", "fee_calculation"
    ) == [
        "email | ap@acme.example | True | 22.5% of 80000.00",
        "instructions | Portal | False | None",
        "post | 1 Main St | False | 100% of 1000.00",
    ]
    assert format_rows(result.filter("job_order_number = 'D'"), "blockers") == [
        "no_client,no_recipient,nothing_to_bill,no_invoice_date,unreadable_terms"
    ]


def test_invoice_dispatch_resolves_billing_address_reference(spark, sheets):
    by_post = {"remit_client_billing_": "MAIL TO THE BILLING  ADDRESS "}
    addresses = {"A": "1 Main St ", "B": " ", "C": None}
    deals = [
        deal(job, client_billing_address=text, **by_post)
        for job, text in addresses.items()
    ]
    result = build_invoice_dispatch(spark, sheets(form_response=deals))
    assert format_rows(
        result, "job_order_number", "channel", "send_to", "blockers"
    ) == [
        "A | post | 1 Main St | ",
        "B | None | None | no_recipient",
        "C | None | None | no_recipient",
    ]


def test_plan_audit_returns_one_row_per_issue(spark, sheets):
    source = sheets(
        config_commission=[tier("0", None, "0.1"), tier("500", "500", "10")],
        config_commission_relationship=[
            rule("Ana"),
            rule("Ben", secondary_employee_name="Ben"),
        ],
        config_draw=[draw(draw_end_date="2025-12-31", draw_max="5", balance_owed="6")],
    )
    assert format_rows(
        audit_plan_rows(spark, source), "source_table", "source_order", "issue"
    ) == [
        "config_commission | 2 | empty_range",
        "config_commission | 2 | rate_out_of_range",
        "config_commission_relationship | 2 | no_rate",
        "config_commission_relationship | 2 | own_secondary",
        "config_draw | 1 | debt_above_cap",
        "config_draw | 1 | ends_before_start",
        "config_draw | 1 | no_effective_date",
    ]


def test_employee_directory_reports_changed_and_shared_emails(spark, sheets):
    source = sheets(
        config_commission=[tier("0", None, "0.1", employee_email="old@agency.example")],
        config_commission_relationship=[
            rule(
                "Ana",
                primary_employee_email=" ANA@agency.example",
                effective_from="2026-01-01",
            ),
            rule("Ana", primary_employee_email="", effective_from="2026-02-01"),
            rule("Anna", primary_employee_email="ana@agency.example"),
            rule("Ben"),
            rule(" ", primary_employee_email="ana@agency.example"),
        ],
    )
    assert format_rows(build_employee_directory(spark, source)) == [
        "Ana | 0 | 1 | 2 | 0 | 0 | ana@agency.example | 2 | 2",
        "Anna | 0 | 0 | 1 | 0 | 0 | ana@agency.example | 1 | 2",
        "Ben | 0 | 0 | 1 | 0 | 0 | None | 0 | 0",
    ]


def test_employee_directory_includes_secondary_employees_and_excludes_future_emails(
    spark, sheets
):
    ben = {
        "secondary_employee_name": "Ben",
        "secondary__employee_email": "team@agency.example",
    }
    source = sheets(
        config_commission_relationship=[
            rule("Ana", primary_employee_email="team@agency.example", **ben),
            rule(
                "Ana",
                primary_employee_email="next@agency.example",
                effective_from="2027-01-01",
            ),
        ]
    )
    assert format_rows(build_employee_directory(spark, source)) == [
        "Ana | 0 | 0 | 2 | 0 | 0 | team@agency.example | 1 | 2",
        "Ben | 0 | 0 | 0 | 0 | 1 | team@agency.example | 1 | 2",
    ]
    next_year = build_employee_directory(spark, source, as_of=date(2027, 1, 1))
    assert format_rows(next_year, "employee_email") == [
        "next@agency.example",
        "team@agency.example",
    ]


def test_backdated_plan_audit_counts_pay_runs_and_sales_until_entered_or_superseded(
    spark, sheets
):
    effective = [
        "2026-01-10",
        "2026-01-10",
        "2026-02-01",
        "2026-03-01",
        "2026-04-01",
        "2026-05-02",
    ]
    entered = [
        "2026-06-01",
        "2026-01-31 23:59:59",
        "2026-08-01",
        "2026-03-01 09:00",
        None,
    ]
    fees = {
        "2026-01-09": 1,
        "2026-01-10": 20,
        "2026-01-30": -300,
        "2026-01-31": 4,
        "2026-02-28": 5,
    }
    source = sheets(
        form_response=[
            deal(day, fee, day, offer_signature_date=None) for day, fee in fees.items()
        ]
        + [deal("undated", day=None)],
        config_commission=[
            tier("0", None, "0.1", effective_from=day) for day in effective
        ],
        config_commission_log=[
            {"entered_at": timestamp} for timestamp in [*entered, "2026-05-03"]
        ],
        config_draw=[draw(effective_from="2026-01-01")],
    )
    assert format_rows(audit_backdated_plans(spark, source).drop("employee_name")) == [
        "config_commission | 2026-01-10 | 2026-01-31 | 2026-01-30 | 1 | 2 | -280.00",
        "config_commission | 2026-02-01 | 2026-08-01 | 2026-02-28 | 2 | 1 | 5.00",
        "config_commission | 2026-05-02 | 2026-05-03 | 2026-05-02 | 0 | 0 | 0.00",
    ]


def test_draw_is_paid_while_commission_is_on_hold(spark, sheets):
    source = sheets(
        form_response=[deal("A", "1500")],
        form_payment=[receipt("A", "2026-01-20"), receipt("A", "2026-02-02")],
        config_commission=[tier(None, None, "0.1")],
        config_commission_relationship=[rule("Ana", commission_hold_days=25)],
        config_draw=[draw(draw_end_date="2026-02-15")],
    )
    assert format_rows(
        compute_draw_exposure(spark, source, as_of=date(2026, 2, 1))
    ) == ["Ana | 2026-01-31 | 200.00 | 0.00 | 200.00 | 150.00 | 50.00"]
    cycles = format_rows(compute_payroll_cash_coverage(spark, source))
    assert len(cycles) == 24
    assert cycles[:4] == [
        "2026-01-15 | 0.00 | 100.00 | -100.00 | -100.00 | 0.00 | 0.00",
        "2026-01-31 | 1500.00 | 100.00 | 1400.00 | 1300.00 | 0.00 | 0.00",
        "2026-02-15 | 0.00 | 100.00 | -100.00 | 1200.00 | 0.00 | 0.00",
        "2026-02-28 | 0.00 | 0.00 | 0.00 | 1200.00 | 0.00 | 0.00",
    ]


def test_draw_exposure_reports_all_balances_using_draw_effective_at_close(
    spark, sheets
):
    last_year = {"draw_start_date": "2025-01-01", "draw_end_date": "2025-12-31"}
    source = sheets(
        form_response=[deal("A", "1500", agreement_job_order_recruiter="Cy")],
        form_payment=[receipt("A", "2026-07-01", "Cy")],
        config_commission=[tier(None, None, "0.1", employee_name="Cy")],
        config_draw=[
            draw("Ana", balance_owed="5000", **last_year),
            draw("Ben", effective_from="2026-01-01"),
            draw("Ben", effective_from="2026-09-01", draw_start_date="2026-09-01"),
            draw("Cy", balance_owed="80"),
            draw("Dee", effective_from="2026-07-01", balance_owed="9"),
            draw("Eli", draw_start_date=None),
        ],
    )
    assert format_rows(compute_draw_exposure(spark, source)) == [
        "Ana | None | 0.00 | 0.00 | 5000.00 | 0.00 | 5000.00",
        "Ben | 2026-06-30 | 1200.00 | 0.00 | 1200.00 | 0.00 | 1200.00",
        "Cy | 2026-06-30 | 1100.00 | 50.00 | 1130.00 | 0.00 | 1130.00",
        "Eli | None | 0.00 | 0.00 | 0.00 | 0.00 | 0.00",
    ]


def test_payroll_cash_coverage_includes_deals_from_other_years(spark, sheets):
    source = sheets(
        form_response=[
            deal("old", "9000", "2025-12-22", offer_signature_date="2025-12-20"),
            deal("unsigned", "70", offer_signature_date=None),
            deal("new", "1000"),
        ],
        form_payment=[receipt(job, "2026-01-12") for job in ("old", "unsigned", "new")],
        config_commission=[tier("0", "5000", "0.1"), tier("5000", None, "0.2")],
        config_commission_relationship=[
            rule("Ana", secondary_employee_name="Ben", commission_rate="0.01")
        ],
    )
    # The 2025 deal earns 20% + 1%. Running sales reset yearly, so the 2026 deal earns 10% + 1%.
    assert format_rows(compute_payroll_cash_coverage(spark, source))[:2] == [
        "2026-01-15 | 10070.00 | 2000.00 | 8070.00 | 8070.00 | 9070.00 | 1890.00",
        "2026-01-31 | 0.00 | 0.00 | 0.00 | 8070.00 | 0.00 | 0.00",
    ]
