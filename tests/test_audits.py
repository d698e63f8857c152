"""Test each audit on small synthetic inputs with hand-calculated expected results."""

from splitbook.plans.audits.credits import (
    audit_duplicate_credits,
    audit_invalid_splits,
    suggest_recruiter_names,
    reconcile_credit_rounding,
    audit_submission_status,
)
from splitbook.plans.audits.invoices import (
    find_duplicate_placements,
    find_salary_outliers,
)
from splitbook.plans.audits.payouts import (
    find_commissions_paid_before_collection,
    find_unpaid_activity_bonuses,
    audit_unrated_credits,
)
from splitbook.plans.audits.sheets import (
    audit_form_text_parsing,
    find_duplicate_sheet_rows,
    profile_source_columns,
    audit_tier_schedules,
)
from tests.support import (
    deal,
    activity_row,
    plan,
    receipt,
    rule,
    shared_deal,
    format_rows,
    tier,
)


def test_audit_submission_status(spark, sheets):
    deals = [
        deal("A"),
        deal("A", form_timestamp=None),
        deal(None),
        deal(None, None, offer_signature_date=None),
        deal("B", None, offer_signature_date="2027-01-01"),
        deal("C", None, offer_signature_date="2026-12-31"),
        deal("D", agreement_job_order_percentage="0"),
    ]
    assert format_rows(audit_submission_status(spark, sheets(form_response=deals))) == [
        "1 | A | 1 | credited",
        "2 | A | 1 | superseded",
        "3 | None | 4 | superseded",
        "4 | None | 4 | no_signature_date",
        "5 | B | 5 | other_year",
        "6 | C | 6 | unpriced",
        "7 | D | 7 | no_active_role",
    ]


def test_audit_invalid_splits(spark, sheets):
    deals = [
        shared_deal("sound", "1000", "Ana", "Ben"),
        deal("A", agreement_job_order_percentage="0.9999"),
        shared_deal("B", "1000", "Ana", "\t"),
        deal(
            "C",
            candidate_ownership_percentage_="25%",
            candidate_ownership_recruiter="Ben",
        ),
        deal("D", agreement_job_order_percentage=None),
    ]
    result = audit_invalid_splits(spark, sheets(form_response=deals))
    assert format_rows(
        result.drop("source_order", "client_name", "invoice_amount")
    ) == [
        "A | 0.999900 | 0.000000 | under | -0.10",
        "B | 0.500000 | 0.500000 | under | -500.00",
        "C | 1.250000 | 0.000000 | over | 250.00",
        "D | 0.000000 | 0.000000 | no_active_role | -1000.00",
    ]


def test_audit_duplicate_credits(spark, sheets):
    ana_rule = rule("Ana", primary_employee_email="ana@agency.example")
    source = sheets(
        form_response=[shared_deal("A", "0.01", "Ana", "Ben"), deal("B", "100", None)],
        config_commission_relationship=[
            ana_rule,
            ana_rule,
            *map(rule, ["Ana", "Ben", "Cy", "Cy"]),
        ],
    )
    # A 0.005 credit rounds to 0.01, but three of them sum to 0.015, which rounds to 0.02.
    assert format_rows(audit_duplicate_credits(spark, source)) == [
        "Ana | 3 | 1 | 2 | 100.01 | 300.02 | 200.01"
    ]


def test_reconcile_credit_rounding(spark, sheets):
    fees = {"even": "10", "odd": "10.01", None: "-10.01"}
    deals = [shared_deal(job, fee, "Ana", "Ben") for job, fee in fees.items()]
    deals += [
        shared_deal("alone", "10.01", "Ana", "Ana"),
        shared_deal("half", "10.01", "Ana", ""),
    ]
    assert format_rows(
        reconcile_credit_rounding(spark, sheets(form_response=deals))
    ) == [
        "2 | odd | 10.01 | 2 | 10.02 | 0.01",
        "3 | None | -10.01 | 2 | -10.02 | -0.01",
    ]


def test_suggest_recruiter_names(spark, sheets):
    raw_names = ["Zoé Ray", "ZOÉ  ray ", "Zoe Roy", "Zae Rob", "Ana Lu", "Ana Lu"]
    source = sheets(
        form_response=[
            deal(str(job), agreement_job_order_recruiter=name)
            for job, name in enumerate(raw_names)
        ],
        config_commission_relationship=map(
            rule, ["Zoé Ray", "Ana Lo", "Ana Li", " ", None]
        ),
    )
    assert format_rows(suggest_recruiter_names(spark, source)) == [
        "Ana Lu | 2 | 2000.00 | Ana Li | 1",
        "ZOÉ  ray  | 1 | 1000.00 | Zoé Ray | 0",
        "Zae Rob | 1 | 1000.00 | None | None",
        "Zoe Roy | 1 | 1000.00 | Zoé Ray | 2",
    ]


def test_find_duplicate_placements(spark, sheets):
    signed = {
        "A": "2026-01-01",
        "B": "2026-01-31",
        "C": "2026-03-03",
        "D": "2026-03-03",
        "E": None,
    }
    deals = [
        deal(job, candidate_name="Kim Yu", offer_signature_date=signed[job])
        for job in signed
    ]
    deals[1] |= {"candidate_name": " KIM  YU", "client_name": "acme"}
    deals += [deal("nameless"), deal("nameless too")]
    assert format_rows(
        find_duplicate_placements(spark, sheets(form_response=deals))
    ) == [
        "2 | B | acme |  KIM  YU | 1000.00 | 1 | A | 30",
        "4 | D | Acme | Kim Yu | 1000.00 | 3 | C | 0",
    ]


def test_find_salary_outliers(spark, sheets):
    salaries = [
        "99.99",
        "100",
        "200",
        "250",
        "300",
        "310",
        "320",
        "330",
        "900",
        "900.01",
    ]
    salaries_by_title = {" Welder": salaries, "Cook": salaries[1:], None: salaries}
    deals = [
        deal(f"{title} {salary}", salary, position_title=title)
        for title, title_salaries in salaries_by_title.items()
        for salary in title_salaries
    ]
    result = find_salary_outliers(spark, sheets(form_response=deals)).drop(
        "job_order_number"
    )
    assert format_rows(result) == [
        "1 | welder | 99.99 | 300.00 | 10 | low",
        "10 | welder | 900.01 | 300.00 | 10 | high",
    ]


def test_audit_unrated_credits(spark, sheets):
    source = sheets(
        form_response=[
            deal("A", "10", None),
            deal("B", "20", "2026-01-31"),
            deal("rated", "69.99", "2026-02-01"),
            deal("C", "0.01", "2026-02-02"),
            deal("D", "5", agreement_job_order_recruiter="Ben"),
        ],
        config_commission=[tier("0", "100", "0.1", effective_from="2026-02-01")],
    )
    assert format_rows(audit_unrated_credits(spark, source).drop("last_inv_date")) == [
        "Ana | no_invoice_date | 1 | 10.00 | None",
        "Ana | no_rate_at_level | 1 | 0.01 | 2026-02-02",
        "Ana | schedule_starts_later | 1 | 20.00 | 2026-01-31",
        "Ben | no_schedule | 1 | 5.00 | 2026-01-10",
    ]


def test_find_unpaid_activity_bonuses(spark, sheets):
    source = sheets(
        form_activity=[
            activity_row("Ana,Ana;Ben,", "2026-02-01"),
            activity_row("Ana, Ana", "2026-03-31"),
            activity_row("Cy", None),
        ],
        config_bonus=[plan(None, "50", bonus_end_date="2026-02-01")],
    )
    assert format_rows(find_unpaid_activity_bonuses(spark, source)) == [
        "Ana | 2026-03-01 | 2 | no_plan_for_month",
        "Ana;Ben | 2026-02-01 | 1 | unknown_name",
    ]


def test_commissions_paid_before_collection_ignore_receipts_after_cutoff(spark, sheets):
    def run_audit(*receipts):
        source = sheets(
            form_response=[
                deal("A"),
                deal("B"),
                deal("C", day="2026-07-01"),
                deal("D", day=None),
            ],
            config_commission=[tier(None, None, "0.1")],
            form_payment=[
                receipt("A", None),
                receipt("B", "2026-06-30 23:59:59"),
                *receipts,
            ],
        )
        return format_rows(find_commissions_paid_before_collection(spark, source))

    expected = ["1 | A | Acme | 1000.00 | 2026-02-09 | 1 | 100.00 | 2026-01-15"]
    assert (
        run_audit()
        == run_audit(receipt("A", "2026-07-01"), receipt("B", "2026-08-01"))
        == expected
    )


def test_audit_form_text_parsing(spark, sheets):
    deals = [
        deal("A", candidate_ownership_percentage_="12,5%"),
        deal(
            "A", candidate_ownership_percentage_="10-20%", reference_date_for_terms=None
        ),
        deal("B", invoice_payment_terms="Net30", reference_date_for_terms=""),
    ]
    assert format_rows(audit_form_text_parsing(spark, sheets(form_response=deals))) == [
        "candidate_ownership_percentage_ | 10-20% | 1 | None | None | False",
        "candidate_ownership_percentage_ | 12,5% | 1 | None | 1.250000 | True",
        "invoice_payment_terms | Net 30 | 2 | 30 | None | True",
        "invoice_payment_terms | Net30 | 1 | None | None | False",
        "reference_date_for_terms |  | 1 | None | None | False",
        "reference_date_for_terms | Work Start Date | 1 | None | None | True",
    ]


def test_audit_tier_schedules(spark, sheets):
    ranges = [("10", "20"), ("20", "40"), ("25", "30"), ("30", "35"), ("90", "50")]
    tiers = [tier(lower, higher, "0.1") for lower, higher in ranges]
    tiers += [
        tier(None, None, "0.1", employee_name="Ben"),
        tier(5, 6, None, effective_from=None),
    ]
    assert format_rows(
        audit_tier_schedules(spark, sheets(config_commission=tiers))
    ) == [
        "Ana | 2025-01-01 | 0.00 | 10.00 | gap",
        "Ana | 2025-01-01 | 25.00 | 35.00 | overlap",
        "Ana | 2025-01-01 | 40.00 | None | gap",
    ]


def test_find_duplicate_sheet_rows(spark, sheets):
    source = sheets(
        form_payment=[receipt(job, None) for job in (None, "", None, "A", "a", None)],
        config_commission_relationship=map(rule, ["Ana", "Ana ", "Ana"]),
    )
    assert format_rows(find_duplicate_sheet_rows(spark, source)) == [
        "config_commission_relationship | 3 | 1 | 2",
        "form_payment | 3 | 1 | 3",
        "form_payment | 6 | 1 | 3",
    ]


def test_profile_source_columns(spark, sheets):
    jobs = [None, "", "\N{NO-BREAK SPACE}", "A", "A", "A\t"]
    profile = profile_source_columns(
        spark, sheets(form_payment=[receipt(j, None) for j in jobs])
    )
    assert format_rows(profile.filter("row_count > 0")) == [
        "form_payment | employee__name | 6 | 0 | 1 | 6 | 0 | 0",
        "form_payment | job_order_number | 6 | 1 | 4 | 2 | 2 | 1",
        "form_payment | payment_received_date | 6 | 6 | 0 | 0 | 0 | 0",
        "form_payment | source_order | 6 | 0 | 6 | 1 | 0 | 0",
    ]
