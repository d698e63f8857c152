"""Tests for staging, the sales fact table and the mart build, with hand-calculated results."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from splitbook.plans.marts.build import build_commission_marts
from splitbook.plans.marts.fact import (
    backfill_fact_by_year,
    commission_summary,
    fact_commission_payout,
    invoice_detail,
)
from splitbook.plans.marts.quality import quality_failures, build_quality_report
from splitbook.plans.staging.views import stage_form_activity, stage_form_response
from splitbook.sources.schemas import SchemaError
from splitbook.sources.tables import read_table
from tests.support import (
    assert_tables_equal,
    deal,
    recording_intermediates,
    rule,
    format_rows,
)

DEALS = [
    deal("J100", "18000", "2026-01-19"),
    # A correction that splits the deal among four recruiters.
    deal(
        "J100",
        "100000",
        "2026-01-19",
        form_timestamp="2026-01-07 09:00:00",
        billing_percentage_rate="0.2",
        agreement_job_order_percentage="0.25",
        account_manager_percentage="0.25",
        account_manager_recruiter="Ana",
        working_candidate_percentage_="0.25",
        working_candidate_recruiter="Ben",
        candidate_ownership_percentage_="12.5%",
        candidate_ownership_recruiter="Cy",
        researcher_percentage="0.125",
        researcher_recruiter="Dee",
    ),
    # The fee is 20000.025, so both halves round down and the total rounds up.
    deal(
        "J101",
        "80000.10",
        billing_percentage_rate="0.25",
        offer_signature_date="2026-01-19",
        reference_date_for_terms="Offer Signature Date",
        invoice_payment_terms="Due on receipt",
        agreement_job_order_percentage="0.5",
        account_manager_percentage="0.5",
        account_manager_recruiter="Ben",
    ),
    # Half of the credit has a blank recruiter name.
    deal(
        "J102",
        "10000",
        "2026-03-02",
        invoice_payment_terms="Net45",
        agreement_job_order_percentage="0.5",
        account_manager_percentage="0.5",
        account_manager_recruiter="  ",
    ),
    deal(
        "J103",
        "6000",
        reference_date_for_terms="Other",
        agreement_job_order_recruiter="Ben",
    ),
    # A correction moves this deal to the previous year.
    deal("J104", "14000"),
    deal("J104", "14000", offer_signature_date="2025-12-30"),
    deal("J105", None, agreement_job_order_recruiter="Cy"),
]
STAFF = [
    rule(name, primary_employee_email=f"{name}@example.com")
    for name in ("Ana", "Ben", "Cy")
]


@pytest.fixture
def source(sheets):
    return sheets(form_response=DEALS, config_commission_relationship=STAFF)


@pytest.fixture
def cy_listed_twice(sheets):
    return sheets(
        form_response=DEALS, config_commission_relationship=[*STAFF, STAFF[-1]]
    )


def test_staging_numbers_rows_then_deduplicates_then_filters_by_year(spark, source):
    assert format_rows(stage_form_response(spark, source), "source_row_number") == list(
        "23458"
    )
    stage_form_response(spark, source, year=2025)
    view_df = spark.sql(
        "select job_order_number, source_row_number from stage_form_response"
    )
    assert format_rows(view_df) == ["J104 | 7"]


def test_recipients_are_numbered_before_exclusive_cutoff_filter(spark, sheets):
    recipients_by_timestamp = {
        "2026-01-01 00:00:00": "Ana,Ben",
        None: "Cy",
        "2026-01-02 00:00:00": None,
        "2026-01-01 00:00:01": " Dee\t,,Dee,",
    }
    source = sheets(
        form_activity=[
            {"form_timestamp": timestamp, "activity_bonus_recipient_s__": names}
            for timestamp, names in recipients_by_timestamp.items()
        ]
    )
    columns = ("source_row_number", "activity_bonus_recipient")
    assert format_rows(stage_form_activity(spark, source), *columns) == [
        "4 | Dee",
        "5 | ",
        "6 | Dee",
        "7 | ",
    ]
    assert (
        stage_form_activity(spark, source, cutoff=datetime(2025, 12, 31)).count() == 6
    )


def test_invoice_detail_has_one_row_per_active_role(spark, source):
    columns = (
        "job_order_number",
        "recruiter_email",
        "split_description",
        "is_valid_split",
    )
    assert format_rows(invoice_detail(spark, source), *columns) == [
        "J100 | Ana@example.com | 25.0% credit — Account Manager | True",
        "J100 | Ana@example.com | 25.0% credit — Agreement/Job Order | True",
        "J100 | Ben@example.com | 25.0% credit — Working Candidate | True",
        "J100 | Cy@example.com | 12.5% credit — Candidate Ownership | True",
        "J100 | None | 12.5% credit — Researcher | True",
        "J101 | Ana@example.com | 50.0% credit — Agreement/Job Order | True",
        "J101 | Ben@example.com | 50.0% credit — Account Manager | True",
        "J102 | Ana@example.com | 50.0% credit — Agreement/Job Order | False",
        "J103 | Ben@example.com | 100.0% credit — Agreement/Job Order | True",
    ]


def test_fact_has_one_row_per_invoice_and_recruiter(spark, source, target):
    fact_df = fact_commission_payout(spark, source, target=target)
    invoice_cols = ("recruiter_name", "job_order_number", "inv_date", "inv_due_date")
    amount_cols = ("commissionable_sales", "invoice_split_commissions_amount")
    assert format_rows(
        fact_df, *invoice_cols, *amount_cols, "total_sales_ytd", "total_commission_ytd"
    ) == [
        "Ana | J100 | 2026-01-19 | 2026-02-18 | 20000.00 | 10000.00 | 40000.03 | 20000.01",
        "Ana | J101 | 2026-01-19 | None | 20000.03 | 10000.01 | 40000.03 | 20000.01",
        "Ana | J102 | 2026-03-02 | None | 10000.00 | 5000.00 | 50000.03 | 25000.01",
        "Ben | J100 | 2026-01-19 | 2026-02-18 | 20000.00 | 5000.00 | 46000.03 | 21000.01",
        "Ben | J101 | 2026-01-19 | None | 20000.03 | 10000.01 | 46000.03 | 21000.01",
        "Ben | J103 | None | None | 6000.00 | 6000.00 | 6000.00 | 6000.00",
        "Cy | J100 | 2026-01-19 | 2026-02-18 | 20000.00 | 2500.00 | 20000.00 | 2500.00",
        "Dee | J100 | 2026-01-19 | 2026-02-18 | 20000.00 | 2500.00 | 20000.00 | 2500.00",
    ]
    row = fact_df.filter("job_order_number = 'J100' and recruiter_name = 'Ana'").first()
    assert row.commission_pk == "6eb0b01f2a66e60ca8f9518b60f7aedc"
    assert (
        row.notes
        == "25.0% credit — Agreement/Job Order | 25.0% credit — Account Manager"
    )
    assert_tables_equal(read_table(spark, target, "fact_commission_payout"), fact_df)


def test_duplicate_relationship_row_doubles_credit_unless_deduplicated(
    spark, cy_listed_twice
):
    def get_cy_credit(**options):
        summary_df = commission_summary(spark, cy_listed_twice, **options)
        return format_rows(
            summary_df.filter("recruiter_name = 'Cy'"),
            "invoice_split_commissions_amount",
        )

    assert get_cy_credit() == ["5000.00"]
    assert get_cy_credit(dedupe=True) == ["2500.00"]
    detail_df = invoice_detail(spark, cy_listed_twice).filter(
        "job_order_number = 'J100'"
    )
    assert format_rows(detail_df, "is_valid_split") == ["False"] * 6


def test_intermediate_storage_does_not_grow_with_relationship_rows(spark, sheets):
    def measure_intermediate_bytes(rule_count):
        deals = [deal(str(job)) for job in range(200)]
        source = sheets(
            form_response=deals,
            config_commission_relationship=[rule("Ana")] * rule_count,
        )
        with recording_intermediates(spark) as intermediates:
            assert (
                commission_summary(spark, source).first().notes.count("credit")
                == rule_count
            )
        return sum(
            file.row_group(0).total_byte_size
            for file in intermediates["reported_credits"]
        )

    assert measure_intermediate_bytes(3000) < 1.1 * measure_intermediate_bytes(1)


def test_quality_checks_detect_duplicate_credit(spark, cy_listed_twice):
    report_df = build_quality_report(spark, cy_listed_twice)
    assert report_df.count() == 24
    assert format_rows(report_df.filter("not passed")) == [
        "invoice_detail | invoice_detail_pk | unique | 1 | False"
    ]
    assert format_rows(
        quality_failures(spark, cy_listed_twice), "model", "occurrences"
    ) == ["invoice_detail | 2"]


def test_build_overwrites_previous_output(spark, source, target):
    build_commission_marts(spark, source, target=target, year=2025)
    fact_dir = Path(target, "fact_commission_payout.parquet")
    assert pq.read_table(fact_dir).num_rows == 1
    # Simulate a corrupt part file left by an interrupted build.
    (fact_dir / "part-99999.parquet").write_text("cut short")

    summary_df = build_commission_marts(spark, source, target=target)
    assert format_rows(summary_df.filter("layer != 'staging'")) == [
        "commission_summary | intermediate | ephemeral | 8 | 2 | 0",
        "dim_date | marts | table | 1096 | 2 | 0",
        "fact_commission_payout | marts | table | 8 | 3 | 0",
        "invoice_detail | intermediate | ephemeral | 9 | 3 | 0",
    ]
    fact_df = read_table(spark, target, "fact_commission_payout")
    assert_tables_equal(fact_df, commission_summary(spark, source))
    for view in summary_df.filter("materialization = 'view'").collect():
        assert spark.table(view.model).count() == view.row_count


def test_build_writes_nothing_if_column_is_missing(spark, source, target):
    draws_path = Path(source, "config_draw.parquet")
    pq.write_table(pq.read_table(draws_path).drop_columns("draw_max"), draws_path)
    with pytest.raises(SchemaError, match="config_draw.*draw_max"):
        build_commission_marts(spark, source, target=target)
    assert not Path(target).exists()


def test_single_year_backfill_preserves_other_partitions(spark, sheets, target):
    def make_signed_deal(year, fee):
        return deal(f"J{year}", fee, offer_signature_date=f"{year}-03-01")

    def backfill(deals, **options):
        fact_df = backfill_fact_by_year(
            spark, sheets(form_response=deals), target=target, **options
        )
        return format_rows(fact_df, "reporting_year", "total_sales_ytd")

    initial_deals = [
        make_signed_deal(2024, "1"),
        make_signed_deal(2025, "2"),
        make_signed_deal(2026, "3"),
    ]
    assert backfill(initial_deals) == ["2024 | 1.00", "2025 | 2.00", "2026 | 3.00"]
    updated_deals = [make_signed_deal(2025, "20"), make_signed_deal(2026, "30")]
    assert backfill(updated_deals, year=2025) == [
        "2024 | 1.00",
        "2025 | 20.00",
        "2026 | 3.00",
    ]
    assert backfill(updated_deals, year=2024) == ["2025 | 20.00", "2026 | 3.00"]
    assert Path(target, "fact_by_year.parquet", "reporting_year=2026").is_dir()
