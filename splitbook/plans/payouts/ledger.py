"""The payout ledger, commission report and commission accruals."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from splitbook.functions.money import apply_rate, credit_amount, round_money
from splitbook.models.ledger import LEDGER_COLUMNS, LEDGER_KEY
from splitbook.models.roles import role_notes
from splitbook.operators.balances import roll_forward
from splitbook.operators.checks import (
    find_null_rows,
    find_duplicate_keys,
    assert_no_violations,
)
from splitbook.periods import ACTIVITY_CUTOFF, REPORTING_YEAR
from splitbook.plans.inputs import read_commissions, read_payouts
from splitbook.session import run_concurrently
from splitbook.sources.tables import write_table
from splitbook.sources.workspace import discarding_intermediates, new_scratch_path

_REPORT_COLUMNS = (
    "event_date",
    "job_order_number",
    "client_name as company",
    "candidate_name",
    "recruiter_name",
    "inv_due_date as due_date",
    "invoice_amount",
    "split_share as deal_split_percent",
    "credited_amount as commissionable_sales",
    "running_credited as total_sales_ytd",
    "commission_percentage as comm_percent",
    "commission_amount",
    "bonus_amount",
    "date_received",
    "guarantee_period_end",
    "date_paid",
    "coalesce(role_notes, bonus_plan) as notes",
    "is_valid_split",
)


def payout_ledger(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    year: int = REPORTING_YEAR,
    cutoff: datetime = ACTIVITY_CUTOFF,
) -> DataFrame:
    """Write one row per commission or bonus with its payroll date, and return the written table.

    Raises `DataQualityError` and keeps the existing ledger if the new one has duplicate events or
    a null recruiter.
    """
    target = target or new_scratch_path(spark, "payouts")
    with discarding_intermediates(spark):
        events = read_payouts(spark, source, year, cutoff).select(*LEDGER_COLUMNS)
        return write_table(events, target, "payout_ledger", check=_check_ledger)


def _check_ledger(ledger: DataFrame) -> None:
    duplicates = find_duplicate_keys(ledger, *LEDGER_KEY)
    null_rows = find_null_rows(ledger, "recruiter_name")
    run_concurrently(
        ledger.sparkSession,
        lambda: assert_no_violations(duplicates, "each payout event occurs once"),
        lambda: assert_no_violations(null_rows, "each payout names a recruiter"),
    )


def commission_report(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    year: int = REPORTING_YEAR,
    cutoff: datetime = ACTIVITY_CUTOFF,
) -> DataFrame:
    """Write and return the annual commission report, with one line per commission or bonus.

    Raises `DataQualityError` and keeps the existing report if the amounts on a new line don't
    reconcile.
    """
    target = target or new_scratch_path(spark, "payouts")
    detail_cols = (
        "client_name",
        "candidate_name",
        "inv_due_date",
        "invoice_amount",
        "split_share",
    )
    with discarding_intermediates(spark):
        notes = role_notes().alias("role_notes")
        events = read_payouts(spark, source, year, cutoff, *detail_cols, notes)
        lines = events.selectExpr(*_REPORT_COLUMNS)
        return write_table(lines, target, "commission_report", check=_check_report)


def _check_report(report: DataFrame) -> None:
    assert_no_violations(
        report.filter(violates_report_arithmetic()), "each report line adds up"
    )


def violates_report_arithmetic() -> Column:
    """Flag report lines that violate invoice x split = sales or sales x rate = commission."""
    sales = F.col("commissionable_sales")
    share = F.col("deal_split_percent")
    # Sales come from the unrounded fee, so they and the invoice may each be off by half a cent.
    sales_diff = credit_amount(share, "invoice_amount") - sales.cast("decimal(22,2)")
    diff_half_cents = F.abs(sales_diff) * 200
    commission = round_money(apply_rate(sales, "comm_percent"))
    return (diff_half_cents > share + 1) | ~commission.eqNullSafe(
        F.col("commission_amount")
    )


def compute_commission_accruals(
    spark: SparkSession, source: str, *, year: int = REPORTING_YEAR
) -> DataFrame:
    """Compute a monthly roll-forward of each recruiter's earned but unpaid commission."""
    commissions = read_commissions(spark, source, year).dropna(
        subset="commission_amount"
    )
    monthly_balances = roll_forward(
        commissions,
        ["recruiter_name"],
        "commission_amount",
        "inv_date",
        "date_paid",
        year,
    )
    return monthly_balances.withColumnsRenamed(
        {
            "opening": "opening_liability",
            "added": "earned",
            "settled": "paid",
            "closing": "closing_liability",
        }
    )
