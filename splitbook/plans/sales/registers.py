"""Registers of current invoices and credits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitbook.models.calendar import with_calendar
from splitbook.models.credits import with_running_credit
from splitbook.models.invoices import fee_totals
from splitbook.operators.running import with_totals_to_date
from splitbook.periods import REPORTING_YEAR
from splitbook.plans.inputs import read_credits, read_invoices
from splitbook.sources.workspace import materialize


def invoice_register(spark: SparkSession, source: str) -> DataFrame:
    """Return the current invoice for each job across all years, with its amount and dates."""
    return read_invoices(spark, source).select(
        "source_order",
        "job_order_number",
        "client_name",
        "candidate_name",
        "position_title",
        "offer_signature_date",
        "invoice_amount",
        "inv_date",
        "term_days",
        "inv_due_date",
    )


def build_invoice_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate fees by invoice date and add all date dimension columns.

    Unlike a join with the stored dimension, this keeps invoices outside its date range.
    """
    dated_invoices = read_invoices(spark, source).dropna(subset="inv_date")
    return with_calendar(
        fee_totals(dated_invoices, F.col("inv_date").alias("date_day")), "date_day"
    )


def compute_credited_sales(
    spark: SparkSession, source: str, *, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return the year's credits by recruiter and invoice, with a running total per recruiter.

    Unlike the fact table, this counts each credit exactly once, so all payouts are based on it.
    """
    credits = read_credits(spark, source, year).select(
        "source_order",
        "recruiter_name",
        "job_order_number",
        "client_name",
        "candidate_name",
        "inv_date",
        "inv_due_date",
        "invoice_amount",
        "split_share",
        "credited_amount",
        "is_valid_split",
    )
    return with_running_credit(materialize(credits, "credits"))


def running_totals_yearly_reset(spark: SparkSession, source: str) -> DataFrame:
    """Compute year-to-date sales for credits across all years, resetting each 1 January.

    A recruiter's undated credits have a null year and are totaled as a separate group.
    """
    credits = read_credits(spark, source).select(
        "source_order",
        "recruiter_name",
        "inv_date",
        F.year("inv_date").alias("sales_year"),
        "invoice_amount",
        "credited_amount",
    )
    ytd_columns = {"gross_ytd": "invoice_amount", "credited_ytd": "credited_amount"}
    return with_totals_to_date(
        materialize(credits, "credits"),
        ["recruiter_name", "sales_year"],
        "inv_date",
        ytd_columns,
    )
