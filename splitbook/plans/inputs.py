"""Input readers shared across jobs."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitbook.functions import ColumnOrName
from splitbook.functions.dates import is_null_or_on_or_before
from splitbook.models.bonuses import (
    activity_bonuses,
    activity_mentions,
    threshold_bonuses,
)
from splitbook.models.credits import current_credits
from splitbook.models.invoices import current_invoices
from splitbook.models.ledger import payable_commissions, payout_events
from splitbook.models.staging import clean_form_payment, clean_relationships
from splitbook.models.tiers import RateTable
from splitbook.operators.joins import union_by_name
from splitbook.session import map_concurrently, run_concurrently
from splitbook.sources.tables import read_source
from splitbook.sources.workspace import materialize

PLAN_SHEETS = (
    "config_bonus",
    "config_commission",
    "config_commission_relationship",
    "config_draw",
)
# Credit columns required to compute payouts.
CREDIT_COLUMNS = (
    "source_order",
    "recruiter_name",
    "job_order_number",
    "inv_date",
    "credited_amount",
)


def read_invoices(
    spark: SparkSession, source: str, year: int | None = None
) -> DataFrame:
    """Read the current invoice for each job, optionally filtered to one reporting year."""
    return current_invoices(read_source(spark, source, "form_response"), year)


def read_credits(
    spark: SparkSession, source: str, year: int | None = None
) -> DataFrame:
    """Read each recruiter's credited share of the current invoices."""
    return current_credits(read_source(spark, source, "form_response"), year)


def materialize_credits(
    spark: SparkSession, source: str, year: int, *more: ColumnOrName
) -> DataFrame:
    """Materialize the year's credits with `CREDIT_COLUMNS` and any extra columns in `more`.

    Avoids recomputation in jobs that read the credits more than once.
    """
    return materialize(
        read_credits(spark, source, year).select(*CREDIT_COLUMNS, *more), "credits"
    )


def read_receipts(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Read and clean the payment form, excluding receipts dated after `as_of` if given."""
    receipts = clean_form_payment(read_source(spark, source, "form_payment"))
    return receipts.filter(is_null_or_on_or_before("payment_received_date", as_of))


def read_plan_sheet(
    spark: SparkSession, source: str, sheet: str, as_of: date | None = None
) -> DataFrame:
    """Read a raw plan sheet, excluding versions that take effect after `as_of` if given."""
    return read_source(spark, source, sheet).filter(
        is_null_or_on_or_before("effective_from", as_of)
    )


def read_relationships(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Read and clean the relationship sheet."""
    sheet = read_plan_sheet(spark, source, "config_commission_relationship", as_of)
    return clean_relationships(sheet)


def read_plan_rows(spark: SparkSession, source: str) -> DataFrame:
    """Union all four plan sheets by column name, tagging each row with its `source_table`.

    The relationship sheet's primary employee columns become `employee_name` and `employee_email`.
    """
    column_renames = {
        "primary_employee__name": "employee_name",
        "primary_employee_email": "employee_email",
    }
    sheets = map_concurrently(
        spark, lambda sheet: read_source(spark, source, sheet), PLAN_SHEETS
    )
    return union_by_name(
        df.withColumnsRenamed(column_renames).withColumn("source_table", F.lit(sheet))
        for sheet, df in sheets.items()
    )


def read_rates(
    spark: SparkSession, source: str, as_of: date | None = None
) -> RateTable:
    """Load the tier sheet as a `RateTable` for looking up commission rates on credits."""
    return RateTable(read_plan_sheet(spark, source, "config_commission", as_of))


def prepare_credits_and_rates(
    spark: SparkSession, source: str, year: int
) -> tuple[DataFrame, RateTable]:
    """Run `materialize_credits` and `read_rates` concurrently and return both results."""
    credits, rates = run_concurrently(
        spark,
        lambda: materialize_credits(spark, source, year),
        lambda: read_rates(spark, source),
    )
    return credits, rates


def read_commissions(
    spark: SparkSession,
    source: str,
    year: int,
    *more: ColumnOrName,
    as_of: date | None = None,
) -> DataFrame:
    """Return the credits from `materialize_credits` with their commissions and pay dates."""
    credits, rules = run_concurrently(
        spark,
        lambda: materialize_credits(spark, source, year, *more),
        lambda: read_commission_rules(spark, source, as_of),
    )
    return payable_commissions(credits, *rules)


def read_payouts(
    spark: SparkSession,
    source: str,
    year: int,
    cutoff: datetime,
    *more: ColumnOrName,
    as_of: date | None = None,
) -> DataFrame:
    """Return commissions on the year's credits and all bonuses. `more` adds extra credit columns."""
    credits, rules, bonus_plans, activity = run_concurrently(
        spark,
        lambda: materialize_credits(spark, source, year, "is_valid_split", *more),
        lambda: read_commission_rules(spark, source, as_of),
        lambda: read_plan_sheet(spark, source, "config_bonus", as_of),
        lambda: read_source(spark, source, "form_activity"),
    )
    payout_dfs = run_concurrently(
        spark,
        lambda: payable_commissions(credits, *rules),
        lambda: activity_bonuses(activity_mentions(activity, cutoff), bonus_plans),
        lambda: threshold_bonuses(credits, bonus_plans),
    )
    return payout_events(*payout_dfs)


def read_commission_rules(
    spark: SparkSession, source: str, as_of: date | None = None
) -> list:
    """Read the rates, relationships and receipts required by `payable_commissions`."""
    return run_concurrently(
        spark,
        lambda: read_rates(spark, source, as_of),
        lambda: read_relationships(spark, source, as_of),
        lambda: read_receipts(spark, source, as_of),
    )
