"""Jobs that build the sales fact table.

A recruiter with several rows in the relationship sheet is credited once per row. Pass
`dedupe=True` to use only their latest row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitbook.models.fact import role_detail, sales_fact
from splitbook.models.relationships import latest_relationships
from splitbook.models.staging import stage_responses
from splitbook.periods import REPORTING_YEAR
from splitbook.plans.inputs import read_relationships
from splitbook.sources.tables import read_source, replace_partition, write_table
from splitbook.sources.workspace import discarding_intermediates, new_scratch_path

_YEARLY_COLUMNS = (
    "commission_pk",
    "reporting_year",
    "recruiter_name",
    "job_order_number",
    "inv_date",
    "commissionable_sales",
    "invoice_split_commissions_percent",
    "invoice_split_commissions_amount",
    "total_sales_ytd",
    "total_commission_ytd",
)


def invoice_detail(
    spark: SparkSession,
    source: str,
    *,
    year: int = REPORTING_YEAR,
    dedupe: bool = False,
) -> DataFrame:
    """Split each of the year's invoices into its active credit roles."""
    return role_detail(
        _read_staged_deals(spark, source, year),
        _read_staged_relationships(spark, source, dedupe),
    )


def commission_summary(
    spark: SparkSession,
    source: str,
    *,
    year: int = REPORTING_YEAR,
    dedupe: bool = False,
) -> DataFrame:
    """Compute the year's credited sales per invoice and recruiter, with running totals.

    The result is not written to a table.
    """
    return sales_fact(
        _read_staged_deals(spark, source, year),
        _read_staged_relationships(spark, source, dedupe),
    )


def fact_commission_payout(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    year: int = REPORTING_YEAR,
    dedupe: bool = False,
) -> DataFrame:
    """Write `commission_summary` as the main fact table and return the written table."""
    with discarding_intermediates(spark):
        fact = commission_summary(spark, source, year=year, dedupe=dedupe)
        return write_table(
            fact, target or new_scratch_path(spark, "marts"), "fact_commission_payout"
        )


def backfill_fact_by_year(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    year: int | None = None,
    dedupe: bool = False,
) -> DataFrame:
    """Write the fact table partitioned by reporting year, so that past years are retained.

    All years are built in one pass. If `year` is given, only that partition is overwritten. Returns
    the full written table.
    """
    target = target or new_scratch_path(spark, "marts")
    deals = _read_staged_deals(spark, source, year).withColumn(
        "reporting_year", F.year("offer_signature_date")
    )
    with discarding_intermediates(spark):
        fact = sales_fact(
            deals.dropna(subset="reporting_year"),
            _read_staged_relationships(spark, source, dedupe),
            within=["reporting_year"],
        ).select(*_YEARLY_COLUMNS)
        if year is None:
            return write_table(
                fact, target, "fact_by_year", partition_by="reporting_year"
            )
        return replace_partition(fact, target, "fact_by_year", "reporting_year", year)


def _read_staged_deals(spark: SparkSession, source: str, year: int | None) -> DataFrame:
    return stage_responses(read_source(spark, source, "form_response"), year)


def _read_staged_relationships(
    spark: SparkSession, source: str, dedupe: bool
) -> DataFrame:
    relationships = read_relationships(spark, source)
    return latest_relationships(relationships) if dedupe else relationships
