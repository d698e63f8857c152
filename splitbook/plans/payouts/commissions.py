"""Commission and override jobs for the reporting year's credits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitbook.functions.money import MONEY_TYPE, sum_money
from splitbook.models.credits import rollup_credits, with_running_credit
from splitbook.models.ledger import with_pay_dates
from splitbook.models.relationships import compute_overrides, with_hold_period
from splitbook.models.tiers import flat_commission, marginal_commission
from splitbook.operators.joins import union_by_name
from splitbook.periods import REPORTING_YEAR
from splitbook.plans.inputs import (
    CREDIT_COLUMNS,
    prepare_credits_and_rates,
    read_credits,
    read_invoices,
    read_rates,
    read_receipts,
    read_relationships,
)
from splitbook.sources.workspace import materialize

_CREDIT_KEY = ("source_order", "recruiter_name", "job_order_number")


def tiered_commission_flat(
    spark: SparkSession, source: str, *, year: int = REPORTING_YEAR
) -> DataFrame:
    """Compute commission on each full credit at the tier rate the recruiter's sales have reached."""
    credits, rates = prepare_credits_and_rates(spark, source, year)
    return flat_commission(with_running_credit(credits), rates).select(
        *_CREDIT_KEY,
        "inv_date",
        "credited_amount",
        "running_credited",
        "effective_from",
        "commission_tier",
        "commission_percentage",
        "commission_amount",
    )


def tiered_commission_marginal(
    spark: SparkSession, source: str, *, year: int = REPORTING_YEAR
) -> DataFrame:
    """Compute commission at marginal rates, splitting credits that cross tier boundaries."""
    credits, rates = prepare_credits_and_rates(spark, source, year)
    return marginal_commission(credits, rates).select(
        *_CREDIT_KEY,
        "inv_date",
        "commission_number",
        "credited_amount",
        "sales_before",
        "sales_after",
        "commission_amount",
    )


def compare_commission_methods(
    spark: SparkSession, source: str, *, year: int = REPORTING_YEAR
) -> DataFrame:
    """Compare each recruiter's annual commission under flat and marginal tiers.

    `difference` is what the agency would save by changing from flat to marginal.
    """
    credits, rates = prepare_credits_and_rates(spark, source, year)
    flat = flat_commission(with_running_credit(credits), rates)
    marginal = marginal_commission(credits, rates)
    commission_dfs = [
        flat.selectExpr(
            "recruiter_name", "credited_amount", "commission_amount as flat"
        ),
        marginal.selectExpr("recruiter_name", "commission_amount as marginal"),
    ]
    return (
        union_by_name(commission_dfs)
        .groupBy("recruiter_name")
        .agg(
            sum_money("credited_amount").alias("credited_total"),
            sum_money("flat").alias("flat_total"),
            sum_money("marginal").alias("marginal_total"),
        )
        .withColumn(
            "difference", F.expr("flat_total - marginal_total").cast(MONEY_TYPE)
        )
    )


def guarantee_period_end(
    spark: SparkSession, source: str, *, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return each commission's hold end date, using the rule in effect on its invoice date."""
    credits = with_hold_period(
        read_credits(spark, source, year), read_relationships(spark, source)
    )
    return credits.select(*_CREDIT_KEY, "inv_date", "hold_days", "guarantee_period_end")


def compute_commission_pay_dates(
    spark: SparkSession, source: str, *, year: int = REPORTING_YEAR
) -> DataFrame:
    """Assign each commission to the next payroll date after its hold period and last receipt."""
    return with_pay_dates(
        read_credits(spark, source, year),
        read_relationships(spark, source),
        read_receipts(spark, source),
    ).select(
        *_CREDIT_KEY,
        "guarantee_period_end",
        "date_received",
        "commission_pay_date",
        "date_paid",
    )


def compute_secondary_overrides(
    spark: SparkSession, source: str, *, year: int = REPORTING_YEAR
) -> DataFrame:
    """Compute each secondary recruiter's override on each of their primary recruiter's credits."""
    overrides = compute_overrides(
        read_credits(spark, source, year), read_relationships(spark, source)
    )
    return overrides.select(
        "source_order",
        "recruiter_name",
        "secondary_recruiter_name",
        "job_order_number",
        "inv_date",
        "credited_amount",
        "commission_rate",
        "override_amount",
    )


def compute_deal_margins(
    spark: SparkSession, source: str, *, year: int = REPORTING_YEAR
) -> DataFrame:
    """Compute the agency's margin on each of the year's invoices after commissions and overrides.

    `unrated_credits` counts credits without a rate, whose cost is not yet included.
    """
    invoice_cols = ("source_order", "job_order_number", "client_name", "invoice_amount")
    invoice_credits = rollup_credits(
        read_invoices(spark, source, year), keep_uncredited=True
    )
    invoice_credits = materialize(
        invoice_credits.select(*CREDIT_COLUMNS, *invoice_cols[2:]), "credits"
    )
    credits = invoice_credits.dropna(subset="recruiter_name")
    commissions = flat_commission(
        with_running_credit(credits), read_rates(spark, source)
    )
    overrides = compute_overrides(credits, read_relationships(spark, source))
    costs = [
        commissions.selectExpr(*invoice_cols, "commission_amount", "true as is_credit"),
        overrides.select(*invoice_cols, "override_amount"),
        invoice_credits.filter("recruiter_name is null").select(*invoice_cols),
    ]
    margin = F.expr("invoice_amount - commission_cost - override_cost").cast(MONEY_TYPE)
    return (
        union_by_name(costs)
        .groupBy(*invoice_cols)
        .agg(
            sum_money("commission_amount").alias("commission_cost"),
            sum_money("override_amount").alias("override_cost"),
            F.expr(
                "count_if(is_credit and commission_amount is null) as unrated_credits"
            ),
        )
        .withColumn("margin", margin)
    )
