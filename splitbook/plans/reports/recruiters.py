"""Recruiter performance reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from splitbook.functions.dates import month_start, pay_date, pay_dates_in_year
from splitbook.functions.money import (
    MONEY_TYPE,
    credit_amount,
    money_or_zero,
    round_money,
)
from splitbook.models.credits import recruiter_totals
from splitbook.models.roles import ROLES
from splitbook.models.tiers import TIER_PRECEDENCE, tier_contains, tier_ranges
from splitbook.operators.balances import fill_periods
from splitbook.operators.joins import lookup_join
from splitbook.operators.ordered import with_rank
from splitbook.operators.versions import rows_as_of
from splitbook.periods import AS_OF, REPORTING_YEAR
from splitbook.plans.inputs import read_credits
from splitbook.sources.tables import read_source
from splitbook.sources.workspace import materialize


def build_pay_cycle_sales_series(
    spark: SparkSession,
    source: str,
    *,
    year: int = REPORTING_YEAR,
    trailing_cycles: int = 6,
) -> DataFrame:
    """Return sales per recruiter for the year's 24 pay cycles, with trailing and running totals."""
    credits = read_credits(spark, source, year).filter(F.year("inv_date") == year)
    cycle_sales = credits.groupBy(
        "recruiter_name", pay_date("inv_date").alias("pay_date")
    ).agg(
        F.count("*").alias("invoice_count"),
        F.sum("credited_amount").alias("cycle_sales"),
    )
    window = Window.partitionBy("recruiter_name").orderBy("pay_date")
    window_frames = {
        "trailing_sales": window.rowsBetween(1 - trailing_cycles, Window.currentRow),
        "cumulative_sales": window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        ),
    }
    return fill_periods(
        cycle_sales, ["recruiter_name"], "pay_date", pay_dates_in_year(year)
    ).withColumns(
        {
            name: F.sum("cycle_sales").over(frame)
            for name, frame in window_frames.items()
        }
    )


def build_recruiter_leaderboard(
    spark: SparkSession, source: str, *, year: int = REPORTING_YEAR, top: int = 10
) -> DataFrame:
    """Return monthly `top` recruiters by credited sales, including ties, with prior-month rank."""
    credits = read_credits(spark, source, year).dropna(subset="inv_date")
    monthly_sales = recruiter_totals(
        credits.withColumn("sales_month", month_start("inv_date")), "sales_month"
    ).drop("gross_sales")
    ranked = with_rank(
        materialize(monthly_sales, "monthly_sales"), ["sales_month"], "credited_total"
    )
    leaders = ranked.filter(F.col("rank") <= top).selectExpr(
        *monthly_sales.columns, "rank as sales_rank"
    )
    prior_month_ranks = ranked.selectExpr(
        "add_months(sales_month, 1) as sales_month",
        "recruiter_name",
        "rank as previous_rank",
    )
    return leaders.join(prior_month_ranks, ["sales_month", "recruiter_name"], "left")


def compute_role_credit_mix(
    spark: SparkSession, source: str, *, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return each recruiter's credited sales, with one column for each of the five roles."""
    role_count = sum(F.isnotnull(role.share).cast("int") for role in ROLES)
    role_amounts = (
        money_or_zero(round_money(F.sum(credit_amount(role.share, "fee")))).alias(
            f"{role.key}_amount"
        )
        for role in ROLES
    )
    return (
        read_credits(spark, source, year)
        .groupBy("recruiter_name")
        .agg(
            F.count("*").alias("invoice_count"),
            F.count_if(role_count > 1).alias("multi_role_invoices"),
            *role_amounts,
        )
    )


def compute_tier_attainment(
    spark: SparkSession, source: str, *, year: int = REPORTING_YEAR, as_of: date = AS_OF
) -> DataFrame:
    """Return the current tier and sales needed to reach the next, per recruiter with a schedule."""
    tiers = tier_ranges(read_source(spark, source, "config_commission"))
    schedules = rows_as_of(tiers, "recruiter_name", F.lit(as_of))
    as_of_filter = F.isnull("inv_date") | (F.col("inv_date") <= as_of)
    sales = recruiter_totals(read_credits(spark, source, year).filter(as_of_filter))
    tier = F.struct(*TIER_PRECEDENCE, "commission_tier", "commission_percentage")
    return (
        lookup_join(schedules, sales, ["recruiter_name"])
        .withColumn("credited_to_date", money_or_zero("credited_total"))
        .groupBy("recruiter_name", "credited_to_date")
        .agg(
            F.max(F.when(tier_contains("credited_to_date"), tier)).alias("tier"),
            F.expr(
                "min(lower_amount) filter (where lower_amount > credited_to_date) as next_from"
            ),
        )
        .select(
            "recruiter_name",
            "credited_to_date",
            "tier.commission_tier",
            "tier.commission_percentage",
            F.col("next_from").alias("next_tier_from"),
            F.expr("next_from - credited_to_date")
            .cast(MONEY_TYPE)
            .alias("sales_needed"),
        )
    )
