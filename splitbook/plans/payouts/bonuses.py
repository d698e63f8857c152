"""Bonus jobs."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitbook.functions.money import money_or_zero
from splitbook.models.bonuses import (
    activity_bonuses,
    activity_mentions,
    plan_progress,
    latest_sales_plans,
    threshold_bonuses,
)
from splitbook.periods import ACTIVITY_CUTOFF, AS_OF, REPORTING_YEAR
from splitbook.plans.inputs import read_credits, read_plan_sheet
from splitbook.sources.tables import read_source


def activity_bonus(
    spark: SparkSession, source: str, *, cutoff: datetime = ACTIVITY_CUTOFF
) -> DataFrame:
    """Return one activity bonus per month for each listed recipient with a plan for that month."""
    mentions = activity_mentions(read_source(spark, source, "form_activity"), cutoff)
    return activity_bonuses(
        mentions, read_source(spark, source, "config_bonus")
    ).select(
        "recruiter_name",
        "bonus_month",
        "plan_source_order",
        "bonus_plan",
        "bonus_amount",
        "pay_date",
    )


def threshold_bonus(
    spark: SparkSession, source: str, *, year: int = REPORTING_YEAR
) -> DataFrame:
    """Award each sales bonus once, when credited sales in the plan period reach its threshold."""
    plans = read_source(spark, source, "config_bonus")
    return threshold_bonuses(read_credits(spark, source, year), plans)


def bonus_plan_progress(
    spark: SparkSession, source: str, *, year: int = REPORTING_YEAR, as_of: date = AS_OF
) -> DataFrame:
    """Return progress toward the threshold for each sales bonus plan active on `as_of`.

    Each plan uses the version in effect on that date and is excluded if it has none yet.
    `sales_needed` is 0 once the threshold is reached. `days_left` is null for open-ended plans.
    """
    as_of_date = F.lit(as_of)
    plans = latest_sales_plans(
        read_plan_sheet(spark, source, "config_bonus", as_of)
    ).filter(
        as_of_date.between(
            F.col("bonus_start_date"), F.coalesce("bonus_end_date", as_of_date)
        )
    )
    credits = read_credits(spark, source, year).filter(F.col("inv_date") <= as_of_date)
    progress = plan_progress(credits, plans).select(
        "plan_source_order", "plan_sales", "reached_date"
    )
    sales = money_or_zero("plan_sales")
    shortfall = F.when(F.isnull("reached_date"), F.col("bonus_threshold") - sales)
    return plans.join(progress, "plan_source_order", "left").select(
        "plan_source_order",
        "recruiter_name",
        "bonus_plan",
        "bonus_start_date",
        "bonus_end_date",
        "bonus_threshold",
        "bonus_amount",
        sales.alias("sales_to_date"),
        "reached_date",
        money_or_zero(F.greatest(shortfall, F.lit(0))).alias("sales_needed"),
        F.datediff("bonus_end_date", as_of_date).alias("days_left"),
    )
