"""Monthly activity bonuses and one-time sales threshold bonuses."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitbook.functions.dates import month_start, pay_date
from splitbook.models.staging import after_cutoff, explode_recipients
from splitbook.operators.joins import lookup_join
from splitbook.operators.latest import latest_per_key
from splitbook.operators.skew import max_group_size
from splitbook.operators.targets import progress_to_target

_PLAN_RENAMES = {"employee_name": "recruiter_name", "source_order": "plan_source_order"}
_PERIOD_RENAMES = {
    "bonus_start_date": "first_day",
    "bonus_end_date": "last_day",
    "bonus_threshold": "target",
}


def activity_mentions(activity: DataFrame, cutoff: datetime) -> DataFrame:
    """Explode raw forms submitted after the cutoff into one row per recipient, with the month."""
    recipients = explode_recipients(activity.filter(after_cutoff(cutoff)))
    return recipients.select(
        F.col("activity_bonus_recipient").alias("recruiter_name"),
        month_start("activity_bonus_month").alias("bonus_month"),
        "last_modified",
        "source_order",
    ).filter("recruiter_name != '' and bonus_month is not null")


def activity_bonuses(mentions: DataFrame, plans: DataFrame) -> DataFrame:
    """Return one bonus per listed recruiter and month covered by a plan with no threshold.

    The plan must have started and be effective by the first of the month. If several match, the
    latest version is used. `first_listed` is when the award was first submitted.
    """
    awards = mentions.groupBy("recruiter_name", "bonus_month").agg(
        F.min("last_modified").alias("first_listed")
    )
    monthly_plans = plans.withColumnsRenamed(_PLAN_RENAMES).filter(
        "bonus_threshold is null and bonus_amount is not null"
    )
    # Deduplicate before the join to limit fan-out: only the last plan with the same dates applies.
    date_cols = ["bonus_start_date", "bonus_end_date", "effective_from"]
    deduped_plans = latest_per_key(
        monthly_plans, ["recruiter_name", *date_cols], ["plan_source_order"]
    )
    covers_month = F.expr(
        "bonus_start_date <= bonus_month and effective_from <= bonus_month"
        " and (bonus_end_date is null or bonus_month <= bonus_end_date)"
    )
    return latest_per_key(
        lookup_join(
            awards, deduped_plans, ["recruiter_name"], covers_month, how="inner"
        ),
        ["recruiter_name", "bonus_month"],
        ["effective_from", "plan_source_order"],
    ).withColumn("pay_date", F.last_day("bonus_month"))


def latest_sales_plans(plans: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest version of each threshold plan, ignoring rows missing required fields.

    Plans are keyed by employee, plan name and start date.
    """
    valid_plans = plans.withColumnsRenamed(_PLAN_RENAMES).dropna(
        subset=["recruiter_name", "bonus_start_date", "bonus_threshold", "bonus_amount"]
    )
    plan_keys = [*within, "recruiter_name", "bonus_plan", "bonus_start_date"]
    return latest_per_key(
        valid_plans, plan_keys, ["effective_from", "plan_source_order"]
    )


def plan_progress(
    credits: DataFrame, plans: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return `latest_sales_plans` rows with sales in their date range, totaled as `plan_sales`.

    `reached_date` is the first date whose end-of-day running total meets the threshold, and
    `sales_at_reach` is that total. Both are null if the threshold is never reached. All plans are
    evaluated together.
    """
    group_keys = [*within, "recruiter_name"]
    plan_cols = [
        "recruiter_name",
        "bonus_plan",
        "bonus_start_date",
        "bonus_threshold",
        "bonus_amount",
    ]
    output_cols = [*within, "plan_source_order", *plan_cols]
    sales = credits.selectExpr(
        *group_keys, "inv_date as day", "credited_amount as amount"
    )
    periods = plans.select(*output_cols, "bonus_end_date").withColumnsRenamed(
        _PERIOD_RENAMES
    )
    progress = progress_to_target(
        sales, periods, group_keys, max_group_size(plans, group_keys)
    )
    return progress.withColumnsRenamed(
        {new: old for old, new in _PERIOD_RENAMES.items()}
    ).selectExpr(
        *output_cols,
        "total as plan_sales",
        "reached_on as reached_date",
        "total_at_reach as sales_at_reach",
    )


def threshold_bonuses(
    credits: DataFrame, plans: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return one bonus per plan whose sales reach the threshold, even if they later fall below it.

    `within` lists additional grouping columns, which must exist in both inputs.
    """
    progress = plan_progress(credits, latest_sales_plans(plans, within), within).drop(
        "plan_sales"
    )
    return progress.dropna(subset="reached_date").withColumn(
        "pay_date", pay_date("reached_date")
    )
