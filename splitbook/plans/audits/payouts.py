"""Audits of missed payouts and of commissions paid before the client's payment is collected."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitbook.models.bonuses import activity_bonuses, activity_mentions
from splitbook.models.credits import with_running_credit
from splitbook.models.invoices import with_first_receipt
from splitbook.models.tiers import flat_commission, tier_ranges
from splitbook.operators.joins import lookup_join
from splitbook.periods import ACTIVITY_CUTOFF, AS_OF, REPORTING_YEAR
from splitbook.plans.inputs import (
    prepare_credits_and_rates,
    read_commissions,
    read_receipts,
)
from splitbook.sources.tables import read_source


def audit_unrated_credits(
    spark: SparkSession, source: str, *, year: int = REPORTING_YEAR
) -> DataFrame:
    """Summarize credited sales that earn no commission, by recruiter and reason.

    `reason` is the first that applies: `no_invoice_date`, `no_schedule` (the recruiter has none in
    the tier sheet), `schedule_starts_later`, or `no_rate_at_level` (a gap in the schedule).
    """
    credits, rates = prepare_credits_and_rates(spark, source, year)
    commissions = flat_commission(with_running_credit(credits), rates)
    unrated = commissions.filter("commission_amount is null")
    recruiters_with_schedule = (
        tier_ranges(read_source(spark, source, "config_commission"))
        .selectExpr("recruiter_name", "true as has_schedule")
        .distinct()
    )
    reason = (
        F.when(F.isnull("inv_date"), "no_invoice_date")
        .when(F.isnull("has_schedule"), "no_schedule")
        .when(F.isnull("effective_from"), "schedule_starts_later")
        .otherwise("no_rate_at_level")
    )
    return (
        lookup_join(unrated, recruiters_with_schedule, ["recruiter_name"])
        .groupBy("recruiter_name", reason.alias("reason"))
        .agg(
            F.count("*").alias("invoice_count"),
            F.sum("credited_amount").alias("credited_total"),
            F.min("inv_date").alias("first_inv_date"),
            F.max("inv_date").alias("last_inv_date"),
        )
    )


def find_unpaid_activity_bonuses(
    spark: SparkSession, source: str, *, cutoff: datetime = ACTIVITY_CUTOFF
) -> DataFrame:
    """Return recruiters who were listed for a monthly activity bonus but don't receive one.

    `reason` is `unknown_name` if the name is missing from the bonus sheet, e.g. because of a typo
    or a wrong delimiter in the list, and `no_plan_for_month` otherwise.
    """
    bonus_keys = ["recruiter_name", "bonus_month"]
    mentions = activity_mentions(read_source(spark, source, "form_activity"), cutoff)
    plans = read_source(spark, source, "config_bonus")
    known_names = plans.selectExpr(
        "employee_name as recruiter_name", "true as is_known"
    ).distinct()
    unpaid = (
        mentions.groupBy(*bonus_keys)
        .agg(F.count("*").alias("times_listed"))
        .join(activity_bonuses(mentions, plans), bonus_keys, "anti")
    )
    return lookup_join(unpaid, known_names, ["recruiter_name"]).selectExpr(
        *bonus_keys,
        "times_listed",
        "if(is_known, 'no_plan_for_month', 'unknown_name') as reason"
    )


def find_commissions_paid_before_collection(
    spark: SparkSession, source: str, *, year: int = REPORTING_YEAR, as_of: date = AS_OF
) -> DataFrame:
    """Return invoices with commission paid but no client payment received by `as_of`.

    Without a receipt, a commission is due when its hold period ends, so these amounts are at risk.
    Receipts after `as_of` are ignored: they neither delay the commission nor clear the finding.
    """
    invoice_cols = (
        "source_order",
        "job_order_number",
        "client_name",
        "invoice_amount",
        "inv_due_date",
    )
    paid_commissions = (
        read_commissions(spark, source, year, *invoice_cols[2:], as_of=as_of)
        .filter((F.col("date_paid") <= as_of) & F.isnotnull("commission_amount"))
        .groupBy(*invoice_cols)
        .agg(
            F.count("*").alias("recruiters_paid"),
            F.sum("commission_amount").alias("commission_paid"),
            F.min("date_paid").alias("first_paid"),
        )
    )
    with_receipts = with_first_receipt(
        paid_commissions, read_receipts(spark, source, as_of)
    )
    return with_receipts.filter("paid_on is null").select(*paid_commissions.columns)
