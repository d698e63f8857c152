"""Audits of recruiter credit allocation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitbook.functions.money import MONEY_TYPE, credit_amount, round_money
from splitbook.functions.text import has_text
from splitbook.models.credits import recruiter_totals
from splitbook.models.fact import reported_credits
from splitbook.models.roles import ROLES, sum_shares, with_active_roles
from splitbook.models.staging import (
    clean_form_response,
    in_reporting_year,
    latest_submissions,
)
from splitbook.operators.joins import lookup_join
from splitbook.operators.spelling import with_nearest_name
from splitbook.periods import REPORTING_YEAR
from splitbook.plans.inputs import read_credits, read_invoices, read_relationships
from splitbook.sources.tables import read_source
from splitbook.sources.workspace import materialize


def audit_submission_status(
    spark: SparkSession, source: str, *, year: int = REPORTING_YEAR
) -> DataFrame:
    """Label each submission `credited` or with the first reason the year's fact table omits it."""
    responses = read_source(spark, source, "form_response")
    outcome = (
        F.when(F.isnull("offer_signature_date"), "no_signature_date")
        .when(~in_reporting_year(year), "other_year")
        .when(F.isnull("invoice_amount"), "unpriced")
        .when(F.col("active_share") == 0, "no_active_role")
        .otherwise("credited")
    )
    latest = with_active_roles(
        clean_form_response(latest_submissions(responses))
    ).select(
        "job_order_number",
        F.col("source_order").alias("latest_source_order"),
        outcome.alias("outcome"),
    )
    return lookup_join(responses, latest, ["job_order_number"]).selectExpr(
        "source_order",
        "job_order_number",
        "latest_source_order",
        "if(source_order = latest_source_order, outcome, 'superseded') as disposition",
    )


def audit_invalid_splits(
    spark: SparkSession, source: str, *, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return the year's invoices whose shares don't sum to 100%, with the misallocated amount.

    `unnamed_share` is the total share entered for roles with no recruiter name, a common cause.
    """
    unnamed_share = sum_shares(
        F.when((F.col(role.share) > 0) & ~has_text(role.recruiter), F.col(role.share))
        for role in ROLES
    )
    invoices = read_invoices(spark, source, year).withColumn(
        "unnamed_share", unnamed_share
    )
    share = F.col("active_share")
    issue = (
        F.when(share == 0, "no_active_role").when(share < 1, "under").otherwise("over")
    )
    return (
        with_active_roles(invoices)
        .filter(share != 1)
        .select(
            "source_order",
            "job_order_number",
            "client_name",
            "invoice_amount",
            "active_share",
            "unnamed_share",
            issue.alias("issue"),
            round_money(credit_amount(share - 1, "fee")).alias("misallocated_amount"),
        )
    )


def audit_duplicate_credits(
    spark: SparkSession, source: str, *, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return the fact table's overstatement for each recruiter with multiple relationship rows."""
    relationships = read_relationships(spark, source)
    duplicates = (
        relationships.groupBy(F.col("primary_recruiter_name").alias("recruiter_name"))
        .agg(
            F.count("*").alias("relationship_rows"),
            F.count_distinct("primary_recruiter_email").alias("distinct_emails"),
        )
        .filter("relationship_rows > 1")
    )
    amounts = (
        reported_credits(read_credits(spark, source, year), relationships)
        .filter("times_counted > 1")
        .groupBy("recruiter_name")
        .agg(
            F.count("*").alias("invoice_count"),
            F.sum("credited_amount").alias("correct_amount"),
            F.sum("invoice_split_commissions_amount").alias("reported_amount"),
        )
    )
    return duplicates.join(amounts, "recruiter_name").withColumn(
        "overstatement", F.expr("reported_amount - correct_amount").cast(MONEY_TYPE)
    )


def reconcile_credit_rounding(
    spark: SparkSession, source: str, *, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return invoices with a valid split whose rounded credits don't sum to the invoice amount."""
    return (
        read_credits(spark, source, year)
        .groupBy("source_order", "job_order_number", "invoice_amount")
        .agg(
            F.count("*").alias("recruiter_count"),
            F.sum("credited_amount").alias("credited_total"),
            F.every("is_valid_split").alias("is_valid_split"),
        )
        .withColumn(
            "difference", F.expr("credited_total - invoice_amount").cast(MONEY_TYPE)
        )
        .filter("is_valid_split and difference != 0")
        .drop("is_valid_split")
    )


def suggest_recruiter_names(
    spark: SparkSession, source: str, *, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return credited names missing from the relationship sheet, with suggested corrections."""
    known_names = (
        read_relationships(spark, source)
        .select(F.col("primary_recruiter_name").alias("recruiter_name"))
        .filter(has_text("recruiter_name"))
        .distinct()
    )
    totals = recruiter_totals(read_credits(spark, source, year)).drop("gross_sales")
    unmatched = materialize(
        totals.join(known_names, "recruiter_name", "anti"), "unknown_names"
    )
    return with_nearest_name(unmatched, "recruiter_name", known_names)
