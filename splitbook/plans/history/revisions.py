"""Audit trails and point-in-time views."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from splitbook.functions.dates import month_ends_in_year, to_day
from splitbook.functions.money import money_or_zero
from splitbook.models.credits import recruiter_totals
from splitbook.models.revisions import (
    explode_by_close_date,
    credits_from_versions,
    versions_at_closes,
)
from splitbook.models.staging import SUBMISSION_ORDER
from splitbook.operators.ordered import with_window_columns
from splitbook.operators.versions import is_effective_on, validity_periods
from splitbook.periods import AS_OF, REPORTING_YEAR
from splitbook.plans.inputs import read_plan_rows
from splitbook.sources.tables import read_source


def build_config_validity_periods(
    spark: SparkSession, source: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return each version in the four plan sheets with its validity period."""
    partition_cols = ["source_table", "employee_name"]
    version_window = Window.partitionBy(*partition_cols).orderBy("effective_from")
    return validity_periods(read_plan_rows(spark, source), partition_cols).select(
        *partition_cols,
        "effective_from",
        "valid_through",
        F.row_number().over(version_window).cast("bigint").alias("version_number"),
        "row_count",
        is_effective_on(F.lit(as_of)).alias("is_in_force"),
    )


def build_deal_revision_history(spark: SparkSession, source: str) -> DataFrame:
    """Build an SCD Type 2 deal history with each version's submitter, validity and changed columns."""
    responses = read_source(spark, source, "form_response")
    excluded_cols = {*SUBMISSION_ORDER, "email_address", "job_order_number"}
    tracked_cols = [name for name in responses.columns if name not in excluded_cols]
    change_exprs = (
        F.expr(f"if({name} <=> previous.{name}, null, '{name}')")
        for name in tracked_cols
    )
    return with_window_columns(
        responses,
        ["job_order_number"],
        SUBMISSION_ORDER,
        totals_before={"earlier_revisions": F.lit(1)},
        previous=tracked_cols,
        following=["form_timestamp"],
    ).select(
        "source_order",
        "job_order_number",
        (F.col("earlier_revisions") + 1).alias("revision_number"),
        F.col("form_timestamp").alias("valid_from"),
        F.col("following.form_timestamp").alias("valid_to"),
        F.isnull("following").alias("is_current"),
        F.col("email_address").alias("changed_by"),
        F.when(F.isnotnull("previous"), F.concat_ws(",", *change_exprs)).alias(
            "changed_columns"
        ),
    )


def build_month_end_credit_snapshots(
    spark: SparkSession, source: str, *, year: int = REPORTING_YEAR
) -> DataFrame:
    """Snapshot each recruiter's credited sales as of every month end, ignoring later corrections.

    Submissions with a null timestamp are visible to every snapshot. The form is read once for all
    twelve months.
    """
    first_close_date = F.greatest(
        F.last_day(to_day("form_timestamp")), F.lit(date(year, 1, 31))
    )
    versions = versions_at_closes(
        read_source(spark, source, "form_response"), first_close_date
    )
    interval_totals = recruiter_totals(
        credits_from_versions(versions, year), "known_from", "replaced_at"
    )
    return (
        explode_by_close_date(interval_totals, month_ends_in_year(year), "month_end")
        .groupBy("month_end", "recruiter_name")
        .agg(
            *(
                F.sum(metric).alias(metric)
                for metric in ("invoice_count", "credited_total")
            )
        )
    )


def find_credit_restatements(
    spark: SparkSession, source: str, *, year: int = REPORTING_YEAR, as_of: date = AS_OF
) -> DataFrame:
    """Find credits added, removed or changed by corrections submitted after the `as_of` close date.

    Jobs first submitted after the close are new business, not restatements.
    """
    first_close_date = F.when(
        to_day("form_timestamp") > as_of, F.lit(date.max)
    ).otherwise(F.lit(as_of))
    versions = versions_at_closes(
        read_source(spark, source, "form_response"), first_close_date
    )
    version_count = F.count("*").over(Window.partitionBy("job_order_number"))
    corrected_deals = versions.withColumn("versions", version_count).filter(
        "versions = 2"
    )
    is_superseded = F.isnotnull("replaced_at")
    amount = F.col("credited_amount")
    change_type = (
        F.when(F.isnull("amount_before"), "added")
        .when(F.isnull("amount_after"), "removed")
        .otherwise("changed")
    )
    return (
        credits_from_versions(corrected_deals, year)
        .groupBy("job_order_number", "recruiter_name")
        .agg(
            F.max(F.when(is_superseded, amount)).alias("amount_before"),
            F.max(F.when(~is_superseded, amount)).alias("amount_after"),
        )
        .filter("amount_before is distinct from amount_after")
        .select(
            "job_order_number",
            "recruiter_name",
            change_type.alias("change_type"),
            "amount_before",
            "amount_after",
            (money_or_zero("amount_after") - money_or_zero("amount_before")).alias(
                "adjustment"
            ),
        )
    )
