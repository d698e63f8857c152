"""Streaming aggregation and deduplication of form data, backed by Spark's state store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitbook.functions.dates import to_day
from splitbook.functions.money import round_money, sum_money
from splitbook.models.bonuses import activity_mentions
from splitbook.models.credits import CREDIT_COLUMNS
from splitbook.models.roles import with_active_roles
from splitbook.models.staging import SUBMISSION_ORDER, clean_form_response
from splitbook.periods import ACTIVITY_CUTOFF
from splitbook.sources.tables import read_table, table_path
from splitbook.streaming.runner import StreamRunner

_SALT_BUCKETS = 256


def stream_latest_submissions(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each job's latest submission, submission count and first submission timestamp."""
    runner = StreamRunner(spark, "latest_submissions", source, target, every)
    detail_columns = (
        "client_name",
        "billing_percentage_rate",
        "candidate_s_base_salary",
    )
    latest_submissions = (
        runner.read(
            "form_response", ["job_order_number", *SUBMISSION_ORDER, *detail_columns]
        )
        .groupBy("job_order_number")
        .agg(
            F.max(F.struct(*SUBMISSION_ORDER, *detail_columns)).alias("latest"),
            F.count("*").alias("submission_count"),
            F.min("form_timestamp").alias("first_submitted"),
        )
        .select(
            "latest.source_order",
            "job_order_number",
            *(f"latest.{name}" for name in ("form_timestamp", *detail_columns)),
            "submission_count",
            "first_submitted",
        )
    )
    return runner.upsert(latest_submissions, ["job_order_number"])


def stream_daily_intake(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily total and invalid submission counts and total fees, including corrections."""
    runner = StreamRunner(spark, "daily_intake", source, target, every)
    daily_totals = (
        with_active_roles(
            clean_form_response(runner.read("form_response", CREDIT_COLUMNS))
        )
        .groupBy(to_day("last_modified").alias("submission_day"))
        .agg(
            F.count("*").alias("submissions"),
            F.count_if(F.isnull("invoice_amount")).alias("unpriced"),
            F.count_if(F.col("active_share") != 1).alias("invalid_splits"),
            sum_money(round_money("invoice_amount")).alias("submitted_fees"),
        )
    )
    return runner.upsert(daily_totals, ["submission_day"])


def stream_activity_recipients(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    every: str | None = None,
    cutoff: datetime = ACTIVITY_CUTOFF,
) -> DataFrame:
    """Append each activity award exactly once, deduplicating by recipient and month."""
    runner = StreamRunner(spark, "activity_awards", source, target, every)
    mentions = activity_mentions(runner.read("form_activity"), cutoff)
    # Spark deduplicates only after the shuffle, so salt first to avoid skew from frequent names.
    salt = F.pmod(F.xxhash64("source_order"), F.lit(_SALT_BUCKETS)).alias("salt")
    salted_mentions = mentions.select(
        "recruiter_name", "bonus_month", salt
    ).dropDuplicates()
    awards = salted_mentions.drop("salt").dropDuplicates()
    path = table_path(runner.folder, runner.name)
    runner.run(awards.writeStream.format("parquet").option("path", path))
    return read_table(spark, runner.folder, runner.name, awards.schema.toNullable())
