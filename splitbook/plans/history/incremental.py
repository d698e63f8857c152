"""Incremental tables that merge new batches of submissions without rereading earlier batches.

A submission is applied only if it is newer than the stored version. Batches can therefore arrive
out of order, contain late-arriving rows, and be replayed after an interruption.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from splitbook.functions.dates import timestamp_literal
from splitbook.functions.money import MONEY_TYPE, SHARE_TOTAL_TYPE
from splitbook.models.credits import credits_from_deals, with_running_credit
from splitbook.models.staging import SUBMISSION_ORDER, clean_form_response
from splitbook.operators.joins import lookup_join, union_by_name
from splitbook.periods import REPORTING_YEAR
from splitbook.sources.keyed_table import KeyedTable
from splitbook.sources.schemas import SHEET_SCHEMAS, TEXT
from splitbook.sources.tables import read_source, table_path
from splitbook.sources.workspace import (
    discarding_intermediates,
    materialize,
    new_scratch_path,
)

_JOB_KEY = ["job_order_number"]


class DealStore:
    """Table of the latest submission per job, with all form columns and its `merge_action`."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        schema = StructType(
            [*SHEET_SCHEMAS["form_response"], StructField("merge_action", TEXT)]
        )
        self.table = KeyedTable(
            spark, table_path(base_path, "latest_deals"), _JOB_KEY, schema
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert raw submissions. The first batch is the baseline and is marked `unchanged`."""
        action = F.when(F.isnull("replaced"), "inserted").otherwise("updated")
        if self.table.next_batch() == 0:
            action = F.lit("unchanged")
        newer_submissions = self.table.newer_rows(batch, SUBMISSION_ORDER)
        with discarding_intermediates(self.table.spark):
            self.table.apply(newer_submissions.withColumn("merge_action", action))


class CreditStore:
    """Table of one reporting year's credits and their running totals."""

    _KEY = ("job_order_number", "recruiter_name")
    _CREDITS = (
        "source_order bigint, recruiter_name string, job_order_number string, inv_date date,"
        f" split_share {SHARE_TOTAL_TYPE}, credited_amount {MONEY_TYPE}, is_valid_split boolean,"
        f" running_credited {MONEY_TYPE}"
    )
    # Tracked even for jobs without credits, so a late-arriving older row cannot undo a withdrawal.
    _VERSIONS = (
        "job_order_number string, form_timestamp timestamp_ntz, source_order bigint"
    )

    def __init__(
        self, spark: SparkSession, base_path: str, year: int = REPORTING_YEAR
    ) -> None:
        self.year = year
        self.table = KeyedTable(
            spark,
            table_path(base_path, f"credits_{year}"),
            self._KEY,
            StructType.fromDDL(self._CREDITS),
        )
        self.versions = KeyedTable(
            spark,
            table_path(base_path, f"credited_versions_{year}"),
            _JOB_KEY,
            StructType.fromDDL(self._VERSIONS),
        )

    def refresh(self, batch: DataFrame) -> None:
        """Replace the credits of jobs with newer raw submissions and recompute running totals."""
        newer_submissions = self.versions.newer_rows(batch, SUBMISSION_ORDER)
        columns = [
            name for name in self.table.schema.names if name != "running_credited"
        ]
        credits = credits_from_deals(
            clean_form_response(newer_submissions), self.year
        ).select(*columns)
        with discarding_intermediates(self.table.spark):
            versions = materialize(
                newer_submissions.to(self.versions.schema), "newer_versions"
            )
            self._replace(
                versions.select(*_JOB_KEY), materialize(credits, "added_credits")
            )
            # Commit versions last, so a retry still sees these submissions as newer and reapplies them.
            self.versions.apply(versions)

    def _replace(self, job_keys: DataFrame, new_credits: DataFrame) -> None:
        """Replace the jobs' credits with `new_credits`, recomputing only affected recruiters' totals."""
        replaced_keys = self.table.read(among=job_keys).select(*self._KEY)
        affected_recruiters = (
            union_by_name([replaced_keys, new_credits])
            .select("recruiter_name")
            .distinct()
        )
        other_job_credits = lookup_join(
            self.table.read(among=affected_recruiters), job_keys, _JOB_KEY, how="anti"
        )
        retained_credits = materialize(other_job_credits, "kept_credits")
        merged_credits = union_by_name(
            [
                retained_credits.withColumnRenamed("running_credited", "stored_total"),
                new_credits,
            ]
        )
        upserts = with_running_credit(merged_credits).filter(
            "running_credited is distinct from stored_total"
        )
        self.table.apply(
            upserts,
            deletes=lookup_join(replaced_keys, new_credits, self._KEY, how="anti"),
        )


def merge_resubmitted_deals(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    since: datetime = datetime(2026, 7, 1),
) -> DataFrame:
    """Upsert submissions sent at or after `since` into the latest deals table.

    A new table gets an initial load of earlier submissions. Rows with a null timestamp count as new.
    """
    initial_batch, incremental_batch = _split_submissions(spark, source, since)
    store = DealStore(spark, target or new_scratch_path(spark, "deals"))
    if store.table.next_batch() == 0:
        store.merge(initial_batch)
    store.merge(incremental_batch)
    return store.table.read().select(
        "source_order",
        "job_order_number",
        "form_timestamp",
        "client_name",
        "candidate_name",
        "billing_percentage_rate",
        "candidate_s_base_salary",
        "offer_signature_date",
        "merge_action",
    )


def refresh_credits_incrementally(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    year: int = REPORTING_YEAR,
    since: datetime = datetime(2026, 12, 1),
) -> DataFrame:
    """Refresh the stored credits from submissions sent at or after `since`.

    A new table gets an initial load from earlier submissions. Rows with a null timestamp count as new.
    """
    initial_batch, incremental_batch = _split_submissions(spark, source, since)
    store = CreditStore(spark, target or new_scratch_path(spark, "credits"), year)
    if store.versions.next_batch() == 0:
        store.refresh(initial_batch)
    store.refresh(incremental_batch)
    return store.table.read()


def _split_submissions(
    spark: SparkSession, source: str, since: datetime
) -> tuple[DataFrame, DataFrame]:
    responses = read_source(spark, source, "form_response")
    submitted_at = F.col("form_timestamp")
    cutoff = timestamp_literal(since)
    return responses.filter(submitted_at < cutoff), responses.filter(
        submitted_at.isNull() | (submitted_at >= cutoff)
    )
