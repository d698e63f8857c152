"""Streaming jobs that must retract earlier results when a deal is corrected.

Spark cannot chain a second stateful operator after "latest per job", or update a join's output.
These jobs therefore store the current deals in a table and compute each batch's deltas against it.
Every table is read as of the start of the batch, so replaying a batch is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from splitbook.functions.money import MONEY_TYPE
from splitbook.models.credits import CREDIT_COLUMNS, credits_from_deals
from splitbook.models.invoices import invoices_from_deals
from splitbook.models.roles import ROLE_COLUMNS
from splitbook.models.staging import (
    DEAL_COLUMNS,
    clean_form_payment,
    clean_form_response,
)
from splitbook.operators.joins import lookup_join, union_by_name
from splitbook.periods import REPORTING_YEAR
from splitbook.sources.workspace import materialize
from splitbook.streaming.runner import StreamRunner

_JOB_KEY = ["job_order_number"]
_DEAL_ORDER = ["last_modified", "source_order"]
_BILLING_COLUMNS = [
    *_JOB_KEY,
    *_DEAL_ORDER,
    "invoice_amount",
    "payment_term_date",
    "payment_term_number",
]
_TOTALS_SCHEMA = f"recruiter_name string, invoice_count bigint, gross_sales {MONEY_TYPE}, credited_total {MONEY_TYPE}"


def stream_recruiter_credit_totals(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    every: str | None = None,
    year: int = REPORTING_YEAR,
) -> DataFrame:
    """Maintain running totals of each recruiter's credited sales for the year.

    A newer submission adds its own credits and retracts those of the submission it supersedes.
    """
    runner = StreamRunner(spark, f"recruiter_totals_{year}", source, target, every)
    submissions = clean_form_response(
        runner.read("form_response", CREDIT_COLUMNS)
    ).select(*_BILLING_COLUMNS, "offer_signature_date", *ROLE_COLUMNS)
    deals = runner.table("deals", _JOB_KEY, submissions.schema)
    totals = runner.table(
        "recruiter_totals", ["recruiter_name"], StructType.fromDDL(_TOTALS_SCHEMA)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deal_updates = materialize(
            deals.newer_rows(batch_df, _DEAL_ORDER, before=batch_id), "newer_deals"
        )
        deltas = materialize(
            _compute_credit_deltas(deal_updates, year), "credit_changes"
        )
        previous_totals = totals.read(
            before=batch_id, among=deltas.select("recruiter_name")
        )
        sums = (F.sum(name).alias(name) for name in deltas.columns[1:])
        totals.apply(
            union_by_name([previous_totals, deltas])
            .groupBy("recruiter_name")
            .agg(*sums),
            number=batch_id,
        )
        deals.apply(deal_updates, number=batch_id)

    runner.run_batches(submissions, process_batch)
    return totals.read().filter("invoice_count > 0")


def _compute_credit_deltas(deal_updates: DataFrame, year: int) -> DataFrame:
    """Return each recruiter's credits from updated deals minus those from the superseded versions."""
    new_deal = F.struct(*deal_updates.drop("replaced").columns)
    versions = deal_updates.select(
        F.posexplode(F.array("replaced", new_deal)).alias("is_new", "deal")
    )
    signed_versions = versions.selectExpr("deal.*", "if(is_new = 1, 1, -1) as sign")
    return (
        credits_from_deals(signed_versions, year)
        .groupBy("recruiter_name")
        .agg(
            F.sum("sign").alias("invoice_count"),
            F.expr("sum(if(sign = 1, invoice_amount, -invoice_amount)) as gross_sales"),
            F.expr(
                "sum(if(sign = 1, credited_amount, -credited_amount)) as credited_total"
            ),
        )
    )


def stream_payment_matching(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match each receipt to its job's current invoice, regardless of arrival order.

    A stored match is updated when its deal arrives late, is corrected or is withdrawn.
    """
    runner = StreamRunner(spark, "payment_matching", source, target, every)
    responses = runner.read("form_response", [*DEAL_COLUMNS, "client_name"])
    submissions = clean_form_response(responses).select(
        *_BILLING_COLUMNS, "client_name"
    )
    receipts = clean_form_payment(runner.read("form_payment")).selectExpr(
        "source_order as payment_source_order",
        *_JOB_KEY,
        "payment_received_date as date_received",
    )
    deals = runner.table("deals", _JOB_KEY, submissions.schema)
    match_schema = _match_receipts_to_invoices(receipts, deals.read(before=0)).schema
    matches = runner.table("matches", ["payment_source_order", *_JOB_KEY], match_schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_submissions = batch_df.dropna(subset=["source_order", *_JOB_KEY]).select(
            *submissions.columns
        )
        deals.apply(
            deals.newer_rows(new_submissions, _DEAL_ORDER, before=batch_id),
            number=batch_id,
        )
        new_receipts = batch_df.dropna(subset="payment_source_order")
        stale_matches = matches.read(
            before=batch_id, among=new_submissions.select(*_JOB_KEY).distinct()
        )
        affected_receipts = union_by_name(
            df.select(*receipts.columns) for df in (new_receipts, stale_matches)
        )
        receipts_to_match = materialize(affected_receipts, "receipts_to_match")
        current_deals = deals.read(
            before=batch_id + 1, among=receipts_to_match.select(*_JOB_KEY).distinct()
        )
        matches.apply(
            _match_receipts_to_invoices(receipts_to_match, current_deals),
            number=batch_id,
        )

    # Read both sheets in one query so they share batch IDs and a checkpoint.
    runner.run_batches(union_by_name([submissions, receipts]), process_batch)
    return matches.read()


def _match_receipts_to_invoices(receipts: DataFrame, deals: DataFrame) -> DataFrame:
    invoices = invoices_from_deals(deals).selectExpr(
        *_JOB_KEY,
        "source_order as deal_source_order",
        "client_name",
        "invoice_amount",
        "inv_due_date",
    )
    days_past_due = F.datediff("date_received", "inv_due_date")
    return lookup_join(receipts, invoices, _JOB_KEY).withColumn(
        "days_past_due", days_past_due
    )
