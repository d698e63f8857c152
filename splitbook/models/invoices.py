"""Invoices: priced deals with their invoice and due dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitbook.functions import ColumnOrName
from splitbook.functions.dates import shift_date
from splitbook.functions.money import round_money
from splitbook.models.staging import clean_form_response, latest_submissions


def invoices_from_deals(deals: DataFrame) -> DataFrame:
    """Build invoices from cleaned or staged deals.

    Deals with a null amount are dropped; zero and negative amounts are kept. `fee` is the exact
    amount used to compute credit, and `invoice_amount` is the billed amount, rounded to cents.
    """
    return deals.filter(F.col("invoice_amount").isNotNull()).withColumns(
        {
            "fee": F.col("invoice_amount"),
            "invoice_amount": round_money("invoice_amount"),
            "inv_date": F.col("payment_term_date"),
            "term_days": F.col("payment_term_number"),
            "inv_due_date": shift_date("payment_term_date", "payment_term_number"),
        }
    )


def current_invoices(responses: DataFrame, year: int | None = None) -> DataFrame:
    """Build invoices from each job's latest raw submission, optionally for one reporting year."""
    return invoices_from_deals(clean_form_response(latest_submissions(responses, year)))


def with_first_receipt(invoices: DataFrame, receipts: DataFrame) -> DataFrame:
    """Add `paid_on`, the date of the job's earliest cleaned receipt, regardless of recruiter."""
    first_receipts = receipts.groupBy("job_order_number").agg(
        F.min("payment_received_date").alias("paid_on")
    )
    # Both sides have one row per job and are already partitioned by the join key.
    return invoices.join(first_receipts, "job_order_number", "left")


def fee_totals(invoices: DataFrame, *group_keys: ColumnOrName) -> DataFrame:
    """Aggregate `invoice_count` and `invoiced_amount` per group."""
    return invoices.groupBy(*group_keys).agg(
        F.count("*").alias("invoice_count"),
        F.sum("invoice_amount").alias("invoiced_amount"),
    )
