"""Client invoice dispatch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from splitbook.functions.forms import is_yes
from splitbook.functions.text import (
    normalize_text,
    has_text,
    matching_condition_names,
    trim_text,
)
from splitbook.periods import REPORTING_YEAR
from splitbook.plans.inputs import read_invoices


def build_invoice_dispatch(
    spark: SparkSession, source: str, *, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return the recipient, attachments and dispatch blockers for each invoice in the year.

    `channel` is `email` or `instructions` if the form specifies where to send the invoice. If that
    field is blank or refers to the billing address, it is `post` and `send_to` is that address.
    `fee_calculation` discloses the candidate's salary, so it is populated only on an explicit yes.
    `blockers` is empty when an invoice is ready to send.
    """
    remit_to = F.col("remit_client_billing")
    billing_address = F.col("client_billing_address")
    has_email = remit_to.contains("@")
    has_instructions = has_text(remit_to) & ~normalize_text(remit_to).contains(
        "billing address"
    )
    channel = (
        F.when(has_email, "email")
        .when(has_instructions, "instructions")
        .when(has_text(billing_address), "post")
    )
    send_to = F.when(has_email | has_instructions, remit_to).when(
        has_text(billing_address), billing_address
    )
    blocker_conditions = {
        "no_client": ~has_text("client_name"),
        "no_recipient": send_to.isNull(),
        "nothing_to_bill": F.col("invoice_amount") <= 0,
        "no_invoice_date": F.isnull("inv_date"),
        "unreadable_terms": F.isnull("term_days"),
    }
    return read_invoices(spark, source, year).select(
        "source_order",
        "job_order_number",
        "client_name",
        "invoice_amount",
        "inv_date",
        "inv_due_date",
        channel.alias("channel"),
        trim_text(send_to).alias("send_to"),
        is_yes("is_new_w9").alias("attach_tax_form"),
        F.when(is_yes("is_fee_calculation"), _format_fee_calculation()).alias(
            "fee_calculation"
        ),
        F.array_join(matching_condition_names(blocker_conditions), ",").alias(
            "blockers"
        ),
    )


def _format_fee_calculation() -> Column:
    """Format the billing rate and base salary as text, e.g. `22.5% of 80000.00`."""
    percent = (F.col("billing_percentage_rate") * 100).cast("string")
    trimmed_percent = F.regexp_replace(percent, r"\.?0*$", "")
    return F.concat(
        trimmed_percent, F.lit("% of "), F.col("candidate_base_salary").cast("string")
    )
