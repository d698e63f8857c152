"""Staging transformations for the raw sheets.

Cleaning renames columns and parses values, preserving `source_order`. Staging also renumbers
`source_order` consecutively and derives a surrogate key and lineage columns from it. Jobs that
don't output the surrogate key use cleaned sheets, which avoids the shuffle for row numbering.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitbook.functions.dates import timestamp_literal, to_day
from splitbook.functions.forms import anchor_date, parse_percent, term_days
from splitbook.functions.keys import surrogate_key
from splitbook.functions.money import invoice_amount
from splitbook.functions.text import split_list, trim_text
from splitbook.operators.latest import latest_per_key
from splitbook.operators.numbering import number_rows

# Sorts a job's submissions from oldest to newest; a null timestamp sorts as the oldest.
SUBMISSION_ORDER = ("form_timestamp", "source_order")

RECIPIENT_LIST_COLUMN = "activity_bonus_recipient_s__"

# Raw columns required to select and clean a job's latest submission.
DEAL_COLUMNS = (
    "job_order_number",
    *SUBMISSION_ORDER,
    "billing_percentage_rate",
    "candidate_s_base_salary",
    "work_start_date",
    "offer_signature_date",
    "invoice_payment_terms",
    "reference_date_for_terms",
    "candidate_ownership_percentage_",
)

# Maps raw placement form headers to staged column names.
RESPONSE_RENAMES = {
    "form_timestamp": "last_modified",
    "new_client_needing_w9_": "is_new_w9",
    "include_fee_calculation": "is_fee_calculation",
    "remit_client_billing_": "remit_client_billing",
    "candidate_s_base_salary": "candidate_base_salary",
    "reference_date_for_terms": "invoice_payment_date",
    "working_candidate_percentage_": "working_candidate_percentage",
    "candidate_ownership_percentage_": "candidate_ownership_percentage",
}

RELATIONSHIP_RENAMES = {
    "primary_employee__name": "primary_recruiter_name",
    "primary_employee_email": "primary_recruiter_email",
    "secondary_employee_name": "secondary_recruiter_name",
    "secondary__employee_email": "secondary_recruiter_email",
}

# In the staged view, derived columns directly follow their raw source column.
DERIVED_COLUMNS_AFTER = {
    "candidate_s_base_salary": ("invoice_amount",),
    "invoice_payment_terms": ("payment_term_number", "payment_term_date"),
}


def latest_submissions(responses: DataFrame, year: int | None = None) -> DataFrame:
    """Return each job's latest raw submission, optionally filtered to offers signed in `year`.

    Null job numbers are treated as one job. Never filter before deduplicating: a correction that
    moves a deal to another year or removes its price must still supersede the earlier submission.
    """
    year_filter = None if year is None else in_reporting_year(year)
    return latest_per_key(
        responses, ["job_order_number"], SUBMISSION_ORDER, keep=year_filter
    )


def in_reporting_year(year: int | None) -> Column:
    """Return a predicate for offers signed in `year`. None matches all deals, even undated ones."""
    if year is None:
        return F.lit(True)
    return F.col("offer_signature_date").between(date(year, 1, 1), date(year, 12, 31))


def after_cutoff(cutoff: datetime) -> Column:
    """Return a predicate for raw forms submitted strictly after the cutoff."""
    return F.col("form_timestamp") > timestamp_literal(cutoff)


def clean_form_response(responses: DataFrame) -> DataFrame:
    """Compute invoice amounts, parse free-text fields and rename the placement form's columns."""
    derived_columns = {
        "invoice_amount": invoice_amount(
            "billing_percentage_rate", "candidate_s_base_salary"
        ),
        "payment_term_number": term_days("invoice_payment_terms"),
        "payment_term_date": anchor_date("reference_date_for_terms"),
        # This is the only share that the form collects as a free-text percentage.
        "candidate_ownership_percentage_": parse_percent(
            "candidate_ownership_percentage_"
        ),
    }
    return responses.withColumns(derived_columns).withColumnsRenamed(RESPONSE_RENAMES)


def explode_recipients(activity: DataFrame) -> DataFrame:
    """Explode the activity form to one row per recipient, keeping empty and duplicate entries."""
    entries = F.posexplode(split_list(RECIPIENT_LIST_COLUMN)).alias(
        "list_index", "entry"
    )
    return activity.select("*", entries).select(
        "source_order",
        "list_index",
        F.col("form_timestamp").alias("last_modified"),
        F.col("email_address").alias("last_modified_by"),
        "activity_bonus_month",
        trim_text("entry").alias("activity_bonus_recipient"),
    )


def clean_form_payment(payments: DataFrame) -> DataFrame:
    """Clean the payment form, truncating the received timestamp to a date."""
    return payments.select(
        "source_order",
        "job_order_number",
        to_day("payment_received_date").alias("payment_received_date"),
        F.col("employee__name").alias("recruiter_name"),
    )


def clean_relationships(relationships: DataFrame) -> DataFrame:
    """Rename the employee columns to recruiter columns for consistency with the forms."""
    return relationships.withColumnsRenamed(RELATIONSHIP_RENAMES)


def stage_sheet(cleaned: DataFrame, sheet: str) -> DataFrame:
    """Stage a cleaned sheet without filtering any rows."""
    return with_lineage_columns(number_rows(cleaned, "source_order"), sheet)


def stage_responses(responses: DataFrame, year: int | None) -> DataFrame:
    """Stage the latest submissions for `year`, with row numbers computed over all submissions."""
    deals = clean_form_response(latest_submissions(responses, year))
    columns = [
        name
        for raw_name in responses.columns
        for name in (
            RESPONSE_RENAMES.get(raw_name, raw_name),
            *DERIVED_COLUMNS_AFTER.get(raw_name, ()),
        )
    ]
    numbered = number_rows(deals.select(*columns), "source_order", among=responses)
    return with_lineage_columns(numbered, "form_response")


def stage_activity(activity: DataFrame, cutoff: datetime) -> DataFrame:
    """Stage recipients submitted after the cutoff, with row numbers assigned before filtering."""
    submissions = activity.filter(F.col(RECIPIENT_LIST_COLUMN).isNotNull())
    # Reserve row numbers before exploding, to shuffle one row per list instead of per recipient.
    numbered = number_rows(
        submissions, "source_order", size=F.size(split_list(RECIPIENT_LIST_COLUMN))
    )
    recipients = explode_recipients(numbered.filter(after_cutoff(cutoff)))
    row_number = F.col("source_order") + F.col("list_index")
    return with_lineage_columns(
        recipients.withColumn("source_order", row_number).drop("list_index"),
        "form_activity",
    )


def with_lineage_columns(numbered: DataFrame, sheet: str) -> DataFrame:
    """Replace a consecutive `source_order` with the sheet's surrogate key and lineage columns."""
    return numbered.select(
        surrogate_key(F.lit(sheet), "source_order").alias(f"{sheet}_pk"),
        "*",
        F.lit(sheet).alias("source_key"),
        F.col("source_order").alias("source_row_number"),
    ).drop("source_order")
