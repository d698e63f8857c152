"""Schema definitions for the seven raw sheets and their entry logs.

Column names are the sheets' sanitized headers, including extra underscores. Each sheet starts with
`source_order`, the row's position, which is non-null and unique but may have gaps. All other
columns are nullable and may hold any value of their type.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
INTEGER = IntegerType()
AMOUNT = DecimalType(14, 2)
RATE = DecimalType(9, 6)


def _build_sheet_schema(**columns: DataType) -> StructType:
    columns = {"source_order": LongType(), **columns}
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SHEET_SCHEMAS = {
    "form_response": _build_sheet_schema(
        form_timestamp=TIMESTAMP,
        email_address=TEXT,
        job_order_number=TEXT,
        client_name=TEXT,
        new_client_needing_w9_=TEXT,
        client_billing_address=TEXT,
        include_fee_calculation=TEXT,
        remit_client_billing_=TEXT,
        candidate_name=TEXT,
        position_title=TEXT,
        client_hiring_manager=TEXT,
        billing_percentage_rate=RATE,
        candidate_s_base_salary=AMOUNT,
        work_start_date=DATE,
        offer_signature_date=DATE,
        invoice_payment_terms=TEXT,
        reference_date_for_terms=TEXT,
        agreement_job_order_percentage=RATE,
        agreement_job_order_recruiter=TEXT,
        account_manager_percentage=RATE,
        account_manager_recruiter=TEXT,
        working_candidate_percentage_=RATE,
        working_candidate_recruiter=TEXT,
        candidate_ownership_percentage_=TEXT,
        candidate_ownership_recruiter=TEXT,
        researcher_percentage=RATE,
        researcher_recruiter=TEXT,
    ),
    "form_activity": _build_sheet_schema(
        form_timestamp=TIMESTAMP,
        email_address=TEXT,
        activity_bonus_month=DATE,
        activity_bonus_recipient_s__=TEXT,
    ),
    "form_payment": _build_sheet_schema(
        job_order_number=TEXT,
        payment_received_date=TIMESTAMP,
        employee__name=TEXT,
    ),
    "config_bonus": _build_sheet_schema(
        employee_name=TEXT,
        employee_email=TEXT,
        bonus_plan=TEXT,
        bonus_start_date=DATE,
        bonus_end_date=DATE,
        bonus_threshold=AMOUNT,
        bonus_amount=AMOUNT,
        effective_from=DATE,
    ),
    "config_commission": _build_sheet_schema(
        employee_name=TEXT,
        employee_email=TEXT,
        commission_tier=INTEGER,
        lower_amount=AMOUNT,
        higher_amount=AMOUNT,
        commission_percentage=RATE,
        effective_from=DATE,
    ),
    "config_commission_relationship": _build_sheet_schema(
        primary_employee__name=TEXT,
        primary_employee_email=TEXT,
        secondary_employee_name=TEXT,
        secondary__employee_email=TEXT,
        commission_rate=RATE,
        commission_hold_days=INTEGER,
        effective_from=DATE,
    ),
    "config_draw": _build_sheet_schema(
        employee_name=TEXT,
        employee_email=TEXT,
        bonus_plan=TEXT,
        draw_start_date=DATE,
        draw_end_date=DATE,
        draw_amount=AMOUNT,
        draw_max=AMOUNT,
        balance_owed=AMOUNT,
        note=TEXT,
        effective_from=DATE,
    ),
}

# The event time or effective date column for each sheet.
DATE_COLUMN_BY_SHEET = dict.fromkeys(SHEET_SCHEMAS, "effective_from") | {
    "form_response": "form_timestamp",
    "form_activity": "form_timestamp",
    "form_payment": "payment_received_date",
}

# Sheets without a `form_timestamp` may have an entry log recording when each row was entered.
ENTRY_LOG_SCHEMAS = {
    f"{sheet}_log": _build_sheet_schema(entered_at=TIMESTAMP)
    for sheet, schema in SHEET_SCHEMAS.items()
    if "form_timestamp" not in schema.names
}
SOURCE_SCHEMAS = SHEET_SCHEMAS | ENTRY_LOG_SCHEMAS


class SchemaError(ValueError):
    """Raised when a source's columns do not match its declared schema."""
