"""Spark SQL versions of the staging models, since catalog views can only be defined in SQL.

The queries return exactly the same rows as the functions in `staging`. They use no precomputed
statistics, so they remain correct when the underlying tables change.
"""

from collections.abc import Iterable
from datetime import datetime

from splitbook.functions.forms import (
    STANDALONE_DIGITS_PATTERN,
    PLAIN_NUMBER_PATTERN,
    TERM_ANCHORS,
)
from splitbook.functions.money import FRACTION_TYPE
from splitbook.functions.text import PADDING_PATTERN
from splitbook.models.staging import (
    RECIPIENT_LIST_COLUMN,
    RELATIONSHIP_RENAMES,
    RESPONSE_RENAMES,
    DERIVED_COLUMNS_AFTER,
)
from splitbook.sources.schemas import SHEET_SCHEMAS

_ANCHOR_CASES_SQL = " ".join(
    f"WHEN '{choice}' THEN {date_col}" for choice, date_col in TERM_ANCHORS.items()
)
_PERCENT_SQL = f"""regexp_substr(
    regexp_replace(candidate_ownership_percentage_, '[^0-9.-]', ''), r'{PLAIN_NUMBER_PATTERN}'
)"""
_DERIVED_COLUMN_SQL = {
    "invoice_amount": "billing_percentage_rate * candidate_s_base_salary",
    "payment_term_number": (
        f"try_cast(regexp_substr(invoice_payment_terms, r'{STANDALONE_DIGITS_PATTERN}') AS int)"
    ),
    "payment_term_date": f"CASE reference_date_for_terms {_ANCHOR_CASES_SQL} END",
    "candidate_ownership_percentage_": (
        f"cast(try_cast({_PERCENT_SQL} AS decimal(9,4)) * 0.01 AS {FRACTION_TYPE})"
    ),
    "payment_received_date": "cast(payment_received_date AS date)",
}
_COLUMN_RENAMES = (
    RESPONSE_RENAMES | RELATIONSHIP_RENAMES | {"employee__name": "recruiter_name"}
)


def staging_sql(sheet: str, table: str, year: int, cutoff: datetime) -> str:
    """Build the staging query for a sheet, given the SQL identifier of its raw table."""
    if sheet == "form_response":
        return _staged_responses_sql(table, year)
    if sheet == "form_activity":
        return _staged_activity_sql(table, cutoff)
    return f"{_staged_select_sql(sheet, _cleaned_column_exprs(sheet))} FROM ({_row_number_sql(_raw_select_sql(sheet, table))})"


def _staged_responses_sql(table: str, year: int) -> str:
    return f"""
        {_staged_select_sql("form_response", _cleaned_column_exprs("form_response"))}
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY job_order_number
                ORDER BY form_timestamp DESC NULLS LAST, source_order DESC
            ) AS recency
            FROM ({_raw_select_sql("form_response", table)})
        )
        JOIN ({_row_number_sql(f"SELECT source_order FROM {table}")}) USING (source_order)
        WHERE recency = 1 AND year(offer_signature_date) = {year:d}
    """


def _staged_activity_sql(table: str, cutoff: datetime) -> str:
    recipients_sql = f"split({RECIPIENT_LIST_COLUMN}, ',')"
    submissions_sql = f"{_raw_select_sql('form_activity', table)} WHERE {RECIPIENT_LIST_COLUMN} IS NOT NULL"
    columns = (
        "form_timestamp AS last_modified",
        "email_address AS last_modified_by",
        "activity_bonus_month",
        f"regexp_replace(entry, r'{PADDING_PATTERN}', '') AS activity_bonus_recipient",
    )
    return f"""
        {_staged_select_sql("form_activity", columns, "number + list_index")}
        FROM ({_row_number_sql(submissions_sql, f"size({recipients_sql})")})
        LATERAL VIEW posexplode({recipients_sql}) AS list_index, entry
        WHERE form_timestamp > TIMESTAMP_NTZ '{cutoff.isoformat()}'
    """


def _raw_select_sql(sheet: str, table: str) -> str:
    return f"SELECT {', '.join(SHEET_SCHEMAS[sheet].names)} FROM {table}"


def _cleaned_column_exprs(sheet: str) -> list[str]:
    names = (
        name
        for raw_name in SHEET_SCHEMAS[sheet].names[1:]
        for name in (raw_name, *DERIVED_COLUMNS_AFTER.get(raw_name, ()))
    )
    return [
        f"{_DERIVED_COLUMN_SQL.get(name, name)} AS {_COLUMN_RENAMES.get(name, name)}"
        for name in names
    ]


def _staged_select_sql(
    sheet: str, columns: Iterable[str], row_number_expr: str = "number"
) -> str:
    return f"""
        SELECT md5('{sheet}-' || string({row_number_expr})) AS {sheet}_pk, {", ".join(columns)},
            '{sheet}' AS source_key, {row_number_expr} AS source_row_number
    """


def _row_number_sql(subquery: str, size_expr: str = "1") -> str:
    """Build a query that adds `number`: 1 plus the sum of `size_expr` over preceding rows.

    Rows are ordered by `source_order`, which is split into its low 20 bits, the next 22 and the
    rest. This limits each window to 2**20 rows or 2**22 counts, regardless of its distribution.
    """
    return f"""
        WITH sized AS (
            SELECT *, {size_expr} AS size, shiftright(zeroifnull(source_order), 20) AS block
            FROM ({subquery})
        ), blocks AS (
            SELECT block, shiftright(block, 22) AS section, sum(size) AS size
            FROM sized GROUP BY block
        ), sections AS (
            SELECT section, sum(sum(size)) OVER (ORDER BY section) - sum(size) AS skipped
            FROM blocks GROUP BY section
        ), starts AS (
            SELECT /*+ MERGE(sections) */ block,
                skipped + sum(size) OVER (PARTITION BY section ORDER BY block) - size AS start
            FROM blocks JOIN sections USING (section)
        )
        SELECT /*+ MERGE(starts) */ sized.*,
            start + sum(size) OVER (PARTITION BY block ORDER BY source_order) - size + 1 AS number
        FROM sized JOIN starts USING (block)
    """
