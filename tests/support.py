"""Helpers for building test input sheets and comparing results."""

import os
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from splitbook.operators.skew import MIN_HEAVY_ROWS_SETTING
from splitbook.sources.schemas import SOURCE_SCHEMAS
from splitbook.sources.workspace import CHECKPOINT_SETTING

# Force large-data query plans on small inputs: disable broadcast joins and enable skew handling.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MIN_HEAVY_ROWS_SETTING: "0",
}


def data_folder(name: str) -> str:
    """Return the path of the named dataset under `TEST_DATA_DIR`."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_sheet_table(sheet: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build a sheet's Arrow table from partial rows. Dates and decimals may be strings."""
    schema = to_arrow_schema(SOURCE_SCHEMAS[sheet])
    typed_rows = [
        {"source_order": position}
        | {
            name: _coerce_value(value, schema.field(name).type)
            for name, value in row.items()
        }
        for position, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def _coerce_value(value: object, data_type: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    return value


def write_sheets(folder: Path, **sheets: Iterable[Mapping]) -> str:
    """Write all sheets and entry logs as Parquet, empty by default, and return the source path."""
    folder.mkdir(parents=True, exist_ok=True)
    for sheet in SOURCE_SCHEMAS:
        pq.write_table(
            make_sheet_table(sheet, sheets.get(sheet, ())), folder / f"{sheet}.parquet"
        )
    return str(folder)


def deal(
    job: str | None, fee: object = "1000", day: str | None = "2026-01-10", **cells
) -> dict:
    """Build a 2026 submission billing `fee` on `day`, credited to Ana. `cells` override fields."""
    return {
        "form_timestamp": "2026-01-05 09:00:00",
        "job_order_number": job,
        "client_name": "Acme",
        "billing_percentage_rate": "1",
        "candidate_s_base_salary": fee,
        "offer_signature_date": "2026-01-05",
        "work_start_date": day,
        "invoice_payment_terms": "Net 30",
        "reference_date_for_terms": "Work Start Date",
        "agreement_job_order_percentage": "1",
        "agreement_job_order_recruiter": "Ana",
    } | cells


def shared_deal(
    job: str | None, fee: object, recruiter: str, manager: str, **cells
) -> dict:
    """Build a `deal` split equally between the job order recruiter and the account manager."""
    shares = {
        "agreement_job_order_percentage": "0.5",
        "account_manager_percentage": "0.5",
    }
    roles = {
        "agreement_job_order_recruiter": recruiter,
        "account_manager_recruiter": manager,
    }
    return deal(job, fee) | shares | roles | cells


def plan(threshold: object, amount: str, **cells) -> dict:
    """Build a bonus plan row for Ana starting in 2026. `cells` override fields."""
    return {
        "employee_name": "Ana",
        "bonus_plan": "Plan",
        "bonus_start_date": "2026-01-01",
        "bonus_threshold": threshold,
        "bonus_amount": amount,
        "effective_from": "2025-01-01",
    } | cells


def draw(name: str = "Ana", **cells) -> dict:
    """Build an open-ended draw of 100 per pay cycle starting in 2026. `cells` override fields."""
    return {
        "employee_name": name,
        "draw_start_date": "2026-01-01",
        "draw_amount": "100",
    } | cells


def activity_row(
    names: str | None, month: str | None, sent: str | None = "2026-03-02"
) -> dict:
    """Build an activity form row."""
    return {
        "form_timestamp": sent,
        "activity_bonus_month": month,
        "activity_bonus_recipient_s__": names,
    }


def tier(lower: str | None, higher: str | None, rate: str | None, **cells) -> dict:
    """Build a commission tier for Ana effective from 2025. `cells` override fields."""
    return {
        "employee_name": "Ana",
        "lower_amount": lower,
        "higher_amount": higher,
        "commission_percentage": rate,
        "effective_from": "2025-01-01",
    } | cells


def rule(name: str | None, **cells) -> dict:
    """Build a commission relationship row effective from 2025. `cells` override fields."""
    return {"primary_employee__name": name, "effective_from": "2025-01-01"} | cells


def receipt(job: str | None, received_at: str | None, name: str | None = "Ana") -> dict:
    """Build a payment form row."""
    return {
        "job_order_number": job,
        "payment_received_date": received_at,
        "employee__name": name,
    }


def run_sql(sql: str, source: str) -> pa.Table:
    """Run DuckDB SQL over the tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return the rows as a multiset of tuples, with floats rounded to 12 significant digits."""
    if columns:
        result = result.select(list(columns))
    return Counter(zip(*map(_normalize_values, _to_arrow(result).columns), strict=True))


def format_rows(result: DataFrame, *columns: str) -> list[str]:
    """Format the rows as sorted, pipe-delimited strings for comparison with expected values."""
    return sorted(
        " | ".join(map(str, row)) for row in rows_of(result, *columns).elements()
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order."""
    tables = _to_arrow(actual), _to_arrow(expected)
    actual_schema, expected_schema = (
        [(f.name, f.type) for f in table.schema] for table in tables
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    actual_rows, expected_rows = map(rows_of, tables)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows such as {extra[:3]}\n"
        f"{len(missing)} missing rows such as {missing[:3]}"
    )


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _normalize_values(column: pa.ChunkedArray) -> list:
    if pa.types.is_date(column.type):
        # Cast to string because Python dates cannot represent years after 9999.
        column = column.cast(pa.string())
    values = column.to_pylist()
    return [
        float(f"{value:.12g}") if isinstance(value, float) else value
        for value in values
    ]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def recording_intermediates(
    spark: SparkSession,
) -> Iterator[dict[str, list[pq.FileMetaData]]]:
    """Yield Parquet footers by label, populated on exit from the new checkpoints still on disk."""
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    footers = defaultdict(list)
    existing_dirs = set(checkpoint_dir.iterdir())
    yield footers
    for folder in set(checkpoint_dir.iterdir()) - existing_dirs:
        footers[folder.name.split("-")[0]] += map(
            pq.read_metadata, folder.rglob("part-*.parquet")
        )
