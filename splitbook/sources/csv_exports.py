"""Lossless ingestion of CSV sheet exports into typed tables.

An export is a UTF-8 file, or a directory of them, named `<sheet>.csv`: RFC 4180 with a header. An
empty field is null, and a pair of quotes is an empty string. Fields may span lines, so files are
not splittable across tasks; export a large sheet as multiple files, as `export_sheet` does.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    StructField,
    StructType,
    TimestampNTZType,
)

from splitbook.operators.joins import union_by_name
from splitbook.session import map_concurrently
from splitbook.sources.schemas import SHEET_SCHEMAS, TEXT
from splitbook.sources.tables import write_table
from splitbook.sources.workspace import (
    discarding_intermediates,
    materialize,
    new_scratch_path,
)

# Approximate size limit for an exported file, which also bounds the input per task on load.
MAX_FILE_BYTES = 64 * 2**20

# Prevents a single oversized cell from splitting the whole sheet into many small files.
_MIN_FILE_ROWS = 1000
# Per-cell allowance for a number, a timestamp or the quotes around a string, plus the delimiter.
_CELL_BYTES = 32
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_DATE_PATTERN = r"[+-]?\d{4,7}-\d\d-\d\d"


def export_sheet(df: DataFrame, export_dir: str, sheet: str) -> None:
    """Write a sheet in the format that `load_exports` reads. Fail if the export already exists.

    File size is bounded regardless of partitioning, so larger sheets produce more files. Measuring
    row size takes an extra pass, so materialize `df` first if it is expensive to compute.
    """
    writer = df.write.options(
        **_CSV_OPTIONS,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=_estimate_rows_per_file(df),
    )
    writer.csv(f"{export_dir}/{sheet}.csv", header=True)


def _estimate_rows_per_file(df: DataFrame) -> int:
    """Estimate how many rows fit in a file, based on the size of the largest row."""
    string_sizes = (
        F.octet_length(field.name) for field in df.schema if field.dataType == TEXT
    )
    row_bytes = sum(
        map(F.zeroifnull, string_sizes),
        F.lit(_CELL_BYTES * len(df.columns)).cast("bigint"),
    )
    (max_row_bytes,) = df.agg(F.max(row_bytes)).first()
    return max(MAX_FILE_BYTES // (max_row_bytes or 1), _MIN_FILE_ROWS)


def load_exports(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Load the seven CSV exports into typed tables and return load statistics per sheet.

    Rows with an invalid value or the wrong number of fields are written to `quarantine_<sheet>`
    with their raw text. A header mismatch fails the load before any table is overwritten. After
    loading, `target` can be used as the source for every other job.
    """
    target = target or new_scratch_path(spark, "sheets")

    def parse_sheet(sheet: str) -> DataFrame:
        return materialize(_parse_export(spark, source, sheet), f"parsed_{sheet}")

    with discarding_intermediates(spark):
        parsed = map_concurrently(spark, parse_sheet, SHEET_SCHEMAS)
        summaries = map_concurrently(
            spark,
            lambda sheet: _write_parsed_sheet(parsed[sheet], target, sheet),
            SHEET_SCHEMAS,
        )
    return union_by_name(summaries.values())


def _parse_export(spark: SparkSession, export_dir: str, sheet: str) -> DataFrame:
    """Parse an export into typed columns, with `raw_text` and `bad_columns` for invalid rows."""
    schema = SHEET_SCHEMAS[sheet]
    raw = spark.read.options(**_CSV_OPTIONS).csv(
        f"{export_dir}/{sheet}.csv",
        # Read as strings and cast below: the CSV reader rounds numbers and parses dates leniently.
        schema=StructType(
            [StructField(name, TEXT) for name in [*schema.names, "misshapen"]]
        ),
        header=True,
        enforceSchema=False,
        multiLine=True,
        columnNameOfCorruptRecord="misshapen",
        # By default a quoted empty string also reads as null, so use a sentinel found in no file.
        nullValue=uuid.uuid4().hex,
    )
    fields_to_cast = [field for field in schema if field.dataType != TEXT]
    bad_column_names = (
        F.when(F.expr(f"{field.name} != '' and typed.{field.name} is null"), field.name)
        for field in fields_to_cast
    )
    row_text = F.to_csv(F.struct(*schema.names), _CSV_OPTIONS)
    return (
        raw.withColumn("typed", F.struct(*map(_cast_cell_strictly, fields_to_cast)))
        .withColumn("bad_columns", F.concat_ws(",", *bad_column_names))
        .select(
            *(
                f"typed.{field.name}" if field in fields_to_cast else field.name
                for field in schema
            ),
            F.coalesce("misshapen", F.when(F.col("bad_columns") != "", row_text)).alias(
                "raw_text"
            ),
            "bad_columns",
        )
    )


def _cast_cell_strictly(field: StructField) -> Column:
    """Cast a string column to the field's type, returning null for invalid or lossy casts."""
    match field.dataType:
        case DateType():
            pattern = _DATE_PATTERN
        case TimestampNTZType():
            pattern = _DATE_PATTERN + r"([ T]\d\d:\d\d(:\d\d(\.\d{1,6}0*)?)?)?"
        case DecimalType(scale=scale):
            pattern = rf"[+-]?\d*(\.\d{{0,{scale}}}0*)?"
        case _:
            pattern = r"[+-]?\d+"
    value = F.col(field.name)
    return F.when(value.rlike(rf"^{pattern}\z"), value.try_cast(field.dataType)).alias(
        field.name
    )


def _write_parsed_sheet(parsed: DataFrame, target: str, sheet: str) -> DataFrame:
    schema = SHEET_SCHEMAS[sheet]
    loaded = write_table(
        parsed.filter("raw_text is null").select(*schema.names), target, sheet
    )
    invalid_rows = parsed.filter("raw_text is not null").select(
        "source_order", "bad_columns", "raw_text"
    )
    quarantined = write_table(invalid_rows, target, f"quarantine_{sheet}")

    null_count_sql = " + ".join(f"int({name} is null)" for name in schema.names)
    char_count_sql = " + ".join(
        f"coalesce(length({field.name}), 0L)"
        for field in schema
        if field.dataType == TEXT
    )
    return loaded.agg(
        F.count("*").alias("loaded_rows"),
        F.expr(f"coalesce(sum({null_count_sql}), 0) as null_cells"),
        F.expr(f"coalesce(sum({char_count_sql}), 0) as text_characters"),
    ).select(
        F.lit(sheet).alias("source_table"),
        "loaded_rows",
        quarantined.agg(F.count("*")).scalar().alias("quarantined_rows"),
        "null_cells",
        "text_characters",
    )
