"""Data quality audits of the raw source sheets."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from splitbook.functions.forms import TERM_ANCHORS, parse_percent, term_days
from splitbook.functions.text import has_text, is_padded
from splitbook.models.tiers import SCHEDULE_KEY, tier_ranges
from splitbook.operators.checks import find_duplicate_keys
from splitbook.operators.joins import lookup_join, union_by_name
from splitbook.operators.ordered import with_window_columns
from splitbook.session import map_concurrently
from splitbook.sources.schemas import AMOUNT, RATE, SHEET_SCHEMAS
from splitbook.sources.tables import read_source
from splitbook.sources.workspace import materialize

_ALL_COLUMNS = [
    (sheet, name) for sheet, schema in SHEET_SCHEMAS.items() for name in schema.names
]


def audit_form_text_parsing(spark: SparkSession, source: str) -> DataFrame:
    """Report how each distinct payment term, reference date and ownership share is parsed.

    Everywhere else, unparseable values silently become null.
    """
    terms_col = "invoice_payment_terms"
    share_col = "candidate_ownership_percentage_"
    anchor_col = "reference_date_for_terms"
    column_name = F.col("column_name")
    is_parseable = F.when(
        column_name == anchor_col, F.col("raw_value").isin(*TERM_ANCHORS)
    ).otherwise(F.isnotnull("term_days") | F.isnotnull("parsed_share"))
    return (
        read_source(spark, source, "form_response")
        .unpivot([], [terms_col, share_col, anchor_col], "column_name", "raw_value")
        .dropna()
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("submissions"))
        .withColumn(
            "term_days", F.when(column_name == terms_col, term_days("raw_value"))
        )
        .withColumn(
            "parsed_share", F.when(column_name == share_col, parse_percent("raw_value"))
        )
        .withColumn("is_understood", is_parseable)
    )


def audit_tier_schedules(spark: SparkSession, source: str) -> DataFrame:
    """Find gaps and overlaps in each tier schedule's sales ranges, from 0 upwards.

    A single sweep-line pass over each schedule counts the active tiers at every boundary.
    """
    # Every row also emits an event at level 0, to detect schedules that start above 0 or cover nothing.
    events_sql = """inline(array(
        (0 as level, 0 as opened),
        (greatest(lower_amount, 0) as level, covers as opened),
        (if(higher_amount < 0, 0, higher_amount) as level, -covers as opened)))"""
    bounds = (
        tier_ranges(read_source(spark, source, "config_commission"))
        .selectExpr(
            "*", "int(higher_amount is null or higher_amount > lower_amount) as covers"
        )
        .selectExpr(*SCHEDULE_KEY, events_sql)
        .dropna(subset="level")
        .groupBy(*SCHEDULE_KEY, F.col("level").cast(AMOUNT).alias("level"))
        .agg(F.sum("opened").alias("opened"))
    )
    coverage = with_window_columns(
        materialize(bounds, "tier_bounds"),
        SCHEDULE_KEY,
        ["level"],
        totals_before={"open": "opened"},
    ).withColumn("issue", _classify_tier_coverage(F.col("open") + F.col("opened")))
    transitions = coverage.filter(
        (F.col("level") == 0)
        | (F.col("issue") != _classify_tier_coverage(F.col("open")))
    )
    return (
        with_window_columns(
            materialize(transitions, "tier_turns"),
            SCHEDULE_KEY,
            ["level"],
            following=["level"],
        )
        .filter("issue != 'sound'")
        .selectExpr(
            "recruiter_name as employee_name",
            "effective_from",
            "level as range_from",
            "following.level as range_to",
            "issue",
        )
    )


def _classify_tier_coverage(active_tiers: Column) -> Column:
    return (
        F.when(active_tiers == 0, "gap")
        .when(active_tiers == 1, "sound")
        .otherwise("overlap")
    )


def find_duplicate_sheet_rows(spark: SparkSession, source: str) -> DataFrame:
    """Find rows that are exact duplicates of an earlier row in the same sheet.

    Staging keys are derived from row position, so key uniqueness checks cannot detect these.
    """
    return _audit_all_sheets(spark, source, _find_duplicate_rows)


def _audit_all_sheets(
    spark: SparkSession, source: str, audit: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    def audit_sheet(sheet: str) -> DataFrame:
        return audit(read_source(spark, source, sheet), sheet)

    return union_by_name(map_concurrently(spark, audit_sheet, SHEET_SCHEMAS).values())


def _find_duplicate_rows(rows: DataFrame, sheet: str) -> DataFrame:
    data_cols = [name for name in rows.columns if name != "source_order"]
    # Prefilter by hash so that only candidate duplicates are shuffled in full and compared exactly.
    hashed = rows.withColumn("hash", F.xxhash64(*data_cols))
    duplicate_hashes = materialize(
        find_duplicate_keys(hashed, "hash").select("hash"), "repeated_hashes"
    )
    candidate_rows = materialize(
        hashed.join(duplicate_hashes, "hash", "semi"), "suspects"
    ).select("source_order", F.struct(*data_cols).alias("cells"))
    first_occurrences = candidate_rows.groupBy("cells").agg(
        F.min("source_order").alias("first_source_order"), F.count("*").alias("copies")
    )
    is_later = F.expr("source_order > first_source_order")
    duplicates = lookup_join(
        candidate_rows, first_occurrences, ["cells"], is_later, how="inner"
    ).drop("cells")
    return duplicates.select(F.lit(sheet).alias("source_table"), "*")


def profile_source_columns(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact counts of null, distinct, blank and padded values for every source column."""
    text, frequency = F.col("text"), F.col("count")
    is_not_null = F.isnotnull(text) | F.isnotnull("moment") | F.isnotnull("number")
    profile = (
        _audit_all_sheets(spark, source, _unpivot_cells)
        .groupBy("column_id", "text", "moment", "number")
        .count()
        .groupBy("column_id")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(~is_not_null, frequency)).alias("null_count"),
            F.count_if(is_not_null).alias("distinct_count"),
            F.max(F.when(is_not_null, frequency)).alias("top_value_count"),
            F.sum(F.when(F.isnotnull(text) & ~has_text(text), frequency)).alias(
                "blank_count"
            ),
            F.sum(F.when(is_padded(text) & has_text(text), frequency)).alias(
                "padded_count"
            ),
        )
    )
    # Left join from the declared columns so that empty sheets are reported too.
    values_sql = ", ".join(
        str((column_id, *column)) for column_id, column in enumerate(_ALL_COLUMNS)
    )
    declared = spark.sql(
        f"values {values_sql} as declared (column_id, source_table, column_name)"
    )
    return declared.join(profile, "column_id", "left").drop("column_id").fillna(0)


def _unpivot_cells(rows: DataFrame, sheet: str) -> DataFrame:
    """Unpivot to one row per cell, with the unformatted value in `text`, `moment` or `number`."""
    stack_args = ", ".join(
        f"{_ALL_COLUMNS.index((sheet, name))}, {_cell_value_sql(name, dtype)}"
        for name, dtype in rows.dtypes
    )
    stacked = rows.selectExpr(f"stack({len(rows.columns)}, {stack_args})")
    return stacked.toDF("column_id", "text", "moment", "number")


def _cell_value_sql(name: str, dtype: str) -> str:
    if dtype == "string":
        return f"{name}, null, null"
    if dtype == "timestamp_ntz":
        return f"null, {name}, null"
    if dtype == "date":
        return f"null, null, bigint(unix_date({name}))"
    if dtype.startswith("decimal"):
        return f"null, null, bigint({name} * {10**RATE.scale})"
    return f"null, null, bigint({name})"
