"""Staging jobs. Each publishes its result as a view named after the job.

Individual jobs publish temporary views. `publish_staging_views` publishes permanent views.
"""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from splitbook.models.staging import (
    clean_form_payment,
    clean_relationships,
    stage_activity,
    stage_responses,
    stage_sheet,
)
from splitbook.models.staging_sql import staging_sql
from splitbook.periods import ACTIVITY_CUTOFF, REPORTING_YEAR
from splitbook.session import map_concurrently
from splitbook.sources.tables import (
    is_catalog_location,
    publish_permanent_view,
    publish_temp_view,
    read_source,
    sql_identifier,
)

VIEW_SHEETS = {
    "stage_form_response": "form_response",
    "stage_form_activity": "form_activity",
    "stage_form_payment": "form_payment",
    "stage_config_bonus": "config_bonus",
    "stage_config_commission": "config_commission",
    "stage_config_relationship": "config_commission_relationship",
    "stage_config_draw": "config_draw",
}
_CLEANERS = {
    "form_payment": clean_form_payment,
    "config_commission_relationship": clean_relationships,
}


def stage_form_response(
    spark: SparkSession, source: str, *, year: int = REPORTING_YEAR
) -> DataFrame:
    """Stage the latest submission for each job signed in the year, parsed and priced."""
    return publish_staging_view(spark, source, "stage_form_response", year=year)


def stage_form_activity(
    spark: SparkSession, source: str, *, cutoff: datetime = ACTIVITY_CUTOFF
) -> DataFrame:
    """Stage activity forms submitted after the cutoff, with one row per bonus recipient."""
    return publish_staging_view(spark, source, "stage_form_activity", cutoff=cutoff)


def stage_form_payment(spark: SparkSession, source: str) -> DataFrame:
    """Stage all payment receipts, with timestamps truncated to dates."""
    return publish_staging_view(spark, source, "stage_form_payment")


def stage_config_bonus(spark: SparkSession, source: str) -> DataFrame:
    """Stage all versions of each bonus plan."""
    return publish_staging_view(spark, source, "stage_config_bonus")


def stage_config_commission(spark: SparkSession, source: str) -> DataFrame:
    """Stage all tiers of each commission schedule."""
    return publish_staging_view(spark, source, "stage_config_commission")


def stage_config_relationship(spark: SparkSession, source: str) -> DataFrame:
    """Stage all rows that define a recruiter's email, hold period or secondary recruiter."""
    return publish_staging_view(spark, source, "stage_config_relationship")


def stage_config_draw(spark: SparkSession, source: str) -> DataFrame:
    """Stage all versions of each draw (pay advance)."""
    return publish_staging_view(spark, source, "stage_config_draw")


def publish_staging_views(
    spark: SparkSession,
    source: str,
    *,
    target: str = "catalog:staging",
    year: int = REPORTING_YEAR,
    cutoff: datetime = ACTIVITY_CUTOFF,
) -> DataFrame:
    """Publish the seven staged sheets as permanent catalog views and return one row per view.

    The views are not materialized, so they reflect changes to their sources. `target` is a
    database, created if missing. Nothing is published unless all sources pass schema validation.
    """
    map_concurrently(
        spark, lambda sheet: read_source(spark, source, sheet), VIEW_SHEETS.values()
    )
    published = []
    for view, sheet in VIEW_SHEETS.items():
        query = staging_sql(sheet, sql_identifier(spark, source, sheet), year, cutoff)
        published.append(
            {"model": view, "view": publish_permanent_view(spark, query, target, view)}
        )
    return spark.createDataFrame(pa.Table.from_pylist(published))


def publish_staging_view(
    spark: SparkSession,
    source: str,
    view: str,
    year: int = REPORTING_YEAR,
    cutoff: datetime = ACTIVITY_CUTOFF,
) -> DataFrame:
    """Publish one of `VIEW_SHEETS` as a temporary view and return its DataFrame.

    A view over a directory reads only the files present when it is created. A view over a catalog
    table reflects later changes to the table.
    """
    sheet = VIEW_SHEETS[view]
    raw = read_source(spark, source, sheet)
    if is_catalog_location(source):
        staged = spark.sql(
            staging_sql(sheet, sql_identifier(spark, source, sheet), year, cutoff)
        )
    elif sheet == "form_response":
        staged = stage_responses(raw, year)
    elif sheet == "form_activity":
        staged = stage_activity(raw, cutoff)
    else:
        staged = stage_sheet(
            _CLEANERS[sheet](raw) if sheet in _CLEANERS else raw, sheet
        )
    return publish_temp_view(staged, view)
