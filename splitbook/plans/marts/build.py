"""Entry point for the end-to-end mart build."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from splitbook.operators.checks import count_failures
from splitbook.periods import ACTIVITY_CUTOFF, REPORTING_YEAR
from splitbook.plans.marts.catalog import (
    MATERIALIZATIONS,
    MODELS,
    define_models,
    stage_all,
)
from splitbook.plans.marts.quality import check_models
from splitbook.plans.staging.views import publish_staging_views
from splitbook.session import map_concurrently
from splitbook.sources.tables import is_catalog_location, write_table
from splitbook.sources.workspace import materialize_with_cleanup, new_scratch_path


def build_commission_marts(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    year: int = REPORTING_YEAR,
    cutoff: datetime = ACTIVITY_CUTOFF,
) -> DataFrame:
    """Publish the staging views, write both marts, and report row counts and check results per model.

    Nothing is written unless all seven sources have their required columns. Each mart is replaced
    atomically, so an interrupted build can be completed by rerunning it. Checks run against the
    written marts; failures are reported but do not fail the build. If the target is a database, the
    staging views are also created there as permanent views.
    """
    target = target or new_scratch_path(spark, "marts")
    staging_dfs = stage_all(spark, source, year, cutoff)
    if is_catalog_location(target):
        publish_staging_views(spark, source, target=target, year=year, cutoff=cutoff)

    def write_and_check() -> DataFrame:
        model_dfs = define_models(spark, source, year, staging_dfs)
        marts = [model.name for model in MODELS if model.layer == "marts"]
        model_dfs |= map_concurrently(
            spark, lambda mart: write_table(model_dfs[mart], target, mart), marts
        )
        return check_models(spark, model_dfs, count_failures)

    layer = _map_column_values("model", {model.name: model.layer for model in MODELS})
    return (
        materialize_with_cleanup(spark, write_and_check, "findings")
        .withColumn("layer", layer)
        .withColumn("materialization", _map_column_values("layer", MATERIALIZATIONS))
        .groupBy("model", "layer", "materialization")
        .agg(
            F.max("row_count").alias("row_count"),
            F.count("*").alias("checks_run"),
            F.count_if(F.col("failures") > 0).alias("checks_failed"),
        )
    )


def _map_column_values(name: str, mapping: Mapping[str, str]) -> Column:
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[
        F.col(name)
    ]
