"""Jobs that run the declared uniqueness and not-null checks."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitbook.operators.checks import count_failures, failing_values
from splitbook.operators.joins import union_by_name
from splitbook.periods import ACTIVITY_CUTOFF, REPORTING_YEAR
from splitbook.plans.marts.catalog import MODELS, Model, define_models, stage_all
from splitbook.session import map_concurrently
from splitbook.sources.workspace import materialize_with_cleanup

# Takes a model's DataFrame, its key column and its other required columns.
Check = Callable[[DataFrame, str, Sequence[str]], DataFrame]


def build_quality_report(
    spark: SparkSession,
    source: str,
    *,
    year: int = REPORTING_YEAR,
    cutoff: datetime = ACTIVITY_CUTOFF,
) -> DataFrame:
    """Return one row per declared check, with its failure count and whether it passed."""
    results = _materialize_findings(spark, source, year, cutoff, count_failures)
    return results.drop("row_count").withColumn("passed", F.col("failures") == 0)


def quality_failures(
    spark: SparkSession,
    source: str,
    *,
    year: int = REPORTING_YEAR,
    cutoff: datetime = ACTIVITY_CUTOFF,
) -> DataFrame:
    """Return the values that failed a check, so that the source sheets can be corrected."""
    return _materialize_findings(spark, source, year, cutoff, failing_values)


def check_models(
    spark: SparkSession, model_dfs: dict[str, DataFrame], check: Check
) -> DataFrame:
    """Run `check` on every model and union the results, tagging each row with its `model`."""

    def check_model(model: Model) -> DataFrame:
        results = check(model_dfs[model.name], model.key, model.required)
        return results.select(F.lit(model.name).alias("model"), "*")

    return union_by_name(map_concurrently(spark, check_model, MODELS).values())


def _materialize_findings(
    spark: SparkSession, source: str, year: int, cutoff: datetime, check: Check
) -> DataFrame:
    staging_dfs = stage_all(spark, source, year, cutoff)

    def run_checks() -> DataFrame:
        return check_models(
            spark, define_models(spark, source, year, staging_dfs), check
        )

    return materialize_with_cleanup(spark, run_checks, "findings")
