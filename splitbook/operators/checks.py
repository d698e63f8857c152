"""Uniqueness and not-null checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DataQualityError(ValueError):
    """Raised when rows violate a required data quality rule."""


def find_duplicate_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Return duplicate keys with their `occurrences`, ignoring all-null keys."""
    counts = df.dropna(how="all", subset=columns).groupBy(*columns).count()
    return counts.filter("count > 1").withColumnRenamed("count", "occurrences")


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` is null."""
    return df.filter(F.col(column).isNull())


def count_failures(df: DataFrame, key: str, required: Sequence[str] = ()) -> DataFrame:
    """Check in one pass that `key` is unique and that it and the `required` columns are not null.

    Returns one row per check, even for empty input, with `column_name`, `check_name`, `failures`
    and the input `row_count`. `failures` counts distinct duplicated keys or rows with a null.
    """
    failure_counts = {
        (key, "unique"): F.count_if(F.col(key).isNotNull() & (F.col("_rows") > 1)),
        **{
            (name, "not_null"): F.zeroifnull(F.sum(f"_no_{name}"))
            for name in (key, *required)
        },
    }
    results = (
        F.struct(*_check_label_columns(name, check), count.alias("failures"))
        for (name, check), count in failure_counts.items()
    )
    return (
        _counts_per_key(df, key, required)
        .agg(
            F.array(*results).alias("results"),
            F.zeroifnull(F.sum("_rows")).alias("row_count"),
        )
        .select(F.inline("results"), "row_count")
    )


def failing_values(df: DataFrame, key: str, required: Sequence[str] = ()) -> DataFrame:
    """Return the details for `count_failures`: one row per duplicate key and per column with nulls.

    The output columns are `column_name`, `check_name`, `failing_value` and `occurrences`.
    """

    def build_violation(
        name: str, check: str, value: Column, occurrences: Column
    ) -> Column:
        failing_value = value.cast("string").alias("failing_value")
        return F.struct(
            *_check_label_columns(name, check),
            failing_value,
            occurrences.alias("occurrences"),
        )

    duplicate_count = F.when(
        F.col(key).isNotNull() & (F.col("_rows") > 1), F.col("_rows")
    )
    null_violations = (
        build_violation(name, "not_null", F.lit(None), F.col(f"_no_{name}"))
        for name in (key, *required)
    )
    violations = F.array(
        build_violation(key, "unique", F.col(key), duplicate_count), *null_violations
    )
    return (
        _counts_per_key(df, key, required)
        .select(F.inline(violations))
        .filter("occurrences > 0")
        .groupBy("column_name", "check_name", "failing_value")
        .agg(F.sum("occurrences").alias("occurrences"))
    )


def assert_no_violations(violations: DataFrame, rule: str) -> None:
    """Raise `DataQualityError` with an example row if `violations` is not empty."""
    if examples := violations.take(1):
        raise DataQualityError(
            f"Rule broken: {rule}. For example: {examples[0].asDict()}"
        )


def _counts_per_key(df: DataFrame, key: str, required: Sequence[str]) -> DataFrame:
    null_counts = (
        F.count_if(F.isnull(name)).alias(f"_no_{name}") for name in (key, *required)
    )
    return df.groupBy(key).agg(F.count("*").alias("_rows"), *null_counts)


def _check_label_columns(column: str, check: str) -> tuple[Column, Column]:
    return F.lit(column).alias("column_name"), F.lit(check).alias("check_name")
