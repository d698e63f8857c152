"""Effective-dated sheets, where rows with the same key and `effective_from` form one version."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitbook.functions import ColumnOrName, column
from splitbook.operators.joins import lookup_join
from splitbook.operators.ranges import RangeIndex
from splitbook.operators.skew import max_group_size


def validity_periods(
    config: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per version, with the given aggregates and `valid_through`.

    `valid_through` is the day before the next version, or null for the latest. Rows with a null key
    or effective date are dropped. Aggregating first limits the window to one row per key and date.
    """
    version_keys = [*keys, "effective_from"]
    valid_rows = config.dropna(subset=version_keys)
    versions = valid_rows.groupBy(*version_keys).agg(
        F.count("*").alias("row_count"), *aggregates
    )
    next_start = F.lead("effective_from").over(
        Window.partitionBy(*keys).orderBy(version_keys[-1])
    )
    return versions.withColumn("valid_through", F.date_sub(next_start, 1))


def is_effective_on(day: ColumnOrName) -> Column:
    """Return whether a `validity_periods` row is effective on `day`."""
    day = column(day)
    return day.between(F.col("effective_from"), F.coalesce("valid_through", day))


def join_effective_config(
    events: DataFrame,
    config: DataFrame,
    key: str,
    date_col: str,
    *aggregates: Column,
    most_per_key: int | None = None,
) -> DataFrame:
    """As-of join each event to the config version effective for its key and date, if any.

    Adds `effective_from` and the given aggregates of the version's rows without duplicating events.
    Counts `config` eagerly unless `most_per_key` provides an upper bound on its rows per key.
    """
    if most_per_key is None:
        most_per_key = max_group_size(config.dropna(subset=key), [key])
    periods = validity_periods(config, [key], *aggregates).drop("row_count")
    index = RangeIndex(periods, [key], "effective_from", "valid_through", most_per_key)
    return index.find(events, is_effective_on(date_col)).drop("valid_through")


def rows_as_of(config: DataFrame, key: str, as_of: Column) -> DataFrame:
    """Return all rows of the version effective for each key on the fixed date `as_of`."""
    history = config.filter(F.col(key).isNotNull() & (F.col("effective_from") <= as_of))
    latest_versions = history.groupBy(key).agg(
        F.max("effective_from").alias("effective_from")
    )
    return lookup_join(history, latest_versions, [key, "effective_from"], how="semi")
