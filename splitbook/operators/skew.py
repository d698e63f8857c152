"""Detection of skewed groups that are too large for a single task.

Adaptive query execution splits skewed join keys, but not skewed window partitions. Window
operators therefore measure group sizes first and distribute skewed groups across tasks.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Groups up to this many rows are never split: sorting in one task is faster than distributing them.
MIN_HEAVY_ROWS_SETTING = "spark.splitbook.minHeavyGroupRows"
DEFAULT_MIN_HEAVY_ROWS = 50_000

_BUCKETS_PER_PARTITION = 16

_log = logging.getLogger(__name__)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group, or 0 if `df` is empty."""
    largest = df.groupBy(*keys).count().orderBy(F.desc("count")).first()
    return largest["count"] if largest else 0


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str], most_per_key: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into regular and skewed rows. The second result is None if there is no skew.

    A group is skewed if it exceeds both the configured minimum and the average partition size.
    Unless `most_per_key`, a guaranteed upper bound on group size, rules out skew, this counts rows
    eagerly, so materialize `df` first if it is expensive to compute. Counting by hash bucket
    instead of by key bounds both the shuffle and the collected result. Small groups that share a
    bucket with a skewed group are also treated as skewed, which is harmless.
    """
    min_rows = int(
        df.sparkSession.conf.get(MIN_HEAVY_ROWS_SETTING, str(DEFAULT_MIN_HEAVY_ROWS))
    )
    if most_per_key is not None and most_per_key <= min_rows:
        return df, None
    num_partitions = shuffle_partitions(df)
    bucket = F.pmod(
        F.xxhash64(F.lit(0), *keys), F.lit(num_partitions * _BUCKETS_PER_PARTITION)
    )
    sizes = dict(df.groupBy(bucket.alias("bucket")).count().collect())
    threshold = max(min_rows, sum(sizes.values()) / num_partitions)
    skewed_buckets = [
        bucket_id for bucket_id, size in sizes.items() if size > threshold
    ]
    if not skewed_buckets:
        return df, None
    _log.info(
        "Spreading out %d rows of heavy groups by %s",
        sum(map(sizes.get, skewed_buckets)),
        keys,
    )
    return df.filter(~bucket.isin(skewed_buckets)), df.filter(
        bucket.isin(skewed_buckets)
    )
