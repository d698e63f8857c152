"""Spark helpers shared across operators."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

Model = TypeVar("Model", bound=tuple)
Prepared = TypeVar("Prepared")


def broadcast_with_worker_cache(
    spark: SparkSession, model: Model, prepare: Callable[[Model], Prepared]
) -> Callable[[], Prepared]:
    """Broadcast a bounded-size named tuple and return a task-side getter for `prepare(model)`.

    Python workers reuse broadcasts across tasks, so the prepared value is cached per worker.
    """
    broadcast_state = spark.sparkContext.broadcast((tuple(model), []))
    model_cls = type(model)

    def get_prepared() -> Prepared:
        fields, cache = broadcast_state.value
        if not cache:
            cache.append(prepare(model_cls(*fields)))
        return cache[0]

    return get_prepared


def unused_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Prefix each base name to avoid case-insensitive collisions with the columns of `df`."""
    existing_names = {name.lower() for name in df.columns}
    prefix = "_"
    while any(prefix + base_name in existing_names for base_name in base_names):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]


def replicate_documents(
    docs: DataFrame, copy_counts: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Replicate documents according to `copy_counts`, which has one (id, count) row per id.

    Documents are deduplicated by id, keeping the row whose text sorts first. Rows with a null id
    are dropped. The texts are shuffled once, and each map task emits only one row per id.
    """
    join_key, count_col, row_num_col = unused_column_names(
        docs, "id", "copies", "place"
    )
    id_window = Window.partitionBy(id_col).orderBy(text_col)
    return (
        docs.withColumn(row_num_col, F.row_number().over(id_window))
        .filter(F.col(row_num_col) == 1)
        .join(
            copy_counts.toDF(join_key, count_col).filter(F.col(count_col) > 0),
            F.col(id_col) == F.col(join_key),
        )
        .withColumn(row_num_col, F.explode(F.sequence(F.lit(1), count_col)))
        .drop(join_key, count_col, row_num_col)
    )
