"""Scratch space on shared storage for intermediate results, so jobs survive executor loss."""

import atexit
import logging
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from splitbook.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_log = logging.getLogger(__name__)
_checkpoint_root_lock = threading.Lock()
_cleanup_paths: ContextVar[list[str] | None] = ContextVar("to_discard", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the session's checkpoint directory."""
    with _checkpoint_root_lock:
        return f"{_get_checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, truncating its lineage.

    Use this for results that several steps read. Parquet gives each reader column pruning, and
    gives Spark accurate size statistics for join planning. As with a checkpoint, the files are
    not cleaned up automatically, unless they are written inside `discarding_intermediates`.
    """
    return _write_and_reload(df, _new_intermediate_path(df.sparkSession, label))


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `build`, then delete any intermediates it materialized."""
    path = _new_intermediate_path(spark, label)
    with discarding_intermediates(spark):
        return _write_and_reload(build(), path)


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that `materialize` wrote inside this block.

    DataFrames created in the block may depend on those tables, so write or collect them inside it.
    """
    paths: list[str] = []
    token = _cleanup_paths.set(paths)
    try:
        yield
    finally:
        _cleanup_paths.reset(token)
        for path in paths:
            files.remove(spark, path)


def _new_intermediate_path(spark: SparkSession, label: str) -> str:
    path = new_scratch_path(spark, label)
    if (paths := _cleanup_paths.get()) is not None:
        paths.append(path)
    return path


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    _log.debug("Materializing %s", path)
    # Dictionary encoding would slow the write by a third and make Spark underestimate the size.
    df.write.option("parquet.enable.dictionary", "false").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="splitbook-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(Path(temp_dir).as_uri())
    return sc.getCheckpointDir()
