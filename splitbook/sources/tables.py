"""Read and write named tables by location.

A location is either a directory on any Spark-accessible file system, where table `name` is the file
or directory `name.parquet`, or `catalog:database`, where it is the table `database.name`.

Tables are never overwritten in place. New data is written to a staging table, which is swapped in
only once it is complete and validated. The previous version is kept as a backup:
`_replaced/<name>_<time>` in a directory, or `<name>_replaced_<time>` in a database.
"""

import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from splitbook.sources import files
from splitbook.sources.schemas import SOURCE_SCHEMAS, SchemaError

CATALOG_PREFIX = "catalog:"
REPLACED_FOLDER = "_replaced"

_log = logging.getLogger(__name__)


def is_catalog_location(location: str) -> bool:
    """Return whether the location is a catalog database rather than a directory."""
    return location.startswith(CATALOG_PREFIX)


def table_path(folder: str, name: str) -> str:
    """Return the path to a table's Parquet data."""
    if is_catalog_location(folder):
        raise ValueError(f"Table {name} needs a folder, not the database {folder}.")
    return f"{folder.rstrip('/')}/{name}.parquet"


def sql_identifier(spark: SparkSession, location: str, name: str) -> str:
    """Return a SQL identifier for the table that is valid in any session."""
    if is_catalog_location(location):
        return f"{location.removeprefix(CATALOG_PREFIX)}.{name}"
    path = files.qualify_path(spark, table_path(location, name))
    return f"parquet.`{path.replace('`', '``')}`"


def read_table(
    spark: SparkSession, location: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table, with exactly the columns of `schema` if one is given."""
    if is_catalog_location(location):
        df = spark.read.table(sql_identifier(spark, location, name))
        return df.to(schema) if schema else df
    if schema:
        # Without the projection, a partition column would come last.
        return spark.read.schema(schema).parquet(table_path(location, name)).to(schema)
    return spark.read.parquet(table_path(location, name))


def read_source(spark: SparkSession, source: str, sheet: str) -> DataFrame:
    """Read a raw sheet or an entry log with its declared schema.

    Raises `SchemaError` if a column is missing, because Spark would otherwise fill it with nulls
    and silently cause underpayments. Extra columns are ignored.
    """
    schema = SOURCE_SCHEMAS[sheet]
    actual_columns = {name.lower() for name in read_table(spark, source, sheet).columns}
    if missing := [name for name in schema.names if name not in actual_columns]:
        raise SchemaError(
            f"Sheet {sheet} in {source} lacks the columns {', '.join(missing)}."
        )
    return read_table(spark, source, sheet, schema)


def write_table(
    df: DataFrame,
    target: str,
    name: str,
    partition_by: str | None = None,
    check: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Replace a table and return the stored result. On failure, the existing table is preserved.

    With `partition_by`, the output is partitioned by that column. Rows are rebalanced first, so a
    small partition produces one file and a large one is written by many tasks. `check` is called
    on the staged data before the swap and may raise to abort it.
    """
    spark = df.sparkSession
    schema = df.schema.toNullable()
    writer = df.write
    if partition_by:
        writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
    with _temporary_table_name(spark, target, name) as staging:
        if is_catalog_location(target):
            writer.saveAsTable(sql_identifier(spark, target, staging))
        else:
            writer.parquet(table_path(target, staging))
        if check:
            check(read_table(spark, target, staging, schema))
        if is_catalog_location(target):
            _swap_tables(
                spark,
                sql_identifier(spark, target, staging),
                sql_identifier(spark, target, name),
            )
        else:
            _swap_folders(spark, target, staging, table_path(target, name), name)
    _log.info("Replaced table %s in %s", name, target)
    return read_table(spark, target, name, schema)


def replace_partition(
    df: DataFrame, folder: str, name: str, column: str, value: int
) -> DataFrame:
    """Overwrite one partition with the rows where `column` equals `value`, even if there are none.

    Returns the full stored table. On failure, the existing partition is preserved.
    """
    spark = df.sparkSession
    partition_path = f"{table_path(folder, name)}/{column}={value:d}"
    with _temporary_table_name(spark, folder, name) as staging:
        df.filter(df[column] == value).drop(column).write.parquet(
            table_path(folder, staging)
        )
        _swap_folders(spark, folder, staging, partition_path, f"{name}_{value:d}")
    _log.info("Replaced %s=%d of table %s in %s", column, value, name, folder)
    return read_table(spark, folder, name, df.schema.toNullable())


def publish_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register the DataFrame as a session-scoped temporary view, without materializing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_permanent_view(
    spark: SparkSession, query: str, target: str, name: str
) -> str:
    """Create or replace a catalog view, visible to all sessions, and return its qualified name."""
    if not is_catalog_location(target):
        raise ValueError(
            f"View {name} needs {CATALOG_PREFIX}<database>, not the folder {target}."
        )
    view = sql_identifier(spark, target, name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {target.removeprefix(CATALOG_PREFIX)}")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
    return view


@contextmanager
def _temporary_table_name(spark: SparkSession, target: str, name: str) -> Iterator[str]:
    """Yield a unique staging table name, and delete any table or files left under it on exit."""
    staging = f"{name}_draft_{uuid.uuid4().hex}"
    try:
        yield staging
    finally:
        if is_catalog_location(target):
            spark.sql(f"DROP TABLE IF EXISTS {sql_identifier(spark, target, staging)}")
            database = spark.catalog.getDatabase(target.removeprefix(CATALOG_PREFIX))
            if database.locationUri:
                files.remove(spark, f"{database.locationUri}/{staging}")
        else:
            files.remove(spark, table_path(target, staging))


def _swap_tables(spark: SparkSession, staging: str, table: str) -> None:
    def rename(old: str, new: str) -> None:
        spark.sql(f"ALTER TABLE {old} RENAME TO {new}")
        # Some catalogs move a table's files but leave its partition locations stale.
        if any(column.isPartition for column in spark.catalog.listColumns(new)):
            spark.sql(f"MSCK REPAIR TABLE {new} SYNC PARTITIONS")

    backup = (
        f"{table}_replaced_{_utc_timestamp_suffix()}"
        if spark.catalog.tableExists(table)
        else None
    )
    _swap_with_rollback(rename, staging, table, backup)
    spark.catalog.refreshTable(table)


def _swap_folders(
    spark: SparkSession, folder: str, staging: str, path: str, label: str
) -> None:
    backup = (
        f"{folder}/{REPLACED_FOLDER}/{label}_{_utc_timestamp_suffix()}"
        if files.exists(spark, path)
        else None
    )
    _swap_with_rollback(
        lambda old, new: files.move(spark, old, new),
        table_path(folder, staging),
        path,
        backup,
    )
    spark.catalog.refreshByPath(path)


def _swap_with_rollback(
    rename: Callable[[str, str], None], staging: str, name: str, backup: str | None
) -> None:
    if backup:
        rename(name, backup)
    try:
        rename(staging, name)
    except BaseException:
        if backup:
            rename(backup, name)
        raise


def _utc_timestamp_suffix() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%d_%H%M%S_%f}"
