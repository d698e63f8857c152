"""Idempotent upserts and deletes on plain Parquet, safe to retry after a failure."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from splitbook.operators.joins import lookup_join, union_by_name
from splitbook.operators.latest import latest_per_key
from splitbook.sources.files import (
    SUCCESS_MARKER_OPTIONS,
    SUCCESS_FILE,
    find_files,
    remove,
)
from splitbook.sources.workspace import materialize

SNAPSHOT_EVERY = 16

_log = logging.getLogger(__name__)


class KeyedTable:
    """A merge-on-read table with one row per key, updated in numbered batches.

    Each batch writes only its changes, to the directory `batch=<number>`, and is committed once
    Spark writes the success marker. Readers take each key from the latest batch that contains it.
    Write cost thus scales with the changes, and an interrupted write leaves the table unchanged.

    To keep reads fast, every `SNAPSHOT_EVERY`-th batch writes a full snapshot. Once another batch
    is committed, the directories before that snapshot are obsolete. An instance deletes those it
    wrote itself, which bounds a running stream's storage, and lists the rest in `obsolete_folders`.
    Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], schema: StructType
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = keys
        self.schema = schema.toNullable()
        self._written: set[str] = set()

    def next_batch(self) -> int:
        """Return the last committed batch number plus one, or 0 for a new table."""
        return max(self._folders(), default=-1) + 1

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the table as it was just prior to batch number `before`.

        `among` filters the table with a semi join on all of its own columns, which must be key
        columns. The filter is applied first, so other rows are scanned but not merged.
        """
        paths: list[str] = []
        for number, path in sorted(self._folders().items()):
            if before is None or number < before:
                paths = [path] if path.endswith("=snapshot") else [*paths, path]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        base_path, *change_paths = paths
        if among is not None:
            rows = self._merged(
                paths, lookup_join(self._scan(paths), among, among.columns, how="semi")
            )
        elif change_paths:
            # Deduplicate only the changes. While they are small, the snapshot needs no shuffle.
            changes = self._scan(change_paths)
            unchanged = lookup_join(
                self._scan([base_path]), changes, self.keys, how="anti"
            )
            rows = unchanged.unionByName(self._merged(change_paths, changes))
        else:
            rows = self._scan(paths)
        return rows.filter("not is_deleted").select(*self.schema.names)

    def newer_rows(
        self, batch: DataFrame, order_by: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Return the latest row per key in `batch`, if it is new or newer than the stored row.

        Adds a `replaced` struct column containing the stored row, or null for a new key.
        """
        latest = latest_per_key(batch, self.keys, order_by)
        existing = self.read(before, among=batch.select(*self.keys).distinct())
        replaced = existing.select(*self.keys, F.struct("*").alias("replaced"))
        is_newer = F.struct(*order_by) > F.struct(
            *(f"replaced.{name}" for name in order_by)
        )
        return lookup_join(latest, replaced, self.keys).filter(
            F.isnull("replaced") | is_newer
        )

    def apply(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        number: int | None = None,
    ) -> None:
        """Commit a batch, unless `number` is already committed. Its keys must be unique."""
        next_number = self.next_batch()
        number = next_number if number is None else number
        if number < next_number:
            return
        change_sets = [upserts.to(self.schema).withColumn("is_deleted", F.lit(False))]
        if deletes is not None:
            change_sets.append(
                deletes.select(*self.keys, F.lit(True).alias("is_deleted"))
            )
        rows = union_by_name(change_sets)
        kind = "changes" if number % SNAPSHOT_EVERY else "snapshot"
        if kind == "snapshot" and next_number:
            changes = materialize(rows, "changes")
            unchanged = lookup_join(self.read(), changes, self.keys, how="anti")
            rows = union_by_name(
                [changes, unchanged.withColumn("is_deleted", F.lit(False))]
            )
        # Overwrite mode can only replace uncommitted files from an earlier attempt at this batch.
        writer = rows.write.options(**SUCCESS_MARKER_OPTIONS).mode("overwrite")
        writer.parquet(f"{self.path}/batch={number}/kind={kind}")
        _log.info("Stored batch %d of %s as %s", number, self.path, kind)
        self._written.add(f"{self.path}/batch={number}")
        if number > SNAPSHOT_EVERY and number % SNAPSHOT_EVERY == 1:
            for batch_dir in self._written.intersection(self.obsolete_folders()):
                remove(self.spark, batch_dir)
                self._written.remove(batch_dir)

    def obsolete_folders(self) -> list[str]:
        """List the batch directories no longer needed for reads or a retry of the last batch."""
        prior_batches = sorted(self._folders().items())[:-1]
        snapshot_number = max(
            (number for number, path in prior_batches if path.endswith("=snapshot")),
            default=0,
        )
        return [
            f"{self.path}/batch={number}"
            for number, _ in prior_batches
            if number < snapshot_number
        ]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema_ddl = f"{self.schema.toDDL()}, is_deleted boolean, batch bigint"
        return (
            self.spark.read.schema(schema_ddl)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def _merged(self, paths: Sequence[str], rows: DataFrame) -> DataFrame:
        """Deduplicate `rows` read from `paths`, keeping each key's row from its latest batch."""
        return latest_per_key(rows, self.keys, ["batch"]) if len(paths) > 1 else rows

    def _folders(self) -> dict[int, str]:
        """Map each committed batch number to its directory."""
        markers = find_files(self.spark, f"{self.path}/batch=*/kind=*/{SUCCESS_FILE}")
        return {
            int(batch.removeprefix("batch=")): f"{self.path}/{batch}/{kind}"
            for *_, batch, kind, _ in (marker.split("/") for marker in markers)
        }
