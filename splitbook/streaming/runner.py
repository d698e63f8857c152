"""Source, checkpoint and table management shared by all streaming jobs."""

import math
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from splitbook.sources.files import find_files
from splitbook.sources.keyed_table import KeyedTable
from splitbook.sources.schemas import SHEET_SCHEMAS
from splitbook.sources.tables import read_source, read_table, table_path
from splitbook.sources.workspace import discarding_intermediates, new_scratch_path

# Target number of micro-batches for processing a backlog, and the file limit for each batch.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 2000

_LANDED_FILES_PER_BATCH = 4


class StreamRunner:
    """Runs one streaming job, storing its checkpoint and data under `<target>/<name>`."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        source: str,
        target: str | None,
        every: str | None,
    ) -> None:
        self.spark = spark
        self.name = name
        self.source = source
        self.folder = f"{target or new_scratch_path(spark, 'streams')}/{name}"
        self.every = every

    def read(self, sheet: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read a raw sheet as a file stream, optionally selecting only `columns`."""
        path = table_path(self.source, sheet)
        snapshot_df = self._rows_so_far(sheet).select(*columns or ["*"])
        if find_files(self.spark, path):
            path = self._land(snapshot_df, sheet)
        files_per_batch = MAX_FILES_PER_BATCH
        if not self.every:
            backlog = (
                self.spark.read.schema(snapshot_df.schema).parquet(path).inputFiles()
            )
            files_per_batch = min(
                math.ceil(len(backlog) / BACKLOG_BATCHES) or 1, files_per_batch
            )
        reader = self.spark.readStream.schema(snapshot_df.schema)
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)

    def table(self, name: str, keys: Sequence[str], schema: StructType) -> KeyedTable:
        """Return a keyed table stored in the job's directory."""
        return KeyedTable(self.spark, table_path(self.folder, name), keys, schema)

    def run(self, writer: DataStreamWriter) -> None:
        """Start the streaming query from its checkpoint and wait for it to terminate."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        query = writer.trigger(**trigger).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def run_batches(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call `process_batch` with each micro-batch and its ID. A restart may replay a batch."""

        def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with discarding_intermediates(self.spark):
                process_batch(batch_df, batch_id)

        self.run(
            stream.writeStream.outputMode("update").foreachBatch(
                process_batch_with_cleanup
            )
        )

    def upsert(self, aggregated_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Run a streaming aggregation, upserting the groups that each micro-batch updates."""
        table = self.table(self.name, keys, aggregated_df.schema)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id < table.next_batch():
                # This batch was written before a restart, but Spark's state must still advance.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.apply(batch_df, number=batch_id)

        self.run_batches(aggregated_df, upsert_batch)
        return table.read()

    def _rows_so_far(self, sheet: str) -> DataFrame:
        """Read a snapshot of the sheet, skipping schema validation if it has no files yet."""
        try:
            return read_source(self.spark, self.source, sheet)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return read_table(self.spark, self.source, sheet, SHEET_SCHEMAS[sheet])

    def _land(self, df: DataFrame, sheet: str) -> str:
        """Copy a single-file sheet to a landing directory, since Spark only streams directories.

        Later runs append only new rows, identified by `source_order`.
        """
        path = table_path(f"{self.folder}/landing", sheet)
        if existing_files := find_files(self.spark, f"{path}/part-*"):
            existing_df = self.spark.read.schema(df.schema).parquet(path)
            df = df.join(existing_df, "source_order", "anti").select(
                *existing_df.columns
            )
        row_count = df.count()
        if row_count or not existing_files:
            rows_per_file = math.ceil(
                row_count / (BACKLOG_BATCHES * _LANDED_FILES_PER_BATCH)
            )
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                path, mode="append"
            )
        return path
