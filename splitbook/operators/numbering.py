"""Consecutive global row numbers without a single-partition sort."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitbook.operators.joins import union_by_name
from splitbook.operators.ordered import with_window_columns
from splitbook.sources.workspace import materialize

# Positions in a block differ only in this many low bits. They are unique, which bounds block size.
BLOCK_BITS = 16
# Maximum number of block offsets (16 bytes each) to broadcast.
MAX_BROADCAST_BLOCKS = 1 << 18


def number_rows(
    df: DataFrame,
    position_col: str,
    size: Column | None = None,
    among: DataFrame | None = None,
) -> DataFrame:
    """Replace the unique integers in `position_col` with 1, 2, 3, ... in the same order.

    If `size` is given, each row reserves that many numbers and is assigned the first. If `among`
    is given, rows are numbered relative to it; its positions must be a superset of those in `df`.

    Block sizes are computed eagerly. Rows are then shuffled once, regardless of input partitioning.
    """
    block_id = F.shiftright(position_col, BLOCK_BITS).alias("_block")
    with_size = (df if among is None else among).withColumn(
        "_size", F.lit(1) if size is None else size
    )
    offsets = _block_offsets(
        with_size.groupBy(block_id).agg(F.sum("_size").alias("_size"))
    )
    if among is None:
        flagged = with_size.withColumn("_wanted", F.lit(True))
    else:
        flagged = union_by_name(
            [
                df.withColumn("_wanted", F.lit(True)),
                with_size.select(position_col, "_size"),
            ]
        )
    preceding_window = (
        Window.partitionBy("_block")
        .orderBy(position_col, F.desc("_wanted"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        flagged.select("*", block_id)
        .withColumn("_before", F.sum("_size").over(preceding_window))
        .filter("_wanted")
        .join(offsets, "_block")
        .withColumn(position_col, F.expr("_start + zeroifnull(_before) + 1"))
        .select(*df.columns)
    )


def _block_offsets(blocks: DataFrame) -> DataFrame:
    """Return each `_block` with its offset `_start`, the total `_size` of all preceding blocks."""
    collected = blocks.limit(MAX_BROADCAST_BLOCKS + 1).toArrow().sort_by("_block")
    if collected.num_rows > MAX_BROADCAST_BLOCKS:
        materialized = materialize(blocks, "blocks")
        return with_window_columns(
            materialized, [], ["_block"], totals_before={"_start": "_size"}
        ).drop("_size")
    offsets = pc.subtract(pc.cumulative_sum(collected["_size"]), collected["_size"])
    offset_table = pa.table({"_block": collected["_block"], "_start": offsets})
    return F.broadcast(blocks.sparkSession.createDataFrame(offset_table))
