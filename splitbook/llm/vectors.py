"""Block-partitioned vector indexes and top-k search for query sets of any size.

Vectors are hash-partitioned by id into blocks, and each block is indexed independently. Neither the
index nor the queries are broadcast: both are split into bands, and each pair of an index band and a
query band forms a tile of bounded size. Each tile returns its top matches per query, and Spark
merges them. Identical vectors are distributed like any others, so they don't cause skew.
"""

import io
import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitbook.llm.arrays import spread

Block = dict[str, np.ndarray]
# Parallel arrays with one entry per match: query index, row id and score.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]

# Approximate maximum number of vector components per band.
_BAND_COMPONENTS = 1 << 22
# An index with few blocks uses smaller bands to maintain parallelism.
_MIN_BANDS = 64


class BlockIndex(NamedTuple):
    """One row per `block` with its serialized `arrays`, plus the sizes used to partition a search.

    `blocks` is lazy. Persist or checkpoint it to search one index several times.
    """

    blocks: DataFrame
    count: int
    block_components: int


def filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return `id` and `vector` for rows with a non-null id and a vector of finite numbers."""
    typed = df.select(df[id_col].cast("long"), df[vector_col].cast("array<double>"))
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    return typed.toDF("id", "vector").filter(F.col("id").isNotNull() & is_finite)


def index_blocks(
    vectors: DataFrame, build_fn: Callable[[np.ndarray], Block], block_rows: int
) -> BlockIndex:
    """Index each block by calling `build_fn` on its matrix, whose rows align with its `ids`."""
    num_rows, dim = _dimensions(vectors)
    num_blocks = math.ceil(num_rows / block_rows)

    def index_block(block: pa.Table) -> pa.Table:
        ids, matrix = _as_matrix(block.sort_by("id"))
        buffer = io.BytesIO()
        np.savez(buffer, ids=ids, **build_fn(matrix))
        return pa.table({"block": block["block"][:1], "arrays": [buffer.getvalue()]})

    grouped = (
        _deduplicate_by_id(vectors)
        .withColumn("block", _hash_partition_id(num_blocks))
        .groupBy("block")
    )
    blocks = grouped.applyInArrow(index_block, "block long, arrays binary")
    return BlockIndex(blocks, num_blocks, block_rows * dim)


def search_blocks(
    index: BlockIndex,
    queries: DataFrame,
    search_fn: Callable[[Block, np.ndarray, np.ndarray], Iterable[Matches]],
    k: int,
    score_type: str,
) -> DataFrame:
    """Return each query's top `k` matches over all blocks: `query_id`, `rank`, `id` and `score`.

    `search_fn` takes a block, query ids and the query matrix. Scores are long or double.
    """
    if k < 1:
        raise ValueError("A search must ask for at least one match.")
    num_queries, dim = _dimensions(queries)
    num_query_bands = math.ceil(num_queries * dim / _BAND_COMPONENTS)
    blocks_per_band = max(
        1, min(index.count // _MIN_BANDS, _BAND_COMPONENTS // index.block_components)
    )
    num_bands = math.ceil(index.count / blocks_per_band)
    empty_matches = (
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0, score_type),
    )

    def search_tile(blocks: pa.Table, tile_queries: pa.Table) -> pa.Table:
        query_ids, matrix = _as_matrix(tile_queries)
        top_k = empty_matches
        for serialized in blocks["arrays"]:
            block = dict(np.load(io.BytesIO(serialized.as_py())))
            top_k = top_k_matches([top_k, *search_fn(block, query_ids, matrix)], k)
        return pa.table(
            {"query_id": query_ids[top_k[0]], "id": top_k[1], "score": top_k[2]}
        )

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))

    tile_cols = ["band", "query_band"]
    tiled_blocks = index.blocks.select(
        F.col("block") % num_bands, explode_range(num_query_bands), "arrays"
    )
    tiled_queries = _deduplicate_by_id(queries).select(
        explode_range(num_bands), _hash_partition_id(num_query_bands), "id", "vector"
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        tiled_blocks.toDF(*tile_cols, "arrays")
        .groupBy(*tile_cols)
        .cogroup(tiled_queries.toDF(*tile_cols, "id", "vector").groupBy(*tile_cols))
        .applyInArrow(search_tile, f"query_id long, id long, score {score_type}")
        .select(
            "query_id", F.row_number().over(rank_window).alias("rank"), "id", "score"
        )
        .filter(F.col("rank") <= k)
    )


def top_k_matches(matches: Iterable[Matches], k: int) -> Matches:
    """Return the top `k` matches per query, sorted by query and rank. Ties go to the smaller id."""
    queries, ids, scores = map(np.concatenate, zip(*matches))
    order = np.lexsort((ids, -scores, queries))
    top_indices = order[offsets_within_runs(queries[order]) < k]
    return queries[top_indices], ids[top_indices], scores[top_indices]


def offsets_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based offset within its run of equal values."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def iter_query_batches(
    ids: np.ndarray, matrix: np.ndarray, dim: int, size: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (offset, ids, matrix) per batch of `size` queries, truncated or zero-padded to `dim`."""
    resized = np.pad(matrix[:, :dim], [(0, 0), (0, max(dim - matrix.shape[1], 0))])
    for start in range(0, len(ids), size):
        yield start, ids[start : start + size], resized[start : start + size]


def _dimensions(vectors: DataFrame) -> tuple[int, int]:
    num_rows, dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return num_rows or 1, dim or 1


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("id").agg(F.max("vector").alias("vector"))


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(num_partitions))


def _as_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[spread(np.zeros_like(lengths), lengths)] = pc.list_flatten(
        rows["vector"]
    ).to_numpy()
    return rows["id"].to_numpy(), matrix
