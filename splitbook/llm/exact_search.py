"""Exact top-k search by integer inner product on a bit-sliced index.

Instead of raw vectors, the index stores one bitmap per bit of each quantised component. A query
computes bit-sliced scores for all rows by shift-and-add multiplication with its own components.
The top rows are then selected from the most significant slice down (Rinfret, O'Neil and O'Neil,
"Bit-sliced index arithmetic", 2001), with ties at the cutoff broken by id.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from splitbook.llm.bitmaps import (
    BitSlicedAccumulator,
    pack_bitmaps,
    popcount,
    find_set_bits,
)
from splitbook.llm.vectors import (
    Block,
    BlockIndex,
    Matches,
    index_blocks,
    offsets_within_runs,
    iter_query_batches,
    search_blocks,
    filter_valid_vectors,
)

# Number of bitmap words per query batch, sized to fit in the CPU cache.
_BATCH_WORDS = 1 << 13


class BitSlicedIndex(NamedTuple):
    """A block index and its quantisation scale factor."""

    index: BlockIndex
    scale: float


def build_bit_sliced_index(
    vectors: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: float = 256,
    block_rows: int = 4096,
) -> BitSlicedIndex:
    """Build a bit-sliced index, quantising each component x as floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are excluded. Rows are
    deduplicated by id, keeping the greatest vector. Missing components are treated as 0.
    """

    def slice_block(matrix: np.ndarray) -> Block:
        values = _quantise(matrix, scale)
        min_values = values.min(axis=0)
        deltas = (values - min_values).T
        bit_depth = max(int(deltas.max()).bit_length(), 1)
        slices = np.stack(
            [pack_bitmaps(deltas >> level & 1) for level in range(bit_depth)]
        )
        return {"lowest": min_values, "slices": slices}

    valid_vectors = filter_valid_vectors(vectors, id_col, vector_col)
    return BitSlicedIndex(index_blocks(valid_vectors, slice_block, block_rows), scale)


def exact_top_k(
    index: BitSlicedIndex,
    queries: DataFrame,
    k: int,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return up to `k` highest-scoring matches per query, excluding the query's own id.

    The output columns are `query_id`, `rank` (1-based), `id` and `score`. Ties go to the smaller
    id. Queries are validated and quantised like the indexed rows. The job fails if a top score
    overflows a long; use a smaller scale in that case. Other input columns are ignored. An empty
    index or query set returns no rows.
    """
    scale = index.scale

    def search(
        block: Block, query_ids: np.ndarray, matrix: np.ndarray
    ) -> Iterator[Matches]:
        return _search_block(block, query_ids, _quantise(matrix, scale), k)

    valid_queries = filter_valid_vectors(queries, id_col, vector_col)
    return search_blocks(index.index, valid_queries, search, k, "long")


def select_top_k_rows(
    slices: list[np.ndarray], eligible: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return query and row indices of each query's top `k` eligible values. Earlier rows win ties."""
    selected, tied = np.zeros_like(eligible), eligible
    for bitmap in reversed(slices):
        candidates = selected | tied & bitmap
        exceeds_k = (popcount(candidates) > k)[:, None]
        selected = np.where(exceeds_k, selected, candidates)
        tied = tied & np.where(exceeds_k, bitmap, ~bitmap)
    queries, rows = find_set_bits(tied)
    keep_mask = offsets_within_runs(queries) < (k - popcount(selected))[queries]
    return tuple(
        np.hstack([find_set_bits(selected), (queries[keep_mask], rows[keep_mask])])
    )


def _quantise(matrix: np.ndarray, scale: float) -> np.ndarray:
    values = np.floor(matrix * scale)
    if np.abs(values).max(initial=0) >= 2.0**62:
        raise OverflowError(
            "A quantised component doesn't fit in a long. Use a smaller scale."
        )
    return values.astype(np.int64)


def _search_block(
    block: Block, query_ids: np.ndarray, matrix: np.ndarray, k: int
) -> Iterator[Matches]:
    ids, index_slices = block["ids"], block["slices"]
    bit_depth, num_dims, num_words = index_slices.shape
    operands = np.concatenate(
        [index_slices, ~index_slices, np.zeros_like(index_slices[:, :1])], axis=1
    )
    batch_size = max(_BATCH_WORDS // num_words, 1)
    for batch_start, batch_ids, weights in iter_query_batches(
        query_ids, matrix, num_dims, batch_size
    ):
        slices = _weighted_sums(operands, weights)
        queries, rows = select_top_k_rows(
            slices, pack_bitmaps(ids != batch_ids[:, None]), k
        )

        # The sums differ from the scores by a per-query offset and may have any bit width.
        bigint_weights = weights.astype(object)
        offsets = bigint_weights @ block["lowest"] + np.minimum(bigint_weights, 0).sum(
            axis=1
        ) * (2**bit_depth - 1)
        scores = offsets[queries]
        for level, bitmap in enumerate(slices):
            bits = bitmap.view(np.int64)[queries, rows // 64] >> rows % 64 & 1
            scores += bits.astype(object) << level
        if np.abs(scores).max(initial=0) >= 2**63:
            raise OverflowError("A score doesn't fit in a long. Use a smaller scale.")
        yield batch_start + queries, ids[rows], scores.astype(np.int64)


def _weighted_sums(operands: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Compute bit-sliced weighted sums per query. Negative weights use the component's complement.

    For each level, `operands` holds the component bitmaps, their complements and a zero bitmap.
    """
    num_dims = weights.shape[1]
    magnitudes = np.abs(weights)
    operand_indices = np.arange(num_dims) + num_dims * (weights < 0)
    acc = BitSlicedAccumulator((len(weights), operands.shape[2]))
    for bit in range(int(magnitudes.max()).bit_length()):
        has_bit = magnitudes >> bit & 1
        terms = np.sort(np.where(has_bit, operand_indices, 2 * num_dims))[
            :, : has_bit.sum(axis=1).max()
        ]
        for term in terms.T:
            for level, bitmaps in enumerate(operands):
                acc.add(bitmaps.take(term, axis=0), bit + level)
    return acc.slices()
