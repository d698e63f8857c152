"""Approximate maximum inner product search using LSH collision counting.

The index sorts each block's rows along many random projections. A row collides with a query when
its projection falls in a window centred on the query's. Rows with enough collisions become
candidates and are verified against the original vectors. The search radius and windows expand,
without rehashing, until the query has k matches within the radius (Huang et al., "Query-aware
locality-sensitive hashing for approximate nearest neighbor search", 2015).

An extra dimension maps each block's vectors onto a sphere, where a smaller distance means a larger
inner product. Windows are aligned to pages of the sorted arrays, so each is the difference of two
bitmaps.
"""

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame

from splitbook.llm.bitmaps import (
    BitSlicedAccumulator,
    at_least,
    pack_bitmaps,
    find_set_bits,
)
from splitbook.llm.vectors import (
    Block,
    BlockIndex,
    Matches,
    top_k_matches,
    index_blocks,
    offsets_within_runs,
    iter_query_batches,
    search_blocks,
    filter_valid_vectors,
)

# Window half-width, in standard deviations of the projected distance to a row at the search radius.
_HALF_WINDOW = 1.6
# Even a small overshoot adds many candidates, so the radius grows slowly at first, then faster.
_RADIUS_GROWTH_FACTOR = 1.04
_MIN_RADIUS, _DIAMETER = 0.02, 2.0
_PAGES, _PORTION_QUERIES = 128, 64


def build_collision_index(
    vectors: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    num_projections: int = 128,
    block_rows: int = 8192,
    radius_sample_size: int = 32,
    seed: int = 0,
) -> BlockIndex:
    """Build a collision-counting LSH index over the valid vectors.

    The only fitted parameter is each block's initial search radius: the median distance from
    `radius_sample_size` of its rows to their nearest distinct neighbour.

    Rows are skipped if the id is null, or the vector is null, zero or contains a null or non-finite
    value. Ids are deduplicated by keeping the greatest vector. Shorter vectors are zero-padded.
    """

    def build_block(matrix: np.ndarray) -> Block:
        norms = _norms(matrix)
        max_norm = norms.max()
        points = np.column_stack(
            [matrix / max_norm, np.sqrt(1 - (norms / max_norm) ** 2)]
        )
        directions = _random_projections(points.shape[1], num_projections, seed)
        projected = directions @ points.T
        order = np.argsort(projected, axis=1, kind="stable")
        page_starts = np.arange(0, len(points), math.ceil(len(points) / _PAGES))
        return {
            "components": np.ascontiguousarray(matrix.T),
            "longest": max_norm,
            "directions": directions[:, :-1],
            "order": order.astype(np.min_scalar_type(len(points))),
            "fences": np.take_along_axis(projected, order[:, page_starts[1:]], axis=1),
            "radius": _median_neighbour_distance(points, radius_sample_size),
        }

    return index_blocks(
        _filter_nonzero_vectors(vectors, id_col, vector_col), build_block, block_rows
    )


def nearest_by_collisions(
    index: BlockIndex,
    queries: DataFrame,
    k: int,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    assurance: float = 0.75,
) -> DataFrame:
    """Find each query's `k` approximate nearest neighbours, excluding its own id.

    Returns `query_id`, a 1-based `rank`, `id` and `score`, the exact inner product in double
    precision. If there are fewer than `k` other rows, all are returned. Ties go to the smaller id.
    Queries are filtered by the same rules as indexed rows. `assurance` sets the collision
    threshold: it is the minimum probability that a row exactly at the search radius becomes a
    candidate. Nearly all true neighbours lie well inside the radius, so recall is much higher.

    Other columns are ignored. An empty index or query set returns no rows.
    """

    def search_block(
        block: Block, query_ids: np.ndarray, matrix: np.ndarray
    ) -> Iterator[Matches]:
        searcher = _CollisionSearcher(block, k, assurance)
        dim = len(block["components"])
        for offset, batch_ids, batch in iter_query_batches(
            query_ids, matrix, dim, _PORTION_QUERIES
        ):
            query_idx, ids, scores = searcher.nearest(batch_ids, batch)
            yield offset + query_idx, ids, scores

    return search_blocks(
        index,
        _filter_nonzero_vectors(queries, id_col, vector_col),
        search_block,
        k,
        "double",
    )


def measure_recall(
    index: BlockIndex,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> float:
    """Return the recall@k of `results` against exact search, or 1 if there are no true neighbours.

    This scores every query against every row, so pass a sample of the queries for a large index.
    """

    def search_exact(
        block: Block, query_ids: np.ndarray, matrix: np.ndarray
    ) -> Iterator[Matches]:
        ids = block["ids"]
        components = block["components"]
        for offset, batch_ids, batch in iter_query_batches(
            query_ids, matrix, len(components), 1
        ):
            rows = np.flatnonzero(ids != batch_ids)
            scores = _inner_products(components, batch, np.zeros_like(rows), rows)
            top_k = np.argsort(-scores, kind="stable")[:k]
            yield np.full(len(top_k), offset), ids[rows[top_k]], scores[top_k]

    ground_truth = search_blocks(
        index,
        _filter_nonzero_vectors(queries, id_col, vector_col),
        search_exact,
        k,
        "double",
    )
    joined = ground_truth.select("query_id", "id").join(
        results, ["query_id", "id"], "left"
    )
    return joined.selectExpr("coalesce(avg(int(rank is not null)), 1)").first()[0]


def collision_threshold(num_projections: int, assurance: float) -> int:
    """Return the collision count a row at the search radius reaches with probability `assurance`."""
    prob = 2 * NormalDist().cdf(_HALF_WINDOW) - 1
    collision_dist = NormalDist(
        num_projections * prob, math.sqrt(num_projections * prob * (1 - prob))
    )
    return max(math.floor(collision_dist.inv_cdf(1 - assurance)), 1)


class _CollisionSearcher:
    def __init__(self, block: Block, k: int, assurance: float) -> None:
        self._block, self._k = block, k
        self._threshold = collision_threshold(len(block["order"]), assurance)
        page_size = math.ceil(len(block["ids"]) / _PAGES)
        page_indices = np.arange(block["fences"].shape[1] + 2, dtype=np.int16)[:, None]
        self._before_page = [
            pack_bitmaps(
                (np.argsort(order) // page_size).astype(np.int16) < page_indices
            )
            for order in block["order"]
        ]

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray) -> Matches:
        block = self._block
        norms = np.maximum(_norms(queries), np.finfo(float).tiny)
        centres = block["directions"] @ (queries / norms[:, None]).T
        unverified = pack_bitmaps(block["ids"] != query_ids[:, None])
        radius = np.full(len(queries), block["radius"])
        kth_score = np.full(len(queries), -np.inf)
        matches = []
        active = np.arange(len(queries))
        growth = 1.0
        while len(active):
            candidates = self._frequent(centres[:, active], radius[active])
            active_idx, rows = find_set_bits(candidates & unverified[active])
            unverified[active] &= ~candidates
            query_idx = active[active_idx]
            scores = _inner_products(block["components"], queries, query_idx, rows)
            meets_cutoff = scores >= kth_score[query_idx]
            top_k = top_k_matches(
                [
                    *matches,
                    (query_idx[meets_cutoff], rows[meets_cutoff], scores[meets_cutoff]),
                ],
                self._k,
            )
            matches = [top_k]

            is_kth = offsets_within_runs(top_k[0]) == self._k - 1
            kth_score[top_k[0][is_kth]] = top_k[2][is_kth]
            kth_distance = np.sqrt(
                np.maximum(2 - 2 * kth_score / norms / block["longest"], 0)
            )
            active = active[kth_distance[active] > radius[active]]
            growth *= _RADIUS_GROWTH_FACTOR
            radius = np.minimum(
                np.where(radius < _DIAMETER, radius * growth, np.inf), kth_distance
            )
        query_idx, rows, scores = matches[0]
        return query_idx, block["ids"][rows], scores

    def _frequent(self, centres: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Return a bitmap per query of the rows meeting the collision threshold at this radius."""
        half_width = (
            _HALF_WINDOW * radius / math.sqrt(len(self._block["components"]) + 1)
        )
        collisions = BitSlicedAccumulator((len(radius), self._before_page[0].shape[1]))
        for centre, page_bounds, prefix_bitmaps in zip(
            centres, self._block["fences"], self._before_page
        ):
            first_page = page_bounds.searchsorted(centre - half_width)
            last_page = page_bounds.searchsorted(centre + half_width, "right")
            collisions.add(
                prefix_bitmaps.take(last_page + 1, axis=0)
                ^ prefix_bitmaps.take(first_page, axis=0)
            )
        return at_least(collisions.slices(), self._threshold)


def _inner_products(
    components: np.ndarray, queries: np.ndarray, query_idx: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each (query, row) pair. `query_idx` must be sorted ascending.

    Components are summed in a fixed order, so identical vectors get exactly the same score.
    """
    scores = np.zeros(len(rows))
    counts = np.bincount(query_idx, minlength=len(queries))
    for query_values, row_values in zip(queries.T, components):
        scores += query_values.repeat(counts) * row_values.take(rows)
    return scores


def _filter_nonzero_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return filter_valid_vectors(df, id_col, vector_col).filter(
        "exists(vector, x -> x != 0)"
    )


def _norms(matrix: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(matrix, axis=1, initial=0.0)


def _random_projections(dim: int, count: int, seed: int) -> np.ndarray:
    """Generate random unit vectors, in orthogonal sets to reduce collision count variance."""
    rng = np.random.default_rng(seed)
    sizes = [min(dim, count - start) for start in range(0, count, dim)]
    return np.vstack([np.linalg.qr(rng.normal(size=(dim, size))).Q.T for size in sizes])


def _median_neighbour_distance(points: np.ndarray, sample_size: int) -> float:
    sample = points[:: math.ceil(len(points) / sample_size)]
    distances = np.sqrt(np.maximum(2 - 2 * sample @ points.T, 0))
    return np.median(
        distances.min(axis=1, where=distances > _MIN_RADIUS, initial=_DIAMETER)
    )
