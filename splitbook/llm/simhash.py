"""Near-duplicate detection with SimHash fingerprints and pigeonring filtering.

Split the 64 bits into a ring of m segments. If two fingerprints are within Hamming distance d,
there is a starting segment from which every chain of l consecutive segments differs in at most
l * d / m bits (Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity search",
2018).

With m = d + 1, such a chain's first segment matches exactly and its second differs in at most one
bit, so one half of the second matches too. Those bits form the blocking key that Spark shuffles on.
Each task prunes a candidate at the first chain that exceeds its threshold, and computes the full
Hamming distance only for the remaining candidates. The filter has no false negatives.
"""

from collections.abc import Iterator
from itertools import count, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from splitbook.functions import ColumnOrName
from splitbook.llm.frames import replicate_documents
from splitbook.llm.texts import map_text_batches, pieces
from splitbook.operators.graphs import with_component
from splitbook.operators.joins import lookup_join
from splitbook.sources.workspace import materialize

HASH_SEED = 42


def simhash(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text, as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and only A to Z are lowercased. A shingle is `shingle_words` words joined by
    spaces, and duplicate shingles are counted. A text with fewer words is a single shingle. A null
    text, or one with no words, has the fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def compute_fingerprints(texts: list[str]) -> pa.Array:
        packed = b"".join(_fingerprint(text, shingle_words) for text in texts)
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return map_text_batches(compute_fingerprints, "long", text)


def simhash_groups(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the minimum id in its component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. All texts with
    no words are duplicates of each other. There is one output row per input row, including
    duplicate rows. Rows with a null id are grouped as usual, but `component_id` is null only if all
    ids in the group are null. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = docs.select(docs[id_col], simhash(docs[text_col], shingle_words))
    materialized = materialize(fingerprints.toDF("id", "fingerprint"), "fingerprints")
    return group_fingerprints(materialized, max_distance).withColumnRenamed(
        "id", id_col
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep the document with the minimum id in each of the `simhash_groups`, with all its columns.

    At most one row is kept per id, and rows with a null id are dropped.
    """
    groups = simhash_groups(
        docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text")),
        shingle_words=shingle_words,
        max_distance=max_distance,
    )
    canonical_ids = (
        groups.select("component_id").distinct().withColumn("copies", F.lit(1))
    )
    return replicate_documents(docs, canonical_ids, id_col, text_col)


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = 1024
) -> DataFrame:
    """Add `component_id` to a materialized DataFrame of `id` and `fingerprint`.

    Fingerprints are deduplicated before the search, so exact duplicates add no comparisons.
    """
    vertices = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("id").alias("first")), "classes"
    )
    edges = find_spanning_edges(vertices.select("fingerprint"), max_distance, tile_rows)
    components = materialize(with_component(vertices, "fingerprint", edges), "classes")
    component_ids = components.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    lookup = lookup_join(components, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return lookup_join(fingerprints, lookup, ["fingerprint"])


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return edges that preserve the connected components of the distinct fingerprints.

    Each task merges its matches locally and emits at most one edge per fingerprint and tile, so a
    dense cluster never produces all of its pairs. A skewed key with more than `tile_rows`
    fingerprints is split into blocks of about that size, and each pair of blocks gets its own tile.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("The distance must be from 0 to 31 bits.")
    num_segments = max_distance + 1
    bounds = [64 * half // (2 * num_segments) for half in range(2 * num_segments + 1)]
    half_masks = np.array(
        [(1 << high) - (1 << low) for low, high in pairwise(bounds)], np.uint64
    )
    ring = half_masks[::2] | half_masks[1::2]
    key_masks = (np.repeat(ring, 2) | np.roll(half_masks, -2)).view(np.int64).tolist()

    keys = F.array(*(F.col("fingerprint").bitwiseAND(mask) for mask in key_masks))
    probes = fingerprints.select(
        F.posexplode(keys).alias("probe", "key"), "fingerprint"
    )
    num_blocks = F.ceil(F.count("*") / tile_rows).alias("blocks")
    skewed_keys = materialize(
        probes.groupBy("probe", "key").agg(num_blocks).filter("blocks > 1"), "crowded"
    )

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for starts, tiles, values in _rebatch_by_tile(batches):
            roots = _connected_components(
                values.view(np.uint64), starts, tiles, ring, max_distance
            )
            non_root = roots != np.arange(len(roots))
            yield pa.record_batch(
                {"fingerprint": values[non_root], "other": values[roots[non_root]]}
            )

    return (
        lookup_join(probes, skewed_keys, ["probe", "key"])
        .withColumn("own", F.expr("pmod(xxhash64(fingerprint), blocks)"))
        .withColumn(
            "met", F.expr("explode_outer(array_remove(sequence(0, blocks - 1), own))")
        )
        .selectExpr(
            "probe div 2 as start",
            "xxhash64(probe, key, least(own, met), greatest(own, met)) as tile",
            "fingerprint",
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "start", "fingerprint")
        .mapInArrow(find_tile_edges, "fingerprint long, other long")
    )


def find_viable_chains(
    differences: np.ndarray, starts: np.ndarray, ring: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return indices of the differences whose chains from segment `starts` exceed no threshold."""
    candidates = np.arange(len(differences))
    distances = np.zeros(len(differences), np.uint8)
    for length in range(1, len(ring)):
        distances += np.bitwise_count(
            differences[candidates] & np.roll(ring, 1 - length)[starts[candidates]]
        )
        is_viable = distances <= length * max_distance // len(ring)
        candidates = candidates[is_viable]
        distances = distances[is_viable]
    return candidates


def _fingerprint(text: str, shingle_words: int) -> bytes:
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in pieces(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :]
            + chunk.encode().lower().split()
        )
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.frombuffer(
            b"".join(map(xxh64_digest, shingles, repeat(HASH_SEED))), np.uint8
        )
        bit_counts += np.unpackbits(hashes).reshape(-1, 64).sum(axis=0, dtype=np.uint32)
        num_shingles += len(hashes) // 8
    if words and not num_shingles:
        return xxh64_digest(b" ".join(words), HASH_SEED)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the three columns of the sorted rows in batches aligned to tile boundaries."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        last_tile_start = np.searchsorted(rows[1], rows[1, -1])
        yield rows[:, :last_tile_start]
        pending = rows[:, last_tile_start:]
    yield pending


def _connected_components(
    fingerprints: np.ndarray,
    starts: np.ndarray,
    tiles: np.ndarray,
    ring: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Return, for each row, the lowest row index in its connected component within its tile."""
    roots = np.arange(len(fingerprints))
    rows = np.arange(len(fingerprints))
    for offset in count(1):
        rows = rows[: np.searchsorted(rows, len(fingerprints) - offset)]
        rows = rows[tiles[rows] == tiles[rows + offset]]
        if not len(rows):
            return roots
        candidates = rows[roots[rows] != roots[rows + offset]]
        differences = fingerprints[candidates] ^ fingerprints[candidates + offset]
        viable = find_viable_chains(differences, starts[candidates], ring, max_distance)
        matches = candidates[
            viable[np.bitwise_count(differences[viable]) <= max_distance]
        ]
        roots = _union_components(roots, matches, matches + offset)


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    while (roots[src] != roots[dst]).any():
        edge_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
