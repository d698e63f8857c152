"""Bloom filter cascades: exact membership tests over a known universe, in a few bits per key.

The first level stores the member keys. The second stores the first level's false positives from
the universe, the third stores the members that match the second, and so on until a level has no
false positives (Larisch et al., "CRLite", 2017). A member passes an odd number of levels.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from splitbook.llm.arrays import distinct, mix_hashes
from splitbook.sources.workspace import discarding_intermediates, materialize

# Maximum false positive rate per level.
_FALSE_POSITIVE_RATE = 1 / 32

BloomLevel = tuple[np.ndarray, int]


class BloomCascade(NamedTuple):
    """Bloom filter levels, each a bit array of 64-bit words and its number of probes per key."""

    levels: list[BloomLevel]

    def contains(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return a boolean membership mask. Results are exact only for keys in the universe."""
        is_member, candidates = np.zeros(len(keys), bool), np.arange(len(keys))
        for depth, level in enumerate(self.levels):
            candidates = candidates[
                _probe_level([keys[i] for i in candidates], level, depth)
            ]
            is_member[candidates] = depth % 2 == 0
        return is_member


def build_cascade(members: DataFrame, universe: DataFrame) -> BloomCascade:
    """Build a cascade from two DataFrames with a non-null binary `key`. Duplicates are allowed.

    The universe is scanned twice and never shuffled. The first level is sized to produce no more
    false positives than there are members, so a cascade takes about 1.44 * log2(universe / members)
    + 8 bits per member: under 13 bytes for any universe.
    """
    levels: list[BloomLevel] = []
    with discarding_intermediates(members.sparkSession):
        included, excluded = members, universe
        while num_keys := included.count():
            fp_rate = (
                _FALSE_POSITIVE_RATE
                if levels
                else min(_FALSE_POSITIVE_RATE, num_keys / max(universe.count(), 1))
            )
            level = _build_level(included, num_keys, fp_rate, len(levels))
            false_positives = _filter_by_level(excluded, level, len(levels)).distinct()
            if not levels:
                false_positives = false_positives.join(members, "key", "anti")
            levels.append(level)
            included, excluded = (
                materialize(false_positives, "false_positives"),
                included,
            )
    return BloomCascade(levels)


def _build_level(
    keys: DataFrame, num_keys: int, fp_rate: float, depth: int
) -> BloomLevel:
    num_probes = math.ceil(-math.log2(fp_rate))
    num_words = math.ceil(num_keys * num_probes / math.log(2) / 64)

    def compute_set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = _hash_keys(batch["key"].to_pylist(), depth)
            bits = [
                _bit_positions(hashes, probe, num_words) for probe in range(num_probes)
            ]
            yield pa.record_batch({"bit": distinct(np.concatenate(bits))})

    nonzero_words = (
        keys.mapInArrow(compute_set_bits, "bit long")
        .groupBy(F.expr("bit div 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words, num_probes


def _filter_by_level(keys: DataFrame, level: BloomLevel, depth: int) -> DataFrame:
    broadcast_level = keys.sparkSession.sparkContext.broadcast(level)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                _probe_level(batch["key"].to_pylist(), broadcast_level.value, depth)
            )

    return keys.mapInArrow(filter_batches, "key binary")


def _probe_level(keys: Sequence[bytes], level: BloomLevel, depth: int) -> np.ndarray:
    """Return the indices of the keys whose bits are all set."""
    words, num_probes = level
    hashes = _hash_keys(keys, depth)
    indices = np.arange(len(keys))
    for probe in range(num_probes):
        bits = _bit_positions(hashes[indices], probe, len(words))
        indices = indices[words[bits // 64] >> bits % 64 & 1 == 1]
    return indices


def _hash_keys(keys: Sequence[bytes], depth: int) -> np.ndarray:
    """Hash keys with `depth` as the seed, so no two keys collide at every level."""
    return np.fromiter(
        map(xxh3_64_intdigest, keys, repeat(depth)), np.uint64, len(keys)
    )


def _bit_positions(hashes: np.ndarray, probe: int, num_words: int) -> np.ndarray:
    return (
        (mix_hashes(hashes + np.uint64(probe)) >> np.uint64(16)) % (64 * num_words)
    ).astype(np.int64)
