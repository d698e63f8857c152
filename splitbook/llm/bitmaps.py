"""Bit-sliced integer arithmetic.

A bitmap has one bit per row, packed into 64-bit words along an array's last axis. Per-row integers
are represented as a list of bitmaps (bit slices), least significant bit first.
"""

from collections import defaultdict

import numpy as np


def pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack booleans along the last axis into zero-padded bitmaps."""
    padded = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 64), bool)
    padded[..., : flags.shape[-1]] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)


def find_set_bits(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitmap index and row index of every set bit in a stack of bitmaps, in order."""
    flags = np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)
    return np.divmod(np.flatnonzero(flags), flags.shape[-1])


def popcount(bitmaps: np.ndarray) -> np.ndarray:
    """Count the set bits in each bitmap."""
    return np.bitwise_count(bitmaps).sum(axis=-1, dtype=np.int64)


def at_least(slices: list[np.ndarray], threshold: int) -> np.ndarray:
    """Return a bitmap of the rows whose value is at least `threshold`."""
    if threshold >> len(slices):
        return np.zeros_like(slices[0])
    mask = ~np.zeros_like(slices[0])
    for level, bitmap in enumerate(slices):
        mask = mask & bitmap if threshold >> level & 1 else mask | bitmap
    return mask


class BitSlicedAccumulator:
    """A carry-save adder that reduces three equal-weight bitmaps to a sum and a double-weight carry.

    Each added bitmap costs an amortized five word operations, however far a carry would propagate.
    """

    def __init__(self, shape: tuple[int, ...]) -> None:
        self._zero = np.zeros(shape, np.uint64)
        self._waiting: dict[int, list[np.ndarray]] = defaultdict(list)

    def add(self, bitmap: np.ndarray, level: int = 0) -> None:
        """Add 2 ** level to each row whose bit is set in `bitmap`."""
        while len(pending := self._waiting[level]) == 2:
            left, right = pending
            carry = left ^ right
            pending[:] = [carry ^ bitmap]
            carry &= bitmap
            carry |= left & right
            bitmap, level = carry, level + 1
        pending.append(bitmap)

    def slices(self) -> list[np.ndarray]:
        """Return the accumulated sums as bit slices."""
        slices: list[np.ndarray] = []
        while (level := len(slices)) <= max(self._waiting, default=0):
            while len(self._waiting[level]) != 1:
                self.add(self._zero, level)
            slices += self._waiting[level]
        return slices
