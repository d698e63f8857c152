"""Small NumPy steps that several operators take inside their tasks."""

import numpy as np


def spread(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every position in the given ranges: the number of its range, and the position itself."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    return owner, np.arange(len(owner)) + (starts - np.cumsum(lengths) + lengths)[owner]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """For each value, whether it differs from the one before it. The first does."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order. For integers this is faster than `np.unique`."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Map unsigned 64-bit values one to one, so that the high bits depend on all bits."""
    mixed = hashes * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed
