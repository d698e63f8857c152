"""Utilities for processing texts of any length in bounded-size chunks."""

import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from splitbook.functions import ColumnOrName
from splitbook.llm.arrays import run_start_mask

SLICE_BYTES = 1 << 20
PIECE_CHARS = 1 << 17

_WHITE_SPACE = re.compile(r"[ \t-\r]")
_BLANK = ord(" ")
_BASE = 0x9E3779B97F4A7C15


def text_bytes(text: ColumnOrName) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def map_text_batches(
    func: Callable[..., pa.Array],
    return_type: str,
    text: ColumnOrName,
    *other_cols: ColumnOrName,
) -> Column:
    """Apply `func` as an Arrow UDF, passing a list of texts and an Arrow array per extra column.

    `func` is called on about a megabyte of text at a time, and each task has its own copy of it.
    Null texts are passed as empty strings, and invalid UTF-8 bytes as replacement characters.
    """

    def apply_to_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            for args in iter_text_slices(
                *(batch if isinstance(batch, tuple) else [batch])
            ):
                yield func(*args)

    return F.arrow_udf(apply_to_slices, return_type)(text_bytes(text), *other_cols)


def iter_text_slices(texts: pa.Array, *other_arrays: pa.Array) -> Iterator[tuple]:
    """Split a batch into row slices with about `SLICE_BYTES` of text, and decode the texts."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(sizes) - sizes) // SLICE_BYTES)
    ).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        decoded = [
            text.decode(errors="replace") for text in texts[start:end].to_pylist()
        ]
        yield decoded, *(array[start:end] for array in other_arrays)


def pieces(
    text: str, size: int = PIECE_CHARS, boundary: re.Pattern = _WHITE_SPACE
) -> Iterator[str]:
    """Split the text into chunks, each ending at the first `boundary` after `size` characters."""
    start = 0
    while len(text) - start > size and (match := boundary.search(text, start + size)):
        yield text[start : match.start()]
        start = match.start()
    if start < len(text):
        yield text[start:]


class WordBatch:
    """The lowercased words of a batch of texts, in one space-delimited buffer of code points.

    Attributes:
        starts, ends: The offsets of each word in the buffer.
        rows: The index of each word's source text.
    """

    def __init__(
        self, rows: Sequence[int], texts: Sequence[str], categories: str
    ) -> None:
        lowered = [text.lower() for text in texts]
        code_points = np.frombuffer(
            f" {' '.join(lowered)} ".encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        unique_codes = np.flatnonzero(np.bincount(code_points)).tolist()
        word_codes = [
            code
            for code in unique_codes
            if unicodedata.category(chr(code))[0] in categories
        ]
        translation_table = np.full(unique_codes[-1] + 1, _BLANK, np.uint64)
        translation_table[word_codes] = word_codes
        self._line = translation_table[code_points]

        boundaries = np.flatnonzero(run_start_mask(self._line != _BLANK))[1:]
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        text_ends = np.cumsum([len(text) + 1 for text in lowered])
        self.rows = np.repeat(
            rows, np.diff(np.searchsorted(self.starts, text_ends), prepend=0)
        )

        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(self._line * _powers(_BASE, len(code_points)), out=self._sums[1:])
        self._inverses = _powers(pow(_BASE, -1, 1 << 64), len(code_points))

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent 64-bit polynomial hash of each span of the buffer."""
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]

    def spellings(self) -> list[str]:
        """Return the words as strings."""
        return self._line.astype("<u4").tobytes().decode("utf-32-le").split()


def scan_words(texts: Sequence[str], categories: str) -> Iterator[WordBatch]:
    """Yield the words of all texts in order, in batches with a bounded number of characters.

    A word is a run of characters whose Unicode category starts with one of `categories`. If a text
    has no whitespace for more than `PIECE_CHARS` characters, a word may be split in two.
    """
    rows, chunks, batch_chars = [], [], 0
    for row, text in enumerate(texts):
        for chunk in pieces(text):
            for start in range(0, len(chunk), 2 * PIECE_CHARS):
                rows.append(row)
                chunks.append(chunk[start : start + 2 * PIECE_CHARS])
                batch_chars += len(chunks[-1])
                if batch_chars >= PIECE_CHARS:
                    yield WordBatch(rows, chunks, categories)
                    rows, chunks, batch_chars = [], [], 0
    if chunks:
        yield WordBatch(rows, chunks, categories)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
