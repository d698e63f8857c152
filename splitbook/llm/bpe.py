"""Streaming BPE encoding and decoding, with memory use independent of word or text length.

The merge list has a bounded lookahead: a token is final once that many bytes follow it (Berglund
and van der Merwe, "Formalizing BPE tokenization", 2023). The encoder is a transducer whose only
state is the bytes not yet finalized. The decoder's only state is an incomplete UTF-8 sequence.

Token ids are stored in a binary column as little-endian uint32 values, the format training jobs
read: `numpy.frombuffer(token_ids, "<u4")`.
"""

import codecs
import re
import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from splitbook.functions import ColumnOrName
from splitbook.llm.frames import broadcast_with_worker_cache
from splitbook.llm.texts import map_text_batches, pieces
from splitbook.llm.vocabulary import (
    SAFE_SPLIT_PATTERN,
    SPACE_DROPPING_PATTERN,
    SPACE_KEEPING_PATTERN,
    Vocabulary,
    byte_alphabet,
)

ID_BYTES = 4

_REMEMBERED_WORDS = 1_000_000
_REMEMBERED_LENGTH = 32
_PIECE_CHARS = _DECODED_AT_ONCE = 1 << 14
# Outside Latin letters and common punctuation, character classes and casing vary by Unicode version.
_NOT_LATIN = re.compile("[^\x00-\u024f\u2010-\u2027]")


def encode_text(
    spark: SparkSession, vocabulary: Vocabulary, text: ColumnOrName
) -> Column:
    """Encode a text column as token ids. Null or empty text produces no tokens.

    Special tokens are not added, but those present in the text are encoded. Text is never
    truncated. Only the text is used, so duplicate rows get the same ids and no column can collide.
    """
    get_encoder = broadcast_with_worker_cache(spark, vocabulary, Encoder)
    return map_text_batches(
        lambda texts: pa.array(map(get_encoder().encode, texts)), "binary", text
    )


def decoded(
    spark: SparkSession,
    vocabulary: Vocabulary,
    token_ids: ColumnOrName,
    *,
    readable: bool = False,
) -> Column:
    """Decode token ids to text (see `Decoder`). Null input produces an empty string."""
    get_decoder = broadcast_with_worker_cache(
        spark, vocabulary, lambda vocab: Decoder(vocab, readable)
    )

    def decode(rows: pa.Array) -> pa.Array:
        return pa.array(
            (get_decoder().decode(ids.as_py() or b"") for ids in rows), pa.string()
        )

    return F.arrow_udf(decode, "string")(token_ids)


def encode_and_decode(
    spark: SparkSession, vocabulary: Vocabulary, text: ColumnOrName
) -> Column:
    """Encode and decode text in one pass, returning a struct of `token_ids` and `decoded`."""
    get_codec = broadcast_with_worker_cache(
        spark, vocabulary, lambda vocab: (Encoder(vocab), Decoder(vocab))
    )

    def round_trip(texts: list[str]) -> pa.Array:
        encoder, decoder = get_codec()
        ids = [encoder.encode(text) for text in texts]
        columns = [pa.array(ids), pa.array(map(decoder.decode, ids))]
        return pa.StructArray.from_arrays(columns, ["token_ids", "decoded"])

    return map_text_batches(round_trip, "token_ids binary, decoded string", text)


def transduce(
    word: bytes, vocabulary: Vocabulary, stride: int = 256
) -> Iterator[list[int]]:
    """Read a pre-token `stride` bytes at a time, yielding tokens as they are finalized."""
    pending: list[int] = []
    for start in range(0, len(word), stride):
        pending += map(vocabulary.byte_ids.__getitem__, word[start : start + stride])
        if start + stride >= len(word):
            pending[-1] = vocabulary.last_byte_ids[word[-1]]
            yield _merged(pending, vocabulary)
            return
        finalized, consumed = [], 0
        for token in _merged(pending.copy(), vocabulary):
            if consumed + vocabulary.lengths[token] + vocabulary.lookahead > len(
                pending
            ):
                break
            finalized.append(token)
            consumed += vocabulary.lengths[token]
        del pending[:consumed]
        yield finalized


class _PreTokenCache(dict):
    """Bounded cache of packed ids by pre-token. Long pre-tokens are encoded but not cached."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        ids = b"".join(map(_pack_ids, transduce(word.encode(), self._vocabulary)))
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        if len(word) <= _REMEMBERED_LENGTH:
            self[word] = ids
        return ids


class Encoder:
    """BPE encoder that splits out special tokens and runs pre-tokens through the transducer."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._word_ids = _PreTokenCache(vocabulary)
        longest_first = sorted(vocabulary.specials, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        pattern = (
            SPACE_DROPPING_PATTERN if vocabulary.word_end else SPACE_KEEPING_PATTERN
        )
        self._latin_words = regex.compile(pattern)
        self._any_words = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self._lowering = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )

    def encode(self, text: str) -> bytes:
        """Encode text as packed token ids."""
        return b"".join(self.stream(text))

    def stream(self, text: str) -> Iterator[bytes]:
        """Yield the text's packed token ids in chunks."""
        for chunk in pieces(text, _PIECE_CHARS, SAFE_SPLIT_PATTERN):
            for i, part in enumerate(self._specials.split(chunk)):
                if i % 2:
                    yield _pack_ids([self._vocabulary.specials[part]])
                else:
                    yield b"".join(
                        map(self._word_ids.__getitem__, self._pre_tokens(part))
                    )

    def _pre_tokens(self, text: str) -> list[str]:
        lowercase = self._vocabulary.word_end
        if text.isascii() or not _NOT_LATIN.search(text):
            return self._latin_words.findall(
                text.lower() if lowercase else text, concurrent=False
            )
        normalized = self._lowering.normalize_str(text) if lowercase else text
        return [word for word, _ in self._any_words.pre_tokenize_str(normalized)]


class Decoder:
    """Incremental token decoder that buffers incomplete UTF-8 sequences.

    The vocabulary file determines the output format, which may be space-separated token strings.
    With `readable`, the output is always plain text, with a space for each end-of-word marker.
    Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def __init__(self, vocabulary: Vocabulary, readable: bool = False) -> None:
        if readable or vocabulary.decodes_to_text:
            self._separator = 0
            tokens = list(_token_bytes(vocabulary))
        else:
            self._separator = 1
            tokens = [f" {token}".encode() for token in vocabulary.spellings]
        self._tokens = pa.array(tokens, pa.binary())
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")
        self._to_skip = self._separator

    def feed(self, ids: np.ndarray) -> str:
        """Decode the next chunk of ids and return the completed characters."""
        tokens = self._tokens.take(ids[ids < len(self._tokens)])
        if not len(tokens):
            return ""
        data = tokens.buffers()[2][self._to_skip : tokens.total_values_length]
        self._to_skip = 0
        return self._characters.decode(data.to_pybytes())

    def finish(self) -> str:
        """Flush buffered bytes and reset the decoder for the next text."""
        self._to_skip = self._separator
        return self._characters.decode(b"", final=True)

    def decode(self, packed: bytes) -> str:
        """Decode a complete sequence of packed token ids."""
        ids = np.frombuffer(packed, "<u4")
        starts = range(0, len(ids), _DECODED_AT_ONCE)
        return (
            "".join(
                self.feed(ids[start : start + _DECODED_AT_ONCE]) for start in starts
            )
            + self.finish()
        )


def _merged(tokens: list[int], vocabulary: Vocabulary) -> list[int]:
    """Apply BPE merges in place until none remain, lowest rank first and leftmost on ties."""
    pair_ranks = vocabulary.ranks
    merged_ids = vocabulary.products
    no_merge_rank = len(merged_ids)
    ranks = [
        pair_ranks[left].get(right, no_merge_rank) for left, right in pairwise(tokens)
    ]
    ranks.append(no_merge_rank)
    while (best_rank := min(ranks)) < no_merge_rank:
        i = ranks.index(best_rank)
        del tokens[i], ranks[i]
        tokens[i] = token = merged_ids[best_rank]
        if i:
            ranks[i - 1] = pair_ranks[tokens[i - 1]].get(token, no_merge_rank)
        if i + 1 < len(tokens):
            ranks[i] = pair_ranks[token].get(tokens[i + 1], no_merge_rank)
    return tokens


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _token_bytes(vocabulary: Vocabulary) -> Iterator[bytes]:
    char_to_byte = {char: byte for byte, char in enumerate(byte_alphabet())}
    for token_id, token in enumerate(vocabulary.spellings):
        if length := vocabulary.lengths.get(token_id):
            yield bytes(map(char_to_byte.get, token[:length])) + (
                b" " if token[length:] else b""
            )
        else:
            yield token.encode()
