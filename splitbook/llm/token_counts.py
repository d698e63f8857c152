"""Exact token counts, updated incrementally after edits without re-encoding whole documents.

A document is split at pre-token boundaries into leaves, whose token counts are additive. A segment
tree over the leaves, stored in the document's row, sums their character and token counts. An edit
locates the affected leaves by character offset, re-encodes only those, and updates their ancestors.
"""

import base64
import os
import re
from collections.abc import Callable, Sequence
from itertools import accumulate, pairwise, zip_longest
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from splitbook.functions import ColumnOrName, column
from splitbook.llm.frames import broadcast_with_worker_cache, unused_column_names
from splitbook.llm.texts import map_text_batches, pieces
from splitbook.llm.vocabulary import SAFE_SPLIT_PATTERN

TREE_TYPE = "struct<chars: array<int>, tokens: array<int>>"
EDITS_TYPE = "array<struct<start: long, length: long, replacement: string>>"

_RESULT_TYPE = f"text string, tree {TREE_TYPE}, tokens_before long, tokens long, recoded_chars long"
_ARROW_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "tree": pa.struct(
            {"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())}
        ),
        **dict.fromkeys(("tokens_before", "tokens", "recoded_chars"), pa.int64()),
    }
)
# Insertions may grow leaves to this multiple of their target size before the tree is rebuilt.
_MAX_STRETCH = 4

# Pre-tokenizer for byte-level rank files. The group holds the branches that need no backtracking.
_PRE_TOKEN_PATTERN = r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+$)|\s+(?!\S)|\s+"
# Backtracking overflows on a very long whitespace run. The run's last character starts a pre-token.
_LAST_SPACE = re.compile(r"[^\S\x1c-\x1f][\S\x1c-\x1f]")
_SHORT_LEAF_CHARS = 1 << 14


class RankFile(NamedTuple):
    """A byte-level vocabulary that maps each token's bytes to its rank."""

    ranks: dict[bytes, int]


def load_ranks(name: str, folder: str | None = None) -> RankFile:
    """Load a `tiktoken` rank file from a local folder, which defaults to `$TOKENIZER_DIR`."""
    lines = Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    return RankFile(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def token_counter(vocabulary: RankFile) -> Callable[[str], int]:
    """Return a function that counts a text's tokens, treating special tokens as ordinary text."""
    encode = tiktoken.Encoding(
        "counting",
        pat_str=_PRE_TOKEN_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary

    def count_tokens(text: str) -> int:
        chunks = (
            pieces(text, 1, _LAST_SPACE) if len(text) > _SHORT_LEAF_CHARS else [text]
        )
        return sum(map(len, map(encode, chunks)))

    return count_tokens


def count_tokens_with_edits(
    spark: SparkSession,
    vocabulary: RankFile,
    text: ColumnOrName,
    *,
    tree: ColumnOrName | None = None,
    edits: ColumnOrName | None = None,
    leaf_chars: int = 256,
) -> Column:
    """Count the tokens of the full text before and after applying edits, without a shuffle.

    Args:
        text: The text column. Null is treated as empty.
        tree: The tree returned by an earlier call for this text and vocabulary. If it is null or
            its character count doesn't match the text, the text is encoded to build a new one.
        edits: Structs of `start`, `length` and `replacement`, each applied to the result of the
            previous edit. Offsets are zero-based code points, clamped to the text. A null length
            is 0 and a null replacement is empty; an edit with a null start is skipped.
        leaf_chars: A leaf ends at the first safe pre-token boundary after this many characters.

    Returns a struct of the edited `text`, its `tree` and `tokens`, `tokens_before` (the count before
    the edits) and `recoded_chars` (the number of characters re-encoded). Texts may have any length.
    Rows are processed independently, so duplicates get equal counts. Column names cannot collide.
    """
    get_counter = broadcast_with_worker_cache(spark, vocabulary, token_counter)

    def apply_edits(
        text: str, stored_tree: dict | None, row_edits: list[dict | None] | None
    ) -> tuple:
        counts = CountTree(text, stored_tree, get_counter(), leaf_chars)
        tokens_before, recoded_chars = counts.tokens[1], 0
        for edit in row_edits or []:
            if edit and edit["start"] is not None:
                length = edit["length"] or 0
                replacement = edit["replacement"] or ""
                recoded_chars += counts.replace(edit["start"], length, replacement)
        return (
            counts.text(),
            (counts.chars, counts.tokens),
            tokens_before,
            counts.tokens[1],
            recoded_chars,
        )

    def process_batch(
        texts: list[str], trees: pa.Array, batch_edits: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(apply_edits, texts, trees.to_pylist(), batch_edits.to_pylist()),
            _ARROW_RESULT_TYPE,
        )

    def cast_optional(value: ColumnOrName | None, data_type: str) -> Column:
        return (F.lit(None) if value is None else column(value)).cast(data_type)

    other_cols = cast_optional(tree, TREE_TYPE), cast_optional(edits, EDITS_TYPE)
    return map_text_batches(process_batch, _RESULT_TYPE, text, *other_cols)


def with_edit_log(
    docs: DataFrame,
    edit_log: DataFrame,
    *,
    id_col: str = "doc_id",
    edits_col: str = "edits",
) -> DataFrame:
    """Add each document's edits from a log of id, `sequence`, `start`, `length` and `replacement`.

    Edits are deduplicated and sorted by those columns. Documents with no edits or a null id get
    null. An existing `edits_col` is replaced. A document's edits depend on each other, so they are
    collected into its row: apply a very long history one `sequence` range at a time.
    """
    key_col, temp_col = unused_column_names(docs, "id", "edits")
    sorted_edits = F.sort_array(
        F.collect_set(F.struct("sequence", "start", "length", "replacement"))
    )
    edits = edit_log.groupBy(id_col).agg(
        F.transform(sorted_edits, lambda edit: edit.dropFields("sequence"))
    )
    joined = docs.join(
        edits.toDF(key_col, temp_col), F.col(id_col) == F.col(key_col), "left"
    )
    return joined.withColumn(edits_col, F.col(temp_col)).drop(key_col, temp_col)


class CountTree:
    """A segment tree of character and token counts, with a chunk of the text in each leaf.

    Attributes:
        chars, tokens: The sums per node. Node 1 is the root and node i has children 2i and 2i + 1.
            The second half of each list holds the leaves, some of which may be empty.
    """

    def __init__(
        self,
        text: str,
        stored_tree: dict | None,
        count_tokens: Callable[[str], int],
        leaf_chars: int,
    ) -> None:
        self._count = count_tokens
        self._leaf_chars = leaf_chars
        if (
            stored_tree
            and stored_tree["chars"]
            and stored_tree["tokens"]
            and stored_tree["chars"][1] == len(text)
        ):
            self.chars = stored_tree["chars"]
            self.tokens = stored_tree["tokens"]
            offsets = accumulate(self.chars[len(self.chars) // 2 :], initial=0)
            self._leaves = [text[start:end] for start, end in pairwise(offsets)]
        else:
            self._lay_out(self._encode(text, leaf_chars))

    def text(self) -> str:
        """Return the current text."""
        return "".join(self._leaves)

    def replace(self, start: int, length: int, replacement: str) -> int:
        """Apply one edit and return the number of re-encoded characters."""
        size = self.chars[1]
        start, end = (
            min(max(offset, 0), size) for offset in (start, start + max(length, 0))
        )
        # A boundary depends on both adjacent characters; widen by one to keep the outer ones valid.
        first, region_start = self._find(max(start - 1, 0))
        last, _ = self._find(min(end, max(size - 1, 0)))
        region = "".join(self._leaves[first : last + 1])
        region = (
            region[: start - region_start] + replacement + region[end - region_start :]
        )

        leaf_indices = range(first, last + 1)
        chars_per_leaf = max(-(-len(region) // len(leaf_indices)), self._leaf_chars)
        if chars_per_leaf <= _MAX_STRETCH * self._leaf_chars:
            leaves = self._encode(region, chars_per_leaf)
            for leaf_index, leaf in zip_longest(
                leaf_indices, leaves, fillvalue=("", 0)
            ):
                self._set(leaf_index, *leaf)
        else:
            leaves = list(zip(self._leaves, self.tokens[len(self._leaves) :]))
            leaves[first : last + 1] = self._encode(region, self._leaf_chars)
            self._lay_out([leaf for leaf in leaves if leaf[0]])
        return len(region)

    def _encode(self, text: str, leaf_chars: int) -> list[tuple[str, int]]:
        return [
            (leaf, self._count(leaf))
            for leaf in pieces(text, leaf_chars, SAFE_SPLIT_PATTERN)
        ]

    def _lay_out(self, leaves: Sequence[tuple[str, int]]) -> None:
        num_leaves = 1 << max(len(leaves) - 1, 0).bit_length()
        padded = [*leaves, *[("", 0)] * (num_leaves - len(leaves))]
        self._leaves = [text for text, _ in padded]
        self.chars = [0] * num_leaves + [len(text) for text in self._leaves]
        self.tokens = [0] * num_leaves + [tokens for _, tokens in padded]
        for node in range(num_leaves - 1, 0, -1):
            self._sum_up(node)

    def _find(self, offset: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character at `offset`."""
        node, start = 1, 0
        while node < len(self._leaves):
            node *= 2
            if offset >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - len(self._leaves), start

    def _set(self, leaf_index: int, text: str, tokens: int) -> None:
        node = leaf_index + len(self._leaves)
        self._leaves[leaf_index], self.chars[node], self.tokens[node] = (
            text,
            len(text),
            tokens,
        )
        while node := node // 2:
            self._sum_up(node)

    def _sum_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]
