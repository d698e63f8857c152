"""Load a byte-level BPE vocabulary from a `tokenizers` JSON file."""

import json
import os
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

# Pre-tokenization patterns for the two supported tokenizer configurations.
SPACE_KEEPING_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
SPACE_DROPPING_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Each match starts at a pre-token boundary under both patterns, regardless of surrounding context:
# the start of whitespace, or punctuation after an ASCII letter or digit, kana or common Han.
SAFE_SPLIT_PATTERN = re.compile(
    r"(?<=\S)[ \t-\r]|(?<=[0-9A-Za-zぁ-ゖァ-ヺ一-龥])[.,;:!?/、。，]"
)

_LOWERCASE_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": SPACE_DROPPING_PATTERN},
    "behavior": "Removed",
    "invert": True,
}


class Vocabulary(NamedTuple):
    """Lookup tables for encoding and decoding. Size depends on the tokenizer file, not the corpus.

    Attributes:
        spellings: Token strings as stored in the file, indexed by token id.
        byte_ids, last_byte_ids: Token id of each byte inside a pre-token and at its end.
        ranks: For each left token id, a mapping from right token id to merge rank.
        products: Merged token ids, indexed by merge rank.
        lengths: Length in bytes of the text each token id represents.
        lookahead: Number of following bytes in the same pre-token after which a token is final.
        word_end: End-of-word suffix on the last token of a pre-token. If set, text is
            NFC-normalized and lowercased, and whitespace is dropped.
        decodes_to_text: Whether decoding produces text rather than space-separated token strings.
    """

    spellings: list[str]
    byte_ids: list[int]
    last_byte_ids: list[int]
    ranks: list[dict[int, int]]
    products: list[int]
    lengths: dict[int, int]
    lookahead: int
    specials: dict[str, int]
    word_end: str
    decodes_to_text: bool


def load_vocabulary(name: str, folder: str | None = None) -> Vocabulary:
    """Load a tokenizer file from a local directory, which defaults to `TOKENIZER_DIR`.

    Raises `ValueError` if the file uses tokenization steps that cannot be reproduced exactly.
    """
    spec = json.loads(Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes())
    if not _is_supported(spec):
        raise ValueError(
            f"{name} is not a byte-level BPE vocabulary of a supported kind."
        )
    special_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ids = spec["model"]["vocab"] | special_tokens
    suffix = spec["model"]["end_of_word_suffix"] or ""
    byte_ids = [ids[char] for char in byte_alphabet()]
    last_byte_ids = [ids[char + suffix] for char in byte_alphabet()]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    )
    merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
    lengths = token_lengths([*byte_ids, *last_byte_ids], merges)
    return Vocabulary(
        spellings=sorted(ids, key=ids.get),
        byte_ids=byte_ids,
        last_byte_ids=last_byte_ids,
        ranks=merge_ranks(merges, len(ids)),
        products=[merged for _, _, merged in merges],
        lengths=lengths,
        lookahead=compute_lookahead(merges, lengths),
        specials=special_tokens,
        word_end=suffix,
        decodes_to_text=spec["decoder"] is not None,
    )


def merge_ranks(
    merges: Sequence[tuple[int, int, int]], vocab_size: int
) -> list[dict[int, int]]:
    """Build the merge rank lookup, indexed by left and then right token id."""
    ranks: list[dict[int, int]] = [{} for _ in range(vocab_size)]
    for rank, (left, right, _) in enumerate(merges):
        ranks[left][right] = rank
    return ranks


def token_lengths(
    symbols: Sequence[int], merges: Sequence[tuple[int, int, int]]
) -> dict[int, int]:
    """Return each token's length in base symbols.

    Every merge must create a new token from two existing ones.
    """
    lengths = dict.fromkeys(symbols, 1)
    for left, right, merged in merges:
        if left not in lengths or right not in lengths or merged in lengths:
            raise ValueError(
                "The merges are out of order, so no lookahead is known to suffice."
            )
        lengths[merged] = lengths[left] + lengths[right]
    return lengths


def compute_lookahead(
    merges: Sequence[tuple[int, int, int]], lengths: Mapping[int, int]
) -> int:
    """Return an upper bound on the trailing bytes whose tokenization can depend on unread input.

    Apply the merges in order and track the first token that depends on unread input. This boundary
    starts at the end of the buffer. A merge can move it left only by the length of its left token,
    and only if the boundary token can be its right token. `max_offsets` holds the furthest distance
    from the end at which each token can be the boundary token.
    """
    max_offsets: dict[int, int] = defaultdict(int)
    for left, right, merged in merges:
        max_offsets[left] = max_offsets[merged] = max(
            max_offsets[left], lengths[left] + max_offsets[right]
        )
    return max(max_offsets.values(), default=0)


def byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    unused_code_points = iter(range(256, 512))
    return [
        chr(byte if byte in visible_bytes else next(unused_code_points))
        for byte in range(256)
    ]


def _is_supported(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    has_suffix = bool(model.get("end_of_word_suffix"))
    *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    return (
        model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and spec["normalizer"] == (_LOWERCASE_NORMALIZER if has_suffix else None)
        and splits == ([_WORD_SPLIT] if has_suffix else [])
        and byte_level.get("type") == "ByteLevel"
        and byte_level.get("use_regex", True) != has_suffix
        and not byte_level["add_prefix_space"]
        and (
            spec["decoder"] is None
            or spec["decoder"]["type"] == "ByteLevel"
            and not has_suffix
        )
        and all(map(_is_plain_token, added_tokens))
    )


def _is_plain_token(added_token: dict) -> bool:
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return not any(map(added_token.get, options)) and not SAFE_SPLIT_PATTERN.search(
        added_token["content"]
    )
