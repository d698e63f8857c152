"""Test the text scanning utilities shared by the classifiers."""

import random

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from splitbook.llm.texts import PIECE_CHARS, pieces, scan_words
from tests.llm.corpus import generate_text


@settings(deadline=None)
@given(st.text("ab \n", max_size=60), st.integers(1, 9))
def test_chunking_preserves_text_and_word_boundaries(text, size):
    chunks = list(pieces(text, size))
    assert "".join(chunks) == text
    assert [word for chunk in chunks for word in chunk.split()] == text.split()


@settings(deadline=None)
@given(st.lists(st.text("abAB é\u0301ж1,\n", max_size=20), max_size=6))
def test_words_match_regex_and_hash_consistently(texts):
    actual, hashes = [], set()
    for words in scan_words(texts, "LM"):
        actual += zip(words.rows.tolist(), words.spellings(), strict=True)
        hashes |= set(
            zip(words.spellings(), words.hashes(words.starts, words.ends).tolist())
        )
    matches_per_text = (regex.findall(r"[\p{L}\p{M}]+", text.lower()) for text in texts)
    assert actual == [
        (row, word) for row, matches in enumerate(matches_per_text) for word in matches
    ]
    assert len(hashes) == len(dict(hashes)) == len(set(dict(hashes).values()))


def test_long_text_is_fully_scanned_in_bounded_batches():
    text = generate_text(random.Random(1), 150_000)
    batches = list(scan_words(["", text, "x" * 1_000_000], "L"))
    assert max(words.ends[-1] for words in batches) <= 3 * PIECE_CHARS + 10
    scanned_text = "".join(word for words in batches for word in words.spellings())
    assert scanned_text == text.replace(" ", "") + "x" * 1_000_000
