"""Test incremental token counts against a full re-encoding of the edited text."""

import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from splitbook.llm.token_counts import (
    EDITS_TYPE,
    CountTree,
    count_tokens_with_edits,
    load_ranks,
    token_counter,
    with_edit_log,
)
from splitbook.llm.vocabulary import SPACE_KEEPING_PATTERN
from splitbook.sources.workspace import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, make_documents_df, generate_text

FRAGMENTS = [*"ast'1.,  \n\xa0\x1cé\u0301語、😀", "'re", "the", "<|endof", "text|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
EDITS = st.lists(st.tuples(st.integers(-3, 70), st.integers(-1, 30), TEXTS), max_size=8)
EDIT_LOG_SCHEMA = (
    "doc_id long, sequence long, start long, length long, replacement string"
)


class ReferenceTokenCounter:
    def __init__(self, name):
        self.vocabulary = load_ranks(name)
        self.counter = token_counter(self.vocabulary)
        self._library = tiktoken.Encoding(
            name,
            pat_str=SPACE_KEEPING_PATTERN,
            mergeable_ranks=self.vocabulary.ranks,
            special_tokens={},
        )

    def count(self, text):
        return len(self._library.encode_ordinary(text or ""))


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def either(request):
    return ReferenceTokenCounter(request.param)


@pytest.fixture(scope="module")
def plain():
    return ReferenceTokenCounter("byte_bpe_50k.tiktoken")


@settings(deadline=None, max_examples=300)
@given(TEXTS, EDITS, st.integers(1, 12))
def test_token_counts_and_subtree_sums_are_correct_after_each_edit(
    either, text, edits, leaf_chars
):
    tree = CountTree(text, None, either.counter, leaf_chars)
    assert tree.tokens[1] == either.count(text)
    for start, length, replacement in edits:
        stored_tree = {"chars": tree.chars, "tokens": tree.tokens}
        tree = CountTree(text, stored_tree, either.counter, leaf_chars)
        tree.replace(start, length, replacement)
        text = (
            text[: max(start, 0)] + replacement + text[max(start + max(length, 0), 0) :]
        )
        assert (tree.text(), tree.chars[1], tree.tokens[1]) == (
            text,
            len(text),
            either.count(text),
        )
        for sums in (tree.chars, tree.tokens):
            assert all(
                sums[n] == sums[2 * n] + sums[2 * n + 1]
                for n in range(1, len(sums) // 2)
            )


def test_stored_tree_avoids_reencoding_long_text(spark, plain):
    text = generate_text(random.Random(1), 150_000)
    initial_df = make_documents_df(spark, [text]).withColumn(
        "counts", count_tokens_with_edits(spark, plain.vocabulary, "text")
    )
    stored_df = materialize(initial_df.select("doc_id", "counts.*"), "trees")
    edit_log = make_df(
        spark, [(0, 2, 3, 1, "'s "), (0, 1, 600_000, 9, " and so on")], EDIT_LOG_SCHEMA
    )
    counts = count_tokens_with_edits(
        spark, plain.vocabulary, "text", tree="tree", edits="edits"
    )
    (actual,) = with_edit_log(stored_df, edit_log).select(counts).first()
    expected_text = f"{text[:3]}'s {text[4:600_000]} and so on{text[600_009:]}"
    assert actual.text == expected_text and actual.recoded_chars < 1200
    assert (actual.tokens_before, actual.tokens) == (
        plain.count(text),
        plain.count(expected_text),
    )


def test_counts_long_runs_without_split_points(plain):
    for text in ("x" + " \n\xa0\n" * 9000 + " y\x1c z\n\n", "ha" * 100_000):
        assert CountTree(text, None, plain.counter, 256).tokens[1] == plain.count(text)
    assert (
        CountTree("x" + " " * 2_000_000 + "y", None, plain.counter, 256).tokens[1]
        == 2_000_001
    )


def test_unedited_leaf_counts_are_reused_unless_tree_is_stale(plain):
    # A deliberately wrong count of 100 for the first leaf reveals whether it is re-encoded.
    stored_tree = {"chars": [0, 11, 3, 8], "tokens": [0, 102, 100, 2]}
    assert CountTree("one two", stored_tree, plain.counter, 8).tokens[1] == 2
    tree = CountTree("one two six", stored_tree, plain.counter, 8)
    assert tree.replace(8, 3, "six ten") == 12 and tree.tokens[1] == 103


def test_handles_edge_case_texts_and_edits(spark, plain):
    edits = [None, (None, 1, "x"), (10**15, None, " end"), (-5, 6, None)]
    rows = [(text, edits) for text in EDGE_CASE_TEXTS] + [
        ("as it was", None),
        ("as it was", []),
    ]
    docs = make_df(spark, rows, f"text string, edits {EDITS_TYPE}").selectExpr(
        "*", "1 as tree"
    )
    counts = count_tokens_with_edits(spark, plain.vocabulary, "text", edits="edits")
    for text, row_edits, actual in docs.select("text", "edits", counts).collect():
        expected_text = f"{text or ''} end"[1:] if row_edits else text
        assert actual.text == expected_text
        assert (actual.tokens_before, actual.tokens) == (
            plain.count(text),
            plain.count(expected_text),
        )
    assert docs.limit(0).select(counts).collect() == []


def test_edit_log_is_sorted_and_deduplicated(spark):
    docs = make_df(spark, [(1,), (1,), (2,), (None,)], "doc_id long")
    docs = docs.selectExpr("*", "0 as edits", "5 as _id", "6 as start")
    entries = [
        (1, 2, 0, 0, "b"),
        (1, 1, 9, 1, "c"),
        (1, 2, 0, 0, "a"),
        (None, 1, 0, 0, "d"),
    ]
    actual = (
        with_edit_log(docs, make_df(spark, entries * 2, EDIT_LOG_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    row_with_edits = (1, [(9, 1, "c"), (0, 0, "a"), (0, 0, "b")], 5, 6)
    assert actual == [
        (None, None, 5, 6),
        row_with_edits,
        row_with_edits,
        (2, None, 5, 6),
    ]
