"""Test source mixing against reference Sainte-Lague apportionment and hand-computed targets."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from splitbook.llm.mixing import (
    assign_cyclic_weights,
    document_sizes,
    apply_mix_plan,
    plan_mix,
    allocate_shard_quotas,
    word_count,
)
from splitbook.llm.queries import build_mix_plan, source_mix
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df,
    make_documents_df,
)
from tests.support import LARGE_DATA_SETTINGS, data_folder, settings

WEIGHTS = [
    ("big", 1.0),
    ("small", 6.0),
    ("mid", 2.0),
    ("mid", 1.0),
    (None, 2.0),
    ("void", 9.0),
]
SOURCE_SIZES = {
    "big": 9000,
    "small": 300,
    "mid": 1500,
    None: 1000,
    "void": 0,
    "unlisted": 200,
}
# Of 12,000 tokens, `small`, `mid` and null hit their caps in turn; `big` supplies the remainder.
TARGETS = {"big": 3600, "small": 900, "mid": 4500, None: 3000, "void": 0, "unlisted": 0}
OPTIONS = {"block_tokens": 30, "min_blocks": 10, "shard_tokens": 1500}


def reference_shard_quotas(targets, num_blocks, blocks_per_shard):
    sources = sorted(
        (name for name in targets if targets[name]), key=lambda n: (n is None, n)
    )
    allocated, quotas = Counter(), Counter()
    for block in range(num_blocks):
        source = max(
            sources,
            key=lambda name: Fraction(targets[name]) / (2 * allocated[name] + 1),
        )
        allocated[source] += 1
        quotas[block // blocks_per_shard, source] += 1
    return quotas


@pytest.fixture(scope="module")
def inputs(spark):
    rng, rows = random.Random(1), []
    for source, remaining in SOURCE_SIZES.items():
        rows.append((len(rows), source, None))
        while remaining:
            rows.append(
                (len(rows), source, min(remaining, rng.choice([1, 7, 20, 55, 400])))
            )
            remaining -= rows[-1][2]
    docs = make_df(spark, rows, "doc_id long, source string, tokens long")
    edge_cases = [
        ("unlisted", None),
        ("unlisted", float("nan")),
        ("big", -4.0),
        ("absent", 3.0),
    ]
    weights = make_df(spark, WEIGHTS + edge_cases, "source string, weight double")
    return document_sizes(docs, F.col("tokens")), weights


@pytest.fixture(scope="module")
def plan(inputs):
    return sorted(plan_mix(*inputs, **OPTIONS).collect())


def test_word_counts(spark):
    texts = [*EDGE_CASE_TEXTS, "word " * 300_000, " " * 300_000, "x" * 300_000]
    actual = dict(
        make_documents_df(spark, texts).select("doc_id", word_count("text")).collect()
    )
    assert actual == {
        n: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for n, t in enumerate(texts)
    }


@pytest.mark.parametrize(
    "targets",
    [
        {"a": 53.0, "b": 24.0, "c": 23.0, "none": 0.0},
        {"b": 1.0, None: 1.0, "a": 1.0, "c": 3.0},
        {"hot": 5000.0} | {f"s{i}": 1.0 + i % 7 for i in range(40)},
    ],
)
def test_shard_quotas_match_highest_quotient_apportionment(spark, targets):
    sources = make_df(spark, targets.items(), "source string, target double")
    actual = allocate_shard_quotas(sources, 1000, 37).filter("quota != 0").collect()
    assert {
        (row.shard, row.source): row.quota for row in actual
    } == reference_shard_quotas(targets, 1000, 37)


def test_source_shortfall_is_redistributed(plan):
    assert {row.source: row.source_size for row in plan} == SOURCE_SIZES
    assert {row.source: row.target for row in plan} == pytest.approx(TARGETS)


def test_shard_token_counts_match_block_quotas(plan):
    token_counts = Counter()
    for row in plan:
        assert row.taken == sum(span.length for span in row.spans)
        for span in row.spans:
            assert 0 <= span.first < span.first + span.length <= row.size
            token_counts[span.shard, row.source] += span.length
    assert token_counts == {
        key: 30 * quota
        for key, quota in reference_shard_quotas(TARGETS, 400, 50).items()
    }


def test_tokens_repeat_only_after_source_is_exhausted(plan):
    counts_by_source = {source: set() for source in SOURCE_SIZES}
    for row in plan:
        usage = Counter(
            pos
            for _, start, length in row.spans
            for pos in range(start, start + length)
        )
        counts_by_source[row.source] |= {usage[pos] for pos in range(row.size)}
    capped = {"small": {3}, "mid": {3}, None: {3}}
    assert counts_by_source == capped | {"big": {0, 1}, "void": set(), "unlisted": {0}}


def test_plan_depends_on_seed_but_not_partitioning(spark, inputs, plan):
    sizes, weights = inputs
    with settings(spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "3"}):
        assert (
            sorted(plan_mix(sizes.repartition(5), weights, **OPTIONS).collect()) == plan
        )
    reseeded_plan = sorted(plan_mix(sizes, weights, seed=1, **OPTIONS).collect())
    assert [row.taken for row in reseeded_plan] != [row.taken for row in plan]


def test_weights_cycle_by_code_point_with_null_last(spark):
    sizes = make_df(
        spark, zip([None, "a", "B", "😀", "\uffee", "", "a"]), "source string"
    )
    actual = dict(assign_cyclic_weights(sizes, [5.0, 2.0, 1.0]).collect())
    assert actual == {"": 5, "B": 2, "a": 1, "\uffee": 5, "😀": 2, None: 1}


def test_mix_repeats_whole_documents_and_preserves_columns(spark):
    rows = [(0, "one two", None, "a")] * 2 + [
        (1, None, None, "a"),
        (None, "x", None, "a"),
    ]
    rows += [(doc_id, "w " * 10, None, None) for doc_id in range(2, 42)]
    docs = make_df(spark, rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "1 as size", "2 as taken", "3 as _copies"
    )
    plan = build_mix_plan(docs)
    mixed_df = apply_mix_plan(docs, plan)
    assert plan.count() == len(rows) and mixed_df.columns == docs.columns
    copies = Counter(
        row.doc_id for row in mixed_df.filter("size = 1 and _copies = 3").collect()
    )
    assert copies.pop(0) == 6 and set(copies.values()) == {1}
    # Of 405 words, the 5 in source `a` are sampled three times, leaving 390 for the null source.
    assert len(copies) in (39, 40) and copies.keys() <= set(range(2, 42))


@pytest.mark.parametrize("rows", [[], [(1, None, None, None), (2, " ", None, "a")]])
def test_empty_or_blank_input_selects_no_tokens(spark, rows):
    plan = build_mix_plan(make_df(spark, rows, DOCUMENT_SCHEMA)).select(
        "target", "taken", "spans"
    )
    assert plan.collect() == [(0.0, 0, [])] * len(rows)


def test_mix_approximates_source_targets_on_provided_dataset(spark):
    rows = source_mix(spark, data_folder("sf0.001")).collect()
    sampled_tokens = Counter()
    targets = {row.source: row.target for row in rows}
    for row in rows:
        assert 0 <= row.taken <= 3 * row.size
        sampled_tokens[row.source] += row.taken
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert dict(sampled_tokens) == pytest.approx(targets, rel=0.01)
