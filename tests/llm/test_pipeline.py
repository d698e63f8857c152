"""Test each pipeline stage on a synthetic corpus with known edge cases."""

import random
from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from splitbook.sources.tables import read_table
from splitbook.sources.workspace import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    UNSEEN_LANGUAGE_TEXT,
    insert_insults,
    make_df,
    generate_text,
)
from tests.support import recording_intermediates

CLEAN, TOXIC = range(400), range(400, 480)
UNKNOWN_LANGUAGE_TEXTS = {
    500: None,
    501: "",
    502: "123 456 !!!",
    503: "中文 文章",
    504: UNSEEN_LANGUAGE_TEXT,
}
COPY, NEAR_COPY, LONG = 600, 601, 602


def write_corpus(spark, output_dir, rows, labels):
    docs = make_df(spark, rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "1 as score", "2 as size", "3 as _id"
    )
    docs.write.parquet(str(output_dir / "documents.parquet"))
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        str(output_dir / "labels.parquet")
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    rng, rows = random.Random(1), []
    for doc_id in [*CLEAN, *TOXIC]:
        lang = rng.choice(list(SYLLABLES))
        text = generate_text(rng, rng.randint(40, 80), lang)
        source = rng.choice(["a", "b", "b", "b", None, None])
        rows.append(
            (
                doc_id,
                insert_insults(rng, text) if doc_id in TOXIC else text,
                lang,
                source,
            )
        )
    long_text = generate_text(rng, 30_000)
    rows += [
        (doc_id, text, None, "a") for doc_id, text in UNKNOWN_LANGUAGE_TEXTS.items()
    ]
    rows += [rows[1], (COPY, *rows[0][1:]), (None, generate_text(rng, 50), None, None)]
    rows += [(NEAR_COPY, f"{long_text} thor", None, "z"), (LONG, long_text, None, "z")]
    labels = [
        (doc_id, int(doc_id in TOXIC)) for doc_id in [*CLEAN, *TOXIC] if doc_id % 4
    ]
    source = write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows, labels)

    results = {"documents": (docs := read_table(spark, source, "documents"))}
    for name, stage in STAGES:
        results[name] = docs = materialize(stage(spark, docs, source), name)
    return results


def ids_of(docs):
    return Counter(doc_id for (doc_id,) in docs.select("doc_id").collect())


def test_each_filter_removes_only_expected_documents(stages):
    input_ids, non_toxic_ids, known_language_ids, deduped_ids = map(
        ids_of, list(stages.values())[:4]
    )
    assert input_ids - non_toxic_ids == Counter(TOXIC)
    assert non_toxic_ids - known_language_ids == Counter(UNKNOWN_LANGUAGE_TEXTS.keys())
    assert known_language_ids - deduped_ids == Counter([1, COPY, LONG, None])


def test_all_stages_except_last_preserve_schema(stages):
    *upstream_dfs, _ = stages.values()
    assert all(docs.dtypes == stages["documents"].dtypes for docs in upstream_dfs)


def test_mixing_upsamples_high_weight_sources_and_downsamples_largest_source(stages):
    before, after = (
        dict(stages[name].groupBy("source").count().collect())
        for name in ("simhash_near_dedup", "source_mixing")
    )
    assert (after["a"], after[None]) == (
        3 * before["a"],
        3 * before[None],
    ) and "z" not in after
    assert stages["source_mixing"].subtract(stages["simhash_near_dedup"]).isEmpty()


def test_every_mixed_row_is_encoded(stages):
    assert ids_of(stages["bpe_encoding"].filter("n_tokens > 0")) == ids_of(
        stages["source_mixing"]
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("toxicity", [None, 1, 1, 2, 3, 4]),
        ("language_id", [None, 1, 1, 4]),
        ("simhash_near_dedup", [1, 2, 4]),
        ("source_mixing", [1, 1, 4]),
        ("bpe_encoding", [None, 1, 1, 2, 3, 4]),
    ],
)
def test_each_stage_handles_null_empty_long_and_duplicate_rows(
    spark, tmp_path, name, kept
):
    texts = [
        (None, "vik"),
        *[(1, "thor vik ulf")] * 2,
        (2, None),
        (3, ""),
        (4, "ulf " * 300_000),
    ]
    rows = [
        (doc_id, text, "north" if doc_id == 1 else None, None) for doc_id, text in texts
    ]
    data_dir = write_corpus(spark, tmp_path, rows, [(None, 1), (1, 0), (2, None)])
    result = dict(STAGES)[name](
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    assert ids_of(result) == Counter(kept)


def test_pipeline_handles_empty_corpus_and_retains_only_final_output(spark, tmp_path):
    with recording_intermediates(spark) as intermediates:
        result = run(spark, write_corpus(spark, tmp_path, [], []))
    assert result.columns[:2] == ["doc_id", "n_tokens"] and result.isEmpty()
    assert set(intermediates) == {"bpe_encoding"}
