"""Test language identification against a reference n-gram backoff and on held-out data."""

import math
import random
from collections import Counter, defaultdict
from statistics import mean
from unicodedata import category

import pytest

from splitbook.llm.language import detect_language, train_languages
from splitbook.llm.queries import language_predictions
from splitbook.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    UNSEEN_LANGUAGE_TEXT,
    make_df,
    make_documents_df,
    generate_text,
)
from tests.support import data_folder

LABELLED_SCHEMA = "text string, lang string"


def sample(seed, docs_per_lang, num_words):
    rng = random.Random(seed)
    return [
        (generate_text(rng, num_words, lang), lang)
        for _ in range(docs_per_lang)
        for lang in SYLLABLES
    ]


TRAINING_ROWS = [
    *sample(1, 12, 30),
    (None, "north"),
    ("", "west"),
    ("unlabelled", None),
] * 2


def collect_predictions(spark, model, texts):
    predictions = make_documents_df(spark, texts).select(
        "doc_id", detect_language(spark, model, "text")
    )
    return [tuple(prediction) for _, prediction in sorted(predictions.collect())]


def extract_words(text):
    return "".join(
        c if category(c)[0] in "LM" else " " for c in (text or "").lower()
    ).split()


def extract_char_ngrams(word, length):
    padded = f" {word} " if length > 1 else word
    starts = range(len(padded) - length + 1)
    return [padded[i : i + length] for i in starts] if length else [word]


def reference_prediction(counts, text):
    langs = sorted(SYLLABLES)
    words = extract_words(text)
    log_scores = dict.fromkeys(langs, 0.0)
    word_coverage = []
    for word in words:
        for length in (0, 5, 4, 3, 2, 1):
            counters = {lang: counts[lang, length] for lang in langs}
            known_ngrams = [
                g
                for g in extract_char_ngrams(word, length)
                if any(c[g] for c in counters.values())
            ]
            if known_ngrams:
                word_coverage.append(
                    len(known_ngrams)
                    / len(extract_char_ngrams(word, length))
                    * (length / 5 or 1)
                )
                for lang, counter in counters.items():
                    log_scores[lang] += mean(
                        math.log(counter[g] / counter.total() or 1e-7)
                        for g in known_ngrams
                    )
                break
    best_lang = max(langs, key=log_scores.get)
    probability = 1 / sum(
        math.exp((s - log_scores[best_lang]) / len(words) ** 0.5)
        for s in log_scores.values()
    )
    score = (
        probability * len(word_coverage) / len(words) * mean(word_coverage + [1] * 4)
    )
    return best_lang, pytest.approx(score, abs=1e-5)


@pytest.fixture(scope="module")
def model(spark):
    docs = make_df(spark, TRAINING_ROWS, LABELLED_SCHEMA).selectExpr(
        "*", "1 as word", "2 as n", "3 as key"
    )
    return train_languages(docs)


def test_scores_match_reference_backoff(spark, model):
    counts = defaultdict(Counter)
    for text, lang in TRAINING_ROWS:
        for length in range(6):
            counts[lang, length].update(
                g for w in extract_words(text) for g in extract_char_ngrams(w, length)
            )
    mixed_texts = [
        "en",
        "Thor ma",
        "zzvikzz",
        "zzøzz qqq",
        "maldsk, ОВ!",
        "unlabelled",
        "中文 ri",
    ]
    texts = (
        [text for text, _ in sample(2, 5, 2)]
        + mixed_texts
        + [t for t in EDGE_CASE_TEXTS if extract_words(t)]
    )
    assert collect_predictions(spark, model, texts) == [
        reference_prediction(counts, text) for text in texts
    ]


def test_texts_without_letters_are_undetermined_and_ties_break_alphabetically(
    spark, model
):
    predictions = collect_predictions(
        spark, model, [None, "", " 12 ?", "\u0301", "中文"]
    )
    assert predictions == [("und", 0.0)] * 4 + [("east", 0.0)]


def test_unseen_language_in_known_script_scores_low_but_unseen_word_scores_high(
    spark, model
):
    unseen_word = "thorvikulfgrimald"
    unseen_lang_score, unseen_word_score = (
        score
        for _, score in collect_predictions(
            spark, model, [UNSEEN_LANGUAGE_TEXT, unseen_word]
        )
    )
    assert unseen_lang_score < 0.3 and unseen_word_score > 0.8


def test_long_texts_are_scored_without_truncation(spark, model):
    rng = random.Random(3)
    mostly_south_text = (
        f"{generate_text(rng, 40_000, 'north')} {generate_text(rng, 90_000, 'south')}"
    )
    predictions = collect_predictions(
        spark, model, [mostly_south_text, "thorvik" * 100_000]
    )
    assert [lang for lang, _ in predictions] == ["south", "north"]


def test_pruned_model_classifies_unseen_texts(spark):
    model = train_languages(
        make_df(spark, TRAINING_ROWS, LABELLED_SCHEMA), max_entries=60
    )
    texts, langs = zip(*sample(4, 20, 12))
    assert len(model.gains) == 60
    assert [lang for lang, _ in collect_predictions(spark, model, texts)] == list(langs)


def test_handles_empty_training_set_and_empty_input(spark):
    model = train_languages(make_df(spark, [], LABELLED_SCHEMA))
    assert collect_predictions(spark, model, ["thor", None]) == [("und", 0.0)] * 2
    assert collect_predictions(spark, model, []) == []


def test_held_out_accuracy_on_sample_dataset(spark):
    source = data_folder("sf0.01")
    predictions = language_predictions(spark, source).filter("held_out")
    joined = predictions.join(read_table(spark, source, "documents"), "doc_id")
    assert joined.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97
