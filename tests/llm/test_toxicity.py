"""Test the toxicity classifier against the published FTRL update rule and on held-out data."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from splitbook.llm.queries import held_out, train_and_score_toxicity, toxicity_scores
from splitbook.llm.texts import PIECE_CHARS
from splitbook.llm.toxicity import (
    FtrlParams,
    fit_ftrl,
    select_features,
    toxicity_score,
    train_toxicity,
)
from splitbook.sources.tables import read_table
from tests.llm.corpus import (
    INSULTS,
    EDGE_CASE_TEXTS,
    insert_insults,
    make_df,
    make_documents_df,
    generate_text,
)
from tests.support import data_folder

LABEL_SCHEMA = "doc_id long, toxic int"


def collect_scores(spark, model, texts):
    scored_df = make_documents_df(spark, texts).select(
        "doc_id", toxicity_score(spark, model, "text")
    )
    return [score for _, score in sorted(scored_df.collect())]


def sample(seed, count):
    """Yield (text, label) pairs. Every fifth is toxic, containing an insult or `go <word> away`."""
    rng = random.Random(seed)
    for i in range(count):
        text = generate_text(rng, rng.randint(10, 120))
        if i % 10 == 0:
            yield insert_insults(rng, text), 1
        elif i % 10 == 5:
            yield f"{text} go {generate_text(rng, 1)} away {generate_text(rng, 9)}", 1
        else:
            yield f"{generate_text(rng, 5)} away {text} go {generate_text(rng, 5)}", 0


@pytest.fixture(scope="module")
def training(spark):
    texts, labels = zip(*sample(1, 1500))
    return make_documents_df(spark, texts), make_df(
        spark, enumerate(labels), LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity(*training)


@pytest.mark.parametrize("values", [np.ones(30), np.linspace(3, 0.1, 30)])
def test_ftrl_matches_published_update_rule(values):
    rng = random.Random(2)
    params = FtrlParams(alpha=0.5, beta=1.0, l1=0.8, l2=0.3, epochs=2)
    examples = [rng.sample(range(30), rng.randint(0, 6)) for _ in range(200)]
    labels = [int(min(example, default=9) < 3) for example in examples]
    prior = math.log((sum(labels) + 0.5) / (len(labels) - sum(labels) + 1))
    z = defaultdict(float)
    n = defaultdict(float)
    x = dict(enumerate(values), intercept=1)

    def compute_weight(feature):
        l1 = 0 if feature == "intercept" else params.l1
        if abs(z[feature]) <= l1:
            return 0.0
        thresholded = z[feature] - math.copysign(l1, z[feature])
        return -thresholded / (
            (params.beta + n[feature] ** 0.5) / params.alpha + params.l2
        )

    for example, label in list(zip(examples, labels)) * params.epochs:
        active_weights = {
            feature: compute_weight(feature) for feature in [*example, "intercept"]
        }
        error = (
            1
            / (1 + math.exp(-prior - sum(w * x[f] for f, w in active_weights.items())))
            - label
        )
        for feature, w in active_weights.items():
            g = error * x[feature]
            z[feature] += (
                g - ((n[feature] + g * g) ** 0.5 - n[feature] ** 0.5) / params.alpha * w
            )
            n[feature] += g * g

    weights, intercept = fit_ftrl(
        [np.array(e, int) for e in examples], labels, values, params
    )
    assert weights.tolist() == pytest.approx(
        [compute_weight(feature) for feature in range(30)]
    )
    assert intercept == pytest.approx(prior + compute_weight("intercept"))


def test_selects_only_recurring_discriminative_features():
    common, insult, polite, singleton = 1, 2, 3, 4
    toxic_examples = [[common, insult, singleton], [common, insult]]
    examples = [
        np.array(e, np.uint32) for e in toxic_examples + [[common, polite]] * 18
    ]
    features, values = select_features(examples, [1] * 2 + [0] * 18, 2)
    assert features.tolist() == [insult, polite]
    assert values.tolist() == pytest.approx([math.log((20 + 4) / 4) - 1] * 2)


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_model_always_predicts_that_class(spark, training, label):
    docs, labels = training
    model = train_toxicity(docs, labels.filter(labels.toxic == label))
    assert [
        int(score >= 0.5) for score in collect_scores(spark, model, ["thor", None])
    ] == [label] * 2


def test_sparse_model_classifies_unseen_texts(spark, model):
    texts, labels = zip(*sample(2, 500))
    assert [int(score >= 0.5) for score in collect_scores(spark, model, texts)] == list(
        labels
    )
    assert len(model.weights) < 200 and model.weights.all()


def test_detects_toxicity_at_any_position_in_long_text(spark, model):
    filler = "x " * (PIECE_CHARS // 2 - 1)
    cross_chunk = f"{filler}go x away {filler}"
    single_chunk = "x x x x go x away x x x x"
    texts = [
        filler * 9,
        filler * 9 + " ".join(INSULTS).upper(),
        cross_chunk,
        single_chunk,
    ]
    clean_score, suffix_score, cross_chunk_score, single_chunk_score = collect_scores(
        spark, model, texts
    )
    assert (
        clean_score < 0.5 < suffix_score
        and cross_chunk_score == single_chunk_score > 0.5
    )


def test_edge_case_texts_score_low_and_null_is_treated_as_empty(spark, model):
    scores = collect_scores(spark, model, EDGE_CASE_TEXTS)
    assert all(0 <= score < 0.5 for score in scores) and scores[0] == scores[1]


def test_training_ignores_duplicates_invalid_labels_and_extra_columns(
    spark, training, model
):
    docs, labels = training
    noisy_labels = make_df(
        spark, [(None, 1), (1, None), (2, 7), (0, 0), (0, 1), (99_999, 1)], LABEL_SCHEMA
    )
    docs = docs.union(docs).selectExpr(
        "*", "1 as id", "2 as label", "3 as features", "1 as toxic"
    )
    retrained = train_toxicity(
        docs.repartition(5), labels.union(noisy_labels).selectExpr("*", "'x' as text")
    )
    assert retrained.features.tolist() == model.features.tolist()
    assert retrained.weights.tolist() == model.weights.tolist()


@pytest.mark.parametrize("bound", [{"max_rows_per_class": 1}, {"max_occurrences": 50}])
def test_training_sample_respects_size_limits(training, bound):
    assert len(train_toxicity(*training, **bound).weights) == 0


def test_model_trained_without_labels_predicts_non_toxic(spark, training):
    model = train_toxicity(training[0], training[1].limit(0))
    assert collect_scores(spark, model, [INSULTS[0], None]) == pytest.approx(
        [1 / 3, 1 / 3]
    )
    assert collect_scores(spark, model, []) == []


def test_held_out_labels_do_not_leak_into_training(training):
    docs, labels = training
    flipped_labels = labels.withColumn(
        "toxic", labels.toxic.bitwiseXOR(held_out().cast("int"))
    )
    scores_differ = train_and_score_toxicity(docs, labels) != train_and_score_toxicity(
        docs, flipped_labels
    )
    assert docs.filter(scores_differ).isEmpty()


def test_held_out_accuracy_on_provided_dataset(spark):
    data_dir = data_folder("sf0.1")
    scored_df = toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    labels, scores = np.array(
        scored_df.filter("held_out").select("toxic", "score").collect()
    ).T
    clean_scores = scores[labels == 0]
    toxic_scores = scores[labels == 1]
    assert np.mean(toxic_scores[:, None] > clean_scores) > 0.97
    # Most non-English insults occur in only two or three documents in this small training set.
    assert np.mean(toxic_scores >= 0.5) > 0.85 and np.mean(clean_scores >= 0.5) < 0.005
