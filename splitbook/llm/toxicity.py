"""Toxicity scoring with a sparse logistic regression, trained with FTRL-proximal.

Features are hashed word n-grams and skip-grams. They are binary and not normalized by text length,
so abuse is not diluted by the non-toxic text around it. The optimizer (McMahan et al., "Ad click
prediction: a view from the trenches", 2013) uses per-feature learning rates, and its L1 penalty
leaves most weights at exactly zero. Only nonzero weights are stored.

During training, each feature is scaled by its log-count ratio between the two classes (Wang and
Manning, "Baselines and bigrams", 2012). This lets a rare insult overcome the penalty with a few
examples, while common words, which would add up to false positives in long texts, get zero weight.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from splitbook.functions import ColumnOrName
from splitbook.llm.arrays import distinct, run_start_mask, mix_hashes
from splitbook.llm.frames import broadcast_with_worker_cache
from splitbook.llm.texts import map_text_batches, scan_words
from splitbook.operators.latest import latest_per_key

# Word offsets relative to a feature's first word: unigrams, bigrams and skip-grams.
WORD_PATTERNS = ((0,), (0, 1), (0, 2), (0, 3))

Patterns = Sequence[Sequence[int]]

_FEATURE_BITS = np.uint64(32)
_PREFILTER_SHIFT = 12
# Pseudo-documents used to smooth feature counts, split by the sample's class proportions.
_SMOOTHING_DOCUMENTS = 4
# Subtracted from each feature's absolute log-count ratio to discount sampling noise.
_CHANCE_LOG_RATIO = 1.0


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters. A feature's learning rate is alpha / (beta + norm of its gradients)."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.0
    epochs: int = 8


class ToxicityModel(NamedTuple):
    """Sorted feature hashes, their nonzero weights, the intercept and the extraction patterns."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float
    patterns: Patterns


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    patterns: Patterns = WORD_PATTERNS,
    ftrl_params: FtrlParams = FtrlParams(),
    max_rows_per_class: int = 6_000,
    max_occurrences: int = 20_000_000,
    min_documents: int = 2,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the full texts of a bounded, seeded sample of the labelled documents.

    Args:
        labels: Ids labelled 1 for toxic and 0 for non-toxic. Other labels and null ids are ignored,
            and an id with both labels is treated as toxic.
        max_rows_per_class: Maximum number of ids sampled per class.
        max_occurrences: Maximum total feature occurrences in the sample; a document that would
            exceed it is skipped. Training needs about ten bytes per occurrence.
        min_documents: Minimum document frequency in the sample for a feature to get a weight. The
            model has at most `max_occurrences / min_documents` weights, and usually a few hundred.

    The model doesn't depend on how the rows are partitioned. For duplicate ids, only the text that
    sorts last is used. With no labelled documents, the model classifies nothing as toxic.
    """
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    valid_labels = (
        labels.select(
            labels[id_col].alias("id"), labels[label_col].try_cast("int").alias("label")
        )
        .filter("label in (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("id"), "id", "semi")
    )
    non_toxic, toxic = (
        valid_labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("id", F.lit(seed)), "id")
        .limit(max_rows_per_class)
        for label in (0, 1)
    )

    def featurize(batch: list[str]) -> pa.Array:
        rows, features = _distinct_pairs(_extract_features(batch, patterns))
        offsets = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, features.view(np.int32))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, targets = _read_sample(batches, max_occurrences)
        features, scales = select_features(examples, targets, min_documents)
        for i, example in enumerate(examples):
            examples[i] = _lookup_features(features, example)[1].astype(np.int32)
        weights, intercept = fit_ftrl(examples, targets, scales, ftrl_params)
        weights *= scales
        nonzero = weights != 0
        model = {
            "features": [features[nonzero].astype(np.int64)],
            "weights": [weights[nonzero]],
        }
        yield pa.record_batch({**model, "intercept": [intercept]})

    model_row = (
        latest_per_key(
            texts.join(F.broadcast(non_toxic.union(toxic)), "id"), ["id"], ["text"]
        )
        .select(
            "id",
            "label",
            map_text_batches(featurize, "array<int>", "text").alias("features"),
        )
        .repartition(1)
        .sortWithinPartitions(F.xxhash64("id", F.lit(seed + 1)), "id")
        .mapInArrow(
            fit, "features array<long>, weights array<double>, intercept double"
        )
        .first()
    )
    features, weights, intercept = model_row or (
        [],
        *fit_ftrl([], [], np.empty(0), ftrl_params),
    )
    return ToxicityModel(
        np.array(features, np.uint32), np.array(weights), intercept, patterns
    )


def toxicity_score(
    spark: SparkSession, model: ToxicityModel, text: ColumnOrName
) -> Column:
    """Return the probability that a text is toxic. The model is broadcast to avoid a shuffle.

    A null or empty text has no features and gets the model's base rate. Texts are never truncated.
    The score depends only on the text, so duplicates get equal scores. Column names cannot collide.
    """
    get_scorer = broadcast_with_worker_cache(spark, model, _ToxicityScorer)
    return map_text_batches(lambda texts: get_scorer().score(texts), "double", text)


def select_features(
    examples: Sequence[np.ndarray], labels: Sequence[int], min_documents: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted discriminative features and their noise-discounted absolute log ratios."""
    features = _frequent(_concat_sorted_features(examples), min_documents)

    def compute_log_frequencies(label: int) -> np.ndarray:
        class_examples = [
            example for example, target in zip(examples, labels) if target == label
        ]
        class_features = _concat_sorted_features(class_examples)
        counts = class_features.searchsorted(
            features, "right"
        ) - class_features.searchsorted(features)
        return np.log(
            counts * len(examples) / max(len(class_examples), 1) + _SMOOTHING_DOCUMENTS
        )

    scales = (
        np.abs(compute_log_frequencies(1) - compute_log_frequencies(0))
        - _CHANCE_LOG_RATIO
    )
    return features[scales > 0], scales[scales > 0]


def fit_ftrl(
    examples: Sequence[np.ndarray],
    labels: Sequence[int],
    scales: np.ndarray,
    params: FtrlParams,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with FTRL-proximal and return its weights and intercept.

    Each example is an array of distinct feature indices. A feature's value is its entry in `scales`
    in the examples that contain it, and 0 in all others.
    """
    num_features = len(scales)
    scales = np.append(scales, 1.0)
    linear_acc = np.zeros(num_features + 1)
    squared_acc = np.zeros(num_features + 1)
    penalty = np.append(np.full(num_features, params.l1), 0.0)
    num_toxic = sum(labels)
    prior = np.log((num_toxic + 0.5) / (len(labels) - num_toxic + 1))

    def compute_weights(indices: np.ndarray | slice) -> np.ndarray:
        z, l1 = linear_acc[indices], penalty[indices]
        denominator = (
            params.beta + np.sqrt(squared_acc[indices])
        ) / params.alpha + params.l2
        return (np.clip(z, -l1, l1) - z) / denominator

    for _ in range(params.epochs):
        for example, label in zip(examples, labels):
            indices = np.append(example, num_features)
            inputs = scales[indices]
            weights = compute_weights(indices)
            n_old = squared_acc[indices]
            gradient = (_sigmoid(prior + (weights * inputs).sum()) - label) * inputs
            squared_acc[indices] = n_new = n_old + gradient**2
            sigma = (np.sqrt(n_new) - np.sqrt(n_old)) / params.alpha
            linear_acc[indices] += gradient - sigma * weights
    weights = compute_weights(slice(None))
    return weights[:-1], float(prior + weights[-1])


class _ToxicityScorer:
    def __init__(self, model: ToxicityModel) -> None:
        self._model = model
        # The model is sparse, so a prefilter on leading bits rejects nearly all other features.
        self._sieve = np.zeros(1 << (32 - _PREFILTER_SHIFT), bool)
        self._sieve[model.features >> _PREFILTER_SHIFT] = True

    def score(self, texts: Sequence[str]) -> pa.Array:
        model = self._model
        rows, features = _distinct_pairs(
            starmap(self._sift, _extract_features(texts, model.patterns))
        )
        matches, indices = _lookup_features(model.features, features)
        logits = model.intercept + np.bincount(
            rows[matches], model.weights[indices], len(texts)
        )
        return pa.array(_sigmoid(logits))

    def _sift(
        self, rows: np.ndarray, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        candidates = np.flatnonzero(self._sieve.take(features >> _PREFILTER_SHIFT))
        return rows[candidates], features[candidates]


def _extract_features(
    texts: Sequence[str], patterns: Patterns
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of text indices and their 32-bit feature hashes, including duplicates."""
    context_size = max(pattern[-1] for pattern in patterns) + 1
    rows = np.empty(0, np.int64)
    hashes = np.empty(0, np.uint64)
    for words in scan_words(texts, "LMN"):
        rows = np.append(rows[-context_size:], words.rows)
        hashes = np.append(
            hashes[-context_size:], mix_hashes(words.hashes(words.starts, words.ends))
        )
        for pattern in patterns:
            count = max(len(rows) - pattern[-1], 0)
            combined = hashes[:count]
            for offset in pattern[1:]:
                combined = mix_hashes(
                    combined * np.uint64(2 * offset + 1) + hashes[offset:][:count]
                )
            within_text = rows[:count] == rows[pattern[-1] :]
            features = (combined >> _FEATURE_BITS).astype(np.uint32)
            yield rows[:count][within_text], features[within_text]


def _distinct_pairs(
    occurrences: Iterable[tuple[np.ndarray, ...]],
) -> tuple[np.ndarray, np.ndarray]:
    packed = [
        rows.astype(np.uint64) << _FEATURE_BITS | features
        for rows, features in occurrences
    ]
    pairs = distinct(np.concatenate([np.empty(0, np.uint64), *packed]))
    return (pairs >> _FEATURE_BITS).astype(np.int64), pairs.astype(np.uint32)


def _lookup_features(
    vocabulary: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the matching entries in `features` and in the sorted `vocabulary`."""
    indices = np.searchsorted(vocabulary, features)
    matches = np.flatnonzero(indices < len(vocabulary))
    matches = matches[vocabulary[indices[matches]] == features[matches]]
    return matches, indices[matches]


def _read_sample(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> tuple[list[np.ndarray], list[int]]:
    examples, labels = [], []
    for batch in batches:
        for features, label in zip(batch["features"], batch["label"].to_pylist()):
            if len(features) <= capacity:
                capacity -= len(features)
                examples.append(features.values.to_numpy().astype(np.uint32))
                labels.append(label)
    return examples, labels


def _concat_sorted_features(examples: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate and sort the features of all examples, keeping duplicates."""
    features = np.concatenate([np.empty(0, np.uint32), *examples])
    features.sort()
    return features


def _frequent(sorted_features: np.ndarray, min_documents: int) -> np.ndarray:
    shifted = sorted_features[min_documents - 1 :]
    repeated = shifted[shifted == sorted_features[: len(shifted)]]
    return repeated[run_start_mask(repeated)]


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -logit))
