"""Word-based language identification with character n-gram backoff.

A word found in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word is scored by the mean over its known n-grams, using the longest length that
has a match. See Jauhiainen et al., "HeLI, a word-based backoff method for language
identification", 2016.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from splitbook.functions import ColumnOrName
from splitbook.llm.arrays import run_start_mask, mix_hashes, spread
from splitbook.llm.frames import broadcast_with_worker_cache
from splitbook.llm.texts import (
    WordBatch,
    map_text_batches,
    scan_words,
    text_bytes,
    iter_text_slices,
)
from splitbook.operators.joins import lookup_join
from splitbook.sources.workspace import discarding_intermediates, materialize

UNDETERMINED = "und"

_LETTERS_AND_MARKS = "LM"
_WHOLE_WORD = 0
# Pseudocount of known words added to each text, so one unseen word cannot dominate its score.
_BENEFIT_OF_DOUBT = 4
# A task flushes its word counts after reading this many characters or buffering this many words.
_FLUSH_CHARS, _FLUSH_WORDS = 1 << 26, 400_000


class LanguageModel(NamedTuple):
    """A sparse (CSR) matrix with one row per known word or n-gram and one column per language.

    The entries for `keys[i]` span `offsets[i]` to `offsets[i + 1]`. For each entry, `columns` holds
    an index into `languages` and `gains` holds the log frequency relative to an unseen key.
    """

    languages: list[str]
    keys: np.ndarray
    offsets: np.ndarray
    columns: np.ndarray
    gains: np.ndarray
    longest_ngram: int


def train_languages(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    longest_ngram: int = 5,
    min_frequency: float = 1e-6,
    unseen_frequency: float = 1e-7,
    max_entries: int = 2_000_000,
) -> LanguageModel:
    """Train a language identification model from the word and n-gram counts of labelled texts.

    A word or n-gram is kept for a language if it accounts for at least `min_frequency` of that
    language's words, or n-grams of the same length. Model size is capped at the `max_entries` most
    frequent entries; rarer words are scored by backoff. Rows with a null text or language are
    ignored, and duplicate rows are counted each time.
    """

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, langs, counts in iter_text_slices(
                batch["word"], batch["lang"], batch["n"]
            ):
                for words in scan_words(texts, _LETTERS_AND_MARKS):
                    for length in range(longest_ngram + 1):
                        yield from _count_ngrams(
                            words, length, langs, counts
                        ).to_batches()

    aggregated = (
        docs.select(
            docs[lang_col].cast("string").alias("lang"),
            text_bytes(text_col).alias("text"),
        )
        .where("lang is not null")
        .mapInArrow(_count_words, "lang string, word binary, n long")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
        # Adjacent sorted words share most n-grams, which are pre-aggregated before the shuffle.
        .sortWithinPartitions("lang", "word")
        .mapInArrow(count_partition_ngrams, "lang string, length int, key long, n long")
        .groupBy("lang", "length", "key")
        .agg(F.sum("n").alias("n"))
    )
    with discarding_intermediates(docs.sparkSession):
        ngram_counts = materialize(aggregated, "gram_counts")
        totals = ngram_counts.groupBy("lang", "length").agg(F.sum("n").alias("total"))
        entries = (
            lookup_join(ngram_counts, totals, ["lang", "length"])
            .selectExpr("key", "lang", "n / total as frequency")
            .where(F.col("frequency") >= min_frequency)
            .orderBy(F.desc("frequency"), "key", "lang")
            .limit(max_entries)
            .toArrow()
            .sort_by("key")
        )
    languages = sorted(pc.unique(entries["lang"]).to_pylist())
    keys = entries["key"].to_numpy()
    key_starts = np.flatnonzero(run_start_mask(keys))
    return LanguageModel(
        languages,
        keys[key_starts],
        np.append(key_starts, len(keys)),
        pc.index_in(entries["lang"], pa.array(languages, pa.string())).to_numpy(),
        np.log(entries["frequency"].to_numpy() / unseen_frequency).astype(np.float32),
        longest_ngram,
    )


def detect_language(
    spark: SparkSession, model: LanguageModel, text: ColumnOrName
) -> Column:
    """Return a struct with the text's most likely `lang` and a confidence `score` from 0 to 1.

    The score is the product of three factors: the language's normalised likelihood, tempered by
    the square root of the word count; the fraction of words that the model can score; and the match
    quality of those words. An in-vocabulary word has quality 1. For any other word, quality is the
    fraction of its n-grams that are known, discounted for backing off to shorter n-grams. A
    language missing from the training data therefore scores low in any script.

    Ties go to the first language in code point order. Returns `und` with score 0 if the text is
    null or has no letters, or if the model is empty. The model is broadcast, so there is no
    shuffle.

    Texts are never truncated. The result depends only on the text, so duplicate rows get the same
    result and column names cannot collide.
    """
    get_identifier = broadcast_with_worker_cache(spark, model, _LanguageIdentifier)
    return map_text_batches(
        lambda texts: get_identifier().identify(texts),
        "lang string, score double",
        text,
    )


class _LanguageIdentifier:
    def __init__(self, model: LanguageModel) -> None:
        self._model = model
        self._known = pd.Index(model.keys)

    def identify(self, texts: Sequence[str]) -> pa.Array:
        languages = self._model.languages or [UNDETERMINED]
        gains = np.zeros((len(texts), len(languages)))
        word_counts, unscored_counts, penalties = np.zeros((3, len(texts)))
        for words in scan_words(texts, _LETTERS_AND_MARKS):
            unmatched = np.arange(len(words))
            for length in (_WHOLE_WORD, *range(self._model.longest_ngram, 0, -1)):
                unmatched = self._add_gains(gains, penalties, words, unmatched, length)
            word_counts += np.bincount(words.rows, minlength=len(texts))
            unscored_counts += np.bincount(words.rows[unmatched], minlength=len(texts))

        word_counts = np.maximum(word_counts, 1)
        logits = (gains - gains.max(axis=1, keepdims=True)) / np.sqrt(word_counts)[
            :, None
        ]
        match_quality = 1 - penalties / (
            word_counts - unscored_counts + _BENEFIT_OF_DOUBT
        )
        scores = (
            match_quality
            * (1 - unscored_counts / word_counts)
            / np.exp(logits).sum(axis=1)
        )
        has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
        lang_indices = np.where(has_letters, gains.argmax(axis=1), len(languages))
        labels = pa.array([*languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores * has_letters)], ["lang", "score"]
        )

    def _add_gains(
        self,
        gains: np.ndarray,
        penalties: np.ndarray,
        words: WordBatch,
        indices: np.ndarray,
        length: int,
    ) -> np.ndarray:
        """Score the words at `indices` at one n-gram length and return the unmatched indices.

        Updates `gains` and `penalties` in place. Each matched word adds 1 minus its match quality
        to its text's penalty.
        """
        model = self._model
        word_pos, keys = _ngram_keys(words, indices, length)
        key_rows = self._known.get_indexer(keys)
        ngram_counts = np.bincount(word_pos, minlength=len(indices))
        word_pos = word_pos[key_rows >= 0]
        key_rows = key_rows[key_rows >= 0]
        hits = np.bincount(word_pos, minlength=len(indices))
        if length != _WHOLE_WORD:
            match_quality = (
                hits[hits > 0] / ngram_counts[hits > 0] * length / model.longest_ngram
            )
            np.add.at(penalties, words.rows[indices[hits > 0]], 1 - match_quality)
        entry_starts = model.offsets[key_rows]
        ngram_pos, entries = spread(
            entry_starts, model.offsets[key_rows + 1] - entry_starts
        )
        word_pos = word_pos[ngram_pos]
        flat_indices = (
            words.rows[indices][word_pos] * gains.shape[1] + model.columns[entries]
        )
        np.add.at(
            gains.reshape(-1), flat_indices, model.gains[entries] / hits[word_pos]
        )
        return indices[hits == 0]


def _ngram_keys(
    words: WordBatch, indices: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the selected words or their n-grams, returning (word positions in `indices`, keys).

    N-grams of two or more characters include the space padding around the word.
    """
    word_pos = np.arange(len(indices))
    starts = words.starts[indices]
    ends = words.ends[indices]
    if length != _WHOLE_WORD:
        padding = int(length > 1)
        counts = np.maximum(ends - starts + 2 * padding - length + 1, 0)
        word_pos, starts = spread(starts - padding, counts)
        ends = starts + length
    return word_pos, (mix_hashes(words.hashes(starts, ends)) + np.uint64(length)).view(
        np.int64
    )


def _count_ngrams(
    words: WordBatch, length: int, langs: pa.Array, counts: pa.Array
) -> pa.Table:
    word_pos, keys = _ngram_keys(words, np.arange(len(words)), length)
    rows = words.rows[word_pos]
    lengths = np.full(len(keys), length, np.int32)
    column_names = ["lang", "length", "key", "n"]
    ngrams = pa.table(
        [langs.take(rows), lengths, keys, counts.take(rows)], column_names
    )
    aggregated = ngrams.group_by(column_names[:3], use_threads=False).aggregate(
        [("n", "sum")]
    )
    return aggregated.rename_columns(column_names)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang: dict[str, Counter] = defaultdict(Counter)
    chars_read = 0

    def flush() -> Iterator[pa.RecordBatch]:
        while counts_by_lang:
            lang, counter = counts_by_lang.popitem()
            words = pa.array(counter.keys(), pa.binary())
            counts = pa.array(counter.values(), pa.int64())
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(counter)), "word": words, "n": counts}
            )

    for batch in batches:
        for texts, langs in iter_text_slices(batch["text"], batch["lang"]):
            texts_by_lang = defaultdict(list)
            for text, lang in zip(texts, langs.to_pylist()):
                texts_by_lang[lang].append(text)
            for lang, lang_texts in texts_by_lang.items():
                for words in scan_words(lang_texts, _LETTERS_AND_MARKS):
                    counts_by_lang[lang].update(words.spellings())
            chars_read += sum(map(len, texts))
            if (
                chars_read > _FLUSH_CHARS
                or sum(map(len, counts_by_lang.values())) > _FLUSH_WORDS
            ):
                yield from flush()
                chars_read = 0
    yield from flush()
