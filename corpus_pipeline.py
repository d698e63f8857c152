"""Pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the previous stage's output. Results are materialized as Parquet in the
session's checkpoint directory and retained until the next stage is written, so executor loss never
recomputes an earlier stage. All stages but the last preserve their input columns, regardless of
name. Texts are never truncated, and every stage accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from splitbook.cli import main
from splitbook.llm.mixing import apply_mix_plan
from splitbook.llm.queries import (
    TOXICITY_THRESHOLD,
    train_and_detect_language,
    train_and_score_toxicity,
    build_mix_plan,
    tokenize_documents,
)
from splitbook.llm.simhash import drop_near_duplicates
from splitbook.sources.tables import read_table
from splitbook.sources.workspace import materialize_with_cleanup

MIN_LANGUAGE_SCORE = 0.5


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table.

    Null or empty texts are scored at the model's base rate. If there are no labels, all documents
    are kept. Duplicate rows get the same result.
    """
    return docs.filter(
        train_and_score_toxicity(docs, read_table(spark, sf_dir, "labels"))
        < TOXICITY_THRESHOLD
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are likely written in one of the corpus's labelled languages.

    Prediction uses only the text, so a null `lang` has no effect. Drops texts that are null,
    contain no letters, are in another language (in any script), or tie between two languages.
    Duplicate rows get the same result.
    """
    return docs.filter(train_and_detect_language(docs).score > MIN_LANGUAGE_SCORE)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to one row per SimHash group, keeping the smallest id.

    Rows with a null id are dropped. Null, empty and whitespace-only texts form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so each source, including null, meets its weight.

    Upsampled copies keep the original id. Rows with no words or a null id are dropped.
    """
    return apply_mix_plan(docs, build_mix_plan(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with checksums of the ids and the decoded text.

    Null text produces no tokens.
    """
    return tokenize_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Only the final output remains materialized."""

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_table(spark, sf_dir, "documents")
        name, stage = STAGES[num_stages - 1]
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir), name
        )

    return run_stages(len(STAGES))


if __name__ == "__main__":
    main(jobs={"training_tokens": run})
