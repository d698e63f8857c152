"""Queries that run each corpus operator on a full table with production settings.

Each query takes a SparkSession and the location of the `documents`, `labels`, `embeddings` and
`pages` tables, and returns a report with one row per document, page or match.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from splitbook.llm.bpe import ID_BYTES, encode_and_decode
from splitbook.llm.exact_search import build_bit_sliced_index, exact_top_k
from splitbook.llm.language import detect_language, train_languages
from splitbook.llm.mixing import (
    assign_cyclic_weights,
    document_sizes,
    plan_mix,
    word_count,
)
from splitbook.llm.neighbours import build_collision_index, nearest_by_collisions
from splitbook.llm.sharding import assign_shards
from splitbook.llm.simhash import simhash_groups
from splitbook.llm.texts import text_bytes
from splitbook.llm.toxicity import toxicity_score, train_toxicity
from splitbook.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from splitbook.llm.vocabulary import load_vocabulary
from splitbook.sources.tables import read_table
from splitbook.sources.workspace import materialize

SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
TOXICITY_THRESHOLD = 0.5
VOCABULARY_FILE = "word_bpe_49k.json"
SHARDS, RECORD_OVERHEAD_BYTES = 40, 16
URL_RULES = [
    {"host": "org", "path": "/", "verdict": ALLOW},
    {"host": "example.org", "path": "/es/", "verdict": BLOCK},
    {"host": "example.org", "path": "/en/1", "verdict": BLOCK},
    {"host": "com", "path": "/fr/", "verdict": ALLOW},
    {"host": "com", "path": "/de/", "verdict": BLOCK},
]


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set, which is excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Plan a mix with the same total word count as the input and at most three epochs per source."""
    sizes = document_sizes(docs, word_count("text"))
    return plan_mix(
        sizes,
        assign_cyclic_weights(sizes, SOURCE_WEIGHTS),
        budget_share=1.0,
        max_epochs=3,
    )


def train_and_score_toxicity(docs: DataFrame, labels: DataFrame) -> Column:
    """Fit a model on the training split and return the toxicity score of `text`."""
    model = train_toxicity(docs, labels.filter(~held_out()))
    return toxicity_score(docs.sparkSession, model, "text")


def train_and_detect_language(docs: DataFrame) -> Column:
    """Fit a model on the training split and return the predicted language and score of `text`."""
    return detect_language(
        docs.sparkSession, train_languages(docs.filter(~held_out())), "text"
    )


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Return each document's packed token ids, token count, and id and decoded text checksums."""
    round_trip = encode_and_decode(
        docs.sparkSession, load_vocabulary(VOCABULARY_FILE), "text"
    )
    return docs.select("doc_id", round_trip.alias("coded")).select(
        "doc_id",
        F.expr(f"length(coded.token_ids) div {ID_BYTES}").alias("n_tokens"),
        F.sha2("coded.token_ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        "coded.token_ids",
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    plan = build_mix_plan(read_table(spark, source, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and group (Hamming distance <= 3 links)."""
    docs = read_table(spark, source, "documents")
    groups = simhash_groups(docs, shingle_words=3, max_distance=3)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    docs = read_table(spark, source, "documents")
    score = train_and_score_toxicity(docs, read_table(spark, source, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def exact_top_matches(spark: SparkSession, source: str) -> DataFrame:
    """Return the exact top 5 neighbours of every 50th embedding, by quantised inner product."""
    vectors = read_table(spark, source, "embeddings")
    index = build_bit_sliced_index(vectors, scale=256)
    return exact_top_k(index, vectors.filter("vec_id % 50 = 0"), 5).withColumnRenamed(
        "id", "vec_id"
    )


def bpe_checksums(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    return tokenize_documents(read_table(spark, source, "documents")).drop("token_ids")


def balanced_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign documents to shards balanced by byte size, keeping identical texts adjacent."""
    text = text_bytes("text")
    doc_stats = read_table(spark, source, "documents").select(
        "doc_id",
        (F.length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    records = materialize(doc_stats, "records")
    sharded = assign_shards(records, SHARDS, key=F.col("text_hash"), size=F.col("size"))
    # `grown_shard` is null: balancing by bytes cannot predict a row's shard after one is added.
    strategy = "'bytes' as law"
    grown_shard = "int(null) as grown_shard"
    return sharded.selectExpr(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def nearest_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Return the approximate top 20 neighbours of every 20th embedding, by inner product."""
    vectors = read_table(spark, source, "embeddings")
    index = build_collision_index(vectors)
    neighbours = nearest_by_collisions(index, vectors.filter("vec_id % 20 = 0"), 20)
    return neighbours.withColumnRenamed("id", "vec_id")


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's predicted language and confidence score."""
    docs = read_table(spark, source, "documents")
    prediction = train_and_detect_language(docs)
    scored = docs.select(
        "doc_id", held_out().alias("held_out"), prediction.alias("best")
    )
    return scored.selectExpr(
        "doc_id", "held_out", "best.lang as lang_pred", "best.score"
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each page's URL verdict and matching rule. URLs that match no rule are allowed."""
    rules = spark.createDataFrame(pa.Table.from_pylist(URL_RULES))
    verdicts = apply_url_rules(read_table(spark, source, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")
