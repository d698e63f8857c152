"""Small test corpora. All languages, insults and documents are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "north": ["sk", "ald", "thor", "vik", "øy", "grim", "ulf", "en"],
    "south": ["ma", "ri", "ña", "lo", "que", "sa", "ito", "en"],
    "east": ["да", "ник", "ов", "ска", "жи", "ло", "тр", "ен"],
}
# Text in a fourth language that shares nearly all its letters with the three above.
UNSEEN_LANGUAGE_TEXT = (
    "kuusi taivo heikka nuoto vesku tuoma aukio sieka hiutu kaune " * 4
)
INSULTS = ["zorblat", "quuxhead", "blargface"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  WORDS",
    "12345 -- 678",
    "it's we'LL they'd ''s 'sam",
    "no\u00a0break\u2003em\x1cseparator\x85next\u200bzero",
    "ΟΔΟΣ İstanbul STRAßE ǅ e\u0301 \u0958. \u212b",
    "日本語の文章、空白なし。中文，也没有 😀👩\u200d👩\u200d👧",
    "\ua7cb\u1c89\u0558 \U00010d50 \x00 \ufffd",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> <|endoftext",
    "  leading   and trailing \n\n ",
]


def generate_text(rng: random.Random, num_words: int, lang: str = "north") -> str:
    """Generate a text of random words, each one to four syllables long."""
    lengths = (rng.randint(1, 4) for _ in range(num_words))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths
    )


def insert_insults(rng: random.Random, text: str) -> str:
    """Return the text with two insults inserted at random positions."""
    words = text.split(" ")
    for insult in rng.sample(INSULTS, 2):
        words.insert(rng.randint(0, len(words)), insult)
    return " ".join(words)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame through Arrow, so Spark can read it without starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with a sequential `doc_id` starting at 0."""
    return make_df(spark, enumerate(texts), "doc_id long, text string")
