"""Fuzzy matching of misspelled names to known names by edit distance, without a cross join."""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitbook.functions.text import normalize_text
from splitbook.operators.joins import lookup_join, disable_broadcast
from splitbook.operators.skew import shuffle_partitions
from splitbook.sources.workspace import materialize

MAX_EDITS = 2

# Signatures shared by more known names than this are refined before generating candidate pairs.
MAX_NAMES_PER_SIGNATURE = 256

# More segments make signatures more selective, but produce more signatures per name.
_SEGMENTS = 8


def with_nearest_name(rows: DataFrame, name_col: str, known: DataFrame) -> DataFrame:
    """Add `suggested_name` and `edit_distance` for the closest known name within two edits, if any.

    `known` must have one column. Names are compared after NFC, case and whitespace normalization.
    Ties resolve to the first name in code point order. Reads `rows` twice.
    """
    known_names = (
        known.toDF("name")
        .groupBy(_normalize_name("name").alias("known_form"))
        .agg(F.min("name").alias("suggested_name"))
    )
    normalized = rows.withColumn("typed_form", _normalize_name(name_col))
    candidates = _candidate_pairs(
        _init_signatures(normalized.select("typed_form").distinct(), "typed_form"),
        _init_signatures(materialize(known_names, "known_names"), "known_form"),
    )
    best_matches = (
        candidates.withColumn(
            "edit_distance", F.levenshtein("typed_form", "known_form", MAX_EDITS)
        )
        .where("edit_distance >= 0")
        .groupBy("typed_form")
        .agg(F.min(F.struct("edit_distance", "suggested_name")).alias("best"))
        .select("typed_form", "best.suggested_name", "best.edit_distance")
    )
    return lookup_join(normalized, best_matches, ["typed_form"]).drop("typed_form")


def _normalize_name(name_col: str) -> Column:
    # Spark has no Unicode normalization. A lambda avoids installing this package on the executors.
    normalize_nfc = F.pandas_udf(lambda series: series.str.normalize("NFC"), "string")
    return normalize_text(normalize_nfc(name_col))


def _init_signatures(names: DataFrame, text: str) -> DataFrame:
    return names.withColumns({"signature": F.lit(0), "rest": F.col(text)})


def _candidate_pairs(queries: DataFrame, known: DataFrame) -> DataFrame:
    """Return candidate pairs of query and known names, including all pairs within two edits.

    When a known name is split into eight segments, two edits leave at least six unchanged, so
    hashes of six segments serve as blocking keys. If too many names share a key, as serial numbers
    do, the other two segments are split recursively until at most `MAX_EDITS` characters remain.
    """
    queries, known = _expand_signatures(
        queries, growths=[-1, 0, 1]
    ), _expand_signatures(known, growths=[0])
    block_sizes = known.where(F.length("rest") > MAX_EDITS).groupBy("signature").count()
    oversized = block_sizes.where(F.col("count") > MAX_NAMES_PER_SIGNATURE).select(
        "signature"
    )
    skewed_signatures = materialize(oversized, "crowded_signatures")

    def join_on_signature(names: DataFrame) -> DataFrame:
        signatures = disable_broadcast(names.drop("rest"))
        return lookup_join(queries.drop("rest"), signatures, ["signature"], how="inner")

    if skewed_signatures.isEmpty():
        return join_on_signature(known)
    skewed_queries, skewed_known = (
        materialize(
            side.join(skewed_signatures, "signature", "semi").distinct(),
            "crowded_names",
        )
        for side in (queries, known)
    )
    regular_pairs = join_on_signature(
        known.join(skewed_signatures, "signature", "anti")
    )
    return regular_pairs.unionByName(_candidate_pairs(skewed_queries, skewed_known))


def _expand_signatures(names: DataFrame, growths: list[int]) -> DataFrame:
    """For each segment pair in `rest`, hash the other segments into `signature`.

    The pair becomes the new `rest`. Segment boundaries are based on the text before any edits.
    `growths` lists the possible changes in length, in characters, of each segment in the pair.
    """
    segment_pairs = ", ".join(map(str, combinations(range(_SEGMENTS), 2)))
    length_deltas = ", ".join(map(str, product(growths, repeat=2)))

    def offset_sql(segment: str) -> str:
        return f"int(({segment}) * original_length div {_SEGMENTS})"

    def substr_sql(start: str, end: str) -> str:
        return f"substr(rest, {start} + 1, {end} - {start})"

    return (
        # Each name explodes into many signatures, so stop Spark from coalescing the small input.
        names.repartition(shuffle_partitions(names), "signature", "rest")
        .selectExpr("*", f"inline(array({length_deltas})) as (i_grown, j_grown)")
        .selectExpr("*", "length(rest) - i_grown - j_grown as original_length")
        .selectExpr("*", f"inline(array({segment_pairs})) as (i, j)")
        .selectExpr(
            "*",
            f"{offset_sql('i')} as i_from",
            f"{offset_sql('i + 1')} + i_grown as i_to",
            f"{offset_sql('j')} + i_grown as j_from",
            f"{offset_sql('j + 1')} + i_grown + j_grown as j_to",
        )
        .where("i_from <= i_to and j_from <= j_to")
        .selectExpr(
            *names.drop("signature", "rest").columns,
            "xxhash64(signature, original_length, i, j, left(rest, i_from),"
            f" {substr_sql('i_to', 'j_from')}, substr(rest, j_to + 1)) as signature",
            f"concat({substr_sql('i_from', 'i_to')}, {substr_sql('j_from', 'j_to')}) as rest",
        )
    )
