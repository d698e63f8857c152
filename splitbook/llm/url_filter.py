"""URL allowlists and blocklists, applied with Bloom filter cascades instead of a join.

A URL's lookup keys are a host suffix plus a path prefix, one for each rule shape (host label count
and path length). One cascade, whose universe is the keys of all pages, tests exactly which keys are
rules. A second cascade, whose universe is the rules, tests which of them are block rules.
"""

import json
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitbook.functions import ColumnOrName
from splitbook.llm.bloom import BloomCascade, build_cascade
from splitbook.llm.frames import unused_column_names
from splitbook.session import run_concurrently
from splitbook.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host from the first `://` to `/`, `?` or `#`; empty if none."""
    return _ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: ColumnOrName) -> Column:
    """Extract the path after the host, up to `?` or `#`; empty if the URL is null or lacks `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    url_col: str = "url",
    default: str = ALLOW,
    rules_per_pass: int = 4_000_000,
) -> DataFrame:
    """Add each URL's `host`, `path`, best matching `rule` (if any) and `verdict`.

    Args:
        pages: Must return the same URLs on every evaluation. It is never shuffled. All rows are
            kept, including duplicates, and existing columns with the four output names are replaced.
        rules: `host`, `path` and `verdict`. A rule matches its host and all subdomains if its path
            is a prefix of the URL's. The longest match wins; ties go to block rules, then to the
            last in code point order. A null path is treated as empty. Rules that cannot match any
            URL, or whose verdict is neither `allow` nor `block`, are ignored.
        default: The verdict when no rule matches, including null or empty URLs and empty rule sets.
        rules_per_pass: Maximum rules per broadcast. A longer list is applied in multiple passes.
    """
    valid_rules = materialize(_rule_keys(rules), "rules")
    # The number of shapes is bounded by the maximum host label count times the maximum path length.
    shapes = valid_rules.groupBy("labels", "path_length").count().collect()
    num_passes = max(
        math.ceil(sum(shape["count"] for shape in shapes) / rules_per_pass), 1
    )

    host_col, path_col, match_col = unused_column_names(pages, "host", "path", "best")
    parsed = pages.withColumns(
        {host_col: url_host(url_col), path_col: url_path(url_col)}
    )
    keys = _url_keys(F.col(host_col), F.col(path_col), [shape[:2] for shape in shapes])
    universe = parsed.select(F.explode(keys).alias("key"))
    result = parsed.withColumn(match_col, F.lit(None))
    for pass_index in range(num_passes):
        if pass_index:
            result = materialize(result, "pages")
        rule_batch = valid_rules.filter(
            F.pmod(F.xxhash64("key"), F.lit(num_passes)) == pass_index
        )
        result = result.withColumn(
            match_col, F.greatest(match_col, _best_rule(keys, rule_batch, universe))
        )

    verdict = (
        F.when(F.col(match_col).isNull(), default)
        .when(F.col(match_col).blocks, BLOCK)
        .otherwise(ALLOW)
    )
    output_cols = {
        "host": F.col(host_col),
        "path": F.col(path_col),
        "rule": F.col(match_col).rule,
        "verdict": verdict,
    }
    return result.withColumns(output_cols).drop(host_col, path_col, match_col)


def _ascii_lower(text: ColumnOrName) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())


def _rule_keys(rules: DataFrame) -> DataFrame:
    return (
        rules.filter(F.col("verdict").isin(ALLOW, BLOCK))
        .select(
            _ascii_lower("host"),
            F.coalesce("path", F.lit("")),
            F.col("verdict") == BLOCK,
        )
        .toDF("host", "path", "blocks")
        .filter(
            "host != '' and not contains(host, '/') and (path = '' or startswith(path, '/'))"
        )
        .groupBy(
            F.concat("host", "path").cast("binary").alias("key"),
            F.size(F.split("host", r"\.")).alias("labels"),
            F.length("path").alias("path_length"),
        )
        .agg(F.max("blocks").alias("blocks"))
    )


def _url_keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """Return a URL's distinct lookup keys. A host or path shorter than a shape is used in full."""

    def build_key(shape: Column) -> Column:
        suffix = F.call_function("substring_index", host, F.lit("."), -shape[0])
        return F.concat(suffix, F.left(path, shape[1]))

    shapes_array = F.from_json(F.lit(json.dumps(shapes)), "array<array<int>>")
    return F.array_distinct(F.transform(shapes_array, build_key)).cast("array<binary>")


def _best_rule(keys: Column, rules: DataFrame, universe: DataFrame) -> Column:
    """Return the maximum (`length`, `blocks`, `rule`) struct among the keys that match a rule."""
    spark = rules.sparkSession
    rule_keys = rules.select("key")
    cascades = run_concurrently(
        spark,
        lambda: build_cascade(rule_keys, universe),
        lambda: build_cascade(rules.filter("blocks").select("key"), rule_keys),
    )
    broadcast_levels = spark.sparkContext.broadcast(
        [cascade.levels for cascade in cascades]
    )

    def match_rules(key_lists: pa.Array) -> pa.Array:
        rule_filter, block_filter = map(BloomCascade, broadcast_levels.value)
        candidates = pc.list_flatten(key_lists)
        hits = np.flatnonzero(rule_filter.contains(candidates.to_pylist()))
        matched_keys = candidates.take(hits)
        is_block = pa.array(block_filter.contains(matched_keys.to_pylist()))
        verdicts = pa.StructArray.from_arrays(
            [matched_keys, is_block], ["key", "blocks"]
        )
        ends = np.cumsum(pc.list_value_length(key_lists).to_numpy())
        offsets = np.append(0, np.searchsorted(hits, ends)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, verdicts)

    def build_sort_key(match: Column) -> Column:
        rule = match.key.cast("string")
        is_block = match.blocks.alias("blocks")
        return F.struct(F.length(rule).alias("length"), is_block, rule.alias("rule"))

    matches = F.arrow_udf(match_rules, "array<struct<key: binary, blocks: boolean>>")(
        keys
    )
    return F.array_max(F.transform(matches, build_sort_key))
