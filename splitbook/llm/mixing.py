"""Mix data sources to target weights using Sainte-Lague apportionment.

1. The token budget is split by weight, and any source's shortfall is redistributed to the others.
2. The mix is a sequence of fixed-size token blocks. Each block is assigned to the source with the
   highest quotient target / (2 * blocks so far + 1). A shard is a contiguous range of blocks, so it
   has an integer quota per source, and rounding errors do not accumulate across shards.
3. Each source's documents are arranged in a ring in seeded random order and split into blocks. The
   seed also selects the starting block, from which quotas are filled in order. No token is repeated
   until all have been used once, and documents are split only at quota boundaries.

All state is held in DataFrames, so there is no limit on the number of sources or shards.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitbook.functions import ColumnOrName
from splitbook.llm.frames import replicate_documents
from splitbook.operators.joins import lookup_join
from splitbook.operators.ordered import with_window_columns
from splitbook.operators.skew import shuffle_partitions
from splitbook.sources.workspace import materialize

_WHITE_SPACE = " \t\n\v\f\r"


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    word_pattern = f"[^{_WHITE_SPACE}]+[{_WHITE_SPACE}]*"
    # One character per word uses far less memory than the word list that `regexp_count` builds.
    markers = F.regexp_replace(F.ltrim(text, F.lit(_WHITE_SPACE)), word_pattern, "w")
    return F.zeroifnull(F.octet_length(markers)).cast("long")


def document_sizes(
    docs: DataFrame, size: Column, *, id_col: str = "doc_id", source_col: str = "source"
) -> DataFrame:
    """Materialize only the `doc_id`, `source` and `size` in tokens of each row.

    Null and negative sizes become 0.
    """
    token_count = F.greatest(size.cast("long"), F.lit(0))
    sizes = docs.select(docs[id_col], docs[source_col], token_count).toDF(
        "doc_id", "source", "size"
    )
    return materialize(sizes, "sizes")


def assign_cyclic_weights(sizes: DataFrame, cycle: list[float]) -> DataFrame:
    """Assign weights from `cycle` round-robin to the sources, sorted ascending with nulls last."""
    sources = sizes.select("source", F.isnull("source").alias("unnamed")).distinct()
    ranked = with_window_columns(
        sources, [], ["unnamed", "source"], totals_before={"place": F.lit(1)}
    )
    weight = F.get(F.lit(cycle), (F.col("place") % len(cycle)).cast("int"))
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    block_tokens: int = 2048,
    min_blocks: int = 200,
    shard_tokens: int = 1 << 24,
    seed: int = 0,
) -> DataFrame:
    """Plan which token spans of each document go into each shard of the mix.

    Args:
        sizes: The output of `document_sizes`. A null source is treated as a regular source.
        weights: `source` and `weight` columns. Weights are summed per source; a source with no
            positive, finite weight contributes no tokens.
        budget_share: The token budget, as a multiple of the total input size.
        max_epochs: The maximum number of full passes over a source.
        block_tokens: Tokens per block. Reduced if the smallest target would otherwise have fewer
            than `min_blocks` blocks, so that every source gets close to its target.
        shard_tokens: Tokens per shard, rounded down to whole blocks.

    Returns one row per row of `sizes`, including duplicates, with its source's `source_size` and
    `target`, the number of tokens `taken` from it, and `spans`: the `shard`, `first` token and
    `length` of each selected span. Partial blocks occur only when a source hits its epoch limit.
    The result depends on the seed but not on the input partitioning. If there are no tokens, all
    targets are 0. Empty input returns no rows.
    """
    if min(max_epochs, block_tokens, min_blocks, shard_tokens) <= 0 or budget_share < 0:
        raise ValueError("The sizes and limits of a mix must be positive.")
    # Bucket each source by the high bits of its sort hash, so no task holds an entire source.
    bucket_bits = (4 * shuffle_partitions(sizes)).bit_length()
    hashed = sizes.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    docs = hashed.withColumn("lane", F.shiftright("draw", 64 - bucket_bits))
    buckets = materialize(
        docs.groupBy("source", "lane").agg(F.sum("size").alias("size")), "lanes"
    )

    sources = _with_targets(
        _build_weighted_sources(buckets, weights), budget_share, max_epochs
    )
    budget, min_target = (
        sources.filter("target > 0").agg(F.sum("target"), F.min("target")).first()
    )
    block_size = max(1, min(block_tokens, int((min_target or 0) // min_blocks)))
    num_blocks = round(round(budget or 0) / block_size)
    blocks_per_shard = max(1, shard_tokens // block_size)
    num_shards = max(1, math.ceil(num_blocks / blocks_per_shard))
    ring_blocks = F.greatest(F.ceil(F.col("source_size") / block_size), F.lit(1))
    rings = sources.withColumns(
        {
            "origin": F.pmod(F.xxhash64("source", F.lit(seed)), ring_blocks)
            * block_size,
            "supply": F.floor(F.col("source_size") * max_epochs),
            "cell_size": F.greatest(
                F.ceil(F.col("target") / num_shards), F.lit(block_size)
            ),
        }
    )
    quotas = _explode_quota_cells(
        allocate_shard_quotas(sources, num_blocks, blocks_per_shard), rings, block_size
    )
    return _with_spans(
        _with_ring_offsets(docs, buckets, rings), quotas, math.ceil(max_epochs)
    )


def allocate_shard_quotas(
    sources: DataFrame, num_blocks: int, blocks_per_shard: int
) -> DataFrame:
    """Allocate each shard's blocks to the sources in proportion to their `target`.

    Returns `shard`, `source`, `quota` (blocks in this shard) and `before` (blocks in earlier
    shards). Ties between quotients are broken by source, ascending with nulls last.

    Rounding each of n sources' share of h blocks gives a Sainte-Lague apportionment of h +/- n / 2.
    Two such roundings therefore bound the exact result, and only quotients between them are ranked.
    """
    active_sources = sources.filter("target > 0").select("source", "target")
    num_sources, total_target = active_sources.agg(
        F.count("*"), F.sum("target")
    ).first()
    cumulative_blocks = F.least(
        (F.col("shard").cast("long") + 1) * blocks_per_shard, F.lit(num_blocks)
    )

    def round_share(margin: float) -> Column:
        return F.greatest(
            F.floor(
                F.col("target") / total_target * (cumulative_blocks + margin) + 0.5
            ),
            F.lit(0),
        )

    last_shard = max(math.ceil(num_blocks / blocks_per_shard) - 1, 0)
    shard_window = Window.partitionBy("shard")
    source_window = Window.partitionBy("source").orderBy("shard")
    quotient = F.col("target") / (2 * F.col("seat") + 1)
    rank = F.row_number().over(
        shard_window.orderBy(quotient.desc(), F.asc_nulls_last("source"))
    )
    remaining_blocks = cumulative_blocks - F.sum(
        F.expr("if(seat = sure, sure, 0)")
    ).over(shard_window)
    return (
        active_sources.repartition("source")
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(last_shard))))
        .withColumn("sure", round_share(-num_sources / 2 - 1))
        .withColumn(
            "seat", F.explode(F.sequence("sure", round_share(num_sources / 2 + 1)))
        )
        .withColumn("won", rank <= remaining_blocks)
        .groupBy("shard", "source")
        .agg((F.max("sure") + F.count_if("won")).alias("seats"))
        .withColumn("before", F.lag("seats", 1, 0).over(source_window))
        .selectExpr("shard", "source", "seats - before as quota", "before")
    )


def apply_mix_plan(
    docs: DataFrame, plan: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Replicate each whole document as many times as the mix plan uses it.

    Partially used documents, at most two per source, are rounded to whole copies. Rows with the
    same id are treated as copies of one document. Rows with a null id or no tokens are dropped.
    """
    num_copies = F.sum(F.round(F.try_divide("taken", "size"))).cast("long")
    return replicate_documents(
        docs, plan.groupBy("doc_id").agg(num_copies), id_col, text_col
    )


def _build_weighted_sources(buckets: DataFrame, weights: DataFrame) -> DataFrame:
    weight = F.col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < math.inf))
    source_sizes = buckets.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = valid_weights.groupBy("source").agg(F.sum(weight).alias("weight"))
    return materialize(
        lookup_join(source_sizes, source_weights, ["source"]).fillna(0.0, "weight"),
        "sources",
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add `target` by water-filling: scale up the weights until uncapped sources fill the budget."""
    capacity = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale >= capacity
        remaining = F.sum(
            F.col("source_size") * budget_share
            - F.when(is_capped, capacity).otherwise(0.0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", F.least(capacity, weight * scale)).drop(
                "weight"
            )
        scale = next_scale


def _with_ring_offsets(
    docs: DataFrame, buckets: DataFrame, rings: DataFrame
) -> DataFrame:
    """Add the ring columns and each document's token `offset` from the ring's origin."""
    cumulative = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.sum("size").over(
        cumulative.partitionBy("source").orderBy("lane")
    ) - F.col("size")
    bucket_starts = lookup_join(
        buckets.select("source", "lane", start.alias("start")), rings, ["source"]
    )
    bucket_window = cumulative.partitionBy("source", "lane").orderBy(
        "draw", "doc_id", "size"
    )
    return lookup_join(
        docs, materialize(bucket_starts, "lanes"), ["source", "lane"]
    ).withColumns(
        {
            "place": F.row_number().over(bucket_window),
            "offset": F.expr("start - origin - size")
            + F.sum("size").over(bucket_window),
        }
    )


def _explode_quota_cells(
    quotas: DataFrame, rings: DataFrame, block_size: int
) -> DataFrame:
    """Explode each quota's token range, `low` to `high`, into one row per ring cell it overlaps.

    Cells are range-join bins about one quota long, so a document is joined only to nearby quotas.
    """
    overlapping_cells = F.expr("sequence(low div cell_size, (high - 1) div cell_size)")
    quota_cells = (
        lookup_join(quotas, rings, ["source"])
        .withColumn("low", F.col("before") * block_size)
        .withColumn("high", F.least(F.expr("before + quota") * block_size, "supply"))
        .filter("low < high")
        .withColumn("cell", F.explode(overlapping_cells))
    )
    return materialize(
        quota_cells.select("source", "cell", "shard", "low", "high"), "quotas"
    )


def _with_spans(docs: DataFrame, quotas: DataFrame, num_epochs: int) -> DataFrame:
    cells_sql = "sequence(greatest(head, 0) div cell_size, (tail - 1) div cell_size)"
    doc_cells = (
        docs.withColumn("lap", F.explode(F.sequence(F.lit(0), F.lit(num_epochs))))
        .withColumn("head", F.expr("offset + lap * source_size"))
        .withColumn("tail", F.expr("head + size"))
        .withColumn(
            "cell",
            F.expr(f"explode_outer(if(tail > greatest(head, 0), {cells_sql}, null))"),
        )
    )
    start = "greatest(head, low)"
    end = "least(tail, high)"
    overlap_condition = F.expr(f"{start} < {end} and {start} div cell_size = cell")
    span_sql = f"(shard, {start} - head as first, {end} - {start} as length)"
    return (
        lookup_join(doc_cells, quotas, ["source", "cell"], overlap_condition)
        .withColumn("span", F.expr(f"if(shard is null, null, {span_sql})"))
        .groupBy("source", "lane", "place", "doc_id", "size", "source_size", "target")
        .agg(
            F.zeroifnull(F.sum("span.length")).alias("taken"),
            F.sort_array(F.collect_list("span")).alias("spans"),
        )
        .select("doc_id", "source", "size", "source_size", "target", "taken", "spans")
    )
