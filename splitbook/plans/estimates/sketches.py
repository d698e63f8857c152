"""Quantiles, distinct counts and frequent items, each computed in bounded memory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from splitbook.functions.money import from_cents, to_cents
from splitbook.operators.subtotals import rollup_with_total
from splitbook.plans.inputs import read_invoices
from splitbook.sources.tables import read_source, write_table
from splitbook.sources.workspace import new_scratch_path

# A KLL sketch of this size has a rank error below 0.3% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 1024

# A HyperLogLog sketch with 2**14 registers uses at most 16 KB and has about 0.8% relative error.
_DISTINCT_SKETCH_BITS = 14


def estimate_fee_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the quartiles and 95th percentile of fees per position, within 1% rank error."""
    # Use integer cents rather than doubles so that the sketch returns actual invoiced amounts.
    cents = to_cents("invoice_amount")

    def estimate_percentile(percentile: int) -> Column:
        estimate = F.kll_sketch_get_quantile_bigint("sketch", F.lit(percentile / 100))
        return from_cents(estimate).alias(f"fee_p{percentile}")

    return (
        read_invoices(spark, source)
        .groupBy("position_title")
        .agg(
            F.count("*").alias("invoice_count"),
            F.kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select(
            "position_title",
            "invoice_count",
            *map(estimate_percentile, (25, 50, 75, 95)),
        )
    )


def approx_distinct_clients(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Estimate distinct clients and candidates in submissions per month, per year and overall.

    Monthly sketches are written to `monthly_name_sketches` and merged for yearly and grand totals.
    """

    def build_hll_sketch(name: str) -> Column:
        # Hash first: the sketch ignores empty strings, which must count as a distinct name here.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), _DISTINCT_SKETCH_BITS
        )

    monthly_sketches = (
        read_source(spark, source, "form_response")
        .dropna(subset="form_timestamp")
        .groupBy(
            F.year("form_timestamp").alias("submission_year"),
            F.month("form_timestamp").alias("submission_month"),
        )
        .agg(
            F.count("*").alias("submissions"),
            build_hll_sketch("client_name").alias("clients"),
            build_hll_sketch("candidate_name").alias("candidates"),
        )
    )
    stored_sketches = write_table(
        monthly_sketches,
        target or new_scratch_path(spark, "sketches"),
        "monthly_name_sketches",
    )
    level = (
        F.when(F.isnotnull("submission_month"), "month")
        .when(F.isnotnull("submission_year"), "year")
        .otherwise("total")
    )
    return rollup_with_total(
        stored_sketches,
        ["submission_year", "submission_month"],
        F.zeroifnull(F.sum("submissions")).alias("submissions"),
        F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("approx_clients"),
        F.hll_sketch_estimate(F.hll_union_agg("candidates")).alias("approx_candidates"),
    ).select(level.alias("level"), "*")


def find_frequent_clients(
    spark: SparkSession, source: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find clients that appear in at least `min_share` of the submissions with a non-null client.

    A frequent-items pass finds at most `2 / min_share` candidates, with no false negatives. A second
    pass counts only those, so the long tail of clients is never shuffled.
    """
    client_names = (
        read_source(spark, source, "form_response").select("client_name").dropna()
    )
    (frequent_items,) = client_names.freqItems(["client_name"], min_share / 2).first()
    client = F.col("client_name")
    counts = client_names.groupBy(
        F.when(client.isin(frequent_items), client).alias("client_name")
    ).agg(F.count("*").alias("estimated_submissions"))
    return (
        counts.agg(
            F.collect_list(F.struct("*")).alias("candidates"),
            F.sum("estimated_submissions").alias("total_submissions"),
        )
        .select(F.inline("candidates"), "total_submissions")
        .dropna()
        .filter(F.expr("estimated_submissions / total_submissions") >= min_share)
    )
