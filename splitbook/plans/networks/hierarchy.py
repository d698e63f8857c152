"""The recruiter hierarchy, defined by edges from primary to secondary recruiters."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitbook.functions.money import money_or_zero
from splitbook.models.credits import recruiter_totals
from splitbook.models.relationships import upline_links
from splitbook.operators.graphs import shortest_paths, aggregate_descendants
from splitbook.periods import AS_OF, REPORTING_YEAR
from splitbook.plans.inputs import read_credits, read_relationships
from splitbook.sources.workspace import materialize


def build_override_chains(
    spark: SparkSession, source: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return every recruiter-ancestor pair with its distance and whether the pair is in a cycle."""
    paths = shortest_paths(_read_upline_edges(spark, source, as_of))
    reversed_paths = paths.selectExpr("upline_name", "recruiter_name", "true").toDF(
        "recruiter_name", "upline_name", "in_loop"
    )
    return paths.join(reversed_paths, ["recruiter_name", "upline_name"], "left").fillna(
        False
    )


def compute_downline_sales(
    spark: SparkSession, source: str, *, year: int = REPORTING_YEAR, as_of: date = AS_OF
) -> DataFrame:
    """Roll up credited sales through the hierarchy, counting each descendant once per ancestor."""
    totals = recruiter_totals(read_credits(spark, source, year))
    sales = materialize(
        totals.selectExpr("recruiter_name as node", "credited_total"), "sales"
    )
    downlines = aggregate_descendants(_read_upline_edges(spark, source, as_of), sales)
    return downlines.join(sales, "node", "left").select(
        F.col("node").alias("recruiter_name"),
        F.col("direct").alias("direct_count"),
        F.col("count").alias("downline_count"),
        F.col("depth").alias("max_depth"),
        money_or_zero("credited_total").alias("own_credited"),
        money_or_zero("total").alias("downline_credited"),
    )


def _read_upline_edges(spark: SparkSession, source: str, as_of: date) -> DataFrame:
    return upline_links(read_relationships(spark, source), as_of)
