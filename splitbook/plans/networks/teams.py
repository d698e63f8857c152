"""Recruiter pairs and teams derived from shared invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitbook.operators.graphs import with_component
from splitbook.operators.joins import lookup_join
from splitbook.periods import REPORTING_YEAR
from splitbook.plans.inputs import read_credits
from splitbook.sources.workspace import materialize


def find_recruiter_split_partners(
    spark: SparkSession, source: str, *, year: int = REPORTING_YEAR
) -> DataFrame:
    """Find recruiter pairs who share invoices, with the count and each one's credit on them."""
    return _aggregate_credits_by_pair(
        read_credits(spark, source, year), with_self=False
    )


def assign_recruiter_teams(
    spark: SparkSession, source: str, *, year: int = REPORTING_YEAR, min_shared: int = 3
) -> DataFrame:
    """Assign teams as connected components of recruiters sharing at least `min_shared` invoices.

    A team is named after its first member in code point order.
    """
    # Self-pairs carry each recruiter's own totals, so the form is read only once.
    pairs = materialize(
        _aggregate_credits_by_pair(read_credits(spark, source, year), with_self=True),
        "pairs",
    )
    edges = pairs.filter(F.col("shared_invoices") >= min_shared).select(
        "recruiter_a", "recruiter_b"
    )
    recruiters = pairs.filter("recruiter_a = recruiter_b").selectExpr(
        "recruiter_a as recruiter_name", "credited_a as credited_total"
    )
    members = materialize(
        with_component(recruiters, "recruiter_name", edges), "team_members"
    )
    teams = members.groupBy("component").agg(
        F.min("recruiter_name").alias("team_name"),
        F.count("*").alias("team_size"),
        F.sum("credited_total").alias("team_credited"),
    )
    return lookup_join(members, teams, ["component"]).drop(
        "component", "credited_total"
    )


def _aggregate_credits_by_pair(credits: DataFrame, with_self: bool) -> DataFrame:
    # An invoice has five roles, so its array holds at most five credits (ten pairs, excluding self-pairs).
    credit = F.struct("recruiter_name", "credited_amount")
    invoices = credits.groupBy("job_order_number", "invoice_amount").agg(
        F.sort_array(F.collect_list(credit)).alias("credits")
    )
    slice_start = "place + 1" if with_self else "place + 2"
    return (
        invoices.selectExpr("*", "posexplode(credits) as (place, a)")
        .selectExpr("*", f"explode(slice(credits, {slice_start}, size(credits))) as b")
        .groupBy(
            F.col("a.recruiter_name").alias("recruiter_a"),
            F.col("b.recruiter_name").alias("recruiter_b"),
        )
        .agg(
            F.count("*").alias("shared_invoices"),
            F.sum("invoice_amount").alias("shared_fees"),
            F.sum("a.credited_amount").alias("credited_a"),
            F.sum("b.credited_amount").alias("credited_b"),
        )
    )
