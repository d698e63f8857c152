"""Audits of client invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitbook.functions.text import normalize_text
from splitbook.operators.joins import lookup_join
from splitbook.operators.ordered import with_window_columns
from splitbook.operators.quantiles import exact_medians
from splitbook.plans.inputs import read_invoices
from splitbook.sources.workspace import materialize


def find_duplicate_placements(
    spark: SparkSession, source: str, *, within_days: int = 30
) -> DataFrame:
    """Return placements billed again under a different job number.

    An invoice is flagged if the previous one for the same client and candidate, after case and
    whitespace normalization, was signed at most `within_days` days earlier.
    """
    output_cols = (
        "source_order",
        "job_order_number",
        "client_name",
        "candidate_name",
        "invoice_amount",
    )
    placements = read_invoices(spark, source).select(
        *output_cols,
        "offer_signature_date",
        normalize_text("client_name").alias("client"),
        normalize_text("candidate_name").alias("candidate"),
    )
    valid_rows = materialize(placements, "placements").filter(
        "client != '' and candidate != '' and offer_signature_date is not null"
    )
    order_by = ["offer_signature_date", "source_order"]
    return (
        with_window_columns(
            valid_rows,
            ["client", "candidate"],
            order_by,
            previous=[*order_by, "job_order_number"],
        )
        .selectExpr(
            *output_cols,
            "previous.source_order as earlier_source_order",
            "previous.job_order_number as earlier_job_order_number",
            "datediff(offer_signature_date, previous.offer_signature_date) as days_apart",
        )
        .filter(F.col("days_apart") <= within_days)
    )


def find_salary_outliers(
    spark: SparkSession, source: str, *, factor: int = 3, min_peers: int = 10
) -> DataFrame:
    """Return invoices with a salary more than `factor` times above or below the position's median.

    A mistyped salary inflates both the fee and the commission. Positions with fewer than
    `min_peers` invoices are skipped.
    """
    salaries = read_invoices(spark, source).select(
        "source_order",
        "job_order_number",
        normalize_text("position_title").alias("title_key"),
        F.col("candidate_base_salary").alias("salary"),
    )
    valid_rows = materialize(salaries, "salaries").filter("title_key != ''")
    medians = exact_medians(valid_rows, ["title_key"], "salary").selectExpr(
        "title_key", "median as median_salary", "value_count as peer_count"
    )
    salary = F.col("salary")
    median = F.col("median_salary")
    direction = F.when(salary > median * factor, "high").when(
        salary * factor < median, "low"
    )
    return (
        lookup_join(
            valid_rows,
            medians.filter(F.col("peer_count") >= min_peers),
            ["title_key"],
            how="inner",
        )
        .withColumn("direction", direction)
        .dropna(subset="direction")
    )
