"""Invoiced fees over time and by client."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from splitbook.functions.dates import week_start
from splitbook.functions.money import money_or_zero, sum_money
from splitbook.functions.text import normalize_text
from splitbook.models.calendar import (
    YEAR_OVER_YEAR_DAYS,
    attach_fiscal_periods,
    date_spine,
)
from splitbook.models.invoices import fee_totals
from splitbook.operators.ordered import with_rank
from splitbook.operators.subtotals import rollup_with_total
from splitbook.periods import CALENDAR_END, CALENDAR_START, REPORTING_YEAR
from splitbook.plans.inputs import read_invoices
from splitbook.sources.workspace import materialize


def build_fiscal_sales_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up fees and client counts by fiscal period, quarter and year, with a grand total."""
    fiscal_columns = ["fiscal_year", "fiscal_quarter_number", "fiscal_period_number"]
    invoices = read_invoices(spark, source).dropna(subset="inv_date")
    invoices_with_periods = attach_fiscal_periods(invoices, "inv_date")
    level = (
        F.when(F.isnotnull("fiscal_period_number"), "period")
        .when(F.isnotnull("fiscal_quarter_number"), "quarter")
        .when(F.isnotnull("fiscal_year"), "year")
        .otherwise("total")
    )
    # Pre-aggregate by period and client, because the rollup replicates its input for each level.
    return rollup_with_total(
        fee_totals(invoices_with_periods, *fiscal_columns, "client_name"),
        fiscal_columns,
        F.zeroifnull(F.sum("invoice_count")).alias("invoice_count"),
        sum_money("invoiced_amount").alias("invoiced_amount"),
        F.count_distinct("client_name").alias("client_count"),
    ).select(level.alias("level"), "*")


def compare_weekly_sales_year_over_year(
    spark: SparkSession,
    source: str,
    *,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END
) -> DataFrame:
    """Compare fees for each Sunday-to-Saturday week overlapping the range with 52 weeks earlier."""
    weeks = date_spine(spark, start - timedelta(days=6), end).filter(
        "dayofweek(date_day) = 1"
    )
    sales = fee_totals(
        read_invoices(spark, source), week_start("inv_date").alias("date_day")
    )
    prior_year_sales = sales.select(
        F.date_add("date_day", YEAR_OVER_YEAR_DAYS).alias("date_day"),
        F.col("invoice_count").alias("prior_count"),
        F.col("invoiced_amount").alias("prior_amount"),
    )
    return (
        weeks.join(sales, "date_day", "left")
        .join(prior_year_sales, "date_day", "left")
        .select(
            F.col("date_day").alias("week_start_date"),
            F.zeroifnull("invoice_count").alias("invoice_count"),
            money_or_zero("invoiced_amount").alias("invoiced_amount"),
            F.zeroifnull("prior_count").alias("prior_year_count"),
            money_or_zero("prior_amount").alias("prior_year_amount"),
        )
        .withColumn(
            "growth",
            F.when(
                F.col("prior_year_amount") > 0,
                F.expr(
                    "double(invoiced_amount - prior_year_amount) / prior_year_amount"
                ),
            ),
        )
    )


def compute_client_concentration(
    spark: SparkSession, source: str, *, year: int = REPORTING_YEAR
) -> DataFrame:
    """Rank all clients by the year's fees and compute the cumulative revenue share at each rank."""
    client_totals = materialize(
        fee_totals(read_invoices(spark, source, year), "client_name"), "clients"
    )
    total_revenue = client_totals.agg(F.sum("invoiced_amount")).scalar()
    return with_rank(client_totals, [], "invoiced_amount").select(
        *client_totals.columns,
        F.col("rank").alias("client_rank"),
        F.col("cumulative").alias("cumulative_amount"),
        F.try_divide(F.col("cumulative").cast("double"), total_revenue).alias(
            "cumulative_share"
        ),
    )


def build_client_retention_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Compute quarterly client retention, with cohorts by quarter of first signed placement.

    Client names are matched ignoring case and spacing. Quarters with no signings are omitted.
    """
    quarterly_totals = fee_totals(
        read_invoices(spark, source).dropna(subset="offer_signature_date"),
        normalize_text("client_name").alias("client"),
        F.trunc("offer_signature_date", "quarter").alias("signing_quarter"),
    ).filter("client != ''")
    # Each window partition has one row per quarter, regardless of client or cohort size.
    first_quarter = F.min("signing_quarter").over(Window.partitionBy("client"))
    cohort_size = F.max("active_clients").over(Window.partitionBy("cohort_quarter"))
    return (
        quarterly_totals.withColumn("cohort_quarter", first_quarter)
        .groupBy("cohort_quarter", "signing_quarter")
        .agg(
            F.count("*").alias("active_clients"),
            *(
                F.sum(metric).alias(metric)
                for metric in ("invoice_count", "invoiced_amount")
            ),
        )
        .withColumn("cohort_clients", cohort_size)
        .selectExpr(
            "cohort_quarter",
            "signing_quarter",
            "int(months_between(signing_quarter, cohort_quarter) / 3) as quarters_since_first",
            "cohort_clients",
            "active_clients",
            "active_clients / cohort_clients as retention",
            "invoice_count",
            "invoiced_amount",
        )
    )
