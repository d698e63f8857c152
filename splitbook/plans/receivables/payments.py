"""Reconciliation of invoices and credits against payment receipts.

Receipts have no amount, so an invoice is considered settled by any receipt for its job.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitbook.functions.money import sum_money
from splitbook.models.credits import rollup_credits
from splitbook.models.invoices import with_first_receipt
from splitbook.operators.balances import roll_forward
from splitbook.operators.joins import lookup_join
from splitbook.periods import AS_OF, REPORTING_YEAR
from splitbook.plans.inputs import read_invoices, read_receipts
from splitbook.sources.workspace import materialize


def receivables_aging(
    spark: SparkSession, source: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Bucket each client's issued but unpaid invoices by days overdue on the `as_of` date."""
    invoices = with_first_receipt(
        read_invoices(spark, source), read_receipts(spark, source)
    )
    is_open = (F.col("inv_date") <= as_of) & (
        F.isnull("paid_on") | (F.col("paid_on") > as_of)
    )
    days_overdue = F.datediff(F.lit(as_of), "inv_due_date")
    aging_buckets = {
        "not_due": days_overdue <= 0,
        "overdue_1_30": days_overdue.between(1, 30),
        "overdue_31_60": days_overdue.between(31, 60),
        "overdue_61_90": days_overdue.between(61, 90),
        "overdue_over_90": days_overdue > 90,
        "no_due_date": days_overdue.isNull(),
    }
    return (
        invoices.filter(is_open)
        .groupBy("client_name")
        .agg(
            F.count("*").alias("open_invoices"),
            sum_money("invoice_amount").alias("open_amount"),
            *(
                sum_money("invoice_amount", condition).alias(name)
                for name, condition in aging_buckets.items()
            ),
        )
    )


def build_receivables_roll_forward(
    spark: SparkSession, source: str, *, year: int = REPORTING_YEAR
) -> DataFrame:
    """Return opening, invoiced, collected and closing amounts per client and month.

    Prepayments count as collected on the invoice date. Each closing balance equals the
    `open_amount` from `receivables_aging` as of that month's end.
    """
    dated_invoices = read_invoices(spark, source).dropna(subset="inv_date")
    invoices = with_first_receipt(dated_invoices, read_receipts(spark, source))
    settled_on = F.when(F.isnotnull("paid_on"), F.greatest("paid_on", "inv_date"))
    monthly_balances = roll_forward(
        invoices, ["client_name"], "invoice_amount", "inv_date", settled_on, year
    )
    return monthly_balances.withColumnsRenamed(
        {
            "opening": "opening_balance",
            "added": "invoiced",
            "settled": "collected",
            "closing": "closing_balance",
        }
    )


def reconcile_payments(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile credits from all years with receipts using a full outer join on job and recruiter.

    Each credit is `matched` or `unpaid`. An unmatched receipt is `not_credited` if the recruiter
    has no credit on the job, or `unknown_job` if the job has no invoice.
    """
    receipts = (
        read_receipts(spark, source)
        .groupBy("job_order_number", "recruiter_name")
        .agg(
            F.count("*").alias("receipts"),
            F.min("payment_received_date").alias("first_received"),
            F.max("payment_received_date").alias("last_received"),
        )
    )
    join_keys = ["job_order_number", "recruiter_name"]
    credits = rollup_credits(read_invoices(spark, source), keep_uncredited=True)
    credits = materialize(credits.select(*join_keys, "credited_amount"), "credits")
    invoiced_jobs = credits.selectExpr(
        "job_order_number", "true as is_invoiced"
    ).distinct()
    joined = credits.dropna(subset="recruiter_name").join(receipts, join_keys, "full")
    status = (
        F.when(F.isnull("receipts"), "unpaid")
        .when(F.isnotnull("credited_amount"), "matched")
        .when(F.col("is_invoiced"), "not_credited")
        .otherwise("unknown_job")
    )
    return lookup_join(joined, invoiced_jobs.dropna(), ["job_order_number"]).select(
        "job_order_number",
        "recruiter_name",
        status.alias("status"),
        "credited_amount",
        F.zeroifnull("receipts").alias("receipt_count"),
        "first_received",
        "last_received",
    )


def summarize_client_payment_behavior(spark: SparkSession, source: str) -> DataFrame:
    """Summarize days to pay and late payment counts per client, excluding undated invoices."""
    dated_invoices = read_invoices(spark, source).dropna(subset="inv_date")
    invoices = with_first_receipt(dated_invoices, read_receipts(spark, source))
    # Days to pay are integers, so exact percentiles buffer a count per value, not every invoice.
    return (
        invoices.withColumn("wait", F.datediff("paid_on", "inv_date"))
        .groupBy("client_name")
        .agg(
            F.count("*").alias("invoice_count"),
            F.count("paid_on").alias("paid_count"),
            F.count_if(F.expr("paid_on > inv_due_date")).alias("late_count"),
            F.avg("wait").alias("mean_days"),
            F.expr(
                "int(percentile_disc(0.5) within group (order by wait)) as median_days"
            ),
            F.expr(
                "int(percentile_disc(0.9) within group (order by wait)) as p90_days"
            ),
        )
    )
