"""Predict invoice payment timing from payment terms and each client's payment history.

Both jobs train only on data known on `as_of`, write their model to a table, and use it to score
later invoices. Actual outcomes are included for model evaluation.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from splitbook.functions.text import normalize_text
from splitbook.models.invoices import with_first_receipt
from splitbook.operators.effects import (
    fit_effects,
    logistic_step,
    median_step,
    predicted_probability,
    with_score,
)
from splitbook.periods import AS_OF
from splitbook.plans.inputs import read_invoices, read_receipts
from splitbook.sources.tables import write_table
from splitbook.sources.workspace import materialize, new_scratch_path

# Use the terms text, not the parsed value: clients pay `Net30` and `2/10 Net 30` after 30 days.
_FEATURES = ("terms", "client")


def predict_days_to_payment(
    spark: SparkSession, source: str, *, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Predict the days until first receipt for each invoice dated after `as_of`."""
    invoices = _build_invoice_features(spark, source).withColumn(
        "actual_days", F.datediff("paid_on", "inv_date")
    )
    train_df = invoices.filter(
        (F.col("inv_date") <= as_of) & (F.col("paid_on") <= as_of)
    )
    model = _train(
        train_df, median_step("actual_days"), target, "days_to_payment_model"
    )
    return with_score(
        invoices.filter(F.col("inv_date") > as_of), _FEATURES, model
    ).selectExpr(
        "source_order",
        "job_order_number",
        "inv_date",
        "actual_days",
        "score as predicted_days",
    )


def predict_late_payment(
    spark: SparkSession, source: str, *, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Predict late payment probability for each invoice dated after `as_of` and due that year."""
    due_date = F.col("inv_due_date")
    invoices = _build_invoice_features(spark, source).withColumn(
        "is_late", F.isnull("paid_on") | (F.col("paid_on") > due_date)
    )
    train_df = invoices.filter(due_date <= as_of)
    model = _train(train_df, logistic_step("is_late"), target, "late_payment_model")
    scoring_df = invoices.filter(
        (F.col("inv_date") > as_of) & (due_date <= date(as_of.year, 12, 31))
    )
    return with_score(scoring_df, _FEATURES, model).select(
        "source_order",
        "job_order_number",
        "inv_due_date",
        "is_late",
        predicted_probability().alias("late_probability"),
    )


def _build_invoice_features(spark: SparkSession, source: str) -> DataFrame:
    invoices = with_first_receipt(
        read_invoices(spark, source), read_receipts(spark, source)
    )
    features = invoices.select(
        "source_order",
        "job_order_number",
        "inv_date",
        "inv_due_date",
        "paid_on",
        normalize_text("invoice_payment_terms").alias("terms"),
        normalize_text("client_name").alias("client"),
    )
    return materialize(features, "invoice_features")


def _train(
    train_df: DataFrame, step: Column, target: str | None, table_name: str
) -> DataFrame:
    model = fit_effects(train_df, _FEATURES, step)
    return write_table(
        model, target or new_scratch_path(train_df.sparkSession, "models"), table_name
    )
