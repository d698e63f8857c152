"""Payout ledger of all commissions and bonuses with their payroll dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitbook.functions.dates import pay_date
from splitbook.models.credits import with_running_credit
from splitbook.models.relationships import with_hold_and_schedule, with_hold_period
from splitbook.models.tiers import RateTable, apply_flat_rate
from splitbook.operators.joins import union_by_name

LEDGER_KEY = ("payout_type", "recruiter_name", "source_order", "event_date")
LEDGER_COLUMNS = (
    *LEDGER_KEY,
    "job_order_number",
    "bonus_plan",
    "commission_amount",
    "bonus_amount",
    "date_paid",
    "is_valid_split",
)


def with_pay_dates(
    credits: DataFrame, relationships: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Add each credit's commission due date and pay date, using the cleaned sheets.

    `date_received` is the date of the latest client receipt for that job and recruiter.
    """
    return with_date_paid(
        _with_last_receipt(with_hold_period(credits, relationships), receipts)
    )


def with_date_paid(credits: DataFrame) -> DataFrame:
    """Add the commission due date (`commission_pay_date`) and its payroll date (`date_paid`).

    A commission is due when the hold period ends or client payment is received, whichever is later.
    """
    due_date = F.greatest("guarantee_period_end", "date_received")
    return credits.withColumns(
        {"commission_pay_date": due_date, "date_paid": pay_date(due_date)}
    )


def payable_commissions(
    credits: DataFrame,
    rates: RateTable,
    relationships: DataFrame,
    receipts: DataFrame,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the flat-rate commission and its pay dates to each credit. Materialize `credits` first.

    `within` lists additional partition columns for the running totals.
    """
    with_totals = with_running_credit(credits, within)
    commissions = apply_flat_rate(
        with_hold_and_schedule(with_totals, relationships, rates.schedules()), rates
    )
    return with_date_paid(
        _with_last_receipt(commissions.drop("effective_from"), receipts)
    )


def payout_events(
    commissions: DataFrame, activity_bonuses: DataFrame, threshold_bonuses: DataFrame
) -> DataFrame:
    """Union the three payout types, with `LEDGER_COLUMNS` first and all other columns after."""
    bonus_renames = {"plan_source_order": "source_order", "pay_date": "date_paid"}
    payouts = {
        "commission": commissions.withColumnRenamed("inv_date", "event_date"),
        "activity_bonus": activity_bonuses.withColumnsRenamed(
            {"bonus_month": "event_date", **bonus_renames}
        ),
        "threshold_bonus": threshold_bonuses.withColumnsRenamed(
            {"reached_date": "event_date", **bonus_renames}
        ),
    }
    events = union_by_name(
        df.withColumn("payout_type", F.lit(kind)) for kind, df in payouts.items()
    )
    extra_cols = [name for name in events.columns if name not in LEDGER_COLUMNS]
    return events.select(*LEDGER_COLUMNS, *extra_cols)


def _with_last_receipt(credits: DataFrame, receipts: DataFrame) -> DataFrame:
    join_keys = ["job_order_number", "recruiter_name"]
    last_receipts = receipts.groupBy(*join_keys).agg(
        F.max("payment_received_date").alias("date_received")
    )
    return credits.join(last_receipts, join_keys, "left")
