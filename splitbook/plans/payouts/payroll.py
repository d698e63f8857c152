"""The payroll register."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from splitbook.models.fact import attach_recruiter_email
from splitbook.models.ledger import LEDGER_COLUMNS
from splitbook.models.payroll import (
    latest_draws,
    apply_draw_netting,
    pay_items,
    payroll_lines,
)
from splitbook.models.relationships import latest_relationships, compute_overrides
from splitbook.periods import ACTIVITY_CUTOFF, REPORTING_YEAR
from splitbook.plans.inputs import read_payouts, read_relationships
from splitbook.session import run_concurrently
from splitbook.sources.tables import read_source, write_table
from splitbook.sources.workspace import (
    discarding_intermediates,
    materialize,
    new_scratch_path,
)


def compute_draw_netting(
    spark: SparkSession,
    source: str,
    *,
    year: int = REPORTING_YEAR,
    cutoff: datetime = ACTIVITY_CUTOFF,
) -> DataFrame:
    """Net draw advances against earnings and return each recruiter's balance per pay cycle."""
    ledger = read_payouts(spark, source, year, cutoff)
    return apply_draw_netting(
        ledger, latest_draws(read_source(spark, source, "config_draw")), year
    )


def payroll_register(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    year: int = REPORTING_YEAR,
    cutoff: datetime = ACTIVITY_CUTOFF,
) -> DataFrame:
    """Write and return each recruiter's pay per payroll run, partitioned by `pay_date`.

    Commissions missing a pay date or rate cannot be paid and are written to `payroll_review`.
    """
    target = target or new_scratch_path(spark, "payroll")
    with discarding_intermediates(spark):
        ledger = materialize_ledger(spark, source, year, cutoff)
        commissions = ledger.filter("payout_type = 'commission'")
        unpayable = commissions.filter("date_paid is null or commission_amount is null")
        register, _ = run_concurrently(
            spark,
            lambda: _build_register(ledger, source, year),
            lambda: write_table(unpayable, target, "payroll_review"),
        )
        return write_table(
            register, target, "payroll_register", partition_by="pay_date"
        )


def materialize_ledger(
    spark: SparkSession,
    source: str,
    year: int,
    cutoff: datetime,
    as_of: date | None = None,
) -> DataFrame:
    """Materialize all payouts, with each commission's credited amount, to avoid recomputation."""
    events = read_payouts(spark, source, year, cutoff, as_of=as_of)
    return materialize(events.select(*LEDGER_COLUMNS, "credited_amount"), "ledger")


def read_pay_items(ledger: DataFrame, source: str, year: int) -> DataFrame:
    """Build pay items from `materialize_ledger` output, including overrides and draw adjustments."""
    spark = ledger.sparkSession
    credits = ledger.filter("payout_type = 'commission'").withColumnRenamed(
        "event_date", "inv_date"
    )
    overrides, netting = run_concurrently(
        spark,
        lambda: compute_overrides(credits, read_relationships(spark, source)),
        lambda: apply_draw_netting(
            ledger, latest_draws(read_source(spark, source, "config_draw")), year
        ),
    )
    return pay_items(ledger, overrides, netting)


def _build_register(ledger: DataFrame, source: str, year: int) -> DataFrame:
    lines = payroll_lines(read_pay_items(ledger, source, year))
    relationships = latest_relationships(
        read_relationships(ledger.sparkSession, source)
    )
    return attach_recruiter_email(lines, relationships).select(
        "recruiter_name",
        "pay_date",
        "recruiter_email",
        "commission_total",
        "bonus_total",
        "override_total",
        "draw_adjustment",
        "net_pay",
    )
