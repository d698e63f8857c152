"""Payroll funding: draw exposure and cash coverage."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitbook.functions.dates import pay_date, pay_dates_in_year
from splitbook.functions.money import MONEY_TYPE, money_or_zero, sum_money
from splitbook.models.credits import rollup_credits
from splitbook.models.invoices import with_first_receipt
from splitbook.models.ledger import payable_commissions
from splitbook.models.payroll import latest_draws, apply_draw_netting
from splitbook.models.relationships import compute_overrides
from splitbook.models.roles import ROLE_COLUMNS
from splitbook.operators.balances import fill_periods
from splitbook.operators.joins import union_by_name
from splitbook.operators.running import with_windowed_totals
from splitbook.periods import ACTIVITY_CUTOFF, AS_OF, REPORTING_YEAR
from splitbook.plans.inputs import (
    CREDIT_COLUMNS,
    read_commission_rules,
    read_invoices,
    read_plan_sheet,
    read_receipts,
)
from splitbook.plans.payouts.payroll import read_pay_items, materialize_ledger
from splitbook.session import run_concurrently
from splitbook.sources.workspace import materialize


def compute_draw_exposure(
    spark: SparkSession,
    source: str,
    *,
    year: int = REPORTING_YEAR,
    as_of: date = AS_OF,
    cutoff: datetime = ACTIVITY_CUTOFF,
) -> DataFrame:
    """Compute each recruiter's outstanding draw balance and uncovered exposure on `as_of`.

    Returns one row per recruiter with a draw version in effect on that date. If the draw covers no
    year-to-date pay cycle, because it has ended or not started, `balance` is its `balance_owed`.

    `held_pay` was earned by that date but is paid later, so it could repay the draw. `uncovered` is
    the remaining balance, which the agency could lose if the recruiter leaves.
    """
    ledger = materialize_ledger(spark, source, year, cutoff, as_of)
    agreements = latest_draws(read_plan_sheet(spark, source, "config_draw", as_of))
    balance_change = F.expr("closing_balance - opening_balance")
    draw_totals = (
        apply_draw_netting(ledger, agreements, year)
        .filter(F.col("pay_date") <= as_of)
        .groupBy("recruiter_name")
        .agg(
            F.max("pay_date").alias("last_pay_date"),
            sum_money(balance_change, balance_change > 0).alias("advanced"),
            sum_money(-balance_change, balance_change < 0).alias("repaid"),
        )
    )
    held_pay = (
        ledger.filter((F.col("event_date") <= as_of) & (F.col("date_paid") > as_of))
        .groupBy("recruiter_name")
        .agg(F.sum(F.coalesce("commission_amount", "bonus_amount")).alias("held_pay"))
    )
    advanced = money_or_zero("advanced")
    repaid = money_or_zero("repaid")
    return (
        agreements.join(draw_totals, "recruiter_name", "left")
        .join(held_pay, "recruiter_name", "left")
        .select(
            "recruiter_name",
            "last_pay_date",
            advanced.alias("advanced"),
            repaid.alias("repaid"),
            (money_or_zero("balance_owed") + advanced - repaid)
            .cast(MONEY_TYPE)
            .alias("balance"),
            money_or_zero("held_pay").alias("held_pay"),
        )
        .withColumn(
            "uncovered",
            F.expr("greatest(balance - greatest(held_pay, 0), 0)").cast(MONEY_TYPE),
        )
    )


def compute_payroll_cash_coverage(
    spark: SparkSession,
    source: str,
    *,
    year: int = REPORTING_YEAR,
    cutoff: datetime = ACTIVITY_CUTOFF,
) -> DataFrame:
    """Compare fees collected with payroll for each of the year's 24 pay cycles.

    `collected` includes invoices from all years, each counted in full at its first receipt.
    `payroll` is the net pay in the year's `payroll_register`, plus commissions and overrides paid
    in the cycle on other years' deals, each rated on the sales of its own year. The last two
    columns show how much of each total comes from deals not signed in the reporting year.
    """
    invoices = with_first_receipt(
        read_invoices(spark, source), read_receipts(spark, source)
    )
    deal_cols = (
        "source_order",
        "job_order_number",
        "inv_date",
        "fee",
        "invoice_amount",
        "paid_on",
    )
    signing_year = F.year("offer_signature_date").alias("reporting_year")
    invoices = materialize(
        invoices.select(*deal_cols, *ROLE_COLUMNS, signing_year), "invoices"
    )
    is_other_year = ~F.col("reporting_year").eqNullSafe(year)
    fees = invoices.select(pay_date("paid_on"), "invoice_amount", is_other_year)
    payout_dfs = run_concurrently(
        spark,
        lambda: read_pay_items(
            materialize_ledger(spark, source, year, cutoff), source, year
        ),
        lambda: _compute_other_year_payouts(
            invoices.filter(F.col("reporting_year") != year), source
        ),
    )
    cycle_totals = (
        union_by_name(
            [fees.toDF("pay_date", "invoice_amount", "other_year"), *payout_dfs]
        )
        .filter(F.year("pay_date") == year)
        .groupBy("pay_date")
        .agg(
            sum_money("invoice_amount").alias("collected"),
            sum_money("amount").alias("payroll"),
            sum_money("invoice_amount", F.col("other_year")).alias(
                "collected_on_other_years"
            ),
            sum_money("amount", F.col("other_year")).alias("paid_on_other_years"),
        )
    )
    all_cycles = fill_periods(
        cycle_totals, [], "pay_date", pay_dates_in_year(year)
    ).withColumn("surplus", F.expr("collected - payroll").cast(MONEY_TYPE))
    return with_windowed_totals(
        all_cycles, [], "pay_date", {"surplus_to_date": "surplus"}
    ).select(
        "pay_date",
        "collected",
        "payroll",
        "surplus",
        "surplus_to_date",
        "collected_on_other_years",
        "paid_on_other_years",
    )


def _compute_other_year_payouts(invoices: DataFrame, source: str) -> DataFrame:
    credits = rollup_credits(invoices).select(*CREDIT_COLUMNS, "reporting_year")
    rates, relationships, receipts = read_commission_rules(
        invoices.sparkSession, source
    )
    commissions = payable_commissions(
        materialize(credits, "credits"),
        rates,
        relationships,
        receipts,
        ["reporting_year"],
    )
    payouts = materialize(
        commissions.select(*CREDIT_COLUMNS, "commission_amount", "date_paid"), "paid"
    )
    amounts = payouts.select("date_paid", "commission_amount").union(
        compute_overrides(payouts, relationships).select("date_paid", "override_amount")
    )
    return amounts.toDF("pay_date", "amount").withColumn("other_year", F.lit(True))
