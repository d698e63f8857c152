"""Payroll: net draws against earnings and compute each recruiter's pay per payroll run.

`within` lists additional grouping columns, which must exist in every input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitbook.functions.dates import pay_dates_in_year
from splitbook.functions.money import MONEY_TYPE, money_or_zero, sum_money
from splitbook.operators.joins import union_by_name
from splitbook.operators.latest import latest_per_key


def latest_draws(draws: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest draw sheet row for each `recruiter_name`."""
    recruiter_draws = draws.withColumnRenamed("employee_name", "recruiter_name")
    return latest_per_key(
        recruiter_draws.dropna(subset="recruiter_name"),
        [*within, "recruiter_name"],
        ["effective_from", "source_order"],
    )


def apply_draw_netting(
    ledger: DataFrame, agreements: DataFrame, year: int, within: Sequence[str] = ()
) -> DataFrame:
    """Roll each `latest_draws` balance forward through the pay cycles it covers in `year`.

    A draw guarantees a minimum pay per cycle. Shortfalls are advanced, up to a cap, and repaid from
    later earnings. The balance is clamped at both bounds, so a running sum would not work. It is
    computed with `F.aggregate` over the recruiter's pay cycles (at most 24).
    """
    group_keys = [*within, "recruiter_name"]
    earnings = (
        ledger.filter(F.year("date_paid") == year)
        .groupBy(*group_keys, "date_paid")
        .agg(F.sum(F.coalesce("commission_amount", "bonus_amount")).alias("earned"))
        .groupBy(*group_keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("date_paid", "earned"))).alias(
                "earnings"
            )
        )
    )
    covered_pay_dates = F.filter(
        pay_dates_in_year(year),
        lambda day: day.between(
            F.col("draw_start_date"), F.coalesce("draw_end_date", day)
        ),
    )
    earned = F.transform(
        "pay_dates", lambda day: money_or_zero(F.try_element_at("earnings", day))
    )
    balances = F.aggregate(
        "earned", F.array(money_or_zero("balance_owed")), _append_balance
    )
    return (
        agreements.join(earnings, group_keys, "left")
        .withColumn("pay_dates", covered_pay_dates)
        .withColumn("earned", earned)
        .select(*group_keys, "pay_dates", "earned", balances.alias("balances"))
        .select("*", F.posexplode("pay_dates").alias("cycle", "pay_date"))
        .selectExpr(
            *group_keys,
            "pay_date",
            "earned[cycle] as earned",
            "balances[cycle] as opening_balance",
            "balances[cycle + 1] as closing_balance",
        )
        .withColumn(
            "net_pay",
            F.expr("earned + closing_balance - opening_balance").cast(MONEY_TYPE),
        )
    )


def _append_balance(balances: Column, earned: Column) -> Column:
    opening_balance = F.element_at(balances, -1)
    uncapped_balance = F.greatest(
        opening_balance + F.zeroifnull("draw_amount") - earned, F.lit(0)
    )
    # A balance already above the cap is not written off, but it cannot increase.
    cap = F.when(F.isnotnull("draw_max"), F.greatest("draw_max", opening_balance))
    return F.array_append(balances, F.least(uncapped_balance, cap).cast(MONEY_TYPE))


def pay_items(
    ledger: DataFrame,
    overrides: DataFrame,
    netting: DataFrame,
    within: Sequence[str] = (),
) -> DataFrame:
    """Union all recruiter pay items that have a `pay_date`, with their `kind` and `amount`.

    `overrides` must include the `date_paid` of the underlying credit. Overrides do not repay draws.
    """
    items = [
        ledger.selectExpr(
            *within,
            "recruiter_name",
            "date_paid as pay_date",
            "if(payout_type = 'commission', 'commission', 'bonus') as kind",
            "coalesce(commission_amount, bonus_amount) as amount",
        ),
        overrides.selectExpr(
            *within,
            "secondary_recruiter_name as recruiter_name",
            "date_paid as pay_date",
            "'override' as kind",
            "override_amount as amount",
        ),
        netting.selectExpr(
            *within,
            "recruiter_name",
            "pay_date",
            "'draw' as kind",
            "closing_balance - opening_balance as amount",
        ),
    ]
    return union_by_name(items).dropna(subset="pay_date")


def payroll_lines(items: DataFrame) -> DataFrame:
    """Aggregate `pay_items` by recruiter and pay date into a total per kind and `net_pay`."""
    totals = {
        "commission": "commission_total",
        "bonus": "bonus_total",
        "override": "override_total",
        "draw": "draw_adjustment",
    }
    agg_exprs = (
        sum_money("amount", F.col("kind") == kind).alias(totals[kind])
        for kind in totals
    )
    net_pay = F.expr(" + ".join(totals.values())).cast(MONEY_TYPE)
    return (
        items.groupBy("recruiter_name", "pay_date")
        .agg(*agg_exprs)
        .withColumn("net_pay", net_pay)
    )
