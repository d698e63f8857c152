"""Point-in-time payroll replay: closed runs are immutable, and corrections post to the next run.

Most inputs do not change between runs, so each payout is computed once per span of runs with the
same inputs instead of once per run. A span covers `known_from` (inclusive) to `replaced_at`
(exclusive). Sets of runs are stored as integer bitmasks with one bit per run.
"""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from splitbook.functions import ColumnOrName, column
from splitbook.functions.dates import (
    MID_MONTH_PAY_DAY,
    is_null_or_on_or_before,
    pay_date,
    pay_dates_in_year,
    shift_date,
    to_day,
)
from splitbook.functions.money import MONEY_TYPE, from_cents, to_cents, sum_money
from splitbook.models.bonuses import (
    activity_bonuses,
    activity_mentions,
    threshold_bonuses,
)
from splitbook.models.ledger import payout_events, with_date_paid
from splitbook.models.payroll import latest_draws, apply_draw_netting, pay_items
from splitbook.models.relationships import compute_overrides, with_hold_and_schedule
from splitbook.models.revisions import (
    explode_by_close_date,
    credits_from_versions,
    versions_at_closes,
)
from splitbook.models.tiers import RateTable, apply_flat_rate
from splitbook.operators.joins import lookup_join, union_by_name
from splitbook.operators.running import with_windowed_totals
from splitbook.periods import ACTIVITY_CUTOFF, REPORTING_YEAR
from splitbook.plans.inputs import (
    CREDIT_COLUMNS,
    read_rates,
    read_receipts,
    read_relationships,
)
from splitbook.session import run_concurrently
from splitbook.sources.tables import read_source
from splitbook.sources.workspace import materialize

_RUNS_PER_YEAR = 24
_VALIDITY_COLUMNS = ["known_from", "replaced_at"]

_Conversion = Callable[[ColumnOrName], Column]


def compute_payroll_true_up(
    spark: SparkSession,
    source: str,
    *,
    year: int = REPORTING_YEAR,
    cutoff: datetime = ACTIVITY_CUTOFF,
) -> DataFrame:
    """Replay each of the year's payroll runs with point-in-time data and book the corrections.

    Each run recomputes the full payroll register from the forms submitted, receipts dated and plan
    versions effective by its run date, plus any undated records. `regular_pay` is the net pay due
    in the run itself. `true_up` is the correction for underpayment (`catch_up`) or overpayment
    (`clawback`) across all earlier runs. `net_pay` is their sum, and `paid_to_date` is the running
    total of `net_pay`, which always equals the amount known to be owed.

    A newer draw supersedes older ones only from its own start date and uses its own opening
    balance. A new agreement therefore causes no clawback, while a backdated one restates the
    affected runs.

    Pay due before the year's first run is booked as a catch-up in that run. Returns one row per
    recruiter and run with nonzero regular pay or true-up.
    """
    versions, rates, relationships = run_concurrently(
        spark,
        lambda: materialize(
            _build_credit_versions(spark, source, year), "credit_versions"
        ),
        lambda: read_rates(spark, source),
        lambda: read_relationships(spark, source),
    )
    plans = read_source(spark, source, "config_bonus")
    mentions = activity_mentions(read_source(spark, source, "form_activity"), cutoff)
    awards = activity_bonuses(mentions, plans)
    events = payout_events(
        _build_commission_spans(versions, rates, relationships, year),
        awards.withColumn("known_from", _first_visible_run("first_listed", year)),
        _build_threshold_bonus_spans(versions, plans, year),
    )
    ledger = materialize(_clip_spans_to_due_runs(events, year), "replayed_ledger")
    overrides = compute_overrides(
        ledger.filter("payout_type = 'commission'"), relationships
    )
    netting = _net_draws_per_run(
        ledger, read_source(spark, source, "config_draw"), year
    )
    return _book_corrections(
        pay_items(ledger, overrides, netting, _VALIDITY_COLUMNS), year
    )


def _first_visible_run(event_time: ColumnOrName, year: int) -> Column:
    """Return the first run date on which an event is visible, which may be after `year`."""
    return F.greatest(
        pay_date(to_day(event_time)), F.lit(date(year, 1, MID_MONTH_PAY_DAY))
    )


def _is_valid_at(run_date: Column) -> Column:
    return (F.col("known_from") <= run_date) & F.coalesce(
        run_date < F.col("replaced_at"), F.lit(True)
    )


def _run_index(event_date: ColumnOrName, year: int) -> Column:
    """Return the zero-based index of `_first_visible_run` in the year, or 24 after the last run."""
    second_half = (F.dayofmonth(event_date) > MID_MONTH_PAY_DAY).cast("int")
    index = (
        (F.year(event_date) - year) * _RUNS_PER_YEAR
        + (F.month(event_date) - 1) * 2
        + second_half
    )
    return F.least(F.greatest(index, F.lit(0)), F.lit(_RUNS_PER_YEAR))


def _build_credit_versions(spark: SparkSession, source: str, year: int) -> DataFrame:
    """Return credit versions visible to any run, with `receipt_days` and a bitmask of their runs."""
    responses = read_source(spark, source, "form_response")
    deals = versions_at_closes(responses, _first_visible_run("form_timestamp", year))
    # Only the latest receipt visible to the first run matters, capping the array at a year of dates.
    join_keys = ["job_order_number", "recruiter_name"]
    receipt_date = F.col("payment_received_date")
    is_first_run = F.col("run") == 0
    dates = F.array_append(
        F.collect_set(F.when(~is_first_run, receipt_date)),
        F.max(F.when(is_first_run, receipt_date)),
    )
    receipts = (
        read_receipts(spark, source)
        .filter(F.year(receipt_date) <= year)
        .withColumn("run", _run_index(receipt_date, year))
        .groupBy(*join_keys)
        .agg(dates.alias("receipt_days"), F.expr("bit_or(1 << run) as receipt_runs"))
    )
    return (
        credits_from_versions(deals, year)
        .filter(F.year("known_from") == year)
        .join(receipts, join_keys, "left")
        .select(
            *CREDIT_COLUMNS,
            *_VALIDITY_COLUMNS,
            "is_valid_split",
            "receipt_days",
            "receipt_runs",
        )
    )


def _build_commission_spans(
    versions: DataFrame, rates: RateTable, relationships: DataFrame, year: int
) -> DataFrame:
    """Compute each credit's commission and pay date once per span of runs with the same inputs.

    Runs at which the hold period cannot have ended are skipped.
    """
    to_units, from_units = _choose_money_conversions(versions)
    sales = versions.withColumn("amount", to_units("credited_amount"))
    daily_totals = _with_earliest_due_run(
        _compute_daily_running_totals(sales, year), relationships, year
    )

    run_dates = pay_dates_in_year(year)
    run_bounds = {
        "first_run": F.greatest("first_due", _run_index("known_from", year)),
        "end_run": F.nvl2(
            "replaced_at", _run_index("replaced_at", year), F.lit(_RUNS_PER_YEAR)
        ),
        "invoice_run": _run_index("inv_date", year),
    }
    change_mask = "total_runs | zeroifnull(receipt_runs) | ((2 << invoice_run) - 1)"
    # Count trailing zeros (lowest set bit minus one) to find the next span boundary.
    next_run = F.expr("run + 1 + bit_count((later & -later) - 1)")
    known_from = F.col("known_from")
    payout_inputs = {
        "running_credited": from_units(F.get("running_totals", "run")),
        "date_received": F.array_max(
            F.filter("receipt_days", lambda day: day <= known_from)
        ),
        # For a future-dated invoice, a run can only use the rules known on its run date.
        "rule_day": F.when(F.col("inv_date") > known_from, known_from).otherwise(
            F.col("inv_date")
        ),
    }
    spans = (
        lookup_join(versions, daily_totals, ["recruiter_name", "inv_date"], how="inner")
        .withColumns(run_bounds)
        .withColumn(
            "breaks", F.expr(f"{change_mask} | (1 << first_run) | (1 << end_run)")
        )
        .withColumn(
            "run", F.explode(F.sequence(F.least("first_run", "end_run"), "end_run"))
        )
        .filter("run < end_run and bit_get(breaks, run) = 1")
        .withColumn("later", F.expr("breaks >> (run + 1)"))
        .withColumns(
            {
                "known_from": F.get(run_dates, "run"),
                "replaced_at": F.get(run_dates, next_run),
            }
        )
        .withColumns(payout_inputs)
        .select(*CREDIT_COLUMNS, "is_valid_split", *_VALIDITY_COLUMNS, *payout_inputs)
    )
    spans_with_holds = with_hold_and_schedule(
        spans, relationships, rates.schedules(), "rule_day"
    )
    payouts = _add_pushdown_barrier(with_date_paid(spans_with_holds), "date_paid")
    return apply_flat_rate(
        payouts.filter("date_paid < replaced_at or replaced_at is null"), rates
    )


def _add_pushdown_barrier(df: DataFrame, col_name: str) -> DataFrame:
    """Block predicate pushdown on a column without changing any rows.

    Spark inlines a column's expression into each filter on it. A few copies of the pay date
    expression make the generated code too large for the JVM to compile. Filters on an explode's
    output are not pushed below it, so they read the computed value instead.
    """
    return df.withColumn(col_name, F.explode(F.array(col_name)))


def _choose_money_conversions(versions: DataFrame) -> tuple[_Conversion, _Conversion]:
    """Return converters to and from cents for faster sums, or no-ops if a long could overflow."""
    (abs_total,) = versions.agg(sum_money(F.abs("credited_amount"))).first()
    return (to_cents, from_cents) if abs_total * 100 < 2**63 else (column, column)


def _compute_daily_running_totals(sales: DataFrame, year: int) -> DataFrame:
    """Return one row per recruiter and invoice date, with `running_totals` as of each of 24 runs.

    `total_runs` is a bitmask of the runs whose total differs from the previous run's.
    """
    run_dates = pay_dates_in_year(year)
    group_keys = ["recruiter_name", "inv_date"]
    run_cols = [f"run_{index}" for index in range(_RUNS_PER_YEAR)]
    daily_sales = sales.groupBy(*group_keys).agg(
        *(
            F.sum(F.when(_is_valid_at(run_dates[index]), F.col("amount"))).alias(name)
            for index, name in enumerate(run_cols)
        )
    )
    change_bits = (
        f"if({run_cols[n]} <=> {run_cols[n - 1]}, 0, {1 << n})"
        for n in range(1, _RUNS_PER_YEAR)
    )
    totals = with_windowed_totals(
        daily_sales, ["recruiter_name"], "inv_date", {name: name for name in run_cols}
    )
    return totals.select(
        *group_keys,
        F.array(*run_cols).alias("running_totals"),
        F.expr(" | ".join(change_bits)).alias("total_runs"),
    )


def _with_earliest_due_run(
    daily_totals: DataFrame, relationships: DataFrame, year: int
) -> DataFrame:
    """Keep dates whose credits may be due in the year and add the earliest run they could be due."""
    holds = relationships.groupBy(
        F.col("primary_recruiter_name").alias("recruiter_name")
    ).agg(
        F.min(F.zeroifnull("commission_hold_days")).alias("shortest"),
        F.max("commission_hold_days").alias("longest"),
        F.min("effective_from").alias("ruled_from"),
    )
    # No hold applies before the first rule takes effect.
    min_hold = F.expr("least(shortest, 0)")
    max_hold = F.expr("greatest(longest, 0)")
    hold_days = F.when(F.expr("inv_date >= ruled_from"), F.col("shortest")).otherwise(
        min_hold
    )
    # With a null hold end date, the pay date depends only on the receipt, which can be in any run.
    min_end = shift_date("inv_date", min_hold)
    max_end = shift_date("inv_date", max_hold)
    earliest_due = F.when(
        min_end.isNotNull() & max_end.isNotNull(), F.date_add("inv_date", hold_days)
    )
    joined = daily_totals.join(holds, "recruiter_name", "left").withColumn(
        "earliest", earliest_due
    )
    return (
        _add_pushdown_barrier(joined, "earliest")
        .filter(is_null_or_on_or_before("earliest", date(year, 12, 31)))
        .select(*daily_totals.columns, _run_index("earliest", year).alias("first_due"))
    )


def _build_threshold_bonus_spans(
    versions: DataFrame, plans: DataFrame, year: int
) -> DataFrame:
    """Compute each recruiter's sales bonuses once per span of runs, as of the span's last run.

    New sales cannot change when a threshold was reached, so a span ends only when a plan version
    or a change to sales dated in an earlier cycle becomes visible.
    """
    plans = plans.withColumnRenamed("employee_name", "recruiter_name")
    plans = plans.dropna(subset=["recruiter_name", "bonus_threshold"])
    changes = versions.select(
        "recruiter_name",
        "inv_date",
        F.explode(F.array(*_VALIDITY_COLUMNS)).alias("run"),
    )
    span_boundaries = [
        changes.filter(pay_date("inv_date") < F.col("run")),
        plans.select(
            "recruiter_name", _first_visible_run("effective_from", year).alias("run")
        ),
    ]
    spans = (
        union_by_name(span_boundaries)
        .filter(F.year("run") == year)
        .groupBy("recruiter_name")
        .agg(F.sort_array(F.collect_set("run")).alias("runs"))
        .select("*", F.posexplode("runs").alias("place", "first_run"))
        .selectExpr("recruiter_name", "first_run", "get(runs, place + 1) as next_run")
    )
    runs_before_next_span = F.filter(
        pay_dates_in_year(year), lambda run: run < F.col("next_run")
    )
    last_run = F.coalesce(F.array_max(runs_before_next_span), F.lit(date(year, 12, 31)))
    spans = materialize(spans.withColumn("last_run", last_run), "bonus_spans")

    run = F.col("last_run")
    is_visible_sale = _is_valid_at(run) & (F.col("inv_date") <= run)
    has_plan_started = is_null_or_on_or_before("effective_from", run) & (
        F.col("bonus_start_date") <= run
    )
    bonuses = threshold_bonuses(
        lookup_join(versions, spans, ["recruiter_name"], is_visible_sale, how="inner"),
        lookup_join(plans, spans, ["recruiter_name"], has_plan_started, how="inner"),
        ["first_run", "next_run"],
    )
    return bonuses.withColumnsRenamed(
        {"first_run": "known_from", "next_run": "replaced_at"}
    )


def _clip_spans_to_due_runs(events: DataFrame, year: int) -> DataFrame:
    """Clip each span to the year's runs on or after its payout's due date.

    For commissions, `inv_date` is the date used to look up the applicable rules.
    """
    return (
        events.dropna(subset="date_paid")
        .withColumn("known_from", F.greatest("known_from", "date_paid"))
        .filter((F.year("known_from") == year) & _is_valid_at(F.col("known_from")))
        .selectExpr(
            *_VALIDITY_COLUMNS,
            "payout_type",
            "recruiter_name",
            "rule_day as inv_date",
            "credited_amount",
            "commission_amount",
            "bonus_amount",
            "date_paid",
        )
    )


def _net_draws_per_run(ledger: DataFrame, draws: DataFrame, year: int) -> DataFrame:
    """Recompute year-to-date draw netting as of each run, giving at most 300 rows per recruiter."""
    run_dates = pay_dates_in_year(year)
    run_date = F.col("run_date")
    # Only the latest draw per start cycle is kept, so a window partition has at most 24 rows.
    started_draws = (
        draws.withColumn("run_date", F.explode(run_dates))
        .withColumn(
            "starts",
            _first_visible_run(F.coalesce("draw_start_date", "effective_from"), year),
        )
        .filter(
            is_null_or_on_or_before("effective_from", run_date)
            & (F.col("starts") <= run_date)
        )
    )
    newer_draws_window = (
        Window.partitionBy("run_date", "recruiter_name")
        .orderBy("effective_from", "source_order")
        .rowsBetween(1, Window.unboundedFollowing)
    )
    end_date = F.least(
        "draw_end_date",
        run_date,
        F.date_sub(F.min("starts").over(newer_draws_window), 1),
    )
    latest_per_cycle = latest_draws(started_draws, ["run_date", "starts"])
    agreements = latest_per_cycle.withColumn("draw_end_date", end_date)

    earnings = ledger.groupBy("recruiter_name", "date_paid", *_VALIDITY_COLUMNS).agg(
        F.sum(F.coalesce("commission_amount", "bonus_amount")).alias(
            "commission_amount"
        ),
        F.lit(None).alias("bonus_amount"),
    )
    # Filter to earnings that a draw may cover before exploding them per run.
    draw_ranges = draws.groupBy(F.col("employee_name").alias("recruiter_name")).agg(
        F.min("draw_start_date").alias("first_day"),
        F.max(F.coalesce("draw_end_date", F.lit(date(year, 12, 31)))).alias("last_day"),
    )
    is_covered = F.expr("date_paid between first_day and last_day")
    earnings = lookup_join(
        earnings, draw_ranges, ["recruiter_name"], is_covered, how="semi"
    )
    netting = apply_draw_netting(
        explode_by_close_date(earnings, run_dates, "run_date"),
        agreements,
        year,
        ["run_date"],
    )
    return netting.withColumns(
        {"known_from": run_date, "replaced_at": pay_date(F.date_add(run_date, 1))}
    )


def _book_corrections(items: DataFrame, year: int) -> DataFrame:
    """Book each amount in the first run of its span and reverse it in the run after the span."""
    entries = items.selectExpr(
        "recruiter_name",
        "pay_date as due",
        "stack(2, known_from, amount, replaced_at, -amount) as (pay_date, amount)",
    )
    run_totals = (
        entries.filter(F.year("pay_date") == year)
        .groupBy("recruiter_name", "pay_date")
        .agg(
            sum_money("amount", F.expr("due = pay_date")).alias("regular_pay"),
            sum_money("amount", F.expr("due < pay_date")).alias("true_up"),
        )
        .filter("regular_pay != 0 or true_up != 0")
    )
    true_up = F.col("true_up")
    true_up_type = F.when(true_up > 0, "catch_up").when(true_up < 0, "clawback")
    net_pay = (F.col("regular_pay") + true_up).cast(MONEY_TYPE)
    runs = run_totals.withColumns({"true_up_type": true_up_type, "net_pay": net_pay})
    return with_windowed_totals(
        runs, ["recruiter_name"], "pay_date", {"paid_to_date": "net_pay"}
    )
