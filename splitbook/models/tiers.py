"""Tiered commission rates.

A schedule is the set of an employee's tiers that share an effective date. A tier covers sales from
its inclusive lower bound (null means 0) to its exclusive upper bound (null means unbounded). The
sheet is maintained manually, so tiers can have gaps and overlaps. Where tiers overlap, the highest
lower bound takes precedence, with ties broken by the latest entry.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitbook.functions.money import (
    MONEY_TYPE,
    apply_rate,
    from_cents,
    round_money,
    to_cents,
)
from splitbook.operators.latest import latest_per_key
from splitbook.operators.ordered import with_window_columns
from splitbook.operators.ranges import PAGE_SIZE, RangeIndex, flatten_ranges
from splitbook.operators.skew import max_group_size
from splitbook.operators.versions import join_effective_config
from splitbook.sources.schemas import AMOUNT
from splitbook.sources.workspace import materialize

SCHEDULE_KEY = ("recruiter_name", "effective_from")
TIER_PRECEDENCE = ("lower_amount", "source_order")


def tier_ranges(tiers: DataFrame) -> DataFrame:
    """Return the tiers with a non-null schedule key, defaulting null lower bounds to 0."""
    renamed = tiers.withColumnRenamed("employee_name", "recruiter_name")
    return renamed.dropna(subset=SCHEDULE_KEY).fillna(0, subset="lower_amount")


def tier_contains(sales_col: str) -> Column:
    """Return a predicate for rows of `tier_ranges` whose range contains `sales_col`."""
    return F.expr(
        f"lower_amount <= {sales_col} and (higher_amount is null or {sales_col} < higher_amount)"
    )


class RateTable:
    """Commission rate lookup, with each schedule flattened into contiguous, non-overlapping bands.

    A band covers [`band_from`, `band_to`), where null means unbounded, and carries the tier with
    the highest precedence, or null in a gap. `earned_below` is the cumulative commission below the
    band. Resolving overlaps once per schedule prevents fan-out when credits are joined to bands.
    """

    def __init__(self, tiers: DataFrame) -> None:
        self._tiers = tier_ranges(tiers)
        self._most_rows = max_tiers = max_group_size(self._tiers, ["recruiter_name"])
        if max_tiers > PAGE_SIZE:
            # Only the latest row per range can apply, and deduplicating usually leaves few rows.
            dedup_keys = [*SCHEDULE_KEY, "lower_amount", "higher_amount"]
            deduplicated = latest_per_key(self._tiers, dedup_keys, ["source_order"])
            self._tiers = materialize(deduplicated, "distinct_tiers")
            max_tiers = max_group_size(self._tiers, SCHEDULE_KEY)
        max_bands = 2 * max_tiers + 1
        bands = _bands(_resolve_tier_overlaps(self._tiers, max_tiers), max_bands)
        self._bands = RangeIndex(bands, SCHEDULE_KEY, "band_from", "band_to", max_bands)

    def schedules(self) -> DataFrame:
        """Return the recruiter and effective date of every schedule, without deduplicating."""
        return self._tiers.select(*SCHEDULE_KEY)

    def with_schedule(self, credits: DataFrame) -> DataFrame:
        """Add `effective_from` for the recruiter's schedule as of the invoice date, or null."""
        return join_effective_config(
            credits,
            self._tiers,
            "recruiter_name",
            "inv_date",
            most_per_key=self._most_rows,
        )

    def with_band(self, credits: DataFrame, sales_col: str) -> DataFrame:
        """Join the output of `with_schedule` to the band that contains `sales_col`."""
        within_lower_bound = F.expr(f"band_from is null or band_from <= {sales_col}")
        within_upper_bound = F.expr(f"band_to is null or {sales_col} < band_to")
        return self._bands.find(credits, within_lower_bound & within_upper_bound)


def _resolve_tier_overlaps(tiers: DataFrame, max_tiers: int) -> DataFrame:
    ranges = tiers.select(
        *SCHEDULE_KEY,
        to_cents("lower_amount").alias("low"),
        to_cents("higher_amount").alias("high"),
        F.struct(*TIER_PRECEDENCE, "commission_tier", "commission_percentage").alias(
            "offer"
        ),
    )
    return flatten_ranges(ranges, SCHEDULE_KEY, max_tiers).select(
        *SCHEDULE_KEY,
        from_cents("low").cast(AMOUNT).alias("band_from"),
        "offer.commission_tier",
        "offer.commission_percentage",
    )


def _bands(resolved_tiers: DataFrame, max_bands: int) -> DataFrame:
    order_by = ["band_from"]
    with_next = with_window_columns(
        resolved_tiers,
        SCHEDULE_KEY,
        order_by,
        following=order_by,
        most_per_key=max_bands,
    )
    bands = with_next.withColumn("band_to", F.col("following.band_from")).drop(
        "following"
    )
    totals = {"earned_below": _commission_in_band("band_to")}
    with_totals = with_window_columns(
        bands, SCHEDULE_KEY, order_by, totals_before=totals, most_per_key=max_bands
    )
    return with_totals.withColumn(
        "earned_below", F.col("earned_below").cast("decimal(36,8)")
    )


def flat_commission(credits: DataFrame, rates: RateTable) -> DataFrame:
    """Compute commission on each credit's full amount at the tier rate for `running_credited`.

    Credits with no matching schedule, tier or rate are kept with a null `commission_amount`.
    """
    return apply_flat_rate(rates.with_schedule(credits), rates)


def apply_flat_rate(credits: DataFrame, rates: RateTable) -> DataFrame:
    """Compute `flat_commission` for credits that already have their schedule's `effective_from`."""
    with_rates = rates.with_band(credits, "running_credited")
    commission = round_money(apply_rate("credited_amount", "commission_percentage"))
    return with_rates.drop("band_from", "band_to", "earned_below").withColumn(
        "commission_amount", commission
    )


def marginal_commission(credits: DataFrame, rates: RateTable) -> DataFrame:
    """Compute commission by applying each tier's rate to the portion of a credit in that tier.

    A credit moves its recruiter's sales from `sales_before` to `sales_after`. Its commission is the
    difference in cumulative commission between the two, or null if there is no schedule.
    Scans `credits` more than once, so materialize it first.
    """
    with_totals = with_window_columns(
        credits,
        ["recruiter_name"],
        ["inv_date", "source_order"],
        totals_before={"credits_before": F.lit(1), "sales_before": "credited_amount"},
    )
    with_sales_range = with_totals.withColumns(
        {
            "commission_number": F.col("credits_before") + 1,
            "sales_after": F.expr("sales_before + credited_amount").cast(MONEY_TYPE),
        }
    )
    with_schedules = rates.with_schedule(with_sales_range.drop("credits_before"))
    # Unpivot both levels and join once: Spark can't split a hot key across two similar joins in a row.
    unpivot_expr = (
        "stack(2, false, sales_before, true, sales_after) as (is_after, level)"
    )
    cumulative_commission = F.col("earned_below") + F.zeroifnull(
        _commission_in_band("level")
    )
    commission = round_money(
        F.sum(
            F.when(F.col("is_after"), cumulative_commission).otherwise(
                -cumulative_commission
            )
        )
    )
    with_bands = rates.with_band(with_schedules.selectExpr("*", unpivot_expr), "level")
    return with_bands.groupBy(*with_schedules.columns).agg(
        commission.alias("commission_amount")
    )


def _commission_in_band(sales_col: str) -> Column:
    return apply_rate(F.col(sales_col) - F.col("band_from"), "commission_percentage")
