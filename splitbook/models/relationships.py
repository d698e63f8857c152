"""Hold periods, overrides and the recruiter hierarchy, derived from the relationship sheet.

All functions expect the cleaned sheet. A version is the set of rows sharing a primary recruiter and
effective date, and it fully replaces earlier versions.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitbook.functions.dates import shift_date
from splitbook.functions.money import apply_rate, round_money
from splitbook.functions.text import has_text
from splitbook.operators.joins import lookup_join, union_by_name
from splitbook.operators.latest import latest_per_key
from splitbook.operators.skew import max_group_size
from splitbook.operators.versions import join_effective_config, rows_as_of

_VERSION = ("recruiter_name", "effective_from")


def latest_relationships(relationships: DataFrame) -> DataFrame:
    """Deduplicate to one row per primary recruiter, keeping the last row of the latest version."""
    return latest_per_key(
        relationships, ["primary_recruiter_name"], ["effective_from", "source_order"]
    )


def with_hold_period(credits: DataFrame, relationships: DataFrame) -> DataFrame:
    """Add `hold_days` and `guarantee_period_end`, the date until which a commission is withheld.

    Uses the longest hold in the version effective on the invoice date, defaulting to zero days.
    """
    max_hold_days = F.max("commission_hold_days").alias("hold_days")
    rules = _rename_primary_recruiter(relationships)
    joined = join_effective_config(
        credits, rules, "recruiter_name", "inv_date", max_hold_days
    )
    return _with_guarantee_period_end(joined.drop("effective_from"))


def with_hold_and_schedule(
    credits: DataFrame,
    relationships: DataFrame,
    schedules: DataFrame,
    as_of_col: str = "inv_date",
) -> DataFrame:
    """Add the hold period and the schedule's `effective_from` with one as-of join on `as_of_col`.

    Versions from both sheets are merged into a timeline with one row per recruiter and date.
    """
    rules = _rename_primary_recruiter(relationships).select(
        *_VERSION, "commission_hold_days"
    )
    changes = union_by_name(
        [rules, schedules.withColumn("schedule", F.col("effective_from"))]
    )
    changes = changes.dropna(subset=_VERSION)
    hold_days = F.when(
        F.bool_or(F.isnull("schedule")), F.zeroifnull(F.max("commission_hold_days"))
    )
    window = Window.partitionBy("recruiter_name").orderBy("effective_from")
    config_cols = ("hold_days", "schedule")
    timeline = (
        changes.groupBy(*_VERSION)
        .agg(hold_days.alias("hold_days"), F.max("schedule").alias("schedule"))
        .withColumns(
            {name: F.last(name, ignorenulls=True).over(window) for name in config_cols}
        )
    )
    joined = join_effective_config(
        credits,
        timeline,
        "recruiter_name",
        as_of_col,
        *(F.max(name).alias(name) for name in config_cols),
        most_per_key=max_group_size(changes, ["recruiter_name"]),
    )
    with_schedule = joined.drop("effective_from").withColumnRenamed(
        "schedule", "effective_from"
    )
    return _with_guarantee_period_end(with_schedule)


def compute_overrides(credits: DataFrame, relationships: DataFrame) -> DataFrame:
    """Compute `override_amount`, with one row per credit and eligible secondary recruiter.

    Overrides apply only to the primary recruiter's own sales and do not cascade up the hierarchy.
    """
    rules = _rename_primary_recruiter(relationships)
    rates = latest_per_key(
        rules.filter(_has_secondary_recruiter() & F.col("commission_rate").isNotNull()),
        [*_VERSION, "secondary_recruiter_name"],
        ["source_order"],
    ).select(*_VERSION, "secondary_recruiter_name", "commission_rate")
    # Use all rules: a version without a secondary recruiter still supersedes the previous one.
    with_version = join_effective_config(credits, rules, "recruiter_name", "inv_date")
    with_rates = lookup_join(
        with_version.dropna(subset="effective_from"), rates, _VERSION, how="inner"
    )
    return with_rates.drop("effective_from").withColumn(
        "override_amount", round_money(apply_rate("credited_amount", "commission_rate"))
    )


def upline_links(relationships: DataFrame, as_of: date) -> DataFrame:
    """Return `recruiter_name` to `upline_name` links effective on `as_of`, regardless of rate."""
    rules = rows_as_of(
        _rename_primary_recruiter(relationships), "recruiter_name", F.lit(as_of)
    )
    links = rules.filter(has_text("recruiter_name") & _has_secondary_recruiter())
    return links.selectExpr("recruiter_name", "secondary_recruiter_name as upline_name")


def _with_guarantee_period_end(credits: DataFrame) -> DataFrame:
    end_date = shift_date("inv_date", "hold_days")
    return credits.fillna(0, subset="hold_days").withColumn(
        "guarantee_period_end", end_date
    )


def _rename_primary_recruiter(relationships: DataFrame) -> DataFrame:
    return relationships.withColumnRenamed("primary_recruiter_name", "recruiter_name")


def _has_secondary_recruiter() -> Column:
    secondary = F.col("secondary_recruiter_name")
    return has_text(secondary) & (secondary != F.col("recruiter_name"))
