"""Audits across the four manually maintained plan sheets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitbook.functions.dates import (
    is_null_or_on_or_before,
    count_pay_dates_between,
    to_day,
)
from splitbook.functions.money import sum_money
from splitbook.functions.text import normalize_text, has_text, matching_condition_names
from splitbook.models.credits import recruiter_totals
from splitbook.operators.joins import lookup_join, union_by_name
from splitbook.operators.running import with_windowed_totals
from splitbook.operators.versions import validity_periods
from splitbook.periods import AS_OF
from splitbook.plans.inputs import PLAN_SHEETS, read_credits, read_plan_rows
from splitbook.sources.tables import read_source
from splitbook.sources.workspace import materialize


def audit_plan_rows(spark: SparkSession, source: str) -> DataFrame:
    """Validate plan rows and return one row for each `issue` found.

    Payout jobs silently skip invalid rows or apply them as entered.
    """
    rate = F.coalesce("commission_percentage", "commission_rate")
    has_period = F.col("source_table").isin("config_bonus", "config_draw")
    start_date = F.coalesce("bonus_start_date", "draw_start_date")
    has_secondary = has_text("secondary_employee_name")
    needs_rate = has_secondary | (F.col("source_table") == "config_commission")
    issues = {
        "no_name": ~has_text("employee_name"),
        "no_effective_date": F.isnull("effective_from"),
        "no_start_date": has_period & start_date.isNull(),
        "ends_before_start": F.coalesce("bonus_end_date", "draw_end_date") < start_date,
        "no_amount": has_period & F.coalesce("bonus_amount", "draw_amount").isNull(),
        "negative_amount": F.least(
            "bonus_amount", "draw_amount", "draw_max", "balance_owed"
        )
        < 0,
        "debt_above_cap": F.col("balance_owed") > F.col("draw_max"),
        "empty_range": F.col("higher_amount") <= F.zeroifnull("lower_amount"),
        "no_rate": needs_rate & rate.isNull(),
        "rate_out_of_range": ~rate.between(0, 1),
        "negative_hold": F.col("commission_hold_days") < 0,
        "own_secondary": has_secondary
        & F.expr("secondary_employee_name = employee_name"),
    }
    return read_plan_rows(spark, source).select(
        "source_table",
        "source_order",
        "employee_name",
        F.explode(matching_condition_names(issues)).alias("issue"),
    )


def build_employee_directory(
    spark: SparkSession, source: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return all employees in the plan sheets, including secondaries, with their email on `as_of`.

    Uses the lowercased, trimmed email with the latest effective date on or before `as_of`. Ties
    resolve to the last in code point order. Later rows are counted, but their emails are ignored.
    `distinct_emails` > 1 suggests a typo or two people sharing a name. `names_with_email` > 1
    suggests one person whose plans are entered under different spellings.
    """
    rows = read_plan_rows(spark, source).selectExpr(
        "effective_from",
        "stack(2, source_table, employee_name, employee_email, 'secondary',"
        " secondary_employee_name, secondary__employee_email) as (place, employee_name, email)",
    )
    count_filters = {
        f"{origin}_rows": F.col("place") == origin
        for origin in (*PLAN_SHEETS, "secondary")
    }
    email = F.when(
        is_null_or_on_or_before("effective_from", as_of),
        F.nullif(normalize_text("email"), F.lit("")),
    )
    employee_emails = (
        rows.filter(has_text("employee_name"))
        .groupBy("employee_name", email.alias("email"))
        .agg(
            F.max("effective_from").alias("last_used"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_filters.items()
            ),
        )
    )
    latest = F.max(F.when(F.isnotnull("email"), F.struct("last_used", "email")))
    employees = employee_emails.groupBy("employee_name").agg(
        *(F.sum(name).alias(name) for name in count_filters),
        latest["email"].alias("employee_email"),
        F.count("email").alias("distinct_emails"),
    )
    employees = materialize(employees, "employees")
    names_per_email = employees.groupBy("employee_email").agg(
        F.count("employee_email").alias("names_with_email")
    )
    return lookup_join(employees, names_per_email, ["employee_email"])


def audit_backdated_plans(spark: SparkSession, source: str) -> DataFrame:
    """Return plan versions entered after their effective date, with the activity they missed.

    A version's entry date is the earliest log entry for any of its rows. The missed period runs
    from its effective date until it was entered or superseded, whichever is first. The result
    counts the payroll runs and the employee's credits invoiced in that period, across all years.
    """
    logs = union_by_name(
        read_source(spark, source, f"{sheet}_log").withColumn(
            "source_table", F.lit(sheet)
        )
        for sheet in PLAN_SHEETS
    )
    rows = read_plan_rows(spark, source).join(
        logs, ["source_table", "source_order"], "left"
    )
    entered_on = to_day(F.min("entered_at")).alias("entered_on")
    backdated = (
        validity_periods(rows, ["source_table", "employee_name"], entered_on)
        .filter("entered_on > effective_from")
        .withColumn(
            "missed_through", F.least(F.date_sub("entered_on", 1), "valid_through")
        )
        .drop("row_count", "valid_through")
    )
    # Period sales are the running total at the end minus the running total before the start. This
    # avoids joining versions to sales and limits the window to a few rows per employee and date.
    boundaries = backdated.selectExpr(
        "*", "stack(2, -1, effective_from - 1, 1, missed_through) as (sign, inv_date)"
    )
    daily = recruiter_totals(read_credits(spark, source), "inv_date")
    timeline = union_by_name(
        [boundaries, daily.withColumnRenamed("recruiter_name", "employee_name")]
    )
    running_totals = {"invoices": "invoice_count", "credited": "credited_total"}
    return (
        with_windowed_totals(timeline, ["employee_name"], "inv_date", running_totals)
        .dropna(subset="sign")
        .withColumn(
            "runs_missed", count_pay_dates_between("effective_from", "missed_through")
        )
        .groupBy(*backdated.columns, "runs_missed")
        .agg(
            F.zeroifnull(F.expr("sum(sign * invoices)")).alias("invoice_count"),
            sum_money(F.expr("sign * credited")).alias("credited_total"),
        )
    )
