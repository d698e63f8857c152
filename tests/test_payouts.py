"""Tests for commissions, bonuses, draws and payroll, using hand-calculated cases."""

from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from splitbook.definitions import get_definition_sql
from splitbook.functions.dates import pay_dates_in_year
from splitbook.operators.checks import DataQualityError
from splitbook.operators.ranges import PAGE_SIZE
from splitbook.operators.targets import MAX_DIRECT_JOIN_PERIODS
from splitbook.plans.payouts import ledger
from splitbook.plans.payouts.bonuses import (
    activity_bonus,
    bonus_plan_progress,
    threshold_bonus,
)
from splitbook.plans.payouts.commissions import (
    compute_commission_pay_dates,
    compute_secondary_overrides,
    tiered_commission_flat,
    tiered_commission_marginal,
)
from splitbook.plans.payouts.payroll import compute_draw_netting, payroll_register
from splitbook.plans.payouts.true_up import compute_payroll_true_up
from splitbook.sources.schemas import DATE_COLUMN_BY_SHEET
from splitbook.sources.tables import read_table
from tests.hostile import generate_adversarial_sheets
from tests.support import (
    assert_tables_equal,
    data_folder,
    deal,
    draw,
    activity_row,
    plan,
    receipt,
    recording_intermediates,
    rule,
    run_sql,
    make_sheet_table,
    format_rows,
    tier,
    write_sheets,
)

TEN_PERCENT_TIERS = [tier(None, None, "0.1")]


def test_tiered_commission_handles_gaps_and_overlaps(spark, sheets):
    source = sheets(
        form_response=[
            deal("A", "600", "2026-01-10"),
            deal("B", "600", "2026-01-11"),
            deal("C", "1300", "2026-01-12"),
            deal("D", "1000", "2026-01-13"),
            deal("E", "-2600", "2026-01-14"),
        ],
        config_commission=[
            tier(None, "1000", "0.1"),
            tier("1500", None, "0.2"),
            tier("2000", "3000", "0.9"),
            tier("2000", "3000", "0.5"),
        ],
    )
    flat_df = tiered_commission_flat(spark, source)
    assert format_rows(
        flat_df, "job_order_number", "running_credited", "commission_amount"
    ) == [
        "A | 600.00 | 60.00",
        "B | 1200.00 | None",
        "C | 2500.00 | 650.00",
        "D | 3500.00 | 200.00",
        "E | 900.00 | -260.00",
    ]
    marginal_df = tiered_commission_marginal(spark, source)
    assert format_rows(marginal_df, "job_order_number", "commission_amount") == [
        "A | 60.00",
        "B | 40.00",
        "C | 350.00",
        "D | 350.00",
        "E | -710.00",
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", [tiered_commission_flat, tiered_commission_marginal])
def test_commission_matches_sql_with_many_tiers_and_versions(spark, sheets, job):
    tier_count = PAGE_SIZE + 20
    days = [str(date(2026, 1, 1) + timedelta(n)) for n in range(tier_count + 70)]
    overlapping_tiers = [
        tier(n * 370 % 40000, n * 370 % 40000 + n % 11 * 290, f"0.{n:03}")
        for n in range(tier_count)
    ]
    daily_versions = [
        tier(0, None, f"0.{n:03}", effective_from=day)
        for n, day in enumerate(days[70:])
    ]
    source = sheets(
        form_response=[deal(day, n % 7 * 300 - 350, day) for n, day in enumerate(days)],
        config_commission=overlapping_tiers + overlapping_tiers[:30] + daily_versions,
    )
    assert_tables_equal(
        job(spark, source), run_sql(get_definition_sql(job.__name__), source)
    )


def test_commission_is_paid_after_hold_period_and_client_payment(spark, sheets):
    source = sheets(
        form_response=[
            deal("early"),
            deal("late"),
            deal("new", day="2026-03-01"),
            deal(None),
        ],
        config_commission_relationship=[
            rule("Ana", commission_hold_days=5),
            rule("Ana", commission_hold_days=90),
            rule("Ana", effective_from="2026-03-01"),
        ],
        form_payment=[
            receipt("early", "2026-02-01"),
            receipt("late", "2026-04-01"),
            receipt("late", "2026-05-15 23:00:00"),
            receipt("late", "2026-09-01", "Ben"),
            receipt(None, "2026-12-01"),
        ],
    )
    columns = ("job_order_number", "guarantee_period_end", "date_paid")
    assert format_rows(compute_commission_pay_dates(spark, source), *columns) == [
        "None | 2026-04-10 | 2026-04-15",
        "early | 2026-04-10 | 2026-04-15",
        "late | 2026-04-10 | 2026-05-15",
        "new | 2026-03-01 | 2026-03-15",
    ]


def test_override_applies_one_level_up_while_rule_is_effective(spark, sheets):
    source = sheets(
        form_response=[deal("A"), deal("B", day="2026-06-01")],
        config_commission_relationship=[
            rule("Ana", secondary_employee_name="Ben", commission_rate="0.01"),
            rule("Ana", secondary_employee_name="Ben", commission_rate="0.02"),
            rule("Ana", secondary_employee_name="Ana", commission_rate="0.5"),
            rule("Ana", effective_from="2026-06-01"),
            rule("Ben", secondary_employee_name="Cy", commission_rate="0.5"),
        ],
    )
    columns = ("job_order_number", "secondary_recruiter_name", "override_amount")
    assert format_rows(compute_secondary_overrides(spark, source), *columns) == [
        "A | Ben | 20.00"
    ]


def test_each_bonus_is_paid_once(spark, sheets):
    source = sheets(
        form_response=[
            deal("A", "900", "2026-01-10"),
            deal("B", "200", "2026-01-20"),
            deal("C", "-500", "2026-02-01"),
            deal("D", "800", "2026-08-01"),
        ],
        form_activity=[activity_row("Ana, Ana ,Ben", "2026-02-10")] * 2,
        config_bonus=[
            plan(None, "50"),
            plan(None, "70", effective_from="2026-02-02"),
            plan("1000", "300"),
            plan("1200", "400", bonus_plan="Stretch", bonus_end_date="2026-07-10"),
        ],
    )
    columns = ("recruiter_name", "bonus_amount", "pay_date")
    assert format_rows(activity_bonus(spark, source), *columns) == [
        "Ana | 50.00 | 2026-02-28"
    ]
    assert format_rows(threshold_bonus(spark, source), *columns, "sales_at_reach") == [
        "Ana | 300.00 | 2026-01-31 | 1100.00"
    ]
    progress_df = bonus_plan_progress(spark, source)
    assert format_rows(
        progress_df, "bonus_plan", "sales_to_date", "sales_needed", "days_left"
    ) == [
        "Plan | 600.00 | 0.00 | None",
        "Stretch | 600.00 | 600.00 | 10",
    ]


def test_bonus_progress_uses_effective_plan_version(spark, sheets):
    source = sheets(
        form_response=[deal("A", "600")],
        config_bonus=[
            plan("700", "10"),
            plan("1000", "20", effective_from="2026-06-30"),
            plan("500", "30", effective_from="2026-07-01"),
            plan("500", "40", bonus_plan="Not yet agreed", effective_from="2026-07-01"),
            plan("900", "50", bonus_plan="Undated", effective_from=None),
        ],
    )
    progress_df = bonus_plan_progress(spark, source).select(
        "bonus_amount", "sales_needed"
    )
    assert format_rows(progress_df) == ["20.00 | 400.00", "50.00 | 300.00"]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", [threshold_bonus, bonus_plan_progress])
def test_bonus_matches_sql_with_many_plans(spark, sheets, job):
    days = [str(date(2026, 1, 1) + timedelta(n)) for n in range(250)]
    plans = [
        plan(
            n * 130 % 9000,
            "100",
            bonus_plan=f"Plan {n}",
            bonus_start_date=days[n * 7 % 190],
            bonus_end_date=days[n * 11 % 250] if n % 2 else None,
        )
        for n in range(4 * MAX_DIRECT_JOIN_PERIODS)
    ]
    deals = [
        deal(day, f"{n * n % 13 * 150 - 800}.25", day) for n, day in enumerate(days)
    ]
    source = sheets(form_response=deals, config_bonus=plans)
    assert_tables_equal(
        job(spark, source), run_sql(get_definition_sql(job.__name__), source)
    )


def test_draw_is_advanced_up_to_cap_then_repaid(spark, sheets):
    source = sheets(
        form_response=[
            deal("A", "2000", "2026-02-20"),
            deal("B", "5000", "2026-03-01"),
        ],
        config_commission=TEN_PERCENT_TIERS,
        config_draw=[
            draw(draw_end_date="2026-03-15", draw_max="180", balance_owed="20")
        ],
    )
    assert format_rows(
        compute_draw_netting(spark, source), "pay_date", "closing_balance", "net_pay"
    ) == [
        "2026-01-15 | 120.00 | 100.00",
        "2026-01-31 | 180.00 | 60.00",
        "2026-02-15 | 180.00 | 0.00",
        "2026-02-28 | 80.00 | 100.00",
        "2026-03-15 | 0.00 | 420.00",
    ]


def test_payroll_partitions_by_pay_date_and_quarantines_unpayable_commissions(
    spark, sheets, target
):
    def run_payroll(*deals):
        source = sheets(form_response=deals, config_commission=TEN_PERCENT_TIERS)
        return format_rows(
            payroll_register(spark, source, target=target), "pay_date", "net_pay"
        )

    assert run_payroll(deal("A"), deal("undated", day=None)) == ["2026-01-15 | 100.00"]
    assert format_rows(
        read_table(spark, target, "payroll_review"), "job_order_number"
    ) == ["undated"]
    assert run_payroll(deal("A", day="2026-02-16")) == ["2026-02-28 | 100.00"]
    partition_dirs = Path(target, "payroll_register.parquet").glob("pay_date=*")
    assert [path.name for path in partition_dirs] == ["pay_date=2026-02-28"]


def test_ledger_with_duplicate_events_does_not_overwrite_table(
    spark, sheets, target, monkeypatch
):
    ledger.payout_ledger(spark, sheets(form_response=[deal("good")]), target=target)
    original_read_payouts = ledger.read_payouts

    def read_duplicated_payouts(*args):
        events_df = original_read_payouts(*args)
        return events_df.union(events_df)

    monkeypatch.setattr(ledger, "read_payouts", read_duplicated_payouts)
    with pytest.raises(DataQualityError, match="occurs once"):
        ledger.payout_ledger(spark, sheets(form_response=[deal("A")]), target=target)
    assert format_rows(
        read_table(spark, target, "payout_ledger"), "job_order_number"
    ) == ["good"]


def test_report_arithmetic_check_flags_cent_level_mismatches(spark):
    report_df = spark.sql("""
        values ('sound', 20000.03, 0.5, 10000.01, 0.1, 1000.00),
               ('bonus', null, null, null, null, null),
               ('wrong sales', 20000.03, 0.5, 10000.04, 0.1, 1000.00),
               ('wrong commission', 20000.03, 0.5, 10000.01, 0.1, 1000.01)
        as lines (name, invoice_amount, deal_split_percent, commissionable_sales, comm_percent,
                  commission_amount)
        """)
    violations_df = report_df.filter(ledger.violates_report_arithmetic())
    assert format_rows(violations_df, "name") == ["wrong commission", "wrong sales"]


def test_late_corrections_are_booked_in_next_payroll_run(spark, sheets):
    source = sheets(
        form_response=[
            deal("A", "1000"),
            deal("A", "1500", form_timestamp="2026-02-03"),
            deal("A", None, form_timestamp="2026-05-20"),
            deal("B", "300", "2026-05-20"),
        ],
        config_commission=TEN_PERCENT_TIERS,
    )
    columns = ("pay_date", "regular_pay", "true_up", "true_up_type", "paid_to_date")
    assert format_rows(compute_payroll_true_up(spark, source), *columns) == [
        "2026-01-15 | 100.00 | 0.00 | None | 100.00",
        "2026-02-15 | 0.00 | 50.00 | catch_up | 150.00",
        "2026-05-31 | 30.00 | -150.00 | clawback | 30.00",
    ]


@pytest.mark.parametrize(
    ("start", "booked"),
    [
        ("2026-09-01", "200.00 | 0.00 | 1800.00"),
        ("2026-08-01", "200.00 | 200.00 | 2000.00"),
    ],
)
def test_new_draw_restates_only_runs_in_its_date_range(spark, sheets, start, booked):
    new_draw = draw(
        draw_amount="200", draw_start_date=start, effective_from="2026-09-01"
    )
    true_up_df = compute_payroll_true_up(spark, sheets(config_draw=[draw(), new_draw]))
    september_df = true_up_df.filter("pay_date = '2026-09-15'")
    assert format_rows(september_df, "regular_pay", "true_up", "paid_to_date") == [
        booked
    ]


@pytest.mark.parametrize("fee", [1000, 999_999_999_999])
def test_replay_is_exact_for_extreme_hold_periods_and_fees(spark, sheets, fee):
    rules = [
        rule("Held", commission_hold_days=90),
        rule("Held too long", commission_hold_days=300),
        rule("Held for ever", commission_hold_days=2**31 - 1),
        rule("Paid ahead", commission_hold_days=-40),
        rule("Ruled later", commission_hold_days=90, effective_from="2026-03-11"),
    ]
    names = [row["primary_employee__name"] for row in rules]
    percentages = {
        "billing_percentage_rate": "500",
        "agreement_job_order_percentage": "200",
    }
    source = sheets(
        form_response=[
            deal(
                name,
                fee,
                "2026-03-10",
                agreement_job_order_recruiter=name,
                **percentages,
            )
            for name in names
        ],
        form_payment=[receipt(name, "2026-01-20", name) for name in names],
        config_commission=[
            tier("0", None, "0.1", employee_name=name) for name in names
        ],
        config_commission_relationship=rules,
    )
    assert format_rows(
        compute_payroll_true_up(spark, source), "pay_date", "recruiter_name", "net_pay"
    ) == [
        f"2026-01-31 | Held for ever | {fee}0000.00",
        f"2026-01-31 | Paid ahead | {fee}0000.00",
        f"2026-03-15 | Ruled later | {fee}0000.00",
        f"2026-06-15 | Held | {fee}0000.00",
    ]


def test_replaying_24_runs_materializes_less_than_twice_the_ledger_rows(spark):
    source = data_folder("sf0.001")
    with recording_intermediates(spark) as intermediates:
        compute_payroll_true_up(spark, source)
    replayed_count = sum(file.num_rows for file in intermediates["replayed_ledger"])
    assert (
        0
        < replayed_count
        < 2 * run_sql(get_definition_sql("payout_ledger"), source).num_rows
    )


def compute_prior_draw_advances(draws, register, pay_dates):
    """Yield net advances under superseded draws; the register covers only each person's latest."""
    earnings = Counter()
    for entry in register.to_pylist():
        gross_pay = entry["commission_total"] + entry["bonus_total"]
        earnings[entry["recruiter_name"], entry["pay_date"]] = gross_pay
    named_draws = [row for row in draws if row["employee_name"] is not None]
    superseded_on = {}
    named_draws.sort(
        key=lambda row: (row["effective_from"] or "", row["source_order"]), reverse=True
    )
    for row in make_sheet_table("config_draw", named_draws).to_pylist():
        name = row["employee_name"]
        start = row["draw_start_date"]
        balance = row["balance_owed"] or 0
        for pay_date in pay_dates if start and name in superseded_on else ():
            if (
                start <= pay_date <= (row["draw_end_date"] or pay_date)
                and pay_date < superseded_on[name]
            ):
                uncapped_balance = max(
                    balance + (row["draw_amount"] or 0) - earnings[name, pay_date], 0
                )
                cap = (
                    uncapped_balance
                    if row["draw_max"] is None
                    else max(row["draw_max"], balance)
                )
                advance = min(uncapped_balance, cap) - balance
                balance += advance
                yield {"recruiter_name": name, "pay_date": pay_date, "net_pay": advance}
        effective_start = start or row["effective_from"] or date.min
        superseded_on[name] = min(effective_start, superseded_on.get(name, date.max))


@pytest.mark.usefixtures("as_if_large")
def test_true_up_matches_full_recompute_on_each_pay_date(spark, tmp_path):
    sheets = generate_adversarial_sheets(seed=2)
    pay_dates = (
        spark.range(1)
        .select(F.explode(pay_dates_in_year(2026)))
        .toArrow()[0]
        .to_pylist()
    )
    expected, paid_to_date = [], Counter()
    for pay_date in pay_dates:
        snapshot = {
            sheet: [
                row
                for row in sheets[sheet]
                if (row[date_column] or "")[:10] <= str(pay_date)
            ]
            for sheet, date_column in DATE_COLUMN_BY_SHEET.items()
        }
        source = write_sheets(tmp_path / str(pay_date), **snapshot)
        register = run_sql(get_definition_sql("payroll_register"), source)
        owed_to_date, regular_pay = Counter(), Counter()
        prior_advances = compute_prior_draw_advances(
            snapshot["config_draw"], register, pay_dates
        )
        for entry in [*register.to_pylist(), *prior_advances]:
            owed_to_date[entry["recruiter_name"]] += entry["net_pay"] * (
                entry["pay_date"] <= pay_date
            )
            regular_pay[entry["recruiter_name"]] += entry["net_pay"] * (
                entry["pay_date"] == pay_date
            )
        for name in owed_to_date.keys() | paid_to_date.keys():
            true_up = owed_to_date[name] - paid_to_date[name] - regular_pay[name]
            if regular_pay[name] or true_up:
                expected.append(
                    (name, pay_date, regular_pay[name], true_up, owed_to_date[name])
                )
        paid_to_date = owed_to_date

    actual_df = compute_payroll_true_up(spark, write_sheets(tmp_path / "all", **sheets))
    columns = ("recruiter_name", "pay_date", "regular_pay", "true_up", "paid_to_date")
    assert any(true_up < 0 for *_, true_up, _ in expected)
    assert Counter(actual_df.select(*columns).collect()) == Counter(expected)
