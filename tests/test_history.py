"""Test plan and deal version history against hand-calculated expected results."""

import pytest

from splitbook.plans.history.revisions import (
    build_config_validity_periods,
    find_credit_restatements,
    build_deal_revision_history,
    build_month_end_credit_snapshots,
)
from tests.support import deal, draw, rule, shared_deal, format_rows, write_sheets


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write sheets where deal A is split post-close and a null-key deal is withdrawn in August."""
    return write_sheets(
        tmp_path_factory.mktemp("corrections"),
        form_response=[
            shared_deal(
                "A",
                "1000",
                "Ana",
                "Ben",
                form_timestamp="2026-07-01",
                email_address="b",
            ),
            deal("A", form_timestamp="2026-06-30 23:59:59"),
            deal(None, "40", form_timestamp=None),
            deal(None, "40", form_timestamp=None),
            deal(None, None, form_timestamp="2026-08-10"),
            deal("new", "7", form_timestamp="2026-07-31"),
        ],
        config_commission_relationship=[
            *[rule("Ana")] * 2,
            *(rule("Ana", effective_from=day) for day in ("2026-07-01", None)),
            rule(None),
        ],
        config_draw=[draw(effective_from="2026-06-30")],
    )


def test_config_validity_periods(spark, source):
    assert format_rows(build_config_validity_periods(spark, source)) == [
        "config_commission_relationship | Ana | 2025-01-01 | 2026-06-30 | 1 | 2 | True",
        "config_commission_relationship | Ana | 2026-07-01 | None | 2 | 1 | False",
        "config_draw | Ana | 2026-06-30 | None | 1 | 1 | True",
    ]


def test_deal_revision_history(spark, source):
    changes = "agreement_job_order_percentage,account_manager_percentage,account_manager_recruiter"
    assert format_rows(build_deal_revision_history(spark, source)) == [
        f"1 | A | 2 | 2026-07-01 00:00:00 | None | True | b | {changes}",
        "2 | A | 1 | 2026-06-30 23:59:59 | 2026-07-01 00:00:00 | False | None | None",
        "3 | None | 1 | None | None | False | None | None",
        "4 | None | 2 | None | 2026-08-10 00:00:00 | False | None | ",
        "5 | None | 3 | 2026-08-10 00:00:00 | None | True | None | candidate_s_base_salary",
        "6 | new | 1 | 2026-07-31 00:00:00 | None | True | None | None",
    ]


def test_month_end_credit_snapshots(spark, source):
    snapshots = build_month_end_credit_snapshots(spark, source)
    assert format_rows(snapshots.filter("month(month_end) in (1, 6, 7, 8)")) == [
        "2026-01-31 | Ana | 1 | 40.00",
        "2026-06-30 | Ana | 2 | 1040.00",
        "2026-07-31 | Ana | 3 | 547.00",
        "2026-07-31 | Ben | 1 | 500.00",
        "2026-08-31 | Ana | 2 | 507.00",
        "2026-08-31 | Ben | 1 | 500.00",
    ]


def test_credit_restatements(spark, source):
    assert format_rows(find_credit_restatements(spark, source)) == [
        "A | Ana | changed | 1000.00 | 500.00 | -500.00",
        "A | Ben | added | None | 500.00 | 500.00",
        "None | Ana | removed | 40.00 | None | -40.00",
    ]
