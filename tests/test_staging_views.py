"""Tests for staged config sheets and persistent staging views."""

from datetime import datetime
from hashlib import md5

import pytest

from splitbook.jobs import JOBS
from splitbook.plans.marts.build import build_commission_marts
from splitbook.plans.staging.views import (
    VIEW_SHEETS,
    publish_staging_views,
    publish_staging_view,
)
from splitbook.session import map_concurrently
from splitbook.sources.tables import read_source
from tests.support import assert_tables_equal, deal, draw, plan, rule, format_rows, tier

RULE = rule(
    " Ana", secondary_employee_name="Ben", secondary__employee_email="b@agency.example"
)
STAGED_ROWS = {
    "stage_config_bonus": (
        plan(None, "5"),
        "Ana | None | Plan | 2026-01-01 | None | None | 5.00",
    ),
    "stage_config_commission": (
        tier("9", "1", None),
        "Ana | None | None | 9.00 | 1.00 | None",
    ),
    "stage_config_relationship": (
        RULE,
        " Ana | None | Ben | b@agency.example | None | None",
    ),
    "stage_config_draw": (
        draw(note=" ", effective_from="2025-01-01"),
        "Ana | None | None | 2026-01-01 | None | 100.00 | None | None |  ",
    ),
}


@pytest.mark.parametrize("view", STAGED_ROWS)
def test_config_rows_are_staged_unchanged_and_numbered_consecutively(
    spark, sheets, view
):
    sheet, (row, expected_values) = VIEW_SHEETS[view], STAGED_ROWS[view]
    input_rows = [
        row | {"source_order": 90},
        row | {"source_order": -4, "effective_from": None},
        row,
    ]
    surrogate_keys = [
        md5(f"{sheet}-{row_number}".encode()).hexdigest() for row_number in (1, 2, 3)
    ]
    assert set(format_rows(JOBS[view](spark, sheets(**{sheet: input_rows})))) == {
        f"{surrogate_keys[0]} | {expected_values} | None | {sheet} | 1",
        f"{surrogate_keys[1]} | {expected_values} | 2025-01-01 | {sheet} | 2",
        f"{surrogate_keys[2]} | {expected_values} | 2025-01-01 | {sheet} | 3",
    }


def test_persistent_views_return_same_rows_in_new_session(spark, hostile):
    period = {"year": 2026, "cutoff": datetime(2026, 2, 15)}
    for _ in range(2):
        views = dict(publish_staging_views(spark, hostile, **period).collect())
    new_session = spark.newSession()

    def assert_view_matches(view):
        assert_tables_equal(
            new_session.table(views[view]),
            publish_staging_view(spark, hostile, view, **period),
        )

    map_concurrently(spark, assert_view_matches, VIEW_SHEETS)
    assert {table.tableType for table in new_session.catalog.listTables("staging")} == {
        "VIEW"
    }


def test_catalog_build_creates_views_that_reflect_source_appends(spark, sheets):
    def append_sheets(source, *sheet_names):
        def append_sheet(sheet):
            read_source(spark, source, sheet).write.saveAsTable(
                f"growing.{sheet}", mode="append"
            )

        map_concurrently(spark, append_sheet, sheet_names)

    def read_staged_rows():
        view_df = spark.newSession().table("built.stage_form_response")
        return format_rows(view_df, "job_order_number", "source_row_number")

    spark.sql("create database growing")
    append_sheets(sheets(form_response=[deal("A"), deal("B")]), *VIEW_SHEETS.values())
    build_commission_marts(spark, "catalog:growing", target="catalog:built")
    assert read_staged_rows() == ["A | 1", "B | 2"]
    late_deals = [deal("C", source_order=-(2**40)), deal("A", source_order=7)]
    append_sheets(sheets(form_response=late_deals), "form_response")
    assert read_staged_rows() == ["A | 4", "B | 3", "C | 1"]


def test_persistent_views_require_catalog_target(spark, empty, target):
    with pytest.raises(ValueError, match="catalog:"):
        publish_staging_views(spark, empty, target=target)
