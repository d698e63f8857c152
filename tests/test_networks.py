"""Tests for hierarchies, teams and client groups, with hand-calculated results."""

import pytest

from splitbook.plans.networks.clients import build_client_billing_groups
from splitbook.plans.networks.hierarchy import (
    compute_downline_sales,
    build_override_chains,
)
from splitbook.plans.networks.teams import (
    find_recruiter_split_partners,
    assign_recruiter_teams,
)
from tests.support import (
    deal,
    recording_intermediates,
    rule,
    shared_deal,
    format_rows,
    write_sheets,
)


def upline_rule(name, upline, **overrides):
    return rule(name, secondary_employee_name=upline, **overrides)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write source tables for a synthetic recruiter hierarchy.

    Ana's upline is Ben, who forms a cycle with Cy. Dee's relationship to Ana takes effect after
    the close date.
    """
    pairs = (
        [("Ana", "Ben")] * 3
        + [("Cy", "Ben")] * 3
        + [("Cy", "Dee")] * 2
        + [("Dee", None)]
    )
    return write_sheets(
        tmp_path_factory.mktemp("people"),
        form_response=[
            shared_deal(str(job), "100", *pair) for job, pair in enumerate(pairs)
        ],
        config_commission_relationship=[
            upline_rule("Ana", "Dee"),
            *[upline_rule("Ana", "Ben", effective_from="2026-06-30")] * 2,
            *(upline_rule("Ben", upline) for upline in ("Cy", "Ben", None)),
            upline_rule("Cy", "Ben"),
            upline_rule("Dee", "Ana", effective_from="2026-07-01"),
        ],
    )


def test_override_chains(spark, source):
    assert format_rows(build_override_chains(spark, source)) == [
        "Ana | Ben | 1 | False",
        "Ana | Cy | 2 | False",
        "Ben | Cy | 1 | True",
        "Cy | Ben | 1 | True",
    ]


def test_downline_sales(spark, source):
    assert format_rows(compute_downline_sales(spark, source)) == [
        "Ben | 2 | 2 | 1 | 300.00 | 400.00",
        "Cy | 1 | 2 | 2 | 250.00 | 450.00",
    ]


def test_intermediate_rows_scale_linearly_with_hub_degree(spark, sheets):
    edges = [upline_rule(f"low {n}", "Ana") for n in range(1000)]
    edges += [upline_rule("Ana", f"high {n}") for n in range(1000)]
    source = sheets(form_response=[deal("A")], config_commission_relationship=edges)
    with recording_intermediates(spark) as intermediates:
        actual = format_rows(
            compute_downline_sales(spark, source).drop("recruiter_name")
        )
    assert actual == ["1 | 1001 | 2 | 0.00 | 1000.00"] * 1000 + [
        "1000 | 1000 | 1 | 1000.00 | 0.00"
    ]
    assert sum(
        file.num_rows for files in intermediates.values() for file in files
    ) < 6 * len(edges)


def test_recruiter_split_partners(spark, source):
    assert format_rows(find_recruiter_split_partners(spark, source)) == [
        "Ana | Ben | 3 | 300.00 | 150.00 | 150.00",
        "Ben | Cy | 3 | 300.00 | 150.00 | 150.00",
        "Cy | Dee | 2 | 200.00 | 100.00 | 100.00",
    ]


def test_recruiter_teams(spark, source):
    assert format_rows(assign_recruiter_teams(spark, source)) == [
        "Ana | Ana | 3 | 700.00",
        "Ben | Ana | 3 | 700.00",
        "Cy | Ana | 3 | 700.00",
        "Dee | Dee | 1 | 150.00",
    ]


def test_client_billing_groups(spark, sheets):
    contacts = [
        ("acme", None),
        (" ACME", "ap@group.example"),
        *[("Bolt", "AP@group.example ")] * 2,
        ("Bolt", "Portal"),
        ("cog", "Portal"),
        ("Cog", None),
        (None, "ap@group.example"),
    ]
    deals = [
        deal("A", client_name=name, remit_client_billing_=remit)
        for name, remit in contacts
    ]
    assert format_rows(
        build_client_billing_groups(spark, sheets(form_response=deals))
    ) == [
        " ACME | Bolt | 3 | 5",
        "Bolt | Bolt | 3 | 5",
        "Cog | Cog | 2 | 2",
        "acme | Bolt | 3 | 5",
        "cog | Cog | 2 | 2",
    ]
