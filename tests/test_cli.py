"""Test the command-line interface."""

from datetime import date, datetime

import pytest

from splitbook.cli import parse_arguments, run
from splitbook.jobs import JOBS
from splitbook.sources.tables import read_table
from tests.support import deal, format_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        parse_arguments(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert all(name in help_tokens for name in JOBS)


def test_options_are_parsed_as_job_parameter_types():
    command = (
        "build_commission_marts in --target out --year 2025 --cutoff 2025-01-01T08:00"
    )
    arguments = parse_arguments(command.split())
    assert (arguments.year, arguments.cutoff) == (2025, datetime(2025, 1, 1, 8))
    aging_arguments = parse_arguments("receivables_aging in --as-of 2026-03-31".split())
    assert aging_arguments.as_of == date(2026, 3, 31)
    assert parse_arguments("invoice_detail in --dedupe".split()).dedupe is True


@pytest.mark.parametrize(
    "command", ["payout_ledger in", "payout_ledger in --target a --output a"]
)
def test_job_that_writes_tables_requires_target_distinct_from_output(command):
    with pytest.raises(SystemExit):
        parse_arguments(command.split())


def test_result_is_printed_or_written_to_output(spark, sheets, target, capsys):
    command = ["invoice_register", sheets(form_response=[deal("J1", "12.5")])]
    run(spark, parse_arguments(command))
    assert "12.50" in capsys.readouterr().out
    run(spark, parse_arguments([*command, "--output", target]))
    assert format_rows(
        read_table(spark, target, "invoice_register"), "invoice_amount"
    ) == ["12.50"]
