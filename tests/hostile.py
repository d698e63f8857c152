"""Synthetic adversarial sheets with ties, boundary values, malformed text and data type limits.

The data is skewed: one job number and one recruiter each account for about a third of the rows.
"""

import random
from collections.abc import Sequence

from splitbook.sources.schemas import ENTRY_LOG_SCHEMAS, SHEET_SCHEMAS

NBSP = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"
NEXT_LINE = "\x85"
STAFF = ["Ana Li", "Ben Oz", "Cy Wu", "Dee Ng", "Eli Ba", "Fay Ko", "Gus Ek", "Zoé Ray"]
NAMES = [
    *STAFF * 3,
    *["House Account"] * 20,
    *(None, "", " ", NBSP + "\t", NEXT_LINE, "\N{ZERO WIDTH SPACE}", "\x1f"),
    *("ana li", "Ana Li ", f"Ana{NBSP} Li", "Ana Lee", "Bn Oz"),
    "Zoe\N{COMBINING ACUTE ACCENT} Ray",
    *(
        "\N{GRINNING FACE}",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
        "Cy W\N{GRINNING FACE}",
    ),
]
JOBS = [*map(str, range(260)), *[None, "", "tbd", " 1"] * 4, *["TBD"] * 130]
CLIENTS = [
    "Acme",
    "acme",
    f" ACME{EM_SPACE}",
    "Bolt Co",
    "Bolt  Co",
    "Cog",
    "Dyn",
    "",
    " ",
    None,
]
TEXTS = [
    None,
    "",
    " ",
    'say "hi", \\ twice\\',
    "two\nlines",
    "cr\rlf\r\n",
    '""',
    "#REF!",
    "null",
]
DAYS_2026 = [
    f"2026-{month:02}-{day:02}"
    for month in (1, 2, 3, 5, 6, 7, 9, 12)
    for day in (1, 15, 16, 28)
]
EDGE_DAYS = [
    "2025-12-31",
    "2026-01-31",
    "2026-06-30",
    "2026-12-31",
    "2027-01-01",
    "2024-02-03",
]
DAYS = [*DAYS_2026, *EDGE_DAYS, "0001-01-01", "1582-10-10", "9999-12-31", None, None]
EFFECTIVE_DATES = [
    *["2025-01-01"] * 5,
    "2026-03-01",
    "2026-06-30",
    "2026-07-01",
    "0001-01-01",
    None,
]
TIMESTAMPS = [
    None if day is None else f"{day} {time}"
    for day in DAYS
    for time in ("00:00:00", "00:00:00.000001", "23:59:59.999999")
]
RATES = [
    *["0.2", "0.25", "0.333333", "0.125"] * 3,
    "0",
    "-0.1",
    "0.000001",
    "999.999999",
    None,
]
SHARES = [
    *["0.25"] * 6,
    "0.5",
    "0.1225",
    "0",
    "-0.25",
    "50",
    "0.000001",
    "999.999999",
    None,
    None,
]
SALARIES = [
    *["80000.10", "100000", "55555.55", "0.02"] * 5,
    "0",
    "-70000.01",
    "300000.01",
    None,
]
MAX_AMOUNT = "999999999999.99"
BOUNDS = [
    None,
    "0",
    "0",
    "-5000",
    "5000",
    "20000",
    "20000.01",
    "100000",
    "1000000",
    MAX_AMOUNT,
]
AMOUNTS = [None, "0", "500", "2500.55", "20000", "-100", MAX_AMOUNT]
TERMS = [
    *["Net 30", "Net 15", "60 days"] * 3,
    *(
        "Net30",
        "2/10 Net 30",
        "Due on receipt",
        "NET_45",
        "1st 45",
        "é30",
        "Net 030",
        "Net 0",
        "",
    ),
    *(
        "2147483647",
        "2147483648 30",
        "0" * 30 + "7",
        "Net \N{FULLWIDTH DIGIT THREE}",
        None,
    ),
]
PERCENTS = [
    *["25%"] * 8,
    *(
        " 12.5 % ",
        "0.25",
        "12,5%",
        "n/a",
        "",
        "-",
        ".",
        "-10%",
        "10-20%",
        "1.2.3",
        ".5",
        "5.",
    ),
    None,
    *(
        "0.00005",
        "0.000049999999999999999",
        "99999.9999",
        "99999.99995",
        "9" * 50,
        "0" * 50 + "25",
    ),
]
EMAILS = [None, "", "ap@a.example", f"AP@a.example{NBSP}", "Portal", "portal"]

_VALUES_BY_COLUMN = {
    "job_order_number": JOBS,
    "client_name": CLIENTS,
    "position_title": [
        "Welder",
        " welder",
        "Chief  Cook",
        "chief cook",
        "Rare",
        "",
        None,
    ],
    "remit_client_billing_": [*[None, "Portal"] * 60, *EMAILS, "@"],
    "invoice_payment_terms": TERMS,
    "reference_date_for_terms": [
        *["Work Start Date", "Offer Signature Date"] * 5,
        "other",
        None,
    ],
    "candidate_ownership_percentage_": PERCENTS,
    "candidate_s_base_salary": [*SALARIES * 4, MAX_AMOUNT, f"-{MAX_AMOUNT}"],
    "billing_percentage_rate": RATES,
    "commission_percentage": RATES,
    "commission_rate": RATES,
    "commission_tier": [1, 2, 3, None],
    "commission_hold_days": [0, 15, 90, 90, 120, -20, None, 2**31 - 1, -(2**31)],
    "lower_amount": BOUNDS,
    "higher_amount": BOUNDS,
    "bonus_plan": ["Activity", "Sales", None],
    "bonus_threshold": [None, None, None, *AMOUNTS],
    "effective_from": EFFECTIVE_DATES,
}
_ROW_COUNTS = {
    "form_response": 600,
    "form_activity": 60,
    "form_payment": 900,
    "config_bonus": 120,
    "config_commission": 260,
    "config_commission_relationship": 36,
    "config_draw": 30,
}


def generate_adversarial_sheets(seed: int) -> dict[str, list[dict]]:
    """Generate all sheets and logs, with duplicates and `source_order` spanning the bigint range."""
    rng = random.Random(seed)
    sheets = {}
    for sheet, count in _ROW_COUNTS.items():
        dtypes = {
            field.name: field.dataType.simpleString()
            for field in SHEET_SCHEMAS[sheet].fields[1:]
        }
        rows = [
            {name: _sample_cell_value(rng, name, dtypes[name]) for name in dtypes}
            for _ in range(count)
        ]
        rows += rng.choices(rows, k=count // 8)
        rows_with_positions = zip(rows, _sample_positions(rng, len(rows)), strict=True)
        sheets[sheet] = [
            row | {"source_order": position} for row, position in rows_with_positions
        ]
    for log in ENTRY_LOG_SCHEMAS:
        logged_positions = {
            row["source_order"] for row in sheets[log.removesuffix("_log")][3:]
        } | {2**50}
        entries = zip(
            sorted(logged_positions),
            rng.choices(TIMESTAMPS, k=len(logged_positions)),
            strict=True,
        )
        sheets[log] = [
            {"source_order": position, "entered_at": timestamp}
            for position, timestamp in entries
        ]
    return sheets


def _sample_positions(rng: random.Random, count: int) -> Sequence[int]:
    positions = {-(2**63), -1, 0, 2**63 - 1}
    while len(positions) < count:
        positions.add(
            rng.choice((1, -1)) * rng.getrandbits(rng.choice((10, 22, 44, 63)))
        )
    return rng.sample(sorted(positions), count)


def _sample_cell_value(rng: random.Random, column: str, dtype: str) -> object:
    if column in _VALUES_BY_COLUMN:
        return rng.choice(_VALUES_BY_COLUMN[column])
    if column == "activity_bonus_recipient_s__":
        recipients = rng.choices(NAMES, k=rng.randint(1, 5))
        return (
            None
            if recipients[0] is None
            else ",".join(name or "" for name in recipients)
        )
    if "email" in column:
        return rng.choice(EMAILS)
    if column.endswith(("_name", "_recruiter")):
        return rng.choice(NAMES)
    values_by_type = {
        "string": TEXTS,
        "date": DAYS,
        "timestamp_ntz": TIMESTAMPS,
        "decimal(9,6)": SHARES,
        "decimal(14,2)": AMOUNTS,
    }
    return rng.choice(values_by_type[dtype])
