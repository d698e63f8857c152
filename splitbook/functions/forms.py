"""Parsers for the free-text fields of the placement form."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from splitbook.functions import ColumnOrName, column
from splitbook.functions.money import FRACTION_TYPE
from splitbook.functions.text import normalize_text

# Maps each form option for the start of the payment terms to its date column.
TERM_ANCHORS = {
    "Work Start Date": "work_start_date",
    "Offer Signature Date": "offer_signature_date",
}

# Java's \w is ASCII-only, whereas its \b is Unicode-aware.
STANDALONE_DIGITS_PATTERN = r"(?<!\w)[0-9]++(?!\w)"
PLAIN_NUMBER_PATTERN = r"^-?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)$"


def term_days(terms: ColumnOrName) -> Column:
    """Extract the first standalone integer in the terms: 30 for `Net 30`, null for `Net30`."""
    return F.regexp_substr(terms, F.lit(STANDALONE_DIGITS_PATTERN)).try_cast("int")


def parse_percent(text: ColumnOrName) -> Column:
    """Parse text such as ` 12.5 % ` as a fraction; null on invalid input or overflow.

    Characters other than digits, decimal points and minus signs are ignored. The number is always
    interpreted as a percentage: `0.25` means 0.25%.
    """
    # Match first to avoid an exception inside the cast for every empty or `n/a` value.
    number = F.regexp_substr(
        F.regexp_replace(text, "[^0-9.-]", ""), F.lit(PLAIN_NUMBER_PATTERN)
    )
    return (number.try_cast("decimal(9,4)") * Decimal("0.01")).cast(FRACTION_TYPE)


def anchor_date(choice: ColumnOrName) -> Column:
    """Return the date selected by `choice`; null unless it exactly matches a `TERM_ANCHORS` key."""
    choice = column(choice)
    return F.coalesce(
        *(
            F.when(choice == label, F.col(date_col))
            for label, date_col in TERM_ANCHORS.items()
        )
    )


def is_yes(answer: ColumnOrName) -> Column:
    """Check if the answer is `Yes`, ignoring case and surrounding whitespace; false for null."""
    return normalize_text(answer).eqNullSafe("yes")
