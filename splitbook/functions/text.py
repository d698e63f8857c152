"""Helpers for cleaning and comparing user-entered spreadsheet text."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from splitbook.functions import ColumnOrName

# Unicode whitespace, including tabs, newlines and NBSP. Spark's `trim` only strips ASCII spaces.
_SPACE = r"\p{IsWhite_Space}"
# The lookbehind avoids rescanning a long run of interior whitespace at each position.
PADDING_PATTERN = rf"^{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z"


def trim_text(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace."""
    return F.regexp_replace(text, PADDING_PATTERN, "")


def has_text(text: ColumnOrName) -> Column:
    """Check if the text contains a non-whitespace character; false for null."""
    return F.coalesce(F.rlike(text, F.lit(f"[^{_SPACE}]")), F.lit(False))


def is_padded(text: ColumnOrName) -> Column:
    """Check if the text has leading or trailing whitespace."""
    return F.rlike(
        F.concat(F.substring(text, 1, 1), F.substring(text, -1, 1)), F.lit(_SPACE)
    )


def normalize_text(text: ColumnOrName) -> Column:
    """Normalize text for comparison: lowercase, collapse whitespace and trim."""
    return F.trim(F.regexp_replace(F.lower(text), f"{_SPACE}+", " "))


def split_list(text: ColumnOrName, separator: str = ",") -> Column:
    """Split on a literal `separator`, keeping empty elements."""
    return F.split(text, re.escape(separator))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
