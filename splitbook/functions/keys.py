"""Hash-based surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from splitbook.functions import ColumnOrName, column

NULL_MARKER = "<null>"


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Return the hex MD5 of the columns joined by `-`, with nulls replaced by `NULL_MARKER`."""
    string_cols = (
        F.coalesce(column(col).cast("string"), F.lit(NULL_MARKER)) for col in cols
    )
    return F.md5(F.concat_ws("-", *string_cols))
