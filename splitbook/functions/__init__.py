"""Column expressions that use only Spark built-in functions, so rows stay in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Return a Column from either a Column or a column name, as Spark's own functions do."""
    return F.col(value) if isinstance(value, str) else value
