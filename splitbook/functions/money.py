"""Exact decimal arithmetic on fees, shares and rates.

Spark silently reduces the scale of a product whose precision would exceed 38 digits. Operand
precision is therefore limited to keep multiplication exact, and each amount is rounded only once.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from splitbook.functions import ColumnOrName, column

MONEY_TYPE = "decimal(38,2)"
FRACTION_TYPE = "decimal(9,6)"
SHARE_TOTAL_TYPE = "decimal(19,6)"


def round_money(amount: ColumnOrName) -> Column:
    """Round to cents using HALF_UP (ties round away from zero)."""
    return F.round(amount, 2).cast(MONEY_TYPE)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert a monetary amount to integer cents."""
    return (column(amount) * 100).cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to a monetary amount."""
    return (column(cents) * Decimal("0.01")).cast(MONEY_TYPE)


def money_or_zero(amount: ColumnOrName) -> Column:
    """Cast the amount to `MONEY_TYPE`, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TYPE)


def sum_money(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the amounts of rows matching `where`, returning 0 if there are none."""
    return money_or_zero(
        F.sum(amount if where is None else F.when(where, column(amount)))
    )


def invoice_amount(rate: ColumnOrName, salary: ColumnOrName) -> Column:
    """Compute the unrounded placement fee; null if the rate or salary is null."""
    return column(rate) * column(salary)


def credit_amount(share: ColumnOrName, fee: ColumnOrName) -> Column:
    """Compute a share of an unrounded fee, without rounding the result."""
    # A fraction times a salary never has more than 23 digits, which leaves 14 for the share.
    return column(share).cast("decimal(14,6)") * column(fee).cast("decimal(23,8)")


def apply_rate(amount: ColumnOrName, rate: ColumnOrName) -> Column:
    """Multiply an amount by a rate without rounding, leaving spare precision to sum the results."""
    return column(amount).cast("decimal(26,2)") * column(rate)
