"""Credit roles used to split each invoice."""

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitbook.functions import ColumnOrName, column
from splitbook.functions.money import SHARE_TOTAL_TYPE
from splitbook.functions.text import has_text

NOTE_SEPARATOR = " | "


@dataclass(frozen=True)
class Role:
    """A credit role on a deal, stored in share and recruiter columns prefixed with `key`."""

    key: str
    label: str

    @property
    def share(self) -> str:
        """Name of the column containing the role's fraction of the invoice."""
        return f"{self.key}_percentage"

    @property
    def recruiter(self) -> str:
        """Name of the column containing the recruiter assigned to the role."""
        return f"{self.key}_recruiter"


# Placement form roles, in form order, with the labels used in reports.
ROLES = (
    Role("agreement_job_order", "Agreement/Job Order"),
    Role("account_manager", "Account Manager"),
    Role("working_candidate", "Working Candidate"),
    Role("candidate_ownership", "Candidate Ownership"),
    Role("researcher", "Researcher"),
)
ROLE_COLUMNS = tuple(name for role in ROLES for name in (role.share, role.recruiter))


def is_active(share: ColumnOrName, recruiter: ColumnOrName) -> Column:
    """Check whether a role earns credit, which requires a positive share and a recruiter name."""
    return (column(share) > 0) & has_text(recruiter)


def sum_shares(shares: Iterable[ColumnOrName]) -> Column:
    """Sum shares within a row, treating null as 0."""
    zero = F.expr("cast(0 as decimal(9,6))")
    return reduce(operator.add, (F.coalesce(share, zero) for share in shares)).cast(
        SHARE_TOTAL_TYPE
    )


def with_active_roles(deals: DataFrame, roles: Sequence[Role] = ROLES) -> DataFrame:
    """Set inactive role shares to null and add `active_share`, the sum of the remaining shares.

    Shares are decimals, so a valid split is one whose `active_share` is exactly 1.
    """
    active_shares = {
        role.share: F.when(is_active(role.share, role.recruiter), F.col(role.share))
        for role in roles
    }
    return deals.withColumns(active_shares).withColumn(
        "active_share", sum_shares(active_shares)
    )


def unpivot_roles(deals: DataFrame, roles: Sequence[Role] = ROLES) -> DataFrame:
    """Unpivot role columns to one row per deal and role.

    Adds `credit_role`, `credit_percentage` and `recruiter_name`.
    """
    splits = (
        F.struct(
            F.lit(role.label).alias("credit_role"),
            F.col(role.share).alias("credit_percentage"),
            F.col(role.recruiter).alias("recruiter_name"),
        )
        for role in roles
    )
    return deals.select("*", F.inline(F.array(*splits)))


def active_splits(deals: DataFrame, roles: Sequence[Role] = ROLES) -> DataFrame:
    """Return the `unpivot_roles` rows that earn credit. Recruiter names are not normalized."""
    return unpivot_roles(deals, roles).filter(
        is_active("credit_percentage", "recruiter_name")
    )


def split_description(share: ColumnOrName, role_label: ColumnOrName) -> Column:
    """Format a role's credit, e.g. `12.5% credit — Researcher`. Null if the share is null."""
    percent = F.round(column(share) * 100, 1).cast("string")
    return F.concat(percent, F.lit("% credit — "), role_label)


def role_notes(roles: Sequence[Role] = ROLES, times: Column | None = None) -> Column:
    """Concatenate descriptions of roles with a share, in role order, repeating each by `times`."""
    notes = [split_description(role.share, F.lit(role.label)) for role in roles]
    if times is not None:
        notes = [F.array_repeat(note, times) for note in notes]
    return F.concat_ws(NOTE_SEPARATOR, *notes)
