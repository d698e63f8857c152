"""Credited sales: each recruiter's share of each invoice."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitbook.functions.money import credit_amount, round_money
from splitbook.models.invoices import current_invoices, invoices_from_deals
from splitbook.models.roles import ROLES, Role, sum_shares, with_active_roles
from splitbook.models.staging import DEAL_COLUMNS, in_reporting_year
from splitbook.operators.running import with_totals_to_date
from splitbook.sources.schemas import SHEET_SCHEMAS

# Raw columns required to compute credits.
CREDIT_COLUMNS = tuple(
    name
    for name in SHEET_SCHEMAS["form_response"].names
    if name in DEAL_COLUMNS or any(name.startswith(role.key) for role in ROLES)
)


def rollup_credits(
    invoices: DataFrame, roles: Sequence[Role] = ROLES, keep_uncredited: bool = False
) -> DataFrame:
    """Roll up role shares to one row per invoice and credited recruiter.

    Adds `recruiter_name`, `split_share`, `credited_amount` and `is_valid_split`. Share columns are
    null for roles the recruiter does not hold. All of an invoice's roles are in the same row, so
    the rollup needs no shuffle.

    With `keep_uncredited`, an invoice with no credits is kept as one row with a null recruiter.
    """
    recruiters = F.array(
        *(F.when(F.isnotnull(role.share), F.col(role.recruiter)) for role in roles)
    )
    recruiter = F.col("recruiter_name")
    recruiter_shares = {
        role.share: F.when(F.col(role.recruiter) == recruiter, F.col(role.share))
        for role in roles
    }
    return (
        with_active_roles(invoices, roles)
        .withColumn("recruiter_name", F.explode(F.array_distinct(recruiters)))
        .filter(
            recruiter.isNotNull()
            | (F.col("active_share") == 0) & F.lit(keep_uncredited)
        )
        .withColumns(recruiter_shares)
        .withColumn("split_share", sum_shares(recruiter_shares))
        .withColumns(
            {
                "credited_amount": round_money(credit_amount("split_share", "fee")),
                "is_valid_split": F.col("active_share") == 1,
            }
        )
    )


def credits_from_deals(deals: DataFrame, year: int | None = None) -> DataFrame:
    """Compute credits from cleaned or staged deals, optionally for one reporting year."""
    return rollup_credits(invoices_from_deals(deals.filter(in_reporting_year(year))))


def current_credits(responses: DataFrame, year: int | None = None) -> DataFrame:
    """Compute credits from each job's latest raw submission, optionally for one reporting year."""
    return rollup_credits(current_invoices(responses, year))


def with_running_credit(credits: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add `running_credited`, the recruiter's cumulative credited sales through the invoice date.

    `within` lists additional partition columns. Materialize `credits` first.
    """
    totals = {"running_credited": "credited_amount"}
    return with_totals_to_date(credits, [*within, "recruiter_name"], "inv_date", totals)


def recruiter_totals(credits: DataFrame, *group_keys: str) -> DataFrame:
    """Aggregate `invoice_count`, `gross_sales` and `credited_total` per recruiter."""
    return credits.groupBy(*group_keys, "recruiter_name").agg(
        F.count("*").alias("invoice_count"),
        F.sum("invoice_amount").alias("gross_sales"),
        F.sum("credited_amount").alias("credited_total"),
    )
