"""Sales fact table and its role-level detail.

Both join to the relationship sheet on recruiter name and credit a recruiter once per matching row.
This fan-out is the default because it matches historical reporting. Pass
`latest_relationships(...)` to credit each recruiter once. Payouts never use the inflated figures.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitbook.functions.keys import surrogate_key
from splitbook.functions.money import SHARE_TOTAL_TYPE, credit_amount, round_money
from splitbook.models.credits import rollup_credits
from splitbook.models.invoices import invoices_from_deals
from splitbook.models.roles import (
    ROLE_COLUMNS,
    ROLES,
    Role,
    active_splits,
    role_notes,
    split_description,
)
from splitbook.operators.joins import lookup_join
from splitbook.operators.running import with_totals_to_date
from splitbook.sources.workspace import materialize

# Staged deal columns required to build the role detail and the sales fact.
FACT_INPUTS = (
    "form_response_pk",
    "last_modified",
    "job_order_number",
    "client_name",
    "candidate_name",
    "invoice_amount",
    "payment_term_date",
    "payment_term_number",
    *ROLE_COLUMNS,
)


def attach_recruiter_email(df: DataFrame, relationships: DataFrame) -> DataFrame:
    """Left join `recruiter_email` on exact name. Multiple matches produce one row each."""
    emails = relationships.selectExpr(
        "primary_recruiter_name as recruiter_name",
        "primary_recruiter_email as recruiter_email",
    )
    return lookup_join(df, emails.dropna(subset="recruiter_name"), ["recruiter_name"])


def _with_match_count(df: DataFrame, relationships: DataFrame) -> DataFrame:
    """Add `times_counted`, the number of rows `attach_recruiter_email` produces per input row."""
    match_counts = relationships.groupBy(
        F.col("primary_recruiter_name").alias("recruiter_name")
    ).agg(F.count("*").cast("int").alias("times_counted"))
    return lookup_join(df, match_counts, ["recruiter_name"]).fillna(
        1, subset="times_counted"
    )


def role_detail(
    deals: DataFrame, relationships: DataFrame, roles: Sequence[Role] = ROLES
) -> DataFrame:
    """Build one row per invoice and active role from staged deals, with unrounded amounts.

    Splits are validated before the relationship join fans out. The window therefore processes one
    row per role however often a recruiter is listed, and the duplicates are never shuffled.
    """
    splits = _with_match_count(
        active_splits(invoices_from_deals(deals), roles), relationships
    )
    weighted_share = F.col("credit_percentage") * F.col("times_counted")
    invoice_share = F.sum(weighted_share).over(Window.partitionBy("form_response_pk"))
    validated_splits = splits.withColumn("is_valid_split", invoice_share == 1)
    return attach_recruiter_email(validated_splits, relationships).select(
        surrogate_key("form_response_pk", "recruiter_email", "credit_role").alias(
            "invoice_detail_pk"
        ),
        "form_response_pk",
        "job_order_number",
        "client_name",
        "candidate_name",
        F.col("fee").alias("invoice_amount"),
        "inv_date",
        "inv_due_date",
        "last_modified",
        "recruiter_name",
        "credit_role",
        "credit_percentage",
        credit_amount("credit_percentage", "fee")
        .cast("decimal(34,14)")
        .alias("credit_amount"),
        "recruiter_email",
        "is_valid_split",
        split_description("credit_percentage", "credit_role").alias(
            "split_description"
        ),
    )


def reported_credits(credits: DataFrame, relationships: DataFrame) -> DataFrame:
    """Add the share and amount reported in the sales fact for each credit.

    Multiplying by `times_counted` is equivalent to summing `role_detail`, but avoids generating a
    row for every combination of role and relationship row.
    """
    share = (F.col("split_share") * F.col("times_counted")).cast(SHARE_TOTAL_TYPE)
    return _with_match_count(credits, relationships).withColumns(
        {
            "invoice_split_commissions_percent": share,
            "invoice_split_commissions_amount": round_money(
                credit_amount(share, "fee")
            ),
        }
    )


def sales_fact(
    deals: DataFrame,
    relationships: DataFrame,
    roles: Sequence[Role] = ROLES,
    within: Sequence[str] = (),
) -> DataFrame:
    """Build one row per invoice and recruiter from staged deals, with running totals.

    `commissionable_sales` is the full invoice amount, and no commission rate is applied. Totals do
    not reset at year end. Columns of `deals` listed in `within` partition the totals and are
    included in the output.
    """
    credits = reported_credits(
        rollup_credits(invoices_from_deals(deals), roles), relationships
    )
    output_cols = (
        "form_response_pk",
        "recruiter_name",
        "inv_date",
        "job_order_number",
        "company",
        "candidate_name",
        "inv_due_date",
        "commissionable_sales",
        "invoice_split_commissions_percent",
        "invoice_split_commissions_amount",
    )
    totals = {
        "total_sales_ytd": "commissionable_sales",
        "total_commission_ytd": "invoice_split_commissions_amount",
    }
    # Notes grow with a recruiter's relationship rows, so avoid materializing or shuffling them.
    projected = credits.withColumnsRenamed(
        {"client_name": "company", "invoice_amount": "commissionable_sales"}
    ).select(*output_cols, *within, *(role.share for role in roles), "times_counted")
    return with_totals_to_date(
        materialize(projected, "reported_credits"),
        [*within, "recruiter_name"],
        "inv_date",
        totals,
    ).select(
        surrogate_key("form_response_pk", "recruiter_name").alias("commission_pk"),
        *output_cols,
        role_notes(roles, times=F.col("times_counted")).alias("notes"),
        *within,
        *totals,
    )
