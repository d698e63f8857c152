"""Entity resolution of client names into billing accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitbook.functions.text import normalize_text
from splitbook.operators.graphs import with_component
from splitbook.operators.joins import lookup_join
from splitbook.sources.tables import read_source
from splitbook.sources.workspace import materialize


def build_client_billing_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group client name variants into connected components by matching name or billing email.

    Matching normalizes case and whitespace. Each group is named after its most frequent variant.
    """
    name_email_counts = (
        read_source(spark, source, "form_response")
        .groupBy("client_name", "remit_client_billing_")
        .count()
        .select(
            "client_name",
            "count",
            normalize_text("client_name").alias("company"),
            normalize_text("remit_client_billing_").alias("email"),
        )
    )
    name_email_counts = materialize(name_email_counts, "billing_addresses").filter(
        "company != ''"
    )

    # Link each company to one hub per email, which connects them without generating every pair.
    clients_with_email = name_email_counts.filter(F.col("email").contains("@"))
    hubs = clients_with_email.groupBy("email").agg(F.min("company").alias("hub"))
    edges = lookup_join(clients_with_email, hubs, ["email"]).select("company", "hub")

    name_variants = name_email_counts.groupBy("client_name", "company").agg(
        F.sum("count").alias("submissions")
    )
    members = materialize(
        with_component(name_variants, "company", edges), "client_spellings"
    )
    groups = members.groupBy("component").agg(
        F.expr("min_by(client_name, (-submissions, client_name)) as group_name"),
        F.count("*").alias("spelling_count"),
        F.sum("submissions").alias("group_submissions"),
    )
    return lookup_join(members, groups, ["component"]).drop(
        "component", "company", "submissions"
    )
