"""Point-in-time versions of placement form submissions, before later corrections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitbook.models.credits import credits_from_deals
from splitbook.models.staging import SUBMISSION_ORDER, clean_form_response
from splitbook.operators.latest import latest_per_key


def versions_at_closes(responses: DataFrame, first_close_date: Column) -> DataFrame:
    """Return the raw submissions that were the latest for their job at any period close.

    `first_close_date` is the first close date that includes a row, and must be non-decreasing in
    the row's timestamp. Each version is valid from `known_from` (inclusive) to `replaced_at`
    (exclusive, null for the current version). The window processes at most one row per job and
    close date.
    """
    submissions = responses.withColumn("known_from", first_close_date)
    versions = latest_per_key(
        submissions, ["job_order_number", "known_from"], SUBMISSION_ORDER
    )
    window = Window.partitionBy("job_order_number").orderBy("known_from")
    return versions.withColumn("replaced_at", F.lead("known_from").over(window))


def credits_from_versions(versions: DataFrame, year: int) -> DataFrame:
    """Compute the reporting year's credits for each version, keeping its validity interval."""
    return credits_from_deals(clean_form_response(versions), year)


def explode_by_close_date(
    versions: DataFrame, close_dates: Column, output_col: str
) -> DataFrame:
    """Explode `close_dates` into `output_col`, keeping the dates on which each row was valid."""
    return (
        versions.withColumn(output_col, F.explode(close_dates))
        .filter(
            f"known_from <= {output_col} and (replaced_at is null or {output_col} < replaced_at)"
        )
        .drop("known_from", "replaced_at")
    )
