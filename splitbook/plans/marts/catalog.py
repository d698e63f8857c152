"""Definitions of the eleven models in a build and their data quality checks."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from splitbook.models.calendar import dim_date
from splitbook.models.fact import FACT_INPUTS, role_detail, sales_fact
from splitbook.periods import CALENDAR_END, CALENDAR_START
from splitbook.plans.inputs import read_relationships
from splitbook.plans.staging.views import VIEW_SHEETS, publish_staging_view
from splitbook.session import map_concurrently
from splitbook.sources.workspace import materialize

MATERIALIZATIONS = {"staging": "view", "intermediate": "ephemeral", "marts": "table"}


@dataclass(frozen=True)
class Model:
    """A model whose `key` must be unique, and whose key and `required` columns must not be null."""

    name: str
    layer: str
    key: str
    required: tuple[str, ...] = ()


MODELS = (
    Model("stage_form_response", "staging", "form_response_pk"),
    Model("stage_form_activity", "staging", "form_activity_pk"),
    Model("stage_form_payment", "staging", "form_payment_pk"),
    Model("stage_config_bonus", "staging", "config_bonus_pk"),
    Model("stage_config_commission", "staging", "config_commission_pk"),
    Model("stage_config_relationship", "staging", "config_commission_relationship_pk"),
    Model("stage_config_draw", "staging", "config_draw_pk"),
    Model("invoice_detail", "intermediate", "invoice_detail_pk", ("form_response_pk",)),
    Model("commission_summary", "intermediate", "commission_pk"),
    Model("fact_commission_payout", "marts", "commission_pk", ("recruiter_name",)),
    Model("dim_date", "marts", "date_day"),
)


def stage_all(
    spark: SparkSession, source: str, year: int, cutoff: datetime
) -> dict[str, DataFrame]:
    """Validate the seven sources, publish temporary staging views, and return their DataFrames."""
    return map_concurrently(
        spark,
        lambda view: publish_staging_view(spark, source, view, year, cutoff),
        VIEW_SHEETS,
    )


def define_models(
    spark: SparkSession, source: str, year: int, staging_dfs: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return every model's DataFrame by name, given the output of `stage_all`.

    Three models depend on the staged deals, so their `FACT_INPUTS` columns are materialized once.
    """
    deals = materialize(
        staging_dfs["stage_form_response"].select(*FACT_INPUTS), "staged_deals"
    )
    relationships = read_relationships(spark, source)
    date_range = min(CALENDAR_START, date(year, 1, 1)), max(
        CALENDAR_END, date(year, 12, 31)
    )
    builders: dict[str, Callable[[], DataFrame]] = {
        "invoice_detail": partial(role_detail, deals, relationships),
        "commission_summary": partial(sales_fact, deals, relationships),
        "dim_date": partial(dim_date, spark, *date_range),
    }
    model_dfs = staging_dfs | map_concurrently(
        spark, lambda name: builders[name](), builders
    )
    model_dfs["stage_form_response"] = deals
    model_dfs["fact_commission_payout"] = model_dfs["commission_summary"]
    return model_dfs
