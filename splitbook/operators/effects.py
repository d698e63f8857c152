"""An additive model for high-cardinality categorical features, such as clients.

A row's score is an intercept plus one effect per feature value. The model is a table, fitted with
aggregations and applied with joins, so unlike a coefficient vector it need not fit in the memory
of one process. Values not seen in training have zero effect.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitbook.operators.joins import lookup_join, union_by_name
from splitbook.sources.workspace import materialize

INTERCEPT = "intercept"


def median_step(label_col: str) -> Column:
    """Return the L1 update for integer labels: the median residual, shrunk for small groups."""
    # Rounding keeps residual cardinality low, and the exact median stores only a count per value.
    return F.expr(f"median(round({label_col} - score)) * count(*) / (count(*) + 1)")


def logistic_step(label_col: str) -> Column:
    """Return the log-odds update for boolean labels: a Newton step with a standard normal prior."""
    # Decimal sums are independent of row order, which makes fitting deterministic.
    probability = predicted_probability().cast("decimal(7,6)")
    gradient = F.sum(F.col(label_col).cast("int") - probability)
    return gradient.cast("double") / (F.sum(probability * (1 - probability)) + 1)


def predicted_probability() -> Column:
    """Convert the `score` of a model fitted with `logistic_step` to a probability."""
    return F.expr("1 / (1 + exp(-score))")


def fit_effects(
    df: DataFrame, features: Sequence[str], update_expr: Column
) -> DataFrame:
    """Fit the intercept, then fit each string column in `features` to the remaining residuals.

    `update_expr` is an aggregate that computes a value's effect from its rows' `score`. Repeating a
    feature refines its effects. Scans `df` once per step; returns `feature`, `value` and `effect`.
    """
    intercept = F.lit(
        float(df.withColumn("score", F.lit(0.0)).agg(update_expr).first()[0] or 0)
    )
    scored = df.withColumn("score", intercept)
    intercept_cols = F.lit(INTERCEPT), F.lit(None).cast("string"), intercept
    model_terms = [
        df.sparkSession.range(1)
        .select(*intercept_cols)
        .toDF("feature", "value", "effect")
    ]
    for feature in features:
        effects = scored.groupBy(F.col(feature).alias("value")).agg(
            update_expr.alias("effect")
        )
        effects = materialize(effects, "effects")
        model_terms.append(effects.withColumn("feature", F.lit(feature)))
        scored = _add_effects(scored, feature, effects)
    return (
        union_by_name(model_terms)
        .groupBy("feature", "value")
        .agg(F.sum("effect").alias("effect"))
    )


def with_score(df: DataFrame, features: Sequence[str], model: DataFrame) -> DataFrame:
    """Add a non-null `score`: the model's intercept plus the effects of the row's feature values.

    Effects are materialized per feature, so Spark plans each join from that feature's own size.
    """
    intercept = model.filter(F.col("feature") == INTERCEPT).first()["effect"]
    scored = df.withColumn("score", F.lit(intercept))
    for feature in dict.fromkeys(features):
        effects = materialize(model.filter(F.col("feature") == feature), "effects")
        scored = _add_effects(scored, feature, effects)
    return scored


def _add_effects(scored: DataFrame, feature: str, effects: DataFrame) -> DataFrame:
    joined = lookup_join(
        scored, effects.select(F.col("value").alias(feature), "effect"), [feature]
    )
    return joined.withColumn("score", F.expr("score + coalesce(effect, 0)")).drop(
        "effect"
    )
