"""Recruiter sales forecasting and segmentation."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from splitbook.functions.dates import month_start
from splitbook.functions.money import round_money, sum_money
from splitbook.models.roles import ROLES
from splitbook.operators.clustering import cluster_centers, distance, nearest_center
from splitbook.periods import AS_OF, REPORTING_YEAR
from splitbook.plans.inputs import read_credits
from splitbook.sources.workspace import materialize

FORECAST_MONTHS = 6

# Candidate half-lives for exponential smoothing, in months.
_HALF_LIVES = (2, 3, 4, 6, 12)


def forecast_recruiter_sales(
    spark: SparkSession, source: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Forecast each recruiter's credited sales for the six months after the month end `as_of`.

    The forecast is the exponentially smoothed level of their monthly sales, using the half-life
    with the lowest backtest error on the last known month. Actual sales are included for comparison.
    """
    age = F.months_between(month_start(F.lit(as_of)), month_start("inv_date")).cast(
        "int"
    )
    monthly_sales = materialize(
        read_credits(spark, source)
        .dropna(subset="inv_date")
        .groupBy(
            "recruiter_name",
            age.alias("age"),
            (F.col("inv_date") <= as_of).alias("is_known"),
        )
        .agg(F.sum("credited_amount").alias("sales")),
        "monthly_sales",
    )
    half_life = _select_best_half_life(monthly_sales.filter("is_known"))
    horizons = range(1, FORECAST_MONTHS + 1)
    return (
        monthly_sales.groupBy("recruiter_name")
        .agg(
            F.some("is_known").alias("has_history"),
            _smoothed_sales(F.lit(half_life)).alias("forecast_sales"),
            F.array(*(sum_money("sales", F.col("age") == -n) for n in horizons)).alias(
                "actuals"
            ),
        )
        .filter("has_history")
        .select("*", F.posexplode("actuals").alias("index", "actual_sales"))
        .select(
            "recruiter_name",
            F.add_months(month_start(F.lit(as_of)), F.col("index") + 1).alias(
                "sales_month"
            ),
            "actual_sales",
            "forecast_sales",
        )
    )


def _smoothed_sales(half_life: Column, months_ago: int = 0) -> Column:
    """Aggregate known sales to their smoothed level as of `months_ago`. Missing months count as 0."""
    age = F.col("age") - months_ago
    decay = F.pow(0.5, 1 / half_life)
    weighted = F.col("sales") * (1 - decay) * F.pow(decay, age)
    # Summing cents instead of doubles makes the forecast independent of row order.
    level = sum_money(round_money(weighted), F.col("is_known") & (age >= 0))
    return F.greatest(level.cast("double"), F.lit(0.0))


def _select_best_half_life(history: DataFrame) -> int:
    actual_sales = sum_money("sales", F.col("age") == 0)
    error = round_money(
        F.abs(actual_sales - _smoothed_sales(F.col("half_life"), months_ago=1))
    )
    errors = (
        history.withColumn("half_life", F.explode(F.lit(list(_HALF_LIVES))))
        .groupBy("half_life", "recruiter_name")
        .agg(error.alias("error"))
        .groupBy("half_life")
        .agg(F.sum("error").alias("error"))
    )
    best = errors.orderBy("error", "half_life").first()
    return best.half_life if best else _HALF_LIVES[0]


def segment_recruiters(
    spark: SparkSession, source: str, *, year: int = REPORTING_YEAR, segments: int = 5
) -> DataFrame:
    """Cluster recruiters by role mix, as a basis for designing commission plans.

    `center_distance` is the distance from a recruiter's role mix to their segment's centroid.
    """
    mix_cols = {f"{role.key}_mix": role for role in ROLES}
    role_count = sum(F.count(role.share) for role in ROLES)
    recruiters = materialize(
        read_credits(spark, source, year)
        .groupBy("recruiter_name")
        .agg(
            role_count.alias("role_count"),
            *(
                (F.count(role.share) / role_count).alias(name)
                for name, role in mix_cols.items()
            ),
        ),
        "role_mixes",
    ).withColumn("mix", F.array(*mix_cols))
    centers = cluster_centers(recruiters, "mix", segments)
    assignments = recruiters.withColumn("segment", nearest_center("mix", centers))
    centroids = assignments.groupBy("segment").agg(
        F.array(*map(F.avg, mix_cols)).alias("mean")
    )
    # Safe to broadcast: there is only one centroid per segment.
    return assignments.join(F.broadcast(centroids), "segment").select(
        "recruiter_name",
        "role_count",
        *mix_cols,
        "segment",
        distance("mix", F.col("mean")).alias("center_distance"),
    )
