"""K-means clustering that guarantees non-empty clusters."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitbook.sources.workspace import materialize

Point = Sequence[float]


def cluster_centers(
    df: DataFrame, features_col: str, k: int, seed: int = 7
) -> list[Point]:
    """Fit cluster centers to the arrays in `features_col`, with at least one row per cluster.

    Returns `k` centers, or one per distinct point if there are fewer than `k`.
    """
    points = materialize(df.groupBy(features_col).count(), "points")
    sample_points = [row[features_col] for row in points.take(k + 1)]
    if len(sample_points) <= k:
        return sorted(sample_points)
    vectors = points.select(
        array_to_vector(F.col(features_col)).alias("features"), "count"
    )
    model = KMeans(k=k, seed=seed, weightCol="count").fit(vectors)
    centers = [center.tolist() for center in model.clusterCenters()]
    while True:
        centers.sort()
        assignments = points.select(
            features_col, _nearest(features_col, centers).alias("nearest")
        )
        assigned_labels = [
            row.label
            for row in assignments.select("nearest.label").distinct().collect()
        ]
        if len(assigned_labels) == k:
            return centers
        # A cluster reseeded at a data point never becomes empty, so this repeats at most k times.
        farthest_point = assignments.agg(
            F.max_by(features_col, "nearest.distance")
        ).first()[0]
        centers = [*(centers[index] for index in assigned_labels), farthest_point]


def nearest_center(features_col: str, centers: Sequence[Point]) -> Column:
    """Return the index of the center nearest to `features_col`."""
    return (
        _nearest(features_col, centers)["label"] if centers else F.lit(None).cast("int")
    )


def distance(features_col: str, other: Column) -> Column:
    """Return the Euclidean distance between two arrays."""
    squared_diffs = F.zip_with(features_col, other, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _nearest(features_col: str, centers: Sequence[Point]) -> Column:
    distances = (
        distance(features_col, F.lit(list(center))).alias("distance")
        for center in centers
    )
    candidates = (
        F.struct(dist, F.lit(index).alias("label"))
        for index, dist in enumerate(distances)
    )
    return F.array_min(F.array(*candidates))
