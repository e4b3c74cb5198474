"""K-means on weighted binary vectors, initialized from a given cluster assignment.

MLlib's k-means does not accept initial centroids. Starting from a reasonable assignment makes the
segments deterministic, and the result is never worse than that assignment.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroids = dict[int, np.ndarray]


@dataclass(frozen=True)
class KMeansResult:
    """An expression that assigns each vector to a segment, and the resulting centroids."""

    rule: Column
    means: Centroids

    def assign(self, points_df: DataFrame) -> DataFrame:
        """Add each point's ``segment`` and its squared ``distance`` to that segment's centroid."""
        segment = F.col("segment")
        distances = (
            F.when(segment == label, _squared_distance(mean))
            for label, mean in self.means.items()
        )
        distance = F.coalesce(*distances, F.lit(None).cast("double"))
        return points_df.withColumn("segment", self.rule).withColumn(
            "distance", distance
        )


def fit_kmeans(
    points_df: DataFrame,
    initial_assignment: Column,
    n_segments: int,
    n_features: int,
    tolerance: float = 0.01,
) -> KMeansResult:
    """Refine ``initial_assignment``, with segments numbered from 0, using Lloyd's algorithm.

    ``points_df`` has a ``weight`` column and a ``ones`` column holding the vector's nonzero indices,
    all below ``n_features``. It is scanned once per iteration, so it should be materialized.
    Iteration stops when at most a ``tolerance`` fraction of the total weight is closer to another
    segment's centroid than to its own. An empty segment is reseeded at the point farthest from its
    nearest centroid.
    """
    assignment = initial_assignment
    means, _ = _update_centroids(points_df, assignment, assignment, n_features)
    while means:
        centroids = _reseed_empty_clusters(points_df, means, n_segments, n_features)
        next_assignment = _nearest_centroid(centroids)["segment"]
        next_means, reassigned_fraction = _update_centroids(
            points_df, next_assignment, assignment, n_features
        )
        if reassigned_fraction <= tolerance and len(centroids) == len(means):
            break
        assignment, means = next_assignment, next_means
    return KMeansResult(assignment, means)


def _squared_distance(centroid: np.ndarray) -> Column:
    """Compute the squared distance to ``centroid``, iterating only over the nonzero indices."""
    deltas = F.lit(1 - 2 * centroid)
    total = F.aggregate(
        "ones", F.lit(float(centroid @ centroid)), lambda acc, i: acc + deltas[i]
    )
    return F.greatest(total, F.lit(0.0))


def _nearest_centroid(centroids: Centroids) -> Column:
    candidates = (
        F.struct(
            _squared_distance(centroid).alias("distance"), F.lit(label).alias("segment")
        )
        for label, centroid in centroids.items()
    )
    return F.array_min(F.array(*candidates))


def _update_centroids(
    points_df: DataFrame, segment: Column, previous_segment: Column, n_features: int
) -> tuple[Centroids, float]:
    """Return each segment's centroid and the fraction of the total weight that was reassigned."""
    # The extra index `n_features` is set in every point, so its sum is the segment's total weight.
    weight_sums = (
        points_df.withColumns({"segment": segment, "before": previous_segment})
        .withColumn("position", F.explode_outer(F.array_append("ones", n_features)))
        .groupBy("segment", "before", "position")
        .agg(F.sum("weight"))
        .collect()
    )
    totals: Centroids = {}
    reassigned_weight = 0
    for label, previous_label, position, weight in weight_sums:
        totals.setdefault(label, np.zeros(n_features + 1))[position] += weight
        reassigned_weight += (
            weight if position == n_features and label != previous_label else 0
        )
    centroids = {
        label: total[:n_features] / total[n_features]
        for label, total in sorted(totals.items())
    }
    return centroids, reassigned_weight / max(
        1, sum(total[n_features] for total in totals.values())
    )


def _reseed_empty_clusters(
    points_df: DataFrame, centroids: Centroids, n_segments: int, n_features: int
) -> Centroids:
    centroids = dict(centroids)
    for label in sorted(set(range(n_segments)) - set(centroids)):
        candidate = F.struct(_nearest_centroid(centroids)["distance"], "ones")
        distance, nonzero_indices = points_df.agg(F.max(candidate)).first()[0]
        if np.isclose(distance, 0):
            break
        centroids[label] = np.isin(np.arange(n_features), nonzero_indices).astype(float)
    return centroids
