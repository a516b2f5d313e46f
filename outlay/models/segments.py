"""Segment suppliers by running k-means clustering on their five scores."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from outlay.functions.formulas import named_exprs
from outlay.functions.literals import literal
from outlay.operators.scorecard import SCORE_COLUMNS

Point = Sequence[float]

SEED = 7
# A centroid has converged once it is within this many score points of its cluster's mean.
CONVERGENCE_TOLERANCE = 0.5


def segment_suppliers(scores: DataFrame, k: int = 5) -> DataFrame:
    """Return each ranked supplier's segment, its centroid and the distance to that centroid.

    Produces `k` segments, or one per distinct score vector if there are fewer than `k`. Segments
    are numbered in order of their smallest supplier ID.
    """
    points = scores.filter("rank_confident").select(
        "supplier_id", "spi", *named_exprs(point=f"array({', '.join(SCORE_COLUMNS)})")
    )
    centroids: list[Point] = []
    if not points.isEmpty():
        vectors = points.select(array_to_vector("point").alias("features"))
        model = KMeans(k=k, seed=SEED, tol=CONVERGENCE_TOLERANCE, maxIter=100).fit(
            vectors
        )
        centroids = _refine_centroids(
            points, [centroid.tolist() for centroid in model.clusterCenters()], k
        )
    return _assign_nearest_centroid(points, centroids).select(
        "supplier_id", "spi", "segment", "centre", "distance"
    )


def _assign_nearest_centroid(
    points: DataFrame, centroids: Sequence[Point]
) -> DataFrame:
    """Assign each point to its nearest centroid. Segment numbers start at 1."""
    squared_diffs = "zip_with(point, one, (a, b) -> (a - b) * (a - b))"
    return points.select(
        "*",
        *named_exprs(
            centres=f"CAST({literal(centroids)} AS array<array<double>>)",
            distances=f"transform(centres, one -> sqrt(aggregate({squared_diffs}, 0D, (a, b) -> a + b)))",
            distance="array_min(distances)",
            segment="int(array_position(distances, distance))",
            centre="element_at(centres, segment)",
        ),
    )


def _refine_centroids(
    points: DataFrame, centroids: Sequence[Point], k: int
) -> list[Point]:
    """Refine `centroids` until all have converged and no cluster is empty or missing.

    A missing centroid is reseeded at the point furthest from its own centroid, among the segments
    that can be split.
    """
    mean_exprs = ", ".join(f"avg(point[{axis}])" for axis in range(len(SCORE_COLUMNS)))
    aggregates = named_exprs(
        first_supplier="min(supplier_id)",
        mean=f"array({mean_exprs})",
        can_split="min(point) != max(point)",
        radius="max(distance)",
        outermost="max_by(point, distance)",
    )
    while True:
        segments = (
            _assign_nearest_centroid(points, centroids)
            .groupBy("centre")
            .agg(*aggregates)
            .take(k)
        )
        segments.sort(key=lambda segment: segment.first_supplier)
        splittable = [segment for segment in segments if segment.can_split]
        centroids = [segment.mean for segment in segments]
        if len(segments) < k and splittable:
            centroids.append(
                max(splittable, key=lambda segment: segment.radius).outermost
            )
        elif all(
            math.dist(segment.centre, segment.mean) <= CONVERGENCE_TOLERANCE
            for segment in segments
        ):
            return [segment.centre for segment in segments]
