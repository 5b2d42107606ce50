"""Cluster sessions by duration and event count."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lulltrack.models.behaviour import log_seconds
from lulltrack.sources.workspace import held, materialize


def cluster_sessions(
    sessions: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add ``cluster_no`` using k-means on log duration and log event count.

    Clusters are numbered from 1 by ascending centroid duration. Many sessions have identical
    features, so the model is fitted on the distinct points, weighted by their counts.
    """
    sessions = materialize(sessions, "sessions")
    x = log_seconds(F.col("duration_ms"))
    y = F.log("num_events")
    points = sessions.groupBy("duration_ms", "num_events").count()
    centroids = _fit_centroids(
        points.select(x.alias("x"), y.alias("y"), "count"), num_clusters, seed
    )

    def distance_to(cluster_no: int, centroid: tuple[float, float]) -> Column:
        squared_distance = F.pow(x - centroid[0], 2) + F.pow(y - centroid[1], 2)
        return F.struct(
            squared_distance.alias("distance"), F.lit(cluster_no).alias("number")
        )

    distances = [
        distance_to(cluster_no, centroid)
        for cluster_no, centroid in enumerate(centroids, 1)
    ]
    nearest = (
        F.array_min(F.array(*distances))["number"]
        if centroids
        else F.lit(None).cast("int")
    )
    return sessions.withColumn("cluster_no", nearest)


def _fit_centroids(
    points: DataFrame, num_clusters: int, seed: int
) -> list[tuple[float, float]]:
    with held(points) as (points, num_points):
        if num_points <= num_clusters:
            return sorted((point.x, point.y) for point in points.collect())
        vectors = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
            points
        )
        model = KMeans(
            k=num_clusters, weightCol="count", seed=seed, maxIter=100, tol=1e-3
        ).fit(vectors)
        return sorted(tuple(centroid.tolist()) for centroid in model.clusterCenters())
