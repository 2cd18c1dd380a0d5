"""K-means clustering of tracks into flight profiles by maximum altitude and average speed.

Lloyd's algorithm is initialized from equal-sized altitude groups. Unlike random initialization,
this is deterministic and can only improve on grouping by altitude alone. Each iteration is one
aggregation that returns a row per cluster.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    inline,
    lit,
    stddev_samp,
    struct,
    transform,
    when,
)

from airtrace.dataset import Dataset
from airtrace.operators.quantiles import percentile_rank, values_at_ranks
from airtrace.schemas import TRACK_KEY
from airtrace.scratch import materialize

FEATURES = ("max_altitude_m", "avg_speed_ms")

Centre = Sequence[float]


def cluster_profiles(
    points: DataFrame, num_clusters: int = 5, tolerance: float = 0.02
) -> DataFrame:
    """Assign each track to its nearest centroid, numbering clusters by ascending altitude.

    Distances and ``tolerance``, the maximum centroid shift at convergence, are in standard
    deviations. Fewer clusters are returned only if there are too few distinct tracks. Each
    iteration before convergence lowers the total distance, so no iteration limit is needed.
    """
    if tolerance <= 0:
        raise ValueError("The tolerance must be positive")
    tracks = materialize(
        points.groupBy(*TRACK_KEY).agg(
            F.max("altitude_m").alias("max_altitude_m"),
            avg("speed_ms").alias("avg_speed_ms"),
        )
    )
    stddevs = tracks.agg(
        *(when(F.min(name) < F.max(name), stddev_samp(name)) for name in FEATURES)
    ).first()
    scales = [1 / stddev if stddev else 0.0 for stddev in stddevs]
    centroids = _altitude_group_means(tracks, num_clusters) or [(0.0, 0.0)]
    new_centroids, max_shift = _next_centres(tracks, centroids, scales, num_clusters)
    while max_shift > tolerance:
        centroids = new_centroids
        new_centroids, max_shift = _next_centres(
            tracks, centroids, scales, num_clusters
        )
    centroid = lit([list(centroid) for centroid in centroids])[col("cluster_id")]
    return tracks.withColumn(
        "cluster_id", _nearest_centre(centroids, scales)["cluster_id"]
    ).withColumns({"centre_altitude_m": centroid[0], "centre_speed_ms": centroid[1]})


def _altitude_group_means(tracks: DataFrame, num_groups: int) -> list[Centre]:
    ranks = {
        f"cut_{n}": percentile_rank(100 * n / num_groups)
        for n in range(1, num_groups + 1)
    }
    histogram = tracks.groupBy("max_altitude_m").count()
    quantiles = values_at_ranks(histogram, [], "max_altitude_m", ranks).first()
    group = sum(
        (col("max_altitude_m") > lit(quantile)).cast("int") for quantile in quantiles
    )
    means = tracks.groupBy(group).agg(array(*map(avg, FEATURES)).alias("mean"))
    return sorted(row.mean for row in means.collect())


def _nearest_centre(centroids: Sequence[Centre], scales: Sequence[float]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``cluster_id``."""

    def score_centroid(centroid: Column, cluster_id: Column) -> Column:
        deltas = [
            (col(name) - centroid[i]) * scales[i] for i, name in enumerate(FEATURES)
        ]
        squared_distance = sum(delta * delta for delta in deltas)
        return struct(
            squared_distance.alias("distance"), cluster_id.alias("cluster_id")
        )

    return array_min(
        transform(lit([list(centroid) for centroid in centroids]), score_centroid)
    )


def _next_centres(
    tracks: DataFrame,
    centroids: Sequence[Centre],
    scales: Sequence[float],
    num_clusters: int,
) -> tuple[list[Centre], float]:
    """Run one k-means iteration and return the new centroids and the maximum centroid shift.

    If there are too few clusters, the track furthest from its centroid seeds a new one.
    """
    features = array(*FEATURES)
    clusters = (
        tracks.select(*FEATURES, inline(array(_nearest_centre(centroids, scales))))
        .groupBy("cluster_id")
        .agg(
            array(*map(avg, FEATURES)).alias("mean"),
            (F.min(features) < F.max(features)).alias("divisible"),
            F.max(struct("distance", features.alias("features"))).alias("worst"),
        )
        .collect()
    )
    means = [cluster.mean for cluster in clusters]
    seed_candidates = [cluster.worst for cluster in clusters if cluster.divisible]
    if len(means) < num_clusters and seed_candidates:
        return sorted([*means, max(seed_candidates).features]), math.inf
    shifts = (
        math.hypot(
            *(
                (a - b) * scale
                for a, b, scale in zip(centroids[cluster_id], mean, scales)
            )
        )
        for cluster_id, mean, *_ in clusters
    )
    return sorted(means), max(shifts, default=0.0)


def flight_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tracks into five profiles by maximum altitude and average speed."""
    return cluster_profiles(Dataset(spark, data_dir).points())
