"""Clustering of stocks by intraday volume profile."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.analytics.intraday import SLOTS, slot_volumes
from candlemill.operators.cleaning import filter_valid_bars
from candlemill.operators.ordering import with_row_number
from candlemill.operators.universe import exclude_index
from candlemill.scratch import checkpoint

# Profiles closer than this differ only by rounding error.
_PROFILE_EPSILON = 1e-12


def volume_profile_clusters(
    bars: DataFrame, n_clusters: int = 4, tolerance: float = 0.001
) -> DataFrame:
    """Cluster stocks with k-means on their fraction of volume per half hour.

    `cluster_code` is the smallest code in the stock's cluster and `distance` is the distance to
    that cluster's centroid. No other centroid is closer by more than `tolerance`.

    Spark's k-means is randomly initialised and may return fewer clusters. This version starts from
    equal-sized groups by opening volume share, so it is deterministic and at least as compact as
    that baseline. It reseeds an empty cluster at the stock farthest from its centroid. Each
    iteration is one aggregation that returns a row per cluster.
    """
    shares = slot_volumes(filter_valid_bars(exclude_index(bars)), ["code"])
    profiles = checkpoint(shares.select("code", "shares"))
    centroids, _ = _compute_centroids(_assign_initial_clusters(profiles, n_clusters))
    if not len(centroids):
        return profiles.select("code", "code", F.lit(0.0)).toDF(
            "code", "cluster_code", "distance"
        )

    nearest_cluster = (
        F.array_position("distances", F.array_min("distances")).cast("int") - 1
    )
    while True:
        members = profiles.withColumn("distances", _centroid_distances(centroids))
        members = members.withColumn("cluster", nearest_cluster)
        means, cluster_codes = _compute_centroids(members)
        if (
            len(means) < len(centroids)
            or _max_centroid_shift(centroids, means) > tolerance / 2
        ):
            centroids = means
            continue

        members = members.withColumn(
            "distance", _centroid_distances(means)[F.col("cluster")]
        )
        if len(means) < n_clusters:
            outlier = members.orderBy(F.desc("distance"), "code").first()
            if outlier["distance"] > _PROFILE_EPSILON:
                centroids = np.vstack([means, outlier["shares"]])
                continue
        cluster_code = F.lit(cluster_codes)[F.col("cluster")]
        return members.select("code", cluster_code.alias("cluster_code"), "distance")


def _assign_initial_clusters(profiles: DataFrame, n_clusters: int) -> DataFrame:
    """Assign equal-sized `cluster`s by opening volume share; earlier ones take any remainder."""
    size, remainder = divmod(profiles.count(), n_clusters)
    cuts = [size * cluster + min(cluster, remainder) for cluster in range(n_clusters)]
    with_opening = profiles.withColumn("opening", F.col("shares")[0])
    ranked = with_row_number(with_opening, "position", ["opening", "code"])
    return ranked.withColumn(
        "cluster", sum((F.col("position") > cut).cast("int") for cut in cuts)
    )


def _compute_centroids(members: DataFrame) -> tuple[np.ndarray, list[str]]:
    """Return the centroid and smallest code of each non-empty cluster, in cluster order."""
    centroid = F.array(*(F.avg(F.col("shares")[slot - 1]) for slot in SLOTS))
    rows = sorted(members.groupBy("cluster").agg(centroid, F.min("code")).collect())
    return np.array([row[1] for row in rows]), [row[2] for row in rows]


def _centroid_distances(centroids: np.ndarray) -> Column:
    """Return the Euclidean distance from a profile to each of the `centroids`."""

    def distance_to(centroid: Column) -> Column:
        squared_diffs = F.zip_with("shares", centroid, lambda x, y: (x - y) * (x - y))
        return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))

    return F.transform(F.lit(centroids.tolist()), distance_to)


def _max_centroid_shift(centroids: np.ndarray, new_centroids: np.ndarray) -> float:
    return np.linalg.norm(new_centroids - centroids, axis=1).max()
