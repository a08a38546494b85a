"""K-means clustering of regions by their seasonal illness profile."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feverline.functions.columns import nan_to_null
from feverline.session import checkpoint_to_shared_folder

CLUSTERS = 4
REGIONS_PER_TASK = 200_000

# K-means restarts with a new seed if it leaves a cluster empty or does not converge within MAX_STEPS iterations.
MAX_STARTS = 20
MAX_STEPS = 300

_MONTHS = range(1, 13)


def monthly_profiles(surveillance: DataFrame) -> DataFrame:
    """Return each region's mean rates by calendar month, normalised by their average. All 12 months are required."""
    rates = surveillance.select(
        "region",
        F.month("week_start").alias("month"),
        nan_to_null("wili").alias("wili"),
    )
    means = [F.avg(F.when(F.col("month") == month, F.col("wili"))) for month in _MONTHS]
    region_stats = rates.groupBy("region").agg(
        F.count("wili").alias("weeks"),
        F.array(*means).alias("levels"),
        (sum(means) / len(means)).alias("average"),
    )
    # Round so that equal profiles compare equal regardless of floating-point summation order.
    profile = F.transform("levels", lambda mean: F.round(mean / F.col("average"), 12))
    return region_stats.filter(F.col("average") > 0).select(
        "region", "weeks", profile.alias("profile")
    )


def cluster_profiles(profiles: DataFrame, k: int = CLUSTERS) -> DataFrame:
    """Assign each region a ``cluster`` and compute its Euclidean ``distance`` from the centroid.

    Clusters are never empty. Fewer than ``k`` are returned only if there are fewer than ``k`` distinct profiles.
    """
    if k < 2:
        raise ValueError(f"At least two clusters are needed, not {k}")
    profiles = checkpoint_to_shared_folder(profiles)
    num_regions, num_distinct = profiles.agg(
        F.count("*"), F.count_distinct("profile")
    ).first()
    assigned = (
        _cluster_with_kmeans(profiles, num_regions, k)
        if num_distinct > k
        else _cluster_by_distinct_profile(profiles)
    )

    mean_profile = F.array(*(F.avg(F.col("profile")[month - 1]) for month in _MONTHS))
    centroids = assigned.groupBy("cluster").agg(mean_profile.alias("centre"))
    squared_diffs = F.zip_with("profile", "centre", lambda x, y: (x - y) * (x - y))
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # The centroids are safe to broadcast: there is only one row per cluster.
    with_centroids = assigned.join(F.broadcast(centroids), "cluster")
    return with_centroids.select(
        "region", "weeks", "cluster", distance.alias("distance")
    )


def _cluster_with_kmeans(profiles: DataFrame, num_regions: int, k: int) -> DataFrame:
    """Run k-means on rows partitioned and sorted by region, since centroid initialisation depends on row order."""
    points = profiles.withColumn("features", array_to_vector(F.col("profile")))
    partitioned = points.repartition(
        math.ceil(num_regions / REGIONS_PER_TASK), "region"
    ).sortWithinPartitions("region")
    for seed in range(MAX_STARTS):
        estimator = KMeans(k=k, seed=seed, initSteps=k, maxIter=MAX_STEPS, tol=1e-7)
        model = estimator.setPredictionCol("cluster").fit(partitioned)
        if (
            model.summary.numIter < MAX_STEPS
            and sum(size > 0 for size in model.summary.clusterSizes) == k
        ):
            return model.transform(points)
    raise ArithmeticError(
        f"K-means did not settle on {k} clusters from any of {MAX_STARTS} starts"
    )


def _cluster_by_distinct_profile(profiles: DataFrame) -> DataFrame:
    """Assign each distinct profile its own cluster. Used only when there are no more of them than clusters."""
    distinct_profiles = profiles.agg(F.sort_array(F.collect_set("profile"))).scalar()
    return profiles.withColumn(
        "cluster",
        (F.array_position(distinct_profiles, F.col("profile")) - 1).cast("int"),
    )
