"""Similarity search and clustering of stores by their hourly wait profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlake.operators.neighbours import distance, nearest_neighbours
from waitlake.session import materialize

PROFILE_HOURS = range(11, 22)

_STORES_PER_TASK = 200_000


def build_hourly_profiles(waits: DataFrame) -> DataFrame:
    """Build a ``vector`` per store of its mean wait in each of ``PROFILE_HOURS``, with 0 for hours without readings."""
    means = (
        F.avg(F.when(F.col("hour_of_day") == hour, F.col("wait_data")))
        for hour in PROFILE_HOURS
    )
    return waits.groupBy("store_id").agg(
        F.array(*(F.coalesce(mean, F.lit(0.0)) for mean in means)).alias("vector")
    )


def find_similar_stores(waits: DataFrame, n_neighbours: int = 5) -> DataFrame:
    """Find each store's nearest neighbours by hourly profile, excluding the store itself."""
    profiles = build_hourly_profiles(waits).withColumnRenamed("store_id", "id")
    return nearest_neighbours(
        profiles, len(PROFILE_HOURS), n_neighbours
    ).withColumnRenamed("id", "store_id")


def cluster_by_shape(
    waits: DataFrame, n_clusters: int = 4, seed: int = 0, n_runs: int = 3
) -> DataFrame:
    """Cluster stores by their profile normalised to sum to 1, keeping the best of ``n_runs`` k-means runs.

    A cluster's id is its smallest store id, and ``distance`` is measured to its centroid. There are fewer than
    ``n_clusters`` clusters only if there are fewer distinct normalised profiles.
    """
    dimensions = range(len(PROFILE_HOURS))
    total = F.aggregate("vector", F.lit(0.0), lambda acc, mean: acc + mean)
    normalised_profiles = materialize(
        build_hourly_profiles(waits)
        .withColumn("total", total)
        .filter("total > 0")
        .select(
            "store_id",
            F.transform("vector", lambda mean: mean / F.col("total")).alias("shape"),
        )
    )
    n_stores, n_distinct_profiles = normalised_profiles.agg(
        F.count("*"), F.count_distinct("shape")
    ).first()
    if n_distinct_profiles <= n_clusters:
        assignments = normalised_profiles.withColumn("prediction", F.col("shape"))
    else:
        assignments = _fit_best_k_means(
            normalised_profiles, n_stores, n_clusters, range(seed, seed + n_runs)
        )
    centroids = assignments.groupBy("prediction").agg(
        F.min("store_id").alias("cluster_id"),
        F.array(*(F.avg(F.col("shape")[axis]) for axis in dimensions)).alias("centre"),
    )
    # Safe to broadcast: the centroids have one row per cluster.
    return assignments.join(F.broadcast(centroids), "prediction").select(
        "store_id",
        "cluster_id",
        distance(F.col("shape"), F.col("centre"), len(dimensions)).alias("distance"),
    )


def _fit_best_k_means(
    profiles: DataFrame, n_stores: int, n_clusters: int, seeds: range
) -> DataFrame:
    """Add ``prediction`` from the k-means run with the fewest empty clusters, breaking ties by lowest training cost."""
    # K-means samples its initial centroids per partition. For a seed to be reproducible across environments, the
    # partitioning and row order must depend only on the data.
    repartitioned = profiles.repartition(
        4 + n_stores // _STORES_PER_TASK, "store_id"
    ).sortWithinPartitions("store_id")
    points = materialize(repartitioned).withColumn("features", array_to_vector("shape"))

    def get_ranking_key(model: KMeansModel) -> tuple[int, float]:
        return n_clusters - sum(size > 0 for size in model.summary.clusterSizes), round(
            model.summary.trainingCost, 9
        )

    k_means = KMeans(
        k=n_clusters, initSteps=n_clusters, maxIter=100, tol=1e-4, solver="row"
    )
    return min(
        (k_means.setSeed(seed).fit(points) for seed in seeds), key=get_ranking_key
    ).transform(points)
