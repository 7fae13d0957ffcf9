"""K-means clustering of places by their hourly posting activity in local time."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetally.operators.directory import count_by_local_time
from placetally.plans.lineage import materialize

_MAX_ITERATIONS = 100
# Centroid movement below this threshold is floating-point noise from the summation order across tasks.
_CONVERGENCE_TOLERANCE = 1e-12
_NUM_RESTARTS = 10


def hourly_profiles(
    posts: DataFrame, directory: DataFrame, min_posts: int = 10
) -> DataFrame:
    """Return each directory entry's ``post_count``, ``peak_hour`` and ``profile`` (share of posts per local hour)."""
    hour = F.col("local_hour")
    count = F.col("post_count")
    hourly_counts = F.array(
        *[F.sum(F.when(hour == h, count).otherwise(0)) for h in range(24)]
    )
    return (
        count_by_local_time(posts, directory)
        .groupBy("place_id")
        .agg(F.sum(count).alias("post_count"), hourly_counts.alias("by_hour"))
        .filter(count >= min_posts)
        .select(
            "place_id",
            count,
            (F.array_position("by_hour", F.array_max("by_hour")) - 1)
            .cast("int")
            .alias("peak_hour"),
            F.transform("by_hour", lambda posts_in_hour: posts_in_hour / count).alias(
                "profile"
            ),
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 3, seed: int = 0
) -> DataFrame:
    """Replace each ``profile`` with its ``cluster_no``. ``num_clusters`` is capped at the distinct profile count."""
    profiles = materialize(profiles)
    num_clusters = profiles.select("profile").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return profiles.withColumn("cluster_no", F.lit(0)).drop("profile")

    features = profiles.withColumn("features", array_to_vector(F.col("profile"))).drop(
        "profile"
    )
    for attempt in range(_NUM_RESTARTS):
        k_means = KMeans(
            k=num_clusters,
            seed=seed + attempt,
            maxIter=_MAX_ITERATIONS,
            tol=_CONVERGENCE_TOLERANCE,
        )
        model = k_means.setPredictionCol("cluster_no").fit(features)
        # Poor initialization can leave a cluster empty. If so, retry with a different seed.
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(features).drop("features")
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_NUM_RESTARTS} attempts"
    )
