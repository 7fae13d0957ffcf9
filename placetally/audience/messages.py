"""Message content analytics: hashtag statistics and post sampling."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetally.functions.text import hashtags
from placetally.functions.times import HOUR_MINUTES, add_minutes, floor_time
from placetally.operators.counts import count_by_place
from placetally.operators.posts import filter_countable_posts
from placetally.plans.ranking import top_per_group
from placetally.sources.topics import POSITION

# Merge the per-partition sketches in this many groups first, so that no single task has to merge them all.
_SKETCH_GROUPS = 256


def rank_trending_hashtags(
    posts: DataFrame, top_n: int = 3, min_posts: int = 2
) -> DataFrame:
    """Return the ``top_n`` hashtags per place and hour, ranked by hour-over-hour increase in post count."""
    hours_ago = F.col("hours_ago")
    count_delta = F.col("post_count") - F.col("previous_count")
    trending = (
        filter_countable_posts(posts)
        .withColumn("hashtag", F.explode(hashtags("msg")))
        .groupBy(
            "place", "hashtag", floor_time("event_time", HOUR_MINUTES).alias("hour")
        )
        .agg(F.count("*").alias("posts"))
        .withColumn("hours_ago", F.explode(F.lit([0, 1])))
        .groupBy(
            "place",
            "hashtag",
            add_minutes("hour", hours_ago * HOUR_MINUTES).alias("hour_start"),
        )
        .agg(
            F.sum(F.when(hours_ago == 0, F.col("posts")).otherwise(0)).alias(
                "post_count"
            ),
            F.sum(F.when(hours_ago == 1, F.col("posts")).otherwise(0)).alias(
                "previous_count"
            ),
        )
        .filter((F.col("post_count") >= min_posts) & (count_delta > 0))
    )
    return top_per_group(
        trending, ["place", "hour_start"], [count_delta.desc(), "hashtag"], top_n
    ).select(
        "place", "hour_start", "rank_no", "hashtag", "post_count", "previous_count"
    )


def estimate_frequent_hashtags(posts: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Estimate which hashtags make up at least ``min_share`` of all uses, with a fixed-size frequent-items sketch.

    The error bound is 3.5 * total uses / items tracked, which here is a tenth of the ``min_share`` threshold.
    """
    max_items_tracked = math.ceil(35 / min_share)
    top_k = math.ceil(2 / min_share)
    return (
        posts.select(F.explode(hashtags("msg")).alias("hashtag"))
        .groupBy((F.spark_partition_id() % _SKETCH_GROUPS).alias("sketch_group"))
        .agg(
            F.expr(f"approx_top_k_accumulate(hashtag, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("uses"),
        )
        # Group by a constant so that empty input produces no rows; Spark can't combine zero sketches.
        .groupBy(F.lit("all").alias("scope"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
            F.sum("uses").alias("total_uses"),
        )
        .select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_uses"
        )
        .toDF("hashtag", "use_estimate", "total_uses")
        .filter(F.col("use_estimate") >= min_share * F.col("total_uses"))
    )


def sample_by_place(
    posts: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of up to ``sample_size`` countable posts per place, with the place's total post count.

    Sampling uses a hash of each record's position, so it is deterministic regardless of row order or task retries.
    """
    candidates = filter_countable_posts(posts).select(
        *POSITION, "place", "user_name", "msg", "event_time"
    )
    sampled = top_per_group(
        candidates,
        ["place"],
        [F.xxhash64(F.lit(seed), *POSITION), *POSITION],
        sample_size,
    )
    totals = count_by_place(posts).withColumnRenamed("post_count", "place_posts")
    return sampled.join(totals, "place").select(*candidates.columns, "place_posts")
