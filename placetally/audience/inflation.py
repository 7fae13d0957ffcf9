"""Detect count inflation from accounts that flood a window and from duplicate-message campaigns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetally.defaults import WINDOW_MINUTES
from placetally.functions.text import digest, fold, is_non_empty
from placetally.functions.times import HOUR_MINUTES, floor_time
from placetally.operators.posts import (
    filter_posts_with_user,
    filter_countable_posts,
    decode_payloads,
    decode_posts,
)
from placetally.plans.joins import join_lookup, apply_bloom_filter
from placetally.plans.lineage import (
    materialize,
    materialize_as_parquet,
    with_computed_once,
)
from placetally.sources.topics import POSITION

MAX_POSTS_PER_USER_WINDOW = 10


def count_posts_with_and_without_flooders(
    posts: DataFrame, max_posts: int = MAX_POSTS_PER_USER_WINDOW
) -> DataFrame:
    """Count posts per place and window, with and without users who exceed ``max_posts`` in that window."""
    window_start = floor_time("event_time", WINDOW_MINUTES).alias("window_start")
    post_count = F.col("posts")
    user_counts = materialize(
        filter_countable_posts(posts)
        .groupBy("place", window_start, "user_name")
        .agg(F.count("*").alias("posts"))
    )
    user_window_keys = ["user_name", "window_start"]
    flooders = (
        filter_posts_with_user(user_counts)
        .groupBy(user_window_keys)
        .agg((F.sum(post_count) > max_posts).alias("floods"))
        .filter("floods")
    )
    return (
        join_lookup(user_counts, flooders, user_window_keys, "left")
        .groupBy("place", "window_start")
        .agg(
            F.sum(post_count).alias("post_count"),
            F.sum(F.when(F.col("floods"), post_count).otherwise(0)).alias(
                "flood_posts"
            ),
            F.count("floods").alias("flooders"),
        )
        .withColumn("clean_count", F.col("post_count") - F.col("flood_posts"))
    )


def find_copied_messages(records: DataFrame, min_users: int = 3) -> DataFrame:
    """Find normalised messages posted by at least ``min_users`` distinct users within one clock hour.

    Messages are first counted by digest, which filters out most candidates. The text of each burst
    is recovered at the end by decoding just one of its raw ``records``.
    """
    message_keys = ["hour_start", "digest"]
    occurrences = materialize(
        with_computed_once(
            filter_posts_with_user(filter_countable_posts(decode_posts(records))),
            folded_msg=fold("msg"),
        )
        .filter(is_non_empty("folded_msg"))
        .withColumns(
            {
                "hour_start": floor_time("event_time", HOUR_MINUTES),
                "digest": digest("folded_msg"),
            }
        )
        .select(*message_keys, *POSITION, "user_name", "place", "event_time")
    )
    candidates = (
        occurrences.groupBy(message_keys)
        .count()
        .filter(F.col("count") >= min_users)
        .drop("count")
    )
    bursts = materialize_as_parquet(
        join_lookup(occurrences, candidates, message_keys, "semi")
        .groupBy(message_keys)
        .agg(
            F.count("*").alias("post_count"),
            F.count_distinct("user_name").alias("user_count"),
            F.count_distinct("place").alias("place_count"),
            F.min("event_time").alias("first_post_at"),
            F.max("event_time").alias("last_post_at"),
            F.min(F.struct(*POSITION)).alias("example"),
        )
        .filter(F.col("user_count") >= min_users)
        .select("*", "example.*")
    )
    return decode_payloads(
        apply_bloom_filter(records, bursts, POSITION).join(bursts, POSITION)
    ).select(
        "hour_start",
        fold("msg").alias("folded_msg"),
        "post_count",
        "user_count",
        "place_count",
        "first_post_at",
        "last_post_at",
    )
