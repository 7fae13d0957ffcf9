"""Windowed streaming aggregations over decoded posts. Each group is emitted once, when its window closes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetally.defaults import LATENESS_MINUTES, WINDOW_MINUTES
from placetally.operators.counts import (
    STREAM_TIME,
    as_event_time,
    count_by_place_window,
    event_window,
    with_watermark,
    window_bounds,
)
from placetally.operators.directory import with_directory_entry
from placetally.operators.posts import author, post_digest

# 2^13 registers: about 4 KB per group at most, for a standard error near 1%.
_SKETCH_PRECISION = 13


def sliding_counts(
    posts: DataFrame,
    window_minutes: int = 15,
    slide_minutes: int = WINDOW_MINUTES,
    lateness_minutes: int = LATENESS_MINUTES,
) -> DataFrame:
    """Count posts per place in windows of ``window_minutes`` that slide every ``slide_minutes``."""
    return count_by_place_window(posts, window_minutes, lateness_minutes, slide_minutes)


def counts_by_country(
    posts: DataFrame, directory: DataFrame, lateness_minutes: int = LATENESS_MINUTES
) -> DataFrame:
    """Count posts per window and country. Places missing from the directory are grouped under a null country."""
    watermarked = with_watermark(posts, lateness_minutes).select(
        "place", STREAM_TIME, "record_partition", "record_offset"
    )
    return (
        with_directory_entry(watermarked, directory, ["country_name"], "left")
        .groupBy(event_window(), "country_name")
        .agg(F.count("*").alias("post_count"))
        .select("country_name", *window_bounds(), "post_count")
    )


def deduplicated_counts(
    posts: DataFrame, lateness_minutes: int = LATENESS_MINUTES
) -> DataFrame:
    """Count distinct posts per place and window. Each post's digest is kept in state until its window closes.

    Deduplicating with an aggregation combines duplicates before the shuffle. ``dropDuplicates``
    would send every copy of a post to one task.
    """
    distinct_posts = (
        with_watermark(posts, lateness_minutes)
        .groupBy(event_window(), "place", post_digest().alias("digest"))
        .count()
    )
    return (
        distinct_posts.groupBy("window", "place")
        .agg(F.count("*").alias("post_count"))
        .select(F.col("place").alias("country"), *window_bounds(), "post_count")
    )


def counts_with_users(
    posts: DataFrame, lateness_minutes: int = LATENESS_MINUTES
) -> DataFrame:
    """Count posts per place and window, and estimate distinct users with HyperLogLog."""
    user_estimate = F.hll_sketch_estimate(F.hll_sketch_agg(author(), _SKETCH_PRECISION))
    return (
        with_watermark(posts, lateness_minutes)
        .groupBy(event_window(), "place")
        .agg(F.count("*").alias("post_count"), user_estimate.alias("user_estimate"))
        .select(
            F.col("place").alias("country"),
            *window_bounds(),
            "post_count",
            "user_estimate"
        )
        .drop("window_end")
    )


def hourly_peaks(
    posts: DataFrame, lateness_minutes: int = LATENESS_MINUTES
) -> DataFrame:
    """Compute each place's hourly total and peak window with a second aggregation over the closed windows."""
    window_counts = (
        with_watermark(posts, lateness_minutes)
        .groupBy(event_window(), "place")
        .agg(F.count("*").alias("posts"))
    )
    return (
        window_counts.withColumn("start", as_event_time("window.start"))
        .groupBy(F.window("window", "1 hour"), "place")
        .agg(
            F.sum("posts").alias("post_count"),
            F.count("*").cast("int").alias("active_windows"),
            F.max("posts").alias("peak_count"),
            F.min(F.struct(-F.col("posts"), "start"))["start"].alias("peak_start"),
        )
        .withColumn("hour_start", as_event_time("window.start"))
        .select(
            "place",
            "hour_start",
            "post_count",
            "active_windows",
            "peak_count",
            "peak_start",
        )
    )
