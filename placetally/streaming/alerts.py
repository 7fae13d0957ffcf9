"""Streaming alerts for per-place surges and inactivity, and for degraded feed quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetally.defaults import IDLE_MINUTES, LATENESS_MINUTES, WINDOW_MINUTES
from placetally.functions.times import add_minutes
from placetally.operators.counts import (
    STREAM_TIME,
    count_by_place_window,
    with_watermark,
)
from placetally.plans.lineage import materialize_as_parquet
from placetally.quality.quarantine import POST_REJECTION_REASONS, post_rejection_reason


def surge_alerts(
    posts: DataFrame,
    history: DataFrame,
    min_posts: int = 3,
    lateness_minutes: int = LATENESS_MINUTES,
) -> DataFrame:
    """Return the closed windows in which a place's post count exceeds its peak window count in ``history``.

    The peaks are materialized once when the job is built, to avoid recomputing them per batch. The join
    runs after aggregation, where even the busiest place has only one row per window.
    """
    peaks = (
        count_by_place_window(history)
        .groupBy("country")
        .agg(F.max("post_count").alias("archive_peak"))
    )
    candidates = count_by_place_window(posts, lateness_minutes=lateness_minutes).filter(
        F.col("post_count") >= min_posts
    )
    return (
        candidates.join(materialize_as_parquet(peaks), "country", "left")
        .fillna(0, ["archive_peak"])
        .filter(F.col("post_count") > F.col("archive_peak"))
        .select(
            F.col("country").alias("place"),
            "window_start",
            "post_count",
            "archive_peak",
        )
    )


def silence_alerts(
    posts: DataFrame,
    silence_minutes: int = IDLE_MINUTES,
    min_posts: int = 5,
    lateness_minutes: int = LATENESS_MINUTES,
) -> DataFrame:
    """Emit one alert when a place is inactive for ``silence_minutes`` after a session of at least ``min_posts``.

    The watermark, which posts from any place advance, triggers the alert. The inactive place need not post again.
    """
    # A post at exactly the alert time still extends the session, so widen the gap by 1 ms,
    # the watermark's resolution.
    gap = f"{silence_minutes} minutes 1 millisecond"
    return (
        with_watermark(posts, lateness_minutes)
        .groupBy(F.session_window(STREAM_TIME, gap), "place")
        .agg(
            add_minutes(F.max("event_time"), silence_minutes).alias("alert_at"),
            F.min("event_time").alias("active_since"),
            F.count("*").alias("post_count"),
        )
        .filter(F.col("post_count") >= min_posts)
        .drop("session_window")
    )


def compute_feed_quality(
    posts: DataFrame,
    max_invalid_ratio: float = 0.1,
    min_invalid: int = 5,
    lateness_minutes: int = LATENESS_MINUTES,
) -> DataFrame:
    """Count total records, countable posts and rejections by reason for each closed arrival-time window.

    ``is_degraded`` flags windows with at least ``min_invalid`` invalid records that make up more than
    ``max_invalid_ratio`` of the total. A post without a place is neither countable nor invalid.
    """
    rejection_reason = F.col("fault")
    invalid = F.col("record_count") - F.col("counted_posts") - F.col("no_place")
    return (
        posts.select("record_time", post_rejection_reason().alias("fault"))
        .withWatermark("record_time", f"{lateness_minutes} minutes")
        .groupBy(F.window("record_time", f"{WINDOW_MINUTES} minutes"))
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(rejection_reason.isNull()).alias("counted_posts"),
            *[
                F.count_if(rejection_reason == reason).alias(reason)
                for reason in POST_REJECTION_REASONS
            ],
        )
        .select(
            F.col("window.start").alias("arrival_start"),
            "record_count",
            "counted_posts",
            *POST_REJECTION_REASONS,
        )
        .withColumn(
            "is_degraded",
            (invalid >= min_invalid)
            & (invalid / F.col("record_count") > max_invalid_ratio),
        )
    )
