"""Core aggregation: post counts per place and event-time window."""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetally.defaults import LATENESS_MINUTES, WINDOW_MINUTES
from placetally.functions.times import DAY_MINUTES, add_minutes, floor_time
from placetally.operators.posts import filter_countable_posts, with_normalized_place

COUNT_COLUMNS = ["country", "window_start", "window_end", "post_count"]

# Spark's initial watermark is the Unix epoch, so pre-1970 posts would be treated as late. Streaming queries therefore
# shift event times forward by 2,000 calendar years and shift the results back.
STREAM_TIME = "stream_time"
_STREAM_TIME_LEAD_MINUTES = 5 * 146_097 * DAY_MINUTES


def with_stream_time(posts: DataFrame) -> DataFrame:
    """Add ``STREAM_TIME``, the shifted event time used for windows and watermarks."""
    return posts.withColumn(
        STREAM_TIME, add_minutes("event_time", _STREAM_TIME_LEAD_MINUTES)
    )


def as_event_time(stream_time: Column | str) -> Column:
    """Convert a ``STREAM_TIME`` timestamp back to event time."""
    return add_minutes(stream_time, -_STREAM_TIME_LEAD_MINUTES)


def event_window(
    minutes: int = WINDOW_MINUTES, slide_minutes: int | None = None
) -> Column:
    """Return the ``window`` [start, end) over ``STREAM_TIME``, aligned to the epoch in event time."""
    slide = _validate_minutes(minutes if slide_minutes is None else slide_minutes)
    durations = (_validate_minutes(minutes), slide, _STREAM_TIME_LEAD_MINUTES % slide)
    return F.window(STREAM_TIME, *[f"{duration} minutes" for duration in durations])


def window_bounds() -> list[Column]:
    """Flatten the ``window`` struct into the event-time columns ``window_start`` and ``window_end``."""
    return [
        as_event_time("window.start").alias("window_start"),
        as_event_time("window.end").alias("window_end"),
    ]


def with_watermark(
    posts: DataFrame, lateness_minutes: int = LATENESS_MINUTES
) -> DataFrame:
    """Filter to countable posts and set a watermark on ``STREAM_TIME`` with a delay of ``lateness_minutes``.

    A window closes when the watermark reaches its end, after which late posts for it are dropped. Posts that
    are filtered out never advance the watermark. The watermark has no effect on batch input.
    """
    return with_stream_time(filter_countable_posts(posts)).withWatermark(
        STREAM_TIME, f"{lateness_minutes} minutes"
    )


def count_by_place_window(
    posts: DataFrame,
    window_minutes: int = WINDOW_MINUTES,
    lateness_minutes: int | None = None,
    slide_minutes: int | None = None,
) -> DataFrame:
    """Count posts per raw place value and window. The place is returned unchanged as ``country``.

    Partial aggregation runs before the single shuffle, so high-volume places don't cause skew. Without
    ``lateness_minutes``, a streaming query keeps state for all windows indefinitely.
    """
    posts = (
        with_stream_time(filter_countable_posts(posts))
        if lateness_minutes is None
        else with_watermark(posts, lateness_minutes)
    )
    return (
        posts.groupBy(event_window(window_minutes, slide_minutes), "place")
        .agg(F.count("*").alias("post_count"))
        .select(F.col("place").alias("country"), *window_bounds(), "post_count")
    )


def count_by_place(posts: DataFrame) -> DataFrame:
    """Return the all-time ``post_count`` for each raw ``place`` value."""
    return (
        filter_countable_posts(posts)
        .groupBy("place")
        .agg(F.count("*").alias("post_count"))
    )


def count_by_normalized_place(posts: DataFrame) -> DataFrame:
    """Return the all-time ``post_count`` per ``folded_place``. Pre-aggregates to normalize each spelling only once."""
    return (
        with_normalized_place(count_by_place(posts))
        .groupBy("folded_place")
        .agg(F.sum("post_count").alias("post_count"))
    )


def count_at_window_lengths(
    posts: DataFrame, window_lengths: Iterable[int]
) -> DataFrame:
    """The count at several window lengths, told apart by ``window_minutes``.

    Posts are counted once, in the longest window that divides all lengths, and those counts are summed.
    """
    window_lengths = sorted({_validate_minutes(minutes) for minutes in window_lengths})
    window_length = F.col("window_minutes")
    return (
        count_by_place_window(posts, math.gcd(*window_lengths))
        .withColumn("window_minutes", F.explode(F.lit(window_lengths)))
        .groupBy(
            window_length,
            "country",
            floor_time("window_start", window_length).alias("window_start"),
        )
        .agg(F.sum("post_count").alias("post_count"))
        .withColumn("window_end", add_minutes("window_start", window_length))
        .select(window_length, *COUNT_COLUMNS)
    )


def _validate_minutes(minutes: int) -> int:
    if not isinstance(minutes, int) or minutes < 1:
        raise ValueError(
            f"a window length must be a whole positive number of minutes, got {minutes!r}"
        )
    return minutes
