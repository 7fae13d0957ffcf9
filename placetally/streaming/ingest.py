"""Sinks that retain data that would otherwise be lost: raw records before they expire, and late posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from placetally.defaults import LATENESS_MINUTES, WINDOW_MINUTES
from placetally.functions.times import add_minutes, floor_time, seconds_between, utc_day
from placetally.operators.posts import POST_COLUMNS, filter_countable_posts
from placetally.sources.deliveries import write_delivery
from placetally.sources.folders import Folder
from placetally.sources.topics import POSITION, RECORD_COLUMNS, for_each_batch
from placetally.streaming.runner import folder_writer


def landing_writer(records: DataFrame, target: str) -> DataStreamWriter:
    """Return a stream writer that stores unmodified records exactly once in a ``FolderTopic``, by arrival day."""
    records_with_day = records.select(
        *RECORD_COLUMNS, utc_day("record_time").alias("arrival_day")
    )
    return folder_writer(records_with_day, target).partitionBy("arrival_day")


def with_overdue_seconds(
    posts: DataFrame,
    window_minutes: int = WINDOW_MINUTES,
    lateness_minutes: int = LATENESS_MINUTES,
) -> DataFrame:
    """Return countable posts with their arrival time relative to the deadline (window end plus allowed lateness).

    ``overdue_seconds`` is negative for on-time posts. Unlike the watermark, it doesn't depend on other
    posts or on batch boundaries.
    """
    window_start = floor_time("event_time", window_minutes)
    deadline = add_minutes(window_start, window_minutes + lateness_minutes)
    return filter_countable_posts(posts).select(
        *POSITION,
        "record_time",
        *POST_COLUMNS,
        "event_time",
        window_start.alias("window_start"),
        F.floor(seconds_between(deadline, "record_time")).alias("overdue_seconds"),
    )


def routing_writer(
    posts: DataFrame, on_time_target: str, overdue_target: str
) -> DataStreamWriter:
    """Return a stream writer that routes ``with_overdue_seconds`` rows to the on-time or overdue folder exactly once."""
    for target in (on_time_target, overdue_target):
        Folder(posts.sparkSession, target).create()

    def route_batch(batch: DataFrame, label: str) -> None:
        batch.persist()
        try:
            write_delivery(
                batch.filter(F.col("overdue_seconds") < 0), on_time_target, label
            )
            write_delivery(
                batch.filter(F.col("overdue_seconds") >= 0), overdue_target, label
            )
        finally:
            batch.unpersist()

    return for_each_batch(posts, route_batch)
