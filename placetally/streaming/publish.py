"""The main job: count posts from a source topic and publish the counts to a target topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from placetally.defaults import (
    IDLE_WINDOWS,
    LATENESS_MINUTES,
    MAX_AHEAD_MINUTES,
    WINDOW_MINUTES,
)
from placetally.functions.times import add_minutes
from placetally.operators.counts import count_by_place_window
from placetally.operators.posts import filter_countable_posts, decode_posts
from placetally.operators.results import encode_results
from placetally.sources.topics import RECORD_COLUMNS, Topic
from placetally.streaming.runner import (
    Run,
    await_and_stop,
    folder_writer,
    follow_topic,
    start_following,
)

OUTPUT_MODES = ("append", "update", "complete")

_CATCH_UP_SECONDS = 0.1


def publish_counts(
    spark: SparkSession,
    source: Topic,
    target: Topic,
    checkpoint: str,
    *,
    start: str = "latest",
    window_minutes: int = WINDOW_MINUTES,
    lateness_minutes: int = LATENESS_MINUTES,
    max_ahead_minutes: int | None = None,
    set_aside: str | None = None,
    output_mode: str = "append",
    time_zone: str = "UTC",
    idle_seconds: float | None = None,
    batch_size: int | None = None,
    trigger_seconds: float = 0,
    report_seconds: float | None = None,
    reports: str | None = None,
) -> StreamingQuery:
    """Count posts per place and window, publish the counts as JSON, and return once the source is idle.

    Args:
        source: Topic to read posts from.
        target: Topic to publish counts to.
        checkpoint: Location that persists offsets, the watermark and open window state between runs.
        start: ``latest`` skips the backlog; ``earliest`` reads it. Checkpointed offsets take precedence.
        window_minutes: Window duration.
        lateness_minutes: Watermark delay relative to the latest event time.
        max_ahead_minutes: Drop posts whose event time exceeds their arrival time by more than this. If unset,
            one producer with clock skew can advance the watermark and close every open window.
        set_aside: Quarantine folder to which the raw record of each dropped future-dated post is written once.
            If set, ``max_ahead_minutes`` defaults to 1.
        output_mode: ``append`` publishes each window once, when it closes. ``update`` publishes the
            running totals that a batch changed. ``complete`` publishes all counts after every batch
            and never closes a window, so its state is unbounded.
        time_zone: Time zone used to format window bounds.
        idle_seconds: Idle timeout; five window durations by default. With 0 the job
            processes the available input and stops.
        batch_size: Maximum number of records (from a broker) or files (from a folder) per batch.
        trigger_seconds: Trigger interval; with 0, batches run back to back.
        report_seconds: Interval between progress reports; one window duration by default.
        reports: Optional folder for storing progress reports. They are logged either way.
    """
    if output_mode not in OUTPUT_MODES:
        raise ValueError(
            f"output_mode must be one of {OUTPUT_MODES}, got {output_mode!r}"
        )
    if idle_seconds is None:
        idle_seconds = IDLE_WINDOWS * window_minutes * 60
    if report_seconds is None:
        report_seconds = window_minutes * 60
    if max_ahead_minutes is None and set_aside is not None:
        max_ahead_minutes = MAX_AHEAD_MINUTES

    def build_counts_writer(records: DataFrame) -> DataStreamWriter:
        posts = decode_posts(records)
        if max_ahead_minutes is not None:
            posts = posts.filter(~_is_future_dated(max_ahead_minutes))
        counts = count_by_place_window(posts, window_minutes, lateness_minutes)
        return target.writer(encode_results(counts, time_zone)).outputMode(output_mode)

    def build_quarantine_writer(records: DataFrame) -> DataStreamWriter:
        future_dated_posts = filter_countable_posts(decode_posts(records)).filter(
            _is_future_dated(max_ahead_minutes)
        )
        return folder_writer(future_dated_posts.select(*RECORD_COLUMNS), set_aside)

    run = Run(checkpoint, idle_seconds, trigger_seconds, report_seconds, reports)
    if set_aside is None:
        return follow_topic(
            spark, source, build_counts_writer, "publish_counts", run, start, batch_size
        )

    # A query has only one sink, so a second query quarantines future-dated posts. It stops with the counts query.
    quarantine_run = Run(
        f"{checkpoint}/set-aside",
        min(idle_seconds, _CATCH_UP_SECONDS),
        trigger_seconds,
        report_seconds,
    )
    quarantine_query = start_following(
        spark,
        source,
        build_quarantine_writer,
        "set_aside",
        quarantine_run,
        start,
        batch_size,
    )
    try:
        counts_query = follow_topic(
            spark, source, build_counts_writer, "publish_counts", run, start, batch_size
        )
        await_and_stop(spark, quarantine_query, quarantine_run)
    finally:
        quarantine_query.stop()
    return counts_query


def _is_future_dated(max_ahead_minutes: int) -> Column:
    return F.col("event_time") > add_minutes("record_time", max_ahead_minutes)
