"""Run streaming queries until their source is idle."""

import logging
import time
import zlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from placetally.defaults import IDLE_MINUTES, WINDOW_MINUTES
from placetally.sources.folders import Folder
from placetally.sources.topics import START_POSITIONS, KafkaTopic, Topic
from placetally.streaming.progress import reporting
from placetally.streaming.state import state_settings

_log = logging.getLogger(__name__)

_STARTED_MARKER = "start-position-applied"
_MAX_POLL_SECONDS = 5.0


@dataclass(frozen=True)
class Run:
    """Checkpoint, timing and reporting settings for a streaming query.

    Args:
        checkpoint: Checkpoint location, which persists offsets and state between runs.
        idle_seconds: How long to wait for new input. If 0, the query processes the available data and stops.
        trigger_seconds: The interval between micro-batches. If 0, they run back to back.
        report_seconds: The interval between progress reports.
        reports: Optional output directory for progress reports. They are logged either way.
    """

    checkpoint: str
    idle_seconds: float = IDLE_MINUTES * 60
    trigger_seconds: float = 0
    report_seconds: float = WINDOW_MINUTES * 60
    reports: str | None = None

    def __post_init__(self) -> None:
        if (
            self.idle_seconds < 0
            or self.trigger_seconds < 0
            or self.report_seconds <= 0
        ):
            raise ValueError(
                f"durations must not be negative, and reports need an interval: {self}"
            )

    @classmethod
    def backlog(cls, checkpoint: str) -> "Run":
        """Create a run that processes the available data and then stops."""
        return cls(checkpoint, idle_seconds=0)


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, name: str, run: Run
) -> StreamingQuery:
    """Run a stream to completion and return the stopped query. Failures propagate to the caller.

    Stopping does not flush state: open windows stay in the checkpoint for the next run.
    """
    return await_and_stop(spark, start_stream(spark, writer, name, run), run)


def start_stream(
    spark: SparkSession, writer: DataStreamWriter, name: str, run: Run
) -> StreamingQuery:
    """Start a query. Its name includes a checkpoint path hash, so a session can run one job on several sources."""
    if run.idle_seconds == 0:
        writer = writer.trigger(availableNow=True)
    else:
        writer = with_trigger_interval(run.trigger_seconds, writer)
    return _start(spark, writer, name, run.checkpoint)


def _start(
    spark: SparkSession, writer: DataStreamWriter, name: str, checkpoint: str
) -> StreamingQuery:
    unique_name = f"{name}_{zlib.crc32(checkpoint.encode()):08x}"
    with state_settings(spark):
        return (
            writer.queryName(unique_name)
            .option("checkpointLocation", checkpoint)
            .start()
        )


def with_trigger_interval(seconds: float, writer: DataStreamWriter) -> DataStreamWriter:
    """Set a processing-time trigger on the writer. An interval of 0 runs micro-batches back to back."""
    return writer.trigger(processingTime=f"{round(seconds * 1000)} milliseconds")


def await_and_stop(
    spark: SparkSession, query: StreamingQuery, run: Run
) -> StreamingQuery:
    """Wait for a running query as configured by ``run``, then stop it, even on failure."""
    _log.info("%s started on checkpoint %s", query.name, run.checkpoint)
    with reporting(
        query,
        run.report_seconds,
        None if run.reports is None else Folder(spark, run.reports),
    ):
        try:
            if run.idle_seconds == 0:
                query.awaitTermination()
            else:
                await_idle(query, run.idle_seconds)
        finally:
            query.stop()
    return query


def await_idle(query: StreamingQuery, idle_seconds: float) -> None:
    """Block until the query has had no input for ``idle_seconds``, or is stopped externally.

    New input is detected from changes in the source offsets, because row counts would miss records
    dropped by a pushed-down filter. Offsets are compared only after the query has caught up, so the
    timeout never expires while input is pending or being processed.
    """
    poll_seconds = min(idle_seconds / 10, _MAX_POLL_SECONDS)
    previous_offsets = idle_since = None
    while True:
        query.processAllAvailable()
        latest_offsets = _get_end_offsets(query)
        if latest_offsets != previous_offsets:
            previous_offsets = latest_offsets
            idle_since = time.monotonic()
        if not query.isActive or time.monotonic() - idle_since >= idle_seconds:
            break
        time.sleep(poll_seconds)
    if error := query.exception():
        raise error


def _get_end_offsets(query: StreamingQuery) -> list[str]:
    progress = query.lastProgress
    return [source.endOffset for source in progress.sources] if progress else []


def last_committed_batch(spark: SparkSession, checkpoint: str) -> int | None:
    """Return the last committed batch ID in the checkpoint, or None if there are no commits."""
    return max(
        map(int, (Folder(spark, checkpoint) / "commits").names("[0-9]*")), default=None
    )


def follow_topic(
    spark: SparkSession,
    source: Topic,
    job: Callable[[DataFrame], DataStreamWriter],
    name: str,
    run: Run,
    start: str = "latest",
    batch_size: int | None = None,
) -> StreamingQuery:
    """Run ``job`` on a topic, resuming from the checkpoint if possible and otherwise beginning at ``start``.

    Args:
        source: The topic to read.
        start: ``latest`` skips the backlog, ``earliest`` reads it.
        batch_size: Maximum number of records (Kafka source) or files (file source) per micro-batch.
    """
    return await_and_stop(
        spark, start_following(spark, source, job, name, run, start, batch_size), run
    )


def start_following(
    spark: SparkSession,
    source: Topic,
    job: Callable[[DataFrame], DataStreamWriter],
    name: str,
    run: Run,
    start: str,
    batch_size: int | None,
) -> StreamingQuery:
    """Start the same query as ``follow_topic`` without waiting for it to finish."""
    if start not in START_POSITIONS:
        raise ValueError(f"start must be one of {START_POSITIONS}, got {start!r}")
    if isinstance(source, KafkaTopic):
        return start_stream(
            spark, job(source.stream(spark, start, batch_size)), name, run
        )

    # Starting on an empty directory commits no batch, so the marker is the only record of that start.
    checkpoint = Folder(spark, run.checkpoint)
    has_started = (
        checkpoint.holds(_STARTED_MARKER)
        or last_committed_batch(spark, run.checkpoint) is not None
    )
    if start == "latest" and not has_started:
        # File sources have no starting offset. An initial batch that filters out every file marks the backlog
        # as processed without opening any files. If that batch was interrupted, only that batch is replayed.
        empty_stream = source.stream(spark).filter(F.col("_metadata.file_size") < 0)
        skip_query = _start(
            spark, job(empty_stream).trigger(once=True), name, run.checkpoint
        )
        await_and_stop(spark, skip_query, Run.backlog(run.checkpoint))
    checkpoint.mark(_STARTED_MARKER)
    return start_stream(spark, job(source.stream(spark, batch_size)), name, run)


def folder_writer(stream_df: DataFrame, output_path: str) -> DataStreamWriter:
    """Return a writer that appends each row exactly once to a Parquet directory."""
    return (
        stream_df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_path)
    )


def append_to_folder(
    stream_df: DataFrame, output_path: str, name: str, run: Run
) -> DataFrame:
    """Append a stream to a Parquet directory, then return the directory's full contents."""
    run_stream(stream_df.sparkSession, folder_writer(stream_df, output_path), name, run)
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(output_path)
