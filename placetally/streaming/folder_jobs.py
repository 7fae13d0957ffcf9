"""Streaming jobs that read JSON files from a drop folder and need no Kafka broker."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from placetally.defaults import IDLE_MINUTES, WINDOW_MINUTES
from placetally.operators.counts import COUNT_COLUMNS
from placetally.operators.posts import POST_COLUMNS, decode_payloads, decode_posts
from placetally.plans.lineage import new_shared_path
from placetally.sources.drop_folder import stream_lines
from placetally.sources.folders import Folder
from placetally.streaming import live_tables
from placetally.streaming.runner import (
    Run,
    with_trigger_interval,
    folder_writer,
    run_stream,
)
from placetally.streaming.state import state_settings


def count_folder(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    window_minutes: int = WINDOW_MINUTES,
    idle_seconds: float = IDLE_MINUTES * 60,
    trigger_seconds: float = 0,
) -> DataFrame:
    """Incrementally update a counts table as files arrive in any order, and return it once the stream is idle.

    Args:
        folder: Drop folder for JSON Lines files. Each file is ingested once.
        target: Output table, with one row per place and window. It must only be used with this checkpoint.
        checkpoint: Checkpoint location, which tracks the ingested files.
        window_minutes: Window duration.
        idle_seconds: How long to wait for new files. If 0, the job processes the available files and stops.
        trigger_seconds: Trigger interval. If 0, micro-batches run back to back.
    """
    if Folder(spark, target).names(last=1) and not Folder(spark, checkpoint).names(
        last=1
    ):
        raise ValueError(
            f"{target} isn't empty, and the new checkpoint {checkpoint} would add all files to it again"
        )
    posts = decode_posts(stream_lines(spark, folder), "line_text")
    run_config = Run(checkpoint, idle_seconds, trigger_seconds)
    run_stream(
        spark,
        live_tables.counts_writer(posts, target, window_minutes),
        "count_folder",
        run_config,
    )
    return live_tables.read_live_table(spark, target, live_tables.COUNTS_SCHEMA).select(
        *COUNT_COLUMNS
    )


def start_preview(
    spark: SparkSession,
    folder: str,
    table: str,
    trigger_seconds: float = 10,
    work_dir: str | None = None,
) -> StreamingQuery:
    """Append payloads from incoming files to a named table that can be queried while the stream runs.

    Returns the running query. The table is file-backed, so its size is not limited to a single machine.

    Args:
        folder: Drop folder for JSON Lines files. Each file is ingested once.
        table: Table name in the session catalog.
        trigger_seconds: Trigger interval.
        work_dir: Folder for the table data and checkpoint. Defaults to a new shared folder.
    """
    work_dir = work_dir or new_shared_path(spark, "preview")
    checkpoint = f"{work_dir}/checkpoint"
    posts = decode_payloads(stream_lines(spark, folder), "line_text").select(
        *POST_COLUMNS
    )
    writer = with_trigger_interval(
        trigger_seconds, folder_writer(posts, f"{work_dir}/rows")
    )
    with state_settings(spark):
        return (
            writer.queryName(table)
            .option("checkpointLocation", checkpoint)
            .toTable(table)
        )
