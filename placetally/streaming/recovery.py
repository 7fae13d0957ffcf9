"""Recover open window counts from the checkpoint of a stopped main job."""

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetally.operators.counts import window_bounds
from placetally.operators.results import encode_results
from placetally.sources.folders import Folder, empty_dataframe
from placetally.sources.topics import FolderTopic
from placetally.streaming.runner import last_committed_batch

_COUNT_SCHEMA = (
    "country STRING, window_start TIMESTAMP, window_end TIMESTAMP, post_count BIGINT"
)


def read_open_window_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read counts from the ``publish_counts`` state store as of the last committed batch; empty if there is none.

    Each state partition is read by a separate task. No posts are read, and the checkpoint is not modified.
    """
    batch_id = last_committed_batch(spark, checkpoint)
    if batch_id is None:
        return empty_dataframe(spark, _COUNT_SCHEMA)
    state = (
        spark.read.format("statestore")
        .option("batchId", batch_id)
        .load(checkpoint)
        .select("key.*", "value.*")
    )
    return state.select(
        F.col("place").alias("country"),
        *window_bounds(),
        F.col("count").alias("post_count"),
    )


def recover_counts(
    spark: SparkSession, checkpoint: str, target: str, time_zone: str = "UTC"
) -> None:
    """Publish a stopped job's open windows, so its most recent counts are still available.

    Recovery is idempotent per checkpoint and batch. The resumed job publishes these windows once they close.

    Args:
        checkpoint: Checkpoint location of the stopped job.
        target: Folder topic for the provisional counts, separate from the job's output topic.
        time_zone: Time zone used to format window bounds.
    """
    Folder(spark, target).create()
    label = f"recovered-{zlib.crc32(checkpoint.encode()):08x}-{last_committed_batch(spark, checkpoint)}"
    FolderTopic(target).publish(
        encode_results(read_open_window_counts(spark, checkpoint), time_zone), label
    )
