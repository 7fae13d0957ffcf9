"""Replay stored posts into a topic, as if their producers had sent them on time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetally.functions.times import utc_day
from placetally.operators.posts import PAYLOAD_FIELDS, POST_COLUMNS
from placetally.plans.ranking import with_row_numbers
from placetally.sources.day_tables import DayTable
from placetally.sources.folders import Folder
from placetally.sources.topics import RECORD_COLUMNS, FolderTopic


def write_topic(posts: DataFrame, target: str, partitions: int) -> FolderTopic:
    """Overwrite a folder topic with the posts, assigned round-robin by event time so partitions advance together.

    Each record's timestamp is its event time, or the earliest event time if it has none. Offsets are contiguous
    from 0. File timestamps follow the same order, so a stream reading a few files at a time sees no late posts.
    """
    if partitions < 1:
        raise ValueError(f"partitions must be at least 1, got {partitions}")
    sort_columns = ["event_time", *POST_COLUMNS]
    numbered = with_row_numbers(posts.select(*sort_columns), sort_columns)
    min_epoch_seconds = (
        numbered.agg(F.unix_seconds(F.min("event_time"))).first()[0] or 0
    )
    payload = F.struct(
        *[F.col(column).alias(name) for name, column in PAYLOAD_FIELDS.items()]
    )
    records = numbered.select(
        F.col("row_no") % partitions,
        F.call_function("div", F.col("row_no"), F.lit(partitions)),
        F.coalesce("event_time", F.timestamp_seconds(F.lit(min_epoch_seconds))),
        F.lit(None).cast("binary"),
        F.to_json(payload).cast("binary"),
    ).toDF(*RECORD_COLUMNS)

    table = DayTable(target, "arrival_day", arrives_by_day=True)
    table.replace_all(records.withColumn("arrival_day", utc_day("record_time")))
    folder = Folder(posts.sparkSession, target)
    folder.date_in_order(
        sorted(folder.paths("arrival_day=*/part-*"), key=lambda path: (len(path), path))
    )
    return FolderTopic(target)
