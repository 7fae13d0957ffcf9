"""Retention policy for stored posts: delete expired posts, including users and messages, and keep only counts."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placetally.defaults import WINDOW_MINUTES
from placetally.functions.times import floor_time, parse_event_time, utc_day
from placetally.operators.counts import count_by_place_window
from placetally.operators.posts import with_event_time
from placetally.sources.day_tables import DayTable

_PARTITION_COLUMN = "post_day"
_COUNTS_SCHEMA = (
    "place STRING, window_start TIMESTAMP, expired_posts BIGINT, post_day DATE"
)


def expire_posts(
    spark: SparkSession, archive: str, counts: str, cutoff: datetime
) -> None:
    """Delete stored posts older than a cutoff, and add the countable ones to a count table.

    Posts without an event time are retained. Counts are merged exactly once, before deletion; a run interrupted after
    that is completed by the next run, regardless of its cutoff. Partitions after the cutoff are not read or rewritten.

    Args:
        archive: Path of a post table partitioned by ``post_day``, such as the one ``merge_posts_into_archive`` writes.
        counts: Path of the table of expired post counts per place and window. Must not be shared between archives.
        cutoff: Posts with an event time strictly before this are deleted. A naive datetime is treated as UTC.
    """
    posts_table = DayTable(archive, _PARTITION_COLUMN)
    counts_table = DayTable(counts, _PARTITION_COLUMN)
    for table in (posts_table, counts_table):
        table.finish_interrupted_merges(spark)
    if not posts_table.exists(spark):
        return
    schema = (
        spark.read.parquet(archive)
        .drop(_PARTITION_COLUMN)
        .schema.add(_PARTITION_COLUMN, "date")
    )
    counted_runs = counts_table.merged_labels(spark)
    for label in counted_runs - posts_table.merged_labels(spark):
        posts_table.delete(
            spark, schema, _is_before_cutoff(int(label.partition("_")[2])), label
        )

    aware_cutoff = cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=timezone.utc)
    cutoff_micros = round(aware_cutoff.timestamp() * 1_000_000)
    expired = posts_table.read(spark, schema).filter(_is_before_cutoff(cutoff_micros))
    if not expired.isEmpty():
        label = f"{len(counted_runs)}_{cutoff_micros}"
        counts_table.merge(_to_expired_counts(expired), _aggregate_counts, label)
        posts_table.delete(spark, schema, _is_before_cutoff(cutoff_micros), label)


def read_post_history(spark: SparkSession, archive: str, counts: str) -> DataFrame:
    """Return ``expired_posts`` and ``kept_posts`` per place and window. Either key may be null for retained posts."""
    expired = (
        DayTable(counts, _PARTITION_COLUMN)
        .read(spark, _COUNTS_SCHEMA)
        .withColumn("kept_posts", F.lit(0))
    )
    stored = with_event_time(
        DayTable(archive, _PARTITION_COLUMN).read(
            spark, "place STRING, creation_time STRING, post_day DATE"
        )
    )
    retained = stored.withColumns(
        {
            "window_start": floor_time("event_time", WINDOW_MINUTES),
            "expired_posts": F.lit(0),
            "kept_posts": F.lit(1),
        }
    )
    grouped = expired.union(retained.select(expired.columns)).groupBy(
        "place", "window_start"
    )
    return grouped.agg(
        *[F.sum(name).alias(name) for name in ("expired_posts", "kept_posts")]
    )


def _is_before_cutoff(cutoff_micros: int) -> Column:
    cutoff = F.timestamp_micros(F.lit(cutoff_micros))
    return (F.col(_PARTITION_COLUMN) <= utc_day(cutoff)) & (
        parse_event_time(F.col("creation_time")) < cutoff
    )


def _to_expired_counts(posts: DataFrame) -> DataFrame:
    counts = count_by_place_window(with_event_time(posts))
    projected = counts.select(
        "country", "window_start", "post_count", utc_day("window_start")
    )
    return projected.toDF("place", "window_start", "expired_posts", _PARTITION_COLUMN)


def _aggregate_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(_PARTITION_COLUMN, "place", "window_start").agg(
        F.sum("expired_posts").alias("expired_posts")
    )
