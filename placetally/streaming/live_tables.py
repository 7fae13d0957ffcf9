"""Materialized tables that are incrementally updated by a stream.

Windowed tables are partitioned by hour, so a batch reads and rewrites only the affected partitions.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from placetally.defaults import WINDOW_MINUTES
from placetally.functions.times import DAY_MINUTES, utc_day, utc_hour
from placetally.operators.counts import count_by_place_window
from placetally.operators.results import deduplicate_results, get_valid_results
from placetally.plans.ranking import top_per_group
from placetally.sources.day_tables import DayTable
from placetally.sources.topics import for_each_batch

_DAY, _HOUR = "post_day", "post_hour"
COUNTS_SCHEMA = "country STRING, window_start TIMESTAMP, window_end TIMESTAMP, post_count BIGINT, post_day DATE"
CURRENT_RESULTS_SCHEMA = f"{COUNTS_SCHEMA}, record_time TIMESTAMP, record_partition BIGINT, record_offset BIGINT"
LEADERBOARD_SCHEMA = "post_day DATE, rank_no INT, place STRING, post_count BIGINT"


def read_live_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the current contents of a table maintained by this module."""
    return DayTable(path, _DAY).read(spark, schema)


def counts_writer(
    posts: DataFrame, target: str, window_minutes: int = WINDOW_MINUTES
) -> DataStreamWriter:
    """Return a writer that upserts the running count per place and window. Late posts are never dropped.

    Windows that never close would cause unbounded state growth, so the query is stateless: each batch is
    aggregated independently and merged into the table exactly once.
    """
    table = DayTable(target, _DAY, within_day=(_HOUR,))

    def sum_counts(df: DataFrame) -> DataFrame:
        totals = df.groupBy("country", "window_start", "window_end").agg(
            F.sum("post_count").alias("post_count")
        )
        return _with_hour(totals)

    def merge_batch(batch: DataFrame, label: str) -> None:
        table.merge(
            _with_hour(count_by_place_window(batch, window_minutes)), sum_counts, label
        )

    return for_each_batch(posts.select("place", "event_time"), merge_batch)


def current_results_writer(
    records: DataFrame, target: str, window_minutes: int = WINDOW_MINUTES
) -> DataStreamWriter:
    """Return a writer that upserts the latest valid result per country and window, regardless of read order."""
    results = _with_hour(get_valid_results(records, window_minutes))
    table = DayTable(target, _DAY, within_day=(_HOUR,))
    return _upsert_writer(
        results, table, lambda df: _with_hour(deduplicate_results(df))
    )


def leaderboard_writer(
    posts: DataFrame, target: str, size: int = 10, lateness_minutes: int | None = None
) -> DataStreamWriter:
    """Return a writer that maintains each day's top ``size`` places by post count.

    All totals stay in the checkpoint. If ``lateness_minutes`` is set, they are evicted that long after their day ends.
    Totals never decrease, so only the stored top places and those updated by a batch need to be ranked.
    """

    def get_top_places(df: DataFrame) -> DataFrame:
        totals = df.groupBy(_DAY, "place").agg(F.max("post_count").alias("post_count"))
        return top_per_group(totals, [_DAY], [F.desc("post_count"), "place"], size)

    updated_totals = _with_day(
        count_by_place_window(posts, DAY_MINUTES, lateness_minutes)
    ).select(
        _DAY,
        F.lit(None).cast("int").alias("rank_no"),
        F.col("country").alias("place"),
        "post_count",
    )
    return _upsert_writer(
        updated_totals, DayTable(target, _DAY), get_top_places
    ).outputMode("update")


def _with_day(counts: DataFrame) -> DataFrame:
    return counts.withColumn(_DAY, utc_day("window_start"))


def _with_hour(counts: DataFrame) -> DataFrame:
    return _with_day(counts).withColumn(_HOUR, utc_hour("window_start"))


def _upsert_writer(
    updates: DataFrame, table: DayTable, combine: Callable[[DataFrame], DataFrame]
) -> DataStreamWriter:
    return for_each_batch(
        updates, lambda batch, label: table.merge(batch, combine, label)
    )
