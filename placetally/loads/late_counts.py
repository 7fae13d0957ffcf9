"""A count table loaded incrementally by arrival day, without dropping late-arriving posts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetally.defaults import WINDOW_MINUTES
from placetally.functions.times import floor_time, start_of_day, utc_day
from placetally.operators.posts import filter_countable_posts, decode_posts
from placetally.plans.lineage import new_shared_path
from placetally.sources.day_tables import DayTable, distinct_days

_SCHEMA = (
    "country STRING, window_start TIMESTAMP, post_count BIGINT, first_loaded DATE, last_changed DATE,"
    " added_later BIGINT, post_day DATE"
)


def load_arrival_days(
    records: DataFrame, target: str, last_day: date | None = None
) -> list[date]:
    """Merge the post counts of each arrival day not yet loaded, oldest first, and return those days.

    Each day is loaded only once, so set ``last_day`` to the last complete day if the topic is still receiving
    records. All pending days are decoded and counted in a single pass.
    """
    spark = records.sparkSession
    table = DayTable(target, "post_day")
    if last_day is not None:
        records = records.filter(
            F.col("record_time") < start_of_day(last_day + timedelta(days=1))
        )
    arrival_days = set(distinct_days(records, utc_day("record_time")))
    pending_days = sorted(
        map(date.fromisoformat, arrival_days - table.merged_labels(spark))
    )
    if pending_days:
        staging = DayTable(new_shared_path(spark, "increments"), "first_loaded")
        increments = staging.replace_days(
            _compute_daily_increments(records, pending_days)
        )
        for day in pending_days:
            table.merge(
                increments.filter(F.col("first_loaded") == day),
                _aggregate_counts,
                label=day.isoformat(),
            )
    return pending_days


def read_counts(spark: SparkSession, target: str) -> DataFrame:
    """Read the loaded counts, with the first and last arrival day that contributed to each."""
    return DayTable(target, "post_day").read(spark, _SCHEMA).drop("post_day")


def _compute_daily_increments(records: DataFrame, days: list[date]) -> DataFrame:
    """Compute the count increments of each arrival day, independently of the other days."""
    arrival_day = utc_day("record_time")
    # Unlike the isin filter, the lower bound is pushed down to the scan.
    pending_records = records.filter(
        (F.col("record_time") >= start_of_day(min(days))) & arrival_day.isin(days)
    )
    return (
        filter_countable_posts(decode_posts(pending_records))
        .groupBy(
            F.col("place").alias("country"),
            floor_time("event_time", WINDOW_MINUTES).alias("window_start"),
            arrival_day.alias("first_loaded"),
        )
        .agg(F.count("*").alias("post_count"))
        .withColumn("last_changed", F.col("first_loaded"))
        .withColumn("added_later", F.lit(0).cast("bigint"))
        .withColumn("post_day", utc_day("window_start"))
    )


def _aggregate_counts(rows: DataFrame) -> DataFrame:
    first_day_count = F.min_by(
        F.col("post_count") - F.col("added_later"), "first_loaded"
    )
    return rows.groupBy("post_day", "country", "window_start").agg(
        F.sum("post_count").alias("post_count"),
        F.min("first_loaded").alias("first_loaded"),
        F.max("last_changed").alias("last_changed"),
        (F.sum("post_count") - first_day_count).alias("added_later"),
    )
