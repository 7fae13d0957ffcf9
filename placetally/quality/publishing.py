"""Publisher health metrics: outages, delays, and counts that change after publication.

All functions take the output of ``get_valid_results``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetally.defaults import WINDOW_MINUTES
from placetally.functions.times import (
    DAY_MINUTES,
    HOUR_MINUTES,
    floor_time,
    period_number,
    seconds_between,
)
from placetally.operators.posts import filter_countable_posts
from placetally.plans.sequences import with_running
from placetally.sources.topics import ARRIVAL_ORDER


def find_outages(
    results_df: DataFrame, archive_df: DataFrame, min_windows: int
) -> DataFrame:
    """Find gaps of at least ``min_windows`` consecutive windows with no results between two published windows.

    The ``archived_posts`` column counts the posts that a backfill from ``archive_df`` would recover for the gap.
    """
    published_df = results_df.select(
        "window_start",
        F.col("window_end").alias("outage_start"),
        F.lit(0).alias("posts"),
    )
    archived_posts_df = filter_countable_posts(archive_df).select(
        floor_time("event_time", WINDOW_MINUTES), F.lit(None), F.lit(1)
    )
    windows_df = (
        published_df.union(archived_posts_df)
        .groupBy("window_start")
        .agg(F.max("outage_start").alias("outage_start"), F.sum("posts").alias("posts"))
        .withColumn("is_published", F.col("outage_start").isNotNull())
    )
    day = period_number("window_start", DAY_MINUTES)
    missing_windows = period_number("outage_end", WINDOW_MINUTES) - period_number(
        "outage_start", WINDOW_MINUTES
    )
    return (
        with_running(
            windows_df, [], ["window_start"], day, earlier={"outage_start": F.max}
        )
        .groupBy("outage_start")
        .agg(
            F.min(F.when(F.col("is_published"), F.col("window_start"))).alias(
                "outage_end"
            ),
            F.sum(F.when(F.col("is_published"), 0).otherwise(F.col("posts"))).alias(
                "archived_posts"
            ),
        )
        .filter(missing_windows >= max(min_windows, 1))
        .select(
            "outage_start",
            "outage_end",
            missing_windows.alias("missing_windows"),
            "archived_posts",
        )
    )


def compute_hourly_delays(results_df: DataFrame, target_seconds: int) -> DataFrame:
    """Summarize the delay in seconds from window end to each country's first result, by window start hour.

    A result is early if it was published before its window ended, as running totals are, and overdue if
    its delay exceeds ``target_seconds``.
    """
    delay = F.col("delay")
    return (
        results_df.groupBy("country", "window_start", "window_end")
        .agg(seconds_between("window_end", F.min("record_time")).alias("delay"))
        .groupBy(floor_time("window_start", HOUR_MINUTES).alias("hour_start"))
        .agg(
            F.count("*").alias("result_count"),
            F.count_if(delay < 0).alias("early_results"),
            F.count_if(delay > target_seconds).alias("overdue_results"),
            F.avg(delay).alias("mean_delay"),
            F.max(delay).alias("max_delay"),
        )
    )


def find_republished_results(results_df: DataFrame) -> DataFrame:
    """Find (country, window) pairs that were published more than once and classify how the count changed.

    ``change`` is ``resent`` if the count never changed, ``raised`` if the final count is the highest (typical
    of running totals and late posts), and ``lowered`` if a higher count was revised down.
    """
    publication = F.struct(*ARRIVAL_ORDER, "post_count")
    change = (
        F.when(F.col("lowest") == F.col("highest"), "resent")
        .when(F.col("last.post_count") == F.col("highest"), "raised")
        .otherwise("lowered")
    )
    return (
        results_df.groupBy("country", "window_start")
        .agg(
            F.count("*").alias("times_published"),
            F.min(publication).alias("first"),
            F.max(publication).alias("last"),
            F.min("post_count").alias("lowest"),
            F.max("post_count").alias("highest"),
        )
        .filter(F.col("times_published") > 1)
        .select(
            "country",
            "window_start",
            "times_published",
            F.col("first.post_count").alias("first_count"),
            F.col("last.post_count").alias("last_count"),
            seconds_between("first.record_time", "last.record_time").alias(
                "settling_seconds"
            ),
            change.alias("change"),
        )
    )
