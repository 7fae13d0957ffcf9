"""Rollups and chart series built from the latest counts (one row per country and window)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placetally.functions.times import (
    DAY_MINUTES,
    HOUR_MINUTES,
    add_minutes,
    floor_time,
    utc_clock,
    utc_day,
    utc_hour,
)
from placetally.sources.day_tables import DayTable

_MOVING_AVERAGE_HOURS = 3


def _aggregate_hourly(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy(
        "country", floor_time("window_start", HOUR_MINUTES).alias("hour_start")
    ).agg(F.sum("post_count").alias("post_count"), F.count("*").alias("result_count"))


def rollup_counts(counts_df: DataFrame) -> DataFrame:
    """Roll up counts at hourly, daily and all-time grain, per country and overall (null country)."""
    hour = F.col("hour_start")
    day = F.col("day_start")
    grouping_sets = [
        [*period, *country]
        for period in ([hour], [day], [])
        for country in (["country"], [])
    ]
    return (
        _aggregate_hourly(counts_df)
        .withColumn("day_start", floor_time(hour, DAY_MINUTES))
        .groupingSets(grouping_sets, hour, day, "country")
        .agg(
            F.sum("post_count").alias("post_count"),
            F.sum("result_count").alias("result_count"),
        )
        .filter(F.col("result_count") > 0)
        .select(
            F.when(hour.isNotNull(), "hour")
            .when(day.isNotNull(), "day")
            .otherwise("all")
            .alias("grain"),
            F.coalesce(hour, day).alias("period_start"),
            "country",
            "post_count",
            "result_count",
        )
    )


def fill_hourly_gaps(counts_df: DataFrame) -> DataFrame:
    """Zero-fill all 24 hours of each country and day with data, adding a running total and 3-hour moving average.

    The last two hours of each day are replicated into the next day as hours -2 and -1. This bounds
    each (country, day) window partition to 26 rows, regardless of the length of the series.
    """
    lookback_hours = _MOVING_AVERAGE_HOURS - 1
    hour_no = F.col("hour_no")
    daily_df = (
        _aggregate_hourly(counts_df)
        .withColumn("days_ahead", F.explode(F.lit([0, 1])))
        .withColumn("hour_no", utc_hour("hour_start") - 24 * F.col("days_ahead"))
        .filter(hour_no >= -lookback_hours)
        .groupBy(
            "country",
            add_minutes("hour_start", -hour_no * HOUR_MINUTES).alias("day_start"),
        )
        .agg(
            F.map_from_entries(F.collect_list(F.struct(hour_no, "post_count"))).alias(
                "counts"
            ),
            F.max(hour_no).alias("last_hour"),
        )
        .filter(F.col("last_hour") >= 0)
    )
    hourly_df = daily_df.withColumn(
        "hour_no", F.explode(F.sequence(F.lit(-lookback_hours), F.lit(23)))
    ).withColumn(
        "post_count", F.coalesce(F.try_element_at("counts", hour_no), F.lit(0))
    )
    day_window = Window.partitionBy("country", "day_start").orderBy(hour_no)
    return (
        hourly_df.select(
            "country",
            add_minutes("day_start", hour_no * HOUR_MINUTES).alias("hour_start"),
            "post_count",
            F.sum(F.when(hour_no >= 0, F.col("post_count")))
            .over(day_window)
            .alias("day_running_count"),
            (
                F.sum("post_count").over(day_window.rowsBetween(-lookback_hours, 0))
                / _MOVING_AVERAGE_HOURS
            ).alias("mean_3h"),
            hour_no,
        )
        .filter(hour_no >= 0)
        .drop("hour_no")
    )


def compute_daily_changes(counts_df: DataFrame) -> DataFrame:
    """Return each country's daily total with its totals exactly one and seven days earlier (0 if missing)."""

    def lagged_total(days_ago: int) -> Column:
        return F.sum(F.when(F.col("days_ago") == days_ago, F.col("total")))

    # Fan out each daily total to the dates that use it as a comparison baseline.
    return (
        counts_df.groupBy("country", utc_day("window_start").alias("day"))
        .agg(F.sum("post_count").alias("total"))
        .withColumn("days_ago", F.explode(F.lit([0, 1, 7])))
        .groupBy("country", F.date_add("day", "days_ago").alias("post_day"))
        .agg(
            lagged_total(0).alias("post_count"),
            lagged_total(1).alias("day_before_count"),
            lagged_total(7).alias("week_before_count"),
        )
        .filter(F.col("post_count").isNotNull())
        .withColumn("week_ratio", F.try_divide("post_count", "week_before_count"))
        .fillna(0, ["day_before_count", "week_before_count"])
    )


def build_daily_documents(counts_df: DataFrame) -> DataFrame:
    """Per country and day: the total, the earliest peak, and a ``series`` like ``09:05=2,13:40=11``.

    A day has a fixed number of windows, which bounds the series.
    """
    point = F.concat_ws("=", utc_clock("window_start"), "post_count")
    return counts_df.groupBy("country", utc_day("window_start").alias("post_day")).agg(
        F.sum("post_count").alias("post_count"),
        F.max("post_count").alias("peak_count"),
        F.min(F.struct(-F.col("post_count"), "window_start"))["window_start"].alias(
            "peak_start"
        ),
        F.array_join(F.sort_array(F.collect_list(point)), ",").alias("series"),
    )


def export_documents(documents_df: DataFrame, output_path: str) -> DataFrame:
    """Write ``build_daily_documents`` output as JSON Lines, overwriting any previous export, and read it back."""
    # Partitioning moves post_day into the directory name, so duplicate it to keep each document self-contained.
    export_df = documents_df.withColumn("day", F.col("post_day"))
    return DayTable(output_path, "post_day", "json").replace_all(export_df).drop("day")
