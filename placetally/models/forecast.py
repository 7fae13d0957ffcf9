"""Seasonal forecast of hourly post counts: each place's daily profile multiplied by a global day-of-week factor."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetally.functions.times import (
    HOUR_MINUTES,
    add_minutes,
    period_number,
    start_of_day,
)
from placetally.operators.posts import filter_countable_posts
from placetally.plans.joins import join_lookup
from placetally.plans.lineage import materialize

_HOURS_PER_WEEK = 7 * 24
# Day-of-week factors are smoothed with a uniform prior equivalent to this many places.
_EVEN_PLACES = 20


def forecast_week(
    posts: DataFrame, first_day: date, training_weeks: int = 3, min_posts: int = 20
) -> DataFrame:
    """Return the hourly ``forecast`` and ``actual_count`` per place for the week starting on ``first_day``.

    Training uses only the preceding ``training_weeks``, and places with fewer than ``min_posts`` in that
    period are excluded. Each place's forecasts sum to its mean weekly count over the training period.
    """
    training_start = start_of_day(first_day - timedelta(weeks=training_weeks))
    training_hours = training_weeks * _HOURS_PER_WEEK
    hour_no = F.col("hour_no")
    hourly_counts = materialize(
        filter_countable_posts(posts)
        .withColumn(
            "hour_no",
            period_number("event_time", HOUR_MINUTES)
            - period_number(training_start, HOUR_MINUTES),
        )
        .filter(hour_no.between(0, training_hours + _HOURS_PER_WEEK - 1))
        .groupBy("place", hour_no)
        .agg(F.count("*").alias("posts"))
        # Aggregate to one row per place. The fixed number of hours bounds the row size.
        .groupBy("place")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(hour_no, "posts"))).alias(
                "hours"
            ),
            F.sum(F.when(hour_no < training_hours, F.col("posts"))).alias(
                "training_posts"
            ),
        )
        .filter(F.col("training_posts") >= min_posts)
    ).select("place", "training_posts", F.explode("hours").alias("hour_no", "posts"))
    training = hourly_counts.filter(hour_no < training_hours)

    profiles = _daily_profiles(training, 7 * training_weeks).withColumn(
        "day", F.explode(F.sequence(F.lit(0), F.lit(6)))
    )
    return (
        join_lookup(profiles, _weekday_factors(training), ["day"])
        .withColumn("hour_no", training_hours + 24 * F.col("day") + F.col("hour"))
        .join(hourly_counts, ["place", "hour_no"], "left")
        .select(
            "place",
            add_minutes(training_start, hour_no * HOUR_MINUTES).alias("hour_start"),
            F.coalesce("posts", F.lit(0)).alias("actual_count"),
            (F.col("level") * F.col("factor")).alias("forecast"),
        )
    )


def _daily_profiles(training: DataFrame, num_days: int) -> DataFrame:
    """Estimate the expected post count (``level``) for each place and ``hour`` of the day.

    Each hourly mean shrinks towards the adjacent hours by the fraction of the profile's roughness explained
    by day-to-day variance. This smooths sparse profiles while preserving consistent sharp peaks.
    """
    mean = F.sum("posts") / num_days
    variance_of_mean = (F.sum(F.pow("posts", 2)) / num_days - F.pow(mean, 2)) / (
        num_days - 1
    )
    place_stats = (
        training.groupBy("place", (F.col("hour_no") % 24).cast("int").alias("hour"))
        .agg(mean.alias("mean"), variance_of_mean.alias("noise"))
        .groupBy("place")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "mean"))).alias("means"),
            F.sum("noise").alias("noise"),
        )
    )

    def get_mean(hour: Column) -> Column:
        return F.coalesce(F.try_element_at("means", F.pmod(hour, 24)), F.lit(0.0))

    def compute_residual(hour: Column) -> Column:
        return get_mean(hour) / 2 - (get_mean(hour - 1) + get_mean(hour + 1)) / 4

    hours = F.sequence(F.lit(0), F.lit(23))
    hour = F.col("hour")
    roughness = F.aggregate(
        hours, F.lit(0.0), lambda acc, h: acc + F.pow(compute_residual(h), 2)
    )
    shrinkage = F.least(
        F.greatest(F.try_divide(F.col("noise") / 2, roughness), F.lit(0.0)), F.lit(1.0)
    )
    return (
        place_stats.withColumn("pull", shrinkage)
        .withColumn("hour", F.explode(hours))
        .select(
            "place",
            hour,
            (get_mean(hour) - F.col("pull") * compute_residual(hour)).alias("level"),
        )
    )


def _weekday_factors(training: DataFrame) -> DataFrame:
    """Compute a seasonal ``factor`` per ``day`` of the week, with mean 1. All places are weighted equally."""
    day = F.floor(F.col("hour_no") / 24) % 7
    post_share = F.col("posts") / F.col("training_posts")
    factors = [
        (7 * F.sum(F.when(day == d, post_share).otherwise(0)) + _EVEN_PLACES)
        / (F.sum(post_share) + _EVEN_PLACES)
        for d in range(7)
    ]
    return training.agg(F.array(*factors).alias("factors")).select(
        F.posexplode("factors").alias("day", "factor")
    )
