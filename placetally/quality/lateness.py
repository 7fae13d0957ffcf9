"""Arrival delay metrics and the effect of allowed lateness on dropped posts and streaming state size."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetally.defaults import WINDOW_MINUTES
from placetally.functions.times import (
    DAY_MINUTES,
    HOUR_MINUTES,
    add_minutes,
    floor_time,
    seconds_between,
    utc_day,
)
from placetally.operators.posts import filter_countable_posts
from placetally.plans.joins import join_lookup
from placetally.plans.lineage import materialize
from placetally.plans.sequences import join_as_of, with_running
from placetally.sources.topics import ARRIVAL_ORDER

_PERCENTILES = (50, 95, 99)
# Limits the quantile rank error to 1/10,000 of the group size.
_QUANTILE_ACCURACY = 10_000


def compute_delay_quantiles(posts_df: DataFrame) -> DataFrame:
    """Compute the maximum and quantiles of event-to-arrival delay in seconds, per arrival day and partition."""
    delay = seconds_between("event_time", "record_time")
    quantiles = F.percentile_approx(
        delay, [percentile / 100 for percentile in _PERCENTILES], _QUANTILE_ACCURACY
    )
    return (
        posts_df.filter(F.col("event_time").isNotNull())
        .groupBy(utc_day("record_time").alias("arrival_day"), "record_partition")
        .agg(
            F.count("*").alias("record_count"),
            F.max(delay).alias("max_delay"),
            *[
                quantiles[index].alias(f"p{percentile}_delay")
                for index, percentile in enumerate(_PERCENTILES)
            ],
        )
    )


def loss_by_allowance(
    posts_df: DataFrame, allowances: Iterable[int], window_minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Count worst-case dropped posts and affected (place, window) groups per lateness allowance in minutes.

    A window closes on the first arrival whose event time is at or after the window end plus the allowance.
    A post is late if it arrives strictly after that, so only per-minute aggregates are sorted, never posts.
    """
    allowances = sorted(set(allowances))
    arrivals_df = materialize(_select_arrivals(posts_df, window_minutes))

    late_counts = [
        F.count_if(F.col("record_time") > F.col("closed_at")[index])
        for index in range(len(allowances))
    ]
    groups_df = (
        join_lookup(
            arrivals_df,
            _compute_window_close_times(arrivals_df, allowances),
            ["window_end"],
        )
        .groupBy("place", "window_end")
        .agg(F.count("*").alias("posts"), F.array(*late_counts).alias("late"))
    )
    loss_structs = [
        F.struct(
            F.lit(allowance).alias("allowance_minutes"),
            F.sum("posts").alias("counted_posts"),
            F.sum(F.col("late")[index]).alias("late_posts"),
            F.count_if(F.col("late")[index] > 0).alias("groups_affected"),
        )
        for index, allowance in enumerate(allowances)
    ]
    return (
        groups_df.agg(F.array(*loss_structs).alias("losses"))
        .select(F.inline("losses"))
        .fillna(0)
    )


def open_groups_by_hour(
    posts_df: DataFrame, lateness_minutes: int, window_minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Estimate the opened, closed and peak open (place, window) groups in streaming state per arrival hour.

    A group opens on its first post, unless that post is late, and closes with its window. State size is
    sampled at each minute boundary. Hours in which no group opens or closes are omitted.
    """
    by_minute = _select_arrivals(posts_df, window_minutes).groupBy(
        "place", "window_end", "minute"
    )
    arrivals_df = materialize(by_minute.agg(F.min("record_time").alias("record_time")))
    groups_df = arrivals_df.groupBy("place", "window_end").agg(
        F.min("record_time").alias("opened_at")
    )
    closed_at = F.col("closed_at")[0]
    is_open_event = F.col("end_no") == 0
    state_changes_df = (
        join_lookup(
            groups_df,
            _compute_window_close_times(arrivals_df, [lateness_minutes]),
            ["window_end"],
        )
        .filter(closed_at.isNull() | (F.col("opened_at") <= closed_at))
        .select(
            F.posexplode(F.array_compact(F.array("opened_at", closed_at))).alias(
                "end_no", "time"
            )
        )
        .groupBy(floor_time("time", 1).alias("minute"))
        .agg(
            F.count_if(is_open_event).alias("opened"),
            F.count_if(~is_open_event).alias("closed"),
        )
        .withColumn("held", F.col("opened") - F.col("closed"))
    )
    state_growth = F.greatest(F.col("opened") - F.col("closed"), F.lit(0))
    return (
        with_running(
            state_changes_df, [], ["minute"], utc_day("minute"), earlier={"held": F.sum}
        )
        .fillna(0, ["held"])
        .groupBy(floor_time("minute", HOUR_MINUTES).alias("hour_start"))
        .agg(
            F.sum("opened").alias("opened_groups"),
            F.sum("closed").alias("closed_groups"),
            F.max(F.col("held") + state_growth).alias("peak_open_groups"),
        )
    )


def _select_arrivals(posts_df: DataFrame, window_minutes: int) -> DataFrame:
    """Select the place, ``window_end``, event-time ``minute`` and arrival columns of countable posts."""
    window_end = add_minutes(
        floor_time("event_time", window_minutes), window_minutes
    ).alias("window_end")
    minute = floor_time("event_time", 1).alias("minute")
    return filter_countable_posts(posts_df).select(
        "place", window_end, minute, *ARRIVAL_ORDER
    )


def _compute_window_close_times(
    arrivals_df: DataFrame, allowances: list[int]
) -> DataFrame:
    """Return each ``window_end`` with ``closed_at``, the arrival time (if any) that closes it for each allowance."""
    first_arrivals_df = materialize(
        arrivals_df.groupBy("minute", "window_end").agg(
            F.min("record_time").alias("closed_at")
        )
    )
    deadlines_df = (
        first_arrivals_df.select("window_end")
        .distinct()
        .withColumn("allowance", F.explode(F.lit(allowances)))
        .withColumn("minute", add_minutes("window_end", F.col("allowance")))
    )
    close_times_df = join_as_of(
        deadlines_df,
        first_arrivals_df,
        [],
        "minute",
        ties_are_earlier=False,
        later={"closed_at": F.min},
        slice_minutes=DAY_MINUTES,
    )
    close_time_exprs = [
        F.min(F.when(F.col("allowance") == allowance, F.col("closed_at")))
        for allowance in allowances
    ]
    return close_times_df.groupBy("window_end").agg(
        F.array(*close_time_exprs).alias("closed_at")
    )
