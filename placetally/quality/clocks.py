"""Producer clock skew detection and correction, using the topic's arrival timestamps as the reference."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetally.functions.times import utc_day
from placetally.operators.posts import filter_posts_with_user
from placetally.plans.joins import join_lookup
from placetally.plans.lineage import materialize, materialize_as_parquet
from placetally.plans.sequences import with_running
from placetally.sources.topics import POSITION

_ACCOUNT_DAY = ["user_name", "arrival_day"]
# Slice width used to rank the ``lead`` values of high-volume accounts.
_SLICE_SECONDS = 3_600


def correct_clock_skew(
    posts_df: DataFrame, tolerance_seconds: int = 60, min_inliers: int = 3
) -> DataFrame:
    """Return posts affected by clock skew, with their ``sent_time`` and ``corrected_time``.

    A post's ``lead`` is its event time minus its arrival time, rounded up to seconds. A post is corrected if its
    account's clock is skewed that day and its lead is closer to that skew than to 0, unless the corrected time
    would still be more than ``tolerance_seconds`` after its arrival.
    """
    timestamped_df = materialize_as_parquet(
        filter_posts_with_user(posts_df)
        .filter(F.col("event_time").isNotNull())
        .select(
            *POSITION,
            "user_name",
            "place",
            F.col("event_time").alias("sent_time"),
            utc_day("record_time").alias("arrival_day"),
            (F.unix_seconds("event_time") - F.unix_seconds("record_time")).alias(
                "lead"
            ),
        )
    )
    lead = F.col("lead")
    skew = F.col("clock_error_seconds")
    corrected_time = F.timestamp_seconds(F.unix_seconds("sent_time") - skew).alias(
        "corrected_time"
    )
    return (
        join_lookup(
            timestamped_df,
            _detect_clock_skew(timestamped_df, tolerance_seconds, min_inliers),
            _ACCOUNT_DAY,
        )
        .filter((F.abs(lead - skew) < F.abs(lead)) & (lead - skew <= tolerance_seconds))
        .select(
            *POSITION,
            "user_name",
            "place",
            skew,
            corrected_time,
            "sent_time",
            "arrival_day",
        )
    )


def _detect_clock_skew(
    timestamped_df: DataFrame, tolerance_seconds: int, min_inliers: int
) -> DataFrame:
    """Return the (account, day) pairs whose median lead is outside the tolerance.

    To rule out noise, at least ``min_inliers`` leads must be within the tolerance of the median. The median
    is exact and uses the higher of two middle values. It can only be outside the tolerance if at least half
    of the leads are, so only those accounts' leads are ranked.
    """
    lead, post_count = F.col("lead"), F.col("posts")
    exceeds_tolerance = F.abs(lead) > tolerance_seconds
    lead_counts_df = materialize(
        timestamped_df.groupBy(*_ACCOUNT_DAY, lead).agg(F.count("*").alias("posts"))
    )
    candidates_df = (
        lead_counts_df.groupBy(_ACCOUNT_DAY)
        .agg(
            F.sum(post_count).alias("total"),
            F.sum(F.when(exceeds_tolerance, post_count)).alias("off"),
        )
        .filter((2 * F.col("off") >= F.col("total")) & (F.col("total") >= min_inliers))
        .select(*_ACCOUNT_DAY, F.floor(F.col("total") / 2).alias("middle"))
    )
    ranked_df = join_lookup(lead_counts_df, candidates_df, _ACCOUNT_DAY).withColumn(
        "lower", post_count
    )
    ranked_df = with_running(
        ranked_df,
        _ACCOUNT_DAY,
        ["lead"],
        F.floor(lead / _SLICE_SECONDS),
        {"lower": F.sum},
    )
    is_median = (F.col("middle") - F.coalesce("lower", F.lit(0))).between(
        0, post_count - 1
    )
    medians_df = ranked_df.filter(is_median & exceeds_tolerance).select(
        *_ACCOUNT_DAY, lead.alias("clock_error_seconds")
    )
    return (
        join_lookup(lead_counts_df, medians_df, _ACCOUNT_DAY)
        .filter(F.abs(lead - F.col("clock_error_seconds")) <= tolerance_seconds)
        .groupBy(*_ACCOUNT_DAY, "clock_error_seconds")
        .agg(F.sum(post_count).alias("agreeing"))
        .filter(F.col("agreeing") >= min_inliers)
        .drop("agreeing")
    )
