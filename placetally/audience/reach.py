"""Audience metrics per place: daily active users, top users and weekly reach."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placetally.functions.times import utc_day
from placetally.operators.posts import (
    author,
    filter_posts_with_user,
    filter_countable_posts,
)
from placetally.plans.lineage import materialize
from placetally.plans.ranking import top_per_group

# 2^13 registers: at most about 4 KB per sketch, with a standard error of about 1%.
_SKETCH_PRECISION = 13


def compute_daily_audience(posts: DataFrame) -> DataFrame:
    """Count posts, distinct users, new users and users returning from the previous day, per place and day."""
    daily_activity = (
        filter_countable_posts(posts)
        .groupBy(
            "place",
            author().alias("user_name"),
            utc_day("event_time").alias("post_day"),
        )
        .agg(F.count("*").alias("posts"))
    )
    # Pre-aggregation limits each window partition to one row per day, however often the user posts.
    previous_active_day = F.lag("post_day").over(
        Window.partitionBy("place", "user_name").orderBy("post_day")
    )
    has_user = F.col("user_name").isNotNull()
    return (
        daily_activity.withColumn(
            "days_away", F.datediff("post_day", previous_active_day)
        )
        .groupBy("place", "post_day")
        .agg(
            F.sum("posts").alias("post_count"),
            F.count_if(has_user).alias("user_count"),
            F.count_if(has_user & F.col("days_away").isNull()).alias("new_users"),
            F.count_if(has_user & (F.col("days_away") == 1)).alias("returning_users"),
        )
    )


def rank_top_users(posts: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each place's ``top_n`` users by post count, with their share of its posts that have a user."""
    user_counts = materialize(
        filter_posts_with_user(filter_countable_posts(posts))
        .groupBy("place", "user_name")
        .agg(
            F.count("*").alias("post_count"), F.max("event_time").alias("last_post_at")
        )
    )
    totals = user_counts.groupBy("place").agg(F.sum("post_count").alias("place_posts"))
    return (
        top_per_group(
            user_counts, ["place"], [F.desc("post_count"), "user_name"], top_n
        )
        .join(totals, "place")
        .withColumn("place_share", F.col("post_count") / F.col("place_posts"))
        .select(
            "place", "rank_no", "user_name", "post_count", "place_share", "last_post_at"
        )
    )


def build_daily_user_sketches(posts: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of distinct ``users`` for each place and day."""
    return (
        filter_posts_with_user(filter_countable_posts(posts))
        .groupBy("place", utc_day("event_time").alias("post_day"))
        .agg(F.hll_sketch_agg("user_name", _SKETCH_PRECISION).alias("users"))
    )


def estimate_weekly_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per week (starting Monday) and place. A null place marks the total for all places."""
    daily_sketches = sketches.withColumns(
        {"weekday": F.weekday("post_day"), "week_start": F.trunc("post_day", "week")}
    )
    weekday_bitmask = F.bit_or(F.expr("shiftleft(1, weekday)"))
    return daily_sketches.groupingSets(
        [["week_start", "place"], ["week_start"]], "week_start", "place"
    ).agg(
        F.bit_count(weekday_bitmask).alias("active_days"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("user_estimate"),
    )
