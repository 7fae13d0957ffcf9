"""Track user movement between places. High-volume users' posts are split into time buckets to avoid skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetally.functions.text import is_non_empty
from placetally.functions.times import DAY_MINUTES, add_minutes, period_number
from placetally.operators.posts import (
    filter_posts_with_user,
    filter_countable_posts,
    with_normalized_place,
)
from placetally.plans.sequences import answer_as_of, with_previous
from placetally.sources.topics import POSITION


def fill_places(posts: DataFrame, within_minutes: int = DAY_MINUTES) -> DataFrame:
    """Return posts that lack a place, forward-filled from the user's last place at most ``within_minutes`` earlier.

    Posts from the same second are eligible, and ties are broken by the smallest place name.
    """
    timestamped_posts = filter_posts_with_user(posts).filter(
        F.col("event_time").isNotNull()
    )
    has_place = is_non_empty("place")
    # Negate the timestamp so that min() picks the latest observation, then the smallest place name.
    observation = F.when(
        has_place, F.struct(-F.unix_seconds("event_time"), "place", "event_time")
    )
    filled = answer_as_of(
        timestamped_posts.select(
            *POSITION,
            "user_name",
            "event_time",
            observation.alias("sighting"),
            (~has_place).alias("placeless"),
        ),
        "placeless",
        ["user_name"],
        "event_time",
        ties_are_earlier=True,
        earlier={"sighting": F.min},
    )
    recent_observation = F.when(
        F.col("sighting.event_time") >= add_minutes("event_time", -within_minutes),
        F.col("sighting"),
    )
    return filled.select(
        *POSITION,
        "user_name",
        "event_time",
        recent_observation["place"].alias("filled_place"),
        recent_observation["event_time"].alias("place_seen_at"),
    )


def compute_place_flows(
    posts: DataFrame, within_minutes: int = DAY_MINUTES
) -> DataFrame:
    """Aggregate flows between normalized places from users' consecutive posts at most ``within_minutes`` apart.

    The median is exact. Its aggregation state is one count per distinct duration, bounded by ``within_minutes``.
    """
    visits = (
        with_normalized_place(filter_posts_with_user(filter_countable_posts(posts)))
        .select("user_name", "event_time", "folded_place")
        .distinct()
    )
    transitions = with_previous(
        visits,
        ["user_name"],
        ["event_time", "folded_place"],
        period_number("event_time", 1),
    ).select(
        "user_name",
        F.col("previous.folded_place").alias("from_place"),
        F.col("folded_place").alias("to_place"),
        (F.unix_seconds("event_time") - F.unix_seconds("previous.event_time")).alias(
            "seconds"
        ),
    )
    return (
        transitions.filter(
            (F.col("from_place") != F.col("to_place"))
            & (F.col("seconds") <= within_minutes * 60)
        )
        .groupBy("from_place", "to_place")
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("user_name").alias("user_count"),
            F.median("seconds").alias("median_seconds"),
        )
    )
