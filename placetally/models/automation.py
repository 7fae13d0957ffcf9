"""Bot detection: score how likely each account is to be automated and down-weight its posts.

No labelled data is available, so the score combines heuristic signals that can each be verified manually.
Every signal ranges from 0 to 1:

- ``sleepless``: activity in the account's quietest six hours of the day, relative to a uniform distribution.
- ``flooding``: fraction of its posts in windows where it exceeds the per-user post limit.
- ``clockwork``: fraction of its intervals between posts that repeat its most frequent interval, to the second.
- ``hopping``: fraction of its posts sent from a different place within minutes of the previous post.
- ``repeating``: fraction of its posts with a message template that reuse one of its own templates.
- ``copying``: fraction of its posts with a message template whose template is shared by several accounts.

Human accounts also show these signals, so only the excess over the dataset's baseline contributes to the score.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetally.audience.inflation import MAX_POSTS_PER_USER_WINDOW
from placetally.defaults import WINDOW_MINUTES
from placetally.functions.text import fold, is_non_empty, normalise_message_template
from placetally.functions.times import HOUR_MINUTES, floor_time, period_number, utc_hour
from placetally.operators.posts import filter_posts_with_user, filter_countable_posts
from placetally.plans.joins import join_lookup
from placetally.plans.lineage import materialize, with_computed_once
from placetally.plans.sequences import with_previous

# Probability of automation implied by each signal alone at its maximum value.
SIGNAL_WEIGHTS = {
    "sleepless": 0.7,
    "flooding": 0.8,
    "clockwork": 0.9,
    "hopping": 0.7,
    "repeating": 0.8,
    "copying": 0.6,
}

_QUIET_HOURS = 6
_HOP_SECONDS = 600
# Shorter templates are ignored because they can match by chance.
_MIN_TEMPLATE_LENGTH = 16
_MIN_COPYING_USERS = 3
# Scores shrink towards 0 for accounts with few posts. At this post count, the score is halved.
_HALF_EVIDENCE_POSTS = 5
# A signal's baseline is its median over accounts with at least this many posts. It is capped
# so that the signal still contributes even if most of those accounts are automated.
_BASELINE_MIN_POSTS = 50
_MAX_SIGNAL_BASELINE = 0.5


def compute_automation_scores(posts: DataFrame) -> DataFrame:
    """Return each user's post count, signals, strongest signal (if any) and ``automation_score`` from 0 to 1.

    Signals are combined as independent evidence. Posts are deduplicated, and those without an event time are ignored.
    """
    history = _build_user_history(posts)
    signal_dfs = (
        _compute_rate_signals(history),
        _compute_interval_signals(history),
        _compute_template_signals(history),
    )
    signals = materialize(
        reduce(
            lambda left, right: left.join(right, "user_name", "left"), signal_dfs
        ).fillna(0.0)
    )
    signal_scores = {
        name: SIGNAL_WEIGHTS[name]
        * F.greatest(F.col(name) - baseline, F.lit(0.0))
        / (1 - baseline)
        for name, baseline in _compute_signal_baselines(signals).items()
    }
    top_signal = F.greatest(
        *[
            F.struct(score.alias("value"), F.lit(name).alias("name"))
            for name, score in signal_scores.items()
        ]
    )
    human_probability = math.prod(1 - score for score in signal_scores.values())
    confidence = F.col("post_count") / (F.col("post_count") + _HALF_EVIDENCE_POSTS)
    return signals.select(
        "user_name",
        "post_count",
        *SIGNAL_WEIGHTS,
        F.when(top_signal["value"] > 0, top_signal["name"]).alias("main_signal"),
        (confidence * (1 - human_probability)).alias("automation_score"),
    )


def compute_discounted_counts(posts: DataFrame, scores: DataFrame) -> DataFrame:
    """Return raw and discounted counts per place and window, the latter weighting posts by 1 minus the user's score."""
    user_counts = (
        filter_countable_posts(posts)
        .groupBy(
            "place",
            floor_time("event_time", WINDOW_MINUTES).alias("window_start"),
            "user_name",
        )
        .agg(F.count("*").alias("posts"))
    )
    weight = 1 - F.coalesce("automation_score", F.lit(0.0))
    return (
        join_lookup(
            user_counts,
            scores.select("user_name", "automation_score"),
            ["user_name"],
            "left",
        )
        .groupBy("place", "window_start")
        .agg(
            F.sum("posts").alias("post_count"),
            F.sum(weight * F.col("posts")).alias("discounted_count"),
        )
    )


def _build_user_history(posts: DataFrame) -> DataFrame:
    """Deduplicate posts that have a user and an event time, hashing text columns to keep rows small."""
    valid_posts = with_computed_once(
        filter_posts_with_user(posts).filter(F.col("event_time").isNotNull()),
        wording=normalise_message_template("msg"),
    )
    return materialize(
        valid_posts.select(
            "user_name",
            "event_time",
            F.when(is_non_empty("place"), F.xxhash64(fold("place"))).alias("place"),
            F.when(
                F.length("wording") >= _MIN_TEMPLATE_LENGTH, F.xxhash64("wording")
            ).alias("wording"),
            F.xxhash64("msg").alias("message"),
        ).distinct()
    )


def _compute_signal_baselines(signals: DataFrame) -> dict[str, float]:
    active_users = signals.filter(F.col("post_count") >= _BASELINE_MIN_POSTS)
    # Rounding reduces cardinality, which keeps the aggregation state of the exact median small.
    medians = active_users.agg(
        *[F.median(F.round(name, 2)).alias(name) for name in SIGNAL_WEIGHTS]
    ).first()
    return {
        name: min(medians[name] or 0.0, _MAX_SIGNAL_BASELINE) for name in SIGNAL_WEIGHTS
    }


def _compute_rate_signals(history: DataFrame) -> DataFrame:
    def count_active_hours(start_hour: int) -> Column:
        return F.count_if(F.pmod(F.col("hour") - start_hour, 24) < _QUIET_HOURS)

    posts = F.col("posts")
    return (
        history.groupBy(
            "user_name", floor_time("event_time", WINDOW_MINUTES).alias("window_start")
        )
        .agg(F.count("*").alias("posts"))
        .groupBy(
            "user_name", floor_time("window_start", HOUR_MINUTES).alias("hour_start")
        )
        .agg(
            F.sum(posts).alias("posts"),
            F.sum(F.when(posts > MAX_POSTS_PER_USER_WINDOW, posts)).alias(
                "flood_posts"
            ),
        )
        .withColumn("hour", utc_hour("hour_start"))
        .groupBy("user_name")
        .agg(
            F.sum(posts).alias("post_count"),
            (
                F.least(*map(count_active_hours, range(24)))
                / F.count("*")
                * (24 / _QUIET_HOURS)
            ).alias("sleepless"),
            (F.sum("flood_posts") / F.sum(posts)).alias("flooding"),
        )
    )


def _compute_interval_signals(history: DataFrame) -> DataFrame:
    order_columns = ["event_time", "place"]
    events = history.select("user_name", *order_columns).distinct()
    lagged_events = with_previous(
        events, ["user_name"], order_columns, period_number("event_time", 1)
    )
    interval_seconds = F.unix_seconds("event_time") - F.unix_seconds(
        "previous.event_time"
    )
    is_rapid_place_change = (interval_seconds <= _HOP_SECONDS) & (
        F.col("place") != F.col("previous.place")
    )
    return (
        lagged_events.filter(F.col("previous").isNotNull())
        .groupBy("user_name", interval_seconds.alias("pause"))
        .agg(
            F.count("*").alias("steps"), F.count_if(is_rapid_place_change).alias("hops")
        )
        .groupBy("user_name")
        .agg(
            ((F.max("steps") - 1) / F.sum("steps")).alias("clockwork"),
            (F.sum("hops") / F.sum("steps")).alias("hopping"),
        )
    )


def _compute_template_signals(history: DataFrame) -> DataFrame:
    template_counts = (
        history.filter(F.col("wording").isNotNull())
        .groupBy("user_name", "wording")
        .agg(F.count("*").alias("posts"))
    )
    shared_templates = (
        template_counts.groupBy("wording")
        .agg((F.count("*") >= _MIN_COPYING_USERS).alias("is_shared"))
        .filter("is_shared")
    )
    return (
        join_lookup(template_counts, shared_templates, ["wording"], "left")
        .groupBy("user_name")
        .agg(
            (1 - F.count("*") / F.sum("posts")).alias("repeating"),
            (F.sum(F.when(F.col("is_shared"), F.col("posts"))) / F.sum("posts")).alias(
                "copying"
            ),
        )
    )
