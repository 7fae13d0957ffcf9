"""Detect local events: bursts of posts about one subject from many users in one area.

Posts are held in streaming state until their window closes. Closed windows are then processed as follows:

- Location. Posts are grouped by area, which is the enclosing city if the place directory has one.
- Burst detection. A term (a word or hashtag) bursts in an area if its growth over an earlier baseline is many
  times that of the rest of the feed. This excludes everyday words, however common locally, and feed-wide growth
  at startup or in the morning. When there is no history, after startup or an outage, a term bursts if its share
  of the area's messages is many times its share in other areas.
- Grouping. Each post is assigned to its most frequent bursting term, so posts that share several terms form one
  group. A group requires several users, so a single account cannot trigger an event.
- Continuity. An event is a run of consecutive windows in which an area has a group for the same term. Each
  window emits a report with the running totals.

There are no pairwise comparisons between posts, so an area's busiest window is aggregated like any other.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from placetally.defaults import LATENESS_MINUTES, WINDOW_MINUTES
from placetally.functions.text import digest, distinct_words
from placetally.functions.times import add_minutes, period_number
from placetally.operators.counts import (
    STREAM_TIME,
    as_event_time,
    event_window,
    with_watermark,
)
from placetally.operators.directory import with_areas, with_directory_entry
from placetally.operators.posts import filter_posts_with_user, with_normalized_place
from placetally.plans.joins import Lookup
from placetally.plans.lineage import caching
from placetally.sources.deliveries import (
    write_delivery,
    read_deliveries,
    read_latest_deliveries,
)
from placetally.sources.folders import Folder
from placetally.sources.topics import POSITION, for_each_batch

REPORT_SCHEMA = (
    "area STRING, country_name STRING, term STRING, started_at TIMESTAMP, reported_at TIMESTAMP, report_no INT,"
    " new_posts BIGINT, new_users BIGINT, post_count BIGINT, other_areas BIGINT"
)
_USAGE_SCHEMA = (
    "area STRING, country_name STRING, term STRING, window_no BIGINT, messages BIGINT"
)

_AREA_KEYS = ["area", "country_name"]
_AREA_TERM_KEYS = [*_AREA_KEYS, "term"]
# Minimum expected share of an area's messages for a term when there is no history, to allow for local vocabulary.
_LOCAL_SHARE = 1 / 32

_Cache = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class EventRule:
    """Thresholds and baseline settings for event detection.

    Args:
        min_users: Minimum number of distinct users per group and window.
        min_lift: Minimum ratio of a group's observed to expected user count.
        usual_windows: Number of baseline windows used to compute the expected count.
        grace_windows: Number of recent windows excluded from the baseline, so an event isn't compared with itself.
    """

    min_users: int = 5
    min_lift: float = 8
    usual_windows: int = 12
    grace_windows: int = 12

    @property
    def history_windows(self) -> int:
        """Total number of lookback windows."""
        return self.usual_windows + self.grace_windows


def events_writer(
    posts: DataFrame,
    directory: DataFrame,
    target: str,
    rule: EventRule,
    lateness_minutes: int = LATENESS_MINUTES,
) -> DataStreamWriter:
    """Return a writer that appends each event report once. Reports don't depend on batch boundaries.

    ``target`` also stores the term counts used as the baseline for later windows.
    """
    reports_path = f"{target}/reports"
    usage_path = f"{target}/usage"
    Folder(posts.sparkSession, reports_path).create()

    def process_batch(batch: DataFrame, label: str) -> None:
        spark = batch.sparkSession
        with caching() as cache:
            messages = cache(batch)
            first_window = messages.agg(F.min("window_no")).first()[0]
            if first_window is None:
                return
            write_delivery(_count_term_usage(messages), usage_path, label)
            # Windows close in order and each delivery has at least one, so the latest deliveries cover the lookback.
            history = read_latest_deliveries(
                spark, usage_path, _USAGE_SCHEMA, rule.history_windows + 1
            )
            history = history.filter(
                F.col("window_no") >= first_window - rule.history_windows
            )
            groups = _aggregate_burst_groups(
                messages, _detect_bursts(messages, history, rule, cache), cache
            )
            previous_reports = read_latest_deliveries(
                spark, reports_path, REPORT_SCHEMA, other_than=label
            )
            write_delivery(
                _build_reports(groups, previous_reports), reports_path, label
            )

    return for_each_batch(
        _closed_window_messages(posts, directory, lateness_minutes), process_batch
    )


def read_reports(spark: SparkSession, target: str) -> DataFrame:
    """Read all event reports. An event is keyed by area, country, term and ``started_at``."""
    return read_deliveries(spark, f"{target}/reports", REPORT_SCHEMA)


def _closed_window_messages(
    posts: DataFrame, directory: DataFrame, lateness_minutes: int
) -> DataFrame:
    """Return one row per message digest, user, area and closed window, with its ``terms`` and ``posts`` count."""
    normalized_posts = with_normalized_place(
        with_watermark(filter_posts_with_user(posts), lateness_minutes)
    ).select(*POSITION, "user_name", "place", "folded_place", STREAM_TIME, "msg")
    return (
        with_directory_entry(
            normalized_posts, with_areas(directory), _AREA_KEYS, "left"
        )
        .withColumn("area", F.coalesce("area", "folded_place"))
        # The country is a join key downstream, where a null would never match.
        .fillna("", ["country_name"])
        .groupBy(
            event_window(), *_AREA_KEYS, "user_name", digest("msg").alias("message")
        )
        .agg(F.count("*").alias("posts"), F.first(distinct_words("msg")).alias("terms"))
        .withColumn(
            "window_no", period_number(as_event_time("window.start"), WINDOW_MINUTES)
        )
        .drop("window")
    )


def _count_term_usage(messages: DataFrame) -> DataFrame:
    """Count messages per window, area and term, dropping counts of one. Rows with a null term hold feed totals."""
    count_expr = F.count("*").alias("messages")
    by_term = (
        messages.withColumn("term", F.explode("terms"))
        .groupBy(*_AREA_TERM_KEYS, "window_no")
        .agg(count_expr)
    )
    feed_totals = messages.groupBy("window_no").agg(count_expr)
    return by_term.filter(F.col("messages") > 1).unionByName(
        feed_totals, allowMissingColumns=True
    )


def _detect_bursts(
    messages: DataFrame, usage: DataFrame, rule: EventRule, cache: _Cache
) -> DataFrame:
    """Return the ``_count_term_usage`` rows whose message count meets their ``users_needed`` threshold."""
    message_count = F.col("messages")
    # Even a high-volume term has only one row per window. A window without a row may have had one message.
    baseline_window = Window.partitionBy(*_AREA_TERM_KEYS).orderBy("window_no")
    baseline_window = baseline_window.rangeBetween(
        -rule.history_windows, -rule.grace_windows - 1
    )
    baseline_count = (
        F.coalesce(F.sum(message_count - 1).over(baseline_window), F.lit(0))
        + rule.usual_windows
    )
    usage_stats = usage.withColumns(
        {"usual": baseline_count, "has_history": F.count("*").over(baseline_window) > 0}
    )

    feed_stats = usage_stats.filter(F.col("term").isNull())
    feed_stats = cache(
        feed_stats.select(
            "window_no", F.struct(message_count, "usual", "has_history").alias("feed")
        )
    )
    frequent_terms = usage_stats.filter(
        F.col("term").isNotNull() & (message_count >= rule.min_users)
    )
    with_feed_stats = Lookup(feed_stats, ["window_no"]).attach
    cold_start_messages = with_feed_stats(messages).filter(~F.col("feed.has_history"))

    expected_from_history = (
        F.col("usual")
        * (F.col("feed.messages") - message_count + 1)
        / F.col("feed.usual")
    )
    expected = F.when(F.col("feed.has_history"), expected_from_history).otherwise(
        F.col("by_other_areas")
    )
    return (
        with_feed_stats(frequent_terms)
        .join(
            _expected_by_other_areas(cold_start_messages, rule, cache),
            [*_AREA_TERM_KEYS, "window_no"],
            "left",
        )
        .filter(expected.isNotNull())
        .select(
            *usage.columns,
            F.greatest(rule.min_lift * expected, F.lit(rule.min_users)).alias(
                "users_needed"
            ),
        )
        .filter(message_count >= F.col("users_needed"))
    )


def _expected_by_other_areas(
    messages: DataFrame, rule: EventRule, cache: _Cache
) -> DataFrame:
    """Estimate each frequent term's message count (``by_other_areas``) from its mean share in other areas.

    The estimate is smoothed by adding one, since most messages in a low-volume area can share a word by chance.
    Windows with a single area have no baseline for comparison and produce no rows.
    """
    area_window_keys = [*_AREA_KEYS, "window_no"]
    term_window_keys = ["term", "window_no"]
    area_totals = cache(
        messages.groupBy(area_window_keys).agg(F.count("*").alias("area_messages"))
    )
    other_area_counts = (
        area_totals.groupBy("window_no")
        .agg((F.count("*") - 1).alias("others"))
        .filter("others > 0")
    )
    term_counts = (
        messages.withColumn("term", F.explode("terms"))
        .groupBy(*_AREA_TERM_KEYS, "window_no")
        .count()
    )
    share = F.col("count") / F.col("area_messages")
    term_counts = cache(Lookup(area_totals, area_window_keys).attach(term_counts))
    term_stats = term_counts.groupBy(term_window_keys).agg(
        F.sum(share).alias("shares"), F.max("count").alias("most")
    )

    frequent_terms = Lookup(other_area_counts, ["window_no"]).attach(
        term_counts.filter(F.col("count") >= rule.min_users)
    )
    frequent_terms = frequent_terms.join(
        term_stats.filter(F.col("most") >= rule.min_users), term_window_keys
    )
    expected_share = F.greatest(
        F.round((F.col("shares") - share) / F.col("others"), 6), F.lit(_LOCAL_SHARE)
    )
    return frequent_terms.select(
        *_AREA_TERM_KEYS,
        "window_no",
        (expected_share * F.col("area_messages") + 1).alias("by_other_areas"),
    )


def _aggregate_burst_groups(
    messages: DataFrame, bursts: DataFrame, cache: _Cache
) -> DataFrame:
    """Count the posts and users assigned to each bursting term, and the ``other_areas`` with a group for it."""
    groups = cache(
        Lookup(cache(bursts), [*_AREA_TERM_KEYS, "window_no"])
        .attach(messages.withColumn("term", F.explode("terms")).drop("terms"))
        .groupBy(*_AREA_KEYS, "window_no", "user_name", "message", "posts")
        .agg(
            F.min(F.struct(-F.col("messages"), "term", "users_needed")).alias(
                "commonest"
            )
        )
        .groupBy(*_AREA_KEYS, "window_no", "commonest.term", "commonest.users_needed")
        .agg(
            F.sum("posts").alias("new_posts"),
            F.count_distinct("user_name").alias("new_users"),
        )
        .filter(F.col("new_users") >= F.col("users_needed"))
    )
    # A term has at most one group per area and window.
    return groups.withColumn(
        "other_areas", F.count("*").over(Window.partitionBy("term", "window_no")) - 1
    )


def _build_reports(groups: DataFrame, previous_reports: DataFrame) -> DataFrame:
    """Build one report per group, continuing running totals from ``previous_reports`` across consecutive windows."""
    # Gaps and islands: window number minus row number is constant within a run of consecutive windows.
    run_id = F.col("window_no") - F.row_number().over(
        Window.partitionBy(*_AREA_TERM_KEYS).orderBy("window_no")
    )
    cumulative_window = Window.partitionBy(*_AREA_TERM_KEYS, "run").orderBy("window_no")
    window_start = F.timestamp_seconds(F.col("window_no") * WINDOW_MINUTES * 60)
    runs = groups.withColumn("run", run_id).withColumns(
        {
            "run_start": F.min(window_start).over(cumulative_window),
            "run_reports": F.row_number().over(cumulative_window),
            "run_posts": F.sum("new_posts").over(cumulative_window),
        }
    )
    previous_totals = previous_reports.fillna("", ["country_name"]).select(
        *_AREA_TERM_KEYS,
        F.col("reported_at").alias("run_start"),
        "started_at",
        "report_no",
        "post_count",
    )
    return (
        runs.join(previous_totals, [*_AREA_TERM_KEYS, "run_start"], "left")
        .fillna(0, ["report_no", "post_count"])
        .select(
            "area",
            F.nullif("country_name", F.lit("")).alias("country_name"),
            "term",
            F.coalesce("started_at", "run_start").alias("started_at"),
            add_minutes(window_start, WINDOW_MINUTES).alias("reported_at"),
            (F.col("report_no") + F.col("run_reports")).alias("report_no"),
            "new_posts",
            "new_users",
            (F.col("post_count") + F.col("run_posts")).alias("post_count"),
            "other_areas",
        )
    )
