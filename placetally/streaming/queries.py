"""Run the streaming jobs over the topics stored in a data folder until the backlog is processed.

Outputs and checkpoints are written to ``work_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
Rerunning a query with the same ``work_dir`` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetally.functions.payloads import may_contain
from placetally.inputs import read_archived_posts, read_post_stream
from placetally.operators.posts import decode_posts
from placetally.operators.results import decode_results
from placetally.plans.lineage import new_shared_path
from placetally.sources.deliveries import read_deliveries
from placetally.sources.tables import read_table, stored_topic, stream_table
from placetally.sources.topics import POSITION, FolderTopic
from placetally.streaming import alerts, conversations, ingest, local_events, windows
from placetally.streaming.lookup import follow_country
from placetally.streaming.publish import publish_counts
from placetally.streaming.runner import Run, append_to_folder, run_stream

_PUBLISHED_COLUMNS = ["country", "period_start", "period_end", "post_count"]
# A stored topic receives no new input, so a short idle timeout is enough.
_IDLE_SECONDS = 0.1


def publish_place_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count posts per place and five-minute window, and publish each closed window once as JSON.

    This is the main job. Returns one row per record read back from the result topic, with the window
    bounds as published. Windows that the final watermark hasn't reached remain in the checkpoint and
    are not published.
    """
    results = _publish(
        spark, data_dir, work_dir or new_shared_path(spark, "publish"), "UTC"
    )
    return decode_results(results.read(spark)).select(
        F.col("record_key").cast("string"), *_PUBLISHED_COLUMNS
    )


def lookup_country(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    country: str | None = None,
) -> DataFrame:
    """Return all published counts for one country, matched case-insensitively.

    This is the client job. Returns the partition, offset and full JSON payload of each matching record; matches are
    neither summed nor deduplicated. ``country`` defaults to the configured country.
    """
    results = stored_topic(data_dir, "result_records")
    return _look_up(spark, results, country, work_dir)


def publish_then_lookup(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    country: str | None = None,
    time_zone: str = "+08:00",
) -> DataFrame:
    """Publish all counts with timestamps in the given time zone, then look up one country in the results.

    Returns one row per match. Counting is case-sensitive but the lookup is not, so one window can produce a row
    for each case variant.
    """
    work_dir = work_dir or new_shared_path(spark, "publish")
    results = _publish(spark, data_dir, work_dir, time_zone)
    matches = _look_up(spark, results, country, f"{work_dir}/lookup")
    return decode_results(
        matches.withColumnRenamed("result_json", "record_value")
    ).select(*_PUBLISHED_COLUMNS)


def stream_sliding_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count posts per place in fifteen-minute windows that slide every five minutes.

    Returns one row per place and closed window. Each post falls into three windows, which gives dashboards a
    smoother series than the five-minute count.
    """
    return _append(
        windows.sliding_counts(read_post_stream(spark, data_dir)),
        "sliding_counts",
        work_dir,
    )


def stream_counts_by_true_country(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count posts per window and country, resolving places through the place directory.

    The main job publishes the raw place as the country. This query maps cities, venues and spelling variants to
    their country. Returns one row per country and closed window; unmatched places are grouped under a null country.
    """
    counts = windows.counts_by_country(
        read_post_stream(spark, data_dir),
        read_table(spark, data_dir, "place_directory"),
    )
    return _append(counts, "country_counts", work_dir)


def stream_counts_without_repeats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count posts from both the topic and the drop folder, deduplicating resent and redelivered posts.

    Posts are duplicates if all four fields are equal as strings. Returns one row per place and closed window.
    """
    file_posts = decode_posts(
        stream_table(spark, data_dir, "post_file_lines"), "line_text"
    )
    posts = read_post_stream(spark, data_dir).unionByName(
        file_posts, allowMissingColumns=True
    )
    return _append(windows.deduplicated_counts(posts), "distinct_counts", work_dir)


def approx_users_per_window(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct users per place and window, using fixed-size state.

    Returns one row per place and closed window, with the exact ``post_count`` and a ``user_estimate`` whose standard
    error is about 1%.
    """
    return _append(
        windows.counts_with_users(read_post_stream(spark, data_dir)),
        "user_counts",
        work_dir,
    )


def stream_hourly_peaks(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Roll up the five-minute counts into an hourly total and peak per place.

    Returns one row per place and closed UTC hour, with the number of non-empty windows and the peak window.
    Ties go to the earliest window.
    """
    return _append(
        windows.hourly_peaks(read_post_stream(spark, data_dir)),
        "hourly_peaks",
        work_dir,
    )


def stream_surge_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Alert when a place's window count exceeds its historical peak in the archive.

    Returns one row per closed window with at least three posts and more than the place's ``archive_peak``, which
    is 0 for a place without history.
    """
    surges = alerts.surge_alerts(
        read_post_stream(spark, data_dir), read_archived_posts(spark, data_dir)
    )
    return _append(surges, "surge_alerts", work_dir)


def stream_place_silence_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Alert when a previously active place has no posts for 25 minutes.

    Returns one row per activity session of at least five posts, once the watermark passes its alert time.
    Inactivity often indicates a producer failure.
    """
    return _append(
        alerts.silence_alerts(read_post_stream(spark, data_dir)),
        "silence_alerts",
        work_dir,
    )


def stream_feed_quality(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Monitor the share of countable records in the feed, to detect a faulty producer within minutes.

    Returns one row per closed five-minute arrival-time window, with rejected record counts by reason.
    ``is_degraded`` is true when at least five records, and more than a tenth of the total, are malformed.
    """
    return _append(
        alerts.compute_feed_quality(read_post_stream(spark, data_dir)),
        "feed_quality",
        work_dir,
    )


def stream_user_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Group each user's posts into sessions, with the first and last place of each.

    A gap of more than 30 minutes ends a session. Returns one row per session closed by the watermark.
    """
    return _append(
        conversations.sessionize_posts(read_post_stream(spark, data_dir)),
        "user_sessions",
        work_dir,
    )


def stream_mention_replies(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join posts to replies sent within ten minutes, to show interactions between places.

    A reply is a later post by another user, where each of the two posts mentions the other's author. Returns one
    row per pair of records, with the partition, offset and place of both.
    """
    posts = read_post_stream(spark, data_dir)
    if work_dir is None:
        # Posts without a mention only advance the watermark, which affects the join only if this run is resumed.
        # The filter references only the raw value, so Spark pushes it down ahead of parsing.
        posts = posts.filter(may_contain(F.col("record_value").cast("string"), "@"))
    return _append(
        conversations.join_mention_replies(posts), "mention_replies", work_dir
    )


def stream_route_late_posts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Route posts to the timely and overdue outputs, and return the overdue posts for correction.

    A post is overdue if it reaches the topic a minute or more after its window ends, in which case the main job may
    drop it. Returns one row per overdue record, with the seconds by which it missed that deadline.
    """
    work_dir = work_dir or new_shared_path(spark, "routing")
    posts_with_lateness = ingest.with_overdue_seconds(read_post_stream(spark, data_dir))
    writer = ingest.routing_writer(
        posts_with_lateness, f"{work_dir}/timely", f"{work_dir}/overdue"
    )
    run_stream(spark, writer, "route_posts", _backlog_run(work_dir))
    overdue_posts = read_deliveries(
        spark, f"{work_dir}/overdue", posts_with_lateness.schema
    )
    return overdue_posts.select(*POSITION, "place", "window_start", "overdue_seconds")


def detect_local_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Detect events, where many users in one area post about the same subject, and report them incrementally.

    Returns one row per event and closed window, with that window's post and user counts and the event's running total.
    ``other_areas`` is the number of other areas with a concurrent event for the same term.
    """
    work_dir = work_dir or new_shared_path(spark, "local_events")
    directory = read_table(spark, data_dir, "place_directory")
    writer = local_events.events_writer(
        read_post_stream(spark, data_dir), directory, work_dir, local_events.EventRule()
    )
    run_stream(spark, writer, "local_events", _backlog_run(work_dir))
    return local_events.read_reports(spark, work_dir)


def _publish(
    spark: SparkSession, data_dir: str, work_dir: str, time_zone: str
) -> FolderTopic:
    posts = stored_topic(data_dir, "post_records")
    results = FolderTopic(f"{work_dir}/results")
    checkpoint = f"{work_dir}/checkpoint"
    publish_counts(
        spark,
        posts,
        results,
        checkpoint,
        start="earliest",
        time_zone=time_zone,
        idle_seconds=_IDLE_SECONDS,
    )
    return results


def _look_up(
    spark: SparkSession, results: FolderTopic, country: str | None, work_dir: str | None
) -> DataFrame:
    return follow_country(
        spark,
        results,
        country,
        start="earliest",
        idle_seconds=_IDLE_SECONDS,
        work_dir=work_dir,
    )


def _append(stream: DataFrame, name: str, work_dir: str | None) -> DataFrame:
    work_dir = work_dir or new_shared_path(stream.sparkSession, name)
    return append_to_folder(stream, f"{work_dir}/{name}", name, _backlog_run(work_dir))


def _backlog_run(work_dir: str) -> Run:
    return Run.backlog(f"{work_dir}/checkpoint")
