"""Entry points for running data quality checks against a data directory.

Quarantined records and corrections are written to ``work_dir``, by default a new directory under ``spark.checkpoint.dir``.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetally.defaults import LATENESS_MINUTES, WINDOW_MINUTES
from placetally.functions.times import utc_day
from placetally.inputs import (
    read_archived_posts,
    read_published_results,
    read_latest_counts,
    read_topic_posts,
)
from placetally.loads.exports import write_result_records
from placetally.operators.counts import count_by_place_window
from placetally.operators.posts import decode_posts
from placetally.operators.results import decode_results
from placetally.plans.lineage import new_shared_path, materialize
from placetally.quality import (
    clocks,
    corrections,
    directory_health,
    lateness,
    publishing,
    quarantine,
    topic_health,
)
from placetally.sources.day_tables import DayTable, distinct_days
from placetally.sources.tables import read_table
from placetally.sources.topics import POSITION


def quarantine_bad_posts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid post records with a rejection reason, so that producers can be fixed.

    Returns one row per rejected record. The reason is the first of ``no_value``, ``unreadable``, ``no_place``,
    ``no_time`` and ``bad_time`` that applies. The job fails unless every record is written to exactly one of the
    two output tables.
    """
    records_df = read_table(spark, data_dir, "post_records")
    rejected_df = quarantine.split_posts(
        records_df, work_dir or new_shared_path(spark, "quarantine")
    ).rejected
    return rejected_df.select(
        *POSITION,
        "reason",
        F.octet_length("record_value").cast("bigint").alias("value_bytes")
    )


def quarantine_bad_results(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid records from the result topic with a rejection reason.

    Returns one row per rejected record. The reason is the first of ``wrong_key``, ``unreadable``, ``no_country``,
    ``bad_count``, ``bad_time`` and ``bad_window`` that applies. Valid results are written alongside them.
    """
    records_df = read_table(spark, data_dir, "result_records")
    rejected_df = quarantine.split_results(
        records_df, work_dir or new_shared_path(spark, "quarantine")
    ).rejected
    return rejected_df.select(*POSITION, "reason")


def repair_unescaped_results(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Recover published counts whose JSON is malformed due to an unescaped quote or backslash in the place.

    Each is written as a valid record with its original topic position. Returns one row per repaired record,
    decoded from the stored output.
    """
    table = DayTable(work_dir or new_shared_path(spark, "repaired"), "arrival_day")
    records_df = read_table(spark, data_dir, "result_records")
    arrival_day = utc_day("record_time")
    repaired_df = corrections.repair_results(records_df).withColumn(
        "arrival_day", arrival_day
    )
    stored_df = table.replace_days(repaired_df, distinct_days(records_df, arrival_day))
    return decode_results(stored_df).select(
        *POSITION, "country", "post_count", "window_start", "window_end"
    )


def reconcile_published_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reconcile published counts against a recount of the posts, and write corrections where they differ.

    Returns one row per country in each window that both topics cover. The ``status`` of the published count is
    ``equal``, ``too_low``, ``too_high``, ``unpublished`` or ``unexpected``. A rerun overwrites the corrections
    for every audited day.
    """
    recounts_df = count_by_place_window(read_topic_posts(spark, data_dir))
    audit_df = materialize(
        corrections.reconcile(recounts_df, read_latest_counts(spark, data_dir))
    )
    target = work_dir or new_shared_path(spark, "corrections")
    audited_days = distinct_days(audit_df, utc_day("window_start"))
    write_result_records(
        corrections.corrected_counts(audit_df), target, days=audited_days
    )
    return audit_df


def correct_producer_clocks(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate each account's clock skew from arrival times, and correct its posts to fall in the right window.

    Returns one row per corrected record of ``skewed_post_records``. ``clock_error_seconds`` is positive for a clock that
    runs ahead. The stored table also keeps the original event time, and a rerun overwrites the arrival days it covers.
    """
    table = DayTable(work_dir or new_shared_path(spark, "redated"), "arrival_day")
    records_df = read_table(spark, data_dir, "skewed_post_records")
    corrected_df = clocks.correct_clock_skew(decode_posts(records_df))
    return table.replace_days(
        corrected_df, distinct_days(records_df, utc_day("record_time"))
    ).drop("sent_time", "arrival_day")


def find_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offsets in both topics, which indicate lost or expired records.

    Returns one row per gap between two records in a partition, with its size and the arrival times on either side.
    """
    posts_df = read_table(spark, data_dir, "post_records").withColumn(
        "topic_name", F.lit("posts")
    )
    results_df = read_table(spark, data_dir, "result_records").withColumn(
        "topic_name", F.lit("results")
    )
    return topic_health.detect_offset_gaps(posts_df.unionByName(results_df))


def partition_load_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly traffic and key skew for each partition of the post topic.

    Returns one row per UTC hour and partition, with its record count, bytes, share of the hour's traffic, and the
    record count of its most frequent key. Use it to size the job and to spot hot partitions.
    """
    return topic_health.compute_hourly_load(read_table(spark, data_dir, "post_records"))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types that producers send each day, and whether they are in the schema.

    Returns one row per arrival day, top-level field and type, with its share of that day's parseable records.
    Renamed or retyped fields show up here before they show up as a drop in the counts.
    """
    return topic_health.compute_schema_drift(
        read_table(spark, data_dir, "post_records")
    )


def find_input_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List idle periods on the post topic and flag those that would stop the job.

    Returns one row per gap of at least five minutes between arrivals. ``stops_job`` marks gaps that reach the
    default idle timeout.
    """
    return topic_health.detect_arrival_gaps(read_table(spark, data_dir, "post_records"))


def lateness_loss_by_allowance(
    spark: SparkSession,
    data_dir: str,
    allowances: Iterable[int] = (0, 1, 5, 15, 60, 1440),
) -> DataFrame:
    """Measure how many posts could be dropped under each lateness allowance.

    Returns one row per allowance in minutes, with the number of posts that arrived after their window could have
    closed and the number of groups affected. This is the worst case: larger batches drop fewer posts.
    """
    return lateness.loss_by_allowance(read_topic_posts(spark, data_dir), allowances)


def state_size_by_hour(
    spark: SparkSession,
    data_dir: str,
    lateness_minutes: int = LATENESS_MINUTES,
    window_minutes: int = WINDOW_MINUTES,
) -> DataFrame:
    """Size the main job's state for a window length and lateness allowance, without running it.

    One row per UTC hour of arrival, with the groups of place and window that open and close in it and the
    most that are open at once. A checkpoint fixes its partition count, so ask this before the first start.
    """
    return lateness.open_groups_by_hour(
        read_topic_posts(spark, data_dir), lateness_minutes, window_minutes
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor how long posts take to reach the topic, per day and partition.

    Returns one row per arrival day and partition, with the exact maximum and the approximate median, 95th and 99th
    percentiles of the delay in seconds.
    """
    return lateness.compute_delay_quantiles(read_topic_posts(spark, data_dir))


def find_publishing_outages(
    spark: SparkSession, data_dir: str, min_windows: int = 3
) -> DataFrame:
    """List the time ranges with no published counts, so that they can be backfilled.

    Returns one row per gap of at least ``min_windows`` consecutive windows without a valid result, with the
    number of archived posts in that gap.
    """
    return publishing.find_outages(
        read_published_results(spark, data_dir),
        read_archived_posts(spark, data_dir),
        min_windows,
    )


def publish_delay_by_hour(
    spark: SparkSession, data_dir: str, target_seconds: int = 300
) -> DataFrame:
    """Report dashboard freshness as the delay from window end to each count's first publication.

    Returns one row per window start hour, with the mean and maximum delay in seconds, and the number of results
    that were early or exceeded ``target_seconds``.
    """
    return publishing.compute_hourly_delays(
        read_published_results(spark, data_dir), target_seconds
    )


def find_republished_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List counts that were published more than once, to distinguish harmless duplicates from restatements.

    Returns one row per republished country and window, with its first and last count, the time between them, and
    whether it was resent, raised or lowered.
    """
    return publishing.find_republished_results(read_published_results(spark, data_dir))


def audit_place_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List place directory faults with the number of posts they affect, so that fixes can be prioritized.

    Returns one row per directory entry and fault: an unknown parent, a cycle, a name shadowed by another entry, or
    a missing country or UTC offset.
    """
    directory_df = read_table(spark, data_dir, "place_directory")
    return directory_health.find_directory_faults(
        read_topic_posts(spark, data_dir), directory_df
    )
