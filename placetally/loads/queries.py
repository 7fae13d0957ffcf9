"""Entry points for running the batch counts and loads on a data directory.

Tables are written to ``work_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from placetally.defaults import WINDOW_MINUTES
from placetally.inputs import read_archived_posts, read_topic_posts
from placetally.loads import archive, exports, late_counts, replay
from placetally.operators.counts import count_at_window_lengths, count_by_place_window
from placetally.operators.posts import POST_COLUMNS, decode_payloads
from placetally.operators.results import decode_results, has_result_key
from placetally.plans.lineage import new_shared_path
from placetally.sources.tables import read_table
from placetally.sources.topics import POSITION


def count_posts_by_place_window(
    spark: SparkSession, data_dir: str, window_minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Count the stored topic's posts per place and window (five minutes by default).

    Returns one row per exact place value and non-empty window. As a batch query it emits every window and keeps
    all late posts, which makes it the reference result for the streaming jobs.
    """
    return count_by_place_window(read_topic_posts(spark, data_dir), window_minutes)


def counts_by_window_length(
    spark: SparkSession, data_dir: str, lengths: Iterable[int] = (1, 7, 60)
) -> DataFrame:
    """Count posts per place at several window lengths, for dashboards with zoom levels.

    One row per length in minutes, place and window. Windows are aligned to 1970-01-01 UTC, not to the hour.
    """
    return count_at_window_lengths(read_topic_posts(spark, data_dir), lengths)


def decode_post_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the raw post topic to a typed table, keeping each record's partition and offset.

    Returns one row per record, read back from the table. Nothing is filtered: a malformed value yields null fields,
    and an invalid timestamp yields a null ``event_time``.
    """
    target = work_dir or new_shared_path(spark, "posts")
    return exports.write_posts(
        read_table(spark, data_dir, "post_records"), target
    ).drop("arrival_day")


def decode_result_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse published counts back into typed columns; malformed fields become null.

    Returns one row per record with a result key, including redeliveries. Values are not validated, so a count may be
    negative and a period may not be a valid window.
    """
    published = read_table(spark, data_dir, "result_records").filter(has_result_key())
    return decode_results(published).select(
        *POSITION, "country", "post_count", "window_start", "window_end"
    )


def backfill_result_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill the result records of past weeks from the archive, so that history can be reloaded.

    Returns one row per place and window, with the key and JSON value that the main job would publish. A rerun
    overwrites only the day partitions it covers.
    """
    counts = count_by_place_window(read_archived_posts(spark, data_dir))
    return exports.write_result_records(
        counts, work_dir or new_shared_path(spark, "backfill")
    ).drop("post_day")


def merge_posts_into_archive(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the archive, the drop folder and the topic into one deduplicated table of posts.

    Posts are duplicates if all four fields are equal as strings. Returns one row per stored post, with the first of
    the three sources that contained it. The merge is idempotent.
    """
    target = work_dir or new_shared_path(spark, "archive")
    archive.merge_posts(read_table(spark, data_dir, "post_archive"), "archive", target)
    archive.merge_posts(
        decode_payloads(read_table(spark, data_dir, "post_file_lines"), "line_text"),
        "folder",
        target,
    )
    archive.merge_posts(
        decode_payloads(read_table(spark, data_dir, "post_records")), "topic", target
    )
    return archive.read_archive(spark, target)


def merge_late_counts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Incrementally load a count table by arrival day, adding late posts to their event-time windows.

    Returns one row per place and window, with the first and last contributing arrival days and the number of posts
    that arrived after the first. Days already loaded are skipped, so set ``last_day`` to the last complete day if
    the topic is still receiving records.
    """
    target = work_dir or new_shared_path(spark, "counts")
    late_counts.load_arrival_days(
        read_table(spark, data_dir, "post_records"), target, last_day
    )
    return late_counts.read_counts(spark, target)


def replay_archive_to_topic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, partitions: int = 8
) -> DataFrame:
    """Replay the archive into a post topic in event-time order, so that streaming jobs can run on historical data.

    Writes a folder topic to ``work_dir``, overwriting it on rerun. Returns one row per record, read back and decoded.
    """
    topic = replay.write_topic(
        read_archived_posts(spark, data_dir),
        work_dir or new_shared_path(spark, "replay"),
        partitions,
    )
    return decode_payloads(topic.read(spark)).select(*POSITION, *POST_COLUMNS)
