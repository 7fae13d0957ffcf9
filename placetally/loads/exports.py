"""Write decoded posts and backfilled results, partitioned by day. A rerun overwrites the partitions it covers."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from placetally.defaults import WINDOW_MINUTES
from placetally.functions.times import floor_time, utc_day
from placetally.operators.posts import decode_posts
from placetally.operators.results import encode_results
from placetally.sources.day_tables import DayTable
from placetally.sources.topics import POSITION


def write_posts(records: DataFrame, target: str) -> DataFrame:
    """Write one typed post per record, including malformed records, and return the table."""
    posts = decode_posts(records).select(
        *POSITION,
        "user_name",
        "place",
        "msg",
        "event_time",
        floor_time("event_time", WINDOW_MINUTES).alias("window_start"),
        utc_day("record_time").alias("arrival_day"),
    )
    return DayTable(target, "arrival_day", arrives_by_day=True).replace_days(posts)


def write_result_records(
    counts: DataFrame, target: str, time_zone: str = "UTC", days: Collection[str] = ()
) -> DataFrame:
    """Write counts as the keys and values that the main job would publish, and return the table.

    The partitions in ``days`` are overwritten even if they no longer have any counts.
    """
    records = encode_results(counts, time_zone).select(
        "country",
        "window_start",
        "record_key",
        "record_value",
        utc_day("window_start").alias("post_day"),
    )
    return DayTable(target, "post_day").replace_days(records, days)
