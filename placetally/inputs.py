"""Readers that load and decode the tables in a data directory, providing the inputs for most queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetally.functions.payloads import may_contain
from placetally.operators.posts import decode_payloads, decode_posts, with_event_time
from placetally.operators.results import get_current_results, get_valid_results
from placetally.sources.tables import read_table, stream_table


def read_topic_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the post topic and decode one post per record, keeping the record's own columns."""
    return decode_posts(read_table(spark, data_dir, "post_records"))


def read_topic_payloads_containing(
    spark: SparkSession, data_dir: str, char: str
) -> DataFrame:
    """Decode the post topic payloads that may contain ``char``. Other records are filtered out before parsing."""
    records_df = read_table(spark, data_dir, "post_records")
    return decode_payloads(
        records_df.filter(may_contain(F.col("record_value").cast("string"), char))
    )


def read_post_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the same posts as ``read_topic_posts`` as a streaming DataFrame."""
    return decode_posts(stream_table(spark, data_dir, "post_records"))


def read_archived_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the post archive (one post per row) and add the event time."""
    return with_event_time(read_table(spark, data_dir, "post_archive"))


def read_published_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid results from the result topic, including duplicate deliveries and restatements."""
    return get_valid_results(read_table(spark, data_dir, "result_records"))


def read_latest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest count for each country and window from the result topic."""
    return get_current_results(read_table(spark, data_dir, "result_records"))
