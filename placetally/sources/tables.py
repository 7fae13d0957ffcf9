"""Input tables in a data folder. Each is a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from placetally.sources.folders import file_stream
from placetally.sources.topics import RECORD_SCHEMA, FolderTopic

SCHEMAS = {
    "post_records": RECORD_SCHEMA,
    "result_records": RECORD_SCHEMA,
    "skewed_post_records": RECORD_SCHEMA,
    "post_file_lines": "file_id BIGINT, line_no BIGINT, line_text STRING",
    "post_archive": "user_name STRING, place STRING, msg STRING, creation_time STRING",
    "lookup_requests": "request_id BIGINT, country STRING, started_at TIMESTAMP, ended_at TIMESTAMP",
    "place_directory": (
        "place_id BIGINT, place_name STRING, place_kind STRING, parent_id BIGINT,"
        " country_name STRING, utc_offset_minutes INT"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table, reading existing files in one batch and then new files as they arrive."""
    return file_stream(spark).schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stored_topic(data_dir: str, name: str) -> FolderTopic:
    """Return a table of raw records as a ``FolderTopic``."""
    return FolderTopic(table_path(data_dir, name))
