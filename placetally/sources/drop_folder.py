"""Streaming source for a drop folder of JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetally.sources.folders import file_stream


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream non-blank lines as ``line_text``, ingesting each file once.

    Lines are decoded downstream in the same way as topic values. Spark's JSON reader behaves differently:
    it explodes top-level arrays and preserves whitespace in nested values.
    """
    lines = file_stream(spark).text(folder)
    return lines.select(F.col("value").alias("line_text")).filter(
        F.col("line_text").rlike(r"\S")
    )
