"""Topic health metrics from raw records: offset ranges, load, offset gaps, arrival gaps and schema drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placetally.defaults import IDLE_MINUTES, WINDOW_MINUTES
from placetally.functions.payloads import json_type, parse_typed, decode_utf8
from placetally.functions.times import (
    DAY_MINUTES,
    HOUR_MINUTES,
    floor_time,
    period_number,
    seconds_between,
    utc_day,
)
from placetally.operators.posts import PAYLOAD_FIELDS, decode_posts, is_countable
from placetally.plans.joins import with_group_totals
from placetally.plans.lineage import with_computed_once
from placetally.plans.sequences import with_previous

# A partition with many gaps is processed in slices of this many offsets.
_SLICE_OFFSETS = 2**16


def summarize_partitions(records: DataFrame) -> DataFrame:
    """Return the record count, offset range and ``counted_posts`` for each partition."""
    counted_posts = F.count_if(is_countable()).alias("counted_posts")
    return (
        decode_posts(records)
        .groupBy("record_partition")
        .agg(*_offset_range_aggregates(), counted_posts)
    )


def summarize_daily_partitions(records: DataFrame) -> DataFrame:
    """Return the record count, offset range and byte totals per arrival day and partition."""
    return records.groupBy(
        utc_day("record_time").alias("arrival_day"), "record_partition"
    ).agg(
        *_offset_range_aggregates(),
        F.count_if(F.col("record_value").isNull()).alias("null_values"),
        _total_bytes("record_key").alias("key_bytes"),
        _total_bytes("record_value").alias("value_bytes"),
    )


def _offset_range_aggregates() -> list[Column]:
    return [
        F.count("*").alias("record_count"),
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
    ]


def _total_bytes(column_name: str) -> Column:
    return F.sum(F.coalesce(F.octet_length(column_name), F.lit(0)))


def compute_hourly_load(records: DataFrame) -> DataFrame:
    """Return each partition's hourly traffic, share of the hourly total and record count for its most frequent key."""
    hour_start = floor_time("record_time", HOUR_MINUTES).alias("hour_start")
    per_key = records.groupBy(hour_start, "record_partition", "record_key").agg(
        F.count("*").alias("records"), _total_bytes("record_value").alias("bytes")
    )
    per_partition = per_key.groupBy("hour_start", "record_partition").agg(
        F.sum("records").alias("record_count"),
        F.sum("bytes").alias("value_bytes"),
        F.max(
            F.when(F.col("record_key").isNotNull(), F.col("records")).otherwise(0)
        ).alias("top_key_records"),
    )
    # The window is small: after aggregation, each hour has one row per partition.
    hour_share = F.col("record_count") / F.sum("record_count").over(
        Window.partitionBy("hour_start")
    )
    return per_partition.withColumn("hour_share", hour_share).select(
        "hour_start",
        "record_partition",
        "record_count",
        "value_bytes",
        "hour_share",
        "top_key_records",
    )


def detect_offset_gaps(records: DataFrame) -> DataFrame:
    """Return the missing offset ranges per ``topic_name`` and partition, with the timestamps before and after.

    Each task first aggregates its records into runs of consecutive offsets. Topic files contain long runs,
    so little data is shuffled. Offsets must be unique within a partition.
    """
    partition_keys = ["topic_name", "record_partition"]
    offset = F.col("record_offset")
    runs = (
        records.select(*partition_keys, offset, "record_time")
        .sortWithinPartitions(*partition_keys, offset)
        # Gaps and islands: offset minus row number is constant within a run. The sort keeps retries deterministic.
        .withColumns(
            {
                "task": F.spark_partition_id(),
                "run": offset - F.monotonically_increasing_id(),
            }
        )
        .groupBy(*partition_keys, "task", "run")
        .agg(
            F.min(offset).alias("first_offset"),
            F.min_by("record_time", offset).alias("first_time"),
            F.max(offset).alias("last_offset"),
            F.max_by("record_time", offset).alias("last_time"),
        )
    )
    offset_before = F.col("previous.last_offset")
    offset_after = F.col("first_offset")
    return (
        with_previous(
            runs,
            partition_keys,
            ["last_offset", "last_time"],
            F.floor(F.col("last_offset") / _SLICE_OFFSETS),
        )
        .filter(offset_after - offset_before > 1)
        .select(
            *partition_keys,
            (offset_before + 1).alias("first_missing"),
            (offset_after - 1).alias("last_missing"),
            (offset_after - offset_before - 1).alias("missing_count"),
            F.col("previous.last_time").alias("time_before"),
            F.col("first_time").alias("time_after"),
        )
    )


def detect_arrival_gaps(
    records: DataFrame,
    min_minutes: int = WINDOW_MINUTES,
    idle_minutes: int = IDLE_MINUTES,
) -> DataFrame:
    """Return gaps of at least ``min_minutes`` between arrivals, flagging those that reach a job's idle timeout.

    Such a gap cannot fit within a period of that length, so only each period's first and last arrival are needed.
    """
    periods = records.groupBy(
        period_number("record_time", min_minutes).alias("period")
    ).agg(
        F.min("record_time").alias("first_arrival"),
        F.max("record_time").alias("last_arrival"),
    )
    gaps = with_previous(
        periods, [], ["last_arrival"], period_number("last_arrival", DAY_MINUTES)
    ).select(
        F.col("previous.last_arrival").alias("silence_start"),
        F.col("first_arrival").alias("silence_end"),
    )
    gap_seconds = F.floor(seconds_between("silence_start", "silence_end"))
    return gaps.filter(gap_seconds >= min_minutes * 60).withColumns(
        {"silence_seconds": gap_seconds, "stops_job": gap_seconds >= idle_minutes * 60}
    )


def compute_schema_drift(records: DataFrame) -> DataFrame:
    """Return the top-level fields and JSON types per arrival day, with their share of the day's parseable records."""
    parsed = with_computed_once(
        records, fields=parse_typed(decode_utf8("record_value"), "MAP<STRING, VARIANT>")
    )
    fields = parsed.filter(F.col("fields").isNotNull()).select(
        utc_day("record_time").alias("arrival_day"),
        F.posexplode_outer("fields").alias("field_no", "field_name", "value"),
    )
    # Count each record at its first field to get the daily total without a second scan.
    counts = fields.groupBy(
        "arrival_day", "field_name", json_type(F.col("value")).alias("json_type")
    ).agg(
        F.count("*").alias("record_count"),
        F.count_if(F.coalesce("field_no", F.lit(0)) == 0).alias("first_fields"),
    )
    return (
        with_group_totals(
            counts, ["arrival_day"], F.sum("first_fields").alias("day_records")
        )
        .filter(F.col("field_name").isNotNull())
        .select(
            "arrival_day",
            "field_name",
            "json_type",
            "record_count",
            (F.col("record_count") / F.col("day_records")).alias("day_share"),
            F.col("field_name").isin(*PAYLOAD_FIELDS).alias("in_schema"),
        )
    )
