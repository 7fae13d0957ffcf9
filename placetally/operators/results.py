"""JSON serialization, parsing and deduplication of published counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetally.defaults import RESULT_KEY, WINDOW_MINUTES
from placetally.functions.payloads import (
    json_integer,
    json_string,
    may_contain,
    parse_typed,
    decode_utf8,
)
from placetally.functions.text import is_non_empty
from placetally.functions.times import (
    RESULT_TIME_FORMAT,
    add_minutes,
    floor_time,
    parse_result_time,
)
from placetally.operators.counts import COUNT_COLUMNS
from placetally.plans.lineage import with_computed_once
from placetally.sources.topics import ARRIVAL_ORDER, POSITION

MAX_COUNT = 2**31 - 1

_RESULT_TYPE = "STRUCT<country: VARIANT, count: VARIANT, time_period: STRUCT<start: STRING, end: STRING>>"


def encode_results(counts: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Add the ``record_key`` and JSON ``record_value`` used to publish each count.

    ``time_zone`` only affects how the window bounds are formatted, not the window itself.
    """
    result = F.struct(
        "country",
        F.col("post_count").alias("count"),
        F.struct(
            F.col("window_start").alias("start"), F.col("window_end").alias("end")
        ).alias("time_period"),
    )
    value = F.to_json(
        result, {"timeZone": time_zone, "timestampFormat": RESULT_TIME_FORMAT}
    )
    return counts.withColumns({"record_key": F.lit(RESULT_KEY), "record_value": value})


def has_result_key() -> Column:
    """Return whether ``record_key`` exactly matches ``RESULT_KEY``."""
    return F.col("record_key").cast("binary").eqNullSafe(F.lit(RESULT_KEY.encode()))


def parsed_result() -> Column:
    """Parse ``record_value`` into a struct, or null if it is not a single JSON object."""
    return parse_typed(decode_utf8("record_value"), _RESULT_TYPE)


def decode_results(records: DataFrame) -> DataFrame:
    """Add the count columns, the raw window bounds (``period_start``, ``period_end``) and a ``readable`` flag.

    A field with the wrong JSON type becomes null without affecting the other fields. No rows are dropped.
    """
    result = F.col("_result")
    start = result["time_period"]["start"]
    end = result["time_period"]["end"]
    decoded = with_computed_once(
        with_computed_once(records, _result=parsed_result()),
        country=json_string(result["country"]),
        post_count=json_integer(result["count"]),
        window_start=parse_result_time(start),
        window_end=parse_result_time(end),
    )
    return decoded.withColumns(
        {"readable": result.isNotNull(), "period_start": start, "period_end": end}
    ).drop("_result")


def result_rejection_reason(window_minutes: int = WINDOW_MINUTES) -> Column:
    """Return the first validation failure for a decoded record, or null if it is valid."""
    start = F.col("window_start")
    end = F.col("window_end")
    is_valid_window = (start == floor_time(start, window_minutes)) & (
        end == add_minutes(start, window_minutes)
    )
    return (
        F.when(~has_result_key(), "wrong_key")
        .when(~F.col("readable"), "unreadable")
        .when(~is_non_empty("country"), "no_country")
        .when(~F.coalesce("post_count", F.lit(0)).between(1, MAX_COUNT), "bad_count")
        .when(start.isNull() | end.isNull(), "bad_time")
        .when(~is_valid_window, "bad_window")
    )


def get_valid_results(
    records: DataFrame, window_minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Return the valid counts in a result topic, each with its arrival time and position."""
    decoded = decode_results(records.filter(has_result_key()))
    return decoded.filter(result_rejection_reason(window_minutes).isNull()).select(
        *COUNT_COLUMNS, *ARRIVAL_ORDER
    )


def deduplicate_results(results: DataFrame) -> DataFrame:
    """Return the latest result by arrival order for each country and window, with ``times_published``.

    Redeliveries, running totals and restatements overwrite earlier results; counts are never summed.
    """
    return (
        results.groupBy("country", "window_start", "window_end")
        .agg(
            F.max(F.struct(*ARRIVAL_ORDER, "post_count")).alias("last"),
            F.count("*").alias("times_published"),
        )
        .select("*", "last.*")
        .select(*COUNT_COLUMNS, *ARRIVAL_ORDER, "times_published")
    )


def get_current_results(
    records: DataFrame, window_minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Return the latest valid count for each country and window in a result topic."""
    return deduplicate_results(get_valid_results(records, window_minutes)).select(
        *COUNT_COLUMNS
    )


def with_lookup_key(records: DataFrame) -> DataFrame:
    """Filter to result records that have a country, and add the lower-cased country as ``lookup_key``.

    Lookups only check the record key and the country, so no other fields are decoded.
    """
    country = parse_typed(decode_utf8("record_value"), "STRUCT<country: VARIANT>")[
        "country"
    ]
    parsed = with_computed_once(records.filter(has_result_key()), _country=country)
    keyed_records = with_computed_once(
        parsed, lookup_key=F.lower(json_string(F.col("_country")))
    )
    return keyed_records.filter(F.col("lookup_key").isNotNull()).drop("_country")


def match_country(records: DataFrame, country: str) -> DataFrame:
    """Return the position and full ``result_json`` of every record that matches ``country``, ignoring case."""
    raw_json = F.col("record_value").cast("string")
    lookup_key = F.lower(F.lit(country))
    matches = with_lookup_key(
        records.filter(may_contain(F.lower(raw_json), lookup_key))
    ).filter(F.col("lookup_key") == lookup_key)
    return matches.select(*POSITION, raw_json.alias("result_json"))
