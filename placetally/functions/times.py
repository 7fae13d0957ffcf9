"""Timestamp parsing and bucketing, independent of the session time zone."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MINUTES = 60
DAY_MINUTES = 24 * HOUR_MINUTES
WEEK_MINUTES = 7 * DAY_MINUTES

# A post's creation time, like "Sat Mar 09 19:05:00 +0000 2024". The format skips the weekday.
_EVENT_TIME_PATTERN = (
    r"\A[A-Za-z]{3} [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} (?!0000)\d{4}\z"
)
_EVENT_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"

# A published window boundary, like "2024-03-09T19:05:00.000Z" or "2024-03-10T03:05:00.000+08:00".
_RESULT_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}(Z|[+-]\d\d:\d\d)\z"
)
RESULT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def parse_event_time(text: Column) -> Column:
    """Parse a post's creation time, returning null for an unexpected format or invalid date."""
    without_weekday = F.substr(text, F.lit(len("Sat ") + 1))
    return F.when(
        text.rlike(_EVENT_TIME_PATTERN),
        F.try_to_timestamp(without_weekday, F.lit(_EVENT_TIME_FORMAT)),
    )


def parse_result_time(text: Column) -> Column:
    """Parse a published window boundary, returning null for an unexpected format or invalid date."""
    return F.when(text.rlike(_RESULT_TIME_PATTERN), text.try_cast("timestamp_ltz"))


def period_number(timestamp: Column | str, minutes: Column | int) -> Column:
    """Return the number of whole periods of length ``minutes`` between the Unix epoch and the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / (minutes * 60))


def floor_time(timestamp: Column | str, minutes: Column | int) -> Column:
    """Truncate the timestamp to the start of its epoch-aligned period of length ``minutes``."""
    return F.timestamp_seconds(period_number(timestamp, minutes) * (minutes * 60))


def add_minutes(timestamp: Column | str, minutes: Column | int) -> Column:
    """Add elapsed minutes to the timestamp, unaffected by daylight saving transitions."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(minutes).cast("bigint") * 60_000_000
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference ``end - start`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY_MINUTES).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(period_number(timestamp, HOUR_MINUTES), 24).cast("int")


def utc_clock(timestamp: Column | str) -> Column:
    """Format the UTC time of day as ``HH:mm``."""
    return F.format_string(
        "%02d:%02d", utc_hour(timestamp), F.pmod(period_number(timestamp, 1), 60)
    )


def start_of_day(day: date) -> Column:
    """Return midnight UTC as a literal, which allows predicate pushdown."""
    return F.lit(datetime.combine(day, time.min, timezone.utc))
