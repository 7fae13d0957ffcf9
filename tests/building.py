"""Builders for small test inputs. All users, places and messages in the tests are synthetic."""

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from placetally.operators.posts import decode_posts
from placetally.sources.tables import SCHEMAS, table_path
from placetally.sources.topics import RECORD_SCHEMA, FolderTopic

DAY = datetime(2024, 3, 10)
RESULT_KEY = b"country_count"

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def at(time_of_day: str, days: int = 0) -> datetime:
    """Return the UTC timestamp for ``HH:MM[:SS]`` on the test date, shifted by ``days``."""
    return datetime.fromisoformat(f"{DAY:%Y-%m-%d}T{time_of_day}") + timedelta(
        days=days
    )


def format_creation_time(timestamp: datetime) -> str:
    """Format a UTC timestamp for a post's ``creationTime`` field."""
    return f"{timestamp:%a %b %d %H:%M:%S} +0000 {timestamp:%Y}"


def make_post(
    place: object,
    event_time: str | datetime,
    user: object = "ann",
    msg: object = "hello",
) -> bytes:
    """Build the JSON payload for a post."""
    timestamp = at(event_time) if isinstance(event_time, str) else event_time
    return json.dumps(
        {
            "user": user,
            "place": place,
            "msg": msg,
            "creationTime": format_creation_time(timestamp),
        }
    ).encode()


def make_extreme_date_posts() -> list[bytes]:
    """Build posts at the minimum and maximum dates, two of which fall in year 0 or 10000 in UTC."""
    times = [f"Mon Jan 01 00:00:00 {offset} 0001" for offset in ("+0100", "-0100")]
    times += [f"Fri Dec 31 23:59:59 {offset} 9999" for offset in ("+0100", "-0100")]
    return [json.dumps({"place": "J", "creationTime": time}).encode() for time in times]


def result(
    country: object,
    start: str | datetime,
    count: object,
    hours_east: int = 0,
    minutes: int = 5,
) -> bytes:
    """Build the JSON payload for a published count."""
    local_start = (at(start) if isinstance(start, str) else start) + timedelta(
        hours=hours_east
    )
    utc_offset = f"{hours_east:+03d}:00" if hours_east else "Z"
    bounds = [
        f"{ts:%Y-%m-%dT%H:%M:%S}.000{utc_offset}"
        for ts in (local_start, local_start + timedelta(minutes=minutes))
    ]
    return json.dumps(
        {
            "country": country,
            "count": count,
            "time_period": dict(zip(("start", "end"), bounds)),
        }
    ).encode()


def make_records(
    values: Iterable[bytes | None], key: bytes | None = None, first_offset: int = 0
) -> list[tuple]:
    """Build single-partition records from the values, with arrival times one second apart."""
    offset_values = enumerate(values, first_offset)
    return [
        (0, offset, DAY + timedelta(seconds=offset), key, value)
        for offset, value in offset_values
    ]


def make_timed_records(
    arrivals: Iterable[tuple[str, bytes | None]], key: bytes | None = None
) -> list[tuple]:
    """Build single-partition records from (arrival time, value) pairs."""
    return [
        (0, offset, at(arrival_time), key, value)
        for offset, (arrival_time, value) in enumerate(arrivals)
    ]


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a flat DDL schema. Naive timestamps are treated as UTC."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[sql_type])
            for name, sql_type in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = RECORD_SCHEMA
) -> DataFrame:
    """Build a DataFrame from the rows."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_posts_df(spark: SparkSession, values: Iterable[bytes | None]) -> DataFrame:
    """Decode the payloads into a DataFrame of posts."""
    return decode_posts(make_df(spark, make_records(values)))


def write_data_folder(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write every table to ``folder`` as Parquet. Tables that aren't provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.pop(name, []), schema),
            table_path(str(folder), name),
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


class TopicFeeder:
    """A test producer that writes to a file-backed topic, one file at a time."""

    def __init__(self, folder: Path, key: bytes | None = None):
        folder.mkdir()
        self.topic = FolderTopic(str(folder))
        self._folder = folder
        self._key = key
        self._next_offset = 0

    def add(self, *values: bytes | None) -> None:
        """Publish the values in a single file, with consecutive offsets."""
        self.add_records(make_records(values, self._key, self._next_offset))
        self._next_offset += len(values)

    def add_records(self, records: list[tuple]) -> None:
        """Publish complete records atomically in a single file."""
        filename = f"{uuid.uuid4().hex}.parquet"
        pq.write_table(
            make_arrow_table(records, RECORD_SCHEMA), self._folder / f"_{filename}"
        )
        (self._folder / f"_{filename}").rename(self._folder / filename)


def remove_last_commit(checkpoint: str) -> None:
    """Force a replay of the last batch, simulating a crash between writing the output and committing."""
    commits_dir = Path(checkpoint) / "commits"
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set session config values, and unset them on exit."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)
