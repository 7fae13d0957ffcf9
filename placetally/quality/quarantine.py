"""Split a topic into a table of valid rows and a quarantine table of raw records with rejection reasons.

The tables are the ``outcome=accepted`` and ``outcome=rejected`` partitions of one target, so both are
written in a single pass without a shuffle. Each is partitioned by ``arrival_day``, and a rerun overwrites
both outcomes for every day in its input.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetally.functions.text import is_non_empty
from placetally.functions.times import utc_day
from placetally.operators.counts import COUNT_COLUMNS
from placetally.operators.posts import decode_posts
from placetally.operators.results import decode_results, result_rejection_reason
from placetally.sources.day_tables import DayTable, distinct_days
from placetally.sources.topics import ARRIVAL_ORDER

POST_REJECTION_REASONS = ("no_value", "unreadable", "no_place", "no_time", "bad_time")

_RAW_COLUMNS = ["record_key", "record_value"]


class RowCountMismatchError(RuntimeError):
    """Raised when the stored accepted and rejected row counts don't sum to the input row count."""


@dataclass(frozen=True)
class QuarantineSplit:
    """The accepted and rejected tables written by a quarantine split."""

    accepted: DataFrame
    rejected: DataFrame


def post_rejection_reason() -> Column:
    """Return the first applicable rejection reason for a decoded record, or null for a countable post."""
    return (
        F.when(F.coalesce(F.octet_length("record_value"), F.lit(0)) == 0, "no_value")
        .when(~F.col("readable"), "unreadable")
        .when(~is_non_empty("place"), "no_place")
        .when(~is_non_empty("creation_time"), "no_time")
        .when(F.col("event_time").isNull(), "bad_time")
    )


def get_rejected_posts(records: DataFrame) -> DataFrame:
    """Return the raw records that fail validation, with their ``reason``. Supports batch and streaming input."""
    classified_df = decode_posts(records).select(
        *ARRIVAL_ORDER, *_RAW_COLUMNS, post_rejection_reason().alias("reason")
    )
    return classified_df.filter(F.col("reason").isNotNull()).withColumn(
        "arrival_day", utc_day("record_time")
    )


def split_posts(records: DataFrame, target: str) -> QuarantineSplit:
    """Write countable posts and quarantine all other records. The input must cover complete arrival days."""
    classified_df = decode_posts(records).withColumn("reason", post_rejection_reason())
    return _write_split(
        records, classified_df, ["user_name", "place", "msg", "event_time"], target
    )


def split_results(records: DataFrame, target: str) -> QuarantineSplit:
    """Write valid results and quarantine all other records. The input must cover complete arrival days."""
    return _write_split(
        records,
        decode_results(records).withColumn("reason", result_rejection_reason()),
        COUNT_COLUMNS,
        target,
    )


def _write_split(
    records: DataFrame, classified_df: DataFrame, decoded_cols: list[str], target: str
) -> QuarantineSplit:
    is_accepted = F.col("reason").isNull()
    output_df = classified_df.select(
        *ARRIVAL_ORDER,
        *[F.when(is_accepted, F.col(name)).alias(name) for name in decoded_cols],
        *[F.when(~is_accepted, F.col(name)).alias(name) for name in _RAW_COLUMNS],
        "reason",
        F.when(is_accepted, "accepted").otherwise("rejected").alias("outcome"),
        utc_day("record_time").alias("arrival_day"),
    )
    table = DayTable(target, "arrival_day", arrives_by_day=True, split_by=("outcome",))
    stored_df = table.replace_days(
        output_df, distinct_days(records, utc_day("record_time"))
    )
    _validate_row_counts(records, stored_df, target)
    return QuarantineSplit(
        stored_df.filter("outcome = 'accepted'").select(
            *ARRIVAL_ORDER, *decoded_cols, "arrival_day"
        ),
        stored_df.filter("outcome = 'rejected'").select(
            *ARRIVAL_ORDER, *_RAW_COLUMNS, "reason", "arrival_day"
        ),
    )


def _validate_row_counts(records: DataFrame, stored_df: DataFrame, target: str) -> None:
    input_counts_df = records.groupBy(utc_day("record_time").alias("arrival_day")).agg(
        F.count("*").alias("received")
    )
    stored_counts_df = stored_df.groupBy("arrival_day").agg(F.count("*").alias("kept"))
    mismatch = (
        input_counts_df.join(stored_counts_df, "arrival_day", "left")
        .fillna(0)
        .filter("kept != received")
        .first()
    )
    if mismatch is not None:
        raise RowCountMismatchError(
            f"{target} holds {mismatch.kept} of {mismatch.received} records that arrived on {mismatch.arrival_day}"
        )
