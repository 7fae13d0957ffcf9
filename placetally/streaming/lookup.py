"""The client job: consume the published counts and report those for one country."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from placetally.defaults import LOOKUP_IDLE_SECONDS, get_default_country
from placetally.operators.results import match_country
from placetally.plans.lineage import new_shared_path
from placetally.sources.deliveries import (
    write_delivery,
    read_deliveries,
    read_latest_deliveries,
)
from placetally.sources.folders import Folder
from placetally.sources.topics import Topic, for_each_batch
from placetally.streaming.runner import Run, follow_topic

MATCH_SCHEMA = "record_partition BIGINT, record_offset BIGINT, result_json STRING"


def follow_country(
    spark: SparkSession,
    source: Topic,
    country: str | None = None,
    *,
    start: str = "latest",
    idle_seconds: float = LOOKUP_IDLE_SECONDS,
    work_dir: str | None = None,
    report: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Consume the topic until it is idle and return all counts for a country, matched case-insensitively.

    Args:
        source: Topic of published counts.
        country: Full country name to match. Defaults to the configured country.
        start: ``latest`` skips existing records; ``earliest`` reads them.
        idle_seconds: Idle timeout, reset by any record, matching or not.
        work_dir: Directory for the matches and the checkpoint. Reuse it to resume a previous lookup.
        report: Callback invoked with the new matches of each batch that has any.
    """
    country = get_default_country(spark) if country is None else country
    work_dir = work_dir or new_shared_path(spark, "lookup")
    matches_folder = Folder(spark, f"{work_dir}/matches")
    matches_folder.create()

    def write_matches(batch: DataFrame, label: str) -> None:
        if write_delivery(batch, matches_folder.path, label) and report is not None:
            report(read_latest_deliveries(spark, matches_folder.path, MATCH_SCHEMA))

    def build_writer(records: DataFrame) -> DataStreamWriter:
        return for_each_batch(match_country(records, country), write_matches)

    follow_topic(
        spark,
        source,
        build_writer,
        "follow_country",
        Run(f"{work_dir}/checkpoint", idle_seconds),
        start,
    )
    return read_deliveries(spark, matches_folder.path, MATCH_SCHEMA)
