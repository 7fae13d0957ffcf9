"""Tests for Kafka connector options, deliveries and date-partitioned tables."""

import json
import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from placetally import FolderTopic, KafkaTopic, follow_country, publish_counts
from placetally.sources.day_tables import DayTable
from placetally.sources.deliveries import (
    write_delivery,
    read_deliveries,
    read_latest_deliveries,
)
from placetally.sources.topics import topic_at
from tests.building import RESULT_KEY, make_post, result
from tests.comparing import collect_sorted_rows

SCHEMA = "day DATE, name STRING, total BIGINT"
MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)


def add_up(rows):
    return rows.groupBy("day", "name").agg(F.sum("total").alias("total"))


def make_fake_kafka_source(values, log_path, key=None):
    """Return a data source class with the Kafka connector's columns that logs its options and written rows."""

    def log(entry):
        with open(log_path, "a") as log_file:
            log_file.write(json.dumps(entry) + "\n")

    class Reader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return self.readBetweenOffsets(start, {"next": len(values)}), {
                "next": len(values)
            }

        def readBetweenOffsets(self, start, end):
            return iter(
                [
                    (key, values[n], "posts", 0, n, datetime.now())
                    for n in range(start["next"], end["next"])
                ]
            )

    class Writer(DataSourceStreamWriter):
        def write(self, iterator):
            for row in iterator:
                log(row.asDict())
            return WriterCommitMessage()

    class Broker(DataSource):
        def schema(self):
            return "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"

        def simpleStreamReader(self, schema):
            log(dict(self.options))
            return Reader()

        def streamWriter(self, schema, overwrite):
            log(dict(self.options))
            return Writer()

    return Broker


@pytest.mark.parametrize("spread", [None, 4])
def test_job_reads_and_writes_through_kafka_connector(
    spark, tmp_path, checkpoint, spread
):
    log_path = tmp_path / "log"
    spark.dataSource.register(
        make_fake_kafka_source(
            [make_post("J", "00:01"), make_post("J", "00:06")], str(log_path)
        )
    )
    source = KafkaTopic(
        "in.example:9092", "posts", {"failOnDataLoss": "false"}, connector="Broker"
    )
    target = KafkaTopic("out.example:9092", "counts", spread=spread, connector="Broker")
    publish_counts(spark, source, target, checkpoint, idle_seconds=0.1, batch_size=500)

    entries = [json.loads(line) for line in log_path.read_text().splitlines()]
    assert entries[0] == {
        "kafka.bootstrap.servers": "in.example:9092",
        "subscribe": "posts",
        "startingoffsets": "latest",
        "maxoffsetspertrigger": "500",
        "maxrecordsperpartition": "1000000",
        "failondataloss": "false",
    }
    assert {
        (entry["kafka.bootstrap.servers"], entry["topic"])
        for entry in entries
        if "topic" in entry
    } == {("out.example:9092", "counts")}
    written_records = [
        (entry["key"], json.loads(entry["value"]))
        for entry in entries
        if "key" in entry
    ]
    assert written_records == [("country_count", json.loads(result("J", "00:00", 1)))]
    [partition] = [entry.get("partition") for entry in entries if "key" in entry]
    assert partition in (range(spread) if spread else [None])


def test_lookup_streams_through_kafka_connector(spark, tmp_path):
    log_path = tmp_path / "log"
    values = [result("Paris", "00:00", 1), None, result("JAPAN", "00:05", 2)]
    spark.dataSource.register(make_fake_kafka_source(values, str(log_path), RESULT_KEY))
    source = KafkaTopic("in.example:9092", "counts", connector="Broker")
    matches_df = follow_country(spark, source, "japan", idle_seconds=0.1)
    assert collect_sorted_rows(matches_df) == [(0, 2, values[2].decode())]
    options = json.loads(log_path.read_text().splitlines()[0])
    assert (options["subscribe"], options["startingoffsets"]) == ("counts", "latest")


def test_parses_topic_uris():
    assert topic_at(
        "kafka://a.example:1,b.example:2/posts?minPartitions=9"
    ) == KafkaTopic("a.example:1,b.example:2", "posts", {"minPartitions": "9"})
    assert topic_at("kafka://a.example:1/counts?spread=12") == KafkaTopic(
        "a.example:1", "counts", spread=12
    )
    assert topic_at("hdfs:///topics/posts") == FolderTopic("hdfs:///topics/posts")
    with pytest.raises(ValueError):
        topic_at("kafka://a.example:1")


def test_write_delivery_is_atomic_and_idempotent(spark, target):
    assert write_delivery(spark.range(2), target, "first")
    assert not write_delivery(spark.range(5), target, "first")
    assert not write_delivery(spark.range(0), target, "empty")
    with pytest.raises(Exception, match="half way"):
        write_delivery(
            spark.range(9).filter(F.assert_true(F.col("id") < 5, "half way").isNull()),
            target,
            "failed",
        )
    assert os.listdir(target) == ["delivery-00000000-first"]
    assert collect_sorted_rows(read_deliveries(spark, target, "id BIGINT")) == [
        (0,),
        (1,),
    ]


def test_latest_deliveries_use_sequence_order_and_can_exclude_replayed_label(
    spark, target
):
    assert collect_sorted_rows(read_latest_deliveries(spark, target, "id BIGINT")) == []
    for number, label in enumerate(["z-1", "1", "m-1"]):
        assert write_delivery(spark.range(number, number + 1), target, label)
    assert collect_sorted_rows(
        read_latest_deliveries(spark, target, "id BIGINT", 2)
    ) == [(1,), (2,)]
    assert collect_sorted_rows(
        read_latest_deliveries(spark, target, "id BIGINT", other_than="m-1")
    ) == [(1,)]


def test_merge_is_idempotent_and_leaves_other_partitions_untouched(spark, target):
    table = DayTable(target, "day")
    table.merge(
        spark.createDataFrame([(MONDAY, "a", 1), (TUESDAY, "a", 1)], SCHEMA),
        add_up,
        "first",
    )
    monday_files = os.listdir(f"{target}/day={MONDAY}")
    for _ in range(2):
        table.merge(
            spark.createDataFrame([(TUESDAY, "a", 2), (TUESDAY, "b", 5)], SCHEMA),
            add_up,
            "second",
        )
    assert collect_sorted_rows(table.read(spark, SCHEMA)) == [
        (MONDAY, "a", 1),
        (TUESDAY, "a", 3),
        (TUESDAY, "b", 5),
    ]
    assert os.listdir(f"{target}/day={MONDAY}") == monday_files
    assert table.merged_labels(spark) == {"first", "second"}
    assert os.listdir(f"{target}/_pending") == []


def test_merge_interrupted_between_partitions_is_completed_by_next_merge(
    spark, target, monkeypatch
):
    table = DayTable(target, "day")
    both_days_df = spark.createDataFrame([(MONDAY, "a", 1), (TUESDAY, "a", 1)], SCHEMA)
    table.merge(both_days_df, add_up, "first")
    original_overwrite = DayTable._overwrite

    def crash_after_monday(self, rows):
        original_overwrite(self, rows.filter(F.col("day") == MONDAY))
        raise OSError("crashed")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DayTable, "_overwrite", crash_after_monday)
        table.merge(both_days_df, add_up, "second")
    for label in ("second", "third"):
        table.merge(both_days_df, add_up, label)
    assert collect_sorted_rows(table.read(spark, SCHEMA)) == [
        (MONDAY, "a", 3),
        (TUESDAY, "a", 3),
    ]
