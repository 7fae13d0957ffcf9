"""Topics of raw records, backed by Kafka or a folder. Both use the same five-column schema."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from placetally.sources.deliveries import (
    write_delivery,
    next_delivery_number,
    read_deliveries,
)
from placetally.sources.folders import Folder, file_stream

RECORD_SCHEMA = "record_partition BIGINT, record_offset BIGINT, record_time TIMESTAMP, record_key BINARY, record_value BINARY"
POSITION = ["record_partition", "record_offset"]
RECORD_COLUMNS = [*POSITION, "record_time", "record_key", "record_value"]
ARRIVAL_ORDER = ["record_time", *POSITION]
START_POSITIONS = ("latest", "earliest")

# A Kafka partition with more records than this in one batch is split across multiple tasks.
_RECORDS_PER_TASK = 1_000_000
# The range of the row counter within monotonically_increasing_id().
_OFFSETS_PER_DELIVERY = 2**33


def for_each_batch(
    stream: DataFrame, write: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Return a stream writer that calls ``write(batch, label)`` for each micro-batch.

    The label is stable across replays and unique to its batch, even with a new checkpoint, so
    ``write`` can use it as an idempotency key for exactly-once output.
    """

    def write_with_label(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write(batch, f"{query_id}-{batch_id}")

    return stream.writeStream.foreachBatch(write_with_label)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Spark's Kafka connector must be on the classpath.

    Args:
        servers: Bootstrap servers, as ``host:port[,host:port]``.
        name: Topic name.
        options: Additional connector options.
        spread: Number of partitions to write to. If unset, Kafka partitions by key, which sends
            all counts to a single partition because they share one key.
        connector: Spark data source name.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    spread: int | None = None
    connector: str = "kafka"

    def __post_init__(self) -> None:
        if self.spread is not None and self.spread < 1:
            raise ValueError(f"spread must be at least 1, got {self.spread}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the records currently in the topic."""
        return self._as_records(
            spark.read.format(self.connector).options(**self._read_options()).load()
        )

    def stream(
        self,
        spark: SparkSession,
        start: str = "earliest",
        batch_size: int | None = None,
    ) -> DataFrame:
        """Stream the topic, with at most ``batch_size`` records per micro-batch."""
        options = self._read_options() | {"startingOffsets": start}
        if batch_size is not None:
            options["maxOffsetsPerTrigger"] = str(batch_size)
        return self._as_records(
            spark.readStream.format(self.connector).options(**options).load()
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a stream writer for encoded counts, with at-least-once delivery.

        If ``spread`` is set, counts are partitioned by ``country``, which preserves per-country ordering.
        """
        columns = [
            F.col("record_key").alias("key"),
            F.col("record_value").alias("value"),
        ]
        if self.spread is not None:
            columns.append(F.pmod(F.hash("country"), self.spread).alias("partition"))
        return (
            records.select(columns)
            .writeStream.format(self.connector)
            .options(**self._options(topic=self.name))
        )

    def _read_options(self) -> dict[str, str]:
        return {"maxRecordsPerPartition": str(_RECORDS_PER_TASK)} | self._options(
            subscribe=self.name
        )

    def _options(self, **overrides: str) -> dict[str, str]:
        return {**self.options, "kafka.bootstrap.servers": self.servers, **overrides}

    @staticmethod
    def _as_records(messages: DataFrame) -> DataFrame:
        return messages.select(
            F.col("partition").cast("bigint"), "offset", "timestamp", "key", "value"
        ).toDF(*RECORD_COLUMNS)


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files at any depth under ``path``."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the records currently in the topic."""
        return read_deliveries(spark, self.path, RECORD_SCHEMA)

    def stream(self, spark: SparkSession, batch_size: int | None = None) -> DataFrame:
        """Stream the topic from the oldest file, with at most ``batch_size`` files per micro-batch."""
        reader = file_stream(spark).schema(RECORD_SCHEMA)
        if batch_size is not None:
            reader = reader.option("maxFilesPerTrigger", batch_size)
        return reader.parquet(self.path)

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a stream writer for ``record_key`` and ``record_value``, with exactly-once delivery."""
        Folder(records.sparkSession, self.path).create()
        return for_each_batch(records, self.publish)

    def publish(self, records: DataFrame, label: str) -> None:
        """Append keys and values once per label, assigning a partition, offset and timestamp as Kafka would.

        Each task writes its own topic partition. Offsets increase monotonically, with gaps between deliveries.
        """
        row_number = F.monotonically_increasing_id() % _OFFSETS_PER_DELIVERY
        topic_records = records.select(
            F.spark_partition_id().cast("bigint"),
            row_number + self.end_offset(records.sparkSession),
            F.current_timestamp(),
            F.col("record_key").cast("binary"),
            F.col("record_value").cast("binary"),
        )
        write_delivery(topic_records.toDF(*RECORD_COLUMNS), self.path, label)

    def end_offset(self, spark: SparkSession) -> int:
        """Return the starting offset of the next delivery, which is the same for every partition."""
        return next_delivery_number(spark, self.path) * _OFFSETS_PER_DELIVERY


Topic = KafkaTopic | FolderTopic


def topic_at(address: str) -> Topic:
    """Create a topic from ``kafka://host:port[,host:port]/name[?option=value&...]`` or a folder path.

    The ``spread`` option sets ``KafkaTopic.spread``. All other options are passed to the connector.
    """
    if not address.startswith("kafka://"):
        return FolderTopic(address)
    parts = urlsplit(address)
    name = parts.path.strip("/")
    options = dict(parse_qsl(parts.query))
    if not parts.netloc or not name:
        raise ValueError(f"expected kafka://host:port/name, got {address}")
    num_partitions = options.pop("spread", None)
    return KafkaTopic(
        parts.netloc,
        name,
        options,
        None if num_partitions is None else int(num_partitions),
    )
