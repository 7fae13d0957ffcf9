"""Append-only Parquet folders written in atomic, numbered deliveries.

A delivery is a subfolder named ``delivery-<number>-<label>``. It is staged under a hidden name and
then renamed, so readers never see a partial write. The label identifies the source batch, which
gives exactly-once writes when a stream replays a batch after a failure.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from placetally.sources.folders import StagingFolder, Folder, empty_dataframe

_NUMBER_DIGITS = 8


def _delivery_glob(label: str = "*") -> str:
    return f"delivery-{'[0-9]' * _NUMBER_DIGITS}-{label}"


def next_delivery_number(spark: SparkSession, path: str) -> int:
    """Return the sequence number for the folder's next delivery."""
    latest = Folder(spark, path).names(_delivery_glob(), last=1)
    return int(latest[0].split("-")[1]) + 1 if latest else 0


def write_delivery(df: DataFrame, path: str, label: str) -> bool:
    """Atomically append ``df`` to the folder, unless it is empty or the label was already delivered.

    Returns whether a delivery was added. ``df`` is evaluated either way, because a replayed micro-batch
    must be fully processed to commit its state. Concurrent writers are not supported.
    """
    spark = df.sparkSession
    folder = Folder(spark, path)
    # Spark's readers skip names that start with an underscore.
    staging_root = StagingFolder(folder, "_incoming-")
    staging = StagingFolder(staging_root, "rows-")
    try:
        df.write.parquet(staging.path)
        if (
            folder.names(_delivery_glob(label))
            or spark.read.schema(df.schema).parquet(staging.path).isEmpty()
        ):
            return False
        staging.move_to(
            folder
            / f"delivery-{next_delivery_number(spark, path):0{_NUMBER_DIGITS}d}-{label}"
        )
        return True
    finally:
        staging_root.discard()


def read_deliveries(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read all rows in the folder."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def read_latest_deliveries(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    count: int = 1,
    other_than: str | None = None,
) -> DataFrame:
    """Read the folder's latest ``count`` deliveries, or return an empty DataFrame if there are none.

    A batch excludes its own label with ``other_than``, so a replay reads the same data as the first attempt.
    """
    names = Folder(spark, path).names(_delivery_glob(), last=count + 1)
    delivery_paths = [
        f"{path}/{name}" for name in names if name.split("-", 2)[2] != other_than
    ][-count:]
    return (
        spark.read.schema(schema).parquet(*delivery_paths)
        if delivery_paths
        else empty_dataframe(spark, schema)
    )
