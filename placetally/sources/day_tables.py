"""Output tables stored as plain folders partitioned by day. A load overwrites only the affected partitions."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placetally.sources.folders import StagingFolder, Folder, empty_dataframe

_log = logging.getLogger(__name__)

# Alongside its partitions, a table has one folder for in-progress merges and one for completed-merge markers.
_PENDING = "_pending"
_MERGED = "_merged"
_LABEL_DELIMITER = "~"
# Marks a pending merge as fully staged. Spark's own _SUCCESS marker can be disabled.
_COMPLETE = "_complete"
# Spark's placeholder for a null value in a partition path.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def distinct_days(df: DataFrame, day: Column) -> list[str]:
    """Collect the distinct days as partition values. The list size is bounded by the date range, not the row count.

    The values are strings because a post's UTC day can be in year 0 or 10000, outside Python's date range.
    """
    return [row[0] for row in df.select(_to_partition_value(day)).distinct().collect()]


def _to_partition_value(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(_NULL_PARTITION_VALUE))


@dataclass(frozen=True)
class DayTable:
    """A table at ``path`` partitioned by ``day_column``. Concurrent writers are not supported.

    Set ``arrives_by_day`` to write without a shuffle when each task's rows already span only a few days,
    as they do when read from a topic. ``split_by`` adds partition columns above the day level and
    ``within_day`` adds them below it. A partition is a leaf folder.

    Spark's writer replaces partitions one at a time. Nothing else under ``path`` is modified.
    """

    path: str
    day_column: str
    file_format: str = "parquet"
    arrives_by_day: bool = False
    split_by: tuple[str, ...] = ()
    within_day: tuple[str, ...] = ()

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Read the table, which is empty before the first write. ``schema`` must include the day column."""
        empty_df = empty_dataframe(spark, schema)
        return (
            self._reader(empty_df).load(self.path).select(empty_df.columns)
            if self.exists(spark)
            else empty_df
        )

    def exists(self, spark: SparkSession) -> bool:
        """Return whether any partition has been written."""
        return bool(Folder(spark, self.path).names("*=*", last=1))

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the stored partitions that occur in ``df`` without listing others. ``df`` must match the table schema."""
        folder = Folder(df.sparkSession, self.path)
        paths = [
            f"{folder.path}/{partition}"
            for partition in self._partitions_of(df)
            if folder.holds(partition)
        ]
        if not paths:
            return empty_dataframe(df.sparkSession, df.schema)
        return (
            self._reader(df)
            .option("basePath", self.path)
            .load(paths)
            .select(df.columns)
        )

    def append(self, df: DataFrame) -> None:
        """Append the rows to their day partitions."""
        self._writer(self._gathered(df)).mode("append").save(self.path)

    def replace_days(self, df: DataFrame, days: Collection[str] = ()) -> DataFrame:
        """Overwrite the partitions that occur in ``df``, keep the others, and return the full table.

        The ``days`` covered by a run, from ``distinct_days``, are overwritten even if ``df`` has no rows for them.
        """
        folder = Folder(df.sparkSession, self.path)
        pattern = "/".join(
            f"{name}={{day}}" if name == self.day_column else f"{name}=*"
            for name in self._levels
        )
        old_files = [
            file
            for day in days
            for file in folder.paths(f"{pattern.format(day=day)}/part-*")
        ]
        self._overwrite(self._gathered(df))
        for partition, file in {
            file.rpartition("/")[0]: file for file in old_files
        }.items():
            if folder.holds(file):
                self._empty(partition, df)
        return self.read(df.sparkSession, df.schema)

    def replace_all(self, df: DataFrame) -> DataFrame:
        """Overwrite the entire table with ``df`` and return the result."""
        return self.replace_days(df, days=["*"])

    def merge(
        self, changes: DataFrame, combine: Callable[[DataFrame], DataFrame], label: str
    ) -> None:
        """Merge ``changes`` into the table. The operation is idempotent per label.

        ``combine`` receives the union of the changes and the existing rows of the affected partitions, and
        returns the new contents of those partitions. The result is staged before any partition is
        overwritten, so the next merge can recover an interrupted one.
        """
        self.finish_interrupted_merges(changes.sparkSession)
        changes = changes.persist()
        try:
            # This also fully evaluates a replayed micro-batch, which its state store requires.
            existing = self.read_partitions_of(changes)
            if (Folder(changes.sparkSession, self.path) / _MERGED).holds(label):
                _log.info("%s has merged %s before", self.path, label)
            else:
                self._rewrite(
                    combine(existing.unionByName(changes)).select(changes.columns),
                    label,
                )
        finally:
            changes.unpersist()

    def delete(
        self,
        spark: SparkSession,
        schema: StructType | str,
        condition: Column,
        label: str,
    ) -> None:
        """Delete the rows matching ``condition``, then mark ``label`` as merged. Safe to retry."""
        self.finish_interrupted_merges(spark)
        affected = self.read_partitions_of(self.read(spark, schema).filter(condition))
        self._rewrite(affected.filter(~condition.eqNullSafe(True)), f"{label}.kept")
        # Dynamic overwrite skips partitions in which every row matched, so truncate those explicitly.
        for partition in self._partitions_of(
            self.read(spark, schema).filter(condition)
        ):
            self._empty(partition, affected)
        (Folder(spark, self.path) / _MERGED).mark(label)

    def merged_labels(self, spark: SparkSession) -> set[str]:
        """Return the labels of all completed merges."""
        return set((Folder(spark, self.path) / _MERGED).names())

    def finish_interrupted_merges(self, spark: SparkSession) -> None:
        """Commit any interrupted merges that were fully staged."""
        folder = Folder(spark, self.path)
        for name in (folder / _PENDING).names():
            label = name.rpartition(_LABEL_DELIMITER)[0]
            staging = folder / _PENDING / name
            if staging.holds(_COMPLETE) and not (folder / _MERGED).holds(label):
                _log.warning(
                    "%s finishes the interrupted merge of %s", self.path, label
                )
                self._apply(spark.read.parquet(staging.path), label)

    @property
    def _levels(self) -> tuple[str, ...]:
        return *self.split_by, self.day_column, *self.within_day

    def _partitions_of(self, df: DataFrame) -> list[str]:
        path = F.concat_ws(
            "/",
            *[
                F.concat(F.lit(f"{name}="), _to_partition_value(F.col(name)))
                for name in self._levels
            ],
        )
        return [
            row[0] for row in df.select(*self._levels).distinct().select(path).collect()
        ]

    def _rewrite(self, df: DataFrame, label: str) -> None:
        staging = StagingFolder(
            Folder(df.sparkSession, self.path) / _PENDING, label + _LABEL_DELIMITER
        )
        self._gathered(df).write.parquet(staging.path)
        staging.mark(_COMPLETE)
        self._apply(df.sparkSession.read.schema(df.schema).parquet(staging.path), label)
        staging.discard()

    def _apply(self, staged_df: DataFrame, label: str) -> None:
        self._overwrite(staged_df)
        (Folder(staged_df.sparkSession, self.path) / _MERGED).mark(label)
        _log.info("%s has merged %s", self.path, label)

    def _overwrite(self, df: DataFrame) -> None:
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save(self.path)

    def _empty(self, partition: str, template_df: DataFrame) -> None:
        empty_df = empty_dataframe(template_df.sparkSession, template_df.schema).drop(
            *self._levels
        )
        empty_df.write.format(self.file_format).mode("overwrite").save(
            f"{self.path}/{partition}"
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        # Rebalancing coalesces small partitions into fewer files and splits large ones across tasks.
        return (
            df
            if self.arrives_by_day
            else df.hint("rebalance", self.day_column, *self.within_day)
        )

    def _reader(self, template_df: DataFrame) -> DataFrameReader:
        return template_df.sparkSession.read.schema(template_df.schema).format(
            self.file_format
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.write.format(self.file_format)
            .option("timeZone", "UTC")
            .partitionBy(*self._levels)
        )
