"""File system helpers for sources and sinks. They work on any file system that Spark can write to."""

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# By default Spark ignores new files that are more than a week older than the latest one. Copied or
# restored files often keep their original modification times.
_MAX_FILE_AGE = "36500d"


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that recursively ingests each file in a folder once, regardless of age."""
    return spark.readStream.options(recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame with the given schema. ``limit(0)`` tells the optimizer that it is empty."""
    return spark.createDataFrame([], schema).limit(0)


class Folder:
    """A folder that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str, file_system: object = None):
        self.path = path.rstrip("/")
        self._spark = spark
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        if file_system is None:
            file_system = self._location.getFileSystem(
                spark._jsparkSession.sessionState().newHadoopConf()
            )
        self._file_system = file_system

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}", self._file_system)

    def create(self) -> None:
        """Create the folder and its parents if they don't exist."""
        self._file_system.mkdirs(self._location)

    def names(self, pattern: str = "*", last: int | None = None) -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if the folder doesn't exist.

        Matching and sorting run in the JVM, so fetching only the ``last`` few is cheap even in a large folder.
        """
        entries = self._file_system.globStatus((self / pattern)._location) or []
        start_index = 0 if last is None else max(len(entries) - last, 0)
        return [
            entries[index].getPath().getName()
            for index in range(start_index, len(entries))
        ]

    def holds(self, name: str) -> bool:
        """Return whether ``name`` exists in the folder."""
        return self._file_system.exists((self / name)._location)

    def mark(self, name: str) -> None:
        """Create an empty marker file called ``name`` in the folder."""
        self._file_system.createNewFile((self / name)._location)

    def put(self, name: str, text: str) -> None:
        """Atomically write a small text file to the folder without running a Spark job."""
        staging = StagingFolder(self, "_incoming-")
        stream = self._file_system.create(staging._location)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging.move_to(self / name)

    def paths(self, pattern: str) -> list[str]:
        """Return the sorted paths, relative to the folder, that match a glob pattern of any depth."""
        depth = pattern.count("/") + 1
        entries = self._file_system.globStatus((self / pattern)._location) or []
        return [
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in entries
        ]

    def date_in_order(self, paths: list[str]) -> None:
        """Set increasing modification times so that a file stream ingests the files in the given order."""
        for mtime_ms, path in enumerate(
            paths, start=time.time_ns() // 1_000_000 - len(paths)
        ):
            self._file_system.setTimes((self / path)._location, mtime_ms, -1)


class StagingFolder(Folder):
    """A temporary folder with a unique random name. This is the only kind of folder the library deletes."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(
            parent._spark,
            f"{parent.path}/{prefix}{uuid.uuid4().hex}",
            parent._file_system,
        )

    def move_to(self, target: Folder) -> None:
        """Rename the staging folder to ``target``, atomically if the file system supports it."""
        if self._file_system.exists(target._location) or not self._file_system.rename(
            self._location, target._location
        ):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def discard(self) -> None:
        """Delete the staging folder if it still exists."""
        self._file_system.delete(self._location, True)

    def discard_at_exit(self) -> None:
        """Register the staging folder for deletion on application exit. It must already exist."""
        self._file_system.deleteOnExit(self._location)
