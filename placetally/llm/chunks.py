"""Helpers for running numpy code over a DataFrame in size-bounded chunks."""

import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placetally.llm.arrays import lengths_to_offsets, mark_run_starts

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Intermediate arrays use tens of bytes of memory per byte of text.
_CHUNK_BYTES = 2 * 1024 * 1024
# Sending a batch to a Python worker creates several off-heap copies that Spark's memory manager doesn't track.
_BATCH_BYTES = 2 * _CHUNK_BYTES


def text_bytes(batch: pa.RecordBatch) -> np.ndarray:
    """Return the size in bytes of each row's ``text``."""
    return pc.binary_length(batch["text"]).fill_null(0).to_numpy()


def chunk_slices(row_bytes: np.ndarray, chunk_bytes: int) -> Iterator[slice]:
    """Return slices that group rows into chunks of about ``chunk_bytes``. A row is never split."""
    starts = np.flatnonzero(
        mark_run_starts(lengths_to_offsets(row_bytes)[:-1] // chunk_bytes)
    )
    return itertools.starmap(
        slice, itertools.pairwise([*starts.tolist(), len(row_bytes)])
    )


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, object]],
    output_ddl: str,
    carry: Sequence[str] = (),
    row_bytes: Callable[[pa.RecordBatch], np.ndarray] = text_bytes,
    chunk_bytes: int = _CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of rows. It must return the columns declared in ``output_ddl``, keyed by name.

    If ``func`` returns one row per input row, ``carry`` can list passthrough columns to prepend to the output.
    Sets ``spark.sql.execution.arrow.maxBytesPerBatch`` to 4 MB unless the session already configures it.
    """
    _limit_arrow_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(output_schema)
    passthrough_cols = [name for name in carry if name not in output_schema.names]

    def process_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row_slice in chunk_slices(row_bytes(batch), chunk_bytes):
            chunk = batch[row_slice]
            result = pa.RecordBatch.from_pydict(func(chunk), arrow_schema)
            yield pa.record_batch(
                [*chunk.select(passthrough_cols).columns, *result.columns],
                [*passthrough_cols, *output_schema.names],
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from itertools.chain.from_iterable(map(process_batch, batches))
        # Python workers are reused across tasks and would otherwise retain freed memory that JVM stages need.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(
        process_partition,
        StructType([*[df.schema[name] for name in passthrough_cols], *output_schema]),
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if unset. It must stay set, as Spark reads it at execution time, not plan time."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)
