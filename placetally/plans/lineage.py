"""Helpers that avoid recomputing column expressions and DataFrames.

Intermediate results are written to the shared directory set by ``spark.checkpoint.dir``, so they survive
executor loss.
"""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placetally.sources.folders import StagingFolder, Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_releases: ContextVar[ExitStack | None] = ContextVar("releases", default=None)


def with_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Catalyst inlines a projected expression into every filter that it pushes down. It does not push
    filters through a generator, so the values are produced by exploding a single-element array.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select(
        *[name for name in df.columns if name not in columns], F.inline(F.array(values))
    )


def is_local(master: str) -> bool:
    """Return whether the master URL runs Spark on the local machine."""
    return master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    A cluster must have the setting. A local session without it gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(
            SHARED_FOLDER_SETTING, None
        ) or _temporary_folder(context.master)
        context.setCheckpointDir(checkpoint_dir)
    return context.getCheckpointDir()


def _temporary_folder(master: str) -> str:
    if not is_local(master):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors of {master} share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="placetally-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, for plans that read it more than once."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a temporary Parquet table, so the optimizer sees its actual size.

    Use it where that size should drive the join strategy, and in loops that join a result to itself.
    A checkpoint inherits the size estimate of its plan, which every iteration would raise to a power.
    The table is deleted when the innermost ``releasing_tables`` block exits, or at application exit if there is none.
    """
    spark = df.sparkSession
    staging_dir = StagingFolder(Folder(spark, shared_folder(spark)), "step-")
    df.write.parquet(staging_dir.path)
    if (cleanup_stack := _releases.get()) is None:
        staging_dir.discard_at_exit()
    else:
        cleanup_stack.callback(staging_dir.discard)
    return spark.read.schema(df.schema).parquet(staging_dir.path)


@contextmanager
def releasing_tables() -> Iterator[None]:
    """Delete the block's ``materialize_as_parquet`` tables on exit. Checkpoint or write any results needed later."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_releases.reset, _releases.set(cleanup_stack))
        yield


@contextmanager
def caching() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that caches DataFrames until the block exits. Unlike checkpointing, this leaves no files."""
    with ExitStack() as cleanup_stack:

        def cache(df: DataFrame) -> DataFrame:
            cleanup_stack.callback(df.unpersist)
            return df.persist()

        yield cache
