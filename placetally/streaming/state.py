"""State store and partitioning defaults for streaming queries.

Explicit session settings take precedence. A checkpoint retains the partition count and state store
provider that were configured when the query first started.
"""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from placetally.plans.lineage import is_local

_STREAMING = "org.apache.spark.sql.execution.streaming"

# Without this, all event times for a hot key would be shuffled to one task to be merged into sessions.
_COMMON_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

# RocksDB spills to disk, whereas the default state store would fill the heap.
_CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# With dynamic allocation, a cluster has very few cores when a query starts.
_MIN_CLUSTER_PARTITIONS = 200

_start_lock = threading.Lock()


def state_defaults(master: str, cores: int) -> dict[str, str]:
    """Return streaming defaults for ``master``. State can't be repartitioned later, so partitions scale with cores."""
    num_partitions, store_conf = (
        (cores, {})
        if is_local(master)
        else (max(cores, _MIN_CLUSTER_PARTITIONS), _CLUSTER_SETTINGS)
    )
    return {
        **_COMMON_SETTINGS,
        **store_conf,
        "spark.sql.shuffle.partitions": str(num_partitions),
    }


@contextmanager
def state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys, so that a query can copy them at startup."""
    defaults = state_defaults(
        spark.sparkContext.master, spark.sparkContext.defaultParallelism
    )
    with _start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
