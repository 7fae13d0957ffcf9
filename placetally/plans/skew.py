"""Hot key detection, so that only keys too large for one task incur the cost of sharding."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetally.plans.lineage import materialize

SHARD_ROWS_SETTING = "spark.placetally.shardRows"
SHARDS = "_shards"

_SHARD_ROWS = 100_000
# A fixed number of hash buckets bounds the broadcast size regardless of the number of hot keys.
_SLOTS = 1 << 20

Plan = Callable[[DataFrame], DataFrame]


def shard_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is split across tasks."""
    return int(spark.conf.get(SHARD_ROWS_SETTING, str(_SHARD_ROWS)))


class HotKeys:
    """Detect keys with more than ``rows_per_shard`` rows. Rows are counted once, by key hash.

    Keys that collide in a hash bucket all use the shard count of the largest key in that bucket.
    """

    def __init__(
        self, rows: DataFrame, keys: list[str], rows_per_shard: int | None = None
    ):
        rows_per_shard = rows_per_shard or shard_rows(rows.sparkSession)
        key_hash = F.xxhash64(F.lit(0), *keys)
        self._slot = F.pmod(key_hash, _SLOTS).alias("_slot")
        self._table = materialize(
            rows.groupBy(key_hash.alias("key_hash"))
            .agg(F.ceil(F.count("*") / rows_per_shard).alias(SHARDS))
            .filter(F.col(SHARDS) > 1)
            .groupBy(F.pmod("key_hash", _SLOTS).alias("_slot"))
            .agg(F.max(SHARDS).alias(SHARDS))
            .coalesce(1)
        )
        self.found = not self._table.isEmpty()

    def with_shards(self, rows: DataFrame) -> DataFrame:
        """Add the ``SHARDS`` column with the shard count for each row's key (1 unless the key is hot)."""
        if not self.found:
            return rows.withColumn(SHARDS, F.lit(1).cast("bigint"))
        flagged_df = rows.select("*", self._slot).join(
            F.broadcast(self._table), "_slot", "left"
        )
        return flagged_df.fillna(1, [SHARDS]).drop("_slot")


def replicate_per_shard(rows: DataFrame, shard_col: str) -> DataFrame:
    """Replicate each row ``SHARDS`` times, storing the zero-based shard index in ``shard_col``."""
    return rows.withColumn(
        shard_col, F.explode(F.sequence(F.lit(0), F.col(SHARDS) - 1))
    ).drop(SHARDS)


def apply_by_key_size(
    rows: DataFrame, keys: list[str], ordinary: Plan, hot: Plan
) -> DataFrame:
    """Apply the ``ordinary`` plan to regular keys and its sharded equivalent, ``hot``, to hot keys.

    The input is materialized, so both plans may read it more than once.
    """
    rows = materialize(rows)
    hot_keys = HotKeys(rows, keys)
    if not hot_keys.found:
        return ordinary(rows)
    flagged_df = hot_keys.with_shards(rows)
    is_hot = F.col(SHARDS) > 1
    return ordinary(flagged_df.filter(~is_hot).drop(SHARDS)).unionByName(
        hot(flagged_df.filter(is_hot).drop(SHARDS))
    )
