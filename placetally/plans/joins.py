"""Equi-joins that handle key skew on the left side."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from placetally.plans.lineage import materialize
from placetally.plans.skew import SHARDS, HotKeys, replicate_per_shard

BROADCAST_BYTES_SETTING = "spark.placetally.broadcastBytes"

_BROADCAST_BYTES = 32 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 32
_VALUE_BYTES = 8

# A stream's keys can't be counted in advance, so every key is salted across this many shards.
_STREAM_SHARDS = 32
# Number of 64-bit blocks, sized for a false positive rate of about 10% at ten million keys.
_BLOOM_FILTER_BLOCKS = 1 << 20
# Above this many keys, the filter rejects too few rows to justify its cost.
_BLOOM_FILTER_MAX_KEYS = 32 * _BLOOM_FILTER_BLOCKS


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast size threshold in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(_BROADCAST_BYTES)))


class Lookup:
    """A materialized lookup table for joins on potentially skewed keys.

    The table's size is estimated once. It is broadcast if it is within ``spark.placetally.broadcastBytes``,
    and joined with ``join_salted`` otherwise. Pass ``skewed=False`` to skip salting for unskewed keys, such as IDs.
    """

    def __init__(self, table: DataFrame, keys: list[str], skewed: bool = True):
        self._table = table
        self._keys = keys
        self._skewed = skewed
        row_bytes = (
            _estimate_value_bytes(F.struct(*table.columns), table.schema)
            + _ROW_OVERHEAD_BYTES
        )
        self._size_bytes, self._row_count = table.agg(
            F.zeroifnull(F.sum(row_bytes)), F.count("*")
        ).first()

    def attach(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` (batch or streaming) to the lookup table. ``how`` is inner, left, semi or anti."""
        if self._fits_broadcast(rows.sparkSession):
            return rows.join(F.broadcast(self._table), self._keys, how)
        if self._skewed:
            return join_salted(rows, self._table, self._keys, how)
        return rows.join(self._table, self._keys, how)

    def attach_sparse(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join like ``attach``, optimized for wide rows with a low match rate.

        If the table is too large to broadcast, a Bloom filter on its keys keeps most unmatched rows out of the shuffle,
        unless the key count exceeds the filter's capacity. With the filter, a left or anti join reads ``rows`` twice.
        """
        if (
            self._fits_broadcast(rows.sparkSession)
            or self._row_count > _BLOOM_FILTER_MAX_KEYS
        ):
            return self.attach(rows, how)
        candidates, unmatched = _split_by_bloom_filter(rows, self._table, self._keys)
        joined = self.attach(candidates, how)
        return (
            joined.unionByName(unmatched, allowMissingColumns=True)
            if how in ("left", "anti")
            else joined
        )

    def _fits_broadcast(self, spark: SparkSession) -> bool:
        return self._size_bytes <= broadcast_bytes(spark)


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size within a row, in bytes."""
    match data_type:
        case StringType() | BinaryType():
            payload_bytes = F.octet_length(value)
        case StructType():
            payload_bytes = sum(
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            )
        case ArrayType():
            payload_bytes = F.aggregate(
                value,
                F.lit(0),
                lambda acc, item: acc
                + _estimate_value_bytes(item, data_type.elementType),
            )
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            payload_bytes = _estimate_value_bytes(
                F.map_entries(value), ArrayType(entry_type)
            )
        case _:
            payload_bytes = F.lit(0)
    return F.coalesce(payload_bytes, F.lit(0)) + _VALUE_BYTES


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str = "inner",
    skewed: bool = True,
) -> DataFrame:
    """Materialize ``table`` and join ``rows`` to it as a ``Lookup``."""
    return Lookup(materialize(table), keys, skewed).attach(rows, how)


def join_sparse(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Materialize ``table`` and join wide rows to it on unskewed keys, minimizing the shuffle of unmatched rows."""
    return Lookup(materialize(table), keys, skewed=False).attach_sparse(rows, how)


def apply_bloom_filter(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Prefilter ``rows`` by the keys of ``table`` without shuffling them. False positives need an exact join."""
    return _split_by_bloom_filter(rows, table, keys)[0]


def _split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose keys may be in ``table`` and those whose keys definitely are not.

    The Bloom filter on the table's keys has a fixed number of blocks, which bounds the broadcast size.
    """
    # Equal numbers of different widths hash differently, so cast both sides to their common type before hashing.
    common_schema = table.select(keys).union(rows.select(keys)).schema
    key_hash = F.xxhash64(
        *[F.col(key.name).cast(key.dataType) for key in common_schema]
    )
    block = F.pmod(F.shiftright(key_hash, 12), _BLOOM_FILTER_BLOCKS).alias("_block")
    first_bit, second_bit = (
        F.pmod(F.shiftright(key_hash, shift), 64).cast("int") for shift in (0, 6)
    )
    mask = _bit_mask(first_bit).bitwiseOR(_bit_mask(second_bit))
    blocks = table.groupBy(block).agg(F.bit_or(mask).alias("_bits"))
    probed = rows.select("*", block).join(F.broadcast(blocks), "_block", "left")
    might_match = F.zeroifnull("_bits").bitwiseAND(mask) == mask
    return probed.filter(might_match).drop("_block", "_bits"), probed.filter(
        ~might_match
    ).drop("_block", "_bits")


def _bit_mask(bit_index: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)


def with_group_totals(
    rows: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to every row, without shuffling each group to a single task as a window would."""
    rows = materialize(rows)
    return join_lookup(rows, rows.groupBy(*keys).agg(*aggregates), keys)


def join_salted(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str = "inner",
    rows_per_shard: int | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Perform an exact join, salting each hot key of ``rows`` across shards according to its row count.

    The salt is a hash of all columns, so it is deterministic across task retries. Duplicate rows get the same
    salt and should be pre-aggregated. The table's rows for a hot key are replicated to each of its shards.
    ``rows`` is read twice, unless precomputed ``hot_keys`` are provided.
    """
    if rows.isStreaming:
        with_shards = _with_fixed_shard_count
    else:
        with_shards = (hot_keys or HotKeys(rows, keys, rows_per_shard)).with_shards
    salted = (
        with_shards(rows)
        .withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), SHARDS))
        .drop(SHARDS)
    )
    replicated = replicate_per_shard(with_shards(table), "_salt")
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _with_fixed_shard_count(rows: DataFrame) -> DataFrame:
    return rows.withColumn(SHARDS, F.lit(_STREAM_SHARDS).cast("bigint"))
