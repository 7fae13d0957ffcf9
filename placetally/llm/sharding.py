"""Partition a table into balanced shards along a Hilbert curve over several columns.

Rows that are close on the curve are close in every dimension, so each shard covers a narrow range of each
column, and a filter on any of them can skip most files. Everything here runs in the JVM.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placetally.plans.lineage import materialize
from placetally.plans.ranking import exclusive_prefix_sum

_ADDED_COLUMNS = ("curve_index", "shard", "slot")


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    weight: str | None = None,
    bits: int = 8,
    tie_break: str = "doc_id",
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` (position in the shard). Shards and slots are consecutive from 0.

    Each dimension is quantised into ``2 ** bits`` equal-frequency bins. Rows are sorted by curve index and
    ``tie_break``, then split into ranges whose row counts differ by at most one. Given a ``weight`` column, such as
    a size, shards are balanced to within one row's weight; weights that are null or below 1 are treated as 1.
    Nulls sort first, duplicate rows get separate slots, and existing columns with the output names are replaced.
    With fewer rows than shards, some shards are empty. Empty input produces empty output.
    """
    if shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            f"need a shard and 1 to 63 bits of index, got {shards} and {bits * len(dimensions)}"
        )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    quantised_df = df.select(
        F.struct(*[df[f"`{name}`"] for name in df.drop(*_ADDED_COLUMNS).columns]).alias(
            "row"
        ),
        F.col(tie_break).alias("tie_break"),
        (F.greatest(weight, F.lit(1)) if weight else F.lit(1))
        .cast("bigint")
        .alias("weight"),
        *[
            quantise_column(df, name, bits).alias(axis)
            for name, axis in zip(dimensions, axes)
        ],
    )
    indexed_df = materialize(with_hilbert_index(quantised_df, axes, bits).drop(*axes))
    ranked_df, total_weight = _with_running_totals(
        indexed_df, ["curve_index", "tie_break"]
    )
    scaled_weight = F.col("weight_before").cast("decimal(38, 0)") * shards
    ranked_df = materialize(
        ranked_df.withColumn(
            "shard",
            F.call_function("div", scaled_weight, F.lit(total_weight or 1)).cast("int"),
        )
    )
    shard_offsets = ranked_df.groupBy("shard").agg(
        F.min("rows_before").alias("first_row")
    )
    return ranked_df.join(F.broadcast(shard_offsets), "shard").select(
        "row.*",
        "curve_index",
        "shard",
        (F.col("rows_before") - F.col("first_row")).alias("slot"),
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 200_000
) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    Each task writes blocks of ``rows_per_file`` consecutive slots, so file statistics stay selective at any shard size.
    """
    file_index = F.floor(F.col("slot") / rows_per_file)
    sorted_df = sharded_df.repartitionByRange("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def compute_shard_ranges(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return the ``min`` and ``max`` of every dimension per ``shard``, so that readers can prune shards."""
    ranges = [
        F.struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    ]
    return sharded_df.groupBy("shard").agg(*ranges)


def quantise_column(df: DataFrame, col_name: str, bits: int) -> Column:
    """Map a column of any orderable type to a bin from 0 to ``2 ** bits - 1``, using its exact rank over all rows."""
    value_counts = (
        df.groupBy(F.col(col_name).alias("value"))
        .agg(F.count("*").alias("weight"))
        .filter("value IS NOT NULL")
    )
    ranked_df, total_weight = _with_running_totals(value_counts, ["value"])
    quantile = (F.col("weight_before") + F.col("weight") / 2) / (total_weight or 1)
    bins = (
        ranked_df.groupBy(F.floor(quantile * 2**bits).alias("cell"))
        .agg(F.min("value").alias("lowest"))
        .collect()
    )
    bins.sort()
    lower_bounds = F.array(*[F.lit(row.lowest) for row in bins])

    def binary_search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.try_element_at(lower_bounds, index + step) <= F.col(col_name),
            index + step,
        ).otherwise(index)

    bin_position = F.aggregate(
        F.lit([2**power for power in range(bits, -1, -1)]), F.lit(0), binary_search_step
    )
    return F.get(F.lit([0, *[row.cell for row in bins]]), bin_position).cast("bigint")


def with_hilbert_index(df: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Add the Hilbert ``curve_index`` of the coordinates in ``axes``. The ``axes`` columns are overwritten.

    From the coarsest level down, the lower bits are reflected or swapped to match the orientation of their
    subcube. Interleaving the bits then gives the Gray code of the index (Skilling, 2004).
    """
    first_axis = F.col(axes[0])
    for level, axis in itertools.product(range(bits - 1, 0, -1), axes):
        low_mask = 2**level - 1
        is_upper_half = F.getbit(axis, F.lit(level)) == 1
        swap_mask = F.when(is_upper_half, 0).otherwise(
            first_axis.bitwiseXOR(F.col(axis)).bitwiseAND(low_mask)
        )
        new_first_axis = first_axis.bitwiseXOR(
            F.when(is_upper_half, low_mask).otherwise(swap_mask)
        )
        df = df.withColumns(
            {axis: F.col(axis).bitwiseXOR(swap_mask), axes[0]: new_first_axis}
        )

    interleaved_bits = [
        F.getbit(axis, F.lit(level)).cast("bigint")
        for level in range(bits)
        for axis in reversed(axes)
    ]
    gray_code = sum(
        F.shiftleft(bit, position) for position, bit in enumerate(interleaved_bits)
    )
    df = df.withColumn("curve_index", gray_code)
    index = F.col("curve_index")
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn("curve_index", index.bitwiseXOR(F.shiftright(index, shift)))
    return df


def _with_running_totals(df: DataFrame, order_cols: list[str]) -> tuple[DataFrame, int]:
    """Add the running totals ``rows_before`` and ``weight_before`` by ``order_cols``; also return the total ``weight``.

    Each range partition is summed in its own task. Only one row per partition is collected to the driver.
    """
    numbered_df = df.withColumn("row_no", F.monotonically_increasing_id())
    partitioned_df = materialize(
        numbered_df.repartitionByRange(*order_cols, "row_no").withColumn(
            "range", F.spark_partition_id()
        )
    )
    partition_totals = (
        partitioned_df.groupBy("range").agg(F.count("*"), F.sum("weight")).collect()
    )
    counts, weights = (
        {row["range"]: row[col_idx] for row in partition_totals} for col_idx in (1, 2)
    )
    window = (
        Window.partitionBy("range")
        .orderBy(*order_cols, "row_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        "rows_before": exclusive_prefix_sum(counts, F.col("range"))
        + F.count("*").over(window)
        - 1,
        "weight_before": exclusive_prefix_sum(weights, F.col("range"))
        + F.sum("weight").over(window)
        - F.col("weight"),
    }
    return partitioned_df.withColumns(running_totals).drop("range", "row_no"), sum(
        weights.values()
    )
