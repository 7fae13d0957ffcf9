"""Top-N per group and global row numbering, without shuffling all rows to a single task."""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placetally.plans.lineage import materialize

# monotonically_increasing_id() stores a row counter in this many low bits, and the partition ID above them.
_COUNTER_BITS = 33


def top_per_group(
    df: DataFrame, keys: list[str], order_by: list[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank_no``.

    Spark plans a filtered ``row_number`` as a group limit ahead of the shuffle (for limits up to
    1000), so each task shuffles at most ``limit`` rows per group.
    """
    rank_no = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank_no).filter(F.col("rank_no") <= limit)


def top_name_by_count(name_col: str, count_col: str) -> Column:
    """Return an aggregate for the ``name_col`` with the highest ``count_col``, breaking ties by smallest name."""
    return F.min(F.struct(-F.col(count_col), name_col))[name_col]


def with_row_numbers(df: DataFrame, order_by: list[str]) -> DataFrame:
    """Add a global 0-based ``row_no`` using one shuffle. Tied rows may span multiple partitions.

    Each range partition is sorted and numbered independently, then offset by the sizes of the preceding partitions.
    """
    partitioned = df.withColumn(
        "row_no", F.monotonically_increasing_id()
    ).repartitionByRange(*order_by, "row_no")
    partitioned = materialize(
        partitioned.sortWithinPartitions(*order_by).withColumn(
            "row_no", F.monotonically_increasing_id()
        )
    )
    partition_id = F.shiftright("row_no", _COUNTER_BITS).cast("int")
    local_row_no = F.col("row_no") % 2**_COUNTER_BITS
    partition_sizes = dict(partitioned.groupBy(partition_id).count().collect())
    return partitioned.withColumn(
        "row_no", exclusive_prefix_sum(partition_sizes, partition_id) + local_row_no
    )


def exclusive_prefix_sum(sizes: dict[int, int], index: Column) -> Column:
    """Return the sum of ``sizes`` for all keys below ``index``, using a constant array sent to the JVM in one call."""
    prefix_sums = itertools.accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    return F.get(
        F.split(F.lit(",".join(map(str, prefix_sums))), ",").cast("array<bigint>"),
        index,
    )
