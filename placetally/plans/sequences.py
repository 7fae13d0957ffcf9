"""Skew-tolerant running aggregates, lag lookups and as-of joins.

Regular keys use a standard window, which sends all rows for a key to one task. Hot keys are split into
slices (e.g. by minute) that are scanned in parallel. A second window runs over one summary row per
slice and produces a carry row for each slice, holding the state it needs from the other slices.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placetally.functions.times import period_number
from placetally.plans.joins import join_lookup
from placetally.plans.skew import apply_by_key_size

# An aggregate that can be reapplied to its own partial results: F.sum, F.min or F.max.
Aggregate = Callable[[str], Column]
# Applies window functions to a DataFrame, given the partition and sort columns.
_Scan = Callable[[DataFrame, list[str], list[str]], DataFrame]

_SLICE = "_slice"
_IS_CARRY = "_is_carry"
_IS_PROBE = "_is_probe"
_TIE_RANK = "_tie_rank"


def with_running(
    df: DataFrame,
    keys: list[str],
    order_cols: list[str],
    slice_by: Column,
    earlier: Mapping[str, Aggregate],
    later: Mapping[str, Aggregate] | None = None,
) -> DataFrame:
    """Replace the named columns with running aggregates over each key's ``earlier`` or ``later`` rows.

    The current row is excluded. ``slice_by`` must be non-decreasing when sorted by ``order_cols``.
    """
    later = later or {}
    return _scan_sequences(
        df,
        keys,
        order_cols,
        slice_by,
        _make_running_scan(earlier, later),
        _aggregate_columns({**earlier, **later}),
    )


def with_previous(
    df: DataFrame, keys: list[str], order_cols: list[str], slice_by: Column
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``order_cols``, or null for a key's first row."""

    def scan(
        scan_df: DataFrame, partition_cols: list[str], sort_cols: list[str]
    ) -> DataFrame:
        return scan_df.withColumn(
            "previous",
            F.lag("previous").over(
                Window.partitionBy(*partition_cols).orderBy(*sort_cols)
            ),
        )

    positions_df = df.withColumn("previous", F.struct(*order_cols))
    return _scan_sequences(
        positions_df,
        keys,
        order_cols,
        slice_by,
        scan,
        _aggregate_columns({"previous": F.max}),
    )


def with_recent(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    slice_by: Column,
    value_col: str,
    count: int,
) -> DataFrame:
    """Add ``recent``, an array of ``value_col`` from up to ``count`` preceding rows per key, oldest first.

    Each slice of a key must fit in a single array.
    """

    def tail(values: Column) -> Column:
        return F.slice(values, F.greatest(F.size(values) - count + 1, F.lit(1)), count)

    def scan(
        scan_df: DataFrame, partition_cols: list[str], sort_cols: list[str]
    ) -> DataFrame:
        preceding_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(-count, -1)
        )
        collected_df = scan_df.withColumn(
            "recent", F.flatten(F.collect_list("recent").over(preceding_window))
        )
        return collected_df.withColumn("recent", tail(F.col("recent")))

    slice_tail = tail(
        F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]
    ).alias("recent")
    return _scan_sequences(
        df.withColumn("recent", F.array(value_col)),
        keys,
        [order_col],
        slice_by,
        scan,
        [slice_tail],
    )


def join_as_of(
    probes_df: DataFrame,
    facts_df: DataFrame,
    keys: list[str],
    time_col: str,
    *,
    ties_are_earlier: bool,
    earlier: Mapping[str, Aggregate] | None = None,
    later: Mapping[str, Aggregate] | None = None,
    slice_minutes: int = 1,
) -> DataFrame:
    """For each probe row, aggregate the facts with the same key and an ``earlier`` or ``later`` time.

    Scans the union of both sides to avoid a pairwise join. Hot keys are pre-aggregated to one row per
    side and time, and the results are joined back to the probes. Keys and times must not be null.
    """
    earlier, later = earlier or {}, later or {}
    combined_df = probes_df.withColumn(_IS_PROBE, F.lit(True)).unionByName(
        facts_df.select(*keys, time_col, *earlier, *later), allowMissingColumns=True
    )
    return answer_as_of(
        combined_df,
        _IS_PROBE,
        keys,
        time_col,
        ties_are_earlier=ties_are_earlier,
        earlier=earlier,
        later=later,
        slice_minutes=slice_minutes,
    )


def answer_as_of(
    df: DataFrame,
    probe_flag_col: str,
    keys: list[str],
    time_col: str,
    *,
    ties_are_earlier: bool,
    earlier: Mapping[str, Aggregate] | None = None,
    later: Mapping[str, Aggregate] | None = None,
    slice_minutes: int = 1,
) -> DataFrame:
    """Like ``join_as_of``, but for probes and facts in a single DataFrame, which is read once.

    Probes are the rows where ``probe_flag_col`` is true. They must be null in the aggregated columns.
    """
    earlier, later = earlier or {}, later or {}
    scan = _make_running_scan(earlier, later)
    agg_exprs = _aggregate_columns({**earlier, **later})
    order_cols = [time_col, _TIE_RANK]
    fact_rank, probe_rank = (0, 1) if ties_are_earlier else (1, 0)
    is_probe = F.col(_TIE_RANK) == probe_rank

    def scan_regular_keys(timeline_df: DataFrame) -> DataFrame:
        return scan(timeline_df, keys, order_cols).filter(is_probe)

    def scan_hot_keys(timeline_df: DataFrame) -> DataFrame:
        preaggregated_df = timeline_df.groupBy(*keys, *order_cols).agg(*agg_exprs)
        as_of_df = _scan_slices(
            preaggregated_df,
            keys,
            order_cols,
            period_number(time_col, slice_minutes),
            scan,
            agg_exprs,
        ).filter(is_probe)
        return join_lookup(
            timeline_df.filter(is_probe).drop(_TIE_RANK, *earlier, *later),
            as_of_df,
            [*keys, time_col],
        )

    timeline_df = df.withColumn(
        _TIE_RANK, F.when(F.col(probe_flag_col), probe_rank).otherwise(fact_rank)
    ).drop(probe_flag_col)
    return apply_by_key_size(timeline_df, keys, scan_regular_keys, scan_hot_keys).drop(
        _TIE_RANK
    )


def _make_running_scan(
    earlier: Mapping[str, Aggregate], later: Mapping[str, Aggregate]
) -> _Scan:
    def scan(
        df: DataFrame, partition_cols: list[str], sort_cols: list[str]
    ) -> DataFrame:
        # Carry rows have null sort columns, so they come first in both directions.
        for aggregates, direction in (
            (earlier, F.asc_nulls_first),
            (later, F.desc_nulls_first),
        ):
            ordered_window = Window.partitionBy(*partition_cols).orderBy(
                *map(direction, sort_cols)
            )
            preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
            df = df.withColumns(
                {
                    name: agg_fn(name).over(preceding_window)
                    for name, agg_fn in aggregates.items()
                }
            )
        return df

    return scan


def _aggregate_columns(aggregates: Mapping[str, Aggregate]) -> list[Column]:
    return [agg_fn(name).alias(name) for name, agg_fn in aggregates.items()]


def _scan_sequences(
    df: DataFrame,
    keys: list[str],
    order_cols: list[str],
    slice_by: Column,
    scan: _Scan,
    summary_exprs: list[Column],
) -> DataFrame:
    return apply_by_key_size(
        df,
        keys,
        ordinary=lambda regular_df: scan(regular_df, keys, order_cols),
        hot=lambda hot_df: _scan_slices(
            hot_df, keys, order_cols, slice_by, scan, summary_exprs
        ),
    )


def _scan_slices(
    df: DataFrame,
    keys: list[str],
    order_cols: list[str],
    slice_by: Column,
    scan: _Scan,
    summary_exprs: list[Column],
) -> DataFrame:
    sliced_df = df.withColumn(_SLICE, slice_by)
    carry_df = scan(
        sliced_df.groupBy(*keys, _SLICE).agg(*summary_exprs), keys, [_SLICE]
    ).withColumn(_IS_CARRY, F.lit(True))
    scanned_df = scan(
        sliced_df.unionByName(carry_df, allowMissingColumns=True),
        [*keys, _SLICE],
        order_cols,
    )
    return scanned_df.filter(F.col(_IS_CARRY).isNull()).drop(_IS_CARRY, _SLICE)
