"""Tests for Hilbert curve indexing, balanced sharding along the curve, and shard and file pruning."""

import itertools
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from placetally.llm.sharding import (
    assign_shards,
    quantise_column,
    compute_shard_ranges,
    with_hilbert_index,
    write_shards,
)
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.building import make_documents_df


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 5), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, dimensions, bits):
    axes = list("abcd"[:dimensions])
    cells_df = make_df(
        spark,
        itertools.product(range(2**bits), repeat=dimensions),
        ",".join(f"{a} BIGINT" for a in axes),
    )
    indexed_df = with_hilbert_index(
        cells_df.withColumn("cell", F.array(*axes)), axes, bits
    )
    indices, path = zip(*collect_sorted_rows(indexed_df.select("curve_index", "cell")))
    assert list(indices) == list(range(2 ** (bits * dimensions)))
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_quantises_skewed_column_into_ordered_equal_frequency_buckets(spark):
    skewed_df = make_df(
        spark, [(None,), *[(n**5,) for n in range(64)]], "length BIGINT"
    )
    buckets = [
        bucket
        for _, bucket in collect_sorted_rows(
            skewed_df.select("length", quantise_column(skewed_df, "length", bits=3))
        )
    ]
    assert buckets == [0, *[n // 8 for n in range(64)]]


def test_shards_are_balanced_with_hot_key_nulls_and_duplicates(spark):
    rows = [(n, "same", "en", "hot", 4) for n in range(50)] + [
        (7, None, None, None, None)
    ] * 30
    rows += [(None, "", "de", f"s{n}", n) for n in range(23)]
    sharded_df = assign_shards(
        make_documents_df(spark, rows), ["lang", "source", "n_chars"], shards=10
    )
    assignments = collect_sorted_rows(
        sharded_df.select("shard", "slot", "curve_index", "weight")
    )
    shard_sizes = Counter(row[0] for row in assignments)
    assert sorted(shard_sizes.values()) == [10] * 7 + [11] * 3
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(10) for slot in range(shard_sizes[shard])
    ]
    assert [row[2] for row in assignments] == sorted(row[2] for row in assignments)
    assert {row[3] for row in assignments} == {"clash"}


def test_weighted_shards_are_balanced_to_within_one_row(spark):
    rng = random.Random(0)
    rows = [
        (n, None, rng.choice("abc"), None, rng.randrange(1, 100)) for n in range(500)
    ]
    sharded_df = assign_shards(
        make_documents_df(spark, rows), ["lang", "n_chars"], shards=7, weight="n_chars"
    )
    totals = [
        total
        for _, total in collect_sorted_rows(
            sharded_df.groupBy("shard").agg(F.sum("n_chars"))
        )
    ]
    assert totals == pytest.approx([sum(row[4] for row in rows) / 7] * 7, abs=100)


def test_filter_on_either_dimension_prunes_most_shards_and_files(spark, target):
    grid_df = make_df(
        spark,
        [(n, n % 64, n // 64) for n in range(64 * 64)],
        "doc_id BIGINT, x INT, y INT",
    )
    sharded_df = assign_shards(grid_df, ["x", "y"], shards=16, bits=6)
    write_shards(sharded_df, target, rows_per_file=64)
    files = [pq.read_table(path) for path in Path(target).glob("shard=*/*.parquet")]
    assert sorted(n for file in files for n in file["doc_id"].to_pylist()) == list(
        range(64 * 64)
    )
    for column in "xy":
        assert (
            compute_shard_ranges(sharded_df, ["x", "y"])
            .filter(f"20 BETWEEN {column}.min AND {column}.max")
            .count()
            == 4
        )
        assert (
            sum(20 in file[column].to_pylist() for file in files) * 8
            == len(files)
            == 64
        )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_fewer_rows_than_shards(spark, rows):
    sharded_df = assign_shards(make_documents_df(spark, rows), ["lang"], shards=40)
    assert collect_sorted_rows(sharded_df.select("shard", "slot")) == [(0, 0)] * len(
        rows
    )
