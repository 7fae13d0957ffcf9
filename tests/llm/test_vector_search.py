"""Tests that M-tree pruning loses no matches and that searching the multi-tree index matches brute force."""

import math

import numpy as np
import pytest

from placetally.llm.metric_tree import best_first_search, bulk_load
from placetally.llm.vector_search import build_index, search_index
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.building import with_clashing_columns


def table(spark, rows, element_type="BIGINT"):
    return with_clashing_columns(
        spark.createDataFrame(
            list(rows), f"vec_id BIGINT, embedding ARRAY<{element_type}>"
        )
    )


@pytest.mark.parametrize(
    ("spread", "width", "page_size"),
    [(1, 2, 2), (3, 3, 5), (1_000, 8, 16), (2**28, 4, 4)],
)
def test_tree_search_matches_brute_force(spread, width, page_size):
    rng = np.random.default_rng(0)
    ids = rng.permutation(300)
    vectors = rng.integers(-spread, spread + 1, size=(300, width))
    matches = best_first_search(
        bulk_load(ids, vectors, page_size), ids[:30], vectors[:30], k=5
    )
    vectors_by_id = dict(zip(ids.tolist(), vectors.tolist()))
    expected = brute_force.top_matches(
        vectors_by_id, {n: vectors_by_id[n] for n in ids[:30].tolist()}, 5
    )
    assert (
        sorted(
            zip(ids[matches.query], [1, 2, 3, 4, 5] * 30, matches.ids, matches.scores)
        )
        == expected
    )


def test_clustered_vectors_need_few_distance_computations():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(64, 16)), 128, axis=0) + rng.normal(
        scale=0.02, size=(8_192, 16)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    pages = bulk_load(np.arange(8_192), vectors, page_size=16)
    matches = best_first_search(pages, np.array([-1]), vectors[:1], k=5)
    assert matches.ids.tolist() == np.argsort(-(vectors @ vectors[0]))[:5].tolist()
    assert (
        matches.computed < 8_192 / 10 and max(len(page.targets) for page in pages) <= 16
    )


def test_batched_search_of_saved_index_handles_heavily_duplicated_vector(spark, target):
    vectors = dict(
        enumerate(np.random.default_rng(0).integers(-4, 5, size=(400, 5)).tolist())
    )
    vectors |= {n: [3, 3, 3, 0, 0] for n in range(400, 600)}
    queries = {n: vector for n, vector in vectors.items() if n % 20 == 0}
    build_index(table(spark, vectors.items()), tree_rows=50, page_size=4).write.parquet(
        target
    )
    matches_df = search_index(
        spark.read.parquet(target), table(spark, queries.items()), k=7, block_rows=8
    )
    assert collect_sorted_rows(matches_df) == brute_force.top_matches(
        vectors, queries, 7
    )


def test_handles_edge_case_vectors(spark):
    valid_vectors = {1: [1.0, 2.0], 2: [0.5], 3: [], 4: [-1.0, 0.0, 7.0]}
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [1.0, -math.inf]),
        (None, [9.0]),
    ]
    vectors_df = table(
        spark,
        [
            *valid_vectors.items(),
            *valid_vectors.items(),
            (1, [8.0, 8.0]),
            *invalid_rows,
        ],
        "DOUBLE",
    )
    matches_df = search_index(build_index(vectors_df), vectors_df, k=5)
    expected = [
        (*match[:3], float(match[3]))
        for match in brute_force.top_matches(valid_vectors, valid_vectors, 5)
    ]
    assert_same_rows(collect_sorted_rows(matches_df), expected)


@pytest.mark.parametrize(
    ("indexed", "asked"), [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])]
)
def test_empty_input_or_self_match_returns_no_rows(spark, indexed, asked):
    assert (
        collect_sorted_rows(
            search_index(build_index(table(spark, indexed)), table(spark, asked), k=5)
        )
        == []
    )
