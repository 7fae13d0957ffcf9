"""Tests that spaced seeds find the same overlaps as a brute-force comparison of every window."""

import itertools
import random

import pytest

from placetally.llm.decontamination import (
    OverlapTolerance,
    drop_contaminated,
    find_contamination,
)
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    generate_words,
    with_clashing_columns,
)


def make_benchmark_df(spark, items):
    return with_clashing_columns(make_df(spark, items, "item_id BIGINT, text STRING"))


def test_tolerates_any_two_substitutions_but_not_three(spark):
    item_words = generate_words("item", 13)
    substitutions = [
        *itertools.combinations(range(13), 2),
        *itertools.combinations(range(13), 3),
    ]
    texts = {
        n: " ".join(["before", *replace_words(item_words, positions), "after"])
        for n, positions in enumerate(substitutions)
    }
    actual = collect_sorted_rows(
        find_contamination(
            make_documents_df(spark, texts),
            make_benchmark_df(spark, [(4, " ".join(item_words))]),
        )
    )
    contaminated = (True, 13, [4], [(1, 14)])
    clean = (False, 0, [], [])
    assert [row[1:] for row in actual] == [
        contaminated if len(positions) == 2 else clean for positions in substitutions
    ]


def test_dense_random_overlaps_match_brute_force(spark, without_broadcasts):
    rng = random.Random(0)
    items = {
        n: " ".join(generate_words(f"item{n}", length, 3))
        for n, length in enumerate([3, 7, 8, 9, 11, 12, 13, 14, 30, 60])
    }
    texts = {
        n: " ".join(generate_words(n, rng.randrange(120), 3)) for n in range(60)
    } | {100 + n: items[n] for n in items}
    actual = collect_sorted_rows(
        find_contamination(
            make_documents_df(spark, texts), make_benchmark_df(spark, items.items())
        )
    )
    expected = brute_force.find_overlaps(texts, items)
    assert {row[0]: row[2:4] for row in actual if row[1]} == expected
    assert 15 < len(expected) < len(texts) - 15


def test_handles_edge_case_rows_and_contamination_at_end_of_long_text(spark):
    item_words = generate_words("item", 20)
    reformatted = " - ".join(f"{word.upper()}," for word in item_words)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, reformatted),
        (20, reformatted),
        (20, reformatted),
        (20, "clean"),
    ]
    rows += [
        (21, " ".join(item_words[:10])),
        (22, " ".join(item_words[10:])),
        (23, " ".join(generate_words("long", 300_000) + item_words)),
    ]
    docs_df = make_documents_df(spark, rows)
    benchmark_df = make_benchmark_df(
        spark, [(None, " ".join(item_words))] * 2 + list(enumerate(EDGE_CASE_TEXTS))
    )
    actual = collect_sorted_rows(find_contamination(docs_df, benchmark_df))
    assert len(actual) == len(rows)
    assert [(row[0], row[3], row[4]) for row in actual if row[1]] == [
        *[(doc_id, [], [(0, 20)]) for doc_id in (None, 20, 20)],
        (23, [], [(300_000, 300_020)]),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df.select("doc_id")) == [
        (n,) for n in (*range(len(EDGE_CASE_TEXTS)), 20, 21, 22)
    ]


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, "a " * 20)]
    assert collect_sorted_rows(
        find_contamination(make_documents_df(spark, rows), make_benchmark_df(spark, []))
    ) == [(1, False, 0, [], [])]
    assert (
        collect_sorted_rows(
            find_contamination(
                make_documents_df(spark, []), make_benchmark_df(spark, rows)
            )
        )
        == []
    )


@pytest.mark.parametrize(
    "options",
    [{"masks": ("1111111",)}, {"substitutions": 3}, {"window": 40}, {"masks": ("01",)}],
)
def test_rejects_masks_that_could_miss_an_overlap(options):
    with pytest.raises(ValueError):
        OverlapTolerance(**options)
