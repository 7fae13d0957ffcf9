"""Tests that the size-aware similarity join yields the same groups as all-pairs comparison, for any size boundary."""

import random

import pytest

from placetally.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from placetally.llm.similarity_join import SimilarityJoin, choose_size_boundary
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    generate_words,
)


def generate_near_duplicate_texts():
    """Generate texts of varying length with lightly edited variants, so that many pairs fall near any threshold."""
    rng, texts = random.Random(0), []
    for length in (1, 2, 3, 4, 6, 9, 12, 21, 30, 45, 100, 400, 3_000):
        variants = [generate_words(length, length, 40 + length)]
        for variant_id in range(14):
            parent = rng.choice(variants)
            edited = replace_words(
                parent,
                rng.sample(range(len(parent)), len(parent) // rng.choice([25, 60])),
                variant_id,
            )
            variants.append(
                rng.choice(
                    [edited, edited[1:] or edited, [*edited, "tail"], ["Head", *edited]]
                )
            )
        texts += map(" ".join, variants)
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "Two\tWORDS", "É", "é"]
    rng.shuffle(texts)
    return dict(enumerate(texts, start=-5))


@pytest.mark.parametrize(
    ("width", "threshold", "light_up_to"),
    [(3, 0.9, None), (5, 0.8, 28), (1, 0.5, 0), (2, 0.5, 99)],
)
def test_groups_match_brute_force(spark, width, threshold, light_up_to):
    texts = generate_near_duplicate_texts()
    groups_df = group_near_duplicates(
        make_documents_df(spark, texts), width, threshold, light_up_to
    )
    assert collect_sorted_rows(groups_df) == brute_force.similarity_groups(
        texts, width, threshold
    )


def test_links_pair_at_threshold_when_neither_matches_hub(spark, without_broadcasts):
    base_words = generate_words("core", 90)
    texts = {
        n: " ".join(replace_words(base_words, range(n % 3, 90, 3), n))
        for n in range(12)
    }
    texts |= {
        doc_id: " ".join(base_words + generate_words(doc_id, n_added))
        for doc_id, n_added in [(20, 5), (21, 5), (22, 6)]
    }
    texts |= {30: " ".join(base_words[:70]), 31: " ".join(base_words[20:])}
    groups = collect_sorted_rows(
        group_near_duplicates(make_documents_df(spark, texts), 1, 0.9)
    )
    assert [(doc_id, group) for doc_id, _, group in groups if doc_id != group] == [
        (21, 20)
    ]


def test_join_returns_all_links_between_distinct_sets_and_groups(spark):
    texts = {
        1: "a b c d",
        2: "a b c",
        3: "D C B A",
        4: "a b c d e",
        5: "b c d",
        6: "x y",
    }
    join = SimilarityJoin(
        make_documents_df(spark, texts), shingle_words=1, min_similarity=0.6
    )
    links_df = join.links_between(
        make_df(spark, [(4, 4), (5, 4)], "doc_id BIGINT, group BIGINT")
    )
    assert collect_sorted_rows(join.copies) == [(3, 1, 1.0)]
    assert collect_sorted_rows(links_df) == [
        (2, 1, 0.75),
        (4, 1, 0.8),
        (4, 2, 0.6),
        (5, 1, 0.75),
    ]


def test_deduplicates_large_groups_long_texts_and_identical_rows(spark):
    base_words = generate_words("original", 200)
    long_text_words = generate_words("long", 200_000)
    rows = [
        (n, " ".join(replace_words(base_words, [n % 200], n)))
        for n in range(1_000, 4_000)
    ]
    rows += [(n, "the very same words") for n in range(5_000, 8_000)] + [
        (5_000, "the very same words")
    ] * 2
    rows += [
        (1, " ".join(long_text_words)),
        (2, " ".join(replace_words(long_text_words, range(0, 200_000, 100)))),
        (3, " ".join(long_text_words[:150_000])),
    ]
    rows += [(None, "no id"), (4, None), (4, None), (5, None)]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == [
        (1,),
        (3,),
        (4,),
        (5,),
        (1_000,),
        (5_000,),
    ]


def test_deduplicates_with_int_ids_and_broadcast_joins_disabled(
    spark, without_broadcasts
):
    rows = [
        (1, "same words"),
        (2, "Same words"),
        (3, "other"),
        (3, "other"),
        (4, None),
        (None, "no id"),
    ]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, rows, "doc_id INT, text STRING")
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (1, "same words"),
        (3, "other"),
        (4, None),
    ]


def test_size_boundary_increases_with_inverted_list_length(spark):
    def compute_boundary(entries_per_shingle):
        rows = [
            (10 * n, list(range(n + 2)), float(entries_per_shingle * (n + 2)))
            for n in range(1, 200)
        ]
        return choose_size_boundary(
            spark.createDataFrame(
                rows, "size BIGINT, prefix ARRAY<BIGINT>, list_entries DOUBLE"
            )
        )

    assert (
        0
        == compute_boundary(1)
        < compute_boundary(200)
        < compute_boundary(2_000)
        < compute_boundary(20_000)
        == 1_990
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_sorted_rows(group_near_duplicates(make_documents_df(spark, []))) == []
    )
