"""Tests for relative Lempel-Ziv factorisation and repeated passage removal."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placetally.llm.lempel_ziv import ReferenceBlock
from placetally.llm.substrings import remove_repeated_passages
from tests.comparing import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.building import EDGE_CASE_TEXTS, make_documents_df, generate_words

WORDS = st.lists(st.sampled_from([b"a", b"b", b"ab", b"c"]), max_size=40)


def test_factors_are_greedy_and_skip_unknown_words():
    block = ReferenceBlock(b"a b c d x c d e f".split())
    assert list(block.factors(b"a b c d e f ? x c".split())) == [(0, 4), (4, 6), (7, 9)]


def test_finds_match_spanning_two_short_factors():
    block = ReferenceBlock(b"a b c x b c d e".split())
    assert list(block.copied_spans(b"a b c d e".split(), 4)) == [(1, 5)]


@settings(deadline=None, database=None)
@given(WORDS, WORDS, st.integers(1, 6))
def test_copied_spans_cover_exactly_the_shared_ngrams(reference, words, width):
    reference_ngrams = set(brute_force.make_ngrams(reference, width))
    starts = [
        start
        for start, ngram in enumerate(brute_force.make_ngrams(words, width))
        if ngram in reference_ngrams
    ]
    spans = ReferenceBlock(reference).copied_spans(words, width)
    assert {n for span in spans for n in range(*span)} == {
        start + offset for start in starts for offset in range(width)
    }


def summary(df):
    return collect_sorted_rows(df.select("doc_id", "n_words", "n_removed", "text"))


@pytest.mark.parametrize(
    ("min_words", "block_words", "vocabulary"), [(9, 4, 2), (50, 256, 100_000)]
)
def test_passage_removal_matches_brute_force(
    spark, without_broadcasts, min_words, block_words, vocabulary
):
    rng = random.Random(0)
    source_words = generate_words("stock", 3_000, vocabulary)

    def generate_text(text_index):
        starts = rng.sample(range(len(source_words)), rng.randrange(6))
        lengths = [min_words - 1, min_words, min_words + 1, 7 * min_words]
        return f"\town{text_index}  ".join(
            " ".join(source_words[start : start + rng.choice(lengths)])
            for start in starts
        )

    texts = [*map(generate_text, range(60)), *EDGE_CASE_TEXTS, "la " * 600, "la " * 70]
    texts = dict(zip(rng.sample(range(-50, 500), len(texts)), texts))
    deduplicated_df = remove_repeated_passages(
        make_documents_df(spark, texts), min_words, block_words
    )
    assert summary(deduplicated_df) == brute_force.remove_duplicate_spans(
        texts, min_words
    )


def test_handles_frequent_passage_long_texts_and_duplicate_ids(spark):
    passage = " ".join(generate_words("passage", 60))
    long_text = " ".join(generate_words("long", 200_000))
    rows = [(n, f"start{n} {passage} end") for n in range(10, 3_000)] + [
        (None, passage),
        (1, long_text),
    ]
    rows += [
        (5, f"{passage} {passage}"),
        (5, passage),
        (6, f"{long_text} more"),
        (7, passage),
        (7, passage),
        (7, "own"),
    ]
    actual = collect_sorted_rows(
        remove_repeated_passages(make_documents_df(spark, rows))
    )
    assert [row[:3] for row in actual[:3]] == [(1, 200_000, 0), (5, 60, 0), (5, 120, 0)]
    assert actual[3:] == [
        (6, 200_001, 200_000, [(0, 200_000)], "more"),
        (7, 1, 0, [], "own"),
        *[(7, 60, 60, [(0, 60)], "")] * 2,
        *[
            (
                n,
                62,
                60 + (n > 10),
                [(1, 61 + (n > 10))],
                f"start{n}" + " end" * (n == 10),
            )
            for n in range(10, 3_000)
        ],
    ]


def test_empty_input_returns_no_rows(spark):
    assert summary(remove_repeated_passages(make_documents_df(spark, []))) == []
