"""Tests for forward-backward against exhaustive enumeration, and for the fitted CRF on synthetic languages."""

import itertools

import numpy as np
import pytest

from placetally.llm.crf import forward_backward
from placetally.llm.language import fit_language_model, identify_languages
from tests.comparing import collect_sorted_rows
from tests.llm.building import SYLLABLES, make_documents_df, generate_language_text


def make_training_rows():
    return [
        (n, generate_language_text(language, 60, n), language)
        for n, language in enumerate([*SYLLABLES] * 30)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, "west"),
        (1, "123", "west"),
        (2, generate_language_text("south", 50, 0), None),
    ]
    return fit_language_model(
        make_documents_df(spark, make_training_rows() + invalid_rows)
    )


def test_forward_backward_matches_exhaustive_enumeration():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(5, 3))
    transitions = rng.normal(size=(3, 3))
    lengths = np.array([2, 5, 0, 1, 5, 3])
    observations = rng.integers(5, size=lengths.sum())
    marginals = []
    transition_counts = np.zeros((3, 3))
    for sequence in np.split(observations, np.cumsum(lengths)[:-1]):
        paths = np.array(list(itertools.product(range(3), repeat=len(sequence))), int)
        path_weights = np.exp(
            scores[sequence, paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        marginals += [
            np.bincount(labels, path_weights / path_weights.sum()) for labels in paths.T
        ]
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            (path_weights / path_weights.sum())[:, None],
        )
    actual_marginals, actual_transition_counts = forward_backward(
        scores, observations, lengths, transitions
    )
    assert actual_marginals == pytest.approx(
        np.array(marginals)
    ) and actual_transition_counts == pytest.approx(transition_counts)


def test_detects_language_switches_and_labels_ambiguous_words_from_context(
    spark, model
):
    text = " ".join(
        generate_language_text(*segment, "new")
        for segment in [("north", 20), ("east", 10), ("north", 10)]
    )
    [(_, language, score, segments)] = collect_sorted_rows(
        identify_languages(make_documents_df(spark, {1: text}), model)
    )
    assert (language, segments) == (
        "north",
        [("north", 0, 20), ("east", 20, 10), ("north", 30, 10)],
    )
    assert score == pytest.approx(0.75, abs=0.03)
    assert (model.weights.transitions.argmax(axis=1) == range(3)).all()


def test_scores_long_texts_without_truncation(spark, model):
    texts = {
        1: f"{generate_language_text('north', 40_000, 1)} {generate_language_text('south', 60_000, 1)}",
        2: "地震" * 200_000,
    }
    predictions = collect_sorted_rows(
        identify_languages(make_documents_df(spark, texts), model)
    )
    assert [row[1:3] for row in predictions] == [
        ("south", pytest.approx(0.6, abs=0.02)),
        ("east", pytest.approx(1)),
    ]


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, " 12 ?! 🌍"),
        (None, "KRATOR, vek!"),
        (5, "lamiñe lu"),
        (5, "lamiñe lu"),
    ]
    predictions = collect_sorted_rows(
        identify_languages(make_documents_df(spark, rows), model)
    )
    assert [row[1] for row in predictions] == [
        "north",
        "und",
        "und",
        "und",
        "south",
        "south",
    ]
    assert predictions[1:4] == [(n, "und", 0.0, []) for n in (1, 2, 3)]
    assert (
        collect_sorted_rows(identify_languages(make_documents_df(spark, []), model))
        == []
    )


def test_training_ignores_ids_row_order_and_duplicates(spark, model):
    rows = [
        (7, text, language)
        for _, text, language in reversed(
            make_training_rows() + make_training_rows()[:1] * 50
        )
    ]
    refitted_model = fit_language_model(make_documents_df(spark, rows))
    assert refitted_model.languages == model.languages == sorted(SYLLABLES)
    assert (refitted_model.weights.features == model.weights.features).all()


def test_small_sample_retains_rare_language(spark):
    rows = [
        (n, generate_language_text("north", 30, n), "north") for n in range(2_000)
    ] + [(0, generate_language_text("south", 30, 0), "south")]
    model = fit_language_model(
        make_documents_df(spark, rows), sample_rows=20, sample_passages=30
    )
    assert model.languages == ["north", "south"]


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    empty_model = fit_language_model(make_documents_df(spark, []))
    assert collect_sorted_rows(
        identify_languages(make_documents_df(spark, {1: "words"}), empty_model)
    )[0][:3] == (1, "und", 0.0)
