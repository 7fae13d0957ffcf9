"""Tests for redacting direct identifiers and terms that disclose them. All names, addresses and numbers are synthetic."""

import math
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placetally.llm.identifiers import find_identifiers
from placetally.llm.sanitising import disclosure_score, sanitise
from tests.building import make_df
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.building import EDGE_CASE_TEXTS, make_documents_df

FRAGMENTS = [
    *"a1@._-+ ()é\n",
    "b.c",
    "x@y.z",
    "255",
    "256",
    "007",
    "1.2.3",
    "4111 1111",
    "11111111",
    "+1 555",
]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.none(),
        max_size=4,
    )
)
def test_identifiers_match_reference_regexes(texts):
    assert find_identifiers(pa.array(texts, pa.string())) == list(
        map(brute_force.identifiers, texts)
    )


def test_validates_each_identifier_type():
    text = "🌍 a@b.c_d@e.f 1.2.3.0255 1.2.3.256, 4111-1111-1111-1111, 4111111111111112, +1 (555) 010-0199, +1234567"
    [spans] = find_identifiers(pa.array([text]))
    assert [(kind, text[start:end]) for kind, start, end in spans] == [
        ("email", "a@b.c"),
        ("email", "_d@e.f"),
        ("ip", "1.2.3.0255"),
        ("card", "4111-1111-1111-1111"),
        ("phone", "+1 (555) 010-0199"),
    ]


def test_scans_long_non_matching_runs_in_linear_time():
    text = " x ".join(
        ["a" * 500_000 + "@", "1" * 500_000 + ".1.1.1", "+1" + "(" * 500_000, "a@b.c"]
    )
    start_time = time.process_time()
    assert find_identifiers(pa.array([text])) == [[("email", len(text) - 5, len(text))]]
    assert time.process_time() - start_time < 20


def test_disclosure_score_is_pmi_divided_by_information_content(spark):
    rows = [(4, 4, 4), (4, 8, 4), (8, 8, 1), (64, 5, 5)]
    counts_df = make_df(spark, rows, "with_entity INT, with_term INT, with_both INT")
    scores = [
        row[-1]
        for row in collect_sorted_rows(counts_df.select("*", disclosure_score(64)))
    ]
    assert scores == [
        1,
        pytest.approx(math.log(8) / math.log(16)),
        pytest.approx(0),
        None,
    ]


@pytest.mark.parametrize(
    ("min_support", "seen_once"), [(1, "[REMOVED]"), (3, "Quorra")]
)
def test_disclosing_terms_are_generalised_or_removed(
    spark, without_broadcasts, min_support, seen_once
):
    texts = {
        n: f"write to Zyxel, the harbourmaster: ZY@port.example note{n}"
        for n in range(3)
    }
    texts |= {n: f"write to the far harbour about note{n % 5}" for n in range(10, 200)}
    texts |= {
        3: "write to Quorra q@port.example",
        4: "zy@port.example, " + "far " * 20 + "ZYXEL",
    }
    sanitised = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            sanitise(make_documents_df(spark, texts), min_support=min_support)
        )
    }
    assert sanitised[0] == (
        [("email", 35, 50), ("generalised", 20, 34), ("removed", 9, 15)],
        "write to [REMOVED] the har* [EMAIL] note0",
    )
    assert sanitised[3][1] == f"write to {seen_once} [EMAIL]"
    assert sanitised[4][1] == "[EMAIL], " + "far " * 20 + "[REMOVED]"
    assert all(sanitised[n] == ([], texts[n]) for n in range(10, 200))


def test_redacts_name_that_discloses_email_regardless_of_distance(spark):
    filler = "far " * 30
    rows = [
        (0, "Zyxel a@port.example"),
        *[(n, f"Zyxel {filler}a@port.example") for n in range(1, 10)],
    ]
    rows += [(10, f"Quorra {filler}b@port.example c@port.example")] * 2
    rows += [(n, f"Regards {filler}d{n}@port.example") for n in range(11, 20)]
    sanitised_df = sanitise(
        make_documents_df(spark, rows + [(n, filler) for n in range(20, 200)])
    ).filter("doc_id < 20")
    assert [
        text for _, text in collect_sorted_rows(sanitised_df.select("doc_id", "text"))
    ] == [
        "[REMOVED] [EMAIL]",
        *[f"[REMOVED] {filler}[EMAIL]"] * 9,
        *[f"[REMOVED] {filler}[EMAIL] [EMAIL]"] * 2,
        *[f"Regards {filler}[EMAIL]"] * 9,
    ]


def test_handles_edge_case_rows_and_overlapping_identifiers(spark):
    long_text = "word " * 300_000
    clean_texts = [*EDGE_CASE_TEXTS, *["at word"] * 5]
    rows = [
        *enumerate(clean_texts),
        (None, "x@10.0.0.1."),
        *[(20, "at 10.0.0.2")] * 2,
        (21, long_text + "a@b.c"),
    ]
    assert collect_sorted_rows(sanitise(make_documents_df(spark, rows))) == sort_rows(
        [
            *[(n, [], text or "") for n, text in enumerate(clean_texts)],
            (None, [("email", 0, 10), ("ip", 2, 10)], "[EMAIL]."),
            *[(20, [("ip", 3, 11)], "at [IP]")] * 2,
            (
                21,
                [("email", len(long_text), len(long_text) + 5)],
                long_text + "[EMAIL]",
            ),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(sanitise(make_documents_df(spark, []))) == []
