"""Tests for removing boilerplate lines based on the number of distinct sites they appear on."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from placetally.llm.boilerplate import remove_boilerplate, find_boilerplate_lines
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.building import EDGE_CASE_TEXTS, make_documents_df


def run_boilerplate_removal(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, _, site in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.encode().strip()].update(
                [site] if site and line.encode().strip() else []
            )
    result = []
    for doc_id, text, _, _ in rows:
        lines = [] if text is None else text.split("\n")
        content_lines = [
            line
            for line in lines
            if len(sites_by_line[line.encode().strip()]) < min_sites
        ]
        result.append(
            (
                doc_id,
                None if text is None else "\n".join(content_lines),
                len(lines),
                len(lines) - len(content_lines),
            )
        )
    return sort_rows(result)


def test_removes_lines_by_distinct_site_count_not_frequency(spark):
    rows = [(n, f"menu\nbody {n}\n\nhouse rule", None, "home") for n in range(30)]
    rows += [
        (30, " menu\r\nhouse rule\n", None, "second"),
        (31, "menu\n\nmenu", None, "third"),
    ]
    cleaned = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            remove_boilerplate(make_documents_df(spark, rows), min_sites=3)
        )
    }
    assert cleaned[0] == ("body 0\n\nhouse rule", 4, 1)
    assert (cleaned[30], cleaned[31]) == (("house rule\n", 3, 1), ("", 3, 2))


@pytest.mark.parametrize("spare_reprints", [False, True])
def test_optionally_preserves_syndicated_articles(spark, spare_reprints):
    article = "menu\n" + "news " * 70
    rows = [
        (1, article, None, "a"),
        (2, article, None, "b"),
        (3, "menu\nhi", None, "a"),
    ]
    cleaned = collect_sorted_rows(
        remove_boilerplate(
            make_documents_df(spark, rows), min_sites=2, spare_reprints=spare_reprints
        )
    )
    expected_reprint = ("news " * 70, 2, 1) if spare_reprints else ("", 2, 2)
    assert cleaned == [(1, *expected_reprint), (2, *expected_reprint), (3, "hi", 2, 1)]


@pytest.mark.parametrize(
    "page", ["page {} " + "text " * 48, "page {}", "地震{}", "{0}.50\n{0}.75"]
)
def test_distinct_short_pages_with_long_shared_footer_are_not_reprints(spark, page):
    rows = [
        (n, f"{page.format(n)}\n{'legal ' * 70}", None, f"site{n}") for n in range(10)
    ]
    cleaned = collect_sorted_rows(
        remove_boilerplate(make_documents_df(spark, rows), spare_reprints=True)
    )
    assert cleaned == [(n, page.format(n), page.count("\n") + 2, 1) for n in range(10)]


def test_mirror_sites_do_not_affect_boilerplate_detection(spark, without_broadcasts):
    pages = [(f"page {n}", "menu", f"site{n}") for n in range(3)] + [
        (f"post {n}", "rule", "home") for n in range(3)
    ]
    rows = [
        (n, f"{body}\n{footer}", None, source)
        for n, (body, footer, site) in enumerate(pages)
        for source in (site, "a", None)
    ]
    cleaned = remove_boilerplate(
        make_documents_df(spark, rows), min_sites=3, spare_reprints=True
    )
    assert collect_sorted_rows(cleaned.select("doc_id", "text")) == [
        (n, text.removesuffix("\nmenu")) for n, text, _, _ in rows
    ]


def test_edge_cases_match_reference_without_broadcasts(spark, without_broadcasts):
    rows = [
        (n, text, None, site)
        for n, text in enumerate(EDGE_CASE_TEXTS)
        for site in ("a", "b")
    ]
    rows += [
        (20, "x\nonly here", None, None),
        (21, "only here", None, "a"),
        (None, "one\nno id", None, "a"),
    ]
    rows += [(22, "repeated\none", None, "a")] * 3 + [(22, "one\nsame id", None, "a")]
    rows.append(
        (
            23,
            "\n".join("one" if n % 2 else f"line {n}" for n in range(100_000)),
            None,
            "b",
        )
    )
    assert collect_sorted_rows(
        remove_boilerplate(make_documents_df(spark, rows), min_sites=2)
    ) == run_boilerplate_removal(rows, 2)


def test_threshold_is_exact_with_low_precision_sketch(spark):
    line_hashes = spark.range(1, 900, 3).select(F.col("id").alias("line_hash"))
    lines = line_hashes.withColumn(
        "site",
        F.explode(F.sequence(F.col("line_hash") * 1000 + 1, F.col("line_hash") * 1001)),
    )
    assert collect_sorted_rows(
        find_boilerplate_lines(lines, min_sites=301, sketch_bits=8)
    ) == [(n,) for n in range(301, 900, 3)]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(remove_boilerplate(make_documents_df(spark, []))) == []


def test_rejects_min_sites_of_one(spark):
    with pytest.raises(ValueError):
        remove_boilerplate(make_documents_df(spark, []), min_sites=1)
