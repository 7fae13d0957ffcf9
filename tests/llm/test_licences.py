"""Tests that licence matching accepts cosmetic variations and rejects modified terms."""

import hashlib
import textwrap
from importlib.resources import files

import pytest

from placetally.llm.licence_catalogue import (
    read_catalogue_folder,
    build_standard_catalogue,
)
from placetally.llm.licences import scan_licences
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.building import EDGE_CASE_TEXTS, make_documents_df


@pytest.fixture(scope="module")
def catalogue(spark):
    return build_standard_catalogue(spark)


@pytest.fixture(scope="module")
def full_texts(catalogue):
    return dict(sorted(catalogue.collect(), key=lambda entry: len(entry.text)))


def found(spark, catalogue, texts):
    return [
        row[2:]
        for row in collect_sorted_rows(
            scan_licences(make_documents_df(spark, enumerate(texts)), catalogue)
        )
    ]


def test_matching_ignores_layout_copyright_lines_and_spelling_variants(
    spark, catalogue, full_texts
):
    mit = full_texts["MIT"]
    bsd = full_texts["BSD-3-Clause"]
    body = mit.split("\n\n", 2)[2]
    variants = [
        mit.replace(
            "<year> <copyright holders>", "2024 Made-up Ltd\r\n© 2019 A. Nother"
        ).upper(),
        mit.replace("License", "Licence")
        .replace("sublicense", "sub-licence")
        .replace('"AS IS"', "“as is”"),
        textwrap.indent(textwrap.fill(body.replace(" and this", " & this"), 18), " * "),
        bsd.replace("1. ", "* ")
        .replace("2. ", "(b) ")
        .replace("3. ", "iii) ")
        .replace("HOLDER ", "OWNER "),
    ]
    assert [licence for licence, _ in found(spark, catalogue, variants)] == [
        "MIT"
    ] * 3 + ["BSD-3-Clause"]


def test_modified_terms_do_not_match(spark, catalogue, full_texts):
    mit = full_texts["MIT"]
    modified_texts = [
        mit + "Not for military use.",
        mit.replace("without restriction", "with restriction"),
        mit[:-20],
    ]
    modified_texts += ["Not licensed under CC BY 4.0.", "Licensed under CC BY-NC 2.5."]
    assert found(spark, catalogue, modified_texts) == [(None, [])] * 5


def test_long_licences_match_with_or_without_appendix(spark, catalogue):
    licence_ids = [
        "Apache-2.0",
        "GPL-3.0-only",
        "GPL-2.0-only",
        "LGPL-2.1-only",
        "LGPL-3.0-only",
        "MPL-2.0",
        "CC0-1.0",
    ]
    texts = [
        (
            files("placetally.llm") / "licence_texts" / f"{licence_id}_entire.txt"
        ).read_text("utf-8")
        for licence_id in licence_ids
    ]
    assert min(map(len, texts)) > 7000
    apache, gpl = texts[:2]
    texts += [
        apache.replace("[yyyy] [name of copyright owner]", "2024 Made-up Ltd"),
        apache.partition("APPENDIX")[0],
    ]
    texts += [
        gpl.partition("How to Apply These Terms")[0],
        apache.replace("irrevocable", "revocable"),
    ]
    licence_ids += ["Apache-2.0", "Apache-2.0", "GPL-3.0-only", None]
    assert [licence for licence, _ in found(spark, catalogue, texts)] == licence_ids


def test_detects_line_and_paragraph_notices_in_long_text(spark, catalogue):
    text = "filler words\n" * 100_000
    text += "Licenced under CC-BY-NC 4.0\nend\n\nThis work is licensed\nunder the MIT License."
    assert found(
        spark, catalogue, [text, "Released under the Apache License, Version 2.0."]
    ) == [
        (None, ["CC-BY-NC-4.0", "MIT"]),
        ("Apache-2.0", ["Apache-2.0"]),
    ]


def test_handles_edge_case_rows_and_catalogue_entries(spark, without_broadcasts):
    entries = [
        ("B", "One!"),
        ("A", "one"),
        ("A", "one"),
        ("blank", "?!"),
        (None, "two words"),
        ("none", None),
    ]
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "ONE")]
    actual = collect_sorted_rows(
        scan_licences(
            make_documents_df(spark, rows),
            make_df(spark, entries, "licence STRING, text STRING"),
        )
    )
    assert [row[0] for row in actual] == [None, *range(len(EDGE_CASE_TEXTS))]
    assert [(row[0], *row[2:]) for row in actual if row[3]] == [
        (None, "A", ["A", "B"]),
        (3, "A", ["A", "B"]),
    ]
    assert actual[1][1] == actual[2][1] == hashlib.sha256().hexdigest()


def test_reads_catalogue_from_folder_of_licence_files(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text("Do as you like,\nbut wipe your feet.")
    custom_catalogue = read_catalogue_folder(spark, str(tmp_path))
    assert found(spark, custom_catalogue, ["do as you like but wipe your feet"]) == [
        ("House-1.0", ["House-1.0"])
    ]
    assert found(spark, custom_catalogue, []) == []
