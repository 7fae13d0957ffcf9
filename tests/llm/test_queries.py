"""Tests for the corpus queries on sample data, validated against DuckDB, brute force or held-out labels."""

import hashlib
import os
import struct
import zlib
from collections import Counter

import duckdb
import pytest
from tokenizers import Tokenizer

from placetally.llm import queries, statements
from placetally.sources.tables import table_path
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.building import read_table_rows, read_table_texts


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.strip_boilerplate, statements.BOILERPLATE_REMOVAL_SQL),
        (queries.group_similar_documents, statements.SIMILARITY_GROUPS_SQL),
        (queries.cut_repeated_passages, statements.REPEATED_PASSAGE_REMOVAL_SQL),
        (queries.find_nearest_vectors, statements.TOP_INNER_PRODUCTS_SQL),
    ],
    ids=["boilerplate", "similarity", "passages", "vectors"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    result_df = query(spark, sample_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(table_path(sample_dir, table)).create_view(table)
        assert_same_rows(
            collect_sorted_rows(result_df), connection.execute(statement).fetchall()
        )
        assert result_df.columns == [column[0] for column in connection.description]


def test_shards_are_balanced_and_include_metadata_for_every_document(spark, sample_dir):
    rows = collect_sorted_rows(queries.shard_documents(spark, sample_dir))
    texts = read_table_texts(sample_dir)
    expected_metadata = [
        (n, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows")
        for n, text in sorted(texts.items())
    ]
    assert [row[:4] for row in rows] == expected_metadata
    shard_sizes = Counter(row[4] for row in rows)
    assert sorted(row[4:6] for row in rows) == [
        (shard, slot) for shard in range(40) for slot in range(shard_sizes[shard])
    ]
    assert (
        len(shard_sizes) == 40
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_detects_all_licence_notices(spark, sample_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    texts = read_table_texts(sample_dir)
    expected = {
        n: [notices[line] for line in notices if line in text.split("\n")]
        for n, text in texts.items()
    }
    assert {
        row[0]: row[3]
        for row in collect_sorted_rows(queries.find_licences(spark, sample_dir))
    } == expected
    assert any(expected.values())


def test_language_predictions_are_accurate_on_held_out_documents(spark, sample_dir):
    labels = {row[0]: row[2] for row in read_table_rows(sample_dir, "documents")}
    rows = collect_sorted_rows(queries.predict_languages(spark, sample_dir))
    assert [row[:2] for row in rows] == [
        (n, zlib.crc32(str(n).encode()) % 4 == 2) for n in sorted(labels)
    ]
    is_correct = [
        language == labels[doc_id]
        for doc_id, held_out, language, _, _ in rows
        if held_out
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct) and all(
        0 <= row[3] <= 1 for row in rows
    )


def test_detects_all_verbatim_benchmark_items_without_false_positives(
    spark, sample_dir
):
    texts = read_table_texts(sample_dir)
    items = read_table_texts(sample_dir, "benchmark")
    rows = collect_sorted_rows(queries.find_benchmark_leaks(spark, sample_dir))
    detected_pairs = {
        (doc_id, item_id) for doc_id, _, _, item_ids, _ in rows for item_id in item_ids
    }
    verbatim_pairs = {
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    }
    assert detected_pairs >= verbatim_pairs != set()
    assert all(
        brute_force.find_overlaps({doc_id: texts[doc_id]}, {item_id: items[item_id]})
        for doc_id, item_id in detected_pairs
    )
    assert len(rows) == len(texts)


def test_direct_identifiers_are_counted_and_listed_before_other_spans(
    spark, sample_dir
):
    texts = read_table_texts(sample_dir)
    rows = collect_sorted_rows(queries.find_personal_data(spark, sample_dir))
    assert [row[0] for row in rows] == sorted(texts)
    for doc_id, *counts, digest, spans in rows:
        expected_spans = brute_force.identifiers(texts[doc_id])
        serialised = ",".join(":".join(map(str, span)) for span in expected_spans)
        assert counts == [
            sum(span[0] == kind for span in expected_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert (
            digest == sha256(serialised.encode())
            and spans.startswith(serialised)
            and bool(spans) == bool(expected_spans)
        )


def test_token_digests_match_tokenizers_library(spark, sample_dir):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    expected = []
    for doc_id, text in sorted(read_table_texts(sample_dir).items()):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(struct.pack(f"<{len(ids)}I", *ids)),
                sha256(text.encode()),
            )
        )
    assert (
        collect_sorted_rows(queries.tokenize_round_trip(spark, sample_dir)) == expected
    )
