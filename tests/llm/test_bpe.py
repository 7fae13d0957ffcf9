"""Tests that BPE encoding and decoding match the tokenizers library."""

import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from placetally.llm.bpe import BpeVocabulary, decode_ids, encode_texts
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.building import EDGE_CASE_TEXTS, make_documents_df, with_clashing_columns

# Includes a combining accent and a code point classified as a letter only in the newest Unicode versions.
FRAGMENTS = [
    *" \n\t\xa0\x1c\x85'sdlrevA1½!é地🌍",
    chr(0x301),
    chr(0x558),
    "  ",
    "'ll",
    "aaa",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary(path):
    return BpeVocabulary.from_file(path)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@settings(deadline=None, database=None, max_examples=500)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        max_size=5,
    )
)
def test_encoding_matches_library_and_round_trips(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert vocabulary.decode(ids) == texts


@settings(deadline=None, database=None)
@given(ids=st.lists(st.integers(90, 260) | st.integers(50_250, 50_260), max_size=8))
def test_decoding_invalid_bytes_and_unknown_ids_matches_library(
    vocabulary, library, ids
):
    assert vocabulary.decode(pa.array([ids], pa.list_(pa.int32()))) == [
        library.decode(ids, skip_special_tokens=False)
    ]


def test_edge_case_rows_and_long_texts_round_trip(spark, vocabulary, library):
    long_texts = [
        "a" * 300_001,
        "".join(random.Random(0).choices("etaoinshr", k=20_000)),
        "many words " * 300_000,
    ]
    rows = [*enumerate([*EDGE_CASE_TEXTS, *long_texts]), (None, "no id"), (3, "one")]
    encoded_df = with_clashing_columns(
        encode_texts(make_documents_df(spark, rows), vocabulary).withColumnRenamed(
            "ids", "kept"
        )
    )
    decoded_df = decode_ids(
        encoded_df.withColumn("ids", encoded_df["kept"]),
        vocabulary,
        carry=["doc_id", "ids"],
    )
    assert collect_sorted_rows(decoded_df) == sort_rows(
        [(n, library.encode(text or "").ids, text or "") for n, text in rows]
    )


def test_handles_null_ids_and_empty_input(spark, vocabulary):
    ids_df = spark.createDataFrame(
        [(1, None), (2, [64, None, -1, 65])], "doc_id INT, ids ARRAY<INT>"
    )
    assert collect_sorted_rows(decode_ids(ids_df, vocabulary)) == [(1, ""), (2, "ab")]
    assert (
        collect_sorted_rows(
            decode_ids(
                encode_texts(make_documents_df(spark, []), vocabulary), vocabulary
            )
        )
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BpeVocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_verify_flags_only_texts_that_fail_round_trip(spark, vocabulary):
    # Deliberately corrupt the vocabulary so that a tilde is encoded as a question mark.
    byte_ids = vocabulary.byte_ids.copy()
    byte_ids[ord("~")] = byte_ids[ord("?")]
    docs_df = make_documents_df(
        spark, dict(enumerate(["about ~3", "a<|endoftext|>b", *EDGE_CASE_TEXTS]))
    )
    encoded_df = encode_texts(
        docs_df, vocabulary._replace(byte_ids=byte_ids), verify=True
    )
    assert collect_sorted_rows(encoded_df.select("doc_id", "lossless")) == [
        (n, n > 0) for n in range(len(EDGE_CASE_TEXTS) + 2)
    ]
