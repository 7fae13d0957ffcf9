"""Queries that run each corpus operator with its production settings on the tables in a corpus directory.

When an operator's output is as large as its input, the query returns a digest instead, so that runs can be compared.
"""

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placetally.llm.arrays import from_list_array
from placetally.llm.boilerplate import remove_boilerplate
from placetally.llm.bpe import BpeVocabulary, decode_ids, encode_texts
from placetally.llm.corpus import read_corpus_table
from placetally.llm.decontamination import find_contamination
from placetally.llm.identifiers import IDENTIFIER_KINDS
from placetally.llm.language import fit_language_model, identify_languages
from placetally.llm.licence_catalogue import build_standard_catalogue
from placetally.llm.licences import scan_licences
from placetally.llm.near_duplicates import group_near_duplicates
from placetally.llm.sanitising import sanitise
from placetally.llm.sharding import assign_shards
from placetally.llm.substrings import remove_repeated_passages
from placetally.llm.vector_search import build_index, is_finite, search_index

_SHARDS = 40
_SHARD_DIMENSIONS = ("lang", "source", "n_chars")
_ROW_OVERHEAD_BYTES = 16
_VOCABULARY_FILE = "byte_bpe_50k.json"


def strip_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources from each ``text``, and report ``n_lines`` and ``n_removed``."""
    return remove_boilerplate(_read_documents(spark, data_dir))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a ``shard`` (of 40) and ``slot`` along a Hilbert curve over language, source and length.

    ``law`` is the balancing rule: row counts differ by at most one. Shard growth isn't supported, so ``grown_shard``
    is null. Readers can validate a shard with ``size`` and ``text_crc32``; a null text counts as zero bytes.
    """
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    metadata_df = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("bigint") + _ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        *_SHARD_DIMENSIONS,
    )
    return assign_shards(metadata_df, _SHARD_DIMENSIONS, _SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def find_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each document against known licences at the document, paragraph and line level."""
    return scan_licences(
        _read_documents(spark, data_dir), build_standard_catalogue(spark)
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its spans in other languages. A quarter is ``held_out`` from training."""
    docs = _read_documents(spark, data_dir)
    docs = docs.withColumn(
        "held_out", (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model, carry=["doc_id", "held_out"])


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document matches a benchmark 13-gram with at most two word substitutions."""
    return find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents whose three-word shingle sets have Jaccard similarity of 0.9 or more."""
    return group_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=3, min_similarity=0.9
    )


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word sequences seen in earlier documents; return word counts and a digest of the remaining text."""
    deduplicated_df = remove_repeated_passages(_read_documents(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, identifier digest and all ``spans`` as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitise(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.array_size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ],
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def find_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by inner product, in fixed point with 8 fractional bits."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_finite(F.col("embedding"))
    )
    fixed_point = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = embeddings.select("vec_id", fixed_point.alias("embedding"))
    return search_index(
        build_index(vectors), vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def tokenize_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning ``n_tokens`` and digests of the token ids and decoded text."""

    @F.arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        offsets, ids = from_list_array(id_lists)
        ids_per_doc = np.split(ids.to_numpy().astype("<u4"), offsets[1:-1])
        return pa.array(
            [hashlib.sha256(token_ids).hexdigest() for token_ids in ids_per_doc]
        )

    vocabulary = standard_vocabulary(tokenizer_dir)
    decoded_df = decode_ids(
        encode_texts(_read_documents(spark, data_dir), vocabulary),
        vocabulary,
        carry=["doc_id", "ids"],
    )
    return decoded_df.select(
        "doc_id",
        F.array_size("ids").cast("bigint").alias("n_tokens"),
        hash_token_ids("ids").alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def standard_vocabulary(tokenizer_dir: str | None = None) -> BpeVocabulary:
    """Load the 50,257-token byte-level vocabulary from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return BpeVocabulary.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], _VOCABULARY_FILE)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
