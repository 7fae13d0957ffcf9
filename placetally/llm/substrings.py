"""Substring deduplication: remove long passages found in an earlier document, using relative Lempel-Ziv parsing.

A document's reference is every document with a smaller id, split into overlapping blocks. Parsing all pairs of
blocks would be quadratic, so an index selects the reference blocks that can produce a long factor:

1. Minimizers, about one per eighteen words, prune the blocks that share no long n-gram with any other block.
2. N-gram hashes of the remaining blocks map each n-gram to one earlier block that is likely to contain it.

Blocks are then factorized against those references word by word, and the long factors are removed.
"""

import functools
import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetally.llm.arrays import mark_run_starts, combine_hashes, shift_by_offsets
from placetally.llm.chunks import map_chunks
from placetally.llm.corpus import (
    total_span_length,
    select_texts_with_id,
    merge_spans,
    row_key,
    join_findings,
    split_words,
)
from placetally.llm.lempel_ziv import ReferenceBlock
from placetally.llm.postings import (
    POSTING_SCHEMA,
    build_chunk_postings,
    filter_shared_postings,
)
from placetally.llm.words import Words
from placetally.plans.joins import join_salted, join_sparse
from placetally.plans.lineage import (
    materialize,
    materialize_as_parquet,
    with_computed_once,
)

# Blocks parsed against one reference block per task. Heavily used references are sharded across tasks.
_PARSES_PER_SHARD = 1_000


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, block_words: int = 256
) -> DataFrame:
    """Remove every word covered by an n-gram of ``min_words`` words that also occurs in a document with a smaller id.

    N-grams are matched against the original input, and words are compared exactly. Each block covers the n-grams
    starting in ``block_words`` consecutive words; this affects performance but never the result.

    Returns, for each input row, ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` (word offsets, end
    exclusive) and the remaining words joined by single spaces as ``text``. Null text is treated as empty. Duplicates
    within a document or between rows with the same id are kept. Rows with a null id are dropped. Texts are never
    truncated, and empty input produces empty output.
    """
    if min_words < 1 or block_words < 1:
        raise ValueError(
            f"min_words and block_words must be positive, got {min_words} and {block_words}"
        )
    texts = select_texts_with_id(docs)
    blocks = materialize_as_parquet(
        _find_candidate_blocks(texts, min_words, block_words)
    )
    spans = _find_copied_spans(
        _join_reference_blocks(blocks, min_words), min_words, block_words
    )
    spans = spans.groupBy("row_key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    annotated = join_findings(
        texts.select("*", row_key()),
        spans.withColumn("spans", merge_spans(F.col("spans"))),
    )
    annotated = with_computed_once(
        annotated,
        words=split_words(F.col("text")),
        spans=F.coalesce("spans", F.array()),
    )
    return annotated.select(
        "doc_id",
        F.array_size("words").cast("bigint").alias("n_words"),
        total_span_length(F.col("spans")).alias("n_removed"),
        "spans",
        F.array_join(_words_outside_spans(F.col("words"), F.col("spans")), " ").alias(
            "text"
        ),
    )


def _find_candidate_blocks(
    texts: DataFrame, min_words: int, block_words: int
) -> DataFrame:
    """Return ``row_key``, index (``place``) and ``text`` for blocks that may share an n-gram with another document.

    An n-gram's minimizer is the minimum hash of its shingles, each a third of its length, so equal n-grams share it.
    """
    shingle_words = max(min_words // 3, 1)

    def build_minimizer_postings(chunk: pa.RecordBatch) -> dict[str, object]:
        words = Words.split(chunk["text"])
        hashes = combine_hashes(shift_by_offsets(words.hashes(), range(shingle_words)))
        text_idx, starts, offsets = words.windows(min_words)
        minimizers = functools.reduce(
            np.minimum, shift_by_offsets(hashes, range(min_words - shingle_words + 1))
        )[offsets]
        block_idx = starts // block_words
        is_new = mark_run_starts(minimizers, text_idx, block_idx)
        return build_chunk_postings(
            minimizers[is_new],
            chunk["doc_id"].to_numpy()[text_idx[is_new]],
            block_idx[is_new],
        )

    shared_postings = filter_shared_postings(
        map_chunks(texts, build_minimizer_postings, POSTING_SCHEMA)
    )
    blocks_by_doc = shared_postings.groupBy("doc_id").agg(
        F.collect_set("place").alias("places")
    )
    candidates = with_computed_once(
        join_sparse(texts, blocks_by_doc, ["doc_id"]), words=split_words(F.col("text"))
    )

    def slice_block(block_idx: Column) -> Column:
        block = F.slice(
            "words", block_idx * block_words + 1, block_words + min_words - 1
        )
        return F.struct(
            block_idx.alias("place"), F.array_join(block, " ").alias("text")
        )

    return candidates.select(
        row_key(), F.transform("places", slice_block).alias("blocks")
    ).select("row_key", F.inline("blocks"))


def _join_reference_blocks(blocks: DataFrame, min_words: int) -> DataFrame:
    """Join each block to the ``reference`` text of every earlier block the index matches to one of its n-grams."""

    def build_ngram_postings(chunk: pa.RecordBatch) -> dict[str, object]:
        words = Words.split(chunk["text"])
        row_idx, _, offsets = words.windows(min_words)
        hashes = combine_hashes(shift_by_offsets(words.hashes(), range(min_words)))[
            offsets
        ]
        return build_chunk_postings(
            hashes,
            chunk["doc_id"].to_numpy()[row_idx],
            chunk["place"].to_numpy()[row_idx],
        )

    blocks = blocks.withColumn("doc_id", F.col("row_key.id"))
    shared_postings = filter_shared_postings(
        map_chunks(blocks.drop("row_key"), build_ngram_postings, POSTING_SCHEMA)
    )
    pairs = materialize(
        shared_postings.filter(F.col("earlier_id") < F.col("doc_id"))
        .drop("key")
        .distinct()
    )
    references = blocks.select("doc_id", "place", "text").toDF(
        "earlier_id", "earlier_place", "reference"
    )
    with_references = join_salted(
        pairs,
        references,
        ["earlier_id", "earlier_place"],
        rows_per_shard=_PARSES_PER_SHARD,
    )
    return with_references.join(blocks, ["doc_id", "place"]).select(
        "row_key", "place", "text", "reference"
    )


def _find_copied_spans(pairs: DataFrame, min_words: int, block_words: int) -> DataFrame:
    """Factorize each block against its reference and return long factors as document offsets (``start``, ``end``)."""

    def factorize_chunk(chunk: pa.RecordBatch) -> dict[str, object]:
        chunk = chunk.take(pc.sort_indices(chunk["reference"]))
        texts, references = (
            chunk[name].cast(pa.binary()).to_pylist() for name in ("text", "reference")
        )
        matches = []
        for reference, rows in itertools.groupby(
            range(len(chunk)), key=references.__getitem__
        ):
            block = ReferenceBlock(reference.split())
            matches += [
                (row, *span)
                for row in rows
                for span in block.copied_spans(texts[row].split(), min_words)
            ]
        row_idx, start, end = np.array(matches, np.int64).reshape(-1, 3).T
        block_offset = chunk["place"].to_numpy()[row_idx] * block_words
        return {
            "row_key": chunk["row_key"].take(row_idx),
            "start": block_offset + start,
            "end": block_offset + end,
        }

    return map_chunks(
        pairs,
        factorize_chunk,
        f"row_key {pairs.schema['row_key'].dataType.simpleString()}, start INT, end INT",
    )


def _words_outside_spans(words: Column, spans: Column) -> Column:
    """Return the words not covered by ``spans``, which must be sorted and non-overlapping."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.array_size(words))
    return F.flatten(
        F.zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
    )
