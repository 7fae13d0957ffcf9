"""Detection of keys shared by multiple documents, using a single shuffle that hot keys can't skew.

A posting records that document ``doc_id`` contains ``key`` at position ``place``. As in a partial aggregation,
postings are first compared within their chunk. For each key, only the postings with the chunk's smallest
``doc_id`` are then compared across chunks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placetally.llm.arrays import mark_run_starts

POSTING_SCHEMA = "key BIGINT, doc_id BIGINT, place INT, earlier_id BIGINT, earlier_place INT, shared BOOLEAN"


def build_chunk_postings(
    keys: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> dict[str, object]:
    """Deduplicate a chunk's postings and mark matches within the chunk. Returns the ``POSTING_SCHEMA`` columns."""
    order = np.lexsort((positions, doc_ids, keys))
    order = order[mark_run_starts(keys[order], doc_ids[order], positions[order])]
    keys = keys[order]
    doc_ids = doc_ids[order]
    positions = positions[order].astype(np.int32)
    run_starts = np.flatnonzero(mark_run_starts(keys))
    run_lengths = np.diff(run_starts, append=len(keys))
    first_idx = np.repeat(run_starts, run_lengths)
    last_idx = np.repeat(run_starts + run_lengths - 1, run_lengths)
    is_first_doc = doc_ids == doc_ids[first_idx]
    return {
        "key": keys.view(np.int64),
        "doc_id": doc_ids,
        "place": positions,
        "earlier_id": pa.array(doc_ids[first_idx], mask=is_first_doc),
        "earlier_place": pa.array(positions[first_idx], mask=is_first_doc),
        "shared": doc_ids[first_idx] != doc_ids[last_idx],
    }


def filter_shared_postings(postings: DataFrame) -> DataFrame:
    """Filter postings from ``build_chunk_postings`` to the keys that occur in more than one document.

    ``earlier_id`` and ``earlier_place`` reference a posting with the same key in a document with a smaller id.
    If there is none, ``earlier_id`` equals ``doc_id``.
    """
    salted_postings = postings.withColumn(
        "lane", F.when(F.col("earlier_id").isNotNull(), F.col("doc_id"))
    )
    window = Window.partitionBy("key", "lane").orderBy("doc_id", "place")
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    annotated_postings = salted_postings.withColumns(
        {
            "first_id": F.first("doc_id").over(window),
            "first_place": F.first("place").over(window),
            "last_id": F.last("doc_id").over(window),
        }
    )
    return annotated_postings.filter(
        F.col("shared") | (F.col("first_id") != F.col("last_id"))
    ).select(
        "key",
        "doc_id",
        "place",
        F.coalesce("earlier_id", "first_id").alias("earlier_id"),
        F.coalesce("earlier_place", "first_place").alias("earlier_place"),
    )
