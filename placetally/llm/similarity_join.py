"""Exact, size-aware Jaccard similarity join over document shingle sets (Deng, Tao and Li, 2018).

Similar sets share two prefix shingles. *Light* sets, those up to a size boundary, enumerate the shingle pairs
in their prefix, which are highly selective. *Heavy* sets would generate too many pairs, so they scan the
posting lists of single shingles instead. The boundary is chosen to minimise the estimated total cost.

Candidate pairs are pruned by position, size and parity filters. The remaining pairs are verified word by word.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetally.llm.arrays import combine_hashes, enumerate_elements, from_list_array
from placetally.llm.chunks import map_chunks
from placetally.llm.corpus import select_texts_with_id
from placetally.llm.postings import (
    POSTING_SCHEMA,
    build_chunk_postings,
    filter_shared_postings,
)
from placetally.llm.shingles import (
    PARITY_COLUMNS,
    min_required_overlap,
    verify_similar_pairs,
    summarise_sets,
)
from placetally.plans.joins import Lookup, join_lookup, join_salted, join_sparse
from placetally.plans.lineage import materialize, materialize_as_parquet
from placetally.plans.skew import HotKeys

# Shuffling one posting costs about as much as scanning this many posting list entries.
_POSTING_COST = 50
# Number of candidate size boundaries per doubling of set size.
_SIZES_PER_OCTAVE = 8
# Rows per task for a hot key: entries of a long posting list, or comparisons against one text.
_ROWS_PER_SHARD = 1_000
# When sizing chunks, each posting counts as this many bytes of text.
_BYTES_PER_POSTING = 8
_PAIR_COLUMNS = ("doc_id", "other_id")


class SimilarityJoin:
    """An inverted index over a corpus that produces links (``doc_id``, ``other_id``, ``similarity``).

    Each document is a set of ``shingle_words``-word shingles, ASCII-lowercased; a shorter document yields one
    shingle. Two sets are linked if their Jaccard similarity is at least ``min_similarity``. Null or blank text has
    an empty set and never matches. Rows with a null id are ignored, and rows that share an id all link under that id.
    ``max_light_size`` overrides the size boundary, which affects performance but never the result.

    Attributes:
        sizes: The ``doc_id`` and shingle set ``size`` of each row.
        copies: Links each duplicate set to the lowest id with that set. Only that id appears in other links.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        min_similarity: float = 0.8,
        max_light_size: int | None = None,
    ):
        if shingle_words < 1 or not 0 < min_similarity <= 1:
            raise ValueError(
                f"need a word a shingle and a similarity in (0, 1], got {shingle_words}, {min_similarity}"
            )
        self._width = shingle_words
        self._threshold = Fraction(min_similarity).limit_denominator(1_000_000)
        self._texts = select_texts_with_id(docs)
        summaries = materialize_as_parquet(
            summarise_sets(self._texts, self._width, self._threshold)
        )
        non_empty_df = summaries.filter(F.col("size") > 0)
        duplicates = materialize(_find_duplicate_sets(non_empty_df))
        deduplicated_df = Lookup(
            duplicates.drop("other_id"), ["doc_id", "digest"], skewed=False
        ).attach_sparse(non_empty_df, "anti")

        size_boundary = (
            choose_size_boundary(deduplicated_df)
            if max_light_size is None
            else max_light_size
        )
        shared_postings = filter_shared_postings(
            _build_postings(deduplicated_df, self._threshold, size_boundary)
        )
        self._lists = materialize_as_parquet(
            shared_postings.select("key", "doc_id", "place")
        )
        indexed_df = deduplicated_df.join(
            self._lists.select("doc_id").distinct(), "doc_id", "semi"
        )
        self._profiles = materialize_as_parquet(
            indexed_df.select("doc_id", "size", "parities", *PARITY_COLUMNS).distinct()
        )

        self.sizes = summaries.select("doc_id", "size")
        self.copies = duplicates.select(*_PAIR_COLUMNS, F.lit(1.0).alias("similarity"))

    def links_to_hubs(self) -> DataFrame:
        """Return links between each posting list's documents and its hub, connecting near-duplicates in linear time.

        The hub is the document with the fewest shingles rarer than the key, so it is the most likely original.
        """
        hubs = self._lists.groupBy("key").agg(
            F.min(F.struct("place", "doc_id"))["doc_id"].alias("other_id")
        )
        return self._confirmed(
            join_salted(self._lists, hubs, ["key"]).filter(
                F.col("doc_id") != F.col("other_id")
            )
        )

    def links_between(self, groups: DataFrame) -> DataFrame:
        """Return all links between different groups, given as (id, group) rows. Missing ids form singleton groups.

        Only documents outside a posting list's largest group probe it, and long lists are salted across tasks.
        """
        postings = self._lists.join(groups.toDF("doc_id", "group"), "doc_id", "left")
        postings = postings.withColumn("group", F.coalesce("group", "doc_id"))
        multi_group_keys = (
            postings.groupBy("key", "group")
            .count()
            .groupBy("key")
            .agg(
                F.max_by("group", "count").alias("largest"),
                F.count("*").alias("groups"),
            )
            .filter(F.col("groups") > 1)
        )
        hot_keys = HotKeys(self._lists, ["key"], _ROWS_PER_SHARD)
        postings = join_salted(
            postings,
            materialize(multi_group_keys.drop("groups")),
            ["key"],
            hot_keys=hot_keys,
        )
        postings = postings.withColumn(
            "outside", F.col("group") != F.col("largest")
        ).drop("largest")
        postings = materialize_as_parquet(
            postings.join(self._profiles.drop("parities"), "doc_id")
        )

        probes = _with_other_prefix(postings.filter("outside")).withColumnRenamed(
            "other_key", "key"
        )
        positional_bound = F.least(
            F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place")
        )
        hamming_distance = sum(
            F.bit_count(F.col(name).bitwiseXOR(F.col(f"other_{name}")))
            for name in PARITY_COLUMNS
        )
        candidates = join_salted(postings, probes, ["key"], hot_keys=hot_keys).filter(
            (F.col("group") != F.col("other_group"))
            & (~F.col("outside") | (F.col("doc_id") > F.col("other_id")))
            & self._reaches(positional_bound)
            & self._reaches(_overlap_upper_bound(hamming_distance))
        )
        return self._confirmed(
            candidates.select(F.greatest(*_PAIR_COLUMNS), F.least(*_PAIR_COLUMNS)).toDF(
                *_PAIR_COLUMNS
            )
        )

    def _confirmed(self, candidates: DataFrame) -> DataFrame:
        enriched_pairs = _join_pair_details(
            materialize_as_parquet(candidates.select(*_PAIR_COLUMNS).distinct()),
            self._profiles.drop(*PARITY_COLUMNS),
        )
        filtered_pairs = materialize_as_parquet(
            enriched_pairs.filter(
                self._reaches(_overlap_upper_bound(_parity_hamming_distance()))
            ).select(*_PAIR_COLUMNS)
        )
        if filtered_pairs.isEmpty():
            return self.copies.limit(0)
        texts = materialize_as_parquet(
            join_sparse(
                self._texts,
                _explode_pair_ids(filtered_pairs).distinct(),
                ["doc_id"],
                "semi",
            )
        )
        return verify_similar_pairs(
            _join_pair_details(filtered_pairs, texts), self._width, self._threshold
        )

    def _reaches(self, overlap: Column) -> Column:
        union_size = F.col("size") + F.col("other_size") - overlap
        return (
            overlap * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )


def choose_size_boundary(summaries: DataFrame) -> int:
    """Return the size up to which sets are cheaper to join as light sets, or 0 if none are."""
    prefix_size = F.array_size("prefix").cast("double")
    light_cost = _POSTING_COST * prefix_size * (prefix_size - 1) / 2
    heavy_cost = _POSTING_COST * (prefix_size - 1) + F.col("list_entries")
    size_buckets = summaries.groupBy(F.ceil(_SIZES_PER_OCTAVE * F.log2("size")))
    bucket_savings = size_buckets.agg(
        F.max("size").alias("size"), F.sum(heavy_cost - light_cost).alias("saving")
    )
    sizes, savings = zip(
        (0, 0.0), *sorted(bucket_savings.select("size", "saving").collect())
    )
    return sizes[np.cumsum(savings).argmax()]


def _find_duplicate_sets(summaries: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``digest`` of each duplicate set, with the digest's lowest id as ``other_id``."""
    duplicate_digests = summaries.groupBy("digest").agg(
        F.min("doc_id").alias("other_id"), F.max("doc_id").alias("last_id")
    )
    duplicate_digests = duplicate_digests.filter(
        F.col("other_id") < F.col("last_id")
    ).drop("last_id")
    matched_df = join_lookup(
        summaries.select("doc_id", "digest"), duplicate_digests, ["digest"]
    )
    return matched_df.filter(F.col("doc_id") > F.col("other_id")).select(
        "doc_id", "other_id", "digest"
    )


def _build_postings(
    summaries: DataFrame, threshold: Fraction, size_boundary: int
) -> DataFrame:
    """Index light sets by each pair of prefix shingles, and sets that could match a heavy set by single shingles.

    A posting's ``place`` is the number of preceding shingles that are not part of its key.
    """

    def index_chunk(chunk: pa.RecordBatch) -> dict[str, object]:
        sizes = chunk["size"].to_numpy()
        offsets, ranks = from_list_array(chunk["prefix"])
        ranks = ranks.to_numpy().view(np.uint64)
        row_idx, positions = enumerate_elements(np.diff(offsets))
        min_overlap = min_required_overlap(sizes, threshold)

        needs_single_keys = (
            sizes >= min_required_overlap(np.int64(size_boundary + 1), threshold)
        ) | (min_overlap < 2)
        single_idx = np.flatnonzero(
            needs_single_keys[row_idx] & (positions <= (sizes - min_overlap)[row_idx])
        )
        second_idx, gaps = enumerate_elements(
            np.where(sizes[row_idx] <= size_boundary, positions, 0)
        )
        return build_chunk_postings(
            np.concatenate(
                [
                    ranks[single_idx],
                    combine_hashes([ranks[second_idx - gaps - 1], ranks[second_idx]]),
                ]
            ),
            chunk["doc_id"].to_numpy()[
                row_idx[np.concatenate([single_idx, second_idx])]
            ],
            np.concatenate([positions[single_idx], positions[second_idx] - 1]),
        )

    def estimate_posting_bytes(batch: pa.RecordBatch) -> np.ndarray:
        prefix_sizes = pc.list_value_length(batch["prefix"]).to_numpy().astype(np.int64)
        return (
            _BYTES_PER_POSTING
            * prefix_sizes
            * np.where(batch["size"].to_numpy() <= size_boundary, prefix_sizes, 1)
        )

    return map_chunks(
        summaries.select("doc_id", "size", "prefix"),
        index_chunk,
        POSTING_SCHEMA,
        row_bytes=estimate_posting_bytes,
    )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(
        *["other_id" if name == "doc_id" else f"other_{name}" for name in df.columns]
    )


def _parity_hamming_distance() -> Column:
    """Return the Hamming distance between two ``parities`` bitmaps, XOR-folding the longer to match the shorter."""
    num_words = F.least(F.array_size("parities"), F.array_size("other_parities"))

    def xor_fold(col_name: str, word_idx: Column) -> Column:
        indices = F.sequence(word_idx, F.array_size(col_name) - 1, num_words)
        return F.aggregate(
            indices,
            F.lit(0).cast("bigint"),
            lambda acc, i: acc.bitwiseXOR(F.get(col_name, i)),
        )

    def add_word_distance(acc: Column, word_idx: Column) -> Column:
        return acc + F.bit_count(
            xor_fold("parities", word_idx).bitwiseXOR(
                xor_fold("other_parities", word_idx)
            )
        )

    return F.aggregate(F.sequence(F.lit(0), num_words - 1), F.lit(0), add_word_distance)


def _overlap_upper_bound(min_difference: Column) -> Column:
    """Return the maximum overlap of two sets that differ in at least ``min_difference`` shingles."""
    return F.least(
        "size",
        "other_size",
        F.shiftright(F.col("size") + F.col("other_size") - min_difference, 1),
    )


def _explode_pair_ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array(*_PAIR_COLUMNS)).alias("doc_id"))


def _join_pair_details(pairs: DataFrame, details: DataFrame) -> DataFrame:
    """Join ``details`` to both documents of each pair. Documents that appear in many pairs are salted to avoid skew."""
    hot_keys = HotKeys(_explode_pair_ids(pairs), ["doc_id"], _ROWS_PER_SHARD)
    other_side_df = join_salted(
        pairs.toDF("partner", "doc_id"), details, ["doc_id"], hot_keys=hot_keys
    )
    prefixed_df = _with_other_prefix(other_side_df).withColumnRenamed(
        "other_partner", "doc_id"
    )
    return join_salted(prefixed_df, details, ["doc_id"], hot_keys=hot_keys)
