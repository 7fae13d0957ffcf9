"""Summarise documents' word shingle sets for a similarity join, and verify candidate pairs exactly.

Prefix filtering is exact under any fixed global ordering of shingles, and fast when rare shingles sort first.
A shingle's rank packs, from the most significant bits down: its corpus frequency, its inverted length (longer
words tend to be rarer), and its hash.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetally.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    mark_run_starts,
    combine_hashes,
    enumerate_elements,
    shift_by_offsets,
)
from placetally.llm.chunks import map_chunks
from placetally.llm.words import Words

PARITY_COLUMNS = [f"parity_{i}" for i in range(8)]

# With this many parity bits per prefix shingle, unrelated sets differ in twice as many bits as similar sets can.
_PARITY_BITS_PER_PREFIX = 4
# Repeats are counted in 2 ** 22 hash buckets regardless of corpus size. Collisions only affect performance.
_CELL_BITS = 22
_LOW_REPEAT_THRESHOLD = 4
_LEVEL_SHIFT = np.uint64(59)
_SHORTNESS_SHIFT = np.uint64(53)
_TOP_LEVEL, _TOP_SHORTNESS = 31, 63


def min_required_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum number of shingles that a set of each size must share with another to meet the threshold."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def summarise_sets(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Summarise the shingle set of each (``doc_id``, ``text``) row for the similarity join.

    Returns the set's ``size``, a ``digest`` shared by identical sets, the ``prefix`` of lowest ranks in which any two
    similar sets share two shingles (or their only common one), the estimated total length of the prefix's posting
    lists (``list_entries``), and a ``parities`` bitmap. Each shingle flips one bit, so the Hamming distance between
    two bitmaps is a lower bound on the size of the sets' symmetric difference. The bitmap length is a power of two
    that grows with the set. ``PARITY_COLUMNS`` hold the bitmap XOR-folded to 512 bits.
    """
    log_freq_table = _estimate_log_frequencies(texts, shingle_words)

    def summarise_chunk(chunk: pa.RecordBatch) -> dict[str, object]:
        counts, hashes, lengths = _hash_shingles(chunk["text"], shingle_words)
        log_freqs = log_freq_table[_hashes_to_cells(hashes)].astype(np.uint64)
        inverted_lengths = (
            _TOP_SHORTNESS - np.minimum(lengths, _TOP_SHORTNESS)
        ).astype(np.uint64)
        ranks = (
            log_freqs << _LEVEL_SHIFT
            | inverted_lengths << _SHORTNESS_SHIFT
            | hashes >> (np.uint64(64) - _SHORTNESS_SHIFT)
        )
        for doc_ranks in np.split(ranks, np.cumsum(counts)[:-1]):
            doc_ranks.sort()
        row_idx = np.repeat(np.arange(len(chunk)), counts)
        is_first_occurrence = mark_run_starts(row_idx, ranks)
        row_idx, ranks = row_idx[is_first_occurrence], ranks[is_first_occurrence]

        sizes = np.bincount(row_idx, minlength=len(chunk))
        prefix_sizes = np.minimum(
            sizes - min_required_overlap(sizes, threshold) + 2, sizes
        )
        prefix_row_idx, positions = enumerate_elements(prefix_sizes)
        prefixes = ranks[lengths_to_offsets(sizes)[prefix_row_idx] + positions]
        parity_offsets, parities = _compute_parity_bits(row_idx, ranks, prefix_sizes)
        parity_blocks = parities.reshape(-1, len(PARITY_COLUMNS))
        return {
            "size": sizes,
            "digest": [
                xxhash.xxh3_128_digest(doc_ranks)
                for doc_ranks in np.split(ranks, np.cumsum(sizes)[:-1])
            ],
            "prefix": to_list_array(
                lengths_to_offsets(prefix_sizes), prefixes.view(np.int64)
            ),
            "list_entries": np.bincount(
                prefix_row_idx, 2.0 ** (prefixes >> _LEVEL_SHIFT), len(chunk)
            ),
            "parities": to_list_array(parity_offsets, parities),
            **dict(
                zip(
                    PARITY_COLUMNS,
                    np.bitwise_xor.reduceat(
                        parity_blocks, parity_offsets[:-1] // len(PARITY_COLUMNS)
                    ).T,
                )
            ),
        }

    parity_schema = ", ".join(
        ["parities ARRAY<BIGINT>", *[f"{name} BIGINT" for name in PARITY_COLUMNS]]
    )
    schema = f"size BIGINT, digest BINARY, prefix ARRAY<BIGINT>, list_entries DOUBLE, {parity_schema}"
    return map_chunks(texts, summarise_chunk, schema, carry=["doc_id"])


def verify_similar_pairs(
    pairs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return (``doc_id``, ``other_id``, ``similarity``) for pairs whose ``text`` and ``other_text`` meet the threshold.

    Jaccard similarity is computed on the actual words rather than their hashes.
    """

    def build_shingle_set(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))])
        )

    def score_pair(left_text: bytes, right_text: bytes) -> float | None:
        left = build_shingle_set(left_text)
        right = build_shingle_set(right_text)
        overlap = len(left & right)
        jaccard = Fraction(overlap, len(left) + len(right) - overlap or 1)
        return float(jaccard) if jaccard >= threshold else None

    def score_chunk(chunk: pa.RecordBatch) -> dict[str, object]:
        text_columns = [
            chunk[name].cast(pa.binary()).fill_null(b"").to_pylist()
            for name in ("text", "other_text")
        ]
        return {"similarity": list(map(score_pair, *text_columns))}

    return map_chunks(
        pairs, score_chunk, "similarity DOUBLE", carry=["doc_id", "other_id"]
    ).dropna()


def _estimate_log_frequencies(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """Estimate the log2 shingle frequency of each hash bucket from the repeats within each chunk of the corpus."""

    def count_repeats(chunk: pa.RecordBatch) -> dict[str, object]:
        hashes = np.sort(_hash_shingles(chunk["text"], shingle_words)[1])
        buckets, repeats = np.unique(
            _hashes_to_cells(hashes[~mark_run_starts(hashes)]), return_counts=True
        )
        return {"cell": buckets, "repeats": repeats}

    frequent_buckets = (
        map_chunks(texts.select("text"), count_repeats, "cell INT, repeats BIGINT")
        .groupBy("cell")
        .agg(F.sum("repeats").alias("repeats"))
        .filter(F.col("repeats") > _LOW_REPEAT_THRESHOLD)
        .select(
            "cell",
            F.least(F.floor(F.log2("repeats")), F.lit(_TOP_LEVEL))
            .cast("tinyint")
            .alias("level"),
        )
        .toArrow()
    )
    log_freq_table = np.zeros(2**_CELL_BITS, np.uint8)
    log_freq_table[frequent_buckets["cell"].to_numpy()] = frequent_buckets[
        "level"
    ].to_numpy()
    return log_freq_table


def _compute_parity_bits(
    row_idx: np.ndarray, ranks: np.ndarray, prefix_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of each set's parity bitmap, packed into 64-bit words."""
    min_bits = np.maximum(
        _PARITY_BITS_PER_PREFIX * prefix_sizes, 64 * len(PARITY_COLUMNS)
    )
    num_bits = 2 ** np.ceil(np.log2(min_bits)).astype(np.int64)
    flip_counts = np.zeros(num_bits.sum(), np.uint8)
    np.add.at(
        flip_counts,
        lengths_to_offsets(num_bits)[row_idx]
        + (ranks.view(np.int64) & (num_bits - 1)[row_idx]),
        np.uint8(1),
    )
    return lengths_to_offsets(num_bits // 64), np.packbits(flip_counts & 1).view(
        np.int64
    )


def _hashes_to_cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _CELL_BITS)).view(np.int64)


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shingle count per text (including duplicates), and each shingle's hash and byte length."""
    words = Words.split(pc.ascii_lower(texts))
    word_counts = words.counts()
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    # Zero-pad each text so that a short text yields one shingle without reading into the next text.
    pad_indices = np.repeat(words.bounds[1:], shingle_words - 1)
    text_idx, positions = enumerate_elements(shingle_counts)
    starts = words.bounds[text_idx] + text_idx * (shingle_words - 1) + positions
    hashes = combine_hashes(
        shift_by_offsets(
            np.insert(words.hashes(), pad_indices, 0), range(shingle_words)
        )
    )
    lengths = sum(
        shift_by_offsets(np.insert(words.sizes(), pad_indices, 0), range(shingle_words))
    )
    return shingle_counts, hashes[starts], lengths[starts]
