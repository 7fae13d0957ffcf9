"""Benchmark decontamination of training documents using spaced seeds (Ma, Tromp and Li, 2002).

A seed hashes the words at a mask's 1 positions and skips those at its 0 positions, so it tolerates word
substitutions that would break a contiguous n-gram of equal selectivity. Documents are joined to benchmark
items on the seed, and each candidate match is verified by comparing the surrounding words.
"""

import itertools
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetally.llm.arrays import to_list_array, combine_hashes, shift_by_offsets
from placetally.llm.chunks import map_chunks
from placetally.llm.corpus import (
    total_span_length,
    merge_spans,
    row_key,
    valid_text,
    join_findings,
)
from placetally.llm.words import Words
from placetally.plans.joins import Lookup, join_lookup
from placetally.plans.lineage import materialize, with_computed_once

# Size of the Bloom filter that drops non-matching seeds before the join: 2 ** 20 blocks of 64 bits.
_BLOOM_FILTER_BITS = 20


@dataclass(frozen=True)
class OverlapTolerance:
    """Overlap criteria: ``window`` consecutive words of an item, with at most ``substitutions`` of them replaced.

    An item shorter than the window must align in full and match on ``window - substitutions`` words, or on all of
    its words if it has fewer. Items shorter than every mask never match, as they are too likely to occur by chance.
    Raises ``ValueError`` if the masks could miss an overlap.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110111", "1110110011", "11010010111")

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                f"a window has at most 32 words, and more than its substitutions; got {self}"
            )
        if not all(
            mask[0] == mask[-1] == "1" and len(mask) <= self.window
            for mask in self.masks
        ):
            raise ValueError(
                f"a mask starts and ends with 1, and fits the window; got {self}"
            )
        placements = [
            {shift + offset for offset in mask_offsets}
            for mask_offsets in self.offsets
            for shift in range(self.window - mask_offsets[-1])
        ]
        for replaced in itertools.combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"the masks miss a window whose words {replaced} are replaced"
                )

    @property
    def offsets(self) -> list[list[int]]:
        """The word offsets hashed by each mask."""
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def reach(self) -> int:
        """The maximum offset, in words, of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: OverlapTolerance = OverlapTolerance(),
) -> DataFrame:
    """Check each document for overlap with the benchmark items (``item_id``, ``text``).

    Returns one row per input row, with ``doc_id``, a ``contaminated`` flag, ``n_overlap_words``, the sorted
    matching ``item_ids``, and the overlap ``spans`` as end-exclusive word offsets. Words are lowercased and
    stripped of non-alphanumeric characters before comparison.

    Null and empty texts never match, and an empty benchmark flags nothing. An item with a null id still flags
    documents but is omitted from ``item_ids``. Null document ids, duplicate rows and texts of any length are
    processed normally. Empty input returns an empty DataFrame.
    """
    overlaps = _find_overlaps(docs, benchmark, tolerance)
    joined = join_lookup(
        docs.select("doc_id", row_key()), overlaps, ["row_key"], "left", skewed=False
    )
    spans = F.coalesce("spans", F.array())
    return joined.select(
        "doc_id",
        F.col("spans").isNotNull().alias("contaminated"),
        total_span_length(spans).alias("n_overlap_words"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        spans.alias("spans"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: OverlapTolerance = OverlapTolerance(),
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags, preserving all columns."""
    keyed_docs = docs.select(row_key(), F.struct("*").alias("row"))
    return join_findings(
        keyed_docs, _find_overlaps(docs, benchmark, tolerance).select("row_key"), "anti"
    ).select("row.*")


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, tolerance: OverlapTolerance
) -> DataFrame:
    """Return the ``row_key``, ``item_ids`` and ``spans`` of each contaminated document."""
    item_seeds = _extract_seeds(
        benchmark.select(F.col("item_id").cast("bigint").alias("owner"), valid_text()),
        tolerance,
    )
    item_seeds = materialize(
        item_seeds.select(
            "seed", "owner", "context", F.least("n_words", F.lit(tolerance.window))
        )
        .toDF("seed", "item_id", "item_context", "width")
        .distinct()
    )
    doc_seeds = _extract_seeds(
        docs.select(row_key().alias("owner"), valid_text()),
        tolerance,
        _build_bloom_filter(item_seeds),
    )
    candidates = Lookup(item_seeds, ["seed"]).attach(materialize(doc_seeds))
    candidates = with_computed_once(
        candidates,
        equal=_to_bitmask(
            F.zip_with(
                "context",
                "item_context",
                lambda doc_hash, item_hash: doc_hash == item_hash,
            )
        ),
        present=_to_bitmask(
            F.zip_with(
                "context",
                "item_context",
                lambda doc_hash, item_hash: (doc_hash == item_hash).isNotNull(),
            )
        ),
    )
    return (
        with_computed_once(candidates, span=_verified_span(tolerance))
        .filter(F.col("span.start").isNotNull())
        .groupBy(F.col("owner").alias("row_key"))
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.collect_set("span").alias("spans"),
        )
        .withColumn("spans", merge_spans(F.col("spans")))
    )


def _extract_seeds(
    texts: DataFrame,
    tolerance: OverlapTolerance,
    seed_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Return one row per ``seed``, with its ``start`` offset and the surrounding word hashes as ``context``.

    Context positions outside the text are null.
    """
    context_offsets = np.arange(-tolerance.reach, tolerance.window)
    mask_lengths = np.array([len(mask) for mask in tolerance.masks])
    offsets = tolerance.offsets

    def extract_chunk_seeds(chunk: pa.RecordBatch) -> dict[str, object]:
        words = Words.split(chunk["text"]).folded().without_blanks()
        hashes = words.hashes()
        seeds = np.stack(
            [
                combine_hashes(shift_by_offsets(hashes, mask_offsets), seed=i)
                for i, mask_offsets in enumerate(offsets)
            ]
        )
        mask_idx, word_idx = np.nonzero(
            seed_filter(seeds) if seed_filter else np.ones(seeds.shape, bool)
        )
        text_idx = np.searchsorted(words.bounds, word_idx, side="right") - 1
        in_bounds = word_idx + mask_lengths[mask_idx] <= words.bounds[text_idx + 1]
        mask_idx = mask_idx[in_bounds]
        word_idx = word_idx[in_bounds]
        text_idx = text_idx[in_bounds]

        context_idx = word_idx[:, None] + context_offsets
        out_of_bounds = (context_idx < words.bounds[text_idx, None]) | (
            context_idx >= words.bounds[text_idx + 1, None]
        )
        context = pa.array(
            hashes.astype(np.int32).take(context_idx.ravel(), mode="clip"),
            mask=out_of_bounds.ravel(),
        )
        return {
            "owner": chunk["owner"].take(text_idx),
            "seed": seeds[mask_idx, word_idx].view(np.int64),
            "start": word_idx - words.bounds[text_idx],
            "n_words": words.counts()[text_idx],
            "context": to_list_array(
                np.arange(len(word_idx) + 1) * len(context_offsets), context
            ),
        }

    owner_type = texts.schema["owner"].dataType.simpleString()
    return map_chunks(
        texts,
        extract_chunk_seeds,
        f"owner {owner_type}, seed BIGINT, start INT, n_words INT, context ARRAY<INT>",
    )


def _build_bloom_filter(item_seeds: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Return a Bloom filter membership test for the ``seed`` column. Uses 8 MB regardless of benchmark size."""
    bits = F.expr(
        "shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(shiftright(seed, 6) & 63))"
    )
    block_idx = F.shiftrightunsigned("seed", 64 - _BLOOM_FILTER_BITS)
    populated_blocks = (
        item_seeds.groupBy(block_idx.alias("block"))
        .agg(F.bit_or(bits).alias("bits"))
        .toArrow()
    )
    blocks = np.zeros(2**_BLOOM_FILTER_BITS, np.int64)
    blocks[populated_blocks["block"].to_numpy()] = populated_blocks["bits"].to_numpy()

    def might_contain(seeds: np.ndarray) -> np.ndarray:
        block_bits = blocks.take(
            (seeds >> np.uint64(64 - _BLOOM_FILTER_BITS)).view(np.int64)
        )
        signed_seeds = seeds.view(np.int64)
        return (
            (block_bits >> (signed_seeds & 63))
            & (block_bits >> ((signed_seeds >> 6) & 63))
            & 1
        ).astype(bool)

    return might_contain


def _verified_span(tolerance: OverlapTolerance) -> Column:
    """Return the word span covered by a candidate's matching windows. Both ends are null if no window matches."""
    min_matches = F.least("width", F.lit(tolerance.window - tolerance.substitutions))

    def window_matches(shift: Column) -> Column:
        window_mask = F.call_function(
            "shiftleft", F.expr("shiftleft(1L, width) - 1"), shift
        )
        in_bounds = F.col("present").bitwiseAND(window_mask) == window_mask
        return in_bounds & (
            F.bit_count(F.col("equal").bitwiseAND(window_mask)) >= min_matches
        )

    shifts = F.filter(F.lit(list(range(tolerance.reach + 1))), window_matches)
    context_start = F.col("start") - tolerance.reach
    start = context_start + F.array_min(shifts)
    end = context_start + F.array_max(shifts) + F.col("width")
    return F.struct(start.alias("start"), end.alias("end"))


def _to_bitmask(flags: Column) -> Column:
    """Pack a boolean array into a bitmask where bit ``i`` is set if ``flags[i]`` is true."""
    return F.aggregate(
        F.reverse(flags),
        F.lit(0).cast("bigint"),
        lambda acc, flag: acc * 2 + F.when(flag, 1).otherwise(0),
    )
