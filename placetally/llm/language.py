"""Word-level language identification with a conditional random field (CRF), supporting mixed-language texts.

Labels are only available per document, so the CRF is trained on synthetic code-switched sequences. These are
built by concatenating passages from documents with different labels, which gives every word a known language.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetally.llm import crf
from placetally.llm.arrays import (
    to_list_array,
    mark_run_starts,
    combine_hashes,
    enumerate_elements,
)
from placetally.llm.chunks import map_chunks
from placetally.llm.corpus import valid_text
from placetally.llm.words import NON_LETTER_PATTERN, Words
from placetally.plans.joins import Lookup
from placetally.plans.lineage import materialize

UNDETERMINED = "und"

_FEATURE_BITS = 18
_NGRAM_LENGTHS = (1, 2, 3)
_AFFIX_LENGTHS = (1, 2, 3, 4, 5)
_LEXICON_MIN_COUNT = 3
# Long texts are split into consecutive chains of this many words to bound the inference steps per chunk.
_MAX_CHAIN_WORDS = 512
# Each word has dozens of features, so use smaller chunks than usual.
_CHUNK_BYTES = 768 * 1024
# Match up to 160 characters starting at a letter, plus up to 40 more to complete the last word.
_PASSAGE_PATTERN = r"(?s)\p{L}.{0,159}\S{0,40}"
_SEGMENT_TYPE = pa.struct(
    [("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]
)


class LanguageModel(NamedTuple):
    """A fitted CRF. ``lexicon_labels[i]`` is the language in which the common word ``lexicon[i]`` is most frequent."""

    languages: list[str]
    lexicon: pa.Array
    lexicon_labels: np.ndarray
    weights: crf.Weights


def fit_language_model(
    labelled_docs: DataFrame,
    sample_rows: int = 4_000,
    sample_passages: int = 6_000,
    iterations: int = 40,
) -> LanguageModel:
    """Fit a model on (``text``, ``lang``) rows, ignoring those with a null in either column or with no letters.

    Training uses a bounded sample: about ``sample_rows`` rows, balanced across languages, from which at most
    ``sample_passages`` passages of up to 200 characters are taken. Sampling is by text hash, so it is independent of
    ids and row order, and passages are deduplicated. With no training data, the model always predicts ``und``.
    """
    sample = _sample_passages(labelled_docs, sample_rows, sample_passages)
    languages = sorted(set(sample["lang"].to_pylist())) or [UNDETERMINED]
    words = _split_alphabetic_words(sample["passage"].combine_chunks())
    labels = np.repeat(
        pc.index_in(sample["lang"], pa.array(languages)).to_numpy(), words.counts()
    )

    term_counts = np.zeros((len(words.spellings), len(languages)))
    np.add.at(term_counts, (words.codes, labels), 1)
    is_common = term_counts.sum(axis=1) >= _LEXICON_MIN_COUNT
    lexicon = words.spellings.filter(is_common)
    lexicon_labels = (
        term_counts[is_common] / np.maximum(term_counts.sum(axis=0), 1)
    ).argmax(axis=1)

    features = _extract_word_features(words.spellings, lexicon, lexicon_labels)
    chain_lengths = _chain_lengths(np.array([len(labels)]))
    weights = crf.fit(
        features,
        words.codes,
        labels,
        chain_lengths,
        (len(languages), 2**_FEATURE_BITS),
        iterations,
    )
    return LanguageModel(languages, lexicon, lexicon_labels, weights)


def identify_languages(
    docs: DataFrame, model: LanguageModel, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict the language of each word in ``text``, without a shuffle.

    Returns one row per input row, with the ``carry`` passthrough columns, ``lang_pred`` (the language with the
    largest expected share of words, ties broken by name), ``score`` (that share) and ``segments`` (runs of
    consecutive words with the same predicted language).

    Words with no letters are ignored. Null texts and texts with no letters get ``und`` with score 0. Null ids,
    duplicate rows and texts of any length are processed normally. Empty input returns an empty DataFrame.
    """
    label_names = pa.array([*model.languages, UNDETERMINED])
    is_trained = model.languages != [UNDETERMINED]

    def predict_chunk(chunk: pa.RecordBatch) -> dict[str, object]:
        words = _split_alphabetic_words(chunk["text"])
        counts = words.counts()
        scores = model.weights.scores(
            _extract_word_features(words.spellings, model.lexicon, model.lexicon_labels)
        )
        marginals, _ = crf.forward_backward(
            scores, words.codes, _chain_lengths(counts), model.weights.transitions
        )

        text_idx, word_idx = enumerate_elements(counts)
        expected_counts = np.column_stack(
            [np.bincount(text_idx, column, len(counts)) for column in marginals.T]
        )
        word_labels = marginals.argmax(axis=1)
        run_starts = np.flatnonzero(mark_run_starts(text_idx, word_labels))
        segments = [
            label_names.take(word_labels[run_starts]),
            word_idx[run_starts],
            np.diff(run_starts, append=len(text_idx)),
        ]
        return {
            "lang_pred": label_names.take(
                np.where(
                    counts > 0, expected_counts.argmax(axis=1), len(model.languages)
                )
            ),
            "score": np.minimum(expected_counts.max(axis=1) / np.maximum(counts, 1), 1)
            * is_trained,
            "segments": to_list_array(
                np.searchsorted(run_starts, words.bounds),
                pa.StructArray.from_arrays(segments, type=_SEGMENT_TYPE),
            ),
        }

    schema = "lang_pred STRING, score DOUBLE, segments ARRAY<STRUCT<lang STRING, first_word BIGINT, n_words BIGINT>>"
    texts = docs.select(*[name for name in carry if name != "text"], valid_text())
    return map_chunks(texts, predict_chunk, schema, carry, chunk_bytes=_CHUNK_BYTES)


def _sample_passages(
    labelled_docs: DataFrame, sample_rows: int, sample_passages: int
) -> pa.Table:
    """Return (``lang``, ``passage``) rows in pseudorandom order, taken round-robin from the sampled texts."""
    valid_docs = labelled_docs.select(
        F.col("lang").cast("string"), valid_text()
    ).filter(F.col("lang").isNotNull())
    lang_counts = materialize(
        valid_docs.groupBy("lang").agg(F.count("*").alias("rows"))
    )
    hash_fraction = F.pmod(F.xxhash64("text"), 2**32) / 2**32
    sampled_docs = (
        Lookup(lang_counts, ["lang"])
        .attach(valid_docs)
        .filter(hash_fraction * F.col("rows") * lang_counts.count() < sample_rows)
    )

    passages = F.regexp_extract_all("text", F.lit(_PASSAGE_PATTERN), 0)
    shuffled_passages = F.sort_array(
        F.transform(
            passages,
            lambda passage: F.struct(
                F.xxhash64(passage).alias("draw"), passage.alias("passage")
            ),
        )
    )
    return (
        sampled_docs.select(
            "lang", F.posexplode(shuffled_passages).alias("turn", "drawn")
        )
        .groupBy("lang", "drawn.passage")
        .agg(F.min("turn").alias("turn"))
        .orderBy("turn", F.xxhash64("lang", "passage"))
        .limit(sample_passages)
        .toArrow()
    )


def _split_alphabetic_words(texts: pa.Array) -> Words:
    return Words.split(texts).folded(NON_LETTER_PATTERN).without_blanks()


def _chain_lengths(word_counts: np.ndarray) -> np.ndarray:
    text_idx, chain_idx = enumerate_elements(-(-word_counts // _MAX_CHAIN_WORDS))
    return np.minimum(
        word_counts[text_idx] - chain_idx * _MAX_CHAIN_WORDS, _MAX_CHAIN_WORDS
    )


def _extract_word_features(
    vocabulary: pa.Array, lexicon: pa.Array, lexicon_labels: np.ndarray
) -> crf.Features:
    """Hash each word's character n-grams, prefixes, suffixes and lexicon label into a shared feature space."""
    lengths = pc.utf8_length(vocabulary).to_numpy()
    concatenated = pc.binary_join(
        to_list_array(np.array([0, len(vocabulary)]), vocabulary), ""
    )[0].as_py()
    code_points = np.frombuffer(concatenated.encode("utf-32-le"), np.uint32)
    word_idx, offset = enumerate_elements(lengths)
    remaining_chars = lengths[word_idx] - offset

    lexicon_feature = np.append(lexicon_labels + 1, 0)[
        pc.index_in(vocabulary, lexicon).fill_null(-1).to_numpy()
    ]
    feature_word_ids = [np.arange(len(vocabulary))]
    hashes = [combine_hashes([lexicon_feature.astype(np.uint64)])]
    templates = [
        *[(length, remaining_chars >= length) for length in _NGRAM_LENGTHS],
        *[
            (length, (offset == 0) & (remaining_chars >= length))
            for length in _AFFIX_LENGTHS
        ],
        *[(length, remaining_chars == length) for length in _AFFIX_LENGTHS],
    ]
    for template_id, (length, start_mask) in enumerate(templates, start=1):
        starts = np.flatnonzero(start_mask)
        feature_word_ids.append(word_idx[starts])
        hashes.append(
            combine_hashes(
                [code_points[starts + step] for step in range(length)], seed=template_id
            )
        )
    feature_ids = (np.concatenate(hashes) >> np.uint64(64 - _FEATURE_BITS)).view(
        np.int64
    )
    return crf.Features(np.concatenate(feature_word_ids), feature_ids, len(vocabulary))
