"""Context-aware PII sanitisation based on disclosure risk (Sanchez and Batet, 2016).

Masking an address is not enough if the name next to it remains. The protected entities are the direct
identifiers in the corpus. An entity found in ``n`` of ``N`` documents has information content ``log(N / n)``.
A term's *disclosure score* is its pointwise mutual information with the entity divided by that information
content. A score of 1 means that the term never occurs without the entity.

Terms are lowercased words with punctuation removed. A term is generalised to its stem, the first three characters.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetally.llm.arrays import to_list_array, mark_run_starts, from_list_array
from placetally.llm.chunks import map_chunks
from placetally.llm.corpus import row_key, valid_text, join_findings
from placetally.llm.identifiers import Span, canonical_identifier, find_identifiers
from placetally.llm.words import Words, hash_strings
from placetally.plans.joins import join_lookup
from placetally.plans.lineage import materialize_as_parquet

GENERALISED, REMOVED = "generalised", "removed"

_STEM_LENGTH = 3
_WORD_PATTERN = regex.compile(r"[^\x20\x09-\x0D]+")
_RESULT_SCHEMA = "spans ARRAY<STRUCT<kind STRING, start INT, end INT>>, text STRING"


def sanitise(
    docs: DataFrame, max_disclosure: float = 0.9, min_support: int = 1
) -> DataFrame:
    """Mask all direct identifiers and, in documents that contain any, the terms that could re-identify one.

    A term and an entity co-occur if they appear in the same document, at any distance. A pair must co-occur in at
    least ``min_support`` documents to count. The default is 1 because a name that appears only once, next to an
    address, has the highest re-identification risk. A term that scores above ``max_disclosure`` for any entity is
    generalised, or removed if its generalisation also exceeds the threshold. Counts cover the whole corpus.

    Returns one row per input row with ``doc_id``, the sanitised ``text`` and ``spans`` into the original text:
    identifiers by kind, then ``generalised`` and ``removed`` terms, each sorted by start offset. Documents without
    identifiers are unchanged, and null text is treated as empty. Null ids are kept, and duplicate rows are counted
    separately. Texts are scanned in full regardless of length. Empty input produces empty output.
    """
    texts = docs.select("doc_id", valid_text()).fillna("", ["text"])
    flagged_df = map_chunks(
        texts, _flag_texts_with_identifiers, "exposed BOOLEAN", carry=texts.columns
    )
    pii_df = materialize_as_parquet(
        flagged_df.filter("exposed").select("doc_id", "text", row_key())
    )

    features_schema = "entities ARRAY<BIGINT>, terms ARRAY<BIGINT>"
    features_df = materialize_as_parquet(
        map_chunks(
            pii_df.drop("doc_id"),
            _extract_entities_and_terms,
            features_schema,
            carry=["row_key"],
        )
    )
    risky_terms = _find_risky_terms(texts, features_df, max_disclosure, min_support)
    annotated_df = join_findings(
        pii_df, risky_terms.groupBy("row_key").agg(F.collect_set("term").alias("risky"))
    )

    sanitised_df = map_chunks(
        annotated_df.drop("row_key"), _rewrite, _RESULT_SCHEMA, carry=["doc_id"]
    )
    unchanged_df = flagged_df.filter(~F.col("exposed")).select(
        "doc_id", F.array().alias("spans"), "text"
    )
    return sanitised_df.unionByName(unchanged_df)


def _find_risky_terms(
    texts: DataFrame, features_df: DataFrame, max_disclosure: float, min_support: int
) -> DataFrame:
    """Return the (``row_key``, ``term``) pairs in ``features_df`` whose term exceeds ``max_disclosure`` for any entity.

    A term's score is highest when the entity is in one document and ``with_both`` counts all of the term's PII
    documents. Terms below the threshold even at this upper bound are pruned before pairs are generated.
    """
    score = disclosure_score(texts.count())
    doc_freqs = map_chunks(
        texts.select("text"), _count_terms, "term BIGINT, documents BIGINT"
    )
    doc_freqs = doc_freqs.groupBy("term").agg(F.sum("documents").alias("with_term"))
    doc_terms = features_df.select("row_key", F.explode("terms").alias("term"))
    worst_case_counts = (
        doc_terms.groupBy("term")
        .agg(F.count("*").alias("with_both"))
        .withColumn("with_entity", F.lit(1))
    )
    candidates = (
        worst_case_counts.join(doc_freqs, "term")
        .filter(score >= max_disclosure)
        .select("term", "with_term")
    )
    candidate_doc_terms = materialize_as_parquet(
        join_lookup(doc_terms, candidates, ["term"])
    )

    candidates_by_doc = candidate_doc_terms.groupBy("row_key").agg(
        F.collect_set(F.struct("term", "with_term")).alias("suspects")
    )
    pairs = candidates_by_doc.join(_group_entities(features_df), "row_key").select(
        "copies", "suspects", F.inline("groups")
    )
    pairs = pairs.select("copies", "group", "with_entity", F.inline("suspects"))
    pair_counts = pairs.groupBy("group", "with_entity", "term", "with_term").agg(
        F.sum("copies").alias("with_both")
    )
    risky_pairs = pair_counts.filter(
        (F.col("with_both") >= min_support) & (score > max_disclosure)
    )
    return join_lookup(
        candidate_doc_terms, risky_pairs.select("term").distinct(), ["term"]
    )


def _group_entities(features_df: DataFrame) -> DataFrame:
    """Return each ``row_key`` with its row count (``copies``) and entity ``groups`` as (``group``, ``with_entity``).

    Entities that occur in exactly the same documents have the same counts. Grouping them avoids pairing every term
    in a document such as a contact directory with each of its addresses.
    """
    mentions = features_df.select("row_key", F.explode("entities").alias("entity"))
    mentions = materialize_as_parquet(
        mentions.groupBy("row_key", "entity").agg(F.count("*").alias("copies"))
    )
    entities = mentions.groupBy("entity").agg(
        F.bit_xor(F.xxhash64("row_key")).alias("group"),
        F.sum("copies").alias("with_entity"),
    )
    grouped = join_lookup(mentions, entities, ["entity"]).groupBy("row_key")
    return grouped.agg(
        F.max("copies").alias("copies"),
        F.collect_set(F.struct("group", "with_entity")).alias("groups"),
    )


def disclosure_score(num_docs: int) -> Column:
    """Compute the score from ``with_entity``, ``with_term`` and ``with_both``; null if the entity is in every document."""
    information_content = F.log(F.lit(num_docs) / F.col("with_entity"))
    mutual_information = information_content + F.log(
        F.col("with_both") / F.col("with_term")
    )
    return F.try_divide(mutual_information, information_content)


class _Terms:
    """The terms in a chunk of texts. Word ``i`` has term hash ``hashes[own[i]]`` and stem hash ``hashes[general[i]]``."""

    def __init__(self, texts: pa.Array):
        self.words = Words.split(texts).folded()
        vocabulary = self.words.spellings
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, _STEM_LENGTH), "*", ""
        )
        stems = stems.dictionary_encode()
        self.names = pa.concat_arrays([vocabulary, stems.dictionary])
        self.hashes = hash_strings(self.names).view(np.int64)
        self.own = self.words.codes
        self.general = stems.indices.to_numpy()[self.own] + len(vocabulary)
        self.is_term = self.words.sizes() > 0

    def held(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, term or stem index) pairs as two arrays, sorted by text."""
        text_bits = (
            np.repeat(np.arange(len(self.words.bounds) - 1), self.words.counts()) << 32
        )
        pairs = np.sort(
            np.concatenate(
                [
                    (text_bits | codes)[self.is_term]
                    for codes in (self.own, self.general)
                ]
            )
        )
        pairs = pairs[mark_run_starts(pairs)]
        return pairs >> 32, pairs & 0xFFFFFFFF


def _flag_texts_with_identifiers(chunk: pa.RecordBatch) -> dict[str, object]:
    return {"exposed": list(map(bool, find_identifiers(chunk["text"])))}


def _count_terms(chunk: pa.RecordBatch) -> dict[str, object]:
    terms = _Terms(chunk["text"])
    return {
        "term": terms.hashes,
        "documents": np.bincount(terms.held()[1], minlength=len(terms.hashes)),
    }


def _extract_entities_and_terms(chunk: pa.RecordBatch) -> dict[str, object]:
    """Return the hashes of each text's distinct entities and terms."""
    entities = [
        sorted({canonical_identifier(content, span) for span in spans})
        for content, spans in zip(
            chunk["text"].to_pylist(), find_identifiers(chunk["text"])
        )
    ]
    offsets, entity_values = from_list_array(pa.array(entities, pa.list_(pa.string())))
    terms = _Terms(chunk["text"])
    text_idx, term_idx = terms.held()
    return {
        "entities": to_list_array(offsets, hash_strings(entity_values).view(np.int64)),
        "terms": to_list_array(
            np.searchsorted(text_idx, np.arange(len(chunk) + 1)), terms.hashes[term_idx]
        ),
    }


class _AnnotatedText:
    """A text with its identifier spans, its word offsets and the chunk-level index of its first word."""

    def __init__(self, content: str, spans: list[Span], first_word: int, terms: _Terms):
        self.content = content
        self.spans = spans
        self.first_word = first_word
        self.starts, self.ends = (
            np.array([match.span() for match in _WORD_PATTERN.finditer(content)])
            .reshape(-1, 2)
            .T.copy()
        )
        self._is_free = terms.is_term[first_word : first_word + len(self.starts)].copy()
        for span in spans:
            self._is_free[slice(*self.words_under(span))] = False

    def words_under(self, span: Span) -> tuple[int, int]:
        """Return the half-open index range of the words that overlap the span."""
        return self.ends.searchsorted(
            span.start, side="right"
        ), self.starts.searchsorted(span.end)

    def free_words(self) -> np.ndarray:
        """Return the chunk-level indices of words that are terms and don't overlap an identifier."""
        return self.first_word + np.flatnonzero(self._is_free)


def _annotate_texts(texts: pa.Array, terms: _Terms) -> Iterator[_AnnotatedText]:
    for content, spans, first_word in zip(
        texts.to_pylist(), find_identifiers(texts), terms.words.bounds
    ):
        yield _AnnotatedText(content, spans, first_word, terms)


def _rewrite(chunk: pa.RecordBatch) -> dict[str, object]:
    terms = _Terms(chunk["text"])
    all_spans, sanitised_texts = [], []
    for text, risky_hashes in zip(
        _annotate_texts(chunk["text"], terms), chunk["risky"].to_pylist()
    ):
        edits = {span: f"[{span.kind.upper()}]" for span in text.spans}
        if risky_hashes:
            edits |= dict(sorted(_generate_term_edits(text, terms, risky_hashes)))
        all_spans.append(list(edits))
        sanitised_texts.append(_apply_edits(text.content, edits))
    return {"spans": all_spans, "text": sanitised_texts}


def _generate_term_edits(
    text: _AnnotatedText, terms: _Terms, risky_hashes: list[int]
) -> Iterator[tuple[Span, str]]:
    word_indices = text.free_words()
    word_indices = word_indices[
        np.isin(terms.hashes[terms.own[word_indices]], risky_hashes)
    ]
    for word_idx, is_stem_risky in zip(
        word_indices, np.isin(terms.hashes[terms.general[word_indices]], risky_hashes)
    ):
        term = terms.names[terms.own[word_idx]].as_py()
        stem = terms.names[terms.general[word_idx]].as_py()
        start = int(text.starts[word_idx - text.first_word])
        end = int(text.ends[word_idx - text.first_word])
        if is_stem_risky or len(term) <= _STEM_LENGTH:
            yield Span(REMOVED, start, end), f"[{REMOVED.upper()}]"
        else:
            yield Span(GENERALISED, start, end), stem


def _apply_edits(content: str, edits: dict[Span, str]) -> str:
    """Replace each span in the text. Overlapping spans are merged and use the first span's replacement."""
    parts, cursor = [], 0
    for span in sorted(edits, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [content[cursor : span.start], edits[span]]
        cursor = max(cursor, span.end)
    return "".join([*parts, content[cursor:]])
