"""Brute-force reference implementations of the corpus operators, for small inputs."""

import re
from collections import defaultdict
from fractions import Fraction

Texts = dict[int, str | None]

_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(text: str | None) -> list[str]:
    """Tokenize text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_ngrams(tokens: list[str], ngram_size: int) -> list[tuple[str, ...]]:
    """Return all n-grams of ``ngram_size`` consecutive tokens."""
    return [
        tuple(tokens[start : start + ngram_size])
        for start in range(len(tokens) - ngram_size + 1)
    ]


def similarity_groups(
    texts: Texts, shingle_size: int, threshold: float
) -> list[tuple[int, int, int]]:
    """Cluster by Jaccard similarity and return (doc ID, distinct shingle count, smallest ID in its component)."""
    shingles = {}
    for doc_id, text in texts.items():
        tokens = words((text or "").encode().lower().decode())
        shingles[doc_id] = (
            set(make_ngrams(tokens, min(shingle_size, len(tokens))))
            if tokens
            else set()
        )
    labels, min_similarity = {doc_id: doc_id for doc_id in shingles}, Fraction(
        str(threshold)
    )
    for left_id, left_shingles in shingles.items():
        for right_id, right_shingles in shingles.items():
            overlap = len(left_shingles & right_shingles) if left_id < right_id else 0
            if overlap and overlap >= min_similarity * (
                len(left_shingles) + len(right_shingles) - overlap
            ):
                min_label, max_label = sorted([labels[left_id], labels[right_id]])
                labels = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in labels.items()
                }
    return sorted(
        (doc_id, len(shingles[doc_id]), labels[doc_id]) for doc_id in shingles
    )


def remove_duplicate_spans(
    texts: Texts, ngram_size: int
) -> list[tuple[int, int, int, str]]:
    """Remove n-grams seen in earlier documents and return (doc ID, word count, removed word count, cleaned text)."""
    seen, result = set(), []
    for doc_id in sorted(texts):
        tokens = words(texts[doc_id])
        duplicate_starts = [
            start
            for start, ngram in enumerate(make_ngrams(tokens, ngram_size))
            if ngram in seen
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(ngram_size)
        }
        seen.update(make_ngrams(tokens, ngram_size))
        cleaned_text = " ".join(
            word for index, word in enumerate(tokens) if index not in removed_positions
        )
        result.append((doc_id, len(tokens), len(removed_positions), cleaned_text))
    return result


def find_overlaps(
    texts: Texts, items: Texts, window: int = 13, substitutions: int = 2
) -> dict[int, tuple[int, list[int]]]:
    """Map each contaminated document's ID to its overlapping word count and matching benchmark item IDs."""

    def normalize_tokens(text: str | None) -> list[str]:
        return list(
            filter(
                None,
                ("".join(filter(str.isalnum, word)).lower() for word in words(text)),
            )
        )

    matched_positions = defaultdict(set)
    matched_items = defaultdict(set)
    for item_id, item in items.items():
        n = min(window, len(normalize_tokens(item)))
        item_ngrams = make_ngrams(normalize_tokens(item), n) if n >= 8 else []
        for doc_id, text in texts.items():
            for start, ngram in enumerate(make_ngrams(normalize_tokens(text), n)):
                if any(
                    sum(map(str.__eq__, ngram, item_ngram))
                    >= min(n, window - substitutions)
                    for item_ngram in item_ngrams
                ):
                    matched_positions[doc_id].update(range(start, start + n))
                    matched_items[doc_id].add(item_id)
    return {
        doc_id: (len(matched_positions[doc_id]), sorted(matched_items[doc_id]))
        for doc_id in matched_items
    }


def identifiers(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for every direct identifier (PII) in the text."""

    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(digit) for digit in reversed(re.sub("[^0-9]", "", candidate))]
        if kind == "ip":
            return all(float(octet) <= 255 for octet in candidate.split("."))
        if kind == "card":
            luhn_digits = "".join(
                str(digit * (1 + index % 2)) for index, digit in enumerate(digits)
            )
            return 16 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in _PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def top_matches(
    vectors: dict[int, list], queries: dict[int, list], k: int
) -> list[tuple]:
    """Return (query ID, rank, vector ID, score) for each query's top-k matches by inner product."""
    result = []
    for query_id, query in sorted(queries.items()):
        scores = {
            vector_id: sum(x * y for x, y in zip(query, vector))
            for vector_id, vector in vectors.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id},
            key=lambda vector_id: (-scores[vector_id], vector_id),
        )[:k]
        result += [
            (query_id, rank, vector_id, scores[vector_id])
            for rank, vector_id in enumerate(top_ids, start=1)
        ]
    return result
