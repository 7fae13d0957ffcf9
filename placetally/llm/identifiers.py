"""Detection of direct identifiers (PII) in text: email addresses, IP addresses, payment cards and phone numbers."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex


class Span(NamedTuple):
    """A text span, given as end-exclusive code point offsets."""

    kind: str
    start: int
    end: int


class _Detector(NamedTuple):
    """Detection rule for one identifier kind. The cheap ``hint`` regex prefilters texts before ``pattern`` runs."""

    hint: str
    pattern: regex.Pattern
    is_valid: Callable[[str], bool]


def _extract_digits(found: str) -> list[int]:
    return [int(char) for char in found if char.isdigit()]


def _is_ip_address(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(found: str) -> bool:
    digits = _extract_digits(found)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(found: str) -> bool:
    return 8 <= len(_extract_digits(found)) <= 15


# A leftmost match can only start at the beginning of a run of its leading characters, or where the last match ended.
# Anchoring on those positions doesn't change the results, and keeps the search linear on long non-matching runs.
_DETECTORS = {
    "email": _Detector(
        "@",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": _Detector(
        r"[0-9]\.[0-9]+\.[0-9]",
        regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _is_ip_address,
    ),
    "card": _Detector(
        r"[0-9]([ -]?[0-9]){15}",
        regex.compile(r"[0-9](?:[ -]?[0-9])++"),
        _is_card_number,
    ),
    "phone": _Detector(
        r"\+[0-9]", regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number
    ),
}

IDENTIFIER_KINDS = tuple(_DETECTORS)


def find_identifiers(texts: pa.Array) -> list[list[Span]]:
    """Return the identifier spans in each text, ordered by kind and then by start. Null texts yield an empty list.

    Matches of the same kind are leftmost and non-overlapping. A match that fails validation is dropped, and its
    substrings are not rescanned.
    """
    spans = [[] for _ in range(len(texts))]
    prefilter_pattern = "|".join(detector.hint for detector in _DETECTORS.values())
    candidate_rows = _find_matching_rows(texts, prefilter_pattern)
    candidate_texts = texts.take(candidate_rows)
    for kind, (hint, pattern, is_valid) in _DETECTORS.items():
        for i in _find_matching_rows(candidate_texts, hint):
            matches = pattern.finditer(candidate_texts[i].as_py())
            spans[candidate_rows[i]] += [
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            ]
    return spans


def canonical_identifier(text: str, span: Span) -> str:
    """Return the identifier at ``span`` as ``kind:value``, with case and digit grouping normalised."""
    value = text[span.start : span.end]
    return f"{span.kind}:{value.lower() if span.kind in ('email', 'ip') else ''.join(filter(str.isdigit, value))}"


def _find_matching_rows(texts: pa.Array, pattern: str) -> np.ndarray:
    return (
        pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
        .to_numpy()
        .astype(np.int64)
    )
