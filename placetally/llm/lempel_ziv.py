"""Relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010) of a block of words against a reference block."""

import bisect
import itertools
import re
from collections.abc import Iterator

# Each reference word is encoded as one character, so word sequences can be matched by string comparison.
_UNKNOWN_WORD = "\0"
_KNOWN_RUN_PATTERN = re.compile("[^\0]+")


class ReferenceBlock:
    """A block of words indexed by a suffix array."""

    def __init__(self, words: list[bytes]):
        self._symbols = {
            word: chr(code_point) for code_point, word in enumerate(words, start=1)
        }
        encoded = self._spell(words)
        self._suffixes = sorted([encoded[start:] for start in range(len(encoded))])

    def factors(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Greedily parse ``words`` into their longest matches in the reference, yielding (start, end) offsets.

        Words missing from the reference are literals and belong to no factor.
        """
        encoded = self._spell(words)
        for run in _KNOWN_RUN_PATTERN.finditer(encoded):
            yield from self._factors_within(encoded, *run.span())

    def copied_spans(
        self, words: list[bytes], min_words: int
    ) -> Iterator[tuple[int, int]]:
        """Yield spans of ``words`` covering every n-gram of length ``min_words`` that also occurs in the reference.

        A matching n-gram lies within one factor or straddles two adjacent ones. It can't extend past the second,
        because greedy parsing would have made that factor longer. It is therefore enough to check the long factors
        and the n-grams that cross a factor boundary.
        """
        encoded = self._spell(words)
        for run in _KNOWN_RUN_PATTERN.finditer(encoded):
            last_start = run.end() - min_words
            if last_start < run.start():
                continue
            for start, end in self._factors_within(encoded, *run.span()):
                if end - start >= min_words:
                    yield start, end
                for ngram_start in range(
                    max(start + 1, end - min_words + 1), min(end, last_start + 1)
                ):
                    if self._holds(encoded[ngram_start : ngram_start + min_words]):
                        yield ngram_start, ngram_start + min_words

    def _factors_within(
        self, encoded: str, start: int, stop: int
    ) -> Iterator[tuple[int, int]]:
        while start < stop:
            ends = range(start + 1, stop + 1)
            end = start + bisect.bisect_left(
                ends, True, key=lambda end: not self._holds(encoded[start:end])
            )
            yield start, end
            start = end

    def _holds(self, substring: str) -> bool:
        idx = bisect.bisect_left(self._suffixes, substring)
        return idx < len(self._suffixes) and self._suffixes[idx].startswith(substring)

    def _spell(self, words: list[bytes]) -> str:
        return "".join(map(self._symbols.get, words, itertools.repeat(_UNKNOWN_WORD)))
