"""Tokenize a chunk of texts into flat, dictionary-encoded arrays, so each distinct word is processed once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from placetally.llm.arrays import enumerate_elements, from_list_array

NON_LETTER_PATTERN = r"\PL+"
NON_ALPHANUMERIC_PATTERN = r"[^\pL\pN]+"


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


class Words(NamedTuple):
    """Dictionary-encoded words. Text ``i`` consists of ``spellings[codes[bounds[i]:bounds[i + 1]]]``."""

    spellings: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace. A null text has no words."""
        bounds, tokens = from_list_array(pc.ascii_split_whitespace(texts))
        encoded = tokens.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), bounds
        ).without_blanks()

    def folded(self, strip_pattern: str = NON_ALPHANUMERIC_PATTERN) -> Words:
        """Remove matches of ``strip_pattern`` and lowercase the words. Some words may become empty."""
        encoded = pc.utf8_lower(
            pc.replace_substring_regex(self.spellings, strip_pattern, "")
        ).dictionary_encode()
        return Words(
            encoded.dictionary, encoded.indices.to_numpy()[self.codes], self.bounds
        )

    def without_blanks(self) -> Words:
        """Drop empty words."""
        non_empty_idx = np.flatnonzero(self.sizes())
        return Words(
            self.spellings,
            self.codes[non_empty_idx],
            np.searchsorted(non_empty_idx, self.bounds),
        )

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def sizes(self) -> np.ndarray:
        """Return the length of each word in bytes."""
        return pc.binary_length(self.spellings).to_numpy()[self.codes]

    def hashes(self) -> np.ndarray:
        """Return the hash of each word. Hashes are stable across chunks."""
        return hash_strings(self.spellings)[self.codes]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, offset in that text and offset in ``codes`` of each n-gram of ``width`` words."""
        text_idx, starts = enumerate_elements(np.maximum(self.counts() - width + 1, 0))
        return text_idx, starts, self.bounds[text_idx] + starts
