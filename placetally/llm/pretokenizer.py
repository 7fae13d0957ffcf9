"""Pre-tokenization for byte-level BPE: split texts into the pieces within which merges are applied.

A piece is a run of letters, digits or other symbols with its leading space, a run of whitespace, or an
English contraction. These rules depend only on adjacent characters, so they are vectorised over a whole chunk.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from placetally.llm.arrays import lengths_to_offsets, mark_run_starts, shift_by_offsets

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# One example per character class: letter, digit, symbol. A character that forms a run with none of them is whitespace.
_CLASS_EXAMPLES = "a1!"
_WHITESPACE_CLASS = len(_CLASS_EXAMPLES)


def split_pieces(
    texts: pa.Array, added_tokens: Sequence[str]
) -> tuple[np.ndarray, pa.Array]:
    """Return per-text offsets and a flat binary array of all pieces. An added token is always a separate piece."""
    texts = texts.fill_null("")
    joined_text = "".join(texts.to_pylist())
    text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    code_points = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32)
    added_token_spans = _find_token_spans(joined_text, text_offsets, added_tokens)

    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[np.concatenate([text_offsets, added_token_spans.ravel()])] = True
    is_start = _mark_piece_starts(code_points, is_boundary)
    for start, end in added_token_spans:
        is_start[start + 1 : end] = False

    utf8_bytes = joined_text.encode()
    byte_offsets = np.flatnonzero(
        np.append(np.frombuffer(utf8_bytes, np.uint8) & 0xC0 != 0x80, True)
    )
    starts = np.flatnonzero(is_start)
    buffers = [None, pa.py_buffer(byte_offsets[starts]), pa.py_buffer(utf8_bytes)]
    return np.searchsorted(starts, text_offsets), pa.Array.from_buffers(
        pa.large_binary(), len(starts) - 1, buffers
    )


def _find_token_spans(
    joined_text: str, text_offsets: np.ndarray, tokens: Sequence[str]
) -> np.ndarray:
    """Return the (start, end) of each leftmost-longest token match. Matches never cross a text boundary."""
    pattern = re.compile(
        "|".join(map(re.escape, sorted(tokens, key=len, reverse=True)))
    )
    text_spans = (
        zip(text_offsets[:-1].tolist(), text_offsets[1:].tolist()) if tokens else []
    )
    return np.array(
        [
            match.span()
            for span in text_spans
            for match in pattern.finditer(joined_text, *span)
        ],
        int,
    ).reshape(-1, 2)


def _mark_piece_starts(code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of piece starts, plus the end of the input. No rule applies across a boundary."""
    classes = _classify_characters(code_points)
    is_whitespace = classes == _WHITESPACE_CLASS
    is_start = np.append(mark_run_starts(classes), True)
    whitespace_ends = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    )
    is_start[whitespace_ends] = True
    is_start[whitespace_ends + 1] = code_points[whitespace_ends] != ord(" ")
    is_start |= is_boundary

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    lookahead = [
        shifted[apostrophes]
        for shifted in shift_by_offsets(
            np.where(is_boundary[:-1], 0, code_points), (1, 2)
        )
    ]
    for suffix in _CONTRACTIONS:
        matches = apostrophes[
            np.logical_and.reduce(
                [chars == ord(letter) for chars, letter in zip(lookahead, suffix)]
            )
        ]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    """Return each character's class. Unicode versions disagree, so defer to ``tokenizers``, which defines the format."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    is_present = np.bincount(code_points) > 0
    classes = np.zeros(len(is_present), np.int8)
    for code_point in np.flatnonzero(is_present):
        matches_class = [
            len(pre_tokenizer.pre_tokenize_str(example + chr(code_point))) == 1
            for example in _CLASS_EXAMPLES
        ]
        classes[code_point] = [*matches_class, True].index(True)
    return classes[code_points]
