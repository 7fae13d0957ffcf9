"""Ragged arrays stored as one flat numpy array, where sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd 64-bit multipliers with well-distributed bits, from the SplitMix64 generator.
_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_HASH_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets, starting at 0 and ending at the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_elements(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's sequence index and its position in that sequence, given the sequence lengths."""
    sequence_idx = np.repeat(np.arange(len(lengths)), lengths)
    return (
        sequence_idx,
        np.arange(len(sequence_idx)) - lengths_to_offsets(lengths)[sequence_idx],
    )


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true for the first row and each row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(list_array: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the offsets and flat values of an Arrow list array, treating null lists as empty."""
    return lengths_to_offsets(
        pc.list_value_length(list_array).fill_null(0).to_numpy()
    ), pc.list_flatten(list_array)


def combine_hashes(columns: Sequence[np.ndarray], seed: int = 0) -> np.ndarray:
    """Combine equal-length unsigned columns into one uint64 hash per row. Column order affects the result."""
    hashes = np.full(len(columns[0]), seed + 1, np.uint64)
    for column in columns:
        hashes *= _HASH_STEP
        hashes += column
    hashes ^= hashes >> np.uint64(30)
    hashes *= _HASH_MIX_MULTIPLIER
    return hashes ^ (hashes >> np.uint64(31))


def shift_by_offsets(values: np.ndarray, offsets: Sequence[int]) -> list[np.ndarray]:
    """Return ``values`` shifted left by each offset and zero-padded at the end."""
    padded = np.concatenate([values, np.zeros(max(offsets), values.dtype)])
    return [padded[offset : offset + len(values)] for offset in offsets]
