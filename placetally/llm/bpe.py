"""Byte-level BPE encoding and decoding with vectorised merge rounds.

The distinct pre-tokenized pieces of a chunk are stored in one flat symbol array. Each round merges the lowest-rank
pair in every piece. Ranks are looked up by binary search over the sorted keys of all mergeable pairs.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetally.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    mark_run_starts,
    from_list_array,
)
from placetally.llm.chunks import map_chunks
from placetally.llm.corpus import valid_text
from placetally.llm.pretokenizer import split_pieces

_NO_MERGE = np.iinfo(np.int32).max
# Vocabulary files map these bytes to the same code point, and all other bytes to code points from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTES_PER_ID = 4
# Encoding holds several integers per character in memory, so it uses smaller chunks than the default.
_CHUNK_BYTES = 1024 * 1024


class BpeVocabulary(NamedTuple):
    """BPE lookup tables: ``pair_keys[i]`` has rank ``pair_ranks[i]``, and rank ``r`` merges into ``merged_ids[r]``."""

    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    token_bytes: pa.Array
    added_ids: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> BpeVocabulary:
        """Load a Hugging Face tokenizers JSON file. Only the driver reads it, so it need not be on shared storage."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config, path)
        token_to_id = config["model"]["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        keys = np.array(
            [token_to_id[left] << 32 | token_to_id[right] for left, right in merges],
            np.int64,
        )
        ranks = np.argsort(keys)

        unprintable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_decoder = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
            zip(itertools.count(256), unprintable_bytes)
        )
        added_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
        id_to_bytes = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in token_to_id.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in added_ids.items()
        }
        return cls(
            byte_ids=np.array(
                [
                    token_to_id[chr(code_point)]
                    for code_point in sorted(byte_decoder, key=byte_decoder.get)
                ],
                np.int32,
            ),
            pair_keys=np.append(keys[ranks], np.iinfo(np.int64).max),
            pair_ranks=np.append(ranks, _NO_MERGE).astype(np.int32),
            merged_ids=np.array(
                [token_to_id[left + right] for left, right in merges], np.int32
            ),
            token_bytes=pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 1)
                ]
            ),
            added_ids=added_ids,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        text_offsets, pieces = split_pieces(texts, list(self.added_ids))
        pieces = pieces.dictionary_encode()
        piece_offsets, ids = from_list_array(
            self._encode_pieces(pieces.dictionary).take(pieces.indices)
        )
        return to_list_array(piece_offsets[text_offsets], ids)

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of token ids to text."""
        return [
            text.decode(errors="replace")
            for text in self.decode_bytes(id_lists).to_pylist()
        ]

    def decode_bytes(self, id_lists: pa.Array) -> pa.BinaryArray:
        """Decode each list of token ids to raw bytes."""
        offsets, ids = from_list_array(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        tokens = self.token_bytes.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.token_bytes)))
        )
        return pc.binary_join(to_list_array(offsets, tokens.fill_null(b"")), b"")

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        piece_bytes = pieces.to_numpy(zero_copy_only=False)
        symbols = self.byte_ids[np.frombuffer(b"".join(piece_bytes), np.uint8)]
        piece_idx = np.repeat(
            np.arange(len(pieces), dtype=np.int32), pc.binary_length(pieces).to_numpy()
        )
        piece_idx, symbols = self._merged(piece_idx, symbols)
        merged_id_lists = to_list_array(
            lengths_to_offsets(np.bincount(piece_idx, minlength=len(pieces))), symbols
        )

        added_id_lists = pa.array(
            [[token_id] for token_id in self.added_ids.values()], merged_id_lists.type
        )
        added_token_idx = pc.index_in(
            pieces, pa.array([token.encode() for token in self.added_ids], pieces.type)
        )
        return pc.coalesce(added_id_lists.take(added_token_idx), merged_id_lists)

    def _merged(
        self, piece_idx: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges until none remain. Finished pieces skip later rounds, so a long piece doesn't slow the rest."""
        finished = [(piece_idx[:0], symbols[:0])]
        ranks = self._ranks(piece_idx, symbols, np.arange(len(symbols)))
        while len(symbols):
            piece_starts = np.flatnonzero(mark_run_starts(piece_idx))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, piece_starts),
                np.diff(piece_starts, append=len(symbols)),
            )
            is_active = min_ranks != _NO_MERGE
            finished.append((piece_idx[~is_active], symbols[~is_active]))

            left_idx = _drop_overlapping_merges(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[left_idx] = self.merged_ids[ranks[left_idx]]
            is_active[left_idx + 1] = False
            active_idx = np.flatnonzero(is_active)
            piece_idx = piece_idx[active_idx]
            symbols = symbols[active_idx]
            ranks = ranks[active_idx]
            left_idx = np.searchsorted(active_idx, left_idx)
            stale_idx = np.concatenate([np.maximum(left_idx - 1, 0), left_idx])
            ranks[stale_idx] = self._ranks(piece_idx, symbols, stale_idx)
        piece_idx, symbols = map(np.concatenate, zip(*finished))
        order = np.argsort(piece_idx, kind="stable")
        return piece_idx[order], symbols[order]

    def _ranks(
        self, piece_idx: np.ndarray, symbols: np.ndarray, left_idx: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each position in ``left_idx``."""
        right_idx = np.minimum(left_idx + 1, len(symbols) - 1)
        keys = symbols[left_idx].astype(np.int64) << 32 | symbols[right_idx]
        key_idx = np.searchsorted(self.pair_keys, keys)
        is_mergeable = (
            (self.pair_keys[key_idx] == keys)
            & (piece_idx[left_idx] == piece_idx[right_idx])
            & (left_idx < right_idx)
        )
        return np.where(is_mergeable, self.pair_ranks[key_idx], _NO_MERGE)


def encode_texts(
    docs_df: DataFrame,
    vocabulary: BpeVocabulary,
    carry: Sequence[str] = ("doc_id",),
    verify: bool = False,
) -> DataFrame:
    """Encode each row's full ``text`` without a shuffle, returning the ``carry`` columns and token ``ids``.

    No special tokens are inserted, but added tokens that appear in the text map to their ids. Null or empty text yields
    an empty list. Null document ids and duplicate rows are processed normally, and empty input produces empty output.
    With ``verify``, the ids are decoded in the same pass, and ``lossless`` indicates whether the text round-trips.
    """

    def encode_chunk(chunk: pa.RecordBatch) -> dict[str, object]:
        ids = vocabulary.encode(chunk["text"])
        if not verify:
            return {"ids": ids}
        original_bytes = chunk["text"].cast(pa.binary()).fill_null(b"")
        return {
            "ids": ids,
            "lossless": pc.equal(vocabulary.decode_bytes(ids), original_bytes),
        }

    texts_df = docs_df.select(*[name for name in carry if name != "text"], valid_text())
    output_ddl = "ids ARRAY<INT>, lossless BOOLEAN" if verify else "ids ARRAY<INT>"
    return map_chunks(
        texts_df, encode_chunk, output_ddl, carry, chunk_bytes=_CHUNK_BYTES
    )


def decode_ids(
    encoded_df: DataFrame, vocabulary: BpeVocabulary, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids``, including added tokens, returning the ``carry`` columns and ``text``.

    Null and unknown ids are skipped, null lists are treated as empty, and invalid UTF-8 is replaced with U+FFFD.
    """

    def get_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
        return _BYTES_PER_ID * np.diff(from_list_array(batch["ids"])[0])

    ids_df = encoded_df.select(*[name for name in carry if name != "ids"], F.col("ids"))
    return map_chunks(
        ids_df,
        lambda chunk: {"text": vocabulary.decode(chunk["ids"])},
        "text STRING",
        carry,
        get_row_bytes,
    )


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, so only the first ``aa`` in ``aaa`` is merged."""
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(
        np.where(mark_run_starts(positions - indices), indices, 0)
    )
    return positions[(indices - run_starts) % 2 == 0]


def _require_plain_byte_level(config: dict, path: str) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *[
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ],
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE")
