"""A byte-level BPE tokenizer loaded from a tiktoken rank file."""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from ratewright.llm.words import NOT_SPACE, to_binary_array, flatten_bytes

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern used by the public 50k vocabularies.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Longer unbroken segments are encoded in chunks because they can overflow the regex engine's stack.
_MAX_SEGMENT_LENGTH = 1 << 15
# Texts are split between a visible character and whitespace, so no piece can contain this string.
_SEPARATOR = "~\v"


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer whose ranks are serialized with tasks, so executors need no rank file."""

    ranks: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str | None = None) -> Tokenizer:
        """Load a rank file, defaulting to `DEFAULT_TOKENIZER_FILE` in `$TOKENIZER_DIR`."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
            ).read_bytes()
        )

    @cached_property
    def end_of_text(self) -> int:
        """The end-of-text token id, which is the first id after the vocabulary."""
        return _build_encoding(self.ranks).max_token_value

    @property
    def dtype(self) -> np.dtype:
        """The little-endian unsigned dtype wide enough for every token id."""
        return np.dtype("<u2" if self.end_of_text < 1 << 16 else "<u4")

    def encode(self, text: str) -> list[int]:
        """Encode text into token ids, treating special tokens as ordinary text."""
        encode = _build_encoding(self.ranks).encode_ordinary
        segments = (
            text[start : start + _MAX_SEGMENT_LENGTH]
            for start in range(0, len(text), _MAX_SEGMENT_LENGTH)
        )
        return [token for segment in segments for token in encode(segment)]

    def decode(self, tokens: list[int]) -> str:
        """Decode token ids into text."""
        return _build_encoding(self.ranks).decode(tokens)

    def encode_documents(self, texts: pa.Array) -> pa.Array:
        """Encode each text as binary-packed token ids, terminated by `end_of_text`.

        Tokens never span from a visible character into the following whitespace, so texts are split
        at those boundaries and each distinct piece is encoded only once.
        """
        data, offsets = flatten_bytes(texts)
        starts = _piece_starts(data, offsets)
        # Insert an empty piece after each text as an end-of-text marker.
        end_indices = np.searchsorted(starts, offsets[1:])
        piece_offsets = np.append(
            np.insert(starts, end_indices, offsets[1:]), len(data)
        )
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()

        encoded = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        tokens, token_offsets = flatten_bytes(encoded)
        return to_binary_array(
            tokens, token_offsets[np.r_[0, end_indices + np.arange(1, len(texts) + 1)]]
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode all pieces in one call, joined by separators that are kept only for empty pieces."""
        joined, _ = flatten_bytes(
            pc.binary_join_element_wise(pieces, b"", _SEPARATOR.encode())
        )
        text = joined.tobytes().decode(errors="replace")
        tokens = _build_encoding(self.ranks).encode_to_numpy(
            text, allowed_special="all"
        )
        ends = np.flatnonzero(tokens == self.end_of_text)
        has_text = np.diff(ends, prepend=-1) > 1
        output_tokens = np.delete(tokens, ends[has_text]).astype(self.dtype)
        return to_binary_array(
            output_tokens,
            np.r_[0, ends + 1 - np.cumsum(has_text)] * self.dtype.itemsize,
        )


def _piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = ~NOT_SPACE.take(data[1:]) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    for oversized_index in np.flatnonzero(np.diff(starts) > _MAX_SEGMENT_LENGTH):
        segment = slice(starts[oversized_index], starts[oversized_index + 1])
        char_starts = np.flatnonzero(data[segment] & 0xC0 != 0x80)
        is_start[segment][char_starts[::_MAX_SEGMENT_LENGTH]] = True
    return np.flatnonzero(is_start[:-1])


@lru_cache(maxsize=2)
def _build_encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = map(bytes.split, ranks.splitlines())
    token_ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    special_tokens = {_SEPARATOR: max(token_ranks.values()) + 1}
    return tiktoken.Encoding(
        "ranks",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=token_ranks,
        special_tokens=special_tokens,
    )
