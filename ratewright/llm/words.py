"""Split batches of texts into words, and hash words and word n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Lookup tables marking which byte values can be part of a word.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])

_OTHER_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the SplitMix64 generator's bijective output function."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(_GOLDEN_GAMMA)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + count)` into one array."""
    offsets = np.cumsum(counts) - counts
    return np.repeat(starts - offsets, counts) + np.arange(counts.sum())


def chunks(texts: pa.Array, chunk_bytes: int = 1 << 20) -> Iterator[slice]:
    """Return slices of whole texts, about `chunk_bytes` each, to keep intermediate arrays small."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    chunk_ids = (np.cumsum(lengths) - lengths) // chunk_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the bytes between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order. Text `i` has the words `bounds[i]:bounds[i + 1]`.

    `data` holds each text's bytes, starting at its entry in `offsets` and followed by a space.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, is_word_byte: np.ndarray = NOT_SPACE) -> Words:
        """Split texts into unmodified words, by default on ASCII whitespace. Nulls have no words."""
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        data, offsets = flatten_bytes(padded)
        edges = np.flatnonzero(np.diff(is_word_byte.take(data), prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @classmethod
    def normalized(cls, texts: pa.Array) -> Words:
        """Split texts into lowercase alphanumeric words, or characters in scripts without spaces."""
        texts = pc.replace_substring_regex(
            pc.utf8_lower(texts), _OTHER_PUNCTUATION, " "
        )
        texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPTS, r" \0 ")
        return cls.split(texts, _ALPHANUMERIC)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_idx, side="right") - 1

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the texts with sorted, disjoint word spans and their trailing separators removed."""
        text_ends = self.offsets[1:] - 1
        byte_starts = self.starts[starts]
        next_word_starts = np.r_[self.starts, len(self.data)][ends]
        byte_ends = np.minimum(next_word_starts, text_ends[self.text_of(starts)])
        removed_idx = np.sort(
            np.r_[concat_ranges(byte_starts, byte_ends - byte_starts), text_ends],
            kind="stable",
        )
        offsets = self.offsets - np.searchsorted(removed_idx, self.offsets)
        return to_binary_array(np.delete(self.data, removed_idx), offsets).view(
            pa.string()
        )

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its prefix, reading eight bytes at a time."""
        sizes = (self.ends - self.starts).clip(max=prefix_bytes)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        num_blocks = (sizes + 7) >> 3
        bytes_left = np.repeat(sizes, num_blocks) - 8 * concat_ranges(
            np.zeros_like(num_blocks), num_blocks
        )
        block_starts = np.repeat(self.starts + sizes, num_blocks) - bytes_left
        blocks = uint64_view[block_starts] & _LOW_BYTE_MASKS.take(
            bytes_left, mode="clip"
        )
        return np.add.reduceat(
            splitmix64(blocks + splitmix64(bytes_left)),
            np.cumsum(num_blocks) - num_blocks,
        )


class RollingHasher:
    """Polynomial rolling hashes of word spans. Equal spans have the same hash at any position."""

    def __init__(self, word_hashes: np.ndarray, base: int = _GOLDEN_GAMMA) -> None:
        count = len(word_hashes)
        self._sums = np.zeros(count + 1, np.uint64)
        np.cumsum(
            word_hashes * np.full(count, base, np.uint64).cumprod(), out=self._sums[1:]
        )
        self._unshift = np.full(count + 1, pow(base, -1, 1 << 64), np.uint64).cumprod()

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of each half-open word span `[start, end)`."""
        return (self._sums[ends] - self._sums[starts]) * self._unshift[starts]

    def sliding(self, length: int) -> np.ndarray:
        """Return the hash of every full sliding window of `length` words."""
        return self.between(slice(None, -length), slice(length, None))
