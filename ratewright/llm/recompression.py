"""Anchor selection for duplicate word windows, based on text recompression.

Recompression (Jeż) alternates two steps. Run compression replaces each run of one symbol with a new
symbol. Pair compression splits the alphabet into left and right symbols and replaces each adjacent
left-right pair. A new symbol's name is a hash of its parts and also determines its side, so all
tasks compute the same names without a shared dictionary.

Each symbol also tracks its context, the range of words that its creation depended on. Identical
windows have the same interior symbols, i.e. those whose context lies inside the window. A window's
anchor is its longest interior symbol, so a window with a unique anchor cannot be a duplicate.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from ratewright.llm.words import RollingHasher, splitmix64

_RUN, _PAIR = np.uint64(1), np.uint64(2)


class Symbols(NamedTuple):
    """Parallel arrays of symbols, each covering words `start:end` with context `low:high`."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> Symbols:
        """Return the symbols at the given indices."""
        return Symbols(*(field.take(indices) for field in self))


def interior_symbols(word_hashes: np.ndarray, window: int) -> Symbols:
    """Return the run and pair symbols from all levels whose context fits inside some window."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, positions, positions + 1, positions, positions + 1)
    interior = []
    # Beyond this many levels, almost all contexts are longer than a window.
    for level in range(window.bit_length() + 1):
        symbols, runs = _compress_runs(symbols, word_hashes)
        symbols, pairs = _compress_pairs(symbols, level)
        for new in (runs, pairs):
            fits = (
                (new.high - new.low <= window)
                & (new.low >= 0)
                & (new.high <= len(word_hashes))
            )
            interior.append(new.take(np.flatnonzero(fits)))
    return Symbols(*map(np.concatenate, zip(*interior)))


def select_anchors(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor keys, first window starts and window counts for the windows at `starts`.

    A key combines the symbol's name with a hash of its context. A window with no interior symbol,
    such as one in the middle of a long run, is used as its own anchor.
    """
    symbols = interior_symbols(word_hashes, window)
    selected = _find_longest_interior_symbols(
        symbols, len(word_hashes) - window + 1, window
    )[starts]
    group_offsets = np.flatnonzero(
        (np.diff(selected, prepend=-1) != 0) | (selected < 0)
    )
    first_starts = starts[group_offsets]
    selected = selected[group_offsets]

    hasher = RollingHasher(word_hashes)
    keys = hasher.between(first_starts, first_starts + window)
    anchors = symbols.take(selected[selected >= 0])
    keys[selected >= 0] = anchors.name + hasher.between(anchors.low, anchors.high)
    return keys, first_starts, np.diff(group_offsets, append=len(starts))


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, Symbols]:
    """Replace each run with one symbol and return the compressed sequence and the new symbols."""
    name, start, end = symbols[:3]
    # One word is usually enough to tell that a neighbouring symbol differs. Otherwise, include the
    # neighbour's entire context.
    low, high = _extend_contexts(
        symbols,
        previous=word_hashes.take(start - 1, mode="clip") == word_hashes.take(end - 1),
        following=word_hashes.take(end, mode="clip") == word_hashes.take(start),
    )
    extended = Symbols(
        name, start, end, np.minimum(low, start - 1), np.maximum(high, end + 1)
    )
    is_repeat = np.r_[False, name[1:] == name[:-1]]
    merged = extended.take(np.flatnonzero(~is_repeat))

    repeat_indices = np.flatnonzero(is_repeat)
    merged_indices = repeat_indices - np.arange(1, len(repeat_indices) + 1)
    np.minimum.at(merged.low, merged_indices, extended.low[repeat_indices])
    np.maximum.at(merged.high, merged_indices, extended.high[repeat_indices])
    np.maximum.at(merged.end, merged_indices, extended.end[repeat_indices])
    runs, repeats = np.unique(merged_indices, return_counts=True)
    merged.name[runs] = splitmix64(
        splitmix64(merged.name[runs] + _RUN) + repeats.astype(np.uint64)
    )
    return merged, merged.take(runs)


def _compress_pairs(symbols: Symbols, level: int) -> tuple[Symbols, Symbols]:
    """Merge each left-right pair and return the compressed sequence and the new symbols."""
    is_left = (symbols.name & np.uint64(1 << level)) != 0
    low, high = _extend_contexts(symbols, previous=~is_left, following=is_left)
    is_pair_end = np.r_[False, is_left[:-1] & ~is_left[1:]]
    merged = symbols._replace(low=low, high=high).take(np.flatnonzero(~is_pair_end))

    right = np.flatnonzero(is_pair_end)
    pairs = right - np.arange(1, len(right) + 1)
    merged.name[pairs] = splitmix64(
        splitmix64(merged.name[pairs] + _PAIR) + symbols.name[right]
    )
    merged.end[pairs] = symbols.end[right]
    return merged, merged.take(pairs)


def _extend_contexts(
    symbols: Symbols, previous: np.ndarray, following: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each context to cover the previous or following symbol's where that mask is set."""
    low = symbols.low.copy()
    high = symbols.high.copy()
    head, tail = slice(None, -1), slice(1, None)
    for mask, current, neighbour in ((previous, tail, head), (following, head, tail)):
        low[current] += mask[current] * np.minimum(
            symbols.low[neighbour] - low[current], 0
        )
        high[current] += mask[current] * np.maximum(
            symbols.high[neighbour] - high[current], 0
        )
    return low, high


def _find_longest_interior_symbols(
    symbols: Symbols, num_windows: int, window: int
) -> np.ndarray:
    """Return the index of each window's longest interior symbol, or -1. Break ties by name."""
    length = np.minimum(symbols.end - symbols.start, 127).astype(np.int64)
    ordinal = np.arange(1, len(length) + 1)
    priority = (length << 56) | ((symbols.name >> 40).astype(np.int64) << 32) | ordinal

    # Each symbol is interior to a range of windows. Cover that range with two power-of-two blocks
    # of a sparse table, then propagate each block's maximum down to its two halves.
    first = np.maximum(symbols.high - window, 0).astype(np.int64)
    end = np.minimum(symbols.low + 1, num_windows)
    block_level = np.frexp(end - first)[1] - 1
    sparse_table = np.zeros((window.bit_length(), num_windows), np.int64)
    for block_start in (first, end - (1 << block_level)):
        np.maximum.at(
            sparse_table.ravel(), block_level * num_windows + block_start, priority
        )
    for level in range(len(sparse_table) - 1, 0, -1):
        half = 1 << level - 1
        lower = sparse_table[level - 1]
        np.maximum(lower, sparse_table[level], out=lower)
        np.maximum(lower[half:], sparse_table[level, :-half], out=lower[half:])
    return (sparse_table[0] & 0xFFFFFFFF) - 1
