"""Detect benchmark contamination in documents using approximate matching.

An item matches a passage within `k` word insertions, deletions or substitutions. If the item is
split into `k + 1` segments, at least one must then match exactly. Segments are looked up by hash at
every word position, and each candidate is verified with Myers' bit-parallel edit distance. Case,
punctuation and whitespace are ignored. The corpus is never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.llm.runtime import (
    with_row_struct,
    map_column,
    materialize,
    sanitize_utf8,
)
from ratewright.llm.words import RollingHasher, Words, chunks

_MATCHES_TYPE = "array<struct<item_id: long, edits: int>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct([("item_id", pa.int64()), ("edits", pa.int32())])
)
_FILTER_BITS = 22


@dataclass(frozen=True)
class MatchConfig:
    """Configuration for matching benchmark items.

    An item's maximum edit distance is `edit_rate` times its word count, rounded down. Items shorter
    than `min_words` could occur in any text, so they never match. The benchmark is broadcast in
    blocks of about `block_chars` characters, with one pass over the corpus per block.
    """

    edit_rate: float = 0.2
    min_words: int = 5
    block_chars: int = 8 << 20

    def __post_init__(self) -> None:
        if not 0 <= self.edit_rate < 1 or self.min_words < 1:
            raise ValueError("edit_rate must be in [0, 1) and min_words positive")


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, `contaminated` and an array of `matches` (`item_id`, `edits`) for each row.

    `benchmark` has `item_id` and `text` columns. Null or empty texts on either side never match,
    and an empty benchmark yields no matches. Ids are passed through and may be null. Duplicate rows
    get the same result, duplicate items are listed once, and empty input returns no rows. Texts are
    searched without truncation.
    """
    matches_df = _with_matches(docs.select("doc_id", "text"), benchmark, config)
    return matches_df.select(
        "row.doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.sort_array(F.array_distinct("matches")).alias("matches"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows in which `detect_contamination` finds no benchmark item."""
    return (
        _with_matches(docs, benchmark, config)
        .filter(F.size("matches") == 0)
        .select("row.*")
    )


def min_substring_edit_distance(pattern: Sequence[int], text: Iterable[int]) -> int:
    """Return the minimum edit distance from `pattern` to any substring of `text` (Myers, 1999).

    Each distance matrix column is stored as two bitmasks: positive and negative vertical deltas.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


@dataclass(frozen=True)
class _BenchmarkItem:
    id: int | None
    words: np.ndarray
    budget: int


class _SegmentIndex:
    """Inverted index of one benchmark block, from segment length and hash to (item, offset)."""

    def __init__(
        self, block: Sequence[tuple[int | None, str]], config: MatchConfig
    ) -> None:
        words = Words.normalized(pa.array([text for _, text in block], pa.string()))
        hashes = words.hashes()
        hasher = RollingHasher(hashes)
        self._items: list[_BenchmarkItem] = []
        self._pieces: dict[int, dict[int, list[tuple[int, int]]]] = {}
        self._may_be_piece = np.zeros(1 << _FILTER_BITS, bool)
        for (item_id, _), start, count in zip(block, words.bounds, words.counts):
            if count >= config.min_words:
                max_edits = int(round(config.edit_rate * count, 9))
                bounds = np.arange(max_edits + 2) * count // (max_edits + 1)
                self._add_pieces(
                    bounds, hasher.between(start + bounds[:-1], start + bounds[1:])
                )
                self._items.append(
                    _BenchmarkItem(item_id, hashes[start : start + count], max_edits)
                )

    def _add_pieces(self, bounds: np.ndarray, keys: np.ndarray) -> None:
        self._may_be_piece[keys >> 64 - _FILTER_BITS] = True
        for offset, length, key in zip(
            bounds.tolist(), np.diff(bounds).tolist(), keys.tolist()
        ):
            postings = self._pieces.setdefault(length, {}).setdefault(key, [])
            postings.append((len(self._items), offset))

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the items found in each text, with their minimum edit distances."""
        results: list[list[tuple[int | None, int]]] = [[] for _ in range(len(texts))]
        for row_slice in chunks(texts):
            words = Words.normalized(texts[row_slice])
            hashes = words.hashes()
            for (text_idx, item_idx), candidate_starts in self._hits(
                words, hashes
            ).items():
                item = self._items[item_idx]
                text_hashes = hashes[
                    words.bounds[text_idx] : words.bounds[text_idx + 1]
                ]
                edits = min(
                    min_substring_edit_distance(
                        item.words.tolist(), text_hashes[start:end].tolist()
                    )
                    for start, end in _candidate_spans(candidate_starts, item)
                )
                if edits <= item.budget:
                    results[row_slice.start + text_idx].append((item.id, edits))
        return pa.array(results, _MATCHES_ARROW_TYPE)

    def _hits(
        self, words: Words, hashes: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Map (text index, item index) to the start word offsets implied by segment matches."""
        hasher = RollingHasher(hashes)
        hits = defaultdict(set)
        for length, segments in self._pieces.items():
            keys = hasher.sliding(length)
            candidates = np.flatnonzero(
                self._may_be_piece[(keys >> 64 - _FILTER_BITS).view(np.int64)]
            )
            text_indexes = words.text_of(candidates)
            positions = candidates - words.bounds[text_indexes]
            for key, text_idx, position in zip(
                keys[candidates].tolist(), text_indexes.tolist(), positions.tolist()
            ):
                for item_idx, offset in segments.get(key, ()):
                    hits[text_idx, item_idx].add(position - offset)
        return hits


def _candidate_spans(
    candidate_starts: set[int], item: _BenchmarkItem
) -> list[list[int]]:
    """Return disjoint word spans covering every match that starts near a candidate position."""
    spans: list[list[int]] = []
    for position in sorted(candidate_starts):
        start = max(position - item.budget, 0)
        end = position + len(item.words) + item.budget
        if spans and start <= spans[-1][1]:
            spans[-1][1] = end
        else:
            spans.append([start, end])
    return spans


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[tuple[int | None, str]]]:
    items_df = benchmark.select("item_id", "text").dropna(subset="text")
    block, size = [], 0
    for item_id, text in items_df.toLocalIterator():
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text) + 1
    if block:
        yield block


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    def match_block(block: Sequence[tuple[int | None, str]]) -> Column:
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _SegmentIndex(block, config)
        )
        text = sanitize_utf8("row.text")
        return map_column(
            text, lambda texts: broadcast_index.value.matches(texts), _MATCHES_TYPE
        )

    df = with_row_struct(docs, matches=F.array().cast(_MATCHES_TYPE))
    for block_idx, block in enumerate(
        _iter_benchmark_blocks(benchmark, config.block_chars)
    ):
        # Materialize between blocks so that a task never needs more than one broadcast index.
        df = materialize(df) if block_idx else df
        df = df.withColumn("matches", F.concat("matches", match_block(block)))
    return df
