"""Find duplicate keys across large numbers of small entries.

A corpus yields an index entry every few words. Spark's per-row overhead would exceed the data, so
each task packs its entries for a logical partition (`route`) into one binary value (`parcel`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratewright.llm.runtime import (
    Batches,
    map_batches,
    map_logical_partitions,
    shuffle_partitions,
)
from ratewright.llm.words import splitmix64

PACKED_ENTRIES_SCHEMA = "route int, parcel binary"

_ENTRIES_PER_TASK = 1 << 19

EntryReducer = Callable[[np.ndarray], pa.RecordBatch]


def build_entries(layout: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from the given fields, zero-filling the rest."""
    entries = np.zeros(len(next(iter(fields.values()))), layout)
    for name, values in fields.items():
        entries[name] = values
    return entries


def hash_fields(entries: np.ndarray, names: Sequence[str]) -> np.ndarray:
    """Compute a 64-bit hash of the named fields for each entry."""
    hashes = np.zeros(len(entries), np.uint64)
    for name in names:
        hashes = splitmix64(hashes + entries[name].astype(np.uint64))
    return hashes


def same_as_previous(entries: np.ndarray, names: Sequence[str]) -> np.ndarray:
    """Return a mask of the entries that equal the previous entry in the named fields."""
    mask = np.zeros(len(entries), bool)
    mask[1:] = np.logical_and.reduce(
        [entries[name][1:] == entries[name][:-1] for name in names]
    )
    return mask


@dataclass(frozen=True)
class PackedShuffle:
    """Shuffles packed entries of NumPy dtype `layout` into `routes` logical partitions."""

    layout: np.dtype
    routes: int

    @classmethod
    def sized(
        cls, spark: SparkSession, layout: np.dtype, expected_entries: int
    ) -> PackedShuffle:
        """Create a shuffle sized for `expected_entries`, so that each partition fits in a task."""
        return cls(
            layout,
            max(shuffle_partitions(spark), expected_entries // _ENTRIES_PER_TASK),
        )

    def pack(self, entries: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
        """Hash-partition the entries and serialize each partition as one binary value."""
        partition_ids = (hashes % np.uint64(self.routes)).astype(
            np.min_scalar_type(self.routes)
        )
        order = np.argsort(partition_ids, kind="stable")
        unique_ids, offsets = np.unique(partition_ids[order], return_index=True)
        byte_matrix = (
            entries.take(order).view(np.uint8).reshape(-1, self.layout.itemsize)
        )
        # Transpose the bytes so the zero high bytes of small values are adjacent and compress well.
        payloads = [rows.T.tobytes() for rows in np.split(byte_matrix, offsets)[1:]]
        columns = [
            pa.array(unique_ids.astype(np.int32)),
            pa.array(payloads, pa.binary()),
        ]
        return pa.record_batch(columns, ["route", "parcel"])

    def deliver(
        self, packed_df: DataFrame, reducer: EntryReducer, schema: str
    ) -> DataFrame:
        """Shuffle the packed entries and call `reducer` with all entries of each partition."""

        def reduce_partition(batches: Batches) -> Batches:
            parts = [
                self._open(p.as_buffer()) for batch in batches for p in batch["parcel"]
            ]
            yield reducer(_concat_entries(parts))

        return map_logical_partitions(
            packed_df, "route", self.routes, reduce_partition, schema
        )

    def _open(self, payload: pa.Buffer) -> np.ndarray:
        byte_matrix = (
            np.frombuffer(payload, np.uint8).reshape(self.layout.itemsize, -1).T
        )
        return byte_matrix.flatten().view(self.layout)


@dataclass(frozen=True)
class DuplicateKeyFinder:
    """Finds entries whose `key` occurs at more than one location (`place`).

    Both are lists of NumPy fields, and the first key field must be a hash. With `later_only`, the
    first location of each key is excluded.
    """

    key: Sequence[tuple[str, str]]
    place: Sequence[tuple[str, str]]
    later_only: bool = False

    @property
    def layout(self) -> np.dtype:
        """The structured dtype required for input entries."""
        return np.dtype([*self.key, *self.place, ("repeat", "?")])

    def find(
        self,
        df: DataFrame,
        id_cols: Sequence[str],
        mapper: Callable[[Batches], Iterable[np.ndarray]],
        expected_entries: int,
        reducer: EntryReducer,
        schema: str,
    ) -> DataFrame:
        """Generate entries from `df` with `mapper` and pass the duplicates to `reducer`.

        Duplicates within a task are flagged before the shuffle. Only the first is partitioned by
        key; the rest are salted so that a hot key cannot skew a partition. Input partitions are
        sorted by `id_cols` to keep the partitioning deterministic across task retries.
        """
        shuffle = PackedShuffle.sized(df.sparkSession, self.layout, expected_entries)

        def pack_entries(batches: Batches) -> Batches:
            for entries in _rebatch_entries(mapper(batches)):
                repeat_idx = self._mark(entries)
                hashes = hash_fields(entries, _field_names(self.key))
                hashes[repeat_idx] += hash_fields(
                    entries.take(repeat_idx), _field_names(self.place)
                )
                yield shuffle.pack(entries, hashes)

        def reduce_duplicates(entries: np.ndarray) -> pa.RecordBatch:
            self._mark(entries)
            return reducer(entries.compress(entries["repeat"]))

        packed_df = map_batches(
            df.sortWithinPartitions(*id_cols), pack_entries, PACKED_ENTRIES_SCHEMA
        )
        return shuffle.deliver(packed_df, reduce_duplicates, schema)

    def _mark(self, entries: np.ndarray) -> np.ndarray:
        """Set `repeat` on this batch's duplicates. Return indexes of all but each key's first."""
        key_fields = _field_names(self.key)
        location_fields = _field_names(self.place)
        order = np.argsort(entries[key_fields[0]])
        same_hash = np.diff(entries[key_fields[0]][order]) == 0
        tied_idx = order[np.r_[same_hash, False] | np.r_[False, same_hash]]
        tied_idx = tied_idx[
            np.lexsort(
                [
                    entries[name][tied_idx]
                    for name in reversed(key_fields + location_fields)
                ]
            )
        ]

        sorted_entries = entries.take(tied_idx)
        same_key = same_as_previous(sorted_entries, key_fields)
        group_ids = np.cumsum(~same_key) - 1
        location_ids = np.cumsum(~same_as_previous(sorted_entries, location_fields))
        is_duplicate = location_ids > location_ids[~same_key][group_ids]
        if not self.later_only:
            is_duplicate = np.bincount(group_ids, is_duplicate)[group_ids] > 0
        entries["repeat"][tied_idx[is_duplicate]] = True
        return tied_idx[same_key]


def _field_names(fields: Sequence[tuple[str, str]]) -> list[str]:
    return [name for name, _ in fields]


def _concat_entries(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([part.view(np.uint8) for part in parts]).view(parts[0].dtype)


def _rebatch_entries(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for part in parts:
        buffer.append(part)
        count += len(part)
        if count >= _ENTRIES_PER_TASK:
            yield _concat_entries(buffer)
            buffer, count = [], 0
    if count:
        yield _concat_entries(buffer)
