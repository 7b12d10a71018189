"""Passage-level deduplication that keeps the first occurrence in the corpus.

The corpus is read in three passes. The first assigns each word window an anchor by recompression
and shuffles to find duplicate anchors. The second verifies only those candidate windows, using
96-bit fingerprints of their words, and shuffles to find every occurrence after the first. The third
removes those windows from the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.llm.parcels import (
    PACKED_ENTRIES_SCHEMA,
    PackedShuffle,
    DuplicateKeyFinder,
    build_entries,
    hash_fields,
    same_as_previous,
)
from ratewright.llm.recompression import select_anchors
from ratewright.llm.runtime import (
    Batches,
    map_batches,
    materialize,
    materialize_and_cleanup,
)
from ratewright.llm.words import RollingHasher, Words, chunks, concat_ranges

# Documents are keyed by id and text hash, to distinguish different texts that share an id.
_DOCUMENT_KEY = ["doc_id", "variant"]
# A range of `count` consecutive windows in a document, beginning at word `start`.
_WINDOW_FIELDS = [("doc_id", "i8"), ("variant", "i4"), ("start", "i4"), ("count", "i4")]

_SHARED_ANCHOR_FINDER = DuplicateKeyFinder([("key", "u8")], _WINDOW_FIELDS)
_DUPLICATE_WINDOW_FINDER = DuplicateKeyFinder(
    [("key", "u8"), ("check", "u4")], _WINDOW_FIELDS, later_only=True
)

_CHECK_HASH_BASE = 0xD1342543DE82EF95
_BYTES_PER_ANCHOR = 24
_WINDOWS_PER_BATCH = 1 << 17


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Return `doc_id`, deduplicated `text`, `n_words`, `n_removed` and `removed` for each row.

    A word is removed if it is part of a sequence of `window` words that also starts earlier, either
    in a document with a smaller id or in the same document. All windows are compared against the
    original input. `removed` lists the removed spans as word positions [`start`, `end`). Other
    whitespace is preserved.

    Null text is treated as empty, and text shorter than a window is unchanged. Rows with a null id
    are unchanged and do not affect other rows. Duplicate rows count as one document and get the same
    result, while different texts with the same id are ordered by hash. Empty input gives empty
    output, and long texts are never truncated.
    """
    texts_df = docs.select(
        F.col("doc_id").cast("long"), F.hash("text").alias("variant"), "text"
    )
    duplicates_df = materialize_and_cleanup(
        docs.sparkSession, lambda: _find_duplicate_windows(texts_df, window)
    )
    deduped_df = map_batches(
        texts_df.join(duplicates_df.hint("shuffle_hash"), _DOCUMENT_KEY, "left"),
        partial(_remove_windows, window=window),
        "doc_id long, text string, n_words long, starts array<long>, ends array<long>",
    )
    removed = F.arrays_zip(F.col("starts").alias("start"), F.col("ends").alias("end"))
    n_removed = F.aggregate(
        removed, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return deduped_df.withColumns({"n_removed": n_removed, "removed": removed}).drop(
        "starts", "ends"
    )


def _find_duplicate_windows(texts_df: DataFrame, window: int) -> DataFrame:
    texts_df = texts_df.filter(F.col("doc_id").isNotNull())
    total_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    entries_fn = partial(_anchor_entries, window=window)
    candidates_df = materialize(
        _find_repeated_ranges(
            _SHARED_ANCHOR_FINDER,
            texts_df,
            entries_fn,
            total_bytes // _BYTES_PER_ANCHOR,
        )
    )

    num_windows = (
        candidates_df.select(F.explode("counts").alias("n")).agg(F.sum("n")).first()[0]
        or 0
    )
    candidate_texts_df = texts_df.join(
        candidates_df.hint("shuffle_hash"), _DOCUMENT_KEY
    )
    return _find_repeated_ranges(
        _DUPLICATE_WINDOW_FINDER,
        candidate_texts_df,
        partial(_window_entries, window=window),
        num_windows,
    )


def _find_repeated_ranges(
    finder: DuplicateKeyFinder,
    df: DataFrame,
    entries_fn: Callable[[Batches], Iterator[np.ndarray]],
    expected_entries: int,
) -> DataFrame:
    """Return the windows selected by `finder` as range `starts` and `counts` per document."""
    doc_shuffle = PackedShuffle.sized(
        df.sparkSession, np.dtype(_WINDOW_FIELDS), expected_entries
    )

    def pack_by_document(duplicates: np.ndarray) -> pa.RecordBatch:
        locations = build_entries(
            doc_shuffle.layout, **{name: duplicates[name] for name, _ in _WINDOW_FIELDS}
        )
        return doc_shuffle.pack(locations, hash_fields(locations, _DOCUMENT_KEY))

    packed_df = finder.find(
        df,
        _DOCUMENT_KEY,
        entries_fn,
        expected_entries,
        pack_by_document,
        PACKED_ENTRIES_SCHEMA,
    )
    schema = "doc_id long, variant int, starts array<int>, counts array<int>"
    return doc_shuffle.deliver(packed_df, _ranges_by_document, schema)


def _ranges_by_document(places: np.ndarray) -> pa.RecordBatch:
    places = places.take(
        np.lexsort([places[name] for name in ("start", "variant", "doc_id")])
    )
    is_new_document = ~same_as_previous(places, _DOCUMENT_KEY)
    starts = (np.cumsum(is_new_document) << 32) + places["start"]
    first_indices, ends = _merge_ranges(starts, starts + places["count"])
    offsets = np.append(
        np.flatnonzero(is_new_document[first_indices]), len(first_indices)
    )
    counts = (ends - starts[first_indices]).astype(np.int32)
    return pa.record_batch(
        {
            **{name: places[name][is_new_document] for name in _DOCUMENT_KEY},
            "starts": pa.ListArray.from_arrays(offsets, places["start"][first_indices]),
            "counts": pa.ListArray.from_arrays(offsets, counts),
        }
    )


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent sorted ranges and return each group's first index and end."""
    running_max_end = np.maximum.accumulate(ends)
    first_indices = np.flatnonzero(starts > np.r_[-1, running_max_end[:-1]])
    return first_indices, np.maximum.reduceat(ends, first_indices)


def _iter_word_chunks(batches: Batches) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for row_slice in chunks(batch["text"], 1 << 19):
            yield batch[row_slice], Words.split(batch["text"][row_slice])


def _window_locations(
    docs: pa.RecordBatch, words: Words, starts: np.ndarray
) -> dict[str, np.ndarray]:
    doc_indices = words.text_of(starts)
    doc_keys = {name: docs[name].to_numpy()[doc_indices] for name in _DOCUMENT_KEY}
    return {**doc_keys, "start": starts - words.bounds[doc_indices]}


def _chunk_window_ranges(
    docs: pa.RecordBatch, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranges joined to the documents, with starts relative to the chunk's first word."""
    ranges_per_doc = docs["starts"].value_lengths().fill_null(0).to_numpy()
    starts = docs["starts"].flatten().to_numpy() + np.repeat(
        words.bounds[:-1], ranges_per_doc
    )
    return starts, docs["counts"].flatten().to_numpy()


def _anchor_entries(batches: Batches, window: int) -> Iterator[np.ndarray]:
    for docs, words in _iter_word_chunks(batches):
        hashes = words.hashes()
        window_starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - window + 1, 0)
        )
        # An anchor depends only on its own window, so long texts can be processed in batches.
        for offset in range(0, len(window_starts), _WINDOWS_PER_BATCH):
            starts = window_starts[offset : offset + _WINDOWS_PER_BATCH]
            batch_hashes = hashes[starts[0] : starts[-1] + window]
            keys, first_starts, counts = select_anchors(
                batch_hashes, starts - starts[0], window
            )
            locations = _window_locations(docs, words, first_starts + starts[0])
            yield build_entries(
                _SHARED_ANCHOR_FINDER.layout, key=keys, count=counts, **locations
            )


def _window_entries(batches: Batches, window: int) -> Iterator[np.ndarray]:
    for docs, words in _iter_word_chunks(batches):
        hashes = words.hashes()
        starts = concat_ranges(*_chunk_window_ranges(docs, words))
        yield build_entries(
            _DUPLICATE_WINDOW_FINDER.layout,
            key=RollingHasher(hashes).between(starts, starts + window),
            check=RollingHasher(hashes, _CHECK_HASH_BASE).between(
                starts, starts + window
            )
            >> 32,
            count=1,
            **_window_locations(docs, words, starts),
        )


def _remove_windows(batches: Batches, window: int) -> Batches:
    for docs, words in _iter_word_chunks(batches):
        starts, counts = _chunk_window_ranges(docs, words)
        # Offset by the document index so that spans from adjacent documents are never merged.
        doc_indices = words.text_of(starts)
        first_indices, ends = _merge_ranges(
            starts + doc_indices, starts + doc_indices + counts + window - 1
        )
        starts = starts[first_indices]
        ends = ends - doc_indices[first_indices]
        doc_indices = doc_indices[first_indices]
        offsets = np.searchsorted(doc_indices, np.arange(len(docs) + 1))
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "text": words.without(starts, ends),
                "n_words": words.counts,
                "starts": pa.ListArray.from_arrays(
                    offsets, starts - words.bounds[doc_indices]
                ),
                "ends": pa.ListArray.from_arrays(
                    offsets, ends - words.bounds[doc_indices]
                ),
            }
        )
