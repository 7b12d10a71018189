"""Write and read token ids in training order, as fixed-stride binary shards.

Documents are tokenized, concatenated in hash order and split into fixed-length sequences. A keyed
permutation assigns each sequence a global slot, and each range of slots becomes one file.
A trainer reads the files sequentially and can resume at any slot with a single seek.
"""

from __future__ import annotations

import json
import math
import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.llm.feistel import Permutation
from ratewright.llm.ordering import with_running_total
from ratewright.llm.runtime import (
    Batches,
    append,
    map_batches,
    map_logical_partitions,
    materialize,
    materialize_and_cleanup,
)
from ratewright.llm.tokenizer import Tokenizer
from ratewright.llm.words import chunks, to_binary_array, flatten_bytes, concat_ranges
from ratewright.sources.folders import Folder, scratch_scope

MANIFEST_FILE = "manifest.json"

_SEGMENT_SCHEMA = "shard int, slot long, offset int, doc_id long, tokens binary"
_INDEX_SCHEMA = (
    "slot long, shard int, byte_offset long, n_tokens long, tokens_crc32 long, "
    "doc_ids array<long>, doc_offsets array<int>"
)


@dataclass(frozen=True)
class ShardLayout:
    """The metadata needed to read a set of shards, saved as their manifest."""

    tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_of_text: int
    seed: int

    @property
    def sequences(self) -> int:
        """The number of sequences, one per slot."""
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        """The number of shard files."""
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    def slots(self, shard: int) -> range:
        """Return the range of slots stored in a shard."""
        first_slot = shard * self.shard_sequences
        return range(first_slot, min(first_slot + self.shard_sequences, self.sequences))


def shard_name(shard: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard:07d}.bin"


def write_training_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    seed: int = 0,
    waves: int = 3,
) -> DataFrame:
    """Write shards, their index and finally the manifest to an empty folder. Return the index.

    The index has one row per sequence: its `slot`, `shard`, `byte_offset`, `n_tokens` and
    `tokens_crc32`, plus the `doc_ids` it contains and their starting `doc_offsets`. The output
    depends on the rows and the seed, not on the input partitioning. Each task holds one shard in
    memory. Shards are written in up to `waves` passes, each of which shuffles only its own tokens.

    Every document ends in `end_of_text`, which also pads the one incomplete sequence. Null and
    empty texts are skipped, and long ones span multiple sequences. Ids may be null. Duplicate rows
    are all written, at independent positions. Empty input gives no shards and an empty index.
    """
    spark = docs.sparkSession
    if Folder(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    Folder(spark, folder).create("index")

    with scratch_scope(spark):
        stream = materialize_and_cleanup(
            spark, lambda: _build_token_stream(docs, tokenizer, seed)
        )
        total_tokens = stream.agg(F.sum("n_tokens")).first()[0] or 0
        dtype = tokenizer.dtype.str
        end_of_text = tokenizer.end_of_text
        layout = ShardLayout(
            total_tokens, sequence_length, shard_sequences, dtype, end_of_text, seed
        )
        shards_per_wave = max(1, math.ceil(layout.shards / waves))
        for first_shard in range(0, layout.shards, shards_per_wave):
            shards = range(
                first_shard, min(first_shard + shards_per_wave, layout.shards)
            )
            append(
                _write_and_index_shards(stream, layout, shards, folder),
                f"{folder}/index",
            )

    _write_atomically(
        folder, MANIFEST_FILE, json.dumps(asdict(layout), indent=2).encode()
    )
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield the sequences in training order, starting at `first_slot`."""
    fs, root = _resolve_file_system(folder)
    with fs.open_input_stream(f"{root}/{MANIFEST_FILE}") as manifest:
        layout = ShardLayout(**json.loads(manifest.read()))
    for shard in range(first_slot // layout.shard_sequences, layout.shards):
        slots = layout.slots(shard)
        with fs.open_input_file(f"{root}/{shard_name(shard)}") as file:
            for slot in range(max(first_slot, slots.start), slots.stop):
                data = file.read_at(layout.stride, (slot - slots.start) * layout.stride)
                yield np.frombuffer(data, layout.dtype)


def _build_token_stream(docs: DataFrame, tokenizer: Tokenizer, seed: int) -> DataFrame:
    """Return each document's `tokens` and its token offset in the stream (`before`)."""

    def tokenize(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in chunks(batch["text"], 12 << 20):
                tokens = tokenizer.encode_documents(batch["text"][chunk])
                yield batch[chunk].drop_columns("text").append_column("tokens", tokens)

    content_hash = F.xxhash64(F.lit(seed), "doc_id", "text").alias("content")
    texts = docs.filter(F.col("text") != "").select(
        F.col("doc_id").cast("long"), content_hash, "text"
    )
    n_tokens = (F.length("tokens") / tokenizer.dtype.itemsize).cast("long")
    encoded = materialize(
        map_batches(
            texts, tokenize, "doc_id long, content long, tokens binary"
        ).withColumns({"n_tokens": n_tokens, "row": F.monotonically_increasing_id()})
    )

    # Salt the sort key with each duplicate's ordinal so duplicates are not adjacent in a sequence.
    sizes = encoded.select(
        "row", "doc_id", "content", "n_tokens", F.lit(1).alias("one")
    )
    sort_keys = with_running_total(
        sizes, "one", ["doc_id", "row"], by=["content"]
    ).select(
        "row", "content", "n_tokens", F.xxhash64("content", "before").alias("draw")
    )
    offsets = with_running_total(sort_keys, "n_tokens", ["draw", "content"]).select(
        "row", "before"
    )
    with_offsets = encoded.join(offsets.hint("shuffle_hash"), "row")
    return with_offsets.select("doc_id", "before", "n_tokens", "tokens")


def _write_and_index_shards(
    stream: DataFrame, layout: ShardLayout, shards: range, folder: str
) -> DataFrame:
    """Return the index rows for `shards`. Evaluating them writes the files as a side effect."""
    segments = map_batches(
        stream, partial(_pieces, layout=layout, shards=shards), _SEGMENT_SCHEMA
    )
    write = partial(_write_shard, layout=layout, folder=folder)
    return map_logical_partitions(segments, "shard", len(shards), write, _INDEX_SCHEMA)


def _pieces(batches: Batches, layout: ShardLayout, shards: range) -> Batches:
    """Split documents at sequence boundaries and yield the segments that belong to `shards`."""
    seq_len = layout.sequence_length
    token_bytes = np.dtype(layout.dtype).itemsize
    permutation = Permutation(layout.sequences, layout.seed)
    for batch in batches:
        doc_starts = batch["before"].to_numpy()
        first_seq = doc_starts // seq_len
        last_seq = (doc_starts + batch["n_tokens"].to_numpy() - 1) // seq_len
        doc_idx = np.repeat(np.arange(len(batch)), last_seq - first_seq + 1)
        seq_idx = concat_ranges(first_seq, last_seq - first_seq + 1)
        segment_starts = np.maximum(seq_idx * seq_len, doc_starts[doc_idx])

        data, offsets = flatten_bytes(batch["tokens"])
        split_offsets = np.append(
            offsets[doc_idx] + token_bytes * (segment_starts - doc_starts[doc_idx]),
            len(data),
        )
        slot = permutation(seq_idx)
        shard = (slot // layout.shard_sequences).astype(np.int32)
        segments = {
            "shard": shard,
            "slot": slot,
            "offset": (segment_starts % seq_len).astype(np.int32),
            "doc_id": batch["doc_id"].take(doc_idx),
            "tokens": to_binary_array(data, split_offsets),
        }
        yield pa.record_batch(segments).filter(
            (shard >= shards.start) & (shard < shards.stop)
        )


def _write_shard(batches: Batches, layout: ShardLayout, folder: str) -> Batches:
    """Assemble a single shard from its segments, write its file and yield its index rows."""
    sort_keys = [("slot", "ascending"), ("offset", "ascending")]
    segments = pa.concat_batches(list(batches)).sort_by(sort_keys)
    shard = segments["shard"][0].as_py()
    slots = np.array(layout.slots(shard))
    bounds = np.searchsorted(
        segments["slot"].to_numpy(), np.append(slots, slots[-1] + 1)
    )
    data, offsets = flatten_bytes(segments["tokens"])
    n_tokens = np.diff(offsets[bounds]) // np.dtype(layout.dtype).itemsize

    sequences = np.full(
        (len(slots), layout.sequence_length), layout.end_of_text, layout.dtype
    )
    sequences[np.arange(layout.sequence_length) < n_tokens[:, None]] = data.view(
        layout.dtype
    )
    _write_atomically(folder, shard_name(shard), sequences.data)
    yield pa.record_batch(
        {
            "slot": slots,
            "shard": np.full(len(slots), shard, np.int32),
            "byte_offset": np.arange(len(slots)) * layout.stride,
            "n_tokens": n_tokens,
            "tokens_crc32": [zlib.crc32(sequence) for sequence in sequences],
            "doc_ids": pa.ListArray.from_arrays(bounds, segments["doc_id"]),
            "doc_offsets": pa.ListArray.from_arrays(bounds, segments["offset"]),
        }
    )


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    if urlparse(folder).scheme:
        return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    return LocalFileSystem(), os.path.abspath(folder)


def _write_atomically(folder: str, name: str, content: bytes | memoryview) -> None:
    """Write a file atomically via a temporary file. A retried task rewrites the same bytes."""
    fs, root = _resolve_file_system(folder)
    temp_path = f"{root}/.{name}-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as file:
        file.write(content)
    fs.move(temp_path, f"{root}/{name}")
