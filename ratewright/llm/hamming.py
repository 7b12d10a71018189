"""Hamming-distance similarity join on signatures, using multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.llm.linking import Comparison, Linker
from ratewright.llm.parcels import DuplicateKeyFinder, build_entries
from ratewright.llm.runtime import Batches, materialize
from ratewright.llm.words import chunks, flatten_bytes, splitmix64

_SHARED_KEY_FINDER = DuplicateKeyFinder(key=[("key", "i8")], place=[("node", "i8")])


@dataclass(frozen=True)
class HammingJoin:
    """Connects all signatures of `length` symbols within Hamming distance `radius`.

    Signatures are split into enough chunks that `radius` mismatches leave at least one chunk with
    at most `chunk_errors`. Each way of masking that many symbols in a chunk yields an index key, so
    signatures within the radius are guaranteed to share a key. `symbol` is their NumPy dtype.
    """

    length: int
    radius: int
    chunk_errors: int = 1
    block_rows: int = 1024
    symbol: str = "u1"

    def kept_positions(self) -> list[list[int]]:
        """Return the symbol positions that make up each index's key."""
        num_chunks = self.radius // (self.chunk_errors + 1) + 1
        return [
            list(positions)
            for chunk in np.array_split(np.arange(self.length), num_chunks)
            for positions in combinations(
                chunk.tolist(), max(len(chunk) - self.chunk_errors, 0)
            )
        ]

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash a signature matrix into keys, with a row per index and a column per signature."""
        hashes = splitmix64(
            np.arange(self.length)[:, None] << 32 | np.ascontiguousarray(signatures.T)
        )
        return np.stack(
            [hashes[positions].sum(axis=0) for positions in self.kept_positions()]
        )

    def links(self, signatures: DataFrame) -> DataFrame:
        """Return edges that connect all `(node, signature)` rows within `radius` of each other."""
        payloads = signatures.select("node", F.col("signature").alias("payload"))
        members = self._buckets(signatures).withColumn(
            "load", F.lit(1 / self.block_rows)
        )
        return Linker(payloads, self._compare).links(members)

    def _buckets(self, signatures: DataFrame) -> DataFrame:
        """Group nodes that share an index key into candidate buckets.

        Near-duplicates share most of their keys, so keys with the same minimum node are merged into
        one bucket that lists each node once rather than once per key. A key belongs to one index,
        so even the hottest key is a small share of the join, which AQE splits further.
        """
        shared_keys = materialize(
            _SHARED_KEY_FINDER.find(
                signatures.select("node", "signature"),
                ["node"],
                self._entries,
                signatures.count() * len(self.kept_positions()),
                lambda entries: pa.record_batch(
                    {"key": entries["key"], "node": entries["node"]}
                ),
                "key long, node long",
            )
        )
        groups = materialize(
            shared_keys.groupBy("key").agg(F.min("node").alias("group"))
        )
        return materialize(
            shared_keys.join(groups, "key").select("group", "node").distinct()
        )

    def _entries(self, batches: Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            for row_slice in chunks(batch["signature"], 1 << 18):
                data, _ = flatten_bytes(batch["signature"][row_slice])
                keys = self.keys(data.view(self.symbol).reshape(-1, self.length))
                nodes = np.tile(batch["node"][row_slice].to_numpy(), len(keys))
                yield build_entries(
                    _SHARED_KEY_FINDER.layout,
                    key=keys.ravel().view(np.int64),
                    node=nodes,
                )

    def _compare(self, payloads: Sequence[bytes]) -> Comparison:
        signatures = np.frombuffer(b"".join(payloads), self.symbol).reshape(
            -1, self.length
        )

        def is_within_radius(
            query_idx: int, candidate_indexes: np.ndarray
        ) -> np.ndarray:
            mismatches = (
                signatures.take(candidate_indexes, axis=0) != signatures[query_idx]
            )
            return mismatches.view(np.uint8).sum(axis=1, dtype=np.uint16) <= self.radius

        return is_within_radius
