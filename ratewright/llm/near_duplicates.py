"""Near-duplicate detection using b-bit MinHash and a multi-index Hamming join.

Exact duplicates are collapsed into one node. The Hamming join clusters nodes with similar
signatures into candidate groups, within which edges are verified against the full shingle sets.
Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.llm.components import connected_components
from ratewright.llm.hamming import HammingJoin
from ratewright.llm.linking import Comparison, Linker
from ratewright.llm.runtime import (
    Batches,
    with_row_struct,
    map_batches,
    map_column,
    materialize,
    materialize_and_cleanup,
)
from ratewright.llm.words import (
    RollingHasher,
    Words,
    chunks,
    to_binary_array,
    splitmix64,
    concat_ranges,
)
from ratewright.operators.relational import get_last_n_per_key, lookup_join

_SYMBOL, _SYMBOL_BITS = "<u2", 16
_BLOCK_SHINGLES = 1 << 17


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    A text's shingles are its distinct n-grams of `shingle_words` words, after ASCII lowercasing; a
    shorter text is one shingle. Texts match if their Jaccard similarity is at least `threshold`. A
    pair exactly at the threshold falls outside the signature radius with probability `miss_rate`,
    and more similar pairs far less often. A task compares up to twice `block_rows` texts at a time.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    permutations: int = 192
    miss_rate: float = 1e-5
    block_rows: int = 1024

    def radius(self) -> int:
        """Return the smallest Hamming radius, in signature symbols, that satisfies `miss_rate`."""
        n = self.permutations
        p_diff = (1 - self.threshold) * (1 - 2.0**-_SYMBOL_BITS)
        tail_prob = 1.0
        for radius in range(n):
            tail_prob -= (
                math.comb(n, radius) * p_diff**radius * (1 - p_diff) ** (n - radius)
            )
            if tail_prob <= self.miss_rate:
                return radius
        return n

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = Words.split(pc.ascii_lower(texts))
        width = np.minimum(words.counts, self.shingle_words)
        counts = np.where(width > 0, words.counts - width + 1, 0)
        starts = concat_ranges(words.bounds[:-1], counts)
        hashes = splitmix64(
            RollingHasher(words.hashes()).between(
                starts, starts + np.repeat(width, counts)
            )
        )
        return [
            _sorted_unique(part) for part in np.split(hashes, np.cumsum(counts)[:-1])
        ]

    def signatures(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute MinHash signatures with 16 bits per permutation. Empty sets get all zeros."""
        sizes = np.array([len(shingles) for shingles in sets])
        offsets = (np.cumsum(sizes) - sizes)[sizes > 0]
        values = np.concatenate(sets).astype(np.uint32) | 1
        factors = splitmix64(np.arange(self.permutations)).astype(np.uint32) | 1
        min_hashes = np.stack(
            [np.minimum.reduceat(values * factor, offsets) for factor in factors]
        )
        signatures = np.zeros((len(sets), self.permutations), _SYMBOL)
        signatures[sizes > 0] = (splitmix64(min_hashes) >> 64 - _SYMBOL_BITS).T
        return signatures

    def compare(self, payloads: Sequence[bytes]) -> Comparison:
        """Build a Jaccard comparator using bitmaps of the shingles found in at least two sets."""
        sizes = np.array([len(payload) // 8 for payload in payloads])
        shingles = np.frombuffer(b"".join(payloads), np.uint64)
        _, shingle_ids, doc_freq = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_shared = doc_freq > 1
        rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared[shingle_ids]]
        bit_idx = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
        bitmaps = np.zeros((len(sizes), is_shared.sum() // 64 + 1), np.uint64)
        np.add.at(
            bitmaps,
            (rows, bit_idx >> 6),
            np.uint64(1) << (bit_idx & 63).astype(np.uint64),
        )
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator().as_integer_ratio()
        )

        def is_similar(idx: int, candidates: np.ndarray) -> np.ndarray:
            overlap = np.bitwise_count(bitmaps[candidates] & bitmaps[idx]).sum(
                axis=1, dtype=np.int64
            )
            return denominator * overlap >= numerator * (
                sizes[candidates] + sizes[idx] - overlap
            )

        return is_similar


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    `component_id` is the smallest id in the connected component, and that document is kept. Texts
    that are null or have no words match nothing. Rows with a null id also match nothing; they get
    a null component and are kept. Duplicate rows get the same result, and empty input gives empty
    output. Texts are never truncated.
    """
    sketches = materialize(_compute_sketches(docs, config))
    groups = materialize_and_cleanup(
        docs.sparkSession, lambda: _find_duplicate_groups(docs, sketches, config)
    )
    component = F.coalesce("component_id", "doc_id")
    return lookup_join(sketches, groups, ["digest"]).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `near_duplicate_groups` keeps, deduplicated to one row per group."""
    groups = materialize_and_cleanup(
        docs.sparkSession,
        lambda: _find_duplicate_groups(
            docs, materialize(_compute_sketches(docs, config)), config
        ),
    )
    joined = lookup_join(
        with_row_struct(docs, digest=_text_digest()), groups, ["digest"]
    )
    unmatched = joined.filter(F.col("group").isNull())
    canonical = joined.filter(F.col("row.doc_id") == F.col("component_id"))
    return unmatched.union(get_last_n_per_key(canonical, ["group"], ["digest"])).select(
        "row.*"
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _text_digest() -> Column:
    return F.when(
        F.col("doc_id").isNotNull(), F.unhex(F.sha2("text", 256)).substr(1, 16)
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in chunks(batch["text"], 1 << 19):
                shingle_sets = config.shingle_sets(batch["text"][chunk])
                signatures = config.signatures(shingle_sets)
                offsets = signatures.strides[0] * np.arange(len(shingle_sets) + 1)
                yield (
                    batch[chunk]
                    .drop_columns("text")
                    .append_column(
                        "n_shingles", pa.array(map(len, shingle_sets), pa.int64())
                    )
                    .append_column("signature", to_binary_array(signatures, offsets))
                )

    texts = docs.select(
        F.col("doc_id").cast("long"), _text_digest().alias("digest"), "text"
    )
    schema = "doc_id long, digest binary, n_shingles long, signature binary"
    return map_batches(texts, sketch_batches, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _find_duplicate_groups(
    docs: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return `digest`, `group` and `component_id` for each text with an exact or near duplicate."""
    nodes = materialize(
        sketches.filter(F.col("digest").isNotNull() & (F.col("n_shingles") > 0))
        .groupBy("digest", "n_shingles", "signature")
        .agg(
            F.min("row").alias("node"),
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("n"),
        )
    )
    length = config.permutations
    radius = config.radius()
    hamming_join = HammingJoin(
        length, radius, block_rows=config.block_rows, symbol=_SYMBOL
    )
    candidates = materialize(
        nodes.drop("signature", "n").join(
            connected_components(hamming_join.links(nodes)), "node"
        )
    )
    components = connected_components(_verify_candidate_edges(docs, candidates, config))

    grouped = materialize(
        nodes.join(components, "node", "left")
        .filter(F.col("component").isNotNull() | (F.col("n") > 1))
        .select("digest", "doc_id", F.coalesce("component", "node").alias("group"))
    )
    canonical_ids = materialize(
        grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    )
    return lookup_join(grouped.drop("doc_id"), canonical_ids, ["group"])


def _verify_candidate_edges(
    docs: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def serialize_shingles(texts: pa.Array) -> pa.Array:
        sets = (
            hashes
            for chunk in chunks(texts)
            for hashes in config.shingle_sets(texts[chunk])
        )
        return pa.array([shingles.tobytes() for shingles in sets], pa.binary())

    join_keys = ["doc_id", "digest"]
    texts = docs.select("doc_id", _text_digest().alias("digest"), "text")
    candidate_texts = lookup_join(
        texts, candidates.select(*join_keys, "node"), join_keys, "inner"
    )
    payloads = materialize(
        get_last_n_per_key(candidate_texts, ["node"], ["doc_id"]).select(
            "node", map_column("text", serialize_shingles, "binary").alias("payload")
        )
    )
    load = F.greatest(
        F.col("n_shingles") / _BLOCK_SHINGLES, F.lit(1 / config.block_rows)
    )
    members = candidates.select(
        F.col("component").alias("group"), "node", load.alias("load")
    )
    return Linker(payloads, config.compare).links(members)
