"""Exact top-k inner-product search by columnar branch and bound.

Queries and candidates are cut into blocks, and a task takes one block of each. It holds the
candidates dimension by dimension and adds up scores a few dimensions at a time. By Cauchy-Schwarz,
the unread dimensions can add no more than the product of the two remaining norms, so candidates
that cannot reach the k-th best known score are compacted away. Only a block's best are shuffled.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewright.llm.runtime import map_groups, materialize

_DIMENSIONS_PER_GROUP = 16
_INT64_INFO = np.iinfo(np.int64)
# Covers the rounding of the bounds, relative to the greatest possible score.
_FLOAT_TOLERANCE = 1e-12


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """`vec_id` and an integer `vector`, the floor of `scale` times each part of `embedding`.

    Rows take no part if the id or the embedding is null, or if a component is null or not finite.
    A component beyond the range of a long becomes the nearest long.
    """
    # NaN counts as greater than infinity.
    finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    vector = F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * scale)
    ).alias("vector")
    return embeddings.filter(F.col("vec_id").isNotNull() & finite).select(
        "vec_id", vector
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Each query's `k` highest inner products: `query_id`, `rank` from 1, `vec_id` and `score`.

    Both sides are as `quantize` returns them. A query never finds its own id, ties go to the
    smaller id, and with fewer than `k` candidates all are returned. A shorter vector, even an empty
    one, is filled up with zeros. A repeated query is answered once and a repeated candidate is
    ranked each time. A score beyond the range of a long counts as the nearest long. If either side
    has no rows, neither has the result.
    """
    queries = materialize(queries.select("vec_id", "vector").distinct())
    row = F.monotonically_increasing_id().alias("row")
    candidates = materialize(candidates.select("vec_id", "vector", row))
    across, down = (
        max(1, math.ceil(side.count() / block_rows)) for side in (queries, candidates)
    )

    query = F.xxhash64("vec_id", "vector")
    asking = queries.select(
        "vec_id",
        "vector",
        query.alias("query"),
        _explode_tile_ids(F.pmod(query, across), across, down),
    )
    first_tile = F.pmod(F.xxhash64("row"), down) * across
    offered = candidates.select(
        "vec_id", "vector", F.lit(None), _explode_tile_ids(first_tile, 1, across)
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k)

    schema = "query long, query_id long, vec_id long, score long"
    found = map_groups(asking.union(offered), "tile", search_tile, schema)
    order = Window.partitionBy("query", "query_id").orderBy(F.desc("score"), "vec_id")
    ranks = found.select(
        "query_id", F.row_number().over(order).alias("rank"), "vec_id", "score"
    )
    return ranks.filter(F.col("rank") <= k)


def _explode_tile_ids(first: Column, step: int, count: int) -> Column:
    return F.explode(F.sequence(first, first + step * (count - 1), F.lit(step))).alias(
        "tile"
    )


class ColumnarBlock:
    """Candidates in vertical layout, with the norm that remains after each group of dimensions."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids = ids
        self._columns = np.ascontiguousarray(vectors.T)
        self._remaining = _remaining_norms(self._columns)
        self._longest = self._remaining[0].max(initial=0)

    def best(
        self, query: np.ndarray, own_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the `k` best candidates, best first."""
        alive, scores = self.survivors(query, own_id, k)
        scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        # Unlike negation, the complement reverses the order of all longs, the least included.
        best = np.lexsort((self._ids[alive], ~scores))[:k]
        return self._ids[alive[best]], scores[best]

    def survivors(
        self, query: np.ndarray, own_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The candidates that no bound rules out of the best `k`, and their scores."""
        remaining = _remaining_norms(query)
        slack = _FLOAT_TOLERANCE * remaining[0] * self._longest
        # Rows under the query's own id stay in to the end, so that many more must be ranked.
        wanted = k + np.count_nonzero(self._ids == own_id)
        everyone = np.arange(len(self._ids))
        alive: np.ndarray | slice = slice(None)
        scores = np.zeros(len(everyone), query.dtype)
        to_beat = _INT64_INFO.min
        for step, first in enumerate(
            range(0, len(query), _DIMENSIONS_PER_GROUP), start=1
        ):
            now = slice(first, first + _DIMENSIONS_PER_GROUP)
            scores += query[now] @ self._columns[now][:, alive]
            if len(scores) <= wanted:
                continue
            leaders = everyone[alive][np.argpartition(scores, -wanted)[-wanted:]]
            to_beat = min(
                max(to_beat, (query @ self._columns[:, leaders]).min()), _INT64_INFO.max
            )
            if to_beat == _INT64_INFO.min:
                continue
            hopeful = (
                scores + remaining[step] * self._remaining[step][alive]
                >= to_beat - slack
            )
            # Gathering columns costs more than reading on, unless most of them are gone.
            if np.count_nonzero(hopeful) < len(everyone) / 4:
                alive = everyone[alive][hopeful]
                scores = scores[hopeful]
        others = self._ids[alive] != own_id
        return everyone[alive][others], scores[others]


def _remaining_norms(columns: np.ndarray) -> np.ndarray:
    """Along the first axis: the whole norm, the norm after each group of dimensions, and so 0."""
    mass = np.cumsum(np.square(columns[::-1].astype(np.float64)), axis=0)[::-1]
    return np.sqrt(
        np.concatenate([mass[::_DIMENSIONS_PER_GROUP], np.zeros_like(mass[:1])])
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """The vectors in the fastest type that holds all their partial inner products exactly."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    mass = np.square(matrix, dtype=np.float64).sum(axis=1).max()
    return matrix.astype(
        np.float64 if mass < 2**53 else np.int64 if mass < 2**62 else object
    )


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    ids = tile["vec_id"].to_numpy()
    vectors = _to_matrix(tile["vector"].combine_chunks())
    asks = tile["query"].is_valid().to_numpy()
    block = ColumnarBlock(ids[~asks], vectors[~asks])
    found = [np.empty((3, 0), np.int64)]
    for row in np.flatnonzero(asks):
        best, scores = block.best(vectors[row], ids[row], k)
        found.append(np.stack([np.full(len(best), row), best, scores]))
    rows, best, scores = np.concatenate(found, axis=1)
    return pa.table(
        {
            "query": tile["query"].take(rows),
            "query_id": ids[rows],
            "vec_id": best,
            "score": scores,
        }
    )
