import math
import random

import numpy as np
import pytest

from ratewright.llm.vector_search import ColumnarBlock, quantize, top_k

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, score string, tile string"


def make_quantized_vectors(spark, rows, scale=1):
    return quantize(
        spark.createDataFrame([(*row, "x", "y") for row in rows], EMBEDDINGS_SCHEMA),
        scale,
    )


def score(left, right):
    return min(max(sum(map(int.__mul__, left, right)), -(2**63)), 2**63 - 1)


def brute_force(queries, rows, k):
    return sorted(
        (query_id, rank, vec_id, -negated_score)
        for query_id, query in queries
        for rank, (negated_score, vec_id) in enumerate(
            sorted((-score(query, v), n) for n, v in rows if n != query_id)[:k], 1
        )
    )


@pytest.mark.parametrize("spread, block_rows", [(1, 8192), (9, 37), (10**8, 100)])
def test_top_k_matches_brute_force_with_ties_and_large_values(
    spark, spread, block_rows
):
    rng = random.Random(spread)
    shared_vector = [rng.randint(-spread, spread) for _ in range(40)]
    rows = [
        (
            n,
            (
                shared_vector
                if n % 3 == 0
                else [rng.randint(-spread, spread) for _ in range(40)]
            ),
        )
        for n in range(300)
    ]
    vectors_df = make_quantized_vectors(
        spark, [(n, list(map(float, vector))) for n, vector in rows]
    )
    actual = top_k(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, 7, block_rows
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force(rows[::5], rows, 7)


def test_top_k_includes_large_norm_vectors_and_ties_overflowing_scores(spark):
    rng = random.Random(0)
    small_rows = [(n, [rng.randint(-9, 9) for _ in range(20)]) for n in range(40)]
    large_rows = [(40 + n, [n << 40] + [0] * 19) for n in range(1, 21)] + [
        (70, [-1 << 50] + [0] * 19)
    ]
    for rows in (small_rows + large_rows, large_rows):
        vectors_df = make_quantized_vectors(
            spark, [(n, list(map(float, vector))) for n, vector in rows]
        )
        assert sorted(
            map(tuple, top_k(vectors_df, vectors_df, 2).collect())
        ) == brute_force(rows, rows, 2)


def test_quantize_clamps_components_to_long_range(spark):
    assert make_quantized_vectors(
        spark, [(0, [1e308, -1e30])], scale=64
    ).first().vector == [2**63 - 1, -(2**63)]


def test_bounds_prune_candidates_before_reading_remaining_dimensions():
    vectors = np.random.default_rng(0).integers(-9, 10, (2000, 64)).astype(float)
    vectors[:, :16] *= 10
    block = ColumnarBlock(np.arange(2000), vectors)
    expected = np.argsort(-(vectors[1:] @ vectors[0]), kind="stable")[:5] + 1
    prunable_mask = vectors[:, :16] @ vectors[0, :16] < 0
    block._columns[16:, prunable_mask] = 1e6 * np.sign(vectors[0, 16:, None])
    assert block.best(vectors[0], 0, 5)[0].tolist() == expected.tolist()


def test_top_k_handles_invalid_duplicate_and_ragged_vectors(spark):
    invalid_embeddings = [None, [1.0, None], [math.nan], [math.inf], [-math.inf]]
    valid_rows = [
        (0, [0.5, -0.01]),
        (0, [0.5, -0.01]),
        (1, [1.0]),
        (2, []),
        (3, [0.0, 1.0, 7.0]),
    ]
    vectors_df = make_quantized_vectors(
        spark, [*valid_rows, (None, [1.0]), *enumerate(invalid_embeddings, 10)], scale=4
    )
    actual = top_k(vectors_df.filter("vec_id < 2"), vectors_df, 20).collect()
    assert sorted(map(tuple, actual)) == [
        *[(0, 1, 1, 8), (0, 2, 2, 0), (0, 3, 3, -4)],
        *[(1, 1, 0, 8), (1, 2, 0, 8), (1, 3, 2, 0), (1, 4, 3, 0)],
    ]


def test_top_k_is_empty_without_queries_or_other_candidates(spark):
    vectors_df = make_quantized_vectors(spark, [(0, [1.0])])
    for queries, candidates in [
        (vectors_df, vectors_df),
        (vectors_df.limit(0), vectors_df),
        (vectors_df, vectors_df.limit(0)),
    ]:
        assert top_k(queries, candidates, 3).collect() == []
