import random
from itertools import combinations

import numpy as np
import pytest

from ratewright.llm.components import connected_components
from ratewright.llm.hamming import HammingJoin
from ratewright.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    random_text,
    split_words,
)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force(rows, width):
    shingles = {}
    for doc_id, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    component_ids = reference_connected_components(shingles, edges)
    return sorted(
        (n, len(shingles[n]), component_ids[n], component_ids[n] == n) for n in shingles
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = (
        [(n, n + 1) for n in range(60)] + [(n, 400) for n in range(100, 400)] + [(7, 7)]
    )
    edges += [(rng.randrange(500, 700), rng.randrange(700, 900)) for _ in range(150)]
    edges_df = spark.createDataFrame(edges, "node long, other long")
    actual = dict(connected_components(edges_df).collect())
    nodes = {node for edge in edges for node in edge}
    expected = reference_connected_components(nodes, edges)
    assert reference_connected_components(nodes, actual.items()) == expected
    assert len(set(actual.values())) == len(set(expected.values()))


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
def test_signatures_within_hamming_radius_share_a_join_key(chunk_errors):
    join = HammingJoin(length=14, radius=5, chunk_errors=chunk_errors)
    mismatch_positions = list(combinations(range(14), 5))
    neighbors = np.zeros((len(mismatch_positions), 14), np.uint8)
    np.put_along_axis(neighbors, np.array(mismatch_positions), 9, axis=1)
    assert (
        (join.keys(neighbors) == join.keys(np.zeros((1, 14), np.uint8)))
        .any(axis=0)
        .all()
    )


def test_hamming_join_preserves_connectivity_when_buckets_span_many_blocks(spark):
    signatures = np.random.default_rng(3).integers(0, 2, (250, 18), np.uint8)
    distances = (signatures[:, None] != signatures).sum(axis=2)
    signatures_df = spark.createDataFrame(
        enumerate(map(bytes, signatures)), "node long, signature binary"
    )
    edges = (
        HammingJoin(18, 2, chunk_errors=0, block_rows=2).links(signatures_df).collect()
    )
    expected = reference_connected_components(
        range(250), np.argwhere(distances <= 2).tolist()
    )
    assert (
        reference_connected_components(range(250), edges) == expected
        and len(set(expected.values())) < 245
    )


@pytest.mark.parametrize("width, block_rows", [(2, 16), (5, 1024)])
def test_near_duplicate_groups_match_brute_force(spark, request, width, block_rows):
    if block_rows < 100:
        request.getfixturevalue("crowded")
    base_text = random_text(1, 120)
    chain_words = random_text(2, 400).split()
    texts = [apply_random_edits(base_text, n, n % 13) for n in range(130)] + [
        base_text.upper()
    ] * 30
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [random_text(3, 60) + " " + random_text(n, n % 25) for n in range(40)]
    texts += ["É", "é", "Two words", "two\n\tWORDS", "", " ", None]
    # Jaccard threshold boundary: sharing 40 of 50 shingles is a match; 39 of 49 is not.
    texts += [
        random_text(seed, size + width - 1)
        for seed, size in [(4, 40), (4, 50), (5, 39), (5, 49)]
    ]
    rows = list(zip(random.Random(0).sample(range(-50, 1000), len(texts)), texts))
    config = SimilarityConfig(shingle_words=width, block_rows=block_rows)
    actual = near_duplicate_groups(documents(spark, rows), config).collect()
    assert sorted(map(tuple, actual)) == brute_force(rows, width)


def test_handles_edge_case_rows(spark):
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS, (9010, apply_random_edits(LONG_TEXT, 1, 500)), (9011, "")],
    )
    actual = near_duplicate_groups(docs).collect()
    assert len(actual) == docs.count()
    assert [(row.doc_id, row.component_id) for row in actual if not row.kept] == [
        (9010, 9005)
    ]
    assert [row.component_id for row in actual if row.doc_id is None] == [None, None]

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in docs.exceptAll(deduplicated_df).collect()) == [
        9007,
        9010,
    ]


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
