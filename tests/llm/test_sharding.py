from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ratewright.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, documents


def numbered(spark, num_rows):
    return spark.range(num_rows).select(
        F.col("id").alias("doc_id"), F.lit("same").alias("text")
    )


def shard_loads(rows):
    counts = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots
    return counts


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_rows_overflow_clockwise_skipping_only_full_shards(spark, slack):
    ring = HashRing(shards=7, replicas=4, slack=slack)
    sharded_df = assign_shards(numbered(spark, 1000), ring)
    rows = sharded_df.withColumn("at", F.xxhash64("doc_id")).collect()
    node_positions, node_shards, _ = ring.nodes()
    counts = shard_loads(rows)
    capacities = ring.capacities(1000)
    num_overflows = 0
    assert (
        all(counts[shard] <= capacities[shard] for shard in counts)
        and len(rows) == 1000
    )
    for row in rows:
        node = np.searchsorted(node_positions, row.at)
        while (skipped_shard := node_shards[node % len(node_shards)]) != row.shard:
            assert counts[skipped_shard] == capacities[skipped_shard]
            node, num_overflows = node + 1, num_overflows + 1
    assert num_overflows


def test_adding_a_shard_moves_few_rows_and_repartitioning_moves_none(spark):
    def get_assignments(input_df, num_shards):
        return {
            row.doc_id: row.shard
            for row in assign_shards(input_df, HashRing(num_shards)).collect()
        }

    docs = numbered(spark, 20_000)
    before = get_assignments(docs, 24)
    after = get_assignments(docs, 25)
    assert sum(before[doc_id] != after[doc_id] for doc_id in before) < 0.1 * len(before)
    assert get_assignments(docs.repartition(3), 24) == before


def test_shards_stay_balanced_with_skewed_key(spark):
    docs = numbered(spark, 1001).withColumn("doc_id", F.least("doc_id", F.lit(300)))
    assert sorted(shard_loads(assign_shards(docs, HashRing(4)).collect()).values()) == [
        250,
        250,
        250,
        251,
    ]


def test_writes_edge_case_rows_in_slot_order(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_ROWS)
    sharded_df = assign_shards(docs, HashRing(5))
    assert sorted(shard_loads(sharded_df.collect()).values()) == [2, 2, 2, 3, 3]
    assert (
        sharded_df.drop("shard", "slot").exceptAll(docs.drop("shard", "slot")).isEmpty()
    )
    write_shards(sharded_df, str(tmp_path / "out"))
    assert pq.read_table(tmp_path / "out/shard=0")["slot"].to_pylist() == [0, 1, 2]


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), HashRing(3)).collect() == []
