"""Sharding by consistent hashing with bounded loads.

Each shard has many virtual nodes on a ring of 64-bit hashes. A row is assigned to the first node
clockwise of its key, and overflows to subsequent nodes while their shards are full. This bounds the
load regardless of key skew, and adding a shard reassigns few rows. Overflow depends only on the
number of rows on each arc, so only these counts are collected to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.llm.ordering import with_global_rank
from ratewright.llm.runtime import with_row_struct, map_column
from ratewright.llm.words import splitmix64


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring of `shards` shards with `replicas` virtual nodes each.

    A shard holds at most `1 + slack` times the mean row count, rounded up. With no slack, shard
    sizes differ by at most one. More slack means fewer rows overflow from their primary node.
    """

    shards: int
    replicas: int = 512
    slack: float = 0.0

    def __post_init__(self) -> None:
        if self.shards < 1 or self.replicas < 1 or self.slack < 0:
            raise ValueError(
                "shards and replicas must be positive, and slack not negative"
            )

    def nodes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hashes, shards and replica numbers of the virtual nodes in ring order."""
        shard, replica = np.divmod(
            np.arange(self.shards * self.replicas), self.replicas
        )
        node_hashes = splitmix64(shard << 32 | replica).view(np.int64)
        order = np.argsort(node_hashes)
        return node_hashes[order], shard[order], replica[order]

    def capacities(self, num_rows: int) -> list[int]:
        """Return each shard's capacity for a total of `num_rows` rows."""
        if self.slack:
            return [math.ceil((1 + self.slack) * num_rows / self.shards)] * self.shards
        rows_per_shard, remainder = divmod(num_rows, self.shards)
        return [rows_per_shard + (shard < remainder) for shard in range(self.shards)]

    def admit(self, arc_counts: np.ndarray) -> np.ndarray:
        """Split ring-ordered rows into ranges and return their first ranks, shards and first slots.

        Arc `i` ends at node `i`, and one extra arc wraps around from the last node to the first.
        Each shard is filled from its own arcs first, then the remaining rows overflow clockwise.
        """
        _, node_shards, node_replicas = (array.tolist() for array in self.nodes())
        capacity = self.capacities(int(arc_counts.sum()))
        load = [0] * self.shards
        unassigned = arc_counts.tolist()
        arc_end = np.cumsum(arc_counts).tolist()
        assignments = []

        def assign_rows(arc: int, node: int) -> None:
            shard = node_shards[node % len(node_shards)]
            if num_assigned := min(unassigned[arc], capacity[shard] - load[shard]):
                assignments.append((arc_end[arc] - unassigned[arc], shard, load[shard]))
                unassigned[arc] -= num_assigned
                load[shard] += num_assigned

        # Sort by replica number so the same arcs overflow regardless of which other shards exist.
        arcs = sorted(
            range(len(unassigned)),
            key=lambda arc: node_replicas[arc % len(node_shards)],
        )
        for arc in arcs:
            assign_rows(arc, arc)
        for arc in arcs:
            node = arc
            while unassigned[arc]:
                node += 1
                assign_rows(arc, node)
        return np.array(sorted(assignments), np.int64).reshape(-1, 3).T


def assign_shards(
    df: DataFrame,
    ring: HashRing,
    key: Column | str = "doc_id",
    tie_break: Column | str = "text",
) -> DataFrame:
    """Assign each row a `shard` and a `slot`, its contiguous zero-based index within the shard.

    Rows with the same key, including null, share a ring position, are ordered by a hash of
    `tie_break` and overflow like any other rows. Duplicate rows each get a slot. Shards are balanced
    by row count, not text length. Existing `shard` and `slot` columns are replaced, and empty input
    gives empty output.
    """
    keyed_df = with_row_struct(
        df.drop("shard", "slot"), point=F.xxhash64(key), tie=F.xxhash64(tie_break)
    )
    ranked_df = with_global_rank(keyed_df, ["point", "tie"])

    node_hashes, _, _ = ring.nodes()
    arc_col = map_column(
        "point",
        lambda hashes: pa.array(np.searchsorted(node_hashes, hashes.to_numpy())),
        "long",
    )
    arc_counts = np.zeros(len(node_hashes) + 1, np.int64)
    for arc, count in (
        ranked_df.select(arc_col.alias("arc")).groupBy("arc").count().collect()
    ):
        arc_counts[arc] = count
    first_rank, shard, first_slot = ring.admit(arc_counts)

    def assign_slots(ranks: pa.Array) -> pa.Array:
        range_indices = np.searchsorted(first_rank, ranks.to_numpy(), side="right") - 1
        slots = first_slot[range_indices] + ranks.to_numpy() - first_rank[range_indices]
        return pa.StructArray.from_arrays(
            [shard[range_indices].astype(np.int32), slots], ["shard", "slot"]
        )

    assigned_df = ranked_df.withColumn(
        "at", map_column("rank", assign_slots, "struct<shard: int, slot: long>")
    )
    return assigned_df.select("row.*", "at.*")


def write_shards(assigned_df: DataFrame, folder: str) -> None:
    """Write rows to a new Parquet directory, partitioned by `shard` and sorted by `slot`."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)
