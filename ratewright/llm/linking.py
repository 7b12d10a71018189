"""Find matches within candidate groups without materializing all pairs.

Each task processes a tile of bounded size and returns only a spanning forest of its matches. A
group too large for one tile takes two passes. The first splits it into blocks that share a few
pivots, so a large set of near duplicates merges into one core component in linear time. The second
tiles only the members outside that core against the whole group, so no match is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.llm.runtime import Batches, map_batches, shuffle_partitions, materialize
from ratewright.operators.relational import lookup_join

# Takes a tile member's index and candidate indexes, and returns a mask of the matching candidates.
Comparison = Callable[[int, np.ndarray], np.ndarray]

_NUM_PIVOTS = 8
_EDGES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class Linker:
    """Links nodes by their `payloads (node, payload)`. `compare` builds a comparator per tile."""

    payloads: DataFrame
    compare: Callable[[Sequence[bytes]], Comparison]

    def links(self, members: DataFrame) -> DataFrame:
        """Return edges `(node, other)` with the same connectivity as all within-group matches.

        `members` has `group`, `node` and `load`, the fraction of a block that the node occupies.
        """
        bucket = F.pmod(F.xxhash64("node"), F.lit(_NUM_PIVOTS))
        pivots = F.array(
            *[F.min(F.when(bucket == n, F.col("node"))) for n in range(_NUM_PIVOTS)]
        )
        large_groups = materialize(
            members.groupBy("group")
            .agg(F.ceil(F.sum("load")).alias("blocks"), pivots.alias("pivots"))
            .filter(F.col("blocks") > 1)
        )
        edges = materialize(
            self._forests(
                _assign_initial_tiles(lookup_join(members, large_groups, ["group"]))
            )
        )
        if not large_groups.isEmpty():
            large_members = lookup_join(
                members, large_groups.select("group"), ["group"], "semi"
            )
            edges = edges.union(
                self._forests(_assign_unmatched_tiles(large_members, edges))
            )
        return edges.select("node", "other")

    def _forests(self, assignments: DataFrame) -> DataFrame:
        compare = self.compare

        def link_tiles(batches: Batches) -> Batches:
            rows = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            edges = (
                (group, label, root)
                for (group, _), tile in groupby(rows, key=lambda row: row[:2])
                for label, root in _spanning_forest([row[2:] for row in tile], compare)
            )
            while edge_batch := list(islice(edges, _EDGES_PER_BATCH)):
                yield pa.record_batch(
                    list(zip(*edge_batch)), ["group", "node", "other"]
                )

        tiles = (
            assignments.join(self.payloads, "node")
            .withColumn("tile", F.explode("tiles"))
            .repartition(shuffle_partitions(assignments.sparkSession), "group", "tile")
            .sortWithinPartitions("group", "tile", F.desc("leads"), "label")
            .select("group", "tile", "label", "payload")
        )
        return map_batches(tiles, link_tiles, "group long, node long, other long")


def _block_id(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("group", "node"), F.col(num_blocks_col))


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), count - 1)


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    members = members.fillna({"blocks": 1})
    is_pivot = F.coalesce(F.array_contains("pivots", F.col("node")), F.lit(False))
    tiles = F.when(is_pivot, _index_range(F.col("blocks"))).otherwise(
        F.array(_block_id("blocks"))
    )
    return members.select(
        "group",
        "node",
        F.col("node").alias("label"),
        is_pivot.alias("leads"),
        tiles.alias("tiles"),
    )


def _assign_unmatched_tiles(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Pair each non-core block with every block in its group, numbering non-core blocks first."""
    roots = edges.groupBy("group", "node").agg(F.min("other").alias("other"))
    labelled = materialize(
        members.join(roots, ["group", "node"], "left").select(
            "group", "node", "load", F.coalesce("other", "node").alias("label")
        )
    )
    cores = materialize(
        labelled.groupBy("group", "label")
        .agg(F.sum("load").alias("load"))
        .groupBy("group")
        .agg(
            F.count("*").alias("labels"),
            F.max_by("label", "load").alias("core"),
            F.ceil(F.max("load")).alias("core_blocks"),
            F.ceil(F.sum("load") - F.max("load")).alias("stray_blocks"),
        )
        .filter(F.col("labels") > 1)
    )
    in_core = F.col("label") == F.col("core")
    non_core_blocks = F.col("stray_blocks")
    total_blocks = non_core_blocks + F.col("core_blocks")
    block_id = F.when(in_core, non_core_blocks + _block_id("core_blocks")).otherwise(
        _block_id("stray_blocks")
    )
    tiles = F.transform(
        _index_range(F.when(in_core, non_core_blocks).otherwise(total_blocks)),
        lambda other_id: F.least(block_id, other_id) * total_blocks
        + F.greatest(block_id, other_id),
    )
    return lookup_join(labelled, cores, ["group"], "inner").select(
        "group", "node", "label", in_core.alias("leads"), tiles.alias("tiles")
    )


def _spanning_forest(
    tile: list[tuple[int, bytes]], compare: Callable[[Sequence[bytes]], Comparison]
) -> Iterator[tuple[int, int]]:
    """Yield `(label, root)` edges, rooting each connected component at its first label in the tile.

    Each member is compared only with members that are still unvisited.
    """
    labels = np.array([label for label, _ in tile])
    is_match = compare([payload for _, payload in tile])
    unvisited = np.arange(len(tile))
    while len(unvisited) > 1:
        root = int(labels[unvisited[0]])
        is_root = labels[unvisited] == root
        frontier = unvisited[is_root].tolist()
        unvisited = unvisited[~is_root]
        while frontier and len(unvisited):
            matched_labels = labels[unvisited[is_match(frontier.pop(), unvisited)]]
            if len(matched_labels):
                reached = np.isin(labels[unvisited], matched_labels, kind="sort")
                frontier += unvisited[reached].tolist()
                unvisited = unvisited[~reached]
                yield from ((label, root) for label in set(matched_labels.tolist()))
