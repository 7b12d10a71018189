"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.llm.runtime import materialize
from ratewright.operators.relational import lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the edges `(node, other)` with a `component`: a representative node id.

    Each iteration maps every node to the minimum of itself and its neighbours, then relabels the
    edges, until none remain. Iterations alternate between id order, which collapses a star in one
    step, and hash order, which shortens even a long chain by a constant factor.
    """
    mappings = []
    edges = materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        mappings.append(materialize(_find_min_neighbours(edges, len(mappings))))
        edges = materialize(
            _normalize_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "node", mappings[-1]), "other", mappings[-1]
                )
            )
        )
    if not mappings:
        return edges.toDF("node", "component")

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = materialize(_relabel_nodes(mapping, "component", components))
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    def sort_key(name: str) -> Column:
        return F.xxhash64(F.lit(iteration), name) if iteration % 2 else F.col(name)

    min_node = F.when(sort_key("node") < sort_key("other"), F.col("node")).otherwise(
        F.col("other")
    )
    candidates = edges.select(
        F.explode(F.array("node", "other")).alias("end"), min_node.alias("offer")
    )
    return candidates.groupBy(F.col("end").alias("node")).agg(
        F.min_by("offer", sort_key("offer")).alias("component")
    )


def _relabel_nodes(df: DataFrame, name: str, mapping: DataFrame) -> DataFrame:
    lookup_df = mapping.select(
        F.col("node").alias(name), F.col("component").alias("target")
    )
    relabelled_df = lookup_join(df, lookup_df, [name]).withColumn(
        name, F.coalesce("target", name)
    )
    return relabelled_df.select(df.columns)
