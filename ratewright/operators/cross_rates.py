"""Validate daily rates against cross rates implied by intermediate currencies."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.functions.numbers import is_valid_rate, relative_change
from ratewright.functions.pairs import split_pair, is_valid_pair
from ratewright.model import SERIES_COLUMNS
from ratewright.operators.daily import daily_closes
from ratewright.sizing import get_slice_rows
from ratewright.sources.folders import materialize

_IMPLIED_RATE_SCHEMA = (
    "rate_date date, base string, quote string, routes int, implied_rate double"
)
# Slices of a day's edges per currency block. A tile holds about four times as many edges.
_SLICES_PER_BLOCK = 5
# Maximum number of routes a task evaluates in one batch.
_ROUTES_PER_BATCH = 250_000


def check_cross_rates(rates: DataFrame) -> DataFrame:
    """Compare each series' daily `close` with the median `implied_rate` across its `routes`.

    A route from A to B is a currency C with rates from A to C and from C to B on that day. This
    detects an incorrect value even when only one provider quotes the pair.
    """
    valid_rates = rates.filter(
        is_valid_rate("close") & is_valid_pair(F.col("currency_pair"))
    )
    closes = materialize(
        daily_closes(valid_rates).withColumns(split_pair("currency_pair"))
    )
    implied_rates = _compute_implied_rates(
        _assign_tiles(materialize(_build_currency_edges(closes)))
    )
    return closes.join(implied_rates, ["rate_date", "base", "quote"], "left").select(
        *SERIES_COLUMNS,
        "rate_date",
        "close",
        F.zeroifnull("routes").alias("routes"),
        "implied_rate",
        relative_change("close", "implied_rate").alias("deviation"),
    )


def _build_currency_edges(closes: DataFrame) -> DataFrame:
    """Build one graph edge per day and unordered currency pair.

    `out` is the median rate from `low` to `high`, and `back` is the median in reverse.
    `asks_out` and `asks_back` flag the directions in which the pair is quoted.
    """
    endpoints = {"low": F.least("base", "quote"), "high": F.greatest("base", "quote")}
    is_forward = F.col("base") < F.col("quote")
    rate = F.col("close")
    inverse = 1 / F.col("close")
    return (
        closes.withColumns(endpoints)
        .groupBy("rate_date", *endpoints)
        .agg(
            F.median(F.when(is_forward, rate).otherwise(inverse)).alias("out"),
            F.median(F.when(is_forward, inverse).otherwise(rate)).alias("back"),
            F.bool_or(is_forward).alias("asks_out"),
            F.bool_or(~is_forward).alias("asks_back"),
        )
    )


def _assign_tiles(edges: DataFrame) -> DataFrame:
    """Partition each day's pairs by `tile`, replicating all edges of their currencies into it.

    A day is a single tile unless it has too many edges for one task. In that case its currencies
    are hashed into blocks, and each pair of blocks forms a tile that evaluates only the currency
    pairs between them.
    """
    block_size = _SLICES_PER_BLOCK * get_slice_rows(edges.sparkSession)
    block_counts = edges.groupBy("rate_date").agg(
        F.ceil(F.count("*") / block_size).cast("int").alias("blocks")
    )
    num_blocks = F.col("blocks")
    low_block, high_block = (
        F.pmod(F.hash(endpoint), num_blocks) for endpoint in ("low", "high")
    )

    def get_tile_id(block_a: Column, block_b: Column) -> Column:
        return F.least(block_a, block_b) * num_blocks + F.greatest(block_a, block_b)

    def get_block_tiles(block: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), num_blocks - 1),
            lambda other: get_tile_id(block, other),
        )

    is_owner_tile = F.col("tile") == get_tile_id(low_block, high_block)
    return (
        edges.join(F.broadcast(block_counts), "rate_date")
        .withColumn(
            "tile",
            F.explode(
                F.array_union(get_block_tiles(low_block), get_block_tiles(high_block))
            ),
        )
        .withColumns(
            {name: F.col(name) & is_owner_tile for name in ("asks_out", "asks_back")}
        )
        .drop("blocks")
    )


def _compute_implied_rates(tiles: DataFrame) -> DataFrame:
    """Compute the route count and median implied rate for each pair and day that has a route.

    Routes far outnumber rates, so they are generated in batches within each task. The search starts
    from a pair's lower-degree (`near`) endpoint; a hub such as USD is only used for lookups.
    """

    def triangulate_tile(edges: pa.Table) -> pa.Table:
        def concat_directions(forward_col: str, reverse_col: str) -> pa.Array:
            return pa.concat_arrays(
                [*edges[forward_col].chunks, *edges[reverse_col].chunks]
            )

        codes = concat_directions("low", "high").dictionary_encode()
        src = codes.indices.to_numpy()
        forward_rates = concat_directions("out", "back").to_numpy()
        dst = np.roll(src, len(edges))
        reverse_rates = np.roll(forward_rates, len(edges))
        degree = np.bincount(src)
        src_order = np.argsort(src)
        offsets = degree.cumsum() - degree
        # A trailing sentinel edge (dummy destination, NaN rate) pads the shorter adjacency lists.
        neighbors = np.append(dst[src_order], len(degree))
        rates = np.stack(
            [
                np.append(rate[src_order], np.nan)
                for rate in (forward_rates, reverse_rates)
            ]
        )

        def get_edge_indices(currencies: np.ndarray) -> np.ndarray:
            slots = np.arange(degree[currencies].max())
            return np.where(
                slots < degree[currencies, None], offsets[currencies, None] + slots, -1
            )

        is_reversed = (degree[src] > degree[dst]).astype(int)
        near = np.where(is_reversed, dst, src)
        far = np.where(is_reversed, src, dst)
        quoted_pairs = np.flatnonzero(
            concat_directions("asks_out", "asks_back").to_numpy(zero_copy_only=False)
        )
        quoted_pairs = quoted_pairs[np.argsort(far[quoted_pairs])]
        route_counts = np.zeros(len(src), np.int32)
        implied_rates = np.zeros(len(src))
        batch_size = max(1, _ROUTES_PER_BATCH // len(degree))
        for pairs in (
            quoted_pairs[i : i + batch_size]
            for i in range(0, len(quoted_pairs), batch_size)
        ):
            unique_far, far_index = np.unique(far[pairs], return_inverse=True)
            near_edges = get_edge_indices(near[pairs])
            far_edges = get_edge_indices(unique_far)
            direction = is_reversed[pairs, None]
            far_rates = np.full((2, len(unique_far), len(degree) + 1), np.nan)
            far_rates[:, np.arange(len(unique_far))[:, None], neighbors[far_edges]] = (
                rates[::-1, far_edges]
            )
            with np.errstate(over="ignore"):
                route_rates = (
                    rates[direction, near_edges]
                    * far_rates[direction, far_index[:, None], neighbors[near_edges]]
                )
            route_rates.sort()
            route_counts[pairs] = count = np.count_nonzero(
                ~np.isnan(route_rates), axis=1
            )
            lower, upper = route_rates[
                np.arange(len(pairs)), [(count - 1) // 2, count // 2]
            ]
            implied_rates[pairs] = np.where(
                lower == upper, lower, lower / 2 + upper / 2
            )
        result_columns = {
            "rate_date": concat_directions("rate_date", "rate_date"),
            "base": concat_directions("low", "high"),
            "quote": concat_directions("high", "low"),
            "routes": route_counts,
            "implied_rate": implied_rates,
        }
        return pa.table(result_columns).filter(route_counts > 0)

    return tiles.groupBy("rate_date", "tile").applyInArrow(
        triangulate_tile, _IMPLIED_RATE_SCHEMA
    )
