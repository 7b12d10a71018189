"""Rolling means and standard deviations over the last n rows of a window.

Spark recomputes a sliding frame for every row, so a 90-row mean costs 90 operations per row.
This module aggregates one short frame, a *block*, and builds longer frames from its lagged
values. Nothing is subtracted from a running total, so rounding error does not build up over a series.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F


def trailing_window(window: WindowSpec, length: int) -> WindowSpec:
    """Return a window frame covering the current row and the preceding `length - 1` rows."""
    return window.rowsBetween(1 - length, 0)


def with_rolling_means(
    df: DataFrame, window: WindowSpec, value_column: str, lengths: Mapping[str, int]
) -> DataFrame:
    """Add rolling means of `value_column`, which must not contain nulls.

    `lengths` maps each output column name to its frame length in rows. Near the start of a
    partition, the mean covers only the available rows.
    """
    block_size = _block_size(max(lengths.values()))

    def rolling_mean(length: int) -> Column:
        if length % block_size:
            total = F.sum(value_column).over(trailing_window(window, length))
        else:
            total = _sum_columns(
                _lagged_block_values("_sum", window, block_size, length)
            )
        return total / F.least("_rows", F.lit(length))

    block_stats = {
        "_sum": F.sum(value_column).over(trailing_window(window, block_size)),
        "_rows": F.row_number().over(window),
    }
    means = {name: rolling_mean(length) for name, length in lengths.items()}
    return df.withColumns(block_stats).withColumns(means).drop(*block_stats)


def with_rolling_moments(
    df: DataFrame, window: WindowSpec, value_column: str, length: int, name: str
) -> DataFrame:
    """Add a struct with the `count`, `mean` and sample standard `deviation` of the last `length` rows.

    Nulls are ignored. Blocks are pooled by adding the between-block and within-block sums of
    squares (Chan, Golub and LeVeque, 1979).
    """
    block_size = _block_size(length)
    frame = trailing_window(window, block_size)
    block_stats = {
        "_count": F.count(value_column).over(frame),
        "_mean": F.coalesce(F.avg(value_column).over(frame), F.lit(0.0)),
        "_variance": F.coalesce(F.var_pop(value_column).over(frame), F.lit(0.0)),
    }
    lagged_stats = {
        f"{stat}_{index}": lagged_value
        for stat in block_stats
        for index, lagged_value in enumerate(
            _lagged_block_values(stat, window, block_size, length)
        )
    }
    blocks = [
        [F.col(f"{stat}_{index}") for stat in block_stats]
        for index in range(length // block_size)
    ]
    count = _sum_columns(n for n, _, _ in blocks)
    total = _sum_columns(n * mean for n, mean, _ in blocks)
    pooled_stats = {"_count": count, "_mean": F.try_divide(total, count)}

    centered_blocks = [
        (n, variance, mean - F.col("_mean")) for n, mean, variance in blocks
    ]
    sum_of_squares = _sum_columns(
        n * (variance + delta * delta) for n, variance, delta in centered_blocks
    )
    stddev = F.sqrt(F.try_divide(sum_of_squares, F.col("_count") - 1))
    moments = F.struct(
        F.col("_count").alias("count"),
        F.col("_mean").alias("mean"),
        stddev.alias("deviation"),
    )
    with_stats = (
        df.withColumns(block_stats).withColumns(lagged_stats).withColumns(pooled_stats)
    )
    return with_stats.select(*df.columns, moments.alias(name))


def _block_size(length: int) -> int:
    """Return the smallest divisor of `length` that is at least its square root."""
    candidates = range(math.isqrt(length - 1) + 1, length + 1)
    return next(size for size in candidates if length % size == 0)


def _lagged_block_values(
    name: str, window: WindowSpec, block_size: int, length: int
) -> list[Column]:
    """Return a column's value for the current block and each earlier block in the frame, or 0 if absent."""
    return [
        F.col(name),
        *(
            F.lag(name, offset, 0).over(window)
            for offset in range(block_size, length, block_size)
        ),
    ]


def _sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(add, columns)
