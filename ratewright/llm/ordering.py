"""Ranks and running totals over groups of any size, using only the DataFrame API.

Rows are range-partitioned and sorted. Each partition then needs only the totals of the preceding
partitions, so even a heavily skewed group is distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratewright.llm.runtime import materialize

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_INDEX_BITS = 33


def with_global_rank(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add `rank`, the zero-based global row number. Ties get consecutive ranks."""
    sorted_df = _sort_with_partition_index(df, order_by)
    # One row per shuffle partition.
    counts = sorted_df.groupBy("_part").count()
    offsets = counts.select(
        "_part", _exclusive_prefix_sum("count", Window.orderBy("_part")).alias("_base")
    )
    rank = (F.col("_base") + F.col("_index")).alias("rank")
    return sorted_df.join(F.broadcast(offsets), "_part").select(*df.columns, rank)


def with_running_total(
    df: DataFrame, value_col: str, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add `before`, the sum of `value_col` over the preceding rows in the same `by` group.

    The `by` columns must be non-null, and `order_by` must have no ties.
    """
    sorted_df = _sort_with_partition_index(df, [*by, *order_by])
    keys = [*by, "_part"]
    totals = sorted_df.groupBy(keys).agg(F.sum(value_col).alias("_total"))
    offset = _exclusive_prefix_sum("_total", Window.partitionBy(*by).orderBy("_part"))
    local_sum = _exclusive_prefix_sum(
        value_col, Window.partitionBy(keys).orderBy(*order_by)
    )
    return sorted_df.join(totals.select(*keys, offset.alias("_base")), keys).select(
        *df.columns, (F.col("_base") + local_sum).alias("before")
    )


def _exclusive_prefix_sum(value_col: str, window: WindowSpec) -> Column:
    return F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col(value_col)


def _sort_with_partition_index(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    # Salt with the source partition id so that a hot sort key can be split across partitions.
    partitioned = df.withColumn("_from", F.spark_partition_id()).repartitionByRange(
        *order_by, "_from"
    )
    numbered = partitioned.sortWithinPartitions(*order_by).select(
        *df.columns, F.monotonically_increasing_id().alias("_id")
    )
    return materialize(numbered).withColumns(
        {
            "_part": F.shiftright("_id", _INDEX_BITS),
            "_index": F.col("_id").bitwiseAND((1 << _INDEX_BITS) - 1),
        }
    )
