"""Skew-tolerant joins and per-key selections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewright.functions.times import utc_month
from ratewright.model import KEY_COLUMNS, SERIES_COLUMNS
from ratewright.sizing import fits_broadcast, get_slice_rows
from ratewright.sources.folders import materialize

# Any key outside the 10,000 most frequent accounts for less than 0.01% of the rows.
_MAX_HOT_KEYS = 10_000


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup `table` with at most one row per join key.

    The table is broadcast if its measured size is small enough. Otherwise only its entries for the
    hot keys are broadcast, so those rows avoid a shuffle, and the remaining rows use a shuffle join.
    `how` is 'left', 'inner', 'semi' or 'anti'.
    """
    on = list(on)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), on, how)

    hot_keys = materialize(
        rows.groupBy(F.struct(*on).alias("_hot_key"))
        .count()
        .filter(F.col("count") > get_slice_rows(rows.sparkSession))
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
        .select("_hot_key")
    )
    if hot_keys.isEmpty():
        return rows.join(table, on, how)

    def filter_by_hot_keys(df: DataFrame, join_type: str) -> DataFrame:
        return df.join(
            F.broadcast(hot_keys), F.struct(*on) == F.col("_hot_key"), join_type
        )

    hot_joined = filter_by_hot_keys(rows, "semi").join(
        F.broadcast(filter_by_hot_keys(table, "semi")), on, how
    )
    return hot_joined.unionByName(filter_by_hot_keys(rows, "anti").join(table, on, how))


def get_matching_rates(rates: DataFrame, records: DataFrame) -> DataFrame:
    """Return the rows of the rate table whose key appears in `records`.

    The table is not shuffled if the keys can be broadcast. Otherwise it is pre-filtered by the much
    smaller set of series-months, where possible, so that unaffected history avoids the shuffle.
    """
    keys = records.select(KEY_COLUMNS)
    if fits_broadcast(keys):
        return rates.join(F.broadcast(keys), KEY_COLUMNS, "semi")
    candidates, _ = split_by_series_months(rates, keys)
    return candidates.join(keys.distinct(), KEY_COLUMNS, "semi")


def split_by_series_months(
    rates: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rates`, without shuffling it, into rows that may match `keys` and rows that cannot."""
    series_month_hash = F.xxhash64(*SERIES_COLUMNS, utc_month("timestamp"))
    affected_months = materialize(
        keys.select(series_month_hash.alias("_touched")).distinct()
    )
    if not fits_broadcast(affected_months):
        return rates, rates.limit(0)
    on = series_month_hash == F.col("_touched")
    return tuple(
        rates.join(F.broadcast(affected_months), on, how) for how in ("semi", "anti")
    )


def get_last_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], count: int = 1
) -> DataFrame:
    """Return the last `count` rows per key. Spark also applies this limit before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    )
    return rows.withColumn("_rank", rank).filter(F.col("_rank") <= count).drop("_rank")


def block_filter_pushdown(rows: DataFrame, *column_names: str) -> DataFrame:
    """Block predicate pushdown so that downstream filters do not recompute these columns.

    Catalyst pushes a filter below a projection by inlining the projected expressions,
    once per reference, which multiplies the cost of parsing. It does not push past a generator.
    """
    other_columns = [name for name in rows.columns if name not in column_names]
    return rows.select(*other_columns, F.inline(F.array(F.struct(*column_names))))
