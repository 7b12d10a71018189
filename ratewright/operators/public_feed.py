"""Quality checks, dashboard series and Merkle proofs for the public daily reference rate feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from ratewright.functions.hashing import leaf_hash
from ratewright.functions.numbers import is_valid_rate
from ratewright.functions.pairs import is_currency_code
from ratewright.functions.times import lookback_start, parse_date
from ratewright.model import RECENT_DAYS
from ratewright.operators import merkle
from ratewright.operators.relational import lookup_join
from ratewright.operators.rolling import trailing_window
from ratewright.operators.sequences import OrderedGroups, max_of, min_of
from ratewright.sources.folders import materialize

PAIR_KEY = ["base", "quote"]
_DATE_ORDER = ["rate_date", "rate"]

# Chart settings: the moving average window in rows, and the minimum y-axis range (one pip).
CHART_MEAN_LENGTH = 7
_MIN_CHART_SPAN = 0.0001


def _is_valid_pair() -> Column:
    return (is_currency_code(F.col("base")) & is_currency_code(F.col("quote"))).alias(
        "pair_valid"
    )


def check_series_quality(feed: DataFrame) -> DataFrame:
    """Check each raw pair for unique dates, positive rates, valid codes and valid dates."""
    is_positive = F.coalesce((F.col("rate") > 0) & ~F.isnan("rate"), F.lit(False))
    return feed.groupBy(PAIR_KEY).agg(
        F.count("*").alias("row_count"),
        (F.count("*") == F.count_distinct(F.struct("rate_date"))).alias("keys_unique"),
        F.bool_and(is_positive).alias("rates_positive"),
        _is_valid_pair(),
        F.bool_and(parse_date(F.col("rate_date")).isNotNull()).alias("dates_valid"),
    )


def filter_valid_rows(feed: DataFrame) -> DataFrame:
    """Parse `rate_date` and keep rows with both currency codes, a valid rate and a valid date."""
    parsed = feed.select(
        *PAIR_KEY, parse_date(F.col("rate_date")).alias("rate_date"), "rate"
    )
    return parsed.filter(is_valid_rate("rate")).dropna()


def filter_live_rows(
    feed: DataFrame, as_of: datetime, days: int = RECENT_DAYS
) -> DataFrame:
    """Return the valid rows from the last `days` days."""
    # ISO dates sort lexicographically, so the predicate can be pushed down to the scan.
    return filter_valid_rows(
        feed.filter(
            F.col("rate_date") >= lookback_start(as_of, days).date().isoformat()
        )
    )


def with_fallback(live: DataFrame, fallback: DataFrame) -> DataFrame:
    """Append and flag the full fallback series for pairs with no live rows. Gaps are not filled."""
    fallback_rows = lookup_join(
        fallback, live.select(PAIR_KEY).distinct(), PAIR_KEY, "anti"
    )
    return live.withColumn("is_fallback", F.lit(False)).unionByName(
        fallback_rows.withColumn("is_fallback", F.lit(True))
    )


def scale_series(series: OrderedGroups, column: str) -> OrderedGroups:
    """Add `ma_7`, then min-max scale it and `column` to the series' range for charting."""

    def add_moving_average(rows: DataFrame, window: WindowSpec) -> DataFrame:
        return rows.withColumn(
            "ma_7", F.avg(column).over(trailing_window(window, CHART_MEAN_LENGTH))
        )

    span = F.greatest(F.col("highest") - F.col("lowest"), F.lit(_MIN_CHART_SPAN))
    scaled = {
        f"{name}_scaled": (F.col(name) - F.col("lowest")) / span
        for name in (column, "ma_7")
    }
    return (
        series.nearby(add_moving_average, before=CHART_MEAN_LENGTH - 1)
        .overall(lowest=min_of(column), highest=max_of(column))
        .with_columns(**scaled)
    )


def build_dashboard_series(rates: DataFrame) -> DataFrame:
    """Build scaled chart data and quality flags per pair from materialized `with_fallback` rows."""
    dates_unique = F.count("*") == F.count_distinct("rate_date")
    checks = materialize(
        rates.groupBy(PAIR_KEY).agg(dates_unique.alias("keys_unique"), _is_valid_pair())
    )
    series = OrderedGroups.of(
        rates, PAIR_KEY, _DATE_ORDER, reach=CHART_MEAN_LENGTH - 1, ties=True
    )
    charts = scale_series(series, "rate").numbered().to_frame()
    chart_columns = [
        "position",
        *_DATE_ORDER,
        "ma_7",
        "rate_scaled",
        "ma_7_scaled",
        "is_fallback",
    ]
    return lookup_join(charts.select(*PAIR_KEY, *chart_columns), checks, PAIR_KEY)


def find_unavailable_pairs(
    feed: DataFrame, samples: DataFrame, available: DataFrame
) -> DataFrame:
    """Return the pairs in the feed or samples that have no rows in `available`."""
    all_pairs = (
        feed.select(PAIR_KEY).unionByName(samples.select(PAIR_KEY)).dropna().distinct()
    )
    return all_pairs.join(available.select(PAIR_KEY).distinct(), PAIR_KEY, "anti")


def build_pair_proofs(
    feed: DataFrame, as_of: datetime, days: int = RECENT_DAYS
) -> DataFrame:
    """Compute each pair's Merkle root over its live rates in date order, with the date range."""
    live = filter_live_rows(feed, as_of, days)
    leaf = leaf_hash(
        F.col("rate_date"), [F.col(name) for name in PAIR_KEY], F.col("rate")
    )
    roots = merkle.roots(OrderedGroups.of(live, PAIR_KEY, _DATE_ORDER, ties=True), leaf)
    date_ranges = live.groupBy(PAIR_KEY).agg(
        F.min("rate_date").alias("first_date"), F.max("rate_date").alias("last_date")
    )
    proof_columns = ["record_count", "first_date", "last_date", "merkle_root"]
    return roots.join(date_ranges, PAIR_KEY).select(*PAIR_KEY, *proof_columns)
