"""Filtering and ordering of stored rate series."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.functions.times import lookback_start, seconds_between
from ratewright.model import (
    NUMERIC_COLUMNS,
    RECENT_DAYS,
    RECORD_COLUMNS,
    SERIES_COLUMNS,
)
from ratewright.operators.relational import get_last_n_per_key, lookup_join
from ratewright.operators.sequences import OrderedGroups


def add_series_position(rates: DataFrame) -> DataFrame:
    """Add `position`, the zero-based row number within each series, ordered by timestamp."""
    return OrderedGroups.of(rates).numbered().to_frame()


def filter_recent(
    rates: DataFrame, as_of: datetime, days: int = RECENT_DAYS
) -> DataFrame:
    """Return the rows on or after the UTC date `days` days before `as_of`."""
    return rates.filter(F.col("timestamp") >= lookback_start(as_of, days))


def recent_series(
    rates: DataFrame, pairs: DataFrame, as_of: datetime, days: int = RECENT_DAYS
) -> DataFrame:
    """Return every provider's recent positive rates for each `currency_pair` in `pairs`, with `position`."""
    candidates = filter_recent(rates, as_of, days).filter(F.col("close") > 0)
    matched = lookup_join(
        candidates, pairs.select("currency_pair").distinct(), ["currency_pair"], "semi"
    )
    return OrderedGroups.of(matched, max_rows=candidates.count()).numbered().to_frame()


def latest_rates(rates: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest observation per series with its `age_seconds`, negative if future-dated."""
    # Grouping by source_kind keeps the aggregation buffer numeric, so Spark uses a hash aggregate, not a sort.
    latest_per_kind = rates.groupBy(*SERIES_COLUMNS, "source_kind").agg(
        F.max("timestamp").alias("timestamp"),
        *(F.max_by(name, "timestamp").alias(name) for name in NUMERIC_COLUMNS),
    )
    age = seconds_between("timestamp", F.lit(as_of))
    return get_last_n_per_key(latest_per_kind, SERIES_COLUMNS, ["timestamp"]).select(
        *RECORD_COLUMNS, age.alias("age_seconds")
    )
