"""Validation rules for incoming rate records and constraints on the stored table."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratewright.functions.numbers import is_finite
from ratewright.functions.pairs import is_currency_pair
from ratewright.model import KEY_COLUMNS, SOURCE_KINDS, NUMERIC_COLUMNS, OHLC


def is_ohlc_bar() -> Column:
    """Return whether a record's `source_kind` is OHLC."""
    return F.col("source_kind") == OHLC


def is_incomplete_bar() -> Column:
    """Return whether a record is an OHLC bar with a null open, high or low."""
    return is_ohlc_bar() & (F.isnull("open") | F.isnull("high") | F.isnull("low"))


@cache
def failure_reason(pair_column: str = "currency_pair") -> Column:
    """Return a record's first validation error, or null if valid. Expects a normalised pair."""
    pair = F.col(pair_column)
    # Spark orders NaN above every number. Convert it to null so only the non-finite rule flags it.
    open_, high, low, close, volume = (
        F.nanvl(name, F.lit(None)) for name in NUMERIC_COLUMNS
    )
    is_bar = is_ohlc_bar()
    all_finite = F.least(*(is_finite(name) for name in NUMERIC_COLUMNS))
    is_known_kind = F.coalesce(F.col("source_kind").isin(SOURCE_KINDS), F.lit(False))
    # Rules are evaluated in order; each message is recorded as the quarantine reason.
    return (
        F.when(
            ~is_currency_pair(pair),
            F.concat_ws("", F.lit("Invalid currency pair: "), pair),
        )
        .when(F.isnull("timestamp"), "timestamp must be timezone-aware")
        .when(F.isnull("close") | (close <= 0), "close/reference rate must be positive")
        .when(is_incomplete_bar(), "OHLC source requires open/high/low")
        .when(is_bar & (F.least(open_, high, low) <= 0), "OHLC values must be positive")
        .when(
            is_bar & (high < F.greatest(open_, low, close)),
            "high is inconsistent with OHLC values",
        )
        .when(
            is_bar & (low > F.least(open_, high, close)),
            "low is inconsistent with OHLC values",
        )
        .when(volume < 0, "volume cannot be negative")
        .when(~all_finite, "non-finite value")
        .when(~is_known_kind, "unknown source_kind")
    )


def row_constraints() -> dict[str, Column]:
    """Return the stored table's row-level constraints by name; each is true when violated.

    They are looser than the ingestion rules: pair format and OHLC consistency are not checked.
    """
    return {
        **{
            f"{name}_null": F.isnull(name)
            for name in [*KEY_COLUMNS, "source_kind", "close"]
        },
        "kind_unknown": ~F.col("source_kind").isin(SOURCE_KINDS),
        "close_not_positive": F.col("close") <= 0,
        "ohlc_incomplete": is_incomplete_bar(),
        "volume_negative": F.col("volume") < 0,
    }


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )
