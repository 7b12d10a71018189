"""Validation and normalisation of currency codes and BASE/QUOTE pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns built from this are anchored with \z because $ would accept a trailing newline.
_CURRENCY_CODE_PATTERN = "[A-Z]{3}"


def is_currency_code(code: Column) -> Column:
    """Return whether a string is exactly three uppercase letters; never null."""
    return F.coalesce(code.rlike(rf"\A{_CURRENCY_CODE_PATTERN}\z"), F.lit(False))


def is_currency_pair(pair: Column) -> Column:
    """Return whether a string is exactly two currency codes separated by a slash; never null."""
    return F.coalesce(
        pair.rlike(rf"\A{_CURRENCY_CODE_PATTERN}/{_CURRENCY_CODE_PATTERN}\z"),
        F.lit(False),
    )


def split_pair(pair: Column | str) -> dict[str, Column]:
    """Split a well-formed pair into its `base` and `quote` currencies."""
    return {"base": F.substring(pair, 1, 3), "quote": F.substring(pair, 5, 3)}


def is_valid_pair(pair: Column) -> Column:
    """Return whether a string is a well-formed pair of two different currencies; never null."""
    base, quote = split_pair(pair).values()
    return is_currency_pair(pair) & (base != quote)


def build_pair(base: Column | str = "base", quote: Column | str = "quote") -> Column:
    """Build an uppercase BASE/QUOTE pair from two codes, without trimming or validating them."""
    return F.concat(F.upper(base), F.lit("/"), F.upper(quote))


def normalize_pair(pair: Column) -> Column:
    """Normalise 'eurusd', 'eur-usd' and 'EUR_USD' to 'EUR/USD'. Whitespace is never trimmed."""
    translated = F.translate(F.upper(pair), "-_", "//")
    normalized = F.regexp_replace(translated, r"\A([^/]{3})([^/]{3})\z", "$1/$2")
    # Fast path: nearly all pairs are already normalised, and checking is much cheaper.
    return F.when(is_currency_pair(pair), pair).otherwise(normalized)
