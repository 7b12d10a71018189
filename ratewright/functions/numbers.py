"""Strict parsing, exact formatting and safe division of floating-point numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts 'NaN', 'Infinity' and '1.5d', so validate the format first.
_DECIMAL_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string with optional sign, exponent and space padding; null if invalid."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def is_finite(number: Column | str) -> Column:
    """Return whether a number is neither NaN nor infinite; null for null input."""
    return F.abs(number) < math.inf


def is_valid_rate(name: str) -> Column:
    """Return whether the named column holds a finite, positive rate."""
    return (F.col(name) > 0) & is_finite(name)


def relative_change(new: Column | str, old: Column | str) -> Column:
    """Return `new / old - 1`, or null when `old` is zero or null."""
    return F.try_divide(new, old) - 1


def log_change(new: Column | str, old: Column | str) -> Column:
    """Return `ln(new / old)`, or null when the ratio is null or not positive."""
    return F.log(F.try_divide(new, old))


def format_fixed_decimals(number: Column, scale: int) -> Column:
    """Format a number's exact binary value to `scale` decimals, without exponent or grouping.

    Unlike other languages, `format_string` rounds the shortest decimal representation, so hashes of
    its output could not be verified elsewhere. Extracting the fractional part is exact. Ties occur
    only at odd multiples of 2^-(scale + 1) and are rounded away from zero.
    """
    magnitude = F.abs(number)
    integer_part = F.floor(magnitude)
    is_tie = (magnitude - integer_part) * 2.0 ** (scale + 1) % 2 == 1
    tie_adjustment = F.when(is_tie, 10.0 ** -(scale + 1)).otherwise(0.0)
    fraction = F.format_number(magnitude - integer_part + tie_adjustment, scale)
    formatted = F.concat(
        F.when(number < 0, "-").otherwise(""),
        (integer_part + fraction.startswith("1").cast("long")).cast("string"),
        F.substring(fraction, 2, scale + 1),
    )
    return F.when(magnitude < 2.0**63, formatted).when(
        number.isNotNull(), F.format_string(f"%.{scale}f", number)
    )
