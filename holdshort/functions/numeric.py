"""Helpers for cleaning and rounding doubles."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, signum, when

# Multiplier for splitting a double into two 26-bit halves (Dekker, 1971).
_VELTKAMP_SPLITTER = 2.0**27 + 1
# Doubles of this magnitude or greater have no fractional part.
_EXACT_INTEGER_LIMIT = 2.0**53


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinite values, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values in the named column with null."""
    return when(is_finite(col_name), col(col_name))


def round_exact(value: Column, decimals: int) -> Column:
    """Round the exact binary value, ties to even, as Python's ``round`` does.

    Spark's ``round`` and ``bround`` round the *decimal string* instead: the double nearest to 34.995
    lies just below it, yet both return 35.0, which moves an aircraft out of the holding radius.

    Scaling can only change the result when the scaled value is exactly halfway between two integers. The
    Veltkamp split recovers that product's exact rounding error, whose sign gives the rounding direction.
    """
    scale = 10.0**decimals
    scaled = value * scale
    nearest = rint(scaled)
    split_product = value * _VELTKAMP_SPLITTER
    high = split_product - (split_product - value)
    error = (high * scale - scaled) + (value - high) * scale
    return (
        when(F.abs(scaled) >= _EXACT_INTEGER_LIMIT, value)
        .when(
            F.abs(scaled - nearest) == 0.5, rint(scaled + signum(error) * 0.5) / scale
        )
        .otherwise(nearest / scale)
    )
