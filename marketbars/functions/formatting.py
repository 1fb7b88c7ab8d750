"""Two-decimal display labels, built from JVM-side string functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_decimals(x: Column) -> Column:
    """Exactly two decimals, rounded half-even from the exact binary value.

    `format_number` with the pattern '0.00' uses no thousands separator and
    keeps the sign of a negative that rounds to zero ('-0.00').  NULL stays
    NULL, so a missing metric never prints as 'nan'.
    """
    return F.call_function("format_number", x, F.lit("0.00"))


def label(x: Column, prefix: str = "", suffix: str = "") -> Column:
    """prefix + two-decimal value + suffix; NULL when the value is NULL."""
    return F.concat(F.lit(prefix), two_decimals(x), F.lit(suffix))
