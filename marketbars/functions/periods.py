"""Trailing-period text ('5y', '6mo', 'max') as calendar months."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_PERIOD = "1mo"


def period_text(period: Column) -> Column:
    """Trimmed, lower-cased period; NULL means the provider default '1mo'."""
    return F.coalesce(F.lower(F.trim(period)), F.lit(DEFAULT_PERIOD))


def period_months(period: Column) -> Column:
    """12N for 'Ny', N for 'Nmo', NULL for 'max', a number out of range or anything else."""
    years = F.regexp_extract(period, r"^([0-9]+)y$", 1)
    months = F.regexp_extract(period, r"^([0-9]+)mo$", 1)
    return (
        F.when(years != "", F.try_multiply(years.try_cast("int"), F.lit(12)))
        .when(months != "", months.try_cast("int"))
        .otherwise(F.lit(None).cast("int"))
    )


def months_in(period: str) -> int | None:
    """Driver-side twin of `period_months` for a parameter: None means no bound."""
    text = period.strip().lower()
    if text == "max":
        return None
    m = re.fullmatch(r"([0-9]+)(y|mo)", text)
    if not m:
        raise ValueError(f"unknown period {period!r}")
    n = int(m.group(1))
    return n * 12 if m.group(2) == "y" else n


def period_window(as_of: dt.date | str, period: str) -> tuple[Column | None, Column]:
    """(start, end) of a trailing period: start < date <= end.

    The start is `as_of` minus the period in calendar months, with the end
    of month clipped (add_months semantics); 'max' has no start.
    """
    end = F.lit(as_of).cast("date")
    months = months_in(period)
    start = None if months is None else F.add_months(end, -months)
    return start, end
