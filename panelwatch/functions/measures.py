"""Arithmetic on measures: ratios, percentages and per-capita rates.

Division uses ``try_divide``, so a zero or null divisor gives null instead
of failing under ANSI mode. As in the analysis this follows, the ratio is
taken first and then scaled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default thresholds and scales of the analysis.
MIN_CONFIRMED = 100_000
MIN_POPULATION = 500_000
RATE_BASE = 100_000


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


def percent(numerator: str | Column, denominator: str | Column) -> Column:
    return ratio(numerator, denominator) * F.lit(100.0)


def per_capita(value: str | Column, population: str | Column, base: float = RATE_BASE) -> Column:
    """``value / population * base``; null when either is null or population is 0."""
    return ratio(value, population) * F.lit(float(base))
