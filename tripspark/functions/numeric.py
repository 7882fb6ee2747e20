"""Numeric helpers with the warehouse's rounding and ordering conventions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half(col: Column | str, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals: x * 10^d rounded half away from zero, / 10^d.

    Scaling first works on the binary double (1.005 -> 1.0, 0.285 -> 0.28,
    -0.125 -> -0.13), unlike ``F.round(x, 2)`` which rounds the shortest
    decimal text of the double. Only arithmetic on doubles is used: ``F.round`` goes
    through decimal text even for whole numbers, which takes most of the time of
    queries that derive features.
    """
    scale = float(10 ** digits)
    scaled = (F.col(col) if isinstance(col, str) else col) * F.lit(scale)
    even = F.rint(scaled)  # the nearest whole number, halves to the even one
    half = F.abs(scaled - even) == F.lit(0.5)
    return (F.when(half, scaled + F.signum(scaled) * F.lit(0.5)).otherwise(even) + F.lit(0.0)) / F.lit(scale)


def avg_rounded(col: Column | str, digits: int = 2) -> Column:
    """Mean over non-NULL values, rounded by :func:`round_half`; NULL when no value."""
    c = F.col(col) if isinstance(col, str) else col
    return round_half(F.avg(c), digits)


def ratio_true(col: Column | str, digits: int = 3) -> Column:
    """Share of rows where a boolean holds, NULL counted as false, rounded."""
    c = F.col(col) if isinstance(col, str) else col
    return round_half(F.avg(F.when(c, 1.0).otherwise(0.0)), digits)


def sort_direction(value: str | None, default: str = "DESC") -> str:
    """'ASC' or 'DESC' compared case-insensitively; anything else gives the default."""
    if isinstance(value, str) and value.upper() in ("ASC", "DESC"):
        return value.upper()
    return default


def ordered(col: Column | str, direction: str) -> Column:
    """Order a column in a direction with NULLs last either way."""
    c = F.col(col) if isinstance(col, str) else col
    return c.asc_nulls_last() if direction == "ASC" else c.desc_nulls_last()


def linear_quantile(values: Column, q: float) -> Column:
    """Linear-interpolation quantile at position q*(n-1) of the sorted non-NULL values."""
    return F.percentile(values, F.lit(q))
