"""Exact decimal rounding of ratios of integers.

Rounding a double to decimal places can go either way on ties that the binary
value cannot represent exactly. Where a rounded figure is part of a result, it
is rounded from its integer numerator and denominator instead, half away from
zero, so the answer does not depend on floating-point noise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _floor_div(a: Column, b: Column) -> Column:
    """Integer division of a non-negative long by a positive long."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def round_half_away(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places``
    decimals, in integer arithmetic. Null when the denominator is not positive
    or either side is null."""
    scale = 10**places
    n = numerator.cast("long") * F.lit(scale)
    den = denominator.cast("long")
    d = F.when(den > 0, den)
    magnitude = _floor_div(F.abs(n) * 2 + d, d * 2)
    signed = F.when(n < 0, -magnitude).otherwise(magnitude)
    return signed.cast("double") / F.lit(float(scale))
