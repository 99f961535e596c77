"""Exactly rounded ratios of integer sums.

Marketing ratios (conversion in percent, cost per visitor, ROI) are quotients
of whole-number sums, rounded once to a fixed number of places with halves
away from zero. Floating-point division rounds 23/160*100 to 14.37 instead of
14.38, and Spark's wide decimal division keeps a limited number of places and
then rounds a second time. Both are avoided by integer arithmetic on
``decimal(38,0)``::

    round(n / d, s) = sign(n) * sign(d) * ((2 * 10^s * |n| + |d|) div (2 * |d|)) / 10^s

The whole computation is one JVM expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _wide(value: int) -> Column:
    return F.lit(value).cast(_WIDE)


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places.

    Returns a double (the nearest double to the exactly rounded decimal), or
    NULL when either side is NULL or the denominator is 0.
    """
    n = numerator.cast(_WIDE)
    d = denominator.cast(_WIDE)
    twice_scaled = _wide(2 * 10**scale) * F.abs(n) + F.abs(d)
    magnitude = F.call_function("div", twice_scaled, _wide(2) * F.abs(d))
    sign = F.signum(n) * F.signum(d)
    value = (magnitude.cast(_WIDE) * sign.cast(_WIDE)) / _wide(10**scale)
    return F.when(d != 0, value.cast("double"))


__all__ = ["rounded_ratio"]
