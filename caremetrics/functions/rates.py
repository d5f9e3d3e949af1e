"""Measure rates as percentages rounded half up to two places."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rate_percent(numerator: Column, denominator: Column) -> Column:
    """100 * n / d rounded half up to 2 places, 0.0 when d is 0 or NULL.

    The rounding is done on integers, (20000 n + d) div 2d hundredths, so a rate that is
    exactly halfway, such as 23 of 160 = 14.375, rounds up to 14.38 as it would by hand.
    """
    n = F.coalesce(numerator, F.lit(0)).cast("long")
    d = F.coalesce(denominator, F.lit(0)).cast("long")
    x = n * F.lit(20000) + d
    y = d * F.lit(2)
    hundredths = F.round((x - F.pmod(x, y)) / y).cast("long")
    return F.when(d > 0, (hundredths / F.lit(100.0)).cast("double")).otherwise(F.lit(0.0))
