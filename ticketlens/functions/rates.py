"""Rates and shares as ratios of sums, never means of rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct(numerator: Column, denominator: Column) -> Column:
    """``100 * numerator / denominator`` as a double; NULL when the denominator is 0."""
    return F.try_divide(F.lit(100.0) * numerator, denominator.cast("double"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """``total / count`` rounded half away from zero, computed on exact integers.

    Avoids the double rounding of a decimal division followed by ``round``.
    """
    factor = 10**scale
    num = F.abs(total).cast("decimal(38,0)") * F.lit(2 * factor) + count.cast("decimal(38,0)")
    den = count.cast("decimal(38,0)") * F.lit(2)
    # Integer division num div den, kept exact by dividing a multiple of den.
    q = ((num - F.pmod(num, den)) / den).cast("decimal(38,0)")
    signed = F.when(total < 0, -q).otherwise(q)
    return F.when(count > 0, (signed.cast("decimal(38,0)") / F.lit(factor)).cast(f"decimal(10,{scale})"))


def exact_fraction(total: Column, count: Column) -> Column:
    """A decimal ``total / count`` with 24 decimals, for ranking means as fractions."""
    return F.when(count > 0, total.cast("decimal(14,0)") / count.cast("decimal(24,0)"))
