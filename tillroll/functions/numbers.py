"""Exact arithmetic and rounding helpers.

Money and counts are whole numbers. Ratios are computed on decimals so that
results do not depend on floating-point summation order, and rounded once, on
output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type wide enough for sums of whole currency units and their products.
WHOLE = "decimal(38,0)"
# Decimal type used for ratios such as an average order value.
RATIO = "decimal(38,18)"


def whole(c: Column) -> Column:
    """An integer column as an exact decimal with no fraction."""
    return c.cast(WHOLE)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as decimal(38,18); NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast(RATIO), den.cast(WHOLE)).cast(RATIO)


def exact_quotient(a: Column, b: Column) -> Column:
    """Truncated ``a / b`` for whole non-negative decimals, with no rounding.

    ``a - a % b`` is a multiple of ``b``, so the decimal division is exact.
    """
    return ((a - a % b) / b).cast(WHOLE)


def round_ratio(num: Column, den: Column, places: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, exactly.

    ``sign * floor((2*|num|*10^p + |den|) / (2*|den|)) / 10^p`` on whole
    numbers, so no intermediate rounding can move a value across a rounding
    boundary. Returns decimal(38, places); NULL when ``den`` is 0 or either
    input is NULL.
    """
    n = whole(num)
    d = whole(den)
    scale = F.lit(10**places).cast(WHOLE)
    top = (F.abs(n) * 2 * scale + F.abs(d)).cast(WHOLE)
    bottom = (F.abs(d) * 2).cast(WHOLE)
    q = exact_quotient(top, F.when(bottom != 0, bottom))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return (signed / scale).cast(f"decimal(38,{places})")


def to_double_2(x: Column) -> Column:
    """A decimal rounded half away from zero to 2 places, as a double."""
    return F.round(x, 2).cast("double")


def round_half_even_1(x: Column) -> Column:
    """A double rounded to 1 decimal with ties to even, as ``rint(10x) / 10``."""
    return F.rint(x * 10) / 10


def percent_label(x: Column) -> Column:
    """A decimal(…,2) as text with exactly two decimals and a ``%`` sign."""
    return F.concat(x.cast("decimal(38,2)").cast("string"), F.lit("%"))
