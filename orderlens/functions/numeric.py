"""Exact rounding of ratios.

Reports round averages and percentages half away from zero. Dividing
decimals in Spark first rounds the quotient to a fixed scale, which can round
a value such as 2.4999999 up before the final rounding. These helpers divide
64-bit integers exactly with ``div`` instead, so the result never depends on
an intermediate scale, and the arithmetic stays on Spark's fast primitive
path. Inputs are scaled to integers by the caller (for example kilometres to
thousandths); with ANSI mode on, an overflow raises instead of wrapping.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to a whole number (bigint).

    ``num`` and ``den`` are integral columns; NULL when either is NULL or
    ``den`` is 0. Works for any sign of either operand.
    """
    n = num.cast("bigint")
    d = den.cast("bigint")
    magnitude = F.call_function("div", F.abs(n) * F.lit(2) + F.abs(d), F.abs(d) * F.lit(2))
    negative = (n < 0) != (d < 0)
    return F.when(d != 0, F.when(negative, -magnitude).otherwise(magnitude))


def rounded_ratio(num: Column, den: Column, digits: int, precision: int = 12) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` decimals.

    Returns ``decimal(precision, digits)``, NULL where the result doesn't fit. ``num`` and ``den`` are integral.
    """
    scaled = round_half_away(num.cast("bigint") * F.lit(10**digits), den)
    step = F.lit(Decimal(1).scaleb(-digits))
    return (scaled.cast("decimal(20,0)") * step).try_cast(f"decimal({precision},{digits})")
