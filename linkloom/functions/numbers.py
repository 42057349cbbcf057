"""Exact decimal rounding of integer ratios, as Python's round() does on fractions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_even(numer: Column, denom: Column, places: int) -> Column:
    """numer / denom rounded half-to-even to ``places`` decimals, computed in integers.

    Rounding the exact fraction avoids the binary error of a double on ties
    such as 0.90625.  NULL when ``denom`` is 0.
    """
    scale = 10 ** places
    scaled = numer.cast("decimal(38,0)") * F.lit(scale)
    d = denom.cast("decimal(38,0)")
    q = F.floor(scaled / d)
    r = scaled - q * d
    up = (F.lit(2) * r > d) | ((F.lit(2) * r == d) & (q % 2 == 1))
    rounded = q + F.when(up, 1).otherwise(0)
    return F.when(denom != 0, rounded.cast("double") / F.lit(float(scale)))
