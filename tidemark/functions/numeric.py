"""Numeric column helpers: missing values, safe ratios and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp splitting constant, 2**27 + 1: splits a double into two halves
# whose products are exact, so a product's rounding error can be recovered.
_SPLITTER = 134217729.0
_EXACT_LIMIT = 2.0 ** 52


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL, so that only one kind of missing value flows on."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def ratio_change(current: Column, previous: Column) -> Column:
    """``current / previous - 1``; NULL over a zero or missing denominator."""
    return F.try_divide(current.cast("double"), previous.cast("double")) - F.lit(1.0)


def _split(value: float) -> tuple[float, float]:
    c = _SPLITTER * value
    high = c - (c - value)
    return high, value - high


def round_half_even(col: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even, on the double as stored.

    ``bround`` rounds the shortest decimal spelling of a double, so 2.675
    (stored just below 2.675) would become 2.68. Here the product with
    10**digits is formed with its exact rounding error (Dekker's two-product),
    which decides ties on the true binary value: 2.675 gives 2.67 and
    0.125 gives 0.12. The result is the double nearest to the rounded decimal.
    """
    c = F.col(col) if isinstance(col, str) else col
    c = c.cast("double")
    scale = float(10 ** digits)
    scale_hi, scale_lo = _split(scale)
    a = F.abs(c)
    prod = a * F.lit(scale)
    split = a * F.lit(_SPLITTER)
    a_hi = split - (split - a)
    a_lo = a - a_hi
    err = ((a_hi * F.lit(scale_hi) - prod) + a_hi * F.lit(scale_lo) + a_lo * F.lit(scale_hi)) + a_lo * F.lit(scale_lo)
    whole = F.floor(prod)
    frac = prod - whole.cast("double")
    is_odd = F.pmod(whole, F.lit(2)) == F.lit(1)
    round_up = (frac > F.lit(0.5)) | (
        (frac == F.lit(0.5)) & ((err > F.lit(0.0)) | ((err == F.lit(0.0)) & is_odd))
    )
    rounded = (whole + F.when(round_up, F.lit(1)).otherwise(F.lit(0))).cast("double") / F.lit(scale)
    signed = F.when(c < F.lit(0.0), -rounded).otherwise(rounded)
    return (
        F.when(c.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(c) | (prod >= F.lit(_EXACT_LIMIT)), c)
        .otherwise(signed)
    )
