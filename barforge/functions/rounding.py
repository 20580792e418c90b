"""Two rounding rules used by the candle writers.

The trade aggregation rounds like SQL ``NUMERIC``: the double is first written with
15 significant digits and that decimal is rounded half away from zero. The kline
backfill rounds the exact binary value half to even, as Python's ``round`` does.
Neither Spark's ``round`` nor ``bround`` alone gives either rule on doubles.
Both helpers stay JVM-side column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Splits a double into two halves of at most 26 significant bits (2**27 + 1).
_SPLITTER = 134217729.0


def round_half_away(col: Column, places: int) -> Column:
    """Round half away from zero on the value written with 15 significant digits.

    NULL stays NULL. NaN, infinities and magnitudes beyond decimal(38,18) are
    returned unchanged (they carry no digits at ``places``).
    """
    as_decimal = F.format_string("%.14e", col).try_cast("decimal(38,18)")
    rounded = F.round(as_decimal, places).cast("double")
    return F.when(col.isNull(), F.lit(None).cast("double")).otherwise(F.coalesce(rounded, col))


def round_half_even(col: Column, places: int) -> Column:
    """Round the exact binary value of a double half to even, like Python's ``round``.

    ``y = x * 10**places`` is rounded by the multiplication; the exact error of that
    product (Dekker's two-product) tells whether a ``.5`` in ``y`` is a true tie or
    lies just above or below one.
    """
    scale = float(10**places)
    y = col * F.lit(scale)
    c = col * F.lit(_SPLITTER)
    high = c - (c - col)
    low = col - high
    error = (high * F.lit(scale) - y) + low * F.lit(scale)
    lower = F.floor(y).cast("double")
    is_tie = (y - lower) == F.lit(0.5)
    rounded = (
        F.when(is_tie & (error > 0), lower + F.lit(1.0))
        .when(is_tie & (error < 0), lower)
        .otherwise(F.rint(y))
    )
    return F.when(col.isNull(), F.lit(None).cast("double")).otherwise(rounded / F.lit(scale))
