"""Numeric rules shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_one_significant_digit(x: Column) -> Column:
    """Round a positive number down to one significant digit.

    ``x`` becomes ``floor(x / 10^e) * 10^e`` with ``e = floor(log10 x)``, so
    12.87 gives 10, 537.8 gives 500 and 564512 gives 500000.  NULL, zero and
    negative inputs give NULL.
    """
    e = F.floor(F.log10(x))
    # powers of ten are exact from 1 on, so small numbers are scaled up instead of down
    up, down = F.pow(F.lit(10.0), -e), F.pow(F.lit(10.0), e)
    rounded = F.when(e < 0, F.floor(x * up) / up).otherwise(F.floor(x / down) * down)
    return F.when(x.isNotNull() & (x > 0), rounded)
