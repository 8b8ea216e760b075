"""Rounding and guarded ratios that give the same digits in every engine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def round_half_away(col: str | Column, places: int) -> Column:
    """Round a double half away from zero: ``sign(x)·floor(|x|·10ⁿ + 0.5)/10ⁿ``.

    The explicit form keeps results identical across engines whose built-in
    ``round`` treats binary halves differently; adding 0.0 turns -0.0 into 0.
    """
    x = _c(col).cast("double")
    scale = float(10 ** places)
    return F.signum(x) * F.floor(F.abs(x) * scale + 0.5) / scale + F.lit(0.0)


def zero_if_null(col: str | Column) -> Column:
    return F.coalesce(_c(col), F.lit(0))


def ratio_pct(numerator: Column, divisor: Column, places: int) -> Column:
    """``round(100·numerator/divisor, places)``, or 0 for a zero divisor."""
    num = numerator.cast("double")
    div = divisor.cast("double")
    return F.when(div == 0, F.lit(0.0)).otherwise(
        round_half_away(F.lit(100.0) * num / div, places))


def money(col: str | Column) -> Column:
    return _c(col).cast("decimal(18,2)")
