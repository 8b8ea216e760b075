"""Banded lookups (``first matching band wins``) generated from rule data."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

POINTS = "decimal(10,2)"


def points(value) -> Column:
    return F.lit(Decimal(str(value))).cast(POINTS)


def banded(value: Column, bands: Sequence[tuple[str, object, object]],
           otherwise=None, present: Column | None = None) -> Column:
    """First matching band wins.

    ``bands`` is a sequence of ``(op, bound, points)`` with ``op`` one of
    ``>=``, ``>``, ``=``, ``<=``, ``<``. ``otherwise`` is the points of a
    value matching no band (``None`` leaves it NULL). When ``present`` is
    given, the result is NULL wherever ``present`` is false: a customer with
    no feature row gets no points at all, while a present row whose value is
    NULL falls through to ``otherwise``.
    """
    expr = None
    for op, bound, pts in bands:
        b = F.lit(Decimal(str(bound))) if isinstance(bound, (int, float, str, Decimal)) else bound
        cond = {">=": value >= b, ">": value > b, "=": value == b,
                "<=": value <= b, "<": value < b}[op]
        expr = (F.when(cond, points(pts)) if expr is None
                else expr.when(cond, points(pts)))
    if otherwise is not None:
        expr = expr.otherwise(points(otherwise))
    if present is not None:
        expr = F.when(present, expr)
    return expr


def lookup(value: Column, table: Sequence[tuple[Sequence[str], object]],
           otherwise=None, present: Column | None = None) -> Column:
    """Points for a categorical value: the first group listing it wins."""
    expr = None
    for members, pts in table:
        cond = value.isin(list(members))
        expr = (F.when(cond, points(pts)) if expr is None
                else expr.when(cond, points(pts)))
    if otherwise is not None:
        expr = expr.otherwise(points(otherwise))
    if present is not None:
        expr = F.when(present, expr)
    return expr
