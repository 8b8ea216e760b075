"""Date helpers as column expressions (look-back bounds, text forms, Fridays)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def weekday_sunday0(col) -> Column:
    """0 for Sunday up to 6 for Saturday."""
    return (F.dayofweek(_c(col)) - 1).cast("int")


def previous_week_friday(col) -> Column:
    """The Friday before the Monday that starts the day's week."""
    return F.date_sub(F.date_trunc("week", _c(col)).cast("date"), 3)


def latest_friday(col) -> Column:
    """The latest Friday on or before the day."""
    return F.date_sub(F.next_day(_c(col), "FRI"), 7)


def calendar_expressions(day, as_of: date) -> list[tuple[str, Column]]:
    """(name, expression) of every calendar helper of the date ``day``.

    Month and year steps keep the day of month, clamped to the last day of
    the target month.
    """
    d = _c(day)
    return [
        ("day", d), ("ymd", F.date_format(d, "yyyyMMdd")), ("iso", F.date_format(d, "yyyy-MM-dd")),
        ("weekday", weekday_sunday0(d)), ("minus_7d", F.date_sub(d, 7)), ("minus_14d", F.date_sub(d, 14)),
        ("minus_1m", F.add_months(d, -1)), ("minus_3m", F.add_months(d, -3)),
        ("minus_6m", F.add_months(d, -6)), ("minus_1y", F.add_months(d, -12)),
        ("age_days", F.datediff(F.lit(as_of), d).cast("int")),
        ("prev_week_friday", previous_week_friday(d)), ("last_friday", latest_friday(d)),
    ]


def calendar_columns(day, as_of: date) -> list[Column]:
    """The calendar helpers of ``day`` as named columns."""
    return [expr.alias(name) for name, expr in calendar_expressions(day, as_of)]


def with_calendar_features(df, col: str, as_of: date, prefix: str | None = None):
    """Add the calendar helper columns of ``col`` to ``df``.

    For a timestamp column the helpers use its date, and ``hour`` is added.
    Column names are prefixed with ``prefix`` (default: the column name).
    """
    pre = f"{prefix or col}_"
    is_time = dict(df.dtypes)[col].startswith("timestamp")
    day = F.to_date(F.col(col)) if is_time else F.col(col)
    cols = [expr.alias(pre + name) for name, expr in calendar_expressions(day, as_of)]
    if is_time:
        cols.append(F.hour(F.col(col)).alias(pre + "hour"))
    return df.select("*", *cols)
