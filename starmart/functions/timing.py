"""Time arithmetic on local wall-clock timestamps (timestamp_ntz), never converted between zones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_seconds(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (end minus start), truncated toward zero; NULL if either is NULL."""
    return F.timestamp_diff("SECOND", _c(start), _c(end))


def whole_minutes(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("MINUTE", _c(start), _c(end))


def month_start(c: str | Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(_c(c)), "month")


def hour_start(c: str | Column) -> Column:
    """The timestamp truncated to its clock hour (stays timestamp_ntz)."""
    return F.date_trunc("hour", _c(c))


def iso_weekday(c: str | Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return ((F.dayofweek(_c(c)) + 5) % 7) + 1
