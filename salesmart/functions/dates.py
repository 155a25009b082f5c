"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c




def iso_week(d: str | Column) -> Column:
    """ISO-8601 week number (1 January 2022 is in week 52)."""
    return F.weekofyear(_col(d))


def day_name(d: str | Column) -> Column:
    """Full English day name, such as 'Saturday'."""
    return F.date_format(_col(d), "EEEE")


def month_name(d: str | Column) -> Column:
    """Full English month name, such as 'January'."""
    return F.date_format(_col(d), "MMMM")


def is_weekend(d: str | Column) -> Column:
    """True on Saturday and Sunday (weekday() is 0 on Monday)."""
    return F.weekday(_col(d)) >= 5
