"""Column expressions shared by the operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stop lists are stored as one comma-separated string.
LIST_SEPARATOR = ","


def split_pieces(col: Column | str) -> Column:
    """Split a comma list with no trimming, keeping empty pieces.

    ``''`` gives ``['']``, ``'A,'`` gives ``['A', '']`` and ``'A, B'`` gives
    ``['A', ' B']``; a NULL list gives NULL.
    """
    return F.split(F.col(col) if isinstance(col, str) else col, LIST_SEPARATOR, -1)


def date_lit(value: dt.date | str) -> Column:
    """A DATE literal."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def ts_lit(value: dt.datetime | str) -> Column:
    """A zoneless TIMESTAMP literal."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def as_date(value: dt.date | dt.datetime | str) -> dt.date:
    """Normalise a date parameter."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def percentage(part: Column, whole: Column) -> Column:
    """100 * part / whole as DOUBLE, NULL when whole is 0 or NULL."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def decimal_text(col: Column | str) -> Column:
    """An integer column written as decimal text ('42')."""
    return (F.col(col) if isinstance(col, str) else col).cast("string")
