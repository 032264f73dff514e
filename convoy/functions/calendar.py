"""Calendar helpers: date bounds, calendar keys and date parts.

A calendar built from the data is contiguous, so "the date's key when the
date is in the calendar" is a range test against its two bounds.  The bounds
come from one global aggregate (a single row), which is broadcast; no join
against the calendar table itself is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convoy.functions.columns import date_lit


def date_parts(date_col: Column) -> list[Column]:
    """day, month, year, quarter, day_of_week (Monday = 0) and full English day_name."""
    return [
        F.dayofmonth(date_col).alias("day"),
        F.month(date_col).alias("month"),
        F.year(date_col).alias("year"),
        F.quarter(date_col).alias("quarter"),
        F.weekday(date_col).alias("day_of_week"),
        F.date_format(date_col, "EEEE").alias("day_name"),
    ]


def calendar_from_bounds(bounds: DataFrame) -> DataFrame:
    """One row per day from ``lo`` to ``hi`` inclusive, with date parts.

    ``bounds`` is a one-row frame; NULL bounds give an empty calendar.  The
    span is days between two dates, so its size is fixed by the dates, not
    by the row counts of the tables they came from.
    """
    days = bounds.where(F.col("lo").isNotNull() & (F.col("lo") <= F.col("hi"))).select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"), F.expr("INTERVAL 1 DAY"))).alias("date_key")
    )
    return days.select("date_key", *date_parts(F.col("date_key")))


def with_bounds(frame: DataFrame, bounds: DataFrame) -> DataFrame:
    """Attach the one-row ``lo``/``hi`` bounds to every row (broadcast of one row)."""
    return frame.crossJoin(F.broadcast(bounds.select("lo", "hi")))


def key_in_range(date_col: Column) -> Column:
    """The date itself when it lies within the attached bounds, else NULL."""
    return F.when((date_col >= F.col("lo")) & (date_col <= F.col("hi")), date_col)


def fixed_calendar(spark, start: dt.date, end: dt.date) -> DataFrame:
    """A fixed calendar from ``start`` to ``end`` with a stored ``date_id``.

    date_id counts days from ``start`` (0 for the first day); weekday is
    the full English day name and is_weekend flags Saturday and Sunday.
    """
    n = (end - start).days + 1
    days = spark.range(n).select(F.col("id").alias("date_id"), F.date_add(date_lit(start), F.col("id").cast("int")).alias("date"))
    return days.select(
        "date_id",
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.date_format("date", "EEEE").alias("weekday"),
        (F.weekday("date") >= 5).alias("is_weekend"),
    )
