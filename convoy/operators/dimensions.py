"""Warehouse dimensions built from the operational tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.functions.calendar import calendar_from_bounds, fixed_calendar
from convoy.functions.columns import decimal_text, split_pieces
from convoy.functions.keys import with_dense_ids

# Tag of each task row in the task dimension, and the task type given to
# driver tasks, which have none of their own.
DRIVER_TASK = "driver"
MECHANIC_TASK = "mecano"
DRIVER_TASK_TYPE = "-"

# The fixed calendar of the destination mart covers this year.
MART_CALENDAR_START = dt.date(2024, 1, 1)
MART_CALENDAR_END = dt.date(2024, 12, 31)


def dim_users(users: DataFrame) -> DataFrame:
    """User dimension: one row per account, values copied unchanged."""
    return users.select(
        F.col("idusers").alias("user_id"),
        "username",
        F.col("mail").alias("email"),
        "role",
        "status",
    )


def dim_vehicles(trucks: DataFrame) -> DataFrame:
    """Vehicle dimension: one row per vehicle, the plate as its id."""
    return trucks.select(
        F.col("matricule").alias("vehicle_id"),
        "model",
        "year",
        "type",
        "mileage",
        "status",
    )


def dim_tasks(driver_tasks: DataFrame, mecano_tasks: DataFrame) -> DataFrame:
    """Task dimension: driver tasks then mechanic tasks, tagged, with no dedup.

    Mechanic ids become decimal text so both kinds share one string key; a
    driver id equal to a mechanic id's text therefore appears twice.
    """
    drivers = driver_tasks.select(
        F.col("idtask").alias("task_id"),
        F.col("task").alias("description"),
        F.lit(DRIVER_TASK).alias("task_for"),
        F.lit(DRIVER_TASK_TYPE).alias("task_type"),
        "done",
    )
    mechanics = mecano_tasks.select(
        decimal_text("idmecano_tasks").alias("task_id"),
        F.col("tasks").alias("description"),
        F.lit(MECHANIC_TASK).alias("task_for"),
        "task_type",
        "done",
    )
    return drivers.unionByName(mechanics)


def date_bounds(users: DataFrame, trucks: DataFrame, extra_dates: list[DataFrame] | None = None) -> DataFrame:
    """One row: the earliest (lo) and latest (hi) user or vehicle date.

    User timestamps are cut to dates; NULLs are skipped.  Task and trip
    dates play no part unless passed in ``extra_dates`` (one-column frames
    of dates or timestamps).  The scans read only the date columns and
    aggregate partially before the single-row result.
    """
    user_days = users.select(
        F.least(F.to_date("created_at"), F.to_date("last_activity_at")).alias("lo"),
        F.greatest(F.to_date("created_at"), F.to_date("last_activity_at")).alias("hi"),
    )
    vehicle_dates = ["last_maintenance_date", "next_maintenance_date", "last_repared_at"]
    vehicle_days = trucks.select(
        F.least(*[F.col(c) for c in vehicle_dates]).alias("lo"),
        F.greatest(*[F.col(c) for c in vehicle_dates]).alias("hi"),
    )
    days = user_days.unionByName(vehicle_days)
    for frame in extra_dates or []:
        day = F.to_date(F.col(frame.columns[0]))
        days = days.unionByName(frame.select(day.alias("lo"), day.alias("hi")))
    return days.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))


def dim_date_from_data(users: DataFrame, trucks: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Calendar of every day between the earliest and latest user and vehicle date."""
    return calendar_from_bounds(bounds if bounds is not None else date_bounds(users, trucks))


def dim_date_fixed(spark: SparkSession, start: dt.date = MART_CALENDAR_START, end: dt.date = MART_CALENDAR_END) -> DataFrame:
    """Fixed calendar of the destination mart, with date_id counted from ``start``."""
    return fixed_calendar(spark, start, end)


def dim_destinations(rehla: DataFrame) -> DataFrame:
    """One row per destination occurrence, numbered from 1 by trip id and position.

    NULL lists give no rows; repeats, case and blanks are kept.  Each trip is
    given as many ids as it has stops, and its list is split into rows after
    that, so the numbering moves trips and not stops.
    """
    trips = rehla.where(F.col("destinations").isNotNull()).select("id_r", "destinations")
    numbered = with_dense_ids(trips, ["id_r"], "_first", taken=F.size(split_pieces("destinations")))
    stops = numbered.select("_first", F.posexplode(split_pieces("destinations")).alias("_place", "destination"))
    return stops.select((F.col("_first") + F.col("_place")).alias("destination_id"), "destination")


# Reference SQL (DuckDB, over views named after the operational tables) stating
# what each dimension holds, in the plain form; tests compare the operators
# with it.

DIM_USERS_SQL = """
SELECT idusers AS user_id, username, mail AS email, role, status FROM users
"""

DIM_VEHICLES_SQL = """
SELECT matricule AS vehicle_id, model, year, type, mileage, status FROM trucks
"""

DIM_TASKS_SQL = """
SELECT idtask AS task_id, task AS description, 'driver' AS task_for, '-' AS task_type, done FROM driver_tasks
UNION ALL
SELECT CAST(idmecano_tasks AS VARCHAR), tasks, 'mecano', task_type, done FROM mecano_tasks
"""

DATE_BOUNDS_SQL = """
SELECT min(lo) AS lo, max(hi) AS hi FROM (
  SELECT least(CAST(created_at AS DATE), CAST(last_activity_at AS DATE)) AS lo,
         greatest(CAST(created_at AS DATE), CAST(last_activity_at AS DATE)) AS hi FROM users
  UNION ALL
  SELECT least(last_maintenance_date, next_maintenance_date, last_repared_at),
         greatest(last_maintenance_date, next_maintenance_date, last_repared_at) FROM trucks
)
"""

DIM_DATE_FROM_DATA_SQL = f"""
WITH bounds AS ({DATE_BOUNDS_SQL}),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_key FROM bounds WHERE lo IS NOT NULL)
SELECT date_key, CAST(day(date_key) AS INTEGER) AS day, CAST(month(date_key) AS INTEGER) AS month,
       CAST(year(date_key) AS INTEGER) AS year, CAST(quarter(date_key) AS INTEGER) AS quarter,
       CAST(isodow(date_key) - 1 AS INTEGER) AS day_of_week, dayname(date_key) AS day_name
FROM days
"""

DIM_DESTINATIONS_SQL = """
WITH pieces AS (
  SELECT id_r, pos, string_split(destinations, ',')[pos] AS destination
  FROM rehla, LATERAL (SELECT unnest(range(1, len(string_split(destinations, ',')) + 1)) AS pos)
  WHERE destinations IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY id_r, pos) AS BIGINT) AS destination_id, destination FROM pieces
"""
