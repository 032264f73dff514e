"""Scheduling reports: double bookings, and mechanics' workload per week."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A mechanic with more tasks than this on one day is overbooked.
MECHANIC_DAILY_TASKS = 3


def booking_conflicts(driver_tasks: DataFrame, mecano_tasks: DataFrame, daily_tasks: int = MECHANIC_DAILY_TASKS) -> DataFrame:
    """Double bookings per day: one row per date, conflict and resource.

    vehicle_shared: a plate booked for several drivers; driver_split: a driver
    booked on several plates; mechanic_overbooked: a mechanic with more than
    ``daily_tasks`` tasks; vehicle_in_workshop: a plate booked to drive and to
    be repaired.  ``bookings`` counts the drivers, plates, tasks and mechanic
    tasks respectively.  Plates compare in upper case without surrounding
    spaces.  Tasks without a date are left out, as are missing plates and ids.
    """
    plate = F.upper(F.trim("matricule")).alias("plate")
    driven = driver_tasks.where(F.col("date").isNotNull()).select("date", plate, "id_driver").distinct()
    repaired = mecano_tasks.where(F.col("date").isNotNull()).select("date", plate, "id_mecano")
    vehicles_driven = driven.where(F.col("plate").isNotNull()).groupBy("date", "plate").agg(F.count("id_driver").alias("bookings"))
    drivers = driven.where(F.col("id_driver").isNotNull()).groupBy("date", "id_driver").agg(F.count("plate").alias("bookings"))
    mechanics = repaired.where(F.col("id_mecano").isNotNull()).groupBy("date", "id_mecano").agg(F.count(F.lit(1)).alias("bookings"))
    vehicles_repaired = repaired.groupBy("date", "plate").agg(F.count(F.lit(1)).alias("bookings"))
    found = [
        _conflicts(vehicles_driven.where(F.col("bookings") > 1), "vehicle_shared", F.col("plate")),
        _conflicts(drivers.where(F.col("bookings") > 1), "driver_split", F.col("id_driver")),
        _conflicts(mechanics.where(F.col("bookings") > daily_tasks), "mechanic_overbooked", F.col("id_mecano")),
        _conflicts(vehicles_repaired.join(vehicles_driven, ["date", "plate"], "left_semi"), "vehicle_in_workshop", F.col("plate")),
    ]
    return reduce(DataFrame.unionByName, found)


def _conflicts(frame: DataFrame, conflict: str, resource: Column) -> DataFrame:
    return frame.select("date", F.lit(conflict).alias("conflict"), resource.cast("string").alias("resource"), "bookings")


def mechanic_workload_by_week(mecano: DataFrame, mecano_tasks: DataFrame) -> DataFrame:
    """Scheduled, approved, finished and confirmed tasks per mechanic and week.

    week_start is the Monday of the task's week; tasks without a date share a
    row without one.  A finished task awaits confirmation or has it.  Tasks
    of unknown mechanics are left out.
    """
    weekly = mecano_tasks.groupBy(F.col("id_mecano").alias("id"), F.trunc("date", "week").alias("week_start")).agg(
        F.count(F.lit(1)).alias("scheduled"),
        F.count_if(F.col("status") == "approved").alias("approved"),
        F.count_if(F.col("done").isin("pending_confirmation", "yes")).alias("finished"),
        F.count_if(F.col("done") == "yes").alias("confirmed"),
    )
    return mecano.select("id", "name").join(weekly, "id").select("id", "name", "week_start", "scheduled", "approved", "finished", "confirmed")


# Reference SQL (DuckDB, over views named after the operational tables);
# tests compare the reports with it.

BOOKING_CONFLICTS_SQL = f"""
WITH driven AS (SELECT date, upper(trim(matricule)) AS plate, id_driver FROM driver_tasks WHERE date IS NOT NULL),
repaired AS (SELECT date, upper(trim(matricule)) AS plate, id_mecano FROM mecano_tasks WHERE date IS NOT NULL)
SELECT date, 'vehicle_shared' AS conflict, plate AS resource, count(DISTINCT id_driver) AS bookings
FROM driven WHERE plate IS NOT NULL GROUP BY date, plate HAVING count(DISTINCT id_driver) >= 2
UNION ALL
SELECT date, 'driver_split', CAST(id_driver AS VARCHAR), count(DISTINCT plate)
FROM driven WHERE id_driver IS NOT NULL GROUP BY date, id_driver HAVING count(DISTINCT plate) >= 2
UNION ALL
SELECT date, 'mechanic_overbooked', CAST(id_mecano AS VARCHAR), count(*)
FROM repaired WHERE id_mecano IS NOT NULL GROUP BY date, id_mecano HAVING count(*) > {MECHANIC_DAILY_TASKS}
UNION ALL
SELECT date, 'vehicle_in_workshop', plate, count(*)
FROM repaired WHERE (date, plate) IN (SELECT date, plate FROM driven WHERE plate IS NOT NULL) GROUP BY date, plate
"""

MECHANIC_WORKLOAD_BY_WEEK_SQL = """
SELECT m.id, m.name, CAST(date_trunc('week', t.date) AS DATE) AS week_start,
  count(*) AS scheduled,
  count(*) FILTER (WHERE t.status = 'approved') AS approved,
  count(*) FILTER (WHERE t.done IN ('pending_confirmation', 'yes')) AS finished,
  count(*) FILTER (WHERE t.done = 'yes') AS confirmed
FROM mecano m JOIN mecano_tasks t ON t.id_mecano = m.id
GROUP BY ALL
"""
