"""Fleet-health reports: suspicious trips, vehicles due for maintenance, vehicle utilisation.

Each reads the operational tables directly, aggregates per driver, plate or
task before joining, and answers for the whole fleet in one job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoy.functions.columns import date_lit

# A single trip longer than this many kilometres is treated as a typing error.
IMPLAUSIBLE_KM = 10000.0
# Vehicles whose next maintenance falls within this many days are listed.
MAINTENANCE_HORIZON_DAYS = 14
DONE = "yes"


def trip_anomalies(drivers: DataFrame, driver_tasks: DataFrame, rehla: DataFrame, implausible_km: float = IMPLAUSIBLE_KM) -> DataFrame:
    """One line per driver account counting its suspicious trips.

    missing_km: km is NULL; non_positive_km: km <= 0; implausible_km: km at
    or above the limit; missing_stops: NULL or empty stop list;
    unknown_task: the linked task id matches no driver task;
    other_drivers_task: the linked task id exists but none of its rows
    belongs to the trip's driver.  Drivers without trips have zeros.  Trips are
    counted per driver and task before they meet the tasks, so neither a busy
    driver nor the many trips without a task load one task of the join.
    """
    known = driver_tasks.select(F.col("idtask").alias("id_task")).distinct().withColumn("_known", F.lit(True))
    own = (
        driver_tasks.select(F.col("idtask").alias("id_task"), F.col("id_driver").alias("id_d"))
        .distinct()
        .withColumn("_own", F.lit(True))
    )
    per_task = rehla.groupBy("id_d", "id_task").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("km").isNull()).alias("missing_km"),
        F.count_if(F.col("km") <= F.lit(0.0)).alias("non_positive_km"),
        F.count_if(F.col("km") >= F.lit(float(implausible_km))).alias("implausible_km"),
        F.count_if(F.col("destinations").isNull() | (F.col("destinations") == F.lit(""))).alias("missing_stops"),
    )
    simple = ["trips", "missing_km", "non_positive_km", "implausible_km", "missing_stops"]
    linked, is_known = F.col("id_task").isNotNull(), F.col("_known").isNotNull()
    checked = per_task.join(known, "id_task", "left").join(own, ["id_task", "id_d"], "left")
    counts = checked.groupBy(F.col("id_d").alias("id")).agg(
        *[F.sum(m).alias(m) for m in simple],
        F.sum(F.when(linked & ~is_known, F.col("trips"))).alias("unknown_task"),
        F.sum(F.when(linked & is_known & F.col("_own").isNull(), F.col("trips"))).alias("other_drivers_task"),
    )
    measures = [*simple, "unknown_task", "other_drivers_task"]
    joined = drivers.select("id", "username").join(counts, "id", "left")
    return joined.select("id", "username", *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in measures])


def maintenance_due(trucks: DataFrame, mecano_tasks: DataFrame, day: dt.date, horizon_days: int = MAINTENANCE_HORIZON_DAYS) -> DataFrame:
    """Vehicles whose next maintenance is overdue or due within the horizon after ``day``.

    days_until_due is negative when overdue; open_tasks counts the plate's
    mechanic tasks not marked done (NULL done counts as open).
    """
    limit = date_lit(day + dt.timedelta(days=horizon_days))
    due = trucks.where(F.col("next_maintenance_date") <= limit).select(
        "matricule", "type", "model", "status", "next_maintenance_date"
    )
    open_tasks = (
        mecano_tasks.where(F.col("done").isNull() | (F.col("done") != F.lit(DONE)))
        .groupBy("matricule")
        .agg(F.count(F.lit(1)).alias("open_tasks"))
    )
    joined = due.join(open_tasks, "matricule", "left")
    return joined.select(
        "matricule",
        "type",
        "model",
        "status",
        "next_maintenance_date",
        F.datediff(F.col("next_maintenance_date"), date_lit(day)).alias("days_until_due"),
        F.coalesce(F.col("open_tasks"), F.lit(0)).cast("long").alias("open_tasks"),
    )


def vehicle_utilization(trucks: DataFrame, driver_tasks: DataFrame, rehla: DataFrame, year: int) -> DataFrame:
    """Per fleet vehicle and month of ``year``: busy days, their share of the month, linked trips and km.

    A vehicle-month appears when the vehicle has a driver task dated that
    month or a trip that month linked to one of its tasks.  busy_days counts
    distinct task dates; trips are linked through their task id to every
    plate that task id was given (plates compare exactly).  Trips are
    summed per task and month before they meet the vehicles.
    """
    plates = trucks.select("matricule")
    in_year = (F.col("date") >= date_lit(f"{year}-01-01")) & (F.col("date") < date_lit(f"{year + 1}-01-01"))
    month = F.date_format("date", "yyyy-MM")
    tasks = driver_tasks.where(in_year).join(plates, "matricule", "left_semi")
    busy = tasks.groupBy("matricule", month.alias("month")).agg(F.count_distinct("date").alias("busy_days"))
    task_plates = driver_tasks.join(plates, "matricule", "left_semi").select(F.col("idtask").alias("id_task"), "matricule").distinct()
    per_task = (
        rehla.where(in_year & F.col("id_task").isNotNull())
        .groupBy("id_task", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("_trips"), F.sum("km").alias("_km"))
    )
    linked = (
        per_task.join(task_plates, "id_task")
        .groupBy("matricule", "month")
        .agg(F.sum("_trips").alias("trips"), F.sum("_km").alias("km"))
    )
    joined = busy.join(linked, ["matricule", "month"], "full")
    days_in_month = F.dayofmonth(F.last_day(F.to_date(F.concat(F.col("month"), F.lit("-01")))))
    busy_days = F.coalesce(F.col("busy_days"), F.lit(0)).cast("long")
    return joined.select(
        "matricule",
        "month",
        busy_days.alias("busy_days"),
        (busy_days.cast("double") / days_in_month.cast("double")).alias("utilization"),
        F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("trips"),
        F.coalesce(F.col("km"), F.lit(0.0)).alias("km"),
    )


# Reference SQL (DuckDB, over views named after the operational tables);
# tests compare the reports with it.

TRIP_ANOMALIES_SQL = f"""
SELECT d.id, d.username,
  CAST(count(r.id_d) AS BIGINT) AS trips,
  CAST(count(*) FILTER (WHERE r.id_d IS NOT NULL AND r.km IS NULL) AS BIGINT) AS missing_km,
  CAST(count(*) FILTER (WHERE r.km <= 0) AS BIGINT) AS non_positive_km,
  CAST(count(*) FILTER (WHERE r.km >= {IMPLAUSIBLE_KM}) AS BIGINT) AS implausible_km,
  CAST(count(*) FILTER (WHERE r.id_d IS NOT NULL AND (r.destinations IS NULL OR r.destinations = '')) AS BIGINT) AS missing_stops,
  CAST(count(*) FILTER (WHERE r.id_task IS NOT NULL AND r.id_task NOT IN (SELECT idtask FROM driver_tasks WHERE idtask IS NOT NULL)) AS BIGINT) AS unknown_task,
  CAST(count(*) FILTER (WHERE r.id_task IN (SELECT idtask FROM driver_tasks)
        AND NOT EXISTS (SELECT 1 FROM driver_tasks t WHERE t.idtask = r.id_task AND t.id_driver = r.id_d)) AS BIGINT) AS other_drivers_task
FROM drivers d LEFT JOIN rehla r ON r.id_d = d.id
GROUP BY d.id, d.username
"""

MAINTENANCE_DUE_SQL = f"""
SELECT t.matricule, t.type, t.model, t.status, t.next_maintenance_date,
  CAST(t.next_maintenance_date - DATE '2024-10-15' AS INTEGER) AS days_until_due,
  CAST((SELECT count(*) FROM mecano_tasks m WHERE m.matricule = t.matricule AND (m.done IS NULL OR m.done <> 'yes')) AS BIGINT) AS open_tasks
FROM trucks t
WHERE t.next_maintenance_date <= DATE '2024-10-15' + INTERVAL {MAINTENANCE_HORIZON_DAYS} DAY
"""

VEHICLE_UTILIZATION_SQL = """
WITH tasks AS (SELECT * FROM driver_tasks WHERE matricule IN (SELECT matricule FROM trucks)),
busy AS (
  SELECT matricule, strftime(date, '%Y-%m') AS month, count(DISTINCT date) AS busy_days
  FROM tasks WHERE year(date) = 2024 GROUP BY 1, 2
),
pairs AS (SELECT DISTINCT idtask, matricule FROM tasks),
linked AS (
  SELECT p.matricule, strftime(r.date, '%Y-%m') AS month, count(*) AS trips, sum(r.km) AS km
  FROM rehla r JOIN pairs p ON p.idtask = r.id_task WHERE year(r.date) = 2024 GROUP BY 1, 2
)
SELECT coalesce(b.matricule, l.matricule) AS matricule, coalesce(b.month, l.month) AS month,
       CAST(coalesce(b.busy_days, 0) AS BIGINT) AS busy_days,
       coalesce(b.busy_days, 0) / CAST(day(last_day(CAST(coalesce(b.month, l.month) || '-01' AS DATE))) AS DOUBLE) AS utilization,
       CAST(coalesce(l.trips, 0) AS BIGINT) AS trips, CAST(coalesce(l.km, 0) AS DOUBLE) AS km
FROM busy b FULL JOIN linked l ON b.matricule = l.matricule AND b.month = l.month
"""
