"""Warehouse facts built from the operational tables.

Measures that the fact stores per mechanic, per driver or per username are
computed with a grouped aggregate and joined back on the group key, rather
than with a window over the group: the aggregate combines partially before
the shuffle, so a mechanic or driver holding a large share of the rows does
not end up as one oversized window task, and the join back is either
broadcast (the planner measures the aggregate) or split by adaptive skew
handling.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoy.functions.calendar import key_in_range, with_bounds
from convoy.functions.columns import date_lit, decimal_text, percentage, split_pieces
from convoy.operators.dimensions import (
    DATE_BOUNDS_SQL,
    DIM_TASKS_SQL,
    MART_CALENDAR_END,
    MART_CALENDAR_START,
    date_bounds,
    dim_tasks,
)

# Role values the warehouse treats as drivers and as mechanics (exact match).
DRIVER_ROLE = "driver"
MECHANIC_ROLE = "mecano"
# Status values counted by the user fact (exact match).
ACTIVE = "active"
INACTIVE = "inactive"
# Completion value of a finished task.
DONE = "yes"


def _ids_with_role(users: DataFrame, role: str, alias: str) -> DataFrame:
    return users.where(F.col("role") == F.lit(role)).select(F.col("idusers").alias(alias))


def fact_user_management(users: DataFrame) -> DataFrame:
    """Hire and last-active dates per account, with activity and status measures.

    Equal to ``user_measures(fact_users(users))``, computed in one pass:
    since a user id belongs to one username, its activity count is the
    number of dated accounts sharing that username, so it is aggregated per
    name next to the name join instead of once more per user id.
    """
    dated = users.where(F.col("created_at").isNotNull() & F.col("last_activity_at").isNotNull()).select(
        "username",
        F.to_date("created_at").alias("hire_date"),
        F.to_date("last_activity_at").alias("last_time_active"),
        "status",
    )
    per_name = dated.groupBy("username").agg(F.count(F.lit(1)).alias("activity_count"))
    ids = users.select("username", F.col("idusers").alias("user_id"))
    rows = dated.join(ids, "username").join(per_name, "username")
    active = (F.col("status") == F.lit(ACTIVE)).cast("int")
    inactive = (F.col("status") == F.lit(INACTIVE)).cast("int")
    measured = rows.select(
        "user_id",
        "hire_date",
        "last_time_active",
        "status",
        "activity_count",
        F.coalesce(active, F.lit(0)).alias("active_users_count"),
        F.coalesce(inactive, F.lit(0)).alias("inactive_users_count"),
    )
    retention = F.try_divide(
        F.col("active_users_count").cast("double"),
        (F.col("active_users_count") + F.col("inactive_users_count")).cast("double"),
    )
    return measured.withColumn("retention_rate", retention).withColumn(
        "engagement_score", F.lit(0.5) * F.col("activity_count") + F.lit(0.3) * F.col("retention_rate")
    )


def fact_users(users: DataFrame) -> DataFrame:
    """Hire and last-active dates per account, user id found by username (shared names fan out).

    Accounts lacking either timestamp are dropped; every remaining account
    row is matched to every account with exactly the same username.
    """
    dated = users.where(F.col("created_at").isNotNull() & F.col("last_activity_at").isNotNull()).select(
        "username",
        F.to_date("created_at").alias("hire_date"),
        F.to_date("last_activity_at").alias("last_time_active"),
        "status",
    )
    ids = users.select("username", F.col("idusers").alias("user_id"))
    return dated.join(ids, "username").select("user_id", "hire_date", "last_time_active", "status")


def user_measures(user_facts: DataFrame) -> DataFrame:
    """Activity count, status flags, retention rate and engagement score of user-fact rows.

    activity_count is the number of rows with the row's user id, aggregated
    and joined back rather than counted in a window over the user.
    """
    counts = user_facts.groupBy("user_id").agg(F.count(F.lit(1)).alias("activity_count"))
    rows = user_facts.join(counts, "user_id")
    active = F.coalesce((F.col("status") == F.lit(ACTIVE)).cast("int"), F.lit(0))
    inactive = F.coalesce((F.col("status") == F.lit(INACTIVE)).cast("int"), F.lit(0))
    measured = rows.select(
        "user_id",
        "hire_date",
        "last_time_active",
        "status",
        "activity_count",
        active.alias("active_users_count"),
        inactive.alias("inactive_users_count"),
    )
    retention = F.try_divide(
        F.col("active_users_count").cast("double"),
        (F.col("active_users_count") + F.col("inactive_users_count")).cast("double"),
    )
    return measured.withColumn("retention_rate", retention).withColumn(
        "engagement_score", F.lit(0.5) * F.col("activity_count") + F.lit(0.3) * F.col("retention_rate")
    )


def fact_vehicle_maintenance(users: DataFrame, trucks: DataFrame, as_of: dt.date, bounds: DataFrame | None = None) -> DataFrame:
    """Maintenance snapshot per vehicle: calendar keys, planned interval, days since repair."""
    bounds = bounds if bounds is not None else date_bounds(users, trucks)
    framed = with_bounds(trucks, bounds)
    return framed.select(
        F.col("matricule").alias("vehicle_id"),
        key_in_range(F.col("last_maintenance_date")).alias("last_maintenance_date_key"),
        key_in_range(F.col("next_maintenance_date")).alias("next_maintenance_date_key"),
        key_in_range(F.col("last_repared_at")).alias("last_repared_at_key"),
        F.datediff("next_maintenance_date", "last_maintenance_date").alias("maintenance_interval"),
        F.datediff(date_lit(as_of), F.col("last_repared_at")).alias("time_since_last_repair"),
    )


def fact_mechanic_tasks(
    users: DataFrame,
    trucks: DataFrame,
    driver_tasks: DataFrame,
    mecano_tasks: DataFrame,
    bounds: DataFrame | None = None,
    mechanic_role: str = MECHANIC_ROLE,
) -> DataFrame:
    """One row per mechanic task with completion measures per mechanic and per mechanic and model.

    * Only tasks of accounts whose role is exactly ``mechanic_role`` (by
      default ``mecano``) are kept.
    * The vehicle, and the model the per-model measures use, come from the
      fleet table (not the model typed on the task); an unknown plate gives
      a NULL vehicle_id.
    * ``done`` is read from the task dimension, where a driver task with the
      same id text comes first: when such driver rows exist their smallest
      ``done`` wins, otherwise the task's own.
    * Per-model measures are all NULL for an unknown vehicle, a NULL model,
      or a pair with nothing done.
    """
    bounds = bounds if bounds is not None else date_bounds(users, trucks)
    mechanics = _ids_with_role(users, mechanic_role, "id_mecano")
    tasks = mecano_tasks.join(mechanics, "id_mecano", "left_semi").select(
        "id_mecano", "idmecano_tasks", "date", "matricule", "done"
    )
    vehicles = trucks.select("matricule", F.col("model").alias("vehicle_model"), F.lit(True).alias("_known_vehicle"))
    # Only driver ids written as plain integers can equal a mechanic id's text;
    # filtering first keeps the other driver tasks out of the shuffle.
    shadowing = (
        driver_tasks.where(F.col("idtask").rlike("^-?[0-9]+$"))
        .groupBy(F.col("idtask").alias("task_id"))
        .agg(F.min("done").alias("_driver_done"), F.lit(True).alias("_shadowed"))
    )
    rows = (
        tasks.withColumn("task_id", decimal_text("idmecano_tasks"))
        .join(vehicles, "matricule", "left")
        .join(shadowing, "task_id", "left")
    )
    rows = with_bounds(rows, bounds).select(
        F.col("id_mecano").alias("user_id"),
        "task_id",
        key_in_range(F.col("date")).alias("task_date_key"),
        F.when(F.col("_known_vehicle"), F.col("matricule")).alias("vehicle_id"),
        "vehicle_model",
        F.when(F.col("_shadowed"), F.col("_driver_done")).otherwise(F.col("done")).alias("done"),
    )
    is_done = F.col("done") == F.lit(DONE)
    # One aggregate per (mechanic, model), NULL model included; the
    # per-mechanic counts are summed from it, so the task rows are grouped once.
    pairs = rows.groupBy("user_id", "vehicle_model").agg(
        F.count(F.lit(1)).alias("_pair_tasks"),
        F.count_if(is_done).alias("_pair_done"),
    )
    per_user = pairs.groupBy("user_id").agg(
        F.sum("_pair_tasks").cast("long").alias("total_tasks"),
        F.sum("_pair_done").cast("long").alias("total_done_tasks"),
    )
    per_model = pairs.where(F.col("vehicle_model").isNotNull() & (F.col("_pair_done") > 0))
    joined = rows.join(per_user, "user_id").join(per_model, ["user_id", "vehicle_model"], "left")
    return joined.select(
        "user_id",
        "task_id",
        "task_date_key",
        "vehicle_id",
        "total_tasks",
        "total_done_tasks",
        percentage(F.col("total_done_tasks"), F.col("total_tasks")).alias("percentage_tasks_done"),
        F.col("_pair_done").alias("tasks_done_per_model"),
        F.col("_pair_tasks").alias("total_tasks_per_model"),
        percentage(F.col("_pair_done"), F.col("_pair_tasks")).alias("percentage_tasks_done_per_model"),
    )


def driver_task_rows(
    users: DataFrame,
    trucks: DataFrame,
    driver_tasks: DataFrame,
    rehla: DataFrame,
    bounds: DataFrame | None = None,
    totals_grain: str = "trip",
) -> DataFrame:
    """The rows of ``fact_driver_tasks`` before the fleet totals are attached.

    Queries that read no totals use these, so the trips are aggregated once.
    ``_pairs`` and ``_pair_km`` are each row's part of the totals.
    """
    if totals_grain not in ("trip", "task"):
        raise ValueError(f"totals_grain must be 'trip' or 'task', not {totals_grain!r}")
    bounds = bounds if bounds is not None else date_bounds(users, trucks)
    trips = (
        rehla.where(F.col("id_task").isNotNull())
        .groupBy(F.col("id_task").alias("idtask"))
        .agg(
            F.sum("km").alias("_trip_km"),
            F.count(F.lit(1)).alias("_trips"),
            F.min_by("destinations", "id_r").alias("destinations"),
        )
    )
    copies = driver_tasks.groupBy("idtask").agg(F.count(F.lit(1)).alias("_copies"))
    per_task = trips.join(copies, "idtask").select(
        "idtask",
        "_trips",
        "destinations",
        (F.col("_copies") * F.coalesce(F.col("_trip_km"), F.lit(0.0))).alias("km_covered"),
    )
    drivers = _ids_with_role(users, DRIVER_ROLE, "id_driver")
    plates = trucks.select("matricule")
    kept = (
        driver_tasks.select("idtask", "id_driver", "date", "matricule")
        .join(drivers, "id_driver", "left_semi")
        .join(plates, "matricule", "left_semi")
        .join(per_task, "idtask")
    )
    kept = with_bounds(kept, bounds).select(
        F.col("id_driver").alias("user_id"),
        F.col("idtask").alias("task_id"),
        key_in_range(F.col("date")).alias("task_date_key"),
        "matricule",
        "km_covered",
        "destinations",
        (F.col("_trips") if totals_grain == "trip" else F.lit(1).cast("long")).alias("_trips"),
    )
    return kept.groupBy("user_id", "task_id", "task_date_key").agg(
        F.max("km_covered").alias("km_covered"),
        F.max("destinations").alias("destinations"),
        F.min("matricule").alias("vehicle_id"),
        F.sum("_trips").alias("_pairs"),
        F.sum(F.col("_trips") * F.col("km_covered")).alias("_pair_km"),
    )


def fact_driver_tasks(
    users: DataFrame,
    trucks: DataFrame,
    driver_tasks: DataFrame,
    rehla: DataFrame,
    bounds: DataFrame | None = None,
    totals_grain: str = "trip",
) -> DataFrame:
    """One row per driven task with its distance, first trip's stops and fleet totals.

    The trips are aggregated per task id before any join (sum of km, number
    of trips, stops of the lowest trip id), so no trip-grain rows are ever
    joined to tasks.  A task id's distance counts each of its trips once per
    task row carrying that id.  Fleet totals are counted at trip grain:
    each kept task row weighs as many times as its task has trips.  A row
    is kept when its driver is an account with role ``driver`` and its
    plate is a known vehicle.  With ``totals_grain="task"`` each kept task
    row counts once in the totals instead.
    """
    # The totals are summed from the grouped rows, so both uses share the
    # trip aggregation and its exchanges instead of recomputing them.
    rows = driver_task_rows(users, trucks, driver_tasks, rehla, bounds, totals_grain)
    totals = rows.agg(
        F.coalesce(F.sum("_pair_km"), F.lit(0.0)).alias("total_km_covered"),
        F.coalesce(F.sum("_pairs"), F.lit(0)).cast("long").alias("total_tasks"),
    ).withColumn(
        "average_km_per_task",
        F.coalesce(F.try_divide(F.col("total_km_covered"), F.col("total_tasks").cast("double")), F.lit(0.0)),
    )
    return rows.crossJoin(F.broadcast(totals)).select(
        "user_id",
        "task_id",
        "task_date_key",
        "km_covered",
        "destinations",
        "vehicle_id",
        "total_km_covered",
        "total_tasks",
        "average_km_per_task",
    )


def fact_driver_destinations(
    users: DataFrame,
    driver_tasks: DataFrame,
    mecano_tasks: DataFrame,
    rehla: DataFrame,
    calendar_start: dt.date = MART_CALENDAR_START,
    calendar_end: dt.date = MART_CALENDAR_END,
) -> DataFrame:
    """One row per stop of each driver trip, per task-dimension row its task id matches.

    A NULL stop list gives one NULL stop.  Instead of joining trips to the
    task dimension (whose task ids repeat), the dimension is reduced to one
    row per task id with its multiplicity, joined one-to-one, and each stop
    is then repeated that many times.  Trips without a task id, which would all
    meet in one task, are left out of that join.  date_id counts days from the
    start of the fixed calendar, NULL outside it.
    """
    drivers = _ids_with_role(users, DRIVER_ROLE, "id_d")
    trips = rehla.join(drivers, "id_d", "left_semi").select("id_d", "date", "destinations", "id_task")
    multiplicity = dim_tasks(driver_tasks, mecano_tasks).groupBy(F.col("task_id").alias("id_task")).agg(
        F.count(F.lit(1)).alias("_matches")
    )
    with_task, without = trips.where("id_task IS NOT NULL"), trips.where("id_task IS NULL")
    linked = with_task.join(multiplicity, "id_task", "left").unionByName(without.withColumn("_matches", F.lit(None).cast("bigint")))
    in_calendar = (F.col("date") >= date_lit(calendar_start)) & (F.col("date") <= date_lit(calendar_end))
    stops = linked.select(
        F.col("id_d").alias("user_id"),
        F.when(in_calendar, F.datediff(F.col("date"), date_lit(calendar_start))).cast("long").alias("date_id"),
        F.explode_outer(split_pieces("destinations")).alias("destination"),
        F.when(F.col("_matches").isNotNull(), F.col("id_task")).alias("_task"),
        "_matches",
    )
    return stops.select(
        "user_id",
        "date_id",
        "destination",
        F.explode_outer(F.array_repeat(F.col("_task"), F.col("_matches").cast("int"))).alias("task_id"),
    )


# Reference SQL (DuckDB, over views named after the operational tables) stating
# what each fact holds, in the plain join-then-deduplicate form; tests compare
# the operators with it.

FACT_USER_MANAGEMENT_SQL = """
WITH dated AS (
  SELECT username, CAST(created_at AS DATE) AS hire_date, CAST(last_activity_at AS DATE) AS last_time_active, status
  FROM users WHERE created_at IS NOT NULL AND last_activity_at IS NOT NULL
),
rows AS (
  SELECT v.idusers AS user_id, d.hire_date, d.last_time_active, d.status
  FROM dated d JOIN users v ON v.username = d.username
),
counted AS (
  SELECT *, count(*) OVER (PARTITION BY user_id) AS activity_count,
         CASE WHEN status = 'active' THEN 1 ELSE 0 END AS active_users_count,
         CASE WHEN status = 'inactive' THEN 1 ELSE 0 END AS inactive_users_count
  FROM rows
)
SELECT user_id, hire_date, last_time_active, status, CAST(activity_count AS BIGINT) AS activity_count,
       CAST(active_users_count AS INTEGER) AS active_users_count, CAST(inactive_users_count AS INTEGER) AS inactive_users_count,
       CASE WHEN active_users_count + inactive_users_count = 0 THEN NULL
            ELSE active_users_count / (active_users_count + inactive_users_count) END AS retention_rate,
       CASE WHEN active_users_count + inactive_users_count = 0 THEN NULL
            ELSE 0.5 * activity_count + 0.3 * (active_users_count / (active_users_count + inactive_users_count)) END AS engagement_score
FROM counted
"""

FACT_VEHICLE_MAINTENANCE_SQL = f"""
WITH bounds AS ({DATE_BOUNDS_SQL})
SELECT matricule AS vehicle_id,
       CASE WHEN last_maintenance_date BETWEEN lo AND hi THEN last_maintenance_date END AS last_maintenance_date_key,
       CASE WHEN next_maintenance_date BETWEEN lo AND hi THEN next_maintenance_date END AS next_maintenance_date_key,
       CASE WHEN last_repared_at BETWEEN lo AND hi THEN last_repared_at END AS last_repared_at_key,
       CAST(next_maintenance_date - last_maintenance_date AS INTEGER) AS maintenance_interval,
       CAST(DATE '2024-12-31' - last_repared_at AS INTEGER) AS time_since_last_repair
FROM trucks, bounds
"""

FACT_MECHANIC_TASKS_SQL = f"""
WITH bounds AS ({DATE_BOUNDS_SQL}),
dim_tasks AS ({DIM_TASKS_SQL}),
driver_done AS (
  SELECT task_id, min(done) AS done FROM dim_tasks WHERE task_for = 'driver' GROUP BY task_id
),
rows AS (
  SELECT m.id_mecano AS user_id, CAST(m.idmecano_tasks AS VARCHAR) AS task_id,
         CASE WHEN m.date BETWEEN b.lo AND b.hi THEN m.date END AS task_date_key,
         t.matricule AS vehicle_id, t.model AS vehicle_model,
         CASE WHEN dd.task_id IS NOT NULL THEN dd.done ELSE m.done END AS done
  FROM mecano_tasks m
  JOIN users u ON u.idusers = m.id_mecano AND u.role = 'mecano'
  CROSS JOIN bounds b
  LEFT JOIN trucks t ON t.matricule = m.matricule
  LEFT JOIN driver_done dd ON dd.task_id = CAST(m.idmecano_tasks AS VARCHAR)
),
measured AS (
  SELECT *,
    count(*) OVER (PARTITION BY user_id) AS total_tasks,
    count(*) FILTER (WHERE done = 'yes') OVER (PARTITION BY user_id) AS total_done_tasks,
    count(*) OVER (PARTITION BY user_id, vehicle_model) AS pair_tasks,
    count(*) FILTER (WHERE done = 'yes') OVER (PARTITION BY user_id, vehicle_model) AS pair_done
  FROM rows
)
SELECT user_id, task_id, task_date_key, vehicle_id,
       CAST(total_tasks AS BIGINT) AS total_tasks, CAST(total_done_tasks AS BIGINT) AS total_done_tasks,
       100.0 * total_done_tasks / total_tasks AS percentage_tasks_done,
       CAST(CASE WHEN vehicle_model IS NOT NULL AND pair_done > 0 THEN pair_done END AS BIGINT) AS tasks_done_per_model,
       CAST(CASE WHEN vehicle_model IS NOT NULL AND pair_done > 0 THEN pair_tasks END AS BIGINT) AS total_tasks_per_model,
       CASE WHEN vehicle_model IS NOT NULL AND pair_done > 0 THEN 100.0 * pair_done / pair_tasks END AS percentage_tasks_done_per_model
FROM measured
"""

FACT_DRIVER_TASKS_SQL = f"""
WITH bounds AS ({DATE_BOUNDS_SQL}),
pairs AS (
  SELECT t.idtask, t.id_driver, t.date, t.matricule, r.id_r, r.km, r.destinations
  FROM driver_tasks t JOIN rehla r ON r.id_task = t.idtask
),
task_km AS (SELECT idtask, coalesce(sum(km), 0) AS km_covered FROM pairs GROUP BY idtask),
kept AS (
  SELECT p.*, k.km_covered FROM pairs p JOIN task_km k USING (idtask)
  WHERE p.id_driver IN (SELECT idusers FROM users WHERE role = 'driver')
    AND p.matricule IN (SELECT matricule FROM trucks)
),
totals AS (SELECT count(*) AS total_tasks, coalesce(sum(km_covered), 0) AS total_km FROM kept),
keyed AS (
  SELECT kept.*, CASE WHEN date BETWEEN lo AND hi THEN date END AS task_date_key FROM kept, bounds
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id_driver, idtask, task_date_key ORDER BY id_r, matricule) AS rn FROM keyed
)
SELECT id_driver AS user_id, idtask AS task_id, task_date_key, CAST(km_covered AS DOUBLE) AS km_covered, destinations,
       matricule AS vehicle_id, CAST(total_km AS DOUBLE) AS total_km_covered, CAST(total_tasks AS BIGINT) AS total_tasks,
       CASE WHEN total_tasks = 0 THEN 0.0 ELSE total_km / total_tasks END AS average_km_per_task
FROM ranked, totals WHERE rn = 1
"""

FACT_DRIVER_DESTINATIONS_SQL = f"""
WITH dim_tasks AS ({DIM_TASKS_SQL}),
trips AS (
  SELECT r.* FROM rehla r WHERE r.id_d IN (SELECT idusers FROM users WHERE role = 'driver')
),
pieces AS (
  SELECT id_d, date, id_task, unnest(CASE WHEN destinations IS NULL THEN [NULL] ELSE string_split(destinations, ',') END) AS destination
  FROM trips
)
SELECT p.id_d AS user_id,
       CASE WHEN p.date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' THEN CAST(p.date - DATE '2024-01-01' AS BIGINT) END AS date_id,
       p.destination, t.task_id
FROM pieces p LEFT JOIN dim_tasks t ON t.task_id = p.id_task
"""
