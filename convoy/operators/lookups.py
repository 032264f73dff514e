"""Work queues, boards, directories and bulk lookups.

The service answers these for one name or plate per request.  Here each
lookup answers for every requester in one job: the requests are a DataFrame
(or, by default, every known name or plate), joined to the data instead of
queried one by one.  When a name is held by several accounts, the account
with the lowest id stands for it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoy.functions.columns import date_lit, split_pieces
from convoy.functions.keys import lowest_id_per_name

# Approval and completion values the queues look for (exact match).
PENDING = "pending"
AWAITING_CONFIRMATION = "pending_confirmation"
# Roles allowed to use the manager console, and the role whose accounts
# carry a vehicle type.
MANAGER_ROLES = ["admin", "chef"]
DRIVER_ROLE = "driver"


def pending_mechanic_tasks(mecano_tasks: DataFrame) -> DataFrame:
    """Mechanic tasks whose approval is still ``pending``."""
    return mecano_tasks.where(F.col("status") == F.lit(PENDING)).select(
        F.col("idmecano_tasks").alias("id"), "id_mecano", "tasks", "date", "model", "matricule"
    )


def pending_driver_tasks(driver_tasks: DataFrame) -> DataFrame:
    """Driver tasks whose approval is still ``pending`` (repeats kept)."""
    return driver_tasks.where(F.col("status") == F.lit(PENDING)).select("idtask", "id_driver", "task", "date", "matricule")


def tasks_awaiting_confirmation(mecano: DataFrame, mecano_tasks: DataFrame) -> DataFrame:
    """Mechanic tasks reported finished and awaiting confirmation, with the mechanic's name."""
    waiting = mecano_tasks.where(F.col("done") == F.lit(AWAITING_CONFIRMATION)).select(
        "id_mecano", "tasks", "matricule", "task_type"
    )
    names = mecano.select(F.col("id").alias("id_mecano"), F.col("name").alias("mechanic"))
    return waiting.join(names, "id_mecano").select("mechanic", F.col("tasks").alias("task"), "matricule", "task_type")


def tasks_for_vehicle(driver_tasks: DataFrame, plates: DataFrame) -> DataFrame:
    """Driver-task history of each requested plate (column ``matricule``), matched exactly."""
    wanted = plates.select("matricule").distinct()
    return driver_tasks.join(wanted, "matricule", "left_semi").select("matricule", "idtask", "date", "task")


def _requested(ids: DataFrame, names: DataFrame | None) -> DataFrame:
    """Keep only the requested usernames (column ``username``) when requests are given."""
    if names is None:
        return ids
    return ids.join(names.select("username").distinct(), "username", "left_semi")


def mechanic_agenda(mecano: DataFrame, mecano_tasks: DataFrame, day: dt.date, names: DataFrame | None = None) -> DataFrame:
    """Each mechanic name's tasks on ``day``, approved or not (optionally only the requested names)."""
    ids = _requested(lowest_id_per_name(mecano, "name", "id").select(F.col("name").alias("username"), F.col("id").alias("id_mecano")), names)
    todays = mecano_tasks.where(F.col("date") == date_lit(day)).select("id_mecano", "tasks", "model", "matricule", "task_type")
    return todays.join(ids, "id_mecano").select("username", F.col("tasks").alias("task"), "model", "matricule", "task_type")


def resolve_scanned_tasks(drivers: DataFrame, driver_tasks: DataFrame, scans: DataFrame, day: dt.date) -> DataFrame:
    """Resolve scanned QR texts (``username``, ``content``) into that driver's tasks of ``day``.

    The text is split on ',' without trimming; each piece is matched to the
    driver's tasks of the day with that id, so a repeated piece repeats its
    rows and an unknown piece gives none.
    """
    ids = lowest_id_per_name(drivers, "username", "id")
    pieces = scans.join(ids, "username").select(
        "username", F.col("id").alias("id_driver"), F.explode(split_pieces("content")).alias("piece")
    )
    todays = driver_tasks.where(F.col("date") == date_lit(day)).select(
        F.col("idtask").alias("piece"), "id_driver", "task", "matricule"
    )
    return pieces.join(todays, ["piece", "id_driver"]).select("username", "piece", "task", "matricule")


def driver_vehicle_of_day(drivers: DataFrame, driver_tasks: DataFrame, day: dt.date, names: DataFrame | None = None) -> DataFrame:
    """Plate of each driver name's first task on ``day`` (smallest task id, then smallest plate)."""
    ids = _requested(lowest_id_per_name(drivers, "username", "id").select("username", F.col("id").alias("id_driver")), names)
    first = (
        driver_tasks.where(F.col("date") == date_lit(day))
        .groupBy("id_driver")
        .agg(F.min(F.struct("idtask", "matricule")).alias("_first"))
    )
    return first.join(ids, "id_driver").select("username", F.col("_first.matricule").alias("matricule"))


def driver_route_of_day(drivers: DataFrame, rehla: DataFrame, day: dt.date, names: DataFrame | None = None) -> DataFrame:
    """Ordered stops of each driver name's first trip (lowest trip id) on ``day``."""
    ids = _requested(lowest_id_per_name(drivers, "username", "id").select("username", F.col("id").alias("id_d")), names)
    first = rehla.where(F.col("date") == date_lit(day)).groupBy("id_d").agg(F.min_by("destinations", "id_r").alias("_stops"))
    routes = first.where(F.col("_stops").isNotNull()).join(ids, "id_d")
    return routes.select("username", F.posexplode(split_pieces("_stops")).alias("_pos", "destination")).select(
        "username", (F.col("_pos") + F.lit(1)).cast("int").alias("position"), "destination"
    )


def mechanic_task_board(mecano: DataFrame, mecano_tasks: DataFrame) -> DataFrame:
    """Every mechanic task with the mechanic's name; unknown mechanics drop out."""
    names = mecano.select(F.col("id").alias("id_mecano"), F.col("name").alias("username"))
    return mecano_tasks.select("id_mecano", "tasks", "date", "done").join(names, "id_mecano").select(
        "tasks", "date", "done", "username"
    )


def driver_task_board(drivers: DataFrame, driver_tasks: DataFrame) -> DataFrame:
    """Every driver task with the driver's username; unknown drivers drop out."""
    names = drivers.select(F.col("id").alias("id_driver"), "username")
    rows = driver_tasks.select("id_driver", F.col("task").alias("tasks"), "date", "matricule", "done")
    return rows.join(names, "id_driver").select("tasks", "date", "matricule", "done", "username")


def list_users(users: DataFrame) -> DataFrame:
    """User directory."""
    return users.select(F.col("idusers").alias("id"), "username", F.col("mail").alias("email"), "role")


def list_vehicles(trucks: DataFrame) -> DataFrame:
    """Vehicle directory."""
    return trucks.select("matricule", "type")


def user_profiles(users: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Mail and role of the lowest-id account of each requested username (default: all)."""
    first = users.groupBy("username").agg(F.min_by(F.struct("mail", "role"), F.col("idusers")).alias("_p"))
    if names is not None:
        first = first.join(names.select("username").distinct(), "username", "left_semi")
    return first.select("username", F.col("_p.mail").alias("mail"), F.col("_p.role").alias("role"))


def user_roles(users: DataFrame, drivers: DataFrame) -> DataFrame:
    """Each account's role, a driver's vehicle type, and whether it may use the manager console.

    The vehicle type is that of the lowest-id driver row with exactly the
    same username, and only for accounts whose role is exactly ``driver``.
    """
    types = drivers.groupBy("username").agg(F.min_by("type", "id").alias("_type"))
    joined = users.select("idusers", "username", "role").join(types, "username", "left")
    return joined.select(
        F.col("idusers").alias("id"),
        "username",
        "role",
        F.when(F.col("role") == F.lit(DRIVER_ROLE), F.col("_type")).alias("type"),
        F.coalesce(F.col("role").isin(MANAGER_ROLES), F.lit(False)).alias("is_manager"),
    )


def user_notifications(users: DataFrame, notifications: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Stored messages of every known recipient, or of the requested ones (repeats kept)."""
    known = _requested(users.select("username").distinct(), names)
    return notifications.join(known, "username", "left_semi").select("username", "title", "content")


def export_qr_codes(qr_table: DataFrame) -> DataFrame:
    """Stored QR images as standard Base64 text without line breaks (NULL stays NULL)."""
    encoded = F.regexp_replace(F.base64(F.col("qrcode")), "[\\r\\n]", "")
    return qr_table.select("matricule", encoded.alias("qr_code"))


# Reference SQL (DuckDB, over views named after the operational tables), in
# the plain one-request-at-a-time form; tests compare the operators with it.

PENDING_MECHANIC_TASKS_SQL = """
SELECT idmecano_tasks AS id, id_mecano, tasks, date, model, matricule FROM mecano_tasks WHERE status = 'pending'
"""

PENDING_DRIVER_TASKS_SQL = """
SELECT idtask, id_driver, task, date, matricule FROM driver_tasks WHERE status = 'pending'
"""

TASKS_AWAITING_CONFIRMATION_SQL = """
SELECT m.name AS mechanic, t.tasks AS task, t.matricule, t.task_type
FROM mecano_tasks t JOIN mecano m ON m.id = t.id_mecano WHERE t.done = 'pending_confirmation'
"""

TASKS_FOR_VEHICLE_SQL = """
SELECT t.matricule, t.idtask, t.date, t.task FROM driver_tasks t WHERE t.matricule IN (SELECT matricule FROM trucks)
"""

MECHANIC_AGENDA_SQL = """
WITH ids AS (SELECT name, min(id) AS id FROM mecano GROUP BY name)
SELECT ids.name AS username, t.tasks AS task, t.model, t.matricule, t.task_type
FROM ids JOIN mecano_tasks t ON t.id_mecano = ids.id WHERE t.date = DATE '2024-10-15'
"""

DRIVER_VEHICLE_OF_DAY_SQL = """
WITH ids AS (SELECT username, min(id) AS id FROM drivers GROUP BY username),
ranked AS (
  SELECT ids.username, t.matricule, row_number() OVER (PARTITION BY ids.username ORDER BY t.idtask, t.matricule) AS rn
  FROM ids JOIN driver_tasks t ON t.id_driver = ids.id WHERE t.date = DATE '2024-10-15'
)
SELECT username, matricule FROM ranked WHERE rn = 1
"""

DRIVER_ROUTE_OF_DAY_SQL = """
WITH ids AS (SELECT username, min(id) AS id FROM drivers GROUP BY username),
ranked AS (
  SELECT ids.username, r.destinations, row_number() OVER (PARTITION BY ids.username ORDER BY r.id_r) AS rn
  FROM ids JOIN rehla r ON r.id_d = ids.id WHERE r.date = DATE '2024-10-15'
),
firsts AS (SELECT username, string_split(destinations, ',') AS stops FROM ranked WHERE rn = 1 AND destinations IS NOT NULL)
SELECT username, CAST(pos AS INTEGER) AS position, stops[pos] AS destination
FROM firsts, LATERAL (SELECT unnest(range(1, len(stops) + 1)) AS pos)
"""

MECHANIC_TASK_BOARD_SQL = """
SELECT t.tasks, t.date, t.done, m.name AS username FROM mecano_tasks t JOIN mecano m ON m.id = t.id_mecano
"""

DRIVER_TASK_BOARD_SQL = """
SELECT t.task AS tasks, t.date, t.matricule, t.done, d.username FROM driver_tasks t JOIN drivers d ON d.id = t.id_driver
"""

LIST_USERS_SQL = """
SELECT idusers AS id, username, mail AS email, role FROM users
"""

LIST_VEHICLES_SQL = """
SELECT matricule, type FROM trucks
"""

USER_PROFILES_SQL = """
SELECT username, mail, role FROM (
  SELECT username, mail, role, row_number() OVER (PARTITION BY username ORDER BY idusers) AS rn FROM users
) WHERE rn = 1
"""

USER_ROLES_SQL = """
WITH types AS (
  SELECT username, type FROM (SELECT username, type, row_number() OVER (PARTITION BY username ORDER BY id) AS rn FROM drivers) WHERE rn = 1
)
SELECT u.idusers AS id, u.username, u.role, CASE WHEN u.role = 'driver' THEN t.type END AS type,
       coalesce(u.role IN ('admin', 'chef'), false) AS is_manager
FROM users u LEFT JOIN types t ON t.username = u.username
"""

USER_NOTIFICATIONS_SQL = """
SELECT n.username, n.title, n.content FROM notifications n WHERE n.username IN (SELECT username FROM users)
"""

EXPORT_QR_CODES_SQL = """
SELECT matricule, to_base64(qrcode) AS qr_code FROM pickup
"""
