"""Batch application of logged write requests.

Each operator takes the current tables and a batch of typed changes (one
row per accepted request, with its ``request_id``) and returns the next
versions of the tables it touches.  The result equals applying the requests
one at a time in ``request_id`` order:

* appends get dense new ids: the current maximum plus the request's rank;
* updates keep, per row and per column, the value of the last request that
  writes that column (a "written" flag, not ``coalesce``, because a request
  may write NULL);
* lookups by name resolve to the lowest id holding the name.

Per-key reductions use ``max_by``/``min`` aggregates, which combine on each
partition before the shuffle, so a key with very many requests stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoy.functions.keys import last_write, latest_per_key, lowest_id_per_name, range_bounds, with_dense_ids
from convoy.operators.requests import REQUEST_LOG_VALIDATION_SQL

# Values written by the service (exact strings).
NEW_TASK_STATUS = "pending"
NEW_TASK_DONE = "no"
APPROVED = "approved"
AWAITING_CONFIRMATION = "pending_confirmation"
DONE = "yes"
AVAILABLE = "dispo"
BROKEN_DOWN = "en panne"
IN_MAINTENANCE = "maintenance"
MAINTENANCE = "maintenance"
REPAIR = "reparation"
# Roles that also get a row in a role table, and the table each one goes to.
ROLE_TABLES = {"driver": "drivers", "mechanic": "mecano", "chef": "chef"}
# Vehicle types with a QR table of their own.
QR_TABLE_TYPES = ["pickup", "truck", "semi"]
# Supervisor message titles are signed with the sender.
SIGNATURE_SEPARATOR = " by "


def _max_of(frame: DataFrame, column: str) -> DataFrame:
    return frame.agg(F.max(column).alias("_max"))


def _apply_updates(table: DataFrame, key: str, updates: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each column of the rows whose key has an update that writes it.

    ``updates`` holds one row per key with ``<col>__written`` and
    ``<col>__value`` for every column in ``columns``.
    """
    joined = table.join(updates, key, "left")
    out = []
    for name in table.columns:
        if name in columns:
            out.append(F.when(F.coalesce(F.col(f"{name}__written"), F.lit(False)), F.col(f"{name}__value")).otherwise(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return joined.select(*out)


# --- accounts -------------------------------------------------------------------


def add_users(
    users: DataFrame,
    drivers: DataFrame,
    mecano: DataFrame,
    chef: DataFrame,
    changes: DataFrame,
    role_tables: dict[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Onboard accounts: new ids after the current maximum, appended users and role rows.

    ``changes``: request_id, received_at, username, email, role, vehicle_type.
    ``role_tables`` maps the role values that also get a row in the
    drivers, mecano and chef tables (by default ``ROLE_TABLES``).
    """
    roles = {table: role for role, table in (role_tables or ROLE_TABLES).items()}
    numbered = with_dense_ids(changes, ["request_id"], "idusers", base=_max_of(users, "idusers"))
    new_users = numbered.select(
        "idusers",
        "username",
        F.col("email").alias("mail"),
        "role",
        F.lit(None).cast("string").alias("status"),
        F.col("received_at").alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("last_activity_at"),
    )
    role = F.col("role")
    new_drivers = numbered.where(role == F.lit(roles["drivers"])).select(
        F.col("idusers").alias("id"), "username", F.col("vehicle_type").alias("type"), F.lit(None).cast("string").alias("token")
    )
    new_mecano = numbered.where(role == F.lit(roles["mecano"])).select(
        F.col("idusers").alias("id"), F.col("username").alias("name"), F.lit(None).cast("string").alias("token")
    )
    new_chef = numbered.where(role == F.lit(roles["chef"])).select(
        F.col("idusers").alias("idchef"), "username", F.lit(None).cast("string").alias("token")
    )
    return {
        "users": users.unionByName(new_users),
        "drivers": drivers.unionByName(new_drivers),
        "mecano": mecano.unionByName(new_mecano),
        "chef": chef.unionByName(new_chef),
        "users_appended": new_users,
        "drivers_appended": new_drivers,
        "mecano_appended": new_mecano,
        "chef_appended": new_chef,
    }


def update_user_status(users: DataFrame, changes: DataFrame) -> dict[str, DataFrame]:
    """Set status and last activity time on the lowest-id account of each named user.

    ``changes``: request_id, received_at, username, status.  Unknown names
    change nothing; the last request per account wins.
    """
    targets = lowest_id_per_name(users, "username", "idusers")
    per_account = changes.join(targets, "username").select(
        "idusers", "request_id", "status", F.col("received_at").alias("last_activity_at")
    )
    latest = latest_per_key(per_account, ["idusers"], "request_id", ["status", "last_activity_at"])
    updates = latest.select(
        "idusers",
        F.lit(True).alias("status__written"),
        F.col("status").alias("status__value"),
        F.lit(True).alias("last_activity_at__written"),
        F.col("last_activity_at").alias("last_activity_at__value"),
    )
    return {"users": _apply_updates(users, "idusers", updates, ["status", "last_activity_at"])}


def delete_users(users: DataFrame, changes: DataFrame) -> dict[str, DataFrame]:
    """Remove the accounts whose id is named; other tables keep their rows.  ``changes``: id."""
    doomed = changes.where(F.col("id").isNotNull()).select(F.col("id").alias("idusers")).distinct()
    return {"users": users.join(doomed, "idusers", "left_anti")}


def register_device_tokens(drivers: DataFrame, mecano: DataFrame, chef: DataFrame, changes: DataFrame) -> dict[str, DataFrame]:
    """Set the push token of every account row with the named username, per kind; never insert.

    ``changes``: request_id, kind, username, token.  Returns the next
    tables and ``changed``: kind, id, token of every row a request touched.
    """
    latest = latest_per_key(changes, ["kind", "username"], "request_id", ["token"])
    out: dict[str, DataFrame] = {}
    changed = []
    for kind, frame, id_col, name_col, table in [
        ("driver", drivers, "id", "username", "drivers"),
        ("mecano", mecano, "id", "name", "mecano"),
        ("chef", chef, "idchef", "username", "chef"),
    ]:
        tokens = latest.where(F.col("kind") == F.lit(kind)).select(
            F.col("username").alias(name_col), F.col("token").alias("_token"), F.lit(True).alias("_hit")
        )
        joined = frame.join(tokens, name_col, "left")
        hit = F.coalesce(F.col("_hit"), F.lit(False))
        out[table] = joined.select(*[F.when(hit, F.col("_token")).otherwise(F.col(c)).alias(c) if c == "token" else F.col(c) for c in frame.columns])
        changed.append(joined.where(hit).select(F.lit(kind).alias("kind"), F.col(id_col).alias("id"), F.col("_token").alias("token")))
    out["changed"] = changed[0].unionByName(changed[1]).unionByName(changed[2])
    return out


def build_notification_outbox(drivers: DataFrame, mecano: DataFrame, chef: DataFrame, notifications: DataFrame, changes: DataFrame) -> dict[str, DataFrame]:
    """Resolve each message's recipient and token; store it and produce the push outbox.

    ``changes``: request_id, kind, recipient_id, recipient_name, title,
    message, sender.  Drivers and mechanics are found by id, supervisors by
    username (lowest id).  Supervisor titles are signed ``<title> by <sender>``.
    """
    by_driver = changes.where(F.col("kind") == F.lit("driver")).join(
        drivers.select(F.col("id").alias("recipient_id"), F.col("username").alias("_user"), F.col("token").alias("_token")),
        "recipient_id",
    )
    by_mechanic = changes.where(F.col("kind") == F.lit("mecano")).join(
        mecano.select(F.col("id").alias("recipient_id"), F.col("name").alias("_user"), F.col("token").alias("_token")),
        "recipient_id",
    )
    first_chef = chef.groupBy("username").agg(F.min_by("token", "idchef").alias("_token"))
    by_chef = changes.where(F.col("kind") == F.lit("chef")).join(
        first_chef.select(F.col("username").alias("recipient_name"), F.col("username").alias("_user"), "_token"),
        "recipient_name",
    )
    resolved = by_driver.unionByName(by_mechanic).unionByName(by_chef)
    title = F.when(F.col("kind") == F.lit("chef"), F.concat(F.col("title"), F.lit(SIGNATURE_SEPARATOR), F.col("sender"))).otherwise(F.col("title"))
    outbox = resolved.select(
        "request_id",
        F.col("_user").alias("username"),
        title.alias("title"),
        F.col("message").alias("content"),
        F.col("_token").alias("token"),
    )
    push = outbox.select("request_id", "token", F.to_json(F.struct("title", "content")).alias("payload"))
    appended = outbox.select("username", "title", "content")
    return {
        "outbox": outbox,
        "push": push,
        "notifications": notifications.unionByName(appended),
        "notifications_appended": appended,
    }


# --- vehicles -------------------------------------------------------------------


def add_vehicles(trucks: DataFrame, qr_tables: dict[str, DataFrame], changes: DataFrame) -> dict[str, DataFrame]:
    """Register new plates: the first request per plate not yet in the fleet adds it.

    ``changes``: request_id, matricule, type.  New vehicles are available,
    with no model, year, mileage or dates; pickup, truck and semi plates
    also get an empty row in their type's QR table.
    """
    first = changes.groupBy("matricule").agg(F.min_by("type", "request_id").alias("type"))
    fresh = first.join(trucks.select("matricule"), "matricule", "left_anti")
    new_trucks = fresh.select(
        "matricule",
        "type",
        F.lit(None).cast("string").alias("model"),
        F.lit(None).cast("int").alias("year"),
        F.lit(None).cast("bigint").alias("mileage"),
        F.lit(AVAILABLE).alias("status"),
        F.lit(None).cast("date").alias("last_maintenance_date"),
        F.lit(None).cast("date").alias("next_maintenance_date"),
        F.lit(None).cast("date").alias("last_repared_at"),
    )
    out = {"trucks": trucks.unionByName(new_trucks), "trucks_appended": new_trucks}
    for vehicle_type in QR_TABLE_TYPES:
        rows = fresh.where(F.col("type") == F.lit(vehicle_type)).select("matricule", F.lit(None).cast("binary").alias("qrcode"))
        current = qr_tables.get(vehicle_type)
        out[vehicle_type] = rows if current is None else current.unionByName(rows)
        out[f"{vehicle_type}_appended"] = rows
    return out


def upsert_qr_codes(qr_table: DataFrame, changes: DataFrame, table_name: str = "pickup") -> dict[str, DataFrame]:
    """Insert or replace QR images of one QR table: the highest request per plate wins.

    ``changes``: request_id, table, matricule, qrcode (text, stored as UTF-8 bytes).
    """
    mine = changes.where(F.col("table") == F.lit(table_name))
    latest = latest_per_key(mine, ["matricule"], "request_id", ["qrcode"]).select(
        "matricule", F.col("qrcode").cast("binary").alias("qrcode")
    )
    kept = qr_table.join(latest.select("matricule"), "matricule", "left_anti")
    return {table_name: kept.unionByName(latest)}


# --- tasks ----------------------------------------------------------------------


def schedule_driver_tasks(driver_tasks: DataFrame, changes: DataFrame) -> dict[str, DataFrame]:
    """Append driver tasks for the day after the requested date, unchecked.

    ``changes``: request_id, idtask, id_driver, task, date, matricule.
    """
    appended = changes.select(
        "request_id",
        "idtask",
        "id_driver",
        "task",
        F.date_add(F.col("date"), 1).alias("date"),
        "matricule",
        F.lit(NEW_TASK_STATUS).alias("status"),
        F.lit(NEW_TASK_DONE).alias("done"),
    )
    return {"appended": appended, "driver_tasks": driver_tasks.unionByName(appended.drop("request_id"))}


def schedule_mechanic_tasks(trucks: DataFrame, mecano_tasks: DataFrame, changes: DataFrame) -> dict[str, DataFrame]:
    """Append mechanic tasks for the next day and mark the vehicles.

    ``changes``: request_id, id_mecano, tasks, date, model, matricule,
    task_type.  A repair request sets the vehicle ``en panne``; a
    maintenance request sets it ``maintenance`` with next_maintenance_date
    on the task's day.  Per column the last writing request wins.
    """
    numbered = with_dense_ids(changes, ["request_id"], "idmecano_tasks", base=_max_of(mecano_tasks, "idmecano_tasks"))
    new_tasks = numbered.select(
        "idmecano_tasks",
        "id_mecano",
        "tasks",
        F.date_add(F.col("date"), 1).alias("date"),
        "model",
        "matricule",
        "task_type",
        F.lit(NEW_TASK_STATUS).alias("status"),
        F.lit(NEW_TASK_DONE).alias("done"),
    )
    is_repair = F.col("task_type") == F.lit(REPAIR)
    is_maintenance = F.col("task_type") == F.lit(MAINTENANCE)
    order = F.col("request_id")
    status_written, status_value = last_write(
        F.when(is_repair, F.lit(BROKEN_DOWN)).otherwise(F.lit(IN_MAINTENANCE)), is_repair | is_maintenance, order
    )
    next_written, next_value = last_write(F.date_add(F.col("date"), 1), is_maintenance, order)
    updates = changes.where(F.col("matricule").isNotNull()).groupBy("matricule").agg(
        status_written.alias("status__written"),
        status_value.alias("status__value"),
        next_written.alias("next_maintenance_date__written"),
        next_value.alias("next_maintenance_date__value"),
    )
    return {
        "mecano_tasks": mecano_tasks.unionByName(new_tasks),
        "mecano_tasks_appended": new_tasks,
        "trucks": _apply_updates(trucks, "matricule", updates, ["status", "next_maintenance_date"]),
    }


def approve_tasks(driver_tasks: DataFrame, mecano_tasks: DataFrame, driver_ids: DataFrame, mechanic_ids: DataFrame) -> dict[str, DataFrame]:
    """Approve the named driver tasks (by id text) and mechanic tasks (by number).

    Returns the next task tables and ``approved``: task_for, task_id,
    status for every task row an approval matched.
    """
    d_ids = driver_ids.where(F.col("task_id").isNotNull()).select(F.col("task_id").alias("idtask")).distinct().withColumn("_hit", F.lit(True))
    m_ids = mechanic_ids.where(F.col("task_id").isNotNull()).select(F.col("task_id").alias("idmecano_tasks")).distinct().withColumn(
        "_hit", F.lit(True)
    )

    def approve(frame: DataFrame, key: str, ids: DataFrame) -> DataFrame:
        joined = frame.join(ids, key, "left")
        hit = F.coalesce(F.col("_hit"), F.lit(False))
        return joined.select(*[F.when(hit, F.lit(APPROVED)).otherwise(F.col(c)).alias(c) if c == "status" else F.col(c) for c in frame.columns])

    approved = driver_tasks.join(d_ids, "idtask", "left_semi").select(
        F.lit("driver").alias("task_for"), F.col("idtask").alias("task_id"), F.lit(APPROVED).alias("status")
    ).unionByName(
        mecano_tasks.join(m_ids, "idmecano_tasks", "left_semi").select(
            F.lit("mecano").alias("task_for"), F.col("idmecano_tasks").cast("string").alias("task_id"), F.lit(APPROVED).alias("status")
        )
    )
    return {
        "driver_tasks": approve(driver_tasks, "idtask", d_ids),
        "mecano_tasks": approve(mecano_tasks, "idmecano_tasks", m_ids),
        "approved": approved,
    }


def submit_task_completion(mecano: DataFrame, mecano_tasks: DataFrame, changes: DataFrame) -> dict[str, DataFrame]:
    """Mark the named mechanic's tasks with exactly that text as awaiting confirmation.

    ``changes``: request_id, username, task.  A finished task can be reopened.
    Returns the next mechanic tasks and ``changed`` (the touched rows afterwards).
    """
    ids = lowest_id_per_name(mecano, "name", "id")
    pairs = (
        changes.join(ids.select(F.col("name").alias("username"), F.col("id").alias("id_mecano")), "username")
        .select("id_mecano", F.col("task").alias("tasks"))
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    joined = mecano_tasks.join(pairs, ["id_mecano", "tasks"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    nxt = joined.select(*[F.when(hit, F.lit(AWAITING_CONFIRMATION)).otherwise(F.col(c)).alias(c) if c == "done" else F.col(c) for c in mecano_tasks.columns])
    changed = joined.where(hit).select("idmecano_tasks", "id_mecano", "tasks", F.lit(AWAITING_CONFIRMATION).alias("done"))
    return {"mecano_tasks": nxt, "changed": changed}


def confirm_tasks(trucks: DataFrame, mecano_tasks: DataFrame, changes: DataFrame, match_vehicle: bool = False) -> dict[str, DataFrame]:
    """Confirm tasks by text (every mechanic, every vehicle) and return the vehicles to service.

    ``changes``: request_id, day, task, matricule, task_type.  The vehicle
    becomes available; a maintenance confirmation stamps
    last_maintenance_date and a repair confirmation last_repared_at with the
    request's day.  Per column the last writing request wins.  With
    ``match_vehicle`` only tasks on the confirmed plate are closed.
    """
    keys = ["tasks", "matricule"] if match_vehicle else ["tasks"]
    texts = (
        changes.where(F.col("task").isNotNull())
        .select(F.col("task").alias("tasks"), "matricule")
        .select(*keys)
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    joined = mecano_tasks.join(texts, keys, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    next_tasks = joined.select(*[F.when(hit, F.lit(DONE)).otherwise(F.col(c)).alias(c) if c == "done" else F.col(c) for c in mecano_tasks.columns])
    order = F.col("request_id")
    status_written, status_value = last_write(F.lit(AVAILABLE), F.lit(True), order)
    maint_written, maint_value = last_write(F.col("day"), F.col("task_type") == F.lit(MAINTENANCE), order)
    repair_written, repair_value = last_write(F.col("day"), F.col("task_type") == F.lit(REPAIR), order)
    updates = changes.where(F.col("matricule").isNotNull()).groupBy("matricule").agg(
        status_written.alias("status__written"),
        status_value.alias("status__value"),
        maint_written.alias("last_maintenance_date__written"),
        maint_value.alias("last_maintenance_date__value"),
        repair_written.alias("last_repared_at__written"),
        repair_value.alias("last_repared_at__value"),
    )
    return {
        "mecano_tasks": next_tasks,
        "trucks": _apply_updates(trucks, "matricule", updates, ["status", "last_maintenance_date", "last_repared_at"]),
    }


# --- trips and reports -----------------------------------------------------------


def record_repair_reports(mecano: DataFrame, mecano_reports: DataFrame, changes: DataFrame) -> dict[str, DataFrame]:
    """Store repair reports of known mechanics (lowest id per name); reject the others.

    ``changes``: request_id, vehicle_id, username, issue_description,
    work_description, signature.
    """
    ids = lowest_id_per_name(mecano, "name", "id").select(F.col("name").alias("username"), F.col("id").alias("id_mecano"))
    accepted = changes.join(ids, "username").select(
        "request_id",
        F.col("vehicle_id").alias("id_trucks"),
        "id_mecano",
        "username",
        "issue_description",
        "work_description",
        "signature",
    )
    rejected = changes.join(ids, "username", "left_anti")
    return {
        "accepted": accepted,
        "rejected": rejected,
        "mecano_reports": mecano_reports.unionByName(accepted.drop("request_id")),
    }


def record_trips(drivers: DataFrame, driver_tasks: DataFrame, rehla: DataFrame, changes: DataFrame) -> dict[str, DataFrame]:
    """Record trips of known drivers; link each to the driver's first task of the request's day.

    ``changes``: request_id, day, username, addresses, km.  New trip ids
    follow the current maximum in request order.  Unknown drivers are rejected.
    """
    ids = lowest_id_per_name(drivers, "username", "id").select("username", F.col("id").alias("id_d"))
    accepted = changes.join(ids, "username").select(
        "request_id", "id_d", F.col("day").alias("date"), F.col("addresses").alias("destinations"), "km"
    )
    rejected = changes.join(ids, "username", "left_anti")
    wanted = accepted.select(F.col("id_d").alias("id_driver"), "date").distinct()
    first_tasks = (
        driver_tasks.select("id_driver", "date", "idtask")
        .join(wanted, ["id_driver", "date"], "left_semi")
        .groupBy(F.col("id_driver").alias("id_d"), "date")
        .agg(F.min("idtask").alias("id_task"))
    )
    linked = accepted.join(first_tasks, ["id_d", "date"], "left")
    numbered = with_dense_ids(linked, ["request_id"], "id_r", base=_max_of(rehla, "id_r"), bounds=range_bounds(changes, F.col("request_id")))
    trips = numbered.select("request_id", "id_r", "id_d", "date", "destinations", "km", "id_task")
    return {"trips": trips, "rejected": rejected, "rehla": rehla.unionByName(trips.drop("request_id"))}


# Reference SQL (DuckDB, over views named after the operational tables) for
# the change jobs' outputs, in the plain form: accepted requests of a route,
# then the last request per row by window; tests compare the jobs with it.


def _accepted_sql(route: str) -> str:
    return f"""
    verdicts AS ({REQUEST_LOG_VALIDATION_SQL}),
    ok AS (
      SELECT DISTINCT a.request_id, a.received_at, CAST(a.received_at AS DATE) AS day, CAST(a.body AS JSON) AS body
      FROM api_requests a JOIN verdicts v USING (request_id)
      WHERE v.verdict = 'ok' AND a.route = '{route}'
    )"""


ADD_USERS_SQL = f"""
WITH {_accepted_sql('add_user')}
SELECT * FROM users
UNION ALL
SELECT (SELECT max(idusers) FROM users) + row_number() OVER (ORDER BY request_id), body->>'username', body->>'email',
       body->>'role', CAST(NULL AS VARCHAR), received_at, CAST(NULL AS TIMESTAMP)
FROM ok
"""

UPDATE_USER_STATUS_SQL = f"""
WITH {_accepted_sql('set_status')},
targets AS (SELECT username, min(idusers) AS idusers FROM users GROUP BY username),
latest AS (
  SELECT t.idusers, ok.body->>'status' AS status, ok.received_at,
         row_number() OVER (PARTITION BY t.idusers ORDER BY ok.request_id DESC) AS rn
  FROM ok JOIN targets t ON t.username = ok.body->>'username'
)
SELECT u.idusers, u.username, u.mail, u.role,
       CASE WHEN l.idusers IS NULL THEN u.status ELSE l.status END AS status,
       u.created_at,
       CASE WHEN l.idusers IS NULL THEN u.last_activity_at ELSE l.received_at END AS last_activity_at
FROM users u LEFT JOIN (SELECT * FROM latest WHERE rn = 1) l ON l.idusers = u.idusers
"""

DELETE_USERS_SQL = f"""
WITH {_accepted_sql('delete_user')}
SELECT * FROM users WHERE idusers NOT IN (SELECT CAST(body->>'id' AS BIGINT) FROM ok)
"""

ADD_VEHICLES_SQL = f"""
WITH {_accepted_sql('add_vehicle')},
firsts AS (
  SELECT body->>'matricule' AS matricule, body->>'type' AS type,
         row_number() OVER (PARTITION BY body->>'matricule' ORDER BY request_id) AS rn
  FROM ok
)
SELECT * FROM trucks
UNION ALL
SELECT matricule, type, NULL, NULL, NULL, 'dispo', NULL, NULL, NULL
FROM firsts WHERE rn = 1 AND matricule NOT IN (SELECT matricule FROM trucks)
"""

SCHEDULE_MECHANIC_TASKS_SQL = f"""
WITH {_accepted_sql('add_mecano_task')},
reqs AS (
  SELECT request_id, body->>'matricule' AS matricule, body->>'task_type' AS task_type,
         CAST(body->>'date' AS DATE) + 1 AS next_day FROM ok
),
status_w AS (
  SELECT matricule, CASE WHEN task_type = 'reparation' THEN 'en panne' ELSE 'maintenance' END AS status,
         row_number() OVER (PARTITION BY matricule ORDER BY request_id DESC) AS rn
  FROM reqs WHERE task_type IN ('reparation', 'maintenance')
),
next_w AS (
  SELECT matricule, next_day, row_number() OVER (PARTITION BY matricule ORDER BY request_id DESC) AS rn
  FROM reqs WHERE task_type = 'maintenance'
)
SELECT t.matricule, t.type, t.model, t.year, t.mileage,
       CASE WHEN s.matricule IS NULL THEN t.status ELSE s.status END AS status,
       t.last_maintenance_date,
       CASE WHEN n.matricule IS NULL THEN t.next_maintenance_date ELSE n.next_day END AS next_maintenance_date,
       t.last_repared_at
FROM trucks t
LEFT JOIN (SELECT * FROM status_w WHERE rn = 1) s ON s.matricule = t.matricule
LEFT JOIN (SELECT * FROM next_w WHERE rn = 1) n ON n.matricule = t.matricule
"""

SCHEDULE_DRIVER_TASKS_SQL = f"""
WITH {_accepted_sql('add_driver_task')}
SELECT request_id, body->>'idtask' AS idtask, CAST(body->>'id_driver' AS BIGINT) AS id_driver, body->>'task' AS task,
       CAST(CAST(body->>'date' AS DATE) + 1 AS DATE) AS date, body->>'matricule' AS matricule,
       'pending' AS status, 'no' AS done
FROM ok
"""

APPROVE_TASKS_SQL = f"""
WITH {_accepted_sql('approve_driver_task')},
verdicts2 AS ({REQUEST_LOG_VALIDATION_SQL}),
ok2 AS (
  SELECT DISTINCT a.request_id, CAST(a.body AS JSON) AS body FROM api_requests a JOIN verdicts2 v USING (request_id)
  WHERE v.verdict = 'ok' AND a.route = 'approve_mecano_task'
)
SELECT 'driver' AS task_for, idtask AS task_id, 'approved' AS status FROM driver_tasks
WHERE idtask IN (SELECT body->>'task_id' FROM ok)
UNION ALL
SELECT 'mecano', CAST(idmecano_tasks AS VARCHAR), 'approved' FROM mecano_tasks
WHERE idmecano_tasks IN (SELECT CAST(body->>'task_id' AS BIGINT) FROM ok2)
"""

SUBMIT_TASK_COMPLETION_SQL = f"""
WITH {_accepted_sql('submit_task')},
ids AS (SELECT name, min(id) AS id FROM mecano GROUP BY name),
pairs AS (SELECT DISTINCT ids.id, ok.body->>'task' AS task FROM ok JOIN ids ON ids.name = ok.body->>'username')
SELECT m.idmecano_tasks, m.id_mecano, m.tasks, 'pending_confirmation' AS done
FROM mecano_tasks m WHERE EXISTS (SELECT 1 FROM pairs p WHERE p.id = m.id_mecano AND p.task = m.tasks)
"""

CONFIRM_TASKS_SQL = f"""
WITH {_accepted_sql('confirm_task')},
reqs AS (SELECT request_id, day, body->>'matricule' AS matricule, body->>'task_type' AS task_type FROM ok),
any_w AS (SELECT DISTINCT matricule FROM reqs),
maint_w AS (SELECT matricule, day, row_number() OVER (PARTITION BY matricule ORDER BY request_id DESC) AS rn FROM reqs WHERE task_type = 'maintenance'),
repair_w AS (SELECT matricule, day, row_number() OVER (PARTITION BY matricule ORDER BY request_id DESC) AS rn FROM reqs WHERE task_type = 'reparation')
SELECT t.matricule, t.type, t.model, t.year, t.mileage,
       CASE WHEN a.matricule IS NULL THEN t.status ELSE 'dispo' END AS status,
       CASE WHEN m.matricule IS NULL THEN t.last_maintenance_date ELSE m.day END AS last_maintenance_date,
       t.next_maintenance_date,
       CASE WHEN r.matricule IS NULL THEN t.last_repared_at ELSE r.day END AS last_repared_at
FROM trucks t
LEFT JOIN any_w a ON a.matricule = t.matricule
LEFT JOIN (SELECT * FROM maint_w WHERE rn = 1) m ON m.matricule = t.matricule
LEFT JOIN (SELECT * FROM repair_w WHERE rn = 1) r ON r.matricule = t.matricule
"""

UPSERT_QR_CODES_SQL = f"""
WITH {_accepted_sql('upsert_qr')},
latest AS (
  SELECT body->>'matricule' AS matricule, body->>'qrcode' AS qrcode,
         row_number() OVER (PARTITION BY body->>'matricule' ORDER BY request_id DESC) AS rn
  FROM ok WHERE body->>'table' = 'pickup'
)
SELECT matricule, qrcode FROM pickup WHERE matricule NOT IN (SELECT matricule FROM latest)
UNION ALL
SELECT matricule, encode(qrcode) FROM latest WHERE rn = 1
"""

RECORD_REPAIR_REPORTS_SQL = f"""
WITH {_accepted_sql('repair_report')},
ids AS (SELECT name, min(id) AS id FROM mecano GROUP BY name)
SELECT ok.request_id, ok.body->>'vehicle_id' AS id_trucks, ids.id AS id_mecano, ok.body->>'username' AS username,
       ok.body->>'issue_description' AS issue_description, ok.body->>'work_description' AS work_description,
       ok.body->>'signature' AS signature
FROM ok JOIN ids ON ids.name = ok.body->>'username'
"""

RECORD_TRIPS_SQL = f"""
WITH {_accepted_sql('save_trip')},
ids AS (SELECT username, min(id) AS id FROM drivers GROUP BY username),
accepted AS (
  SELECT ok.request_id, ids.id AS id_d, ok.day AS date, ok.body->>'addresses' AS destinations,
         CAST(ok.body->>'km' AS DOUBLE) AS km
  FROM ok JOIN ids ON ids.username = ok.body->>'username'
)
SELECT a.request_id, (SELECT max(id_r) FROM rehla) + row_number() OVER (ORDER BY a.request_id) AS id_r,
       a.id_d, a.date, a.destinations, a.km,
       (SELECT min(t.idtask) FROM driver_tasks t WHERE t.id_driver = a.id_d AND t.date = a.date) AS id_task
FROM accepted a
"""

REGISTER_DEVICE_TOKENS_SQL = f"""
WITH {_accepted_sql('register_token')},
latest AS (
  SELECT body->>'kind' AS kind, body->>'username' AS username, body->>'token' AS token,
         row_number() OVER (PARTITION BY body->>'kind', body->>'username' ORDER BY request_id DESC) AS rn
  FROM ok
)
SELECT 'driver' AS kind, d.id, l.token FROM drivers d JOIN latest l ON l.kind = 'driver' AND l.username = d.username AND l.rn = 1
UNION ALL
SELECT 'mecano', m.id, l.token FROM mecano m JOIN latest l ON l.kind = 'mecano' AND l.username = m.name AND l.rn = 1
UNION ALL
SELECT 'chef', c.idchef, l.token FROM chef c JOIN latest l ON l.kind = 'chef' AND l.username = c.username AND l.rn = 1
"""

BUILD_NOTIFICATION_OUTBOX_SQL = f"""
WITH {_accepted_sql('notify')},
chefs AS (SELECT username, token FROM (SELECT username, token, row_number() OVER (PARTITION BY username ORDER BY idchef) AS rn FROM chef) WHERE rn = 1)
SELECT ok.request_id, d.username, ok.body->>'title' AS title, ok.body->>'message' AS content, d.token
FROM ok JOIN drivers d ON ok.body->>'kind' = 'driver' AND d.id = CAST(ok.body->>'recipient' AS BIGINT)
UNION ALL
SELECT ok.request_id, m.name, ok.body->>'title', ok.body->>'message', m.token
FROM ok JOIN mecano m ON ok.body->>'kind' = 'mecano' AND m.id = CAST(ok.body->>'recipient' AS BIGINT)
UNION ALL
SELECT ok.request_id, c.username, (ok.body->>'title') || ' by ' || (ok.body->>'sender'), ok.body->>'message', c.token
FROM ok JOIN chefs c ON ok.body->>'kind' = 'chef' AND c.username = ok.body->>'recipient'
"""
