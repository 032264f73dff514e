"""Declared schemas of the operational tables.

Sources are read with these schemas rather than with inferred ones, so a
column that changes type upstream fails the read instead of silently
changing results downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


USERS = _schema(
    ("idusers", LongType()),
    ("username", StringType()),
    ("mail", StringType()),
    ("role", StringType()),
    ("status", StringType()),
    ("created_at", TimestampNTZType()),
    ("last_activity_at", TimestampNTZType()),
)

DRIVERS = _schema(
    ("id", LongType()),
    ("username", StringType()),
    ("type", StringType()),
    ("token", StringType()),
)

MECANO = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("token", StringType()),
)

CHEF = _schema(
    ("idchef", LongType()),
    ("username", StringType()),
    ("token", StringType()),
)

TRUCKS = _schema(
    ("matricule", StringType()),
    ("type", StringType()),
    ("model", StringType()),
    ("year", IntegerType()),
    ("mileage", LongType()),
    ("status", StringType()),
    ("last_maintenance_date", DateType()),
    ("next_maintenance_date", DateType()),
    ("last_repared_at", DateType()),
)

QR_CODES = _schema(
    ("matricule", StringType()),
    ("qrcode", BinaryType()),
)

DRIVER_TASKS = _schema(
    ("idtask", StringType()),
    ("id_driver", LongType()),
    ("task", StringType()),
    ("date", DateType()),
    ("matricule", StringType()),
    ("status", StringType()),
    ("done", StringType()),
)

MECANO_TASKS = _schema(
    ("idmecano_tasks", LongType()),
    ("id_mecano", LongType()),
    ("tasks", StringType()),
    ("date", DateType()),
    ("model", StringType()),
    ("matricule", StringType()),
    ("task_type", StringType()),
    ("status", StringType()),
    ("done", StringType()),
)

REHLA = _schema(
    ("id_r", LongType()),
    ("id_d", LongType()),
    ("date", DateType()),
    ("destinations", StringType()),
    ("km", DoubleType()),
    ("id_task", StringType()),
)

MECANO_REPORTS = _schema(
    ("id_trucks", StringType()),
    ("id_mecano", LongType()),
    ("username", StringType()),
    ("issue_description", StringType()),
    ("work_description", StringType()),
    ("signature", StringType()),
)

NOTIFICATIONS = _schema(
    ("username", StringType()),
    ("title", StringType()),
    ("content", StringType()),
)

API_REQUESTS = _schema(
    ("request_id", LongType()),
    ("route", StringType()),
    ("sent_at", TimestampNTZType()),
    ("received_at", TimestampNTZType()),
    ("body", StringType()),
)

# Operational tables by name.  pickup, truck and semi share one QR schema;
# only pickup ships with the exports.
TABLE_SCHEMAS: dict[str, StructType] = {
    "users": USERS,
    "drivers": DRIVERS,
    "mecano": MECANO,
    "chef": CHEF,
    "trucks": TRUCKS,
    "pickup": QR_CODES,
    "truck": QR_CODES,
    "semi": QR_CODES,
    "driver_tasks": DRIVER_TASKS,
    "mecano_tasks": MECANO_TASKS,
    "rehla": REHLA,
    "mecano_reports": MECANO_REPORTS,
    "notifications": NOTIFICATIONS,
    "api_requests": API_REQUESTS,
}

# Identifying column of each table that has one, as a database key would
# declare it.
PRIMARY_KEYS: dict[str, str] = {
    "users": "idusers",
    "drivers": "id",
    "mecano": "id",
    "chef": "idchef",
    "trucks": "matricule",
    "pickup": "matricule",
    "driver_tasks": "idtask",
    "mecano_tasks": "idmecano_tasks",
    "rehla": "id_r",
    "api_requests": "request_id",
}

# References among operational tables: (table, column) -> (table, column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("drivers", "id", "users", "idusers"),
    ("mecano", "id", "users", "idusers"),
    ("chef", "idchef", "users", "idusers"),
    ("driver_tasks", "id_driver", "drivers", "id"),
    ("rehla", "id_d", "drivers", "id"),
    ("mecano_tasks", "id_mecano", "mecano", "id"),
    ("mecano_reports", "id_mecano", "mecano", "id"),
    ("driver_tasks", "matricule", "trucks", "matricule"),
    ("mecano_tasks", "matricule", "trucks", "matricule"),
    ("pickup", "matricule", "trucks", "matricule"),
    ("mecano_reports", "id_trucks", "trucks", "matricule"),
    ("rehla", "id_task", "driver_tasks", "idtask"),
]

# The twelve exported tables, in the order reports list them.
OPERATIONAL_TABLES: list[str] = [
    "users",
    "drivers",
    "mecano",
    "chef",
    "trucks",
    "pickup",
    "driver_tasks",
    "mecano_tasks",
    "rehla",
    "mecano_reports",
    "notifications",
    "api_requests",
]
