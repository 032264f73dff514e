"""A tiny hand-made fleet whose answers are worked out by hand.

All rows are made up for the tests.  Dates are in 2024.
"""

from __future__ import annotations

import datetime as dt

from convoy.sources import schemas
from convoy.sources.tables import SourceTables


def d(month: int, day: int) -> dt.date:
    return dt.date(2024, month, day)


def ts(month: int, day: int, hour: int) -> dt.datetime:
    return dt.datetime(2024, month, day, hour, 0)


USERS = [
    (1, "ana", "ana@example.test", "driver", "active", ts(3, 1, 9), ts(3, 5, 10)),
    (2, "bo", "bo@example.test", "driver", "inactive", ts(3, 2, 9), ts(3, 4, 10)),
    (3, "cy", "cy@example.test", "mecano", "active", ts(3, 2, 9), None),
    (4, "di", None, "mechanic", None, ts(3, 3, 9), ts(3, 5, 11)),
]
DRIVERS = [(1, "ana", "truck", "device-1"), (2, "bo", "truck", None)]
MECANO = [(3, "cy", "device-3"), (4, "di", None)]
CHEF: list[tuple] = []
TRUCKS = [
    ("X1", "truck", "Alpha", 2020, 1000, "dispo", d(3, 1), d(3, 10), d(3, 2)),
    ("X2", "truck", "Beta", 2021, 2000, "dispo", None, d(3, 8), None),
    ("X3", "semi", None, 2019, 3000, "en panne", d(3, 6), d(3, 4), None),
]
PICKUP: list[tuple] = []
DRIVER_TASKS = [
    ("T1", 1, "deliver", d(3, 4), "X1", "approved", "yes"),
    ("T2", 1, "collect", d(3, 5), "X1", "pending", "no"),
    ("T3", 2, "deliver", d(3, 4), "X2", "pending", "no"),
    ("T4", 2, "return", None, "X3", "pending", "no"),
]
MECANO_TASKS = [
    (1, 3, "oil", d(3, 4), "typed", "X1", "maintenance", "approved", "yes"),
    (2, 3, "brakes", d(3, 4), "typed", "X1", "reparation", "pending", "no"),
    (3, 3, "tyres", d(3, 4), "typed", "X2", "maintenance", "pending", "no"),
    (4, 3, "engine", d(4, 1), "typed", "X9", "reparation", "pending", "pending_confirmation"),
    (5, 4, "oil", d(3, 5), "typed", "X1", "maintenance", "approved", "yes"),
]
REHLA = [
    (1, 1, d(3, 4), "A,B", 10.0, "T1"),
    (2, 1, d(3, 4), "C", 30.0, "T1"),
    (3, 2, d(3, 4), "A, B", 5.0, "T3"),
    (4, 1, d(4, 2), "", 7.0, None),
]
MECANO_REPORTS: list[tuple] = []
NOTIFICATIONS: list[tuple] = []
API_REQUESTS: list[tuple] = []

AS_OF = d(3, 12)


def fleet(spark, **overrides) -> SourceTables:
    """The hand-made fleet as a SourceTables; ``overrides`` replace row lists by table name."""
    rows = {
        "users": USERS,
        "drivers": DRIVERS,
        "mecano": MECANO,
        "chef": CHEF,
        "trucks": TRUCKS,
        "pickup": PICKUP,
        "driver_tasks": DRIVER_TASKS,
        "mecano_tasks": MECANO_TASKS,
        "rehla": REHLA,
        "mecano_reports": MECANO_REPORTS,
        "notifications": NOTIFICATIONS,
        "api_requests": API_REQUESTS,
    }
    rows.update(overrides)
    frames = {name: spark.createDataFrame(data, schemas.TABLE_SCHEMAS[name]) for name, data in rows.items()}
    return SourceTables(spark, None, **frames)
