"""Batch change application equals applying the same requests one at a time.

All requests and bodies here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from convoy.operators import changes
from convoy.operators import requests as req
from convoy.sources import schemas
from fleet_fixture import d, fleet, ts


def _frame(spark, rows, ddl):
    return spark.createDataFrame(rows, ddl)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _one_by_one(spark, tables: dict, rows: list, ddl: str, step):
    """Apply ``step`` to each change row alone, in order, threading the tables through."""
    current = dict(tables)
    for row in rows:
        current.update(step(current, _frame(spark, [row], ddl)))
    return current


def _materialise(spark, frames: dict, names: list[str]) -> dict:
    # Cut the lineage between steps so long sequential chains stay small plans.
    return {n: spark.createDataFrame(frames[n].collect(), frames[n].schema) for n in names}


def test_status_updates_batch_equals_sequence(spark):
    t = fleet(spark)
    ddl = "request_id long, received_at timestamp_ntz, username string, status string"
    rows = [
        (10, ts(3, 6, 8), "ana", "inactive"),
        (11, ts(3, 6, 9), "ghost", "active"),
        (12, ts(3, 6, 10), "ana", None),
        (13, ts(3, 6, 11), "bo", "active"),
    ]
    batch = changes.update_user_status(t["users"], _frame(spark, rows, ddl))["users"]

    def step(cur, one):
        return _materialise(spark, changes.update_user_status(cur["users"], one), ["users"])

    seq = _one_by_one(spark, {"users": t["users"]}, rows, ddl, step)["users"]
    assert _sorted(batch) == _sorted(seq)
    ana = [r for r in batch.collect() if r["username"] == "ana"][0]
    assert ana["status"] is None and ana["last_activity_at"] == ts(3, 6, 10)


def test_mechanic_scheduling_batch_equals_sequence(spark):
    t = fleet(spark)
    ddl = "request_id long, id_mecano long, tasks string, date date, model string, matricule string, task_type string"
    rows = [
        (20, 3, "service", d(3, 20), "m", "X1", "maintenance"),
        (21, 3, "fix", d(3, 21), "m", "X1", "reparation"),
        (22, 4, "check", d(3, 22), "m", "X2", "inspection"),
        (23, 4, "service", d(3, 23), "m", "X3", "maintenance"),
    ]
    out = changes.schedule_mechanic_tasks(t["trucks"], t["mecano_tasks"], _frame(spark, rows, ddl))

    def step(cur, one):
        return _materialise(spark, changes.schedule_mechanic_tasks(cur["trucks"], cur["mecano_tasks"], one), ["trucks", "mecano_tasks"])

    seq = _one_by_one(spark, {"trucks": t["trucks"], "mecano_tasks": t["mecano_tasks"]}, rows, ddl, step)
    assert _sorted(out["trucks"]) == _sorted(seq["trucks"])
    assert _sorted(out["mecano_tasks"]) == _sorted(seq["mecano_tasks"])
    x1 = [r for r in out["trucks"].collect() if r["matricule"] == "X1"][0]
    assert x1["status"] == "en panne" and x1["next_maintenance_date"] == d(3, 21)
    assert sorted(r["idmecano_tasks"] for r in out["mecano_tasks"].collect())[-4:] == [6, 7, 8, 9]


def test_confirmation_batch_equals_sequence_and_matches_text(spark):
    t = fleet(spark)
    ddl = "request_id long, day date, task string, matricule string, task_type string"
    rows = [
        (30, d(3, 7), "brakes", "X1", "reparation"),
        (31, d(3, 8), "tyres", "X2", "maintenance"),
        (32, d(3, 9), "oil", "X1", "maintenance"),
    ]
    out = changes.confirm_tasks(t["trucks"], t["mecano_tasks"], _frame(spark, rows, ddl))

    def step(cur, one):
        return _materialise(spark, changes.confirm_tasks(cur["trucks"], cur["mecano_tasks"], one), ["trucks", "mecano_tasks"])

    seq = _one_by_one(spark, {"trucks": t["trucks"], "mecano_tasks": t["mecano_tasks"]}, rows, ddl, step)
    assert _sorted(out["trucks"]) == _sorted(seq["trucks"])
    assert _sorted(out["mecano_tasks"]) == _sorted(seq["mecano_tasks"])
    x1 = [r for r in out["trucks"].collect() if r["matricule"] == "X1"][0]
    assert (x1["status"], x1["last_repared_at"], x1["last_maintenance_date"]) == ("dispo", d(3, 7), d(3, 9))


def test_same_text_tasks_are_all_confirmed(spark):
    from fleet_fixture import MECANO_TASKS

    same_text = [tuple("shared" if i == 2 else v for i, v in enumerate(row)) if row[0] in (2, 3) else row for row in MECANO_TASKS]
    t = fleet(spark, mecano_tasks=same_text)
    batch = _frame(spark, [(40, d(3, 7), "shared", "X1", "reparation")], "request_id long, day date, task string, matricule string, task_type string")
    done = {r["idmecano_tasks"]: r["done"] for r in changes.confirm_tasks(t["trucks"], t["mecano_tasks"], batch)["mecano_tasks"].collect()}
    assert done[2] == "yes" and done[3] == "yes"


def test_new_accounts_get_dense_ids_and_role_rows(spark):
    t = fleet(spark)
    ddl = "request_id long, received_at timestamp_ntz, username string, email string, role string, vehicle_type string"
    rows = [
        (52, ts(3, 9, 9), "eve", "eve@example.test", "chef", None),
        (50, ts(3, 9, 8), "fay", None, "driver", "semi"),
        (51, ts(3, 9, 8), "gus", "gus@example.test", "mechanic", None),
        (53, ts(3, 9, 10), "hal", "hal@example.test", "Driver", "pickup"),
    ]
    out = changes.add_users(t["users"], t["drivers"], t["mecano"], t["chef"], _frame(spark, rows, ddl))
    ids = {r["username"]: r["idusers"] for r in out["users"].collect()}
    assert (ids["fay"], ids["gus"], ids["eve"], ids["hal"]) == (5, 6, 7, 8)
    assert [tuple(r) for r in out["drivers"].where("id = 5").collect()] == [(5, "fay", "semi", None)]
    assert out["mecano"].where("id = 6").count() == 1 and out["chef"].where("idchef = 7").count() == 1
    assert out["drivers"].where("id = 8").count() == 0


def test_trips_link_first_task_of_day_and_reject_unknown_drivers(spark):
    t = fleet(spark)
    ddl = "request_id long, day date, username string, addresses string, km double"
    rows = [(61, d(3, 4), "ana", "A,B", 12.5), (60, d(3, 5), "ana", None, 3.0), (62, d(3, 4), "nobody", "C", 1.0)]
    out = changes.record_trips(t["drivers"], t["driver_tasks"], t["rehla"], _frame(spark, rows, ddl))
    trips = {r["request_id"]: r for r in out["trips"].collect()}
    assert set(trips) == {60, 61}
    assert (trips[60]["id_r"], trips[60]["id_task"]) == (5, "T2")
    assert (trips[61]["id_r"], trips[61]["id_task"]) == (6, "T1")
    assert [r["request_id"] for r in out["rejected"].collect()] == [62]


def test_tokens_last_request_wins_and_never_insert(spark):
    t = fleet(spark)
    ddl = "request_id long, kind string, username string, token string"
    rows = [(70, "driver", "ana", "t1"), (72, "driver", "ana", "t3"), (71, "driver", "ana", "t2"), (73, "mecano", "zed", "t4")]
    out = changes.register_device_tokens(t["drivers"], t["mecano"], t["chef"], _frame(spark, rows, ddl))
    assert [tuple(r) for r in out["changed"].collect()] == [("driver", 1, "t3")]
    assert out["mecano"].count() == 2


def test_qr_upsert_replaces_and_inserts(spark):
    t = fleet(spark, pickup=[("P1", b"old"), ("P2", None)])
    ddl = "request_id long, table string, matricule string, qrcode string"
    rows = [(80, "pickup", "P1", "new"), (81, "pickup", "P3", "x"), (82, "truck", "P2", "y"), (83, "pickup", "P1", "newer")]
    out = changes.upsert_qr_codes(t["pickup"], _frame(spark, rows, ddl))["pickup"]
    assert dict((r[0], r[1]) for r in out.collect()) == {"P1": b"newer", "P2": None, "P3": b"x"}


def _log(spark, rows):
    return spark.createDataFrame(rows, schemas.API_REQUESTS)


def test_verdicts_take_the_first_failing_check(spark):
    at = dt.datetime(2024, 5, 1, 12, 0)
    rows = [
        (1, "save_trip", at, at, '{"username": "ana", "addresses": null, "km": "12.5"}'),
        (2, "save_trip", at, at, '{"username": "ana", "addresses": "A", "km": "12,5"}'),
        (3, "save_trip", at, at, '{"username": "ana", "km": "1"}'),
        (4, "save_trip", at, at, '{"username": "ana", "addresses": "A", "km": "1'),
        (5, "ping", at, at, "{}"),
        (6, "Save_trip", at, at, '{"username": "ana", "addresses": "A", "km": "1"}'),
        (7, "delete_user", at, at, '{"id": "7"}'),
        (8, "delete_user", at, at, '{"id": 7}'),
        (9, "add_driver_task", at, at, '{"idtask": "T1", "id_driver": 1, "task": "x", "date": "2024-02-30", "matricule": "X1"}'),
        (10, "notify", at, at, '{"kind": "chef", "recipient": "boss", "title": "t", "message": "m", "sender": "s"}'),
        (11, "notify", at, at, '{"kind": "driver", "recipient": "boss", "title": "t", "message": "m", "sender": "s"}'),
        (12, "set_status", at, at, "[1, 2]"),
        (8, "delete_user", at, at, '{"id": 7}'),
    ]
    got = {r["request_id"]: r["verdict"] for r in req.request_log_validation(_log(spark, rows)).collect()}
    assert got == {
        1: "ok",
        2: "bad_value",
        3: "missing_field",
        4: "bad_json",
        5: "unknown_route",
        6: "unknown_route",
        7: "bad_value",
        8: "ok",
        9: "bad_value",
        10: "ok",
        11: "bad_value",
        12: "bad_json",
    }
