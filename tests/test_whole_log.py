"""Whole-log application honours request order across routes; the streams end where the batch runs do.

The request log here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from convoy.operators import changes
from convoy.operators import requests as req
from convoy.sources import schemas
from convoy.sources.tables import SourceTables, table_path
from convoy.streaming.change_stream import collect_requests
from convoy.streaming.trip_stream import stream_trip_recording
from fleet_fixture import fleet

NAMES = list(schemas.OPERATIONAL_TABLES)


def at(n: int) -> dt.datetime:
    return dt.datetime(2024, 3, 6, 8, 0) + dt.timedelta(minutes=n)


def request(n: int, route: str, body) -> tuple:
    text = body if isinstance(body, str) else json.dumps(body)
    return (n, route, at(n), at(n), text)


LOG = [
    request(1, "add_user", {"username": "eve", "email": "e@example.test", "role": "driver", "vehicle_type": "truck"}),
    request(2, "set_status", {"username": "eve", "status": "active"}),
    request(3, "set_status", {"username": "zoe", "status": "active"}),
    request(4, "add_user", {"username": "zoe", "email": None, "role": "mechanic", "vehicle_type": None}),
    request(5, "delete_user", {"id": 5}),
    request(6, "add_driver_task", {"idtask": "T0a", "id_driver": 1, "task": "x", "date": "2024-03-05", "matricule": "X1"}),
    request(7, "save_trip", {"username": "ana", "addresses": "Q,R", "km": "12.5"}),
    request(8, "approve_driver_task", {"task_id": "T0a"}),
    request(9, "add_vehicle", {"matricule": "X5", "type": "pickup"}),
    request(10, "add_mecano_task", {"id_mecano": 3, "tasks": "service", "date": "2024-03-09", "model": "m", "matricule": "X5", "task_type": "maintenance"}),
    request(11, "confirm_task", {"task": "service", "matricule": "X5", "task_type": "maintenance"}),
    request(12, "submit_task", {"username": "cy", "task": "oil"}),
    request(13, "save_trip", {"username": "zoe", "addresses": "Z", "km": "1"}),
    request(14, "register_token", {"kind": "mecano", "username": "zoe", "token": "tz"}),
    request(15, "notify", {"kind": "mecano", "recipient": 6, "title": "hi", "message": "m", "sender": "boss"}),
    request(16, "upsert_qr", {"table": "pickup", "matricule": "X5", "qrcode": "img"}),
    request(17, "save_trip", {"username": "ana", "addresses": "S", "km": "2,5"}),
]
COPY = request(7, "save_trip", {"username": "ana", "addresses": "Q,R", "km": "12.5"})


def _log_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.API_REQUESTS)


def _write_source(spark, folder):
    t = fleet(spark)
    for name in NAMES:
        t[name].write.parquet(table_path(folder, name))


LOG_SCHEMA = pa.schema(
    [("request_id", pa.int64()), ("route", pa.string()), ("sent_at", pa.timestamp("us")), ("received_at", pa.timestamp("us")), ("body", pa.string())]
)


def _write_log_files(folder, first, parts):
    """Drop each part into the log folder as one new file, as the service would."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(parts, start=first):
        columns = list(zip(*rows))
        table = pa.table([list(c) for c in columns], schema=LOG_SCHEMA)
        pq.write_table(table, f"{folder}/log-{i:03d}.parquet")


def test_reading_one_route_of_the_stored_log_skips_most_others(spark, tmp_path):
    log_dir, out = str(tmp_path / "log"), str(tmp_path / "stream")
    count = 60_000
    _write_log_files(log_dir, 0, [[request(n, "save_trip" if n % 20 else "delete_user", {"id": n}) for n in range(count)]])
    collect_requests(spark, log_dir, None, out, str(tmp_path / "checkpoint"))
    deletes = spark.read.parquet(table_path(out, "logged_requests")).where("route = 'delete_user'").select("request_id", "route")
    assert sorted(r["request_id"] for r in deletes.collect()) == list(range(0, count, 20))
    scan = deletes._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert count / 20 <= scan.metrics().apply("numOutputRows").value() < count / 2


def test_trip_stream_with_restart_equals_recorded_trips(spark, tmp_path):
    source = str(tmp_path / "source")
    _write_source(spark, source)
    t = SourceTables(spark, source)
    batch = req.change_batch(
        _log_frame(spark, LOG + [COPY]),
        "save_trip",
        {"username": req.text_field("username"), "addresses": req.text_field("addresses"), "km": req.text_field("km").cast("double")},
    )
    expected = changes.record_trips(t["drivers"], t["driver_tasks"], t["rehla"], batch)["trips"].drop("id_r")
    log_dir = str(tmp_path / "log")
    _write_log_files(log_dir, 0, [LOG[:8]])
    out, checkpoint = str(tmp_path / "trips"), str(tmp_path / "checkpoint")
    stream_trip_recording(spark, source, log_dir, None, out, checkpoint)
    _write_log_files(log_dir, 1, [LOG[8:], [COPY]])
    got = stream_trip_recording(spark, source, log_dir, None, out, checkpoint)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    ids = [r["id_r"] for r in spark.read.parquet(table_path(out, "trips")).collect()]
    assert len(ids) == len(set(ids)) and min(ids) > 4
    rejected = spark.read.parquet(table_path(out, "rejected")).select("request_id").collect()
    assert [r["request_id"] for r in rejected] == [13]


NAMES_POOL = ["ana", "bo", "zed", "yan"]


def _simulate_accounts(users, log):
    """Apply add_user, set_status and delete_user one request at a time (the brute-force answer)."""
    rows = {u[0]: list(u) for u in users}
    next_id = max(rows)
    for n, route, _, received, body in sorted(log):
        body = json.loads(body)
        if route == "add_user":
            next_id += 1
            rows[next_id] = [next_id, body["username"], body["email"], body["role"], None, received, None]
        elif route == "set_status":
            ids = [i for i, r in rows.items() if r[1] == body["username"]]
            if ids:
                rows[min(ids)][4] = body["status"]
                rows[min(ids)][6] = received
        elif route == "delete_user":
            rows.pop(body["id"], None)
    return sorted(tuple(r) for r in rows.values())
