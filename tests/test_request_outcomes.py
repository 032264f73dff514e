"""What became of each logged request, against applying the log one request at a time."""

from __future__ import annotations

import json

from convoy.operators.requests import request_log_validation
from convoy.sources.tables import read_table
from convoy.streaming.change_stream import change_request_outcomes_job


def one_by_one(tables: dict[str, list], requests: list[tuple]) -> dict[int, str]:
    users = {r["idusers"]: r["username"] for r in tables["users"]}
    people = {"driver": [(r["id"], r["username"]) for r in tables["drivers"]], "mecano": [(r["id"], r["name"]) for r in tables["mecano"]], "chef": [(r["idchef"], r["username"]) for r in tables["chef"]]}
    plates, driver_tasks = {r["matricule"] for r in tables["trucks"]}, {r["idtask"] for r in tables["driver_tasks"]}
    tasks = {r["idmecano_tasks"]: (r["id_mecano"], r["tasks"]) for r in tables["mecano_tasks"]}
    given, pairs, texts = max(users), set(tasks.values()), {text for _, text in tasks.values()}
    named = lambda kind, name: min((i for i, n in people.get(kind, []) if n == name), default=None)
    outcomes = {}
    for number, route, verdict, text in sorted(requests):
        if verdict != "ok":
            outcomes[number] = verdict
            continue
        body, done = json.loads(text), True
        if route == "add_user":
            given += 1
            users[given] = body["username"]
            if kind := {"driver": "driver", "mechanic": "mecano", "chef": "chef"}.get(body["role"]):
                people[kind].append((given, body["username"]))
        elif route == "set_status":
            done = body["username"] in users.values()
        elif route == "delete_user":
            done = users.pop(int(body["id"]), None) is not None
        elif route == "add_vehicle":
            done = body["matricule"] not in plates
            plates.add(body["matricule"])
        elif route == "add_driver_task":
            driver_tasks.add(body["idtask"])
        elif route == "add_mecano_task":
            task = (int(body["id_mecano"]), body["tasks"])
            tasks[max(tasks) + 1] = task
            pairs.add(task)
            texts.add(body["tasks"])
        elif route == "approve_driver_task":
            done = body["task_id"] in driver_tasks
        elif route == "approve_mecano_task":
            done = int(body["task_id"]) in tasks
        elif route == "submit_task":
            done = (named("mecano", body["username"]), body["task"]) in pairs
        elif route == "confirm_task":
            done = body["task"] in texts or body["matricule"] in plates
        elif route == "register_token":
            done = named(body["kind"], body["username"]) is not None
        elif route == "notify":
            kind, to = body["kind"], body["recipient"]
            done = named(kind, to) is not None if kind == "chef" else kind in people and any(i == int(to) for i, _ in people[kind])
        elif route == "upsert_qr":
            done = body["table"] in ("pickup", "truck", "semi")
        elif route in ("repair_report", "save_trip"):
            done = named("mecano" if route == "repair_report" else "driver", body["username"]) is not None
        outcomes[number] = "applied" if done else "no_effect"
    return outcomes


def test_outcomes_equal_one_by_one_application(spark, medium_dir):
    names = ["users", "drivers", "mecano", "chef", "trucks", "driver_tasks", "mecano_tasks"]
    tables = {name: read_table(spark, medium_dir, name).collect() for name in names}
    log = read_table(spark, medium_dir, "api_requests")
    bodies = log.select("request_id", "body").distinct()
    requests = [tuple(r) for r in request_log_validation(log).join(bodies, "request_id").select("request_id", "route", "verdict", "body").collect()]
    expected = one_by_one(tables, requests)
    found = {r["request_id"]: r["outcome"] for r in change_request_outcomes_job(spark, medium_dir).collect()}
    assert found == expected
    assert {"applied", "no_effect", "bad_json"} <= set(found.values())
