"""Warehouse loads: reruns change nothing, changed snapshots add history, NULL keys match."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from convoy.plans import jobs
from convoy.plans.warehouse import build_destination_mart, build_fleet_warehouse, load_maintenance_snapshot
from convoy.sources import sinks
from convoy.sources.tables import read_table, table_path
from fleet_fixture import AS_OF, d, fleet

NAMES = ["users", "drivers", "mecano", "chef", "trucks", "pickup", "driver_tasks", "mecano_tasks", "rehla", "mecano_reports", "notifications", "api_requests"]


def _write_fleet(spark, folder, **overrides):
    t = fleet(spark, **overrides)
    for name in NAMES:
        t[name].write.parquet(table_path(str(folder), name))
    return str(folder)


def _counts(df):
    return {r["table_name"]: r["rows"] for r in df.collect()}


def test_rerun_of_the_fleet_build_changes_nothing(spark, tmp_path):
    source = _write_fleet(spark, tmp_path / "source")
    target = str(tmp_path / "warehouse")
    first = _counts(build_fleet_warehouse(spark, source, target, AS_OF))
    second = _counts(build_fleet_warehouse(spark, source, target, AS_OF))
    assert first == second
    assert first["vehicle_maintenance_fact"] == 3 and first["task_dimension"] == 9 and first["time_dimension"] == 10
    reports = sinks.read_stored(spark, target, "_report_null_profile")
    assert reports.where(F.col("table_name") == "fact_driver_tasks").count() == 9


def test_snapshot_reload_keeps_null_keys_once(spark, tmp_path):
    t = fleet(spark)
    target = str(tmp_path / "facts")
    assert load_maintenance_snapshot(spark, t["users"], t["trucks"], target, AS_OF) == 3
    assert load_maintenance_snapshot(spark, t["users"], t["trucks"], target, AS_OF) == 0
    assert sinks.read_stored(spark, target, "vehicle_maintenance_fact").count() == 3


def test_append_unseen_matches_null_keys_and_keeps_batch_repeats(spark, tmp_path):
    folder = str(tmp_path / "store")
    stored = spark.createDataFrame([(1, None, "a"), (2, "x", "b")], "k1 long, k2 string, v string")
    stored.write.parquet(table_path(folder, "t"))
    batch = spark.createDataFrame([(1, None, "c"), (1, "y", "d"), (1, "y", "d"), (2, "x", "e")], "k1 long, k2 string, v string")
    assert sinks.append_unseen(spark, batch, folder, "t", ["k1", "k2"]) == 2
    assert sinks.append_unseen(spark, batch, folder, "t", ["k1", "k2"]) == 0
    assert sorted(r["v"] for r in sinks.read_stored(spark, folder, "t").collect()) == ["a", "b", "d", "d"]


def test_destination_mart_reports_its_key_violations(spark, tmp_path):
    source = _write_fleet(spark, tmp_path / "source")
    target = str(tmp_path / "mart")
    counts = _counts(build_destination_mart(spark, source, target))
    assert counts == {"dimusers": 4, "dim_destinations": 6, "dim_vehicles": 3, "task_dimension": 9, "time_dim": 366, "driver_fact_table": 6}
    assert _counts(build_destination_mart(spark, source, target)) == counts
    stored = sinks.read_stored(spark, target, "time_dim")
    assert "date_id" in stored.columns
    assert stored.where(F.col("date") == F.lit(dt.date(2024, 1, 1))).first()["date_id"] == 0
    report = sinks.read_stored(spark, target, "_report_primary_keys")
    assert report.where(F.col("table_name") == "driver_fact_table").count() >= 1


def test_recorded_trips_are_also_stored_as_rows_of_the_trip_table(spark, small_dir):
    trips = jobs.record_trips(spark, small_dir)
    folder = trips.inputFiles()[0].rsplit("/", 2)[0]
    stored = spark.read.parquet(table_path(folder, "rehla_appended"))
    assert stored.schema == read_table(spark, small_dir, "rehla").schema
    assert stored.count() == trips.count() > 0


def test_writes_at_the_same_time_keep_growing_tables_off_the_driver(spark, tmp_path):
    spark.range(1000).write.parquet(f"{tmp_path}/keys")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")

    def joined():
        plan = spark.range(1000).join(spark.read.parquet(f"{tmp_path}/keys"), "id")._jdf.queryExecution().sparkPlan()
        return plan.toString()

    assert "BroadcastHashJoin" in joined()
    assert ["SortMergeJoin" in plan for plan in sinks.at_once(spark, [joined, joined])] == [True, True]
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == before
