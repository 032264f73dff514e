"""Input tables that differ from what is declared, are stored as folders, or hold malformed requests."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from convoy.operators.requests import request_log_validation
from convoy.plans import jobs
from convoy.sources import schemas
from convoy.sources.tables import read_table
from convoy.streaming import change_stream, trip_stream


def with_other_table(small_dir: str, folder: Path, name: str) -> str:
    """A source folder with the small tables but for ``name``."""
    folder.mkdir()
    for path in Path(small_dir).iterdir():
        if path.name != f"{name}.parquet":
            (folder / path.name).symlink_to(path)
    return str(folder)


@pytest.mark.parametrize(
    "change, message",
    [(lambda t: t.drop("km"), "km should be double and is missing"), (lambda t: t.withColumn("km", F.col("km").cast("string")), "km should be double and is string")],
)
def test_missing_and_mistyped_columns_raise(spark, small_dir, tmp_path, change, message):
    source = with_other_table(small_dir, tmp_path / "tables", "rehla")
    change(read_table(spark, small_dir, "rehla")).write.parquet(f"{source}/rehla.parquet")
    with pytest.raises(ValueError, match=message):
        jobs.total_km_covered(spark, source)


def test_undeclared_columns_are_left_out(spark, small_dir, tmp_path):
    trips = read_table(spark, small_dir, "rehla")
    trips.withColumn("extra", F.lit(1)).write.parquet(f"{tmp_path}/rehla.parquet")
    assert read_table(spark, str(tmp_path), "rehla").columns == trips.columns


def test_streams_read_a_log_in_part_files(spark, small_dir, tmp_path):
    source = with_other_table(small_dir, tmp_path / "tables", "api_requests")
    read_table(spark, small_dir, "api_requests").repartition(3).write.parquet(f"{source}/api_requests.parquet")
    for job in (trip_stream.stream_trip_recording_job, change_stream.stream_change_requests_job):
        assert sorted(map(str, job(spark, source).collect())) == sorted(map(str, job(spark, small_dir).collect()))


def test_verdicts_of_malformed_bodies(spark):
    # Made-up request bodies, broken on purpose.
    trip = '{"username": "ana", "addresses": "A", "km": "%s"}'
    cases = [
        ("delete_user", '{"id": 7}', "ok"),
        ("delete_user", ' {"id": 7} \n', "ok"),
        ("delete_user", '{"id": 7} trailing', "bad_json"),
        ("delete_user", '{"id": 7}{"id": 8', "bad_json"),
        ("delete_user", '{"id": 7},{"id": 8}', "bad_json"),
        ("delete_user", '{"id": 7}] x', "bad_json"),
        ("delete_user", "", "bad_json"),
        ("delete_user", "[7]", "bad_json"),
        ("save_trip", trip % "12.5", "ok"),
        ("save_trip", trip % "12.5\\n", "bad_value"),
        ("save_trip", trip % "12,5", "bad_value"),
    ]
    now = dt.datetime(2024, 5, 1)
    rows = [(k, route, now, now, body) for k, (route, body, _) in enumerate(cases)]
    found = request_log_validation(spark.createDataFrame(rows, schemas.API_REQUESTS)).collect()
    assert {r.request_id: r.verdict for r in found} == {k: verdict for k, (_, _, verdict) in enumerate(cases)}


def test_kilometres_scan_the_trips_once(spark, small_dir):
    plan = jobs.total_km_covered(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("rehla.parquet") == 1
