"""Plan checks: built-in expressions only, no Cartesian products, pruned and filtered scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from convoy.plans import jobs

LAZY_JOBS = [
    "total_km_covered",
    "fact_driver_tasks",
    "fact_mechanic_tasks",
    "fact_user_management",
    "fact_driver_destinations",
    "dim_destinations",
    "availability_by_day",
    "driver_activity_summary",
    "monthly_distance",
    "free_vehicles",
    "request_log_validation",
    "vehicle_model_performance",
    "foreign_key_orphans",
]


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_and_no_cartesian_product(spark, small_dir, name):
    plan = formatted(getattr(jobs, name)(spark, small_dir))
    assert "Python" not in plan
    assert "CartesianProduct" not in plan


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_nested_loop_joins_only_attach_single_rows(spark, small_dir, name):
    plan = formatted(getattr(jobs, name)(spark, small_dir))
    for match in re.finditer(r"\(\d+\) BroadcastNestedLoopJoin.*?\n(.*?)\n\n", plan, re.S):
        assert "Cross" in match.group(0) or "Inner" in match.group(0)


def test_trip_scan_reads_only_needed_columns(spark, small_dir):
    plan = formatted(jobs.total_km_covered(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    trips = [s for s in schemas if "id_task" in s and "km" in s]
    assert trips
    for s in trips:
        columns = {part.split(":")[0] for part in s.split(",")}
        assert columns == {"km", "id_task"}


def test_day_filters_reach_the_scan(spark, small_dir):
    plan = formatted(jobs.mechanic_agenda(spark, small_dir))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(date,", plan)


def test_route_filter_reaches_the_scan(spark, small_dir):
    plan = formatted(jobs.requests.change_batch(jobs._tables(spark, small_dir)["api_requests"], "save_trip", {}))
    assert re.search(r"PushedFilters: \[[^\]]*In\(route, \[save_trip\]\)|EqualTo\(route,save_trip\)", plan)
