"""Nightly dashboard refresh: rebuild the warehouse, then publish every dashboard query.

The warehouse is loaded with its incremental rules, read back from storage,
and each of the twenty-two dashboard results is written as JSON lines (NULL
fields kept) to its own folder, which is what the dashboard service serves.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.operators import dashboard
from convoy.plans.warehouse import build_fleet_warehouse, read_warehouse
from convoy.sources.sinks import at_once, write_json_records
from convoy.sources.tables import shared_work_dir

# Day the warehouse snapshot is taken on (the data set covers 2024).
REFRESH_AS_OF = dt.date(2024, 12, 31)


def dashboard_results(w: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All dashboard queries over one warehouse; the maintenance history covers every vehicle."""
    return {
        "active_users_count": dashboard.active_users_count(w["dimusers"]),
        "inactive_users_count": dashboard.inactive_users_count(w["dimusers"]),
        "new_users_by_date": dashboard.new_users_by_date(w["user_management_fact"]),
        "user_activity_count": dashboard.user_activity_count(w["user_management_fact"]),
        "daily_active_users": dashboard.daily_active_users(w["user_management_fact"], w["time_dimension"]),
        "average_activity_per_day": dashboard.average_activity_per_day(w["user_management_fact"]),
        "active_to_total_users": dashboard.active_to_total_users(w["dimusers"]),
        "vehicle_maintenance_rows": dashboard.vehicle_maintenance_rows(w["vehicle_maintenance_fact"]),
        "maintenance_count_by_vehicle": dashboard.maintenance_count_by_vehicle(w["vehicle_maintenance_fact"]),
        "maintenance_count_by_date": dashboard.maintenance_count_by_date(w["vehicle_maintenance_fact"]),
        "vehicle_repair_time": dashboard.vehicle_repair_time(w["vehicle_maintenance_fact"]),
        "maintenance_for_vehicle": dashboard.maintenance_for_vehicle(w["vehicle_maintenance_fact"], w["dim_vehicles"]),
        "maintenance_count_by_model": dashboard.maintenance_count_by_model(w["vehicle_maintenance_fact"], w["dim_vehicles"]),
        "vehicle_status_count": dashboard.vehicle_status_count(w["dim_vehicles"]),
        "list_drivers": dashboard.list_drivers(w["dimusers"]),
        "driver_task_details": dashboard.driver_task_details(w["fact_driver_tasks"], w["dimusers"], w["task_dimension"]),
        "total_km_covered": dashboard.total_km_covered(w["fact_driver_tasks"], w["dimusers"]),
        "destinations_count": dashboard.destinations_count(w["fact_driver_tasks"]),
        "mechanic_performance": dashboard.mechanic_performance(w["fact_mecanotask"], w["dimusers"]),
        "vehicle_model_performance": dashboard.vehicle_model_performance(w["fact_mecanotask"], w["dimusers"], w["dim_vehicles"]),
        "mechanic_task_details": dashboard.mechanic_task_details(w["task_dimension"]),
        "tasks_done_over_time": dashboard.tasks_done_over_time(w["fact_mecanotask"]),
    }


def refresh_dashboard(spark: SparkSession, source: str, target: str, as_of: dt.date = REFRESH_AS_OF) -> DataFrame:
    """Rebuild the warehouse in ``target`` and publish each dashboard query as JSON lines.

    Returns one row per published query: query and records, counted from
    the published files.
    """
    warehouse_dir = f"{target.rstrip('/')}/warehouse"
    published_dir = f"{target.rstrip('/')}/dashboard"
    build_fleet_warehouse(spark, source, warehouse_dir, as_of)
    results = dashboard_results(read_warehouse(spark, warehouse_dir))
    at_once(spark, [partial(write_json_records, frame, f"{published_dir}/{name}") for name, frame in results.items()])
    counts = [
        spark.read.text(f"{published_dir}/{name}").agg(F.count(F.lit(1)).alias("records")).select(F.lit(name).alias("query"), "records")
        for name in results
    ]
    out = counts[0]
    for frame in counts[1:]:
        out = out.unionByName(frame)
    return out


def refresh_dashboard_job(spark: SparkSession, source: str, target: str | None = None, day: dt.date = REFRESH_AS_OF) -> DataFrame:
    """Load the warehouse as of a day and publish the dashboard."""
    return refresh_dashboard(spark, source, target or shared_work_dir(spark, "dashboard-refresh"), day)
