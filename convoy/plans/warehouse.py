"""Warehouse builds: the fleet star schema and the destination mart.

The builders compose one lazy plan per table from the operational tables;
each write is an action.  Loads follow the warehouse's rules:

* dimensions are upserted by their key (a rerun replaces, never repeats);
* the user, maintenance and mechanic-task facts append only rows whose
  load key (NULLs equal) is not stored yet, so changed snapshots pile up
  as history and a rerun of unchanged input adds nothing;
* the driver-task fact and every mart table are replaced.

A table is written once: straight into an empty target, and else to a staging
folder from which only new or changed rows are loaded.  Rows and NULLs are
counted during that write.  The stored tables' primary-key and foreign-key
violations are reported after the loads; both reports are stored next to the
tables.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from convoy.operators import dimensions as dims
from convoy.operators import facts
from convoy.operators.quality import foreign_key_orphans_of, null_profile_of_written, primary_key_violations_of
from convoy.sources import sinks
from convoy.sources.tables import SourceTables, table_path
from convoy.sources.versions import Counts, StoredTable

# Tables the fleet warehouse stores, in load order.
FLEET_TABLES = [
    "dimusers",
    "dim_vehicles",
    "task_dimension",
    "time_dimension",
    "user_management_fact",
    "vehicle_maintenance_fact",
    "fact_mecanotask",
    "fact_driver_tasks",
]

# Keys the dimensions are upserted by.
DIMENSION_KEYS = {
    "dimusers": ["user_id"],
    "dim_vehicles": ["vehicle_id"],
    "task_dimension": ["task_id"],
    "time_dimension": ["date_key"],
}

# Load keys of the facts that only append unseen rows.
FACT_LOAD_KEYS = {
    "user_management_fact": ["user_id", "hire_date", "last_time_active"],
    "vehicle_maintenance_fact": [
        "vehicle_id",
        "last_maintenance_date_key",
        "next_maintenance_date_key",
        "last_repared_at_key",
    ],
    "fact_mecanotask": ["user_id", "task_id", "task_date_key", "vehicle_id"],
}

# Declared keys and references of the warehouse tables, checked after loads.
WAREHOUSE_PRIMARY_KEYS = {
    "dimusers": ["user_id"],
    "dim_vehicles": ["vehicle_id"],
    "task_dimension": ["task_id"],
    "time_dimension": ["date_key"],
    "fact_mecanotask": ["task_id"],
    "fact_driver_tasks": ["user_id", "task_id", "task_date_key"],
    "dim_destinations": ["destination_id"],
    "time_dim": ["date_id"],
    "driver_fact_table": ["user_id", "date_id", "destination", "task_id"],
}
WAREHOUSE_FOREIGN_KEYS = {
    "user_management_fact": [("user_id", "dimusers", "user_id"), ("hire_date", "time_dimension", "date_key"), ("last_time_active", "time_dimension", "date_key")],
    "vehicle_maintenance_fact": [
        ("vehicle_id", "dim_vehicles", "vehicle_id"),
        ("last_maintenance_date_key", "time_dimension", "date_key"),
        ("next_maintenance_date_key", "time_dimension", "date_key"),
        ("last_repared_at_key", "time_dimension", "date_key"),
    ],
    "fact_mecanotask": [
        ("user_id", "dimusers", "user_id"),
        ("task_id", "task_dimension", "task_id"),
        ("task_date_key", "time_dimension", "date_key"),
        ("vehicle_id", "dim_vehicles", "vehicle_id"),
    ],
    "fact_driver_tasks": [
        ("user_id", "dimusers", "user_id"),
        ("task_id", "task_dimension", "task_id"),
        ("task_date_key", "time_dimension", "date_key"),
        ("vehicle_id", "dim_vehicles", "vehicle_id"),
    ],
    "driver_fact_table": [("user_id", "dimusers", "user_id"), ("date_id", "time_dim", "date_id"), ("task_id", "task_dimension", "task_id")],
}

# Tables of the destination mart, in load order.
MART_TABLES = ["dimusers", "dim_destinations", "dim_vehicles", "task_dimension", "time_dim", "driver_fact_table"]


def fleet_warehouse(tables: SourceTables, as_of: dt.date) -> dict[str, DataFrame]:
    """Lazy plans of the eight fleet warehouse tables, as one load into empty targets stores them."""
    users, trucks = tables["users"], tables["trucks"]
    driver_tasks, mecano_tasks, rehla = tables["driver_tasks"], tables["mecano_tasks"], tables["rehla"]
    bounds = dims.date_bounds(users, trucks)
    return {
        "dimusers": dims.dim_users(users),
        "dim_vehicles": dims.dim_vehicles(trucks),
        "task_dimension": dims.dim_tasks(driver_tasks, mecano_tasks),
        "time_dimension": dims.dim_date_from_data(users, trucks, bounds),
        "user_management_fact": facts.fact_user_management(users),
        "vehicle_maintenance_fact": facts.fact_vehicle_maintenance(users, trucks, as_of, bounds),
        "fact_mecanotask": facts.fact_mechanic_tasks(users, trucks, driver_tasks, mecano_tasks, bounds),
        "fact_driver_tasks": facts.fact_driver_tasks(users, trucks, driver_tasks, rehla, bounds),
    }


class LazyWarehouse:
    """The fleet warehouse tables, each planned when it is first asked for.

    ``fact_driver_tasks`` comes without the fleet totals, which no dashboard
    query reads.
    """

    def __init__(self, tables: SourceTables, as_of: dt.date):
        t = tables
        self._plans = {
            "dimusers": lambda: dims.dim_users(t["users"]),
            "dim_vehicles": lambda: dims.dim_vehicles(t["trucks"]),
            "task_dimension": lambda: dims.dim_tasks(t["driver_tasks"], t["mecano_tasks"]),
            "time_dimension": lambda: dims.dim_date_from_data(t["users"], t["trucks"]),
            "user_management_fact": lambda: facts.fact_user_management(t["users"]),
            "vehicle_maintenance_fact": lambda: facts.fact_vehicle_maintenance(t["users"], t["trucks"], as_of),
            "fact_mecanotask": lambda: facts.fact_mechanic_tasks(t["users"], t["trucks"], t["driver_tasks"], t["mecano_tasks"]),
            "fact_driver_tasks": lambda: facts.driver_task_rows(t["users"], t["trucks"], t["driver_tasks"], t["rehla"]),
        }
        self._made: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._made:
            self._made[name] = self._plans[name]()
        return self._made[name]


def destination_mart(tables: SourceTables) -> dict[str, DataFrame]:
    """Lazy plans of the six destination-mart tables."""
    users, trucks = tables["users"], tables["trucks"]
    driver_tasks, mecano_tasks, rehla = tables["driver_tasks"], tables["mecano_tasks"], tables["rehla"]
    return {
        "dimusers": dims.dim_users(users),
        "dim_destinations": dims.dim_destinations(rehla),
        "dim_vehicles": dims.dim_vehicles(trucks),
        "task_dimension": dims.dim_tasks(driver_tasks, mecano_tasks),
        "time_dim": dims.dim_date_fixed(tables.spark),
        "driver_fact_table": facts.fact_driver_destinations(users, driver_tasks, mecano_tasks, rehla),
    }


def read_warehouse(spark: SparkSession, target: str, names: list[str] = FLEET_TABLES) -> dict[str, DataFrame]:
    """The stored warehouse tables of ``target``."""
    return {name: sinks.read_stored(spark, target, name) for name in names}


def row_counts(spark: SparkSession, rows: dict[str, int]) -> DataFrame:
    """One row per stored table: table_name and rows."""
    return spark.createDataFrame(list(rows.items()), "table_name string, rows bigint")


def _write_reports(spark: SparkSession, target: str, written: dict[str, Counts]) -> None:
    """Store the NULL profiles of what was built and the key checks of the tables it was loaded into."""
    stored = read_warehouse(spark, target, list(written))
    pk = [primary_key_violations_of(stored[name], name, WAREHOUSE_PRIMARY_KEYS[name]) for name in stored if name in WAREHOUSE_PRIMARY_KEYS]
    fk = [
        foreign_key_orphans_of(stored[name], f"{name}.{col}", col, stored[ref], ref_col)
        for name in stored
        for col, ref, ref_col in WAREHOUSE_FOREIGN_KEYS.get(name, [])
        if ref in stored
    ]
    reports = {"_report_null_profile": null_profile_of_written(spark, written), "_report_primary_keys": _union(pk), "_report_foreign_keys": _union(fk)}
    sinks.at_once(spark, [partial(sinks.replace_table, frame, target, name) for name, frame in reports.items()])


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def build_fleet_warehouse(spark: SparkSession, source: str, target: str, as_of: dt.date) -> DataFrame:
    """Build the fleet warehouse from ``source`` and load it into ``target``.

    Returns the stored row count of each table after the load.
    """
    built = fleet_warehouse(SourceTables(spark, source), as_of)

    def load(name: str) -> tuple[Counts, int]:
        """What was counted of the built rows, and the stored rows after the load."""
        table = StoredTable(spark, table_path(target, name))
        if (name not in DIMENSION_KEYS and name not in FACT_LOAD_KEYS) or table.read() is None:
            counts = table.replace(built[name], DIMENSION_KEYS.get(name))
            return counts, counts.rows
        frame, counts = sinks.stage(spark, built[name], name)
        if name in DIMENSION_KEYS:
            table.merge(frame, DIMENSION_KEYS[name])
        else:
            table.append_unseen(frame, FACT_LOAD_KEYS[name])
        return counts, table.read().count()

    loaded = dict(zip(FLEET_TABLES, sinks.at_once(spark, [partial(load, name) for name in FLEET_TABLES])))
    _write_reports(spark, target, {name: counts for name, (counts, _) in loaded.items()})
    return row_counts(spark, {name: rows for name, (_, rows) in loaded.items()})


def build_destination_mart(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Build the destination mart from ``source`` and store it in ``target``, replacing old contents.

    The trip-destination fact may break its declared key; it is stored
    anyway and its violations land in the primary-key report.
    """
    built = destination_mart(SourceTables(spark, source))
    written = dict(zip(MART_TABLES, sinks.at_once(spark, [partial(sinks.replace_table, built[name], target, name) for name in MART_TABLES])))
    _write_reports(spark, target, written)
    return row_counts(spark, {name: counts.rows for name, counts in written.items()})


def load_maintenance_snapshot(spark: SparkSession, users: DataFrame, trucks: DataFrame, target: str, as_of: dt.date) -> int:
    """Build the maintenance fact from one vehicle snapshot and append its unseen keys.

    Returns the number of rows appended; reloading a snapshot appends none.
    """
    frame = facts.fact_vehicle_maintenance(users, trucks, as_of)
    return sinks.append_unseen(spark, frame, target, "vehicle_maintenance_fact", FACT_LOAD_KEYS["vehicle_maintenance_fact"])
