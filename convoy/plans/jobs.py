"""Ready-to-run jobs: each reads the operational tables of one folder and returns a result.

Every job takes ``(spark, source)`` where ``source`` is a folder holding one
Parquet dataset per table.  Some also take the day and vehicle type they answer
for, or the lasting folder they load (``target``; a new shared one by default).
Default days and the parameters the jobs fix are named constants below; the
operators they call take them as arguments.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.operators import activity, availability, dashboard, dimensions, facts, lookups, quality, requests
from convoy.operators import changes as changes_ops
from convoy.operators import fleet_health, request_history, routes, scheduling
from convoy.plans import warehouse
from convoy.sources.sinks import at_once, to_json_records, write_table
from convoy.sources.tables import SourceTables, shared_work_dir, table_path

# Day the warehouse snapshot is taken on (the data set covers 2024).
WAREHOUSE_AS_OF = dt.date(2024, 12, 31)
# Day the day-to-day lookups (agendas, vehicle and route of the day) answer for.
LOOKUP_DAY = dt.date(2024, 10, 15)
# Date the driver and vehicle availability checks are asked for (they check
# the following day), and the day mechanic capacity is checked on.
AVAILABILITY_DATE = dt.date(2024, 10, 14)
MECHANIC_CAPACITY_DAY = dt.date(2024, 10, 15)
AVAILABILITY_VEHICLE_TYPE = "truck"
# Year the utilisation report covers.
REPORT_YEAR = 2024
# Period the planning grid covers.
PLANNING_START = dt.date(2024, 1, 1)
PLANNING_END = dt.date(2024, 12, 31)


def _tables(spark: SparkSession, source: str) -> SourceTables:
    return SourceTables(spark, source)


def _warehouse(spark: SparkSession, source: str) -> warehouse.LazyWarehouse:
    return warehouse.LazyWarehouse(_tables(spark, source), WAREHOUSE_AS_OF)


# --- dimensions and facts ---------------------------------------------------


def dim_users(spark: SparkSession, source: str) -> DataFrame:
    """User dimension of the accounts in ``source``."""
    return dimensions.dim_users(_tables(spark, source)["users"])


def dim_vehicles(spark: SparkSession, source: str) -> DataFrame:
    """Vehicle dimension of the fleet in ``source``."""
    return dimensions.dim_vehicles(_tables(spark, source)["trucks"])


def dim_tasks(spark: SparkSession, source: str) -> DataFrame:
    """Task dimension stacking driver and mechanic tasks."""
    t = _tables(spark, source)
    return dimensions.dim_tasks(t["driver_tasks"], t["mecano_tasks"])


def dim_date_from_data(spark: SparkSession, source: str) -> DataFrame:
    """Calendar spanning the user and vehicle dates."""
    t = _tables(spark, source)
    return dimensions.dim_date_from_data(t["users"], t["trucks"])


def dim_destinations(spark: SparkSession, source: str) -> DataFrame:
    """Destination dimension numbered by trip and stop order."""
    return dimensions.dim_destinations(_tables(spark, source)["rehla"])


def fact_user_management(spark: SparkSession, source: str) -> DataFrame:
    """User fact with activity and status measures."""
    return facts.fact_user_management(_tables(spark, source)["users"])


def fact_vehicle_maintenance(spark: SparkSession, source: str) -> DataFrame:
    """Maintenance snapshot per vehicle on the warehouse snapshot day."""
    t = _tables(spark, source)
    return facts.fact_vehicle_maintenance(t["users"], t["trucks"], WAREHOUSE_AS_OF)


def fact_mechanic_tasks(spark: SparkSession, source: str) -> DataFrame:
    """Mechanic-task fact with completion measures."""
    t = _tables(spark, source)
    return facts.fact_mechanic_tasks(t["users"], t["trucks"], t["driver_tasks"], t["mecano_tasks"])


def fact_driver_tasks(spark: SparkSession, source: str) -> DataFrame:
    """Driver-task fact with distances and fleet totals."""
    t = _tables(spark, source)
    return facts.fact_driver_tasks(t["users"], t["trucks"], t["driver_tasks"], t["rehla"])


def fact_driver_destinations(spark: SparkSession, source: str) -> DataFrame:
    """Trip-destination fact of the destination mart."""
    t = _tables(spark, source)
    return facts.fact_driver_destinations(t["users"], t["driver_tasks"], t["mecano_tasks"], t["rehla"])


# --- dashboard over the warehouse -------------------------------------------


def active_users_count(spark: SparkSession, source: str) -> DataFrame:
    """Dashboard tile: active accounts."""
    return dashboard.active_users_count(_warehouse(spark, source)["dimusers"])


def inactive_users_count(spark: SparkSession, source: str) -> DataFrame:
    """Dashboard tile: inactive accounts."""
    return dashboard.inactive_users_count(_warehouse(spark, source)["dimusers"])


def new_users_by_date(spark: SparkSession, source: str) -> DataFrame:
    """Sign-ups per hire date."""
    return dashboard.new_users_by_date(_warehouse(spark, source)["user_management_fact"])


def user_activity_count(spark: SparkSession, source: str) -> DataFrame:
    """User-fact activity counts."""
    return dashboard.user_activity_count(_warehouse(spark, source)["user_management_fact"])


def daily_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Active users per last-active calendar day."""
    w = _warehouse(spark, source)
    return dashboard.daily_active_users(w["user_management_fact"], w["time_dimension"])


def average_activity_per_day(spark: SparkSession, source: str) -> DataFrame:
    """Mean stored activity count per user."""
    return dashboard.average_activity_per_day(_warehouse(spark, source)["user_management_fact"])


def active_to_total_users(spark: SparkSession, source: str) -> DataFrame:
    """Active, inactive and total accounts."""
    return dashboard.active_to_total_users(_warehouse(spark, source)["dimusers"])


def vehicle_maintenance_rows(spark: SparkSession, source: str) -> DataFrame:
    """The stored maintenance fact."""
    return dashboard.vehicle_maintenance_rows(_warehouse(spark, source)["vehicle_maintenance_fact"])


def maintenance_count_by_vehicle(spark: SparkSession, source: str) -> DataFrame:
    """Maintenance snapshots per vehicle."""
    return dashboard.maintenance_count_by_vehicle(_warehouse(spark, source)["vehicle_maintenance_fact"])


def maintenance_count_by_date(spark: SparkSession, source: str) -> DataFrame:
    """Maintenance snapshots per last maintenance date."""
    return dashboard.maintenance_count_by_date(_warehouse(spark, source)["vehicle_maintenance_fact"])


def vehicle_repair_time(spark: SparkSession, source: str) -> DataFrame:
    """Days since last repair per snapshot."""
    return dashboard.vehicle_repair_time(_warehouse(spark, source)["vehicle_maintenance_fact"])


def maintenance_count_by_model(spark: SparkSession, source: str) -> DataFrame:
    """Maintenance snapshots per vehicle model."""
    w = _warehouse(spark, source)
    return dashboard.maintenance_count_by_model(w["vehicle_maintenance_fact"], w["dim_vehicles"])


def vehicle_status_count(spark: SparkSession, source: str) -> DataFrame:
    """Vehicles per status."""
    return dashboard.vehicle_status_count(_warehouse(spark, source)["dim_vehicles"])


def list_drivers(spark: SparkSession, source: str) -> DataFrame:
    """Driver accounts of the user dimension."""
    return dashboard.list_drivers(_warehouse(spark, source)["dimusers"])


def driver_task_details(spark: SparkSession, source: str) -> DataFrame:
    """Driver-fact rows with usernames and task descriptions."""
    w = _warehouse(spark, source)
    return dashboard.driver_task_details(w["fact_driver_tasks"], w["dimusers"], w["task_dimension"])


def total_km_covered(spark: SparkSession, source: str) -> DataFrame:
    """Kilometres per driver from the driver-task fact."""
    w = _warehouse(spark, source)
    return dashboard.total_km_covered(w["fact_driver_tasks"], w["dimusers"])


def destinations_count(spark: SparkSession, source: str) -> DataFrame:
    """Stop frequencies in the driver-task fact."""
    return dashboard.destinations_count(_warehouse(spark, source)["fact_driver_tasks"])


def mechanic_performance(spark: SparkSession, source: str) -> DataFrame:
    """Completion measures per mechanic."""
    w = _warehouse(spark, source)
    return dashboard.mechanic_performance(w["fact_mecanotask"], w["dimusers"])


def vehicle_model_performance(spark: SparkSession, source: str) -> DataFrame:
    """Completion measures per mechanic and vehicle model."""
    w = _warehouse(spark, source)
    return dashboard.vehicle_model_performance(w["fact_mecanotask"], w["dimusers"], w["dim_vehicles"])


def mechanic_task_details(spark: SparkSession, source: str) -> DataFrame:
    """Mechanic tasks of the task dimension."""
    return dashboard.mechanic_task_details(_warehouse(spark, source)["task_dimension"])


def tasks_done_over_time(spark: SparkSession, source: str) -> DataFrame:
    """Mechanic-fact rows per task date."""
    return dashboard.tasks_done_over_time(_warehouse(spark, source)["fact_mecanotask"])


# --- warehouse builds --------------------------------------------------------


def build_fleet_warehouse(spark: SparkSession, source: str, target: str | None = None, day: dt.date = WAREHOUSE_AS_OF) -> DataFrame:
    """Build the fleet warehouse as of a day and load it."""
    return warehouse.build_fleet_warehouse(spark, source, target or shared_work_dir(spark, "fleet-warehouse"), day)


def build_destination_mart(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Build and store the destination mart."""
    return warehouse.build_destination_mart(spark, source, target or shared_work_dir(spark, "destination-mart"))


# --- data quality ------------------------------------------------------------


def null_profile(spark: SparkSession, source: str) -> DataFrame:
    """NULL profile of the operational tables."""
    return quality.null_profile(_tables(spark, source))


def primary_key_violations(spark: SparkSession, source: str) -> DataFrame:
    """NULL or repeated identifying values."""
    return quality.primary_key_violations(_tables(spark, source))


def foreign_key_orphans(spark: SparkSession, source: str) -> DataFrame:
    """References that point at no row."""
    return quality.foreign_key_orphans(_tables(spark, source))


def export_json_records(spark: SparkSession, source: str) -> DataFrame:
    """The fleet table as JSON records, written once as JSON lines and returned as read back."""
    folder = shared_work_dir(spark, "trucks-json")
    to_json_records(_tables(spark, source)["trucks"]).write.mode("overwrite").text(folder)
    lines = spark.read.text(folder)
    return lines.select(F.get_json_object("value", "$.matricule").alias("matricule"), F.col("value").alias("json"))


# --- work queues, boards and lookups -----------------------------------------


def pending_mechanic_tasks(spark: SparkSession, source: str) -> DataFrame:
    """Mechanic tasks waiting for approval."""
    return lookups.pending_mechanic_tasks(_tables(spark, source)["mecano_tasks"])


def pending_driver_tasks(spark: SparkSession, source: str) -> DataFrame:
    """Driver tasks waiting for approval."""
    return lookups.pending_driver_tasks(_tables(spark, source)["driver_tasks"])


def tasks_awaiting_confirmation(spark: SparkSession, source: str) -> DataFrame:
    """Mechanic tasks awaiting a supervisor's confirmation."""
    t = _tables(spark, source)
    return lookups.tasks_awaiting_confirmation(t["mecano"], t["mecano_tasks"])


def tasks_for_vehicle(spark: SparkSession, source: str) -> DataFrame:
    """Driver-task history of every vehicle of the fleet."""
    t = _tables(spark, source)
    return lookups.tasks_for_vehicle(t["driver_tasks"], t["trucks"])


def mechanic_agenda(spark: SparkSession, source: str, day: dt.date = LOOKUP_DAY) -> DataFrame:
    """Each mechanic's tasks on a day."""
    t = _tables(spark, source)
    return lookups.mechanic_agenda(t["mecano"], t["mecano_tasks"], day)


def driver_vehicle_of_day(spark: SparkSession, source: str, day: dt.date = LOOKUP_DAY) -> DataFrame:
    """Each driver's vehicle on a day."""
    t = _tables(spark, source)
    return lookups.driver_vehicle_of_day(t["drivers"], t["driver_tasks"], day)


def driver_route_of_day(spark: SparkSession, source: str, day: dt.date = LOOKUP_DAY) -> DataFrame:
    """Each driver's first route on a day."""
    t = _tables(spark, source)
    return lookups.driver_route_of_day(t["drivers"], t["rehla"], day)


def mechanic_task_board(spark: SparkSession, source: str) -> DataFrame:
    """All mechanic tasks with names."""
    t = _tables(spark, source)
    return lookups.mechanic_task_board(t["mecano"], t["mecano_tasks"])


def driver_task_board(spark: SparkSession, source: str) -> DataFrame:
    """All driver tasks with usernames."""
    t = _tables(spark, source)
    return lookups.driver_task_board(t["drivers"], t["driver_tasks"])


def list_users(spark: SparkSession, source: str) -> DataFrame:
    """User directory."""
    return lookups.list_users(_tables(spark, source)["users"])


def list_vehicles(spark: SparkSession, source: str) -> DataFrame:
    """Vehicle directory."""
    return lookups.list_vehicles(_tables(spark, source)["trucks"])


def user_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Profile of every username."""
    return lookups.user_profiles(_tables(spark, source)["users"])


def user_roles(spark: SparkSession, source: str) -> DataFrame:
    """Role, vehicle type and console access of every account."""
    t = _tables(spark, source)
    return lookups.user_roles(t["users"], t["drivers"])


def user_notifications(spark: SparkSession, source: str) -> DataFrame:
    """Stored messages of every known recipient."""
    t = _tables(spark, source)
    return lookups.user_notifications(t["users"], t["notifications"])


def export_qr_codes(spark: SparkSession, source: str) -> DataFrame:
    """Pickup QR images as Base64 text."""
    return lookups.export_qr_codes(_tables(spark, source)["pickup"])


# --- operational analytics ---------------------------------------------------


def monthly_distance(spark: SparkSession, source: str) -> DataFrame:
    """Kilometres per driver and month."""
    t = _tables(spark, source)
    return activity.monthly_distance(t["drivers"], t["rehla"])


def mechanic_task_counts(spark: SparkSession, source: str) -> DataFrame:
    """Tasks per mechanic and type."""
    t = _tables(spark, source)
    return activity.mechanic_task_counts(t["mecano"], t["mecano_tasks"])


def task_done_ratio(spark: SparkSession, source: str) -> DataFrame:
    """Share of mechanic tasks done per date."""
    return activity.task_done_ratio(_tables(spark, source)["mecano_tasks"])


def driver_destination_counts(spark: SparkSession, source: str) -> DataFrame:
    """Stop frequencies per driver."""
    t = _tables(spark, source)
    return activity.driver_destination_counts(t["drivers"], t["rehla"])


def driver_activity_summary(spark: SparkSession, source: str) -> DataFrame:
    """Trips, kilometres, tasks and stops per driver account."""
    t = _tables(spark, source)
    return activity.driver_activity_summary(t["drivers"], t["driver_tasks"], t["rehla"])


# --- availability ------------------------------------------------------------


def free_mechanics(spark: SparkSession, source: str, day: dt.date = MECHANIC_CAPACITY_DAY) -> DataFrame:
    """Mechanics with spare capacity on a day."""
    t = _tables(spark, source)
    return availability.free_mechanics(t["mecano"], t["mecano_tasks"], day)


def free_drivers(spark: SparkSession, source: str, day: dt.date = AVAILABILITY_DATE, vehicle_type: str = AVAILABILITY_VEHICLE_TYPE) -> DataFrame:
    """Free drivers of a vehicle type for the day after a date."""
    t = _tables(spark, source)
    return availability.free_drivers(t["drivers"], t["driver_tasks"], day, vehicle_type)


def free_vehicles(spark: SparkSession, source: str, day: dt.date = AVAILABILITY_DATE, vehicle_type: str = AVAILABILITY_VEHICLE_TYPE) -> DataFrame:
    """Free vehicles of a type for the day after a date."""
    t = _tables(spark, source)
    return availability.free_vehicles(t["trucks"], t["driver_tasks"], day, vehicle_type)


def availability_by_day(spark: SparkSession, source: str) -> DataFrame:
    """Planning grid of free drivers, vehicles and mechanics per day and type."""
    t = _tables(spark, source)
    return availability.availability_by_day(
        spark, t["drivers"], t["mecano"], t["trucks"], t["driver_tasks"], t["mecano_tasks"], PLANNING_START, PLANNING_END
    )


# --- request log ---------------------------------------------------------------


def request_log_validation(spark: SparkSession, source: str) -> DataFrame:
    """Verdict per logged request; quarantined requests are stored with their reason."""
    log = _tables(spark, source)["api_requests"]
    quarantine = shared_work_dir(spark, "request-quarantine")
    requests.quarantined_requests(log).write.mode("overwrite").parquet(quarantine)
    return requests.request_log_validation(log)


# --- applying logged write requests -----------------------------------------------


def _store(
    spark: SparkSession, purpose: str, frames: dict[str, DataFrame], names: list[str], appended: dict[str, str] | None = None
) -> dict[str, DataFrame]:
    """Write the named frames to a new shared folder and return them read back.

    Tables named without a suffix are next versions, stored whole; tables
    that only gain rows are stored as their appended rows
    (``<table>_appended``), in the table's own columns.  ``appended`` maps such
    tables to the stored frame that holds their rows with the request's id.
    """
    folder = shared_work_dir(spark, purpose)
    at_once(spark, [partial(write_table, frames[name], folder, name) for name in names])
    stored = {name: spark.read.parquet(table_path(folder, name)) for name in names}
    for table, name in (appended or {}).items():
        write_table(stored[name].drop("request_id"), folder, f"{table}_appended")
    return stored


def _batch(spark: SparkSession, source: str, route: str, columns: dict) -> DataFrame:
    """One route's accepted requests, stored so that the tables derived from them don't each read the log again."""
    folder = shared_work_dir(spark, "batch")
    write_table(requests.change_batch(_tables(spark, source)["api_requests"], route, columns), folder, route)
    return spark.read.parquet(table_path(folder, route))


T = requests.text_field
I = requests.integer_field


def add_users(spark: SparkSession, source: str) -> DataFrame:
    """Onboard logged accounts; stores the next users table and the appended driver, mechanic and supervisor rows; returns the users table."""
    t = _tables(spark, source)
    changes = _batch(spark, source, "add_user", {"username": T("username"), "email": T("email"), "role": T("role"), "vehicle_type": T("vehicle_type")})
    out = changes_ops.add_users(t["users"], t["drivers"], t["mecano"], t["chef"], changes)
    stored = _store(spark, "add-users", out, ["users", "drivers_appended", "mecano_appended", "chef_appended"])
    return stored["users"]


def update_user_status(spark: SparkSession, source: str) -> DataFrame:
    """Apply logged status changes; stores and returns the next users table."""
    changes = _batch(spark, source, "set_status", {"username": T("username"), "status": T("status")})
    out = changes_ops.update_user_status(_tables(spark, source)["users"], changes)
    return _store(spark, "user-status", out, ["users"])["users"]


def delete_users(spark: SparkSession, source: str) -> DataFrame:
    """Delete logged accounts (no cascade); stores and returns the next users table."""
    changes = _batch(spark, source, "delete_user", {"id": I("id")})
    out = changes_ops.delete_users(_tables(spark, source)["users"], changes)
    return _store(spark, "delete-users", out, ["users"])["users"]


def add_vehicles(spark: SparkSession, source: str) -> DataFrame:
    """Register logged vehicles; stores the next fleet table and the appended QR rows; returns the fleet table."""
    t = _tables(spark, source)
    changes = _batch(spark, source, "add_vehicle", {"matricule": T("matricule"), "type": T("type")})
    out = changes_ops.add_vehicles(t["trucks"], {"pickup": t["pickup"]}, changes)
    stored = _store(spark, "add-vehicles", out, ["trucks", "pickup_appended", "truck_appended", "semi_appended"])
    return stored["trucks"]


def schedule_mechanic_tasks(spark: SparkSession, source: str) -> DataFrame:
    """Schedule logged mechanic tasks; stores the appended tasks and the next fleet table; returns the fleet table."""
    t = _tables(spark, source)
    changes = _batch(
        spark,
        source,
        "add_mecano_task",
        {
            "id_mecano": I("id_mecano"),
            "tasks": T("tasks"),
            "date": F.to_date(T("date"), "yyyy-MM-dd"),
            "model": T("model"),
            "matricule": T("matricule"),
            "task_type": T("task_type"),
        },
    )
    out = changes_ops.schedule_mechanic_tasks(t["trucks"], t["mecano_tasks"], changes)
    return _store(spark, "mechanic-tasks", out, ["mecano_tasks_appended", "trucks"])["trucks"]


def schedule_driver_tasks(spark: SparkSession, source: str) -> DataFrame:
    """Schedule logged driver tasks; stores and returns the appended task rows."""
    changes = _batch(
        spark,
        source,
        "add_driver_task",
        {
            "idtask": T("idtask"),
            "id_driver": I("id_driver"),
            "task": T("task"),
            "date": F.to_date(T("date"), "yyyy-MM-dd"),
            "matricule": T("matricule"),
        },
    )
    out = changes_ops.schedule_driver_tasks(_tables(spark, source)["driver_tasks"], changes)
    return _store(spark, "driver-tasks", out, ["appended"], {"driver_tasks": "appended"})["appended"]


def approve_tasks(spark: SparkSession, source: str) -> DataFrame:
    """Approve logged tasks; stores the next driver and mechanic task tables; returns the approved task rows."""
    t = _tables(spark, source)
    driver_ids = _batch(spark, source, "approve_driver_task", {"task_id": T("task_id")})
    mechanic_ids = _batch(spark, source, "approve_mecano_task", {"task_id": I("task_id")})
    out = changes_ops.approve_tasks(t["driver_tasks"], t["mecano_tasks"], driver_ids, mechanic_ids)
    return _store(spark, "approve-tasks", out, ["driver_tasks", "mecano_tasks", "approved"])["approved"]


def submit_task_completion(spark: SparkSession, source: str) -> DataFrame:
    """Mark logged task completions; stores the next mechanic task table; returns the changed tasks."""
    t = _tables(spark, source)
    changes = _batch(spark, source, "submit_task", {"username": T("username"), "task": T("task")})
    out = changes_ops.submit_task_completion(t["mecano"], t["mecano_tasks"], changes)
    return _store(spark, "submit-tasks", out, ["mecano_tasks", "changed"])["changed"]


def confirm_tasks(spark: SparkSession, source: str) -> DataFrame:
    """Confirm logged tasks; stores the next mechanic task and fleet tables; returns the fleet table."""
    t = _tables(spark, source)
    changes = _batch(spark, source, "confirm_task", {"task": T("task"), "matricule": T("matricule"), "task_type": T("task_type")})
    out = changes_ops.confirm_tasks(t["trucks"], t["mecano_tasks"], changes)
    return _store(spark, "confirm-tasks", out, ["mecano_tasks", "trucks"])["trucks"]


def upsert_qr_codes(spark: SparkSession, source: str) -> DataFrame:
    """Apply logged QR images; stores and returns the next pickup QR table."""
    changes = _batch(spark, source, "upsert_qr", {"table": T("table"), "matricule": T("matricule"), "qrcode": T("qrcode")})
    out = changes_ops.upsert_qr_codes(_tables(spark, source)["pickup"], changes, "pickup")
    return _store(spark, "qr-codes", out, ["pickup"])["pickup"]


def record_repair_reports(spark: SparkSession, source: str) -> DataFrame:
    """Store logged repair reports; stores the accepted reports and the rejected requests; returns the accepted ones."""
    t = _tables(spark, source)
    changes = _batch(
        spark,
        source,
        "repair_report",
        {name: T(name) for name in ["vehicle_id", "username", "issue_description", "work_description", "signature"]},
    )
    out = changes_ops.record_repair_reports(t["mecano"], t["mecano_reports"], changes)
    return _store(spark, "repair-reports", out, ["accepted", "rejected"], {"mecano_reports": "accepted"})["accepted"]


def record_trips(spark: SparkSession, source: str) -> DataFrame:
    """Record logged trips; stores the new trips and the rejected requests; returns the new trips."""
    t = _tables(spark, source)
    changes = _batch(
        spark,
        source,
        "save_trip",
        {"username": T("username"), "addresses": T("addresses"), "km": T("km").cast("double")},
    )
    out = changes_ops.record_trips(t["drivers"], t["driver_tasks"], t["rehla"], changes)
    return _store(spark, "record-trips", out, ["trips", "rejected"], {"rehla": "trips"})["trips"]


def register_device_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Apply logged device tokens; stores the next driver, mechanic and supervisor tables; returns the changed rows."""
    t = _tables(spark, source)
    changes = _batch(spark, source, "register_token", {"kind": T("kind"), "username": T("username"), "token": T("token")})
    out = changes_ops.register_device_tokens(t["drivers"], t["mecano"], t["chef"], changes)
    return _store(spark, "device-tokens", out, ["drivers", "mecano", "chef", "changed"])["changed"]


def build_notification_outbox(spark: SparkSession, source: str) -> DataFrame:
    """Resolve logged notifications; stores the outbox, the push payloads and the appended messages; returns the outbox."""
    t = _tables(spark, source)
    changes = _batch(
        spark,
        source,
        "notify",
        {
            "kind": T("kind"),
            "recipient_id": I("recipient"),
            "recipient_name": T("recipient"),
            "title": T("title"),
            "message": T("message"),
            "sender": T("sender"),
        },
    )
    out = changes_ops.build_notification_outbox(t["drivers"], t["mecano"], t["chef"], t["notifications"], changes)
    return _store(spark, "notification-outbox", out, ["outbox", "push", "notifications_appended"])["outbox"]


# --- fleet health ------------------------------------------------------------------


def trip_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Suspicious trips per driver account."""
    t = _tables(spark, source)
    return fleet_health.trip_anomalies(t["drivers"], t["driver_tasks"], t["rehla"])


def maintenance_due(spark: SparkSession, source: str) -> DataFrame:
    """Vehicles overdue or due for maintenance within two weeks of the lookup day."""
    t = _tables(spark, source)
    return fleet_health.maintenance_due(t["trucks"], t["mecano_tasks"], LOOKUP_DAY)


def vehicle_utilization(spark: SparkSession, source: str) -> DataFrame:
    """Busy days, utilisation and linked trips per vehicle and month of the report year."""
    t = _tables(spark, source)
    return fleet_health.vehicle_utilization(t["trucks"], t["driver_tasks"], t["rehla"], REPORT_YEAR)


# --- planning and history ------------------------------------------------------------


def booking_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Double bookings of vehicles, drivers and mechanics per day."""
    t = _tables(spark, source)
    return scheduling.booking_conflicts(t["driver_tasks"], t["mecano_tasks"])


def mechanic_workload_by_week(spark: SparkSession, source: str) -> DataFrame:
    """Task progress per mechanic and week."""
    t = _tables(spark, source)
    return scheduling.mechanic_workload_by_week(t["mecano"], t["mecano_tasks"])


def destination_flows(spark: SparkSession, source: str) -> DataFrame:
    """Moves between neighbouring stops of all trips."""
    return routes.destination_flows(_tables(spark, source)["rehla"])


def request_latency(spark: SparkSession, source: str) -> DataFrame:
    """Delivery delays of logged requests per route and day."""
    return request_history.request_latency(_tables(spark, source)["api_requests"])


def vehicle_status_history(spark: SparkSession, source: str) -> DataFrame:
    """Status periods of every vehicle."""
    t = _tables(spark, source)
    return request_history.vehicle_status_history(t["api_requests"], t["trucks"])
