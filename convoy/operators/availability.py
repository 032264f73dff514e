"""Who and what is free on a day: mechanics, drivers and vehicles.

The single-day queries keep the service's rules, including the way a NULL
inside a ``NOT IN`` list makes the "not booked" test never true: a one-row
"is there a NULL" flag is computed next to the equi-join instead of a
nested-loop anti join.

``availability_by_day`` answers the same three questions for every day of a
period and every vehicle type in one job.  It never repeats a single-day
query per day: per-day counts are aggregated from the task tables once and
combined with per-type totals, so its work grows with the task tables, not
with days times rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.functions.columns import date_lit

# A mechanic with fewer tasks than this on a day still has room.
MECHANIC_CAPACITY = 3
# Drivers and vehicles are checked for the day after the date asked about.
BOOKING_DAY_OFFSET = 1
# Status of a vehicle that can be booked (exact match).
AVAILABLE = "dispo"
# Vehicle types the planning grid covers.
VEHICLE_TYPES = ["pickup", "truck", "semi"]


def _zero_if_null(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def _flag(frame: DataFrame, name: str) -> DataFrame:
    """One row holding whether ``frame`` has any row."""
    return frame.agg((F.count(F.lit(1)) > 0).alias(name))


def free_mechanics(mecano: DataFrame, mecano_tasks: DataFrame, day: dt.date, capacity: int = MECHANIC_CAPACITY) -> DataFrame:
    """Mechanics with between 1 and capacity-1 tasks on ``day``, or none when no task that day lacks a mechanic."""
    todays = mecano_tasks.where(F.col("date") == date_lit(day))
    load = todays.where(F.col("id_mecano").isNotNull()).groupBy(F.col("id_mecano").alias("id")).agg(F.count(F.lit(1)).alias("_n"))
    null_owner = _flag(todays.where(F.col("id_mecano").isNull()), "_null_owner")
    rows = mecano.select("id", "name").join(load, "id", "left").crossJoin(F.broadcast(null_owner))
    has_room = F.col("_n").isNotNull() & (F.col("_n") < F.lit(capacity))
    idle = F.col("_n").isNull() & ~F.col("_null_owner")
    return rows.where(has_room | idle).select("id", "name")


def free_drivers(drivers: DataFrame, driver_tasks: DataFrame, day: dt.date, vehicle_type: str, offset: int = BOOKING_DAY_OFFSET) -> DataFrame:
    """Drivers of ``vehicle_type`` with no task on ``day + offset`` and no undated task.

    One blocking task without a driver id makes no driver free.
    """
    checked = day + dt.timedelta(days=offset)
    blocking = driver_tasks.where((F.col("date") == date_lit(checked)) | F.col("date").isNull()).select("id_driver")
    busy = blocking.where(F.col("id_driver").isNotNull()).select(F.col("id_driver").alias("id")).distinct()
    null_driver = _flag(blocking.where(F.col("id_driver").isNull()), "_null_driver")
    candidates = drivers.where(F.col("type") == F.lit(vehicle_type)).select("id", "username")
    free = candidates.join(busy, "id", "left_anti").crossJoin(F.broadcast(null_driver))
    return free.where(~F.col("_null_driver")).select("id", "username")


def free_vehicles(
    trucks: DataFrame,
    driver_tasks: DataFrame,
    day: dt.date,
    vehicle_type: str,
    strict: bool = False,
    offset: int = BOOKING_DAY_OFFSET,
) -> DataFrame:
    """Available vehicles of a type unbooked on ``day + offset``, or (unless strict) also booked on another day.

    Per plate, two flags are aggregated from the driver tasks: booked on the
    checked day, and booked on some other (non-NULL) day.  A task of the
    checked day without a plate makes the "unbooked" test never true.
    """
    checked = date_lit(day + dt.timedelta(days=offset))
    per_plate = (
        driver_tasks.where(F.col("matricule").isNotNull())
        .groupBy("matricule")
        .agg(
            F.bool_or(F.col("date") == checked).alias("_on_day"),
            F.bool_or(F.col("date").isNotNull() & (F.col("date") != checked)).alias("_other_day"),
        )
    )
    null_plate = _flag(driver_tasks.where((F.col("date") == checked) & F.col("matricule").isNull()), "_null_plate")
    candidates = trucks.where((F.col("type") == F.lit(vehicle_type)) & (F.col("status") == F.lit(AVAILABLE))).select(
        "matricule", "type"
    )
    rows = candidates.join(per_plate, "matricule", "left").crossJoin(F.broadcast(null_plate))
    unbooked = ~F.coalesce(F.col("_on_day"), F.lit(False)) & ~F.col("_null_plate")
    condition = unbooked if strict else unbooked | F.coalesce(F.col("_other_day"), F.lit(False))
    return rows.where(condition).select("matricule", "type")


def availability_by_day(
    spark: SparkSession,
    drivers: DataFrame,
    mecano: DataFrame,
    trucks: DataFrame,
    driver_tasks: DataFrame,
    mecano_tasks: DataFrame,
    start: dt.date,
    end: dt.date,
    vehicle_types: list[str] = VEHICLE_TYPES,
    capacity: int = MECHANIC_CAPACITY,
    offset: int = BOOKING_DAY_OFFSET,
) -> DataFrame:
    """Free drivers, vehicles (non-strict) and mechanics for every day and vehicle type.

    Each count equals the row count of the single-day query for that day:

    * drivers: type total minus drivers blocked by an undated task minus
      drivers blocked only on the checked day; 0 when a blocking task that
      day (or an undated one) has no driver id;
    * vehicles: plates booked on two or more days are always free; plates
      booked on exactly one day are free except on that day; never-booked
      plates are free unless a task of the checked day has no plate;
    * mechanics: those with 1..capacity-1 tasks that day, plus the idle ones
      unless a task that day has no mechanic.
    """
    n_days = (end - start).days + 1
    days = spark.range(n_days).select(F.date_add(date_lit(start), F.col("id").cast("int")).alias("date"))
    types = spark.range(1).select(F.explode(F.array(*[F.lit(t) for t in vehicle_types])).alias("type"))
    grid = days.crossJoin(F.broadcast(types))
    checked_col = F.date_add(F.col("date"), offset)

    # Drivers.
    typed_drivers = drivers.select("id", "type")
    driver_totals = typed_drivers.groupBy("type").agg(F.count(F.lit(1)).alias("_drivers"))
    undated = driver_tasks.where(F.col("date").isNull())
    always_busy = undated.where(F.col("id_driver").isNotNull()).select(F.col("id_driver").alias("id")).distinct()
    always_busy_by_type = typed_drivers.join(always_busy, "id").groupBy("type").agg(F.count(F.lit(1)).alias("_always_busy"))
    undated_null = _flag(undated.where(F.col("id_driver").isNull()), "_undated_null")
    dated = driver_tasks.where(F.col("date").isNotNull())
    busy_on_day = (
        dated.where(F.col("id_driver").isNotNull())
        .select(F.col("date").alias("checked"), F.col("id_driver").alias("id"))
        .distinct()
        .join(always_busy, "id", "left_anti")
        .join(typed_drivers, "id")
        .groupBy("checked", "type")
        .agg(F.count(F.lit(1)).alias("_busy_on_day"))
    )
    null_driver_days = dated.where(F.col("id_driver").isNull()).select(F.col("date").alias("checked")).distinct().withColumn(
        "_null_driver_day", F.lit(True)
    )

    # Vehicles.
    available = trucks.where(F.col("status") == F.lit(AVAILABLE)).select("matricule", "type")
    booked = driver_tasks.where(F.col("matricule").isNotNull() & F.col("date").isNotNull()).groupBy("matricule").agg(
        F.count_distinct("date").alias("_days"), F.min("date").alias("_only_day")
    )
    plates = available.join(booked, "matricule", "left")
    plate_totals = plates.groupBy("type").agg(
        F.count_if(F.col("_days") >= 2).alias("_multi"),
        F.count_if(F.col("_days") == 1).alias("_single"),
        F.count_if(F.col("_days").isNull()).alias("_never"),
    )
    single_on_day = (
        plates.where(F.col("_days") == 1)
        .groupBy(F.col("_only_day").alias("checked"), "type")
        .agg(F.count(F.lit(1)).alias("_single_on_day"))
    )
    null_plate_days = (
        driver_tasks.where(F.col("matricule").isNull() & F.col("date").isNotNull())
        .select(F.col("date").alias("checked"))
        .distinct()
        .withColumn("_null_plate_day", F.lit(True))
    )

    # Mechanics.
    mechanic_rows = mecano.groupBy("id").agg(F.count(F.lit(1)).alias("_rows"))
    mechanic_total = mechanic_rows.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("_mechanics"))
    loads = (
        mecano_tasks.where(F.col("id_mecano").isNotNull() & F.col("date").isNotNull())
        .groupBy("date", F.col("id_mecano").alias("id"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(mechanic_rows, "id")
        .groupBy("date")
        .agg(
            F.sum(F.when(F.col("_n") < F.lit(capacity), F.col("_rows")).otherwise(F.lit(0))).alias("_with_room"),
            F.sum("_rows").alias("_loaded"),
        )
    )
    null_mechanic_days = (
        mecano_tasks.where(F.col("id_mecano").isNull() & F.col("date").isNotNull())
        .select("date")
        .distinct()
        .withColumn("_null_mechanic_day", F.lit(True))
    )

    out = (
        grid.withColumn("checked", checked_col)
        .join(driver_totals, "type", "left")
        .join(always_busy_by_type, "type", "left")
        .join(busy_on_day, ["checked", "type"], "left")
        .join(null_driver_days, "checked", "left")
        .join(plate_totals, "type", "left")
        .join(single_on_day, ["checked", "type"], "left")
        .join(null_plate_days, "checked", "left")
        .join(loads, "date", "left")
        .join(null_mechanic_days, "date", "left")
        .crossJoin(F.broadcast(undated_null))
        .crossJoin(F.broadcast(mechanic_total))
    )
    no_driver_free = F.col("_undated_null") | F.coalesce(F.col("_null_driver_day"), F.lit(False))
    free_driver_count = F.when(no_driver_free, F.lit(0)).otherwise(_zero_if_null("_drivers") - _zero_if_null("_always_busy") - _zero_if_null("_busy_on_day"))
    never_free = F.when(F.coalesce(F.col("_null_plate_day"), F.lit(False)), F.lit(0)).otherwise(_zero_if_null("_never"))
    free_vehicle_count = _zero_if_null("_multi") + _zero_if_null("_single") - _zero_if_null("_single_on_day") + never_free
    idle = _zero_if_null("_mechanics") - _zero_if_null("_loaded")
    free_mechanic_count = _zero_if_null("_with_room") + F.when(F.coalesce(F.col("_null_mechanic_day"), F.lit(False)), F.lit(0)).otherwise(idle)
    return out.select(
        "date",
        "type",
        free_driver_count.cast("long").alias("free_drivers"),
        free_vehicle_count.cast("long").alias("free_vehicles"),
        free_mechanic_count.cast("long").alias("free_mechanics"),
    )
