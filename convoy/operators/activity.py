"""Operational analytics over the live tables: distances, task counts, stops.

The service answers these for one username per request; here each answers
for every driver or mechanic name at once, with the name as a column (and
an optional filter to one name).  Trips and tasks are aggregated per
account id first, with partial aggregation, and names are attached after:
a driver holding a large share of all trips never becomes one heavy task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoy.functions.columns import split_pieces
from convoy.functions.keys import lowest_id_per_name

DONE = "yes"
#: Trips whose stops one task counts, and tasks that share a driver's trips.
TRIPS_PER_TASK = 250_000
SHARES = 16


def _named(ids: DataFrame, username: str | None) -> DataFrame:
    return ids if username is None else ids.where(F.col("username") == F.lit(username))


def monthly_distance(drivers: DataFrame, rehla: DataFrame, username: str | None = None) -> DataFrame:
    """Kilometres per driver name and trip month ('yyyy-MM'), in month order, NULL month first."""
    ids = _named(lowest_id_per_name(drivers, "username", "id"), username).select("username", F.col("id").alias("id_d"))
    per_month = rehla.groupBy("id_d", F.date_format("date", "yyyy-MM").alias("month")).agg(F.sum("km").alias("total_km"))
    return (
        per_month.join(ids, "id_d")
        .select("username", "month", "total_km")
        .orderBy("username", F.col("month").asc_nulls_first())
    )


def mechanic_task_counts(mecano: DataFrame, mecano_tasks: DataFrame, username: str | None = None) -> DataFrame:
    """Tasks per mechanic name and task type."""
    ids = _named(lowest_id_per_name(mecano, "name", "id"), username).select(
        F.col("name").alias("username"), F.col("id").alias("id_mecano")
    )
    counts = mecano_tasks.groupBy("id_mecano", "task_type").agg(F.count(F.lit(1)).alias("count"))
    return counts.join(ids, "id_mecano").select("username", "task_type", "count")


def task_done_ratio(mecano_tasks: DataFrame) -> DataFrame:
    """Share of mechanic tasks marked done per task date, rounded half up to 4 places.

    The rounding is done in exact integer arithmetic: floor((20000 * done +
    all) / (2 * all)) / 10000.
    """
    counts = mecano_tasks.groupBy("date").agg(
        F.count_if(F.col("done") == F.lit(DONE)).alias("_done"),
        F.count(F.lit(1)).alias("_all"),
    )
    ratio = F.expr("(20000 * _done + _all) div (2 * _all)").cast("double") / F.lit(10000.0)
    return counts.select("date", ratio.alias("done_ratio")).orderBy(F.col("date").asc_nulls_first())


def stop_counts(rehla: DataFrame) -> DataFrame:
    """Occurrences of each stop over each driver account's trips: id_d, destination, count (NULL lists skipped, '' kept).

    A task holds the different stops of its drivers in memory, so there are as many
    tasks as the trips need, however the table's files are cut.  A driver with very
    many trips is counted in shares first.
    """
    tasks = rehla.count() // TRIPS_PER_TASK + 1
    lists = rehla.where(F.col("destinations").isNotNull()).select("id_d", "destinations", F.pmod(F.xxhash64("id_r"), F.lit(SHARES)).alias("_share"))
    pieces = lists.repartition(tasks, "id_d", "_share").select("id_d", "_share", F.explode(split_pieces("destinations")).alias("destination"))
    shares = pieces.groupBy("id_d", "_share", "destination").agg(F.count(F.lit(1)).alias("_n"))
    return shares.repartition(tasks, "id_d").groupBy("id_d", "destination").agg(F.sum("_n").alias("count"))


def driver_destination_counts(drivers: DataFrame, rehla: DataFrame, username: str | None = None) -> DataFrame:
    """Occurrences of each stop over each driver name's trips (NULL lists skipped, '' kept)."""
    ids = _named(lowest_id_per_name(drivers, "username", "id"), username).select("username", F.col("id").alias("id_d"))
    return stop_counts(rehla).join(ids, "id_d").select("username", "destination", "count")


def driver_activity_summary(drivers: DataFrame, driver_tasks: DataFrame, rehla: DataFrame) -> DataFrame:
    """One line per driver account: trips, kilometres, tasks, done tasks and distinct stops."""
    trips = rehla.groupBy(F.col("id_d").alias("id")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("km").alias("total_km"),
    )
    tasks = driver_tasks.groupBy(F.col("id_driver").alias("id")).agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(F.col("done") == F.lit(DONE)).alias("done_tasks"),
    )
    stops = (
        stop_counts(rehla)
        .where(F.col("destination") != F.lit(""))
        .groupBy(F.col("id_d").alias("id"))
        .agg(F.count(F.lit(1)).alias("distinct_destinations"))
    )
    joined = drivers.select("id", "username").join(trips, "id", "left").join(tasks, "id", "left").join(stops, "id", "left")
    return joined.select(
        "id",
        "username",
        F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("trips"),
        F.coalesce(F.col("total_km"), F.lit(0.0)).alias("total_km"),
        F.coalesce(F.col("tasks"), F.lit(0)).cast("long").alias("tasks"),
        F.coalesce(F.col("done_tasks"), F.lit(0)).cast("long").alias("done_tasks"),
        F.coalesce(F.col("distinct_destinations"), F.lit(0)).cast("long").alias("distinct_destinations"),
    )


# Reference SQL (DuckDB, over views named after the operational tables);
# tests compare the operators with it.

MONTHLY_DISTANCE_SQL = """
WITH ids AS (SELECT username, min(id) AS id FROM drivers GROUP BY username)
SELECT ids.username, strftime(r.date, '%Y-%m') AS month, sum(r.km) AS total_km
FROM ids JOIN rehla r ON r.id_d = ids.id GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
"""

MECHANIC_TASK_COUNTS_SQL = """
WITH ids AS (SELECT name, min(id) AS id FROM mecano GROUP BY name)
SELECT ids.name AS username, t.task_type, CAST(count(*) AS BIGINT) AS count
FROM ids JOIN mecano_tasks t ON t.id_mecano = ids.id GROUP BY 1, 2
"""

TASK_DONE_RATIO_SQL = """
SELECT date, CAST(round(CAST(count(*) FILTER (WHERE done = 'yes') AS DECIMAL(38, 10)) / count(*), 4) AS DOUBLE) AS done_ratio
FROM mecano_tasks GROUP BY date ORDER BY date NULLS FIRST
"""

DRIVER_DESTINATION_COUNTS_SQL = """
WITH ids AS (SELECT username, min(id) AS id FROM drivers GROUP BY username)
SELECT username, destination, CAST(count(*) AS BIGINT) AS count FROM (
  SELECT ids.username, unnest(string_split(r.destinations, ',')) AS destination
  FROM ids JOIN rehla r ON r.id_d = ids.id WHERE r.destinations IS NOT NULL
) GROUP BY 1, 2
"""

DRIVER_ACTIVITY_SUMMARY_SQL = """
SELECT d.id, d.username,
  CAST((SELECT count(*) FROM rehla r WHERE r.id_d = d.id) AS BIGINT) AS trips,
  CAST(coalesce((SELECT sum(km) FROM rehla r WHERE r.id_d = d.id), 0) AS DOUBLE) AS total_km,
  CAST((SELECT count(*) FROM driver_tasks t WHERE t.id_driver = d.id) AS BIGINT) AS tasks,
  CAST((SELECT count(*) FROM driver_tasks t WHERE t.id_driver = d.id AND t.done = 'yes') AS BIGINT) AS done_tasks,
  CAST((SELECT count(DISTINCT p) FROM (SELECT unnest(string_split(r.destinations, ',')) AS p FROM rehla r
        WHERE r.id_d = d.id AND r.destinations IS NOT NULL) WHERE p <> '') AS BIGINT) AS distinct_destinations
FROM drivers d
"""
