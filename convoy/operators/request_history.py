"""What the request log tells over time: delivery delays, and each vehicle's status history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convoy.operators.changes import AVAILABLE, BROKEN_DOWN, IN_MAINTENANCE, MAINTENANCE, REPAIR
from convoy.operators.requests import REQUEST_LOG_VALIDATION_SQL, accepted_changes, text_field

LATE_SECONDS = 86400
GROUP = ["route", "day"]


def request_latency(api_requests: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Delay in seconds from client to server per route and day, and how many requests came late.

    Copies of a request count once; requests without a client time have no
    delay.  median_delay and p95_delay are delays that occurred: the smallest
    with at least half (95 %) of the group's delays no greater.
    """
    delay = (F.col("received_at") - F.col("sent_at")).cast("interval second").cast("decimal(18,6)").alias("delay")
    logged = api_requests.select("request_id", "route", F.to_date("received_at").alias("day"), delay).distinct()
    totals = logged.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("delay").alias("timed_requests"),
        F.min("delay").cast("double").alias("min_delay"),
        F.max("delay").cast("double").alias("max_delay"),
        F.count_if(F.col("delay") > late_seconds).alias("late_requests"),
    )
    found = totals.join(_quantiles(logged, {"median_delay": 50, "p95_delay": 95}), GROUP, "left")
    return found.select(*GROUP, "requests", "timed_requests", "min_delay", "median_delay", "p95_delay", "max_delay", "late_requests")


def _quantiles(logged: DataFrame, percents: dict[str, int]) -> DataFrame:
    """Exact delays at the given percentages of each route and day.

    Counts per whole second tell in which second each lies; only the delays of
    those seconds are then put in order, so no task sorts a whole day.
    """
    timed = logged.where(F.col("delay").isNotNull()).select(*GROUP, F.floor("delay").alias("second"), "delay")
    per_second = timed.groupBy(*GROUP, "second").agg(F.count(F.lit(1)).alias("rows"))
    day = Window.partitionBy(*GROUP)
    so_far = day.orderBy("second").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = per_second.select(
        *GROUP, "second", "rows", (F.sum("rows").over(so_far) - F.col("rows")).alias("before"), F.sum("rows").over(day).alias("all_rows")
    )
    ranks = {name: F.ceil(F.col("all_rows") * percent / F.lit(100).cast("decimal(3,0)")) for name, percent in percents.items()}
    holds = F.lit(False)
    for rank in ranks.values():
        holds = holds | ((rank > F.col("before")) & (rank <= F.col("before") + F.col("rows")))
    place = F.col("before") + F.row_number().over(Window.partitionBy(*GROUP, "second").orderBy("delay"))
    ordered = timed.join(placed.where(holds), [*GROUP, "second"]).withColumn("place", place)
    return ordered.groupBy(*GROUP).agg(*[F.max(F.when(F.col("place") == rank, F.col("delay"))).cast("double").alias(name) for name, rank in ranks.items()])


def vehicle_status_history(api_requests: DataFrame, trucks: DataFrame) -> DataFrame:
    """One row per vehicle and unbroken period of one status, from the fleet table and the log.

    A fleet vehicle starts with its stored status, since an unknown time; a new
    one starts available when it is added.  Repair and maintenance tasks take a
    known vehicle out of service, a confirmed task returns it.  valid_to is
    NULL while a period lasts.
    """
    task_type, route = text_field("task_type"), F.col("route")
    status = (
        F.when(route.isin("add_vehicle", "confirm_task"), AVAILABLE)
        .when(task_type == REPAIR, BROKEN_DOWN)
        .when(task_type == MAINTENANCE, IN_MAINTENANCE)
    )
    logged = accepted_changes(api_requests, ["add_vehicle", "add_mecano_task", "confirm_task"]).select(
        text_field("matricule").alias("matricule"),
        F.col("request_id").alias("step"),
        (route == "add_vehicle").alias("adds"),
        status.alias("status"),
        F.col("received_at").alias("valid_from"),
    )
    stored = trucks.select(
        "matricule", F.lit(None).cast("long").alias("step"), F.lit(True).alias("adds"), "status", F.lit(None).cast("timestamp_ntz").alias("valid_from")
    )
    steps = stored.unionByName(logged.where(F.col("matricule").isNotNull() & F.col("status").isNotNull()))
    in_order = Window.partitionBy("matricule").orderBy(F.col("step").asc_nulls_first())
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    known = F.coalesce(F.max("adds").over(earlier), F.lit(False))
    applied = steps.withColumn("known", known).where(F.col("known") != F.col("adds"))
    begins = ~F.col("known") | ~F.col("status").eqNullSafe(F.lag("status").over(in_order))
    periods = applied.withColumn("begins", begins).where("begins")
    return periods.select(
        "matricule",
        F.row_number().over(in_order).cast("long").alias("period"),
        "status",
        "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"),
    )


# Reference SQL (DuckDB, over views named after the operational tables);
# tests compare the reports with it.

REQUEST_LATENCY_SQL = f"""
WITH logged AS (
  SELECT DISTINCT request_id, route, CAST(received_at AS DATE) AS day,
    (epoch_us(received_at) - epoch_us(sent_at)) / 1000000.0 AS delay
  FROM api_requests
)
SELECT route, day, count(*) AS requests, count(delay) AS timed_requests, min(delay) AS min_delay,
  quantile_disc(delay, 0.5) AS median_delay, quantile_disc(delay, 0.95) AS p95_delay, max(delay) AS max_delay,
  count(*) FILTER (WHERE delay > {LATE_SECONDS}) AS late_requests
FROM logged GROUP BY route, day
"""

VEHICLE_STATUS_HISTORY_SQL = f"""
WITH verdicts AS ({REQUEST_LOG_VALIDATION_SQL}),
bodies AS (
  SELECT DISTINCT request_id, route, received_at, try_cast(body AS JSON) AS j
  FROM api_requests WHERE request_id IN (SELECT request_id FROM verdicts WHERE verdict = 'ok')
),
steps AS (
  SELECT matricule, -1 AS step, true AS adds, status, CAST(NULL AS TIMESTAMP) AS since FROM trucks
  UNION ALL
  SELECT j->>'matricule', request_id, true, 'dispo', received_at FROM bodies WHERE route = 'add_vehicle'
  UNION ALL
  SELECT j->>'matricule', request_id, false,
    CASE WHEN route = 'confirm_task' THEN 'dispo' WHEN j->>'task_type' = 'reparation' THEN 'en panne' ELSE 'maintenance' END, received_at
  FROM bodies WHERE route = 'confirm_task' OR (route = 'add_mecano_task' AND j->>'task_type' IN ('reparation', 'maintenance'))
),
born AS (SELECT matricule, min(step) AS first_step FROM steps WHERE adds GROUP BY matricule),
applied AS (SELECT s.*, first_step FROM steps s JOIN born USING (matricule) WHERE step = first_step OR (NOT adds AND step > first_step)),
marked AS (SELECT *, lag(status) OVER (PARTITION BY matricule ORDER BY step) AS last_status FROM applied)
SELECT matricule, row_number() OVER w AS period, status, since AS valid_from, lead(since) OVER w AS valid_to
FROM marked WHERE step = first_step OR status IS DISTINCT FROM last_status
WINDOW w AS (PARTITION BY matricule ORDER BY step)
"""
