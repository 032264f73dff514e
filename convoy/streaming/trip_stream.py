"""Record trips from the request log as a stream.

``save_trip`` requests are read with Structured Streaming, validated row by
row, and de-duplicated on request_id with streaming state (redelivered
copies arrive later in the log).  Each micro-batch resolves the driver (the
lowest id holding the username) and the driver's first task of the
request's day from the static tables, gives the trips new ids after the
largest stored one, and writes them, together with the rejected requests,
into its own ``batch_id`` partition.

Restarts are exact: the checkpoint records which input was consumed and
the de-duplication state, and a replayed micro-batch overwrites its own
partitions (dynamic partition overwrite), so nothing is lost or repeated.
Nothing is ever dropped for being late: there is no watermark.

The static lookups (driver per name, first task per driver and day, the
largest stored trip id) are written once per run, and each micro-batch
leaves a one-row high-water mark of the ids it gave, so a batch never
rescans the operational tables or the trips stored before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.functions.keys import lowest_id_per_name, range_bounds, with_dense_ids
from convoy.operators import requests as req
from convoy.operators.changes import RECORD_TRIPS_SQL
from convoy.sources.sinks import read_stored
from convoy.sources.tables import SourceTables, shared_work_dir, table_path
from convoy.streaming import request_log_files, request_log_stream

ROUTE = "save_trip"


def trip_requests(spark: SparkSession, log_dir: str, file_pattern: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming frame of accepted, de-duplicated save_trip requests with typed body values."""
    stream = request_log_stream(spark, log_dir, file_pattern, files_per_trigger).where(F.col("route") == F.lit(ROUTE))
    # Parse once, then de-duplicate: checks on the parsed body stay above the
    # de-duplication and read the parsed value instead of re-parsing it.
    distinct = stream.withColumn(req.BODY, req.parsed_body(F.col("body"))).dropDuplicates(["request_id"])
    accepted = req.with_verdict(distinct, [ROUTE]).where(F.col("verdict") == F.lit(req.OK))
    return accepted.select(
        "request_id",
        F.to_date("received_at").alias("day"),
        req.text_field("username").alias("username"),
        req.text_field("addresses").alias("addresses"),
        req.text_field("km").cast("double").alias("km"),
    )


def _write_partition(frame: DataFrame, path: str, batch_id: int) -> None:
    (
        frame.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def prepare_lookups(spark: SparkSession, drivers: DataFrame, driver_tasks: DataFrame, rehla: DataFrame, target: str) -> dict[str, DataFrame]:
    """Write the static lookups every micro-batch needs once, and read them back.

    name -> lowest driver id, (driver, day) -> first task id, and the
    largest stored trip id.  Micro-batches then join these small tables
    instead of scanning the operational tables again.
    """
    lookups = {
        "driver_ids": lowest_id_per_name(drivers, "username", "id").select("username", F.col("id").alias("id_d")),
        "first_tasks": driver_tasks.groupBy(F.col("id_driver").alias("id_d"), F.col("date").alias("day")).agg(F.min("idtask").alias("id_task")),
        "stored_max_id": rehla.agg(F.max("id_r").alias("max_id_r")),
    }
    for name, frame in lookups.items():
        frame.write.mode("overwrite").parquet(table_path(target, f"_lookup_{name}"))
    return {name: spark.read.parquet(table_path(target, f"_lookup_{name}")) for name in lookups}


def _highest_id_before(spark: SparkSession, lookups: dict[str, DataFrame], target: str, batch_id: int) -> DataFrame:
    """One row: the largest trip id stored before this batch (high-water marks of earlier batches)."""
    base = lookups["stored_max_id"].select("max_id_r")
    marks = read_stored(spark, target, "_id_marks")
    if marks is not None:
        base = base.unionByName(marks.where(F.col("batch_id") < F.lit(batch_id)).select("max_id_r"))
    return base.agg(F.max("max_id_r").alias("max_id_r"))


def record_trip_batch(batch: DataFrame, batch_id: int, lookups: dict[str, DataFrame], target: str) -> None:
    """Resolve and store one micro-batch of trip requests (idempotent per batch_id)."""
    spark = batch.sparkSession
    trips_path, rejects_path = table_path(target, "trips"), table_path(target, "rejected")
    batch = batch.persist()
    accepted = batch.join(lookups["driver_ids"], "username")
    rejected = batch.join(lookups["driver_ids"], "username", "left_anti")
    linked = accepted.join(lookups["first_tasks"], ["id_d", "day"], "left")
    numbered = with_dense_ids(linked, ["request_id"], "id_r", base=_highest_id_before(spark, lookups, target, batch_id), bounds=range_bounds(batch, F.col("request_id")))
    trips = numbered.select(
        "request_id", "id_r", "id_d", F.col("day").alias("date"), F.col("addresses").alias("destinations"), "km", "id_task"
    )
    _write_partition(trips, trips_path, batch_id)
    _write_partition(rejected, rejects_path, batch_id)
    written = spark.read.parquet(trips_path).where(F.col("batch_id") == F.lit(batch_id))
    mark = written.agg(F.max("id_r").alias("max_id_r")).where(F.col("max_id_r").isNotNull())
    _write_partition(mark, table_path(target, "_id_marks"), batch_id)
    batch.unpersist()


def stream_trip_recording(
    spark: SparkSession,
    source: str,
    log_dir: str,
    file_pattern: str | None,
    target: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the trip stream over everything available in ``log_dir``, then return all recorded trips.

    Calling it again with the same ``target`` and ``checkpoint`` resumes
    where the last run stopped.
    """
    tables = SourceTables(spark, source)
    lookups = prepare_lookups(spark, tables["drivers"], tables["driver_tasks"], tables["rehla"], target)
    query = (
        trip_requests(spark, log_dir, file_pattern, files_per_trigger)
        .writeStream.foreachBatch(lambda batch, batch_id: record_trip_batch(batch, batch_id, lookups, target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return recorded_trips(spark, target)


def recorded_trips(spark: SparkSession, target: str) -> DataFrame:
    """Trips the stream has stored so far, one per request."""
    stored = spark.read.parquet(table_path(target, "trips"))
    return stored.select("request_id", "id_d", "date", "destinations", "km", "id_task")


def stream_trip_recording_job(spark: SparkSession, source: str) -> DataFrame:
    """Stream the log of ``source`` into a new folder of the shared work area."""
    work = shared_work_dir(spark, "trip-stream")
    return stream_trip_recording(spark, source, *request_log_files(spark, source), f"{work}/out", f"{work}/checkpoint")


# Reference SQL (DuckDB, over views named after the operational tables): the
# streamed trips equal the batch-recorded ones without their ids.
STREAM_TRIP_RECORDING_SQL = f"""
SELECT request_id, id_d, date, destinations, km, id_task FROM ({RECORD_TRIPS_SQL})
"""
