"""Keep the operational tables current from the request log, in runs that each take up where the last one ended.

The stream validates each request as it arrives, drops redelivered copies
with streaming state on request_id, and appends every request with its verdict to a
durable log table, one ``batch_id`` partition per micro-batch (a replayed
micro-batch overwrites its own partition).  Then the requests that no earlier run
applied are applied to the tables that the last run stored.

A target folder holds:

* ``logged_requests`` - every request once, with its verdict;
* ``tables-<run>`` - the operational tables after each run;
* ``request_outcomes`` - what became of each request;
* ``runs`` - a row per finished run.  A run counts once its row is stored, which
  is done last, so a run that was stopped is simply done again.

Cut into runs in request order, the log gives the tables that one run over all of it
gives.  A request that arrives after later ones were applied is applied when it arrives.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from convoy.operators import requests as req
from convoy.plans.change_log import APPLIED, CHANGED_TABLES, apply_change_requests, store_tables
from convoy.plans.warehouse import row_counts
from convoy.sources.sinks import append_table, at_once, ensure_table, read_stored
from convoy.sources.tables import SourceTables, shared_work_dir, table_path
from convoy.streaming import request_log_files, request_log_stream


APPLIED_OUTCOME, NO_EFFECT = "applied", "no_effect"
RUN_SCHEMA = "run int, last_batch bigint, highest_user bigint"


def checked_request_stream(spark: SparkSession, log_dir: str, file_pattern: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming frame of the requests of every route with their verdict, one per request_id."""
    stream = request_log_stream(spark, log_dir, file_pattern, files_per_trigger)
    # Parse once, then de-duplicate: checks on the parsed body stay above the
    # de-duplication and read the parsed value instead of re-parsing it.
    distinct = stream.withColumn(req.BODY, req.parsed_body(F.col("body"))).dropDuplicates(["request_id"])
    return req.with_verdict(distinct).select("request_id", "route", "received_at", F.to_date("received_at").alias("day"), req.BODY, "verdict")


#: Rows of a page in the stored log.  Readers skip pages without the route they want.
LOG_PAGE_ROWS = 2000


def _write_partition(rows: DataFrame, batch_id: int, path: str) -> None:
    (
        rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("parquet.page.row.count.limit", LOG_PAGE_ROWS)
        .partitionBy("batch_id")
        .parquet(path)
    )


def collect_requests(spark: SparkSession, log_dir: str, file_pattern: str | None, target: str, checkpoint: str, files_per_trigger: int | None = None) -> None:
    """Run the stream over everything that arrived since the last run, appending to ``logged_requests``.

    Requests are stored sorted by route: each route is applied by itself, and so
    reads little more than its own requests.
    """
    path = table_path(target, "logged_requests")
    query = (
        checked_request_stream(spark, log_dir, file_pattern, files_per_trigger)
        .writeStream.foreachBatch(lambda batch, batch_id: _write_partition(batch.sortWithinPartitions("route"), batch_id, path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_tables(target: str, run: int) -> str:
    """The folder of operational tables that a run stored."""
    return f"{target.rstrip('/')}/tables-{run:06d}"


def last_run(spark: SparkSession, target: str) -> Row | None:
    """run, last_batch and highest_user of the last finished run."""
    return ensure_table(spark, target, "runs", RUN_SCHEMA).orderBy(F.desc("run")).first()


def apply_new_requests(spark: SparkSession, source: str, target: str) -> int:
    """Apply the logged requests that no finished run applied; returns the number of the last run."""
    last = last_run(spark, target)
    done, after, highest = last or (0, -1, 0)
    logged = spark.read.parquet(table_path(target, "logged_requests")).where(F.col("batch_id") > after)
    newest = logged.agg(F.max("batch_id")).first()[0]
    if newest is None and last:
        return done
    tables, run = SourceTables(spark, current_tables(target, done) if last else source), done + 1
    accepted = logged.where(F.col("verdict") == F.lit(req.OK))
    highest = max(highest, tables["users"].agg(F.max("idusers")).first()[0] or 0)
    changed = apply_change_requests(spark, tables, accepted.drop("batch_id", "verdict"), highest)
    effect = F.when(F.col("applied"), F.lit(APPLIED_OUTCOME)).otherwise(F.lit(NO_EFFECT))
    outcomes = logged.join(changed[APPLIED].withColumn("applied", F.lit(True)), "request_id", "left").select(
        "request_id", "route", "received_at", F.when(F.col("verdict") == F.lit(req.OK), effect).otherwise(F.col("verdict")).alias("outcome")
    )
    at_once(
        spark,
        [
            partial(store_tables, spark, changed, current_tables(target, run)),
            partial(_write_partition, outcomes, run, table_path(target, "request_outcomes")),
        ],
    )
    added = accepted.where(F.col("route") == F.lit("add_user")).count()
    finished = spark.createDataFrame([(run, after if newest is None else newest, highest + added)], RUN_SCHEMA)
    append_table(finished, target, "runs")
    return run


def stream_change_requests(
    spark: SparkSession,
    source: str,
    log_dir: str,
    file_pattern: str | None,
    target: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Read what arrived in ``log_dir`` since the last run and bring the tables in ``target`` up to date.

    ``source`` holds the tables as they were before the first request; later runs
    don't read it.  Returns table_name and rows of the current tables.
    """
    collect_requests(spark, log_dir, file_pattern, target, checkpoint, files_per_trigger)
    folder = current_tables(target, apply_new_requests(spark, source, target))
    return row_counts(spark, {name: read_stored(spark, folder, name).count() for name in CHANGED_TABLES})


def request_outcomes(spark: SparkSession, target: str) -> DataFrame:
    """What became of each request in the finished runs: request_id, route, received_at, outcome.

    The outcome is ``applied`` if the request added, removed or set a row in any
    table, even to the values it had; ``no_effect`` if it found nothing to
    change; else why it was refused.
    """
    run = last_run(spark, target)["run"]
    return spark.read.parquet(table_path(target, "request_outcomes")).where(F.col("batch_id") <= run).drop("batch_id")


def stream_change_requests_job(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Bring the tables in a lasting folder up to date from the log of ``source``."""
    target = target or shared_work_dir(spark, "change-stream")
    return stream_change_requests(spark, source, *request_log_files(spark, source), target, f"{target}/_checkpoint")


def change_request_outcomes_job(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Bring the tables in a lasting folder up to date and report what became of every request."""
    target = target or shared_work_dir(spark, "request-outcomes")
    collect_requests(spark, *request_log_files(spark, source), target, f"{target}/_checkpoint")
    apply_new_requests(spark, source, target)
    return request_outcomes(spark, target)
