"""Writers and incremental-load helpers for stored tables.

``convoy.sources.versions`` says how stored tables change; the functions here
name a table by its folder and name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.sources.tables import shared_work_dir, table_path
from convoy.sources.versions import Counts, StoredTable, write_counted

#: Writes that are submitted to the cluster at the same time.
CONCURRENT_WRITES = 8

#: Joins broadcast a side without a hint only up to this size, which is measured after its shuffle.
BROADCAST_LIMITS = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "1m"}


@contextmanager
def small_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Keep tables that grow off the driver while jobs are planned and run in this block.

    A broadcast side is gathered and hashed on the driver.  Before a shuffle its size is
    estimated from compressed files, and in memory it can take ten times as much.
    """
    before = {name: spark.conf.get(name, None) for name in BROADCAST_LIMITS}
    for name, limit in BROADCAST_LIMITS.items():
        spark.conf.set(name, limit)
    try:
        yield
    finally:
        for name, limit in before.items():
            spark.conf.unset(name) if limit is None else spark.conf.set(name, limit)


def at_once(spark: SparkSession, writes: list[Callable[[], Any]]) -> list[Any]:
    """Run writes that don't depend on each other at the same time; returns their results in order.

    Planning one write and the tail of its last stage leave a cluster idle,
    which the other writes fill.  The first failure is raised once all have ended.
    The writes share the driver's memory, so they broadcast small tables only.
    """
    with small_broadcasts(spark), ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(write)) for write in writes]
    return [done.result() for done in running]


def read_stored(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """The stored table ``name`` in ``folder``, or None when it does not exist or has no file yet."""
    return StoredTable(spark, table_path(folder, name)).read()


def ensure_table(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """The stored table ``name``, created empty with ``schema`` when it does not exist yet."""
    stored = read_stored(spark, folder, name)
    if stored is None:
        replace_table(spark.createDataFrame([], schema), folder, name)
    return read_stored(spark, folder, name)


def append_table(frame: DataFrame, folder: str, name: str) -> Counts:
    """Append every row of ``frame`` to the stored table."""
    return StoredTable(frame.sparkSession, table_path(folder, name)).append(frame)


def replace_table(frame: DataFrame, folder: str, name: str) -> Counts:
    """Replace the stored table's rows and schema with ``frame``, which may read the table.

    Table names are stored in lower case.  Readers see the old rows until all new ones are written.
    """
    return StoredTable(frame.sparkSession, table_path(folder, name.lower())).replace(frame)


def write_table(frame: DataFrame, folder: str, name: str) -> Counts:
    """Write ``frame`` as plain Parquet to a folder that has no table ``name`` yet."""
    return write_counted(frame, table_path(folder, name))


def stage(spark: SparkSession, frame: DataFrame, name: str) -> tuple[DataFrame, Counts]:
    """Write ``frame`` once to a new shared folder and read it back.

    Everything downstream (key checks, a merge) then reads the stored rows
    instead of recomputing the frame, and the written copy cuts the lineage.
    """
    folder = shared_work_dir(spark, f"staged-{name}")
    counts = write_table(frame, folder, name)
    return spark.read.parquet(table_path(folder, name)), counts


def append_unseen(spark: SparkSession, frame: DataFrame, folder: str, name: str, keys: list[str]) -> int:
    """Incremental load: append rows whose key (NULLs equal) the stored table lacks.

    Into an empty target every row is written.  A rerun of the same batch
    appends nothing.  Returns the number of rows appended.
    """
    return StoredTable(spark, table_path(folder, name)).append_unseen(frame, keys).rows


def upsert_by_key(spark: SparkSession, frame: DataFrame, folder: str, name: str, keys: list[str]) -> None:
    """Insert or replace rows by key, writing only the parts of the table in which a row changes."""
    StoredTable(spark, table_path(folder, name)).merge(frame, keys)


def to_json_records(frame: DataFrame, key: str | None = None) -> DataFrame:
    """One JSON object text per row, NULL fields written as ``null``.

    Dates are written as ``yyyy-MM-dd`` and integers as JSON numbers.  With
    ``key`` the output keeps that column next to the ``json`` text.
    """
    record = F.to_json(F.struct(*[F.col(c) for c in frame.columns]), {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})
    if key is None:
        return frame.select(record.alias("json"))
    return frame.select(F.col(key), record.alias("json"))


def write_json_records(frame: DataFrame, folder: str) -> None:
    """Write ``frame`` as JSON lines, keeping NULL fields."""
    frame.write.mode("overwrite").option("ignoreNullFields", "false").option("dateFormat", "yyyy-MM-dd").json(folder)
