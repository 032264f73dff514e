"""Readers for the operational tables and for stored warehouse tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from convoy.sources.schemas import TABLE_SCHEMAS
from convoy.sources.versions import StoredTable


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder`` (one Parquet dataset per table)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one operational table and check it against its declared schema.

    A missing or unreadable table raises, and so does one that lacks a
    declared column or stores it with another type: Spark would otherwise
    read it as NULLs.  Columns that aren't declared are left out.  Tables
    without a declared schema are read as they are.  Column pruning and filter
    pushdown reach the Parquet scan because the callers only ever narrow this
    DataFrame declaratively.
    """
    path = table_path(source, name)
    stored = StoredTable(spark, path).read()
    if stored is None:
        stored = spark.read.parquet(path)  # raises, and says what is missing
    declared = TABLE_SCHEMAS.get(name)
    if declared is None:
        return stored
    types = {field.name: field.dataType.simpleString() for field in stored.schema}
    wrong = [
        f"{field.name} should be {field.dataType.simpleString()} and is {types.get(field.name, 'missing')}"
        for field in declared
        if types.get(field.name) != field.dataType.simpleString()
    ]
    if wrong:
        raise ValueError(f"table {name} in {source}: {'; '.join(wrong)}")
    return stored.select(*declared.names)


class SourceTables:
    """Lazy accessor for the operational tables of one source folder.

    ``tables["rehla"]`` reads (and remembers) the DataFrame of that table.
    Tables can also be supplied directly, which is how tests and the change
    jobs hand in modified versions.
    """

    def __init__(self, spark: SparkSession, source: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.source = source
        self._frames: dict[str, DataFrame] = dict(frames)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.source is None:
                raise KeyError(f"table {name!r} was not supplied and no source folder is set")
            self._frames[name] = read_table(self.spark, self.source, name)
        return self._frames[name]

    def find(self, name: str) -> DataFrame | None:
        """The table, or None when it was not supplied and the source folder has none of that name."""
        if name not in self._frames and self.source is None:
            return None
        try:
            return self[name]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def with_table(self, name: str, frame: DataFrame) -> "SourceTables":
        """A copy of this accessor in which ``name`` is replaced by ``frame``."""
        copy = SourceTables(self.spark, self.source, **self._frames)
        copy._frames[name] = frame
        return copy


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder for this run under the cluster's shared checkpoint folder.

    The folder is taken from ``spark.checkpoint.dir``, which on a cluster
    must name storage every executor can reach.  Only a local-mode session
    without that setting gets a fresh temporary folder as its checkpoint
    folder, which is what tests rely on.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "before running jobs that store tables"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="convoy-"))
        base = spark.sparkContext.getCheckpointDir()
    path = f"{base.rstrip('/')}/convoy/{purpose}-{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def register_views(spark: SparkSession, source: str, names: list[str] | None = None) -> list[str]:
    """Register the operational tables of ``source`` as temporary views for ``spark.sql``.

    Parameterised queries then bind their values instead of pasting them in,
    e.g. ``spark.sql("SELECT * FROM rehla WHERE id_d = :id", args={"id": 7})``.
    """
    registered = []
    for name in names or list(TABLE_SCHEMAS):
        if name in ("truck", "semi"):
            continue
        read_table(spark, source, name).createOrReplaceTempView(name)
        registered.append(name)
    return registered


def read_query(spark: SparkSession, source: str, sql: str, args: dict | None = None) -> DataFrame:
    """Run SQL over the operational tables of ``source`` with bound parameters (``:name`` markers)."""
    register_views(spark, source)
    return spark.sql(sql, args=args or {})
