"""Stored tables that can be replaced, merged into and appended to while others read them.

Parquet has no UPDATE or MERGE, and overwriting a folder leaves no table if the
job stops midway.  So every change is written to a new folder inside the
table's own, and counts from the moment Spark has marked it complete:

    dim_vehicles.parquet/
        000001-whole/part=0/... part=31/...    the table as first stored
        000002-parts/part=7/...                a later version of one part
        000003-added/...                       rows appended later

The table consists of the last whole version, the latest version of each of its
parts, and all rows added since.  Rows belong to a part by a hash of their key,
so a merge writes only the parts in which a row changes.  A folder that a stopped
job left unfinished is never read.  Older versions stay until someone
removes them.  One job at a time may change a table; any number may read it.

Rows and NULLs are counted while they are written, in the stage that writes them, so
a task that runs twice counts once and nothing is read again to be counted.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Parts that a table with keys is stored in.
PARTS = 32
PART = "part"
WHOLE, SOME_PARTS, ADDED = "whole", "parts", "added"
FOLDER = re.compile(rf"(\d{{6}})-({WHOLE}|{SOME_PARTS}|{ADDED})")
COMPLETE = "_SUCCESS"


@dataclass(frozen=True)
class Counts:
    """Rows written, and NULLs per column in column order."""

    schema: StructType
    rows: int = 0
    nulls: list[int] = field(default_factory=list)


def write_counted(frame: DataFrame, path: str, part: Column | None = None) -> Counts:
    """Write a frame to a new folder and return what was counted on the way; with ``part``, in a folder per part."""
    seen = Observation()
    metrics = [F.count_if(F.col(f"`{name}`").isNull()).alias(f"nulls{k}") for k, name in enumerate(frame.columns)]
    if part is None:
        frame.observe(seen, F.count(F.lit(1)).alias("rows"), *metrics).write.parquet(path)
    else:
        dealt = frame.withColumn(PART, part).hint("rebalance", PART)
        dealt.observe(seen, F.count(F.lit(1)).alias("rows"), *metrics).write.partitionBy(PART).parquet(path)
    found = seen.get
    return Counts(frame.schema, found["rows"], [found[f"nulls{k}"] for k in range(len(frame.columns))])


def null_safe_key_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition on ``keys`` in which NULL equals NULL."""
    cond = F.lit(True)
    for key in keys:
        cond = cond & left[key].eqNullSafe(right[key])
    return cond


def rows_with_unseen_keys(batch: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` whose key (NULLs equal) is not held by ``stored``.

    Repeats inside the batch are all kept.  Only the key columns of the
    stored table are scanned; the anti join shuffles both sides on the key
    (or broadcasts the stored keys when the planner measures them small).
    """
    stored_keys = stored.select(*keys).distinct()
    return batch.join(stored_keys, null_safe_key_match(batch, stored_keys, keys), "left_anti")


class StoredTable:
    """The table in one folder; a folder of plain Parquet files is a table with one whole version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _names(self, path: str) -> list[str]:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return sorted(entry.getPath().getName() for entry in files.listStatus(folder)) if files.exists(folder) else []

    def _changes(self) -> list[tuple[str, str]]:
        """(folder, kind) of the complete versions, oldest first."""
        found = [(name, match[2]) for name in self._names(self.path) if (match := FOLDER.fullmatch(name))]
        return [(name, kind) for name, kind in found if COMPLETE in self._names(f"{self.path}/{name}")]

    def _next(self, kind: str) -> str:
        numbers = [int(match[1]) for name in self._names(self.path) if (match := FOLDER.fullmatch(name))]
        return f"{self.path}/{max(numbers, default=0) + 1:06d}-{kind}"

    def folders(self, parts: list[int] | None = None) -> list[str]:
        """Folders that make up the table now, or those of some of its parts."""
        changes, by_part = self._changes(), {}
        plain = [name for name in self._names(self.path) if not name.startswith(("_", ".")) and not FOLDER.fullmatch(name)]
        whole = [f"{self.path}/{name}" for name in plain] if changes else [self.path] * bool(plain)
        for name, kind in changes:
            inside = {entry: f"{self.path}/{name}/{entry}" for entry in self._names(f"{self.path}/{name}") if entry.startswith(f"{PART}=")}
            if kind == WHOLE:
                whole, by_part = [] if inside else [f"{self.path}/{name}"], inside
            elif kind == SOME_PARTS:
                by_part |= inside
            else:
                whole.append(f"{self.path}/{name}")
        if parts is not None:
            return [by_part[f"{PART}={k}"] for k in parts if f"{PART}={k}" in by_part]
        return whole + list(by_part.values())

    def read(self) -> DataFrame | None:
        """The table's rows, or None when nothing complete is stored."""
        folders = self.folders()
        return self.spark.read.parquet(*folders) if folders else None

    def replace(self, frame: DataFrame, keys: list[str] | None = None) -> Counts:
        """Store ``frame`` as the whole table; ``keys`` prepare it for merges."""
        counts = write_counted(frame, self._next(WHOLE), self._part(keys) if keys else None)
        if keys and not counts.rows:  # no row, no part, and so no schema
            write_counted(frame.limit(0), self._next(WHOLE))
        return counts

    def append(self, frame: DataFrame) -> Counts:
        """Add rows; ``frame`` may read the table."""
        return write_counted(frame, self._next(ADDED))

    def append_unseen(self, frame: DataFrame, keys: list[str]) -> Counts:
        """Add the rows whose key (NULLs equal) the table lacks; a repeated load adds nothing."""
        stored = self.read()
        return self.replace(frame) if stored is None else self.append(rows_with_unseen_keys(frame, stored, keys))

    def merge(self, frame: DataFrame, keys: list[str]) -> list[int]:
        """Insert or replace rows by key; returns the parts that were written.

        All stored rows of a key that ``frame`` holds give way to its rows of that
        key.  Keys whose rows are the same on both sides leave their part as it is.
        ``frame`` is read more than once, so it should be stored itself.
        """
        stored = self.read()
        if stored is None or len(self.folders(list(range(PARTS)))) < len(self.folders()):  # not all of it lies in parts
            self.replace(frame if stored is None else rows_with_unseen_keys(stored, frame, keys).unionByName(frame), keys)
            return list(range(PARTS))

        def contents(rows: DataFrame) -> DataFrame:
            whole = F.xxhash64(*rows.columns).cast("decimal(38,0)")
            return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.sum(whole).alias("_sum"))

        changed = rows_with_unseen_keys(contents(frame), contents(stored), [*keys, "_n", "_sum"])
        parts = sorted(row[0] for row in changed.select(self._part(keys)).distinct().collect())
        if parts:
            mine = frame.where(self._part(keys).isin(parts))
            old = self.folders(parts)
            kept = rows_with_unseen_keys(self.spark.read.parquet(*old), mine, keys).unionByName(mine) if old else mine
            write_counted(kept, self._next(SOME_PARTS), self._part(keys))
        return parts

    @staticmethod
    def _part(keys: list[str]) -> Column:
        return F.pmod(F.xxhash64(*keys), F.lit(PARTS)).cast("int")
