"""A warehouse load that refuses every table with a broken key, as a database with declared keys would."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.operators.dashboard import WAREHOUSE_CTES_SQL
from convoy.plans.jobs import WAREHOUSE_AS_OF
from convoy.plans.warehouse import DIMENSION_KEYS, FLEET_TABLES, WAREHOUSE_FOREIGN_KEYS, WAREHOUSE_PRIMARY_KEYS, fleet_warehouse
from convoy.sources import sinks
from convoy.sources.tables import SourceTables, shared_work_dir

REPORT_SCHEMA = "table_name string, built_rows bigint, key_violations bigint, orphans bigint, stored_rows bigint"


def strict_warehouse_load(spark: SparkSession, tables: SourceTables, target: str, as_of: dt.date, stop: bool = False) -> DataFrame:
    """Load each fleet warehouse table into ``target`` whole or not at all; return one row per table.

    key_violations counts rows whose primary key is shared or has a NULL part,
    orphans rows with a reference missing from the stored dimension.  A refused
    table keeps its earlier contents.  With ``stop`` the first broken table
    raises an error that names its keys.
    """
    built, report = fleet_warehouse(tables, as_of), []
    for name in FLEET_TABLES:
        frame, counts = sinks.stage(spark, built[name], name)
        keys, references = WAREHOUSE_PRIMARY_KEYS.get(name, []), WAREHOUSE_FOREIGN_KEYS.get(name, [])
        rows, violations = counts.rows, _key_violations(frame, keys)
        orphans = _orphans(spark, frame, references, target)
        refused = violations or orphans
        if refused and stop:
            columns = ", ".join(column for column, *_ in references)
            raise ValueError(f"{name}: {violations} rows break the key ({', '.join(keys)}), {orphans} rows a reference ({columns})")
        if not refused:
            sinks.replace_table(frame, target, name)
        report.append((name, rows, violations, orphans, 0 if refused else rows))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def _key_violations(frame: DataFrame, keys: list[str]) -> int:
    if not keys:
        return 0
    shared = frame.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    has_null = F.greatest(*[F.col(key).isNull() for key in keys], F.lit(False))
    return shared.where(has_null | (F.col("_rows") > 1)).agg(F.coalesce(F.sum("_rows"), F.lit(0))).first()[0]


def _orphans(spark: SparkSession, frame: DataFrame, references: list[tuple[str, str, str]], target: str) -> int:
    """Rows with at least one value that the dimension it refers to does not hold."""
    if not references:
        return 0
    missing = F.lit(False)
    for column, dimension, key in references:
        stored, found = sinks.read_stored(spark, target, dimension), f"_{column}"
        if stored is None:
            missing = missing | F.col(column).isNotNull()
            continue
        known = stored.select(F.col(key).alias(column)).distinct().withColumn(found, F.lit(True))
        frame = frame.join(known, column, "left")
        missing = missing | (F.col(column).isNotNull() & F.col(found).isNull())
    return frame.where(missing).count()


def strict_warehouse_load_job(spark: SparkSession, source: str, target: str | None = None, day: dt.date = WAREHOUSE_AS_OF) -> DataFrame:
    """Load the warehouse as of a day, refusing tables with broken keys."""
    return strict_warehouse_load(spark, SourceTables(spark, source), target or shared_work_dir(spark, "strict-warehouse"), day)


# Reference SQL (DuckDB, over views named after the operational tables) for a
# load into an empty warehouse; tests compare the report with it.


def _violations_sql(name: str) -> str:
    keys = WAREHOUSE_PRIMARY_KEYS.get(name)
    if not keys:
        return "0"
    has_null = " OR ".join(f"{key} IS NULL" for key in keys)
    return f"(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {name} GROUP BY {', '.join(keys)} HAVING count(*) > 1 OR {has_null}))"


def _orphans_sql(name: str) -> str:
    missing = [f"({column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM loaded_{dimension}))" for column, dimension, key in WAREHOUSE_FOREIGN_KEYS.get(name, [])]
    return f"(SELECT count(*) FROM {name} WHERE {' OR '.join(missing) or 'false'})"


STRICT_WAREHOUSE_LOAD_SQL = (
    WAREHOUSE_CTES_SQL
    + "".join(f", loaded_{name} AS (SELECT * FROM {name} WHERE {_violations_sql(name)} = 0)\n" for name in DIMENSION_KEYS)
    + ", report AS ("
    + "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS built_rows, "
        f"CAST({_violations_sql(name)} AS BIGINT) AS key_violations, {_orphans_sql(name)} AS orphans"
        for name in FLEET_TABLES
    )
    + ")\nSELECT *, CASE WHEN key_violations = 0 AND orphans = 0 THEN built_rows ELSE 0 END AS stored_rows FROM report"
)
