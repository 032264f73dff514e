"""Stored tables: counts taken while writing, merges of touched parts only, stopped loads that change nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from convoy.sources.versions import PARTS, StoredTable

SCHEMA = "id long, name string, year int"


def rows(table):
    return sorted(map(tuple, table.read().collect()), key=repr)


def test_rows_and_nulls_are_counted_while_writing(spark, tmp_path):
    frame = spark.createDataFrame([(1, "a", None), (2, None, None), (3, "", 7)], SCHEMA)
    for k, keys in enumerate([None, ["id"]]):
        counts = StoredTable(spark, str(tmp_path / str(k))).replace(frame, keys)
        assert (counts.rows, counts.nulls, counts.schema.names) == (3, [0, 1, 2], ["id", "name", "year"])
    table = StoredTable(spark, str(tmp_path / "0"))
    assert table.append_unseen(frame.unionByName(spark.createDataFrame([(4, None, 1)], SCHEMA)), ["id"]).nulls == [0, 1, 0]
    assert table.append_unseen(frame, ["id"]).rows == 0
    assert len(rows(table)) == 4


def test_merge_writes_only_parts_with_changed_rows(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"))
    first = spark.createDataFrame([(k, "same", k) for k in range(300)] + [(7, "twice", 7), (None, "no id", 0)], SCHEMA)
    assert table.merge(first, ["id"]) == list(range(PARTS))
    before = table.folders()
    assert table.merge(first, ["id"]) == [] and table.folders() == before
    change = spark.createDataFrame([(7, "once", 7), (8, "same", 8), (None, "still none", 0)], SCHEMA)
    written = table.merge(change, ["id"])
    assert 1 <= len(written) <= 2 and len(set(table.folders()) - set(before)) == len(written)
    expected = [(k, "same", k) for k in range(300) if k != 7] + [(7, "once", 7), (None, "still none", 0)]
    assert rows(table) == sorted(expected, key=repr)
    assert len(table.merge(spark.createDataFrame([(5000, "new", 1)], SCHEMA), ["id"])) == 1
    assert len(rows(table)) == 302


@pytest.mark.parametrize("change", ["replace", "merge", "append"])
def test_a_stopped_load_leaves_the_old_table(spark, tmp_path, change):
    table = StoredTable(spark, str(tmp_path / "t"))
    table.replace(spark.createDataFrame([(1, "a", 1), (2, "b", 2)], SCHEMA), ["id"])
    old = rows(table)
    broken = spark.createDataFrame([(1, "x", 1), (2, "y", 2)], SCHEMA).withColumn("year", F.when(F.col("id") == 2, F.raise_error(F.lit("stopped"))).otherwise(F.col("year")))
    with pytest.raises(Exception, match="stopped"):
        table.merge(broken, ["id"]) if change == "merge" else getattr(table, change)(broken)
    assert rows(table) == old
    (tmp_path / "t" / "000009-whole").mkdir()  # what a killed job leaves: a folder that isn't marked complete
    assert rows(table) == old
    table.replace(spark.createDataFrame([(3, "c", 3)], SCHEMA))
    assert rows(table) == [(3, "c", 3)]


def test_plain_folders_and_empty_tables(spark, tmp_path):
    plain = spark.createDataFrame([(1, "a", 1)], SCHEMA)
    plain.write.parquet(str(tmp_path / "plain"))
    table = StoredTable(spark, str(tmp_path / "plain"))
    assert rows(table) == [(1, "a", 1)]
    table.append(spark.createDataFrame([(2, "b", 2)], SCHEMA))
    assert rows(table) == [(1, "a", 1), (2, "b", 2)]
    assert table.merge(spark.createDataFrame([(2, "c", 2)], SCHEMA), ["id"]) and rows(table) == [(1, "a", 1), (2, "c", 2)]
    missing = StoredTable(spark, str(tmp_path / "missing"))
    assert missing.read() is None
    assert missing.replace(plain.where("false"), ["id"]).rows == 0 and missing.read().schema == plain.schema
    assert missing.merge(plain, ["id"]) and rows(missing) == [(1, "a", 1)]
