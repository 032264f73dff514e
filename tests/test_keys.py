"""Dense numbering and keyed helpers: gap-free, ordered, independent of partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from convoy.functions.keys import latest_per_key, lowest_id_per_name, range_bounds, text_order_key, with_dense_ids, with_ranges, with_running_min


def test_dense_ids_follow_order_without_gaps(spark):
    df = spark.createDataFrame([(k * 7 % 101, k) for k in range(300)], "key long, payload long").dropDuplicates(["key"])
    out = with_dense_ids(df, ["key"], "n", base=10, buckets=5).orderBy("key").collect()
    assert [r["n"] for r in out] == list(range(11, 11 + len(out)))


@settings(max_examples=8, deadline=None)
@given(st.sets(st.integers(min_value=-(10**12), max_value=10**12), min_size=1, max_size=60), st.integers(min_value=1, max_value=9))
def test_dense_ids_any_keys_any_buckets(spark, keys, buckets):
    df = spark.createDataFrame([(k,) for k in keys], "key long").repartition(3)
    got = {r["key"]: r["n"] for r in with_dense_ids(df, ["key"], "n", buckets=buckets).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


def test_dense_ids_base_from_frame(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "key long")
    base = spark.createDataFrame([(41,)], "m long")
    assert sorted(r["n"] for r in with_dense_ids(df, ["key"], "n", base=base).collect()) == [42, 43, 44]


def test_dense_ids_with_text_order(spark):
    plates = ["123 FL 4567", "9 A", "", "Zeta", "alpha", "123 FL 4566", "é"]
    df = spark.createDataFrame([(p,) for p in plates], "p string")
    got = {r["p"]: r["n"] for r in with_dense_ids(df, ["p"], "n", bucket_key=text_order_key(F.col("p")), buckets=4).collect()}
    assert got == {p: i + 1 for i, p in enumerate(sorted(plates, key=lambda s: s.encode("utf-8")))}


def test_lowest_id_per_name(spark):
    df = spark.createDataFrame([("ana", 5), ("ana", 2), ("Ana", 1), ("bo", 9)], "name string, id long")
    assert sorted(tuple(r) for r in lowest_id_per_name(df, "name", "id").collect()) == [("Ana", 1), ("ana", 2), ("bo", 9)]


def test_latest_per_key_keeps_null_writes(spark):
    df = spark.createDataFrame([("k", 1, "a"), ("k", 3, None), ("k", 2, "b")], "key string, seq long, v string")
    assert [tuple(r) for r in latest_per_key(df, ["key"], "seq", ["v"]).collect()] == [("k", None)]


def test_ranges_hold_about_as_many_rows_each(spark):
    plates = spark.range(4000).select(F.format_string("%03d FL %04d", F.col("id") % 900 + 100, F.col("id")).alias("p"))
    ids = spark.range(4000).select(F.when(F.col("id") < 3900, F.col("id")).otherwise(F.col("id") + 10**15).alias("id"))
    for frame, key in [(plates, text_order_key(F.col("p"))), (ids, F.col("id"))]:
        sizes = [r["count"] for r in with_ranges(frame, key, "r", range_bounds(frame, key, 8)).groupBy("r").count().collect()]
        assert len(sizes) == 8 and max(sizes) < 600


def test_rows_can_take_several_ids(spark):
    df = spark.createDataFrame([(k, k % 4) for k in range(50)], "key long, n int").repartition(3)
    got = [(r["key"], r["first"]) for r in with_dense_ids(df, ["key"], "first", buckets=6, taken=F.col("n")).orderBy("key").collect()]
    assert got == [(k, 1 + sum(j % 4 for j in range(k))) for k in range(50)]


def test_running_minimum_is_carried_across_ranges(spark):
    rows = [("a" if k % 5 else None, k, None if k % 3 else f"t{(k * 37) % 101:03d}") for k in range(400)]
    df = spark.createDataFrame(rows, "g string, at long, v string").repartition(4)
    got = {r["at"]: r["low"] for r in with_running_min(df, ["g"], "at", "v", "low").collect()}
    assert got == {at: min((v for h, b, v in rows if h == g and b <= at and v), default=None) for g, at, _ in rows}
