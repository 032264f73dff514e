"""Shared steps on DataFrames: stored intermediate tables, whole groups in Arrow batches, connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convoy.sources.tables import shared_work_dir


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not the work
    before it, and several readers share one computation.
    """
    path = shared_work_dir(frame.sparkSession, purpose) + "/data"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 20_000) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup key-sorted batches into tables that hold whole groups.

    Gives (table, group offsets).  A table closes at the first group end
    after ``rows`` rows, so memory holds that many rows plus one group.
    """
    held: list[pa.Table] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(pa.Table.from_batches([batch]))
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.concat_tables(held).combine_chunks()
        starts = _group_starts(table, keys)
        if starts[-1]:
            yield table.slice(0, int(starts[-1])), starts
            held = [table.slice(int(starts[-1]))]
            count = held[0].num_rows
        else:
            held = [table]
    if held:
        table = pa.concat_tables(held).combine_chunks()
        yield table, np.append(_group_starts(table, keys), table.num_rows)


def _group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, dtype=bool)
    new[0] = True
    for key in keys:
        column = table[key].combine_chunks()
        differs = pc.fill_null(pc.not_equal(column[1:], column[:-1]), True)
        new[1:] |= np.asarray(differs)
    return np.flatnonzero(new)


def with_following(documents: DataFrame) -> DataFrame:
    """Add the text of the document that follows in descending doc_id order as ``following``; after the last comes the first.

    Documents are dealt by doc_id into ranges; the highest of each range is
    also sent to the range above, whose lowest document it follows.  Only a row
    per range comes to the driver.
    """
    spark = documents.sparkSession
    count = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = documents.agg(F.percentile_approx("doc_id", [k / count for k in range(1, count)], 10 * count)).first()[0] or []
    bounds = F.array(*[F.lit(b) for b in sorted(set(bounds))]).cast("array<bigint>")
    ranged = documents.withColumn("range", F.size(F.filter(bounds, lambda b: b < F.coalesce("doc_id", F.lit(-(1 << 63))))))
    tops = ranged.groupBy("range").agg(F.max("doc_id").alias("top")).orderBy("range").collect()
    above = [tops[(k + 1) % len(tops)]["range"] for k in range(len(tops))]
    guests = spark.createDataFrame([(t["top"], to) for t, to in zip(tops, above)], "top bigint, above int")
    joined = ranged.join(F.broadcast(guests), F.col("doc_id") == F.col("top"), "left")
    own = F.struct(F.col("range").alias("range"), F.lit(0).alias("guest"))
    guest = F.struct(F.col("above").alias("range"), F.lit(1).alias("guest"))
    dealt = joined.withColumn("place", F.explode(F.when(F.col("top").isNull(), F.array(own)).otherwise(F.array(own, guest))))
    order = Window.partitionBy("place.range").orderBy("place.guest", F.col("doc_id").desc_nulls_last())
    return dealt.withColumn("following", F.lead("text").over(order)).where("place.guest = 0").select("doc_id", "text", "following")


def binary_rows(column: pa.ChunkedArray | pa.Array, dtype: str) -> np.ndarray:
    """A binary column of equally long values as a two-dimensional array."""
    chunk = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    chunk = chunk.chunk(0) if isinstance(chunk, pa.ChunkedArray) else chunk
    chunk = chunk.cast(pa.large_binary())
    ends = np.frombuffer(chunk.buffers()[1], dtype=np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
    data = np.frombuffer(chunk.buffers()[2], dtype=np.uint8)[ends[0] : ends[-1]]
    return data.reshape(len(chunk), -1).view(dtype)


def spanning_labels(linked: np.ndarray) -> np.ndarray:
    """The lowest index reachable from each row of a symmetric boolean matrix."""
    labels = np.arange(len(linked))
    busy = np.flatnonzero(linked.any(axis=1))
    inner = linked[np.ix_(busy, busy)] | np.eye(len(busy), dtype=bool)
    own = np.arange(len(busy))
    while len(busy):
        best = np.where(inner, own[None, :], len(busy)).min(axis=1)
        best = best[best]
        if np.array_equal(best, own):
            break
        own = best
    labels[busy] = busy[own]
    return labels


def components(edges: DataFrame, purpose: str = "components") -> DataFrame:
    """The lowest id reachable from every id that occurs in an edge.

    edges: columns ``a`` and ``b`` (BIGINT).  Returns ``id``, ``component``.
    Alternates two steps until nothing changes: every id points its larger
    neighbours, then its smaller ones, at the smallest id it knows of.  Both
    steps are a minimum per id and a join, so no component and no list of
    links is ever gathered in one place; the number of rounds grows with the
    logarithm of the longest chain.
    """
    both = lambda frame: frame.select("a", "b").union(frame.select(F.col("b").alias("a"), F.col("a").alias("b")))
    current = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), purpose)
    seen = None
    while True:
        near = both(current)
        lowest = near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = near.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        current = stored(smaller.where("a <> b").distinct(), purpose)
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return both(current).groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.min("a")).alias("component"))
        seen = state
