"""Exact centroid clustering over a vector-approximation file.

Every component of every vector lies in one of 256 cells of its dimension, so a
vector has a short approximation of one byte per component.  For a set of
centroids, a lookup table holds the least and greatest term that each cell can
add to the distance; summed over the dimensions they give an interval per
centroid.  Where one interval lies below all others, the nearest centroid is
known from the cells alone; only where intervals overlap is the full vector
taken.  Sums of clusters are kept from round to round and corrected by the
vectors that moved, so a vector that stays isn't taken either.

Approximations and vectors lie side by side in one stored table.  The vectors
that a round needs are scattered over all of it, and joining them to their
approximations would shuffle every vector in every round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoy.llm.tables import binary_rows, stored

CELLS = 256
#: Larger scaled components are as good as not finite: their squared distances need more than 64 bits.
LARGEST = 1 << 27
ROWS = 4096


def _scaled(components: int, scale: int):
    """Vectors with the wanted number of finite components, as whole numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column("embedding")), components), False))
            if not batch.num_rows:
                continue
            values = pc.list_flatten(batch.column("embedding")).to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, components)
            good = np.isfinite(values).all(axis=1) & (np.abs(np.nan_to_num(values)) < LARGEST / scale).all(axis=1)
            whole = np.floor(values[good] * scale).astype(np.int32)
            ids = batch.column("vec_id").filter(pa.array(good))
            yield pa.RecordBatch.from_arrays([ids, pa.array([x.tobytes() for x in whole], pa.binary())], ["vec_id", "vector"])

    return run


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lowest and highest value of each dimension in a task's vectors."""
    low = high = None
    for batch in batches:
        if batch.num_rows:
            values = binary_rows(batch.column("vector"), "int32")
            low = values.min(axis=0) if low is None else np.minimum(low, values.min(axis=0))
            high = values.max(axis=0) if high is None else np.maximum(high, values.max(axis=0))
    if low is not None:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(low))), pa.array(low.astype(np.int64)), pa.array(high.astype(np.int64))], ["dimension", "low", "high"])


@dataclass(frozen=True)
class Cells:
    """The lowest and highest whole number of each cell: arrays of (dimension, cell)."""

    low: np.ndarray
    high: np.ndarray

    @staticmethod
    def fit(sample: np.ndarray, low: np.ndarray, high: np.ndarray) -> "Cells":
        """Cells that hold about as many values of the sample each, the outer ones reaching to the ends of all data."""
        starts = np.quantile(sample, np.arange(1, CELLS) / CELLS, axis=0).astype(np.int64).T
        starts = np.clip(starts, low[:, None], high[:, None])
        return Cells(np.column_stack([low, starts]), np.maximum(np.column_stack([starts - 1, high]), np.column_stack([low, starts])))

    def of(self, vectors: np.ndarray) -> np.ndarray:
        columns = [np.searchsorted(self.low[d, 1:], vectors[:, d], side="right") for d in range(vectors.shape[1])]
        return np.stack(columns, axis=1).astype(np.uint8)

    def intervals(self, centroids: np.ndarray) -> "Intervals":
        """Lookup tables for squared distances less a part that is the same for every centroid.

        |x - c|^2 = |x|^2 - 2 x.m + |c|^2 - 2 x.(c - m): the first two terms
        don't tell centroids apart, and leaving them out narrows the intervals.
        """
        middle = centroids.sum(axis=0) // len(centroids)
        slope = -2 * (centroids - middle)
        ends = np.stack([self.low[None] * slope[:, :, None], self.high[None] * slope[:, :, None]])
        tables = np.concatenate([ends.min(axis=0), ends.max(axis=0)])  # (2 x centroid, dimension, cell)
        return Intervals(np.ascontiguousarray(tables.transpose(1, 2, 0)), np.tile((centroids**2).sum(axis=1), 2), centroids)


@dataclass(frozen=True)
class Intervals:
    """tables: (dimension, cell, least terms of all centroids and then greatest ones)."""

    tables: np.ndarray
    start: np.ndarray
    centroids: np.ndarray

    def nearest(self, cells: np.ndarray) -> np.ndarray:
        """The nearest centroid as far as the cells tell it, else -1; of equally near ones the first."""
        bounds = np.repeat(self.start[None], len(cells), axis=0)
        for dimension, table in enumerate(self.tables):
            bounds += table[cells[:, dimension]]
        lower, upper = np.split(bounds, 2, axis=1)
        best, row = upper.argmin(axis=1), np.arange(len(cells))
        others = np.arange(len(self.centroids))[None]
        # A centroid with a larger number may be as near; one with a smaller number must be farther.
        clear = (lower > upper[row, best][:, None]) | ((lower == upper[row, best][:, None]) & (others > best[:, None]))
        clear[row, best] = True
        return np.where(clear.all(axis=1), best, -1)

    def assign(self, cells: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """The nearest centroid of each row; ``vectors`` is read only where the intervals overlap."""
        found = self.nearest(cells)
        unclear = np.flatnonzero(found < 0)
        found[unclear] = distances(vectors[unclear], self.centroids).argmin(axis=1)
        return found


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances from each vector to each centroid."""
    return np.stack([((vectors.astype(np.int64) - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            yield part, binary_rows(part.column("cells"), "uint8"), binary_rows(part.column("vector"), "int32")


def _with_cells(cells: Cells):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = cells.of(binary_rows(batch.column("vector"), "int32"))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([x.tobytes() for x in found], pa.binary())], ["vec_id", "vector", "cells"])

    return run


def _moves(before: Intervals | None, now: Intervals):
    """What a task's vectors add to each cluster's sums and size since the round before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clusters, components = now.centroids.shape
        change = np.zeros((clusters, components + 1), dtype=np.int64)  # the last column counts vectors
        for _, cells, vectors in _parts(batches):
            new = now.assign(cells, vectors)
            old = before.assign(cells, vectors) if before else np.full(len(new), -1)
            moved = np.flatnonzero(new != old)
            values = np.column_stack([vectors[moved].astype(np.int64), np.ones(len(moved), dtype=np.int64)])
            for cluster in range(clusters):
                change[cluster] += values[new[moved] == cluster].sum(axis=0) - values[old[moved] == cluster].sum(axis=0)
        cluster, place = np.nonzero(change)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(change[cluster, place])], ["cluster", "place", "change"])

    return run


def _final(intervals: Intervals):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, cells, vectors in _parts(batches):
            cluster = intervals.assign(cells, vectors)
            distance = ((vectors.astype(np.int64) - intervals.centroids[cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return run


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, components: int = 64, scale: int = 1024, seed: int = 3, sample: int = 8000
) -> DataFrame:
    """Cluster vectors around centroids, in whole numbers, so that every run gives the same result.

    vectors: ``vec_id`` BIGINT and ``embedding``, an array of numbers; other
    columns are ignored.  Only vectors with exactly ``components`` components,
    none of them null, not finite or beyond 2**27 / ``scale``, take part.
    Each component x becomes floor(scale * x).  The first centroids are the
    vectors whose vec_id has the lowest SHA-256 with the seed.  In each round every
    vector goes to the nearest centroid, of equally near ones to the first, and
    every centroid with vectors moves to the floor of their mean.

    Cell bounds are fitted on at most ``sample`` vectors, which changes only how
    often a full vector is needed.  Returns a row per vector: vec_id, cluster,
    distance (squared), cluster_inertia and inertia (distances summed over the
    cluster and over all), centroid_sha256 (of the final centroid's components,
    joined by commas).  Rows that repeat a vec_id, and those without one, are
    vectors of their own.  With fewer vectors than clusters each starts one; an
    empty table gives an empty one.
    """
    whole = stored(vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")).mapInArrow(_scaled(components, scale), "vec_id bigint, vector binary"), "vectors")
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    first = whole.orderBy(rank, "vector").limit(max(sample, clusters)).toArrow()
    result = "vec_id bigint, cluster int, distance bigint"
    if not first.num_rows:
        found = whole.sparkSession.createDataFrame([], result)
        return found.select("*", F.col("distance").alias("cluster_inertia"), F.col("distance").alias("inertia"), F.lit("").alias("centroid_sha256"))
    taken = binary_rows(first["vector"], "int32").astype(np.int64)
    centroids = taken[:clusters]
    ranges = whole.mapInArrow(_ranges, "dimension bigint, low bigint, high bigint").groupBy("dimension").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    ranges = ranges.orderBy("dimension").toArrow()
    cells = Cells.fit(taken, ranges["low"].to_numpy(), ranges["high"].to_numpy())
    file = stored(whole.mapInArrow(_with_cells(cells), "vec_id bigint, vector binary, cells binary"), "approximations")

    before, totals = None, np.zeros((len(centroids), components + 1), dtype=np.int64)
    for _ in range(rounds):
        now = cells.intervals(centroids)
        changes = file.mapInArrow(_moves(before, now), "cluster bigint, place bigint, change bigint")
        changes = changes.groupBy("cluster", "place").agg(F.sum("change").alias("change")).toArrow()
        totals[changes["cluster"].to_numpy(), changes["place"].to_numpy()] += changes["change"].to_numpy()
        sums, sizes = totals[:, :-1], totals[:, -1:]
        before, centroids = now, np.where(sizes > 0, sums // np.maximum(sizes, 1), centroids)

    found = stored(file.mapInArrow(_final(cells.intervals(centroids)), result), "clusters")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    of_cluster = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("cluster") + 1)
    return found.select(
        "*",
        of_cluster([inertia.get(k, 0) for k in range(len(centroids))]).cast("bigint").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"),
        of_cluster(digests).alias("centroid_sha256"),
    )
