"""Centroid clustering against a plain computation over whole small tables."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from convoy.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, vector int"  # extra columns with names that the operator uses itself


def plain(rows: list[tuple[int, list[float]]], clusters: int, rounds: int) -> dict[int, tuple]:
    kept = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in rows}
    starts = sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:clusters]
    centroids = [kept[i] for i in starts]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centroids)), key=lambda k: (distance(v, centroids[k]), k))
    for _ in range(rounds):
        groups = {k: [] for k in range(len(centroids))}
        for v in kept.values():
            groups[nearest(v)].append(v)
        centroids = [[sum(x) // len(g) for x in zip(*g)] if (g := groups[k]) else c for k, c in enumerate(centroids)]
    found = {i: nearest(v) for i, v in kept.items()}
    near = {i: distance(kept[i], centroids[k]) for i, k in found.items()}
    inertia = [sum(near[i] for i in found if found[i] == k) for k in range(len(centroids))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (k, near[i], inertia[k], sum(inertia), digest[k]) for i, k in found.items()}


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_clusters_equal_the_plain_computation(spark, spread):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((5, 6))
    data = [centres[k % 5] + spread * rng.standard_normal(6) for k in range(300)]
    data += [data[0]] * 40 + [np.round(x, 1) for x in data[:60]] + [np.full(6, 900.0)]  # copies, ties, one far away
    rows = [(7 * k, [float(x) for x in v]) for k, v in enumerate(data)]
    odd = [(9001, None), (9002, []), (9003, [1.0] * 5), (9004, [float("nan")] + [0.0] * 5), (9005, [None] + [0.0] * 5), (9006, [float("-inf")] * 6)]
    frame = spark.createDataFrame([(i, v, "x", 1) for i, v in rows + odd], SCHEMA)
    found = cluster_vectors(frame, clusters=8, rounds=10, components=6)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == plain(rows, 8, 10)


def test_few_vectors_repeated_ids_and_an_empty_table(spark):
    rows = [(1, [0.5, 0.5], None, None), (1, [0.5, 0.5], None, None), (None, [-1.0, 2.0], None, None)]
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA), components=2).collect()
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in found) == [(0, 2, 0), (1, 0, 0), (1, 0, 0)]
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).columns == found[0].__fields__
