"""Near-duplicate vectors against all pairs of a small made-up table."""

from __future__ import annotations

import numpy as np

from convoy.llm.embeddings import duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string, key int"


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 32))
    data = [centres[i % 40] + 0.08 * rng.standard_normal(32) for i in range(600)] + [centres[0]] * 5
    rows = [(k, [float(x) for x in v], k % 2 if k < 600 else 0, "x", 1) for k, v in enumerate(data)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [1.0, None] + [0.0] * 30, [1.0] * 5]  # linked with nothing
    rows += [(1000 + k, v, 0, "x", 1) for k, v in enumerate(odd)] + [(2000, rows[0][1], None, "x", 1)]
    found = {r.vec_id: r for r in duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    values = np.array([r[1] for r in rows[:605]], dtype=np.float32).astype(np.float64)
    values /= np.linalg.norm(values, axis=1)[:, None]
    label = np.array([r[2] for r in rows[:605]])
    linked = (values @ values.T >= 0.93) & (label[:, None] == label[None, :])
    np.fill_diagonal(linked, False)
    links = np.array([found[k].n_links for k in range(605)])
    assert (links <= linked.sum(1)).all() and links.sum() >= 0.9 * linked.sum()
    lowest = np.arange(605)
    for _ in range(20):
        lowest = np.minimum(lowest, np.where(linked, lowest, 9999).min(1))
    assert np.mean([found[k].component_id == lowest[k] for k in range(605)]) >= 0.98
    assert all(found[k].n_links == 0 and found[k].kept for k in (*range(1000, 1006), 2000))


def test_links_near_the_threshold_are_found(spark):
    rng = np.random.default_rng(8)
    rows = []
    for pair in range(1500):
        one, other = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        cosine = rng.uniform(0.931, 0.95)
        for v in (one, cosine * one + np.sqrt(1 - cosine**2) * other):
            rows.append((len(rows), [float(x) for x in v], pair % 3, "x", 1))
    found = {r.vec_id: r for r in duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    linked = [found[k].n_links == found[k + 1].n_links == 1 and found[k + 1].component_id == k for k in range(0, len(rows), 2)]
    assert np.mean(linked) >= 0.995


def test_vectors_of_each_length_are_linked_among_themselves(spark):
    long, short = [1.0, 2.0, 3.0, 4.0], [3.0, 1.0]
    data = [long, long, [-1.0, 5.0, 0.0, 1.0], [1.0, 2.0, 3.0, 4.1], short, [3.0, 1.01], [-1.0, 3.0], [5.0], [2.0], [1.0] * 9]
    rows = [(k, v, 1, "x", 1) for k, v in enumerate(data)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {0: (2, 0), 1: (2, 0), 2: (0, 2), 3: (2, 0), 4: (1, 4), 5: (1, 4), 6: (0, 6), 7: (1, 7), 8: (1, 7), 9: (0, 9)}


def test_empty_table(spark):
    assert duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
