"""Near-duplicate groups against a comparison of all pairs of small made-up tables."""

from __future__ import annotations

import random
import re

import pytest

from convoy.llm import near_duplicates
from convoy.llm.near_duplicates import Signature, around_pivots, drop_duplicates, duplicate_groups

SCHEMA = "text string, doc_id bigint, rep string, hub int"  # extra columns with names that the operator uses itself


def shingles(text: str | None, n: int) -> set:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} if words else set()


def brute_force(rows: list[tuple[int, str | None]], n: int) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t, n) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def corpus(words) -> list[tuple[int, str | None]]:
    rng = random.Random(5)
    rows: list[tuple[int, str | None]] = [(900, None), (901, ""), (902, " \n\t"), (903, "One"), (904, "one"), (905, "a b"), (906, "A  B"), (907, "x " * 3000)]
    for group in range(25):
        base = words(group, rng.choice([4, 12, 60, 200]))
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(copy) // 12)):
                copy[rng.randrange(len(copy))] = f"edit{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(copy)))
    base = words(99, 150)
    for _ in range(700):  # one large group, more than a block
        copy = list(base)
        for _ in range(rng.randrange(0, 9)):
            copy[rng.randrange(len(copy))] = f"edit{rng.randrange(10**6)}"
        rows.append((len(rows), " ".join(copy)))
    return rows


@pytest.mark.parametrize("n", [2, 5])
def test_groups_equal_all_pairs(spark, words, n):
    rows = corpus(words)
    frame = spark.createDataFrame([(t, i, "x", 1) for i, t in rows], SCHEMA)
    found = duplicate_groups(frame, Signature(words=n)).collect()
    expected = brute_force(rows, n)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert len(found) == len(rows)


@pytest.mark.parametrize("n", [2, 5])
def test_links_across_blocks_without_pivots_are_found(spark, words, monkeypatch, n):
    monkeypatch.setattr(near_duplicates, "BLOCK", 40)
    monkeypatch.setattr(near_duplicates, "PIVOTS", 0)
    rows = corpus(words)
    found = duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), Signature(words=n)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, n)


def test_a_large_group_moves_rows_in_proportion_to_its_size(spark):
    members = spark.range(100_000).selectExpr("7L AS hub", "id AS rep")
    dealt = around_pivots(members)
    assert dealt.select("rep").distinct().count() == 100_000 and dealt.count() < 110_000
    assert dealt.groupBy("own").count().agg({"count": "max"}).first()[0] < 2 * near_duplicates.BLOCK
    assert dealt.where("rep = 7").count() == -(-100_000 // near_duplicates.BLOCK)


def test_empty_table_missing_ids_and_repeated_rows(spark):
    assert duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [("same text here", 4, None, None), ("same text here", 4, None, None), ("same text here", None, None, None), ("alone", None, None, None)]
    found = duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [(0, 0, False), (0, 4, False), (4, 4, True), (4, 4, True)]


def test_texts_that_share_an_id_are_dropped_one_by_one(spark, words):
    copied, clean, other = (" ".join(words(seed, 80)) for seed in (1, 2, 3))
    rows = [(copied, 1), (copied, 5), (clean, 5), (other, 5), (other, 5), (other, 7), (copied, None), (None, 8)]
    kept = drop_duplicates(spark.createDataFrame([(t, i, "x", 1) for t, i in rows], SCHEMA))
    assert kept.columns == ["text", "doc_id", "rep", "hub"]
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([(1, copied), (5, clean), (5, other), (0, copied), (8, "")])
