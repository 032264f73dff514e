"""The filter audit against filters applied one after another to small made-up tables."""

from __future__ import annotations

import random
import re
from itertools import permutations

from convoy.llm import filter_audit
from convoy.llm.filter_audit import audit_filters

SCHEMA = "doc_id long, text string, lang string, hash string, bits int"  # extra columns with names that the operator uses itself
LABELS = "doc_id long, quality int, toxic int, part string"


def plain(rows: list[tuple], labels: list[tuple]) -> dict[tuple, tuple]:
    good, toxic = {r[0] for r in labels if r[1] == 1}, {r[0] for r in labels if r[2] == 1}
    failed, part = {}, {}
    for key, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = any(other < key and (t or "") == text for other, t, _ in rows)
        tests = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": re.search(r"[#$%&*|]", text), "E": copy}
        failed[key], part[key] = {name for name, fails in tests.items() if fails}, lang or ""
    found = {}
    for lang in set(part.values()):
        ids = [k for k in part if part[k] == lang]
        removed = {name: 0 for name in "ABCDE"}
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                out = {k for k in left if name in failed[k]}
                redundant = sum(name in failed[k] for k in ids) - len(out)
                left -= out
                removed[name] += len(out)
                found[lang, "".join(order), step] = [len(left), len(out), redundant, sum(failed[k] == {name} for k in ids), len(out & good), len(out & toxic), name]
        for row in found:
            if row[0] == lang:
                found[row][-1] = removed[found[row][-1]]
    return {key: tuple(values) for key, values in found.items()}


def test_report_equals_filters_applied_in_turn(spark, monkeypatch):
    rng = random.Random(6)
    rows = [(1, None, None), (2, "", ""), (3, " \t\n", "en"), (4, "a b \x0bc", "en"), (5, "A" * 50_000, "de"), (6, "word " * 20_000, "de")]
    pool = [" ".join(f"w{k}" for k in range(150)), " ".join(f"w{k % 60}" for k in range(150)), "X# " * 120, "Some Short Text"]
    for key in range(10, 90):
        text = rng.choice(pool) if rng.random() < 0.6 else " ".join(f"{rng.choice(['w', 'W', 'É', '%'])}{rng.randrange(400)}" for _ in range(rng.choice([20, 99, 100, 200])))
        rows.append((key, text, rng.choice(["en", "de", "es"])))
    labels = [(key, rng.choice([0, 1, None]), rng.choice([0, 1]), "x") for key in range(1, 80, 3)] + [(9999, 1, 1, "x"), (None, 1, 1, "x")]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    found = audit_filters(frame, spark.createDataFrame(labels, LABELS)).collect()
    expected = plain(rows, labels)
    assert len(found) == len(expected) == 600 * 4
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == expected


def test_common_texts_are_dealt_over_several_tasks(spark):
    rows = [(key, "the same" if key % 3 else f"other {key}") for key in range(6000)]
    found = filter_audit.later_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.doc_id for r in found.collect()) == [key for key, text in rows if text == "the same" and key > 1]


def test_missing_and_repeated_ids_and_an_empty_table(spark):
    rows = [(None, "same", "en", None, None), (None, "same", "en", None, None), (7, "same", "en", None, None), (7, "#", "de", None, None)]
    labels = spark.createDataFrame([], LABELS)
    found = audit_filters(spark.createDataFrame(rows, SCHEMA), labels).where("filter_order = 'EDCBA'").orderBy("part", "step").collect()
    assert [(r.part, r.step, r.kept, r.removed) for r in found] == [("en", 1, 3, 0), ("en", 2, 2, 1), ("en", 3, 2, 0), ("en", 4, 2, 0), ("en", 5, 0, 2)]
    assert audit_filters(spark.createDataFrame([], SCHEMA), labels).collect() == []
