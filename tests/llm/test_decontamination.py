"""Benchmark passages against a plain search for every window in small made-up tables."""

from __future__ import annotations

import random
import re

from convoy.llm.decontamination import contaminated_words, words_hit

DOCUMENTS = "doc_id long, text string, row string, window int"  # extra columns with names that the operator uses itself
BENCHMARK = "item_id long, text string, tokens string"


def split(text: str | None) -> list[str]:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def plain(documents: list[tuple], items: list[tuple]) -> dict[int, tuple]:
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = split(text)
        for at in range(max(len(words) - 9, 1) if words else 0):
            windows.setdefault(tuple(words[at : at + 10]), set()).add(item)
    found = {}
    for key, text in documents:
        words, hit, listed = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if (window := tuple(words[at : at + size])) in windows:
                    hit |= set(range(at, at + size))
                    listed |= windows[window]
        found[key] = (len(words), len(hit), listed)
    return found


def check(spark, documents, items):
    frame = spark.createDataFrame([(*r, "x", 1) for r in documents], DOCUMENTS).repartition(4)
    rows = contaminated_words(frame, spark.createDataFrame([(*r, "x") for r in items], BENCHMARK)).withColumn("hit", words_hit("spans")).collect()
    assert len(rows) == len(documents)
    found = {r.doc_id: (r.n_words, r.hit, set(r.item_ids)) for r in rows}
    assert found == plain(documents, items)
    return found


def test_hits_equal_a_plain_search(spark, words):
    rng = random.Random(2)
    items = [(k, " ".join(words(k, rng.choice([10, 12, 30, 60])))) for k in range(30)]
    items += [(40, "One short item"), (41, "rare"), (42, "six words make one window only"), (43, None), (44, " ?!"), (45, items[0][1]), (46, items[3][1] + " and more"), (47, "x " * 25)]
    documents = [(500, None), (501, ""), (502, "..."), (503, "ONE, short-item!"), (504, "one short"), (505, "x " * 30), (506, "Rare" + " \n" * 50_000 + "rare")]
    for key in range(80):
        text = words(1000 + key, rng.choice([5, 80, 300]))
        for _ in range(rng.randrange(3)):
            copied = rng.choice(items)[1] or ""
            part = copied.split()[rng.randrange(4) : rng.choice([9, 14, None])]
            at = rng.randrange(len(text) + 1)
            text[at:at] = [rng.choice(["{}", "{},", "({})"]).format(w.upper() if rng.random() < 0.2 else w) for w in part]
        documents.append((key, " ".join(text)))
    found = check(spark, documents, items)
    assert sum(hit > 0 for _, hit, _ in found.values()) > 20


def test_words_outside_ascii_and_text_ends(spark):
    passage = "los niños comían piñas él ñu über straße 東京 дом ещё one"
    items = [(1, passage)]
    check(spark, [(1, passage), (2, passage.replace("ñ", "n")), (3, "x" + passage), (4, passage + "x"), (5, passage.replace(" ", " ")), (6, "É " + passage.replace(" ", "--"))], items)


def test_repeated_ids_and_empty_tables(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(1, text, None, None), (1, "other", None, None), (None, text, None, None)]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    items = spark.createDataFrame([(5, text, None), (5, "Other", None), (None, text, None)], BENCHMARK)
    found = contaminated_words(documents, items).withColumn("hit", words_hit("spans")).collect()
    assert sorted((r.doc_id or 0, r.hit, r.item_ids) for r in found) == [(0, 10, [5]), (1, 1, [5]), (1, 10, [5])]
    none = spark.createDataFrame([], BENCHMARK)
    assert [(r.spans, r.item_ids) for r in contaminated_words(documents, none).collect()] == [([], [])] * 3
    assert contaminated_words(spark.createDataFrame([], DOCUMENTS), items).collect() == []
