"""Quality, web text, licenses, fingerprints and chat format on small made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from convoy.llm import chat_format, fingerprints, licenses, near_duplicates, quality, web_text
from convoy.llm.tables import with_following

ODD_TEXTS = [None, "", " \n\t ", "word", "é漢 \x00", "long " * 50_000]


def test_quality_on_held_out_rows(spark, words):
    def text(seed: int) -> str:  # made up: every second text is shouted
        plain = " ".join(words(seed, 80))
        return plain if seed % 2 else "!! ".join(plain.upper().split())

    rows = spark.createDataFrame([(i, text(i), i % 2, "x") for i in range(300)], "doc_id long, text string, label int, score string")
    model = quality.fit_quality(rows, rows.where("doc_id < 200").select("doc_id", "label"))
    scored = quality.score_quality(rows.where("doc_id >= 200").select("doc_id", "text"), model).collect()
    assert sum((r.score >= 0.5) == bool(r.doc_id % 2) for r in scored) >= 98
    odd = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, model).collect())
    kept = quality.keep_good(rows, model)
    assert kept.columns == rows.columns and {r.doc_id % 2 for r in kept.collect()} == {1}


def test_texts_without_words_score_the_share_of_good_labels(spark, words):
    rows = spark.createDataFrame([(i, " ".join(words(i, 40)), int(i % 4 > 0), "x") for i in range(80)], "doc_id long, text string, label int, score string")
    model = quality.fit_quality(rows, rows.select("doc_id", "label"))
    scored = quality.score_quality(spark.createDataFrame([(None, "x"), ("", "y")], "text string, score string"), model)
    assert scored.columns == ["score"] and [r.score for r in scored.collect()] == pytest.approx([0.75, 0.75])


def test_votes_equal_a_plain_nearest_neighbour_search():
    rng = np.random.default_rng(4)
    unit = lambda n: (v := rng.standard_normal((n, 6))) / np.linalg.norm(v, axis=1, keepdims=True)
    known, asked, labels = unit(90), unit(40), rng.integers(0, 2, 90).astype(float)
    model = quality.QualityModel(np.eye(6), known, labels, np.where(labels == 1, 0.5, 2.0), 7, 3.0)
    for vector, score in zip(asked, quality.vote(model, asked)):
        nearest = sorted(((float(vector @ v), y) for v, y in zip(known, labels)), reverse=True)[:7]
        votes = [(alike**3 * (0.5 if y else 2.0), y) for alike, y in nearest]
        assert score == pytest.approx(sum(w for w, y in votes if y) / sum(w for w, _ in votes))


def test_quality_without_labels_or_rows(spark):
    rows = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    model = quality.fit_quality(rows, spark.createDataFrame([(1, None)], "doc_id long, label int"))
    assert quality.score_quality(rows, model).first().score == 0.5
    assert quality.score_quality(rows.limit(0), model).collect() == []


PAGE = """<!DOCTYPE html><head><title>T</title><script>var a="</p><p>no</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li><li><a title="x>y">News</a></li></ul></nav><!-- <p>no</p> -->
<div class="cookie-notice"><p>We use <b>cookies</b> on this page to do many things for everyone.</p></div>
<article><h1>Fish &amp; chips</h1><p>One   two&nbsp;three
four.<p>Short.<div class="comments"><p>A reader says that this is a long and wordy remark indeed.</p></div><p>a < b</p></article>
<aside>Other things to read on this site today</aside><footer>&copy; someone</footer></body>"""


def test_main_text_of_a_page(spark):
    rows = spark.createDataFrame([(1, PAGE, "u"), (2, None, "u"), (3, "", "u"), (4, "<p", "u")], "page_id long, html string, url string")
    found = {r.page_id: r.text for r in web_text.extract_text(rows).collect()}
    assert found == {1: "Fish & chips\nOne two three four.\nShort.\na < b", 2: "", 3: "", 4: ""}


@pytest.mark.parametrize(
    "wrapper",
    [
        '<div class="content-sidebar-wrap"><main><article>{}</article></main></div>',
        '<div class="content-sidebar-wrap"><article>{}</article></div>',
        '<div id="page" class="has-sidebar"><div>{}</div></div>',
        '<main class="site-main with-sidebar">{}</main>',
        '<div class="menu-open sidebar"><div><article class="post no-comments">{}</article></div></div>',
    ],
)
def test_layout_classes_keep_the_article(wrapper):
    # Made up: a page with comments and teasers that are article elements themselves.
    body = "<p>" + "The harbour was rebuilt after the storm and opened again in spring. " * 3 + "</p>"
    remark = "<article><p>" + "A reader says that this is a long and wordy remark indeed. " * 3 + "</p></article>"
    page = f'<nav class="menu"><a href="/">Home</a></nav>{wrapper.format(body)}<div id="comments">{remark}</div><aside>{remark}</aside><div class="related">{remark}</div>'
    text = web_text.main_text(page, web_text.fit_tree(*web_text.labelled_blocks()))
    assert "harbour" in text and "remark" not in text


@pytest.mark.parametrize(
    "layout",
    [
        '<article class="post category-social-media">{}</article>',
        '<article class="post comments-open">{}</article>',
        '<main><article class="post tag-newsletter">{}</article></main>',
        '<main><div class="text-widget widget">{}</div></main>',
        '<div class="site-content"><div class="entry-content">{}</div></div>',
        '<div class="builder-widget builder-widget-text-editor"><div class="builder-widget-container">{}</div></div>',
        '<div id="content" class="page-with-menu"><section class="topic-advert">{}</section></div>',
        '<article id="post-17" class="type-post status-publish format-standard comments-closed">{}</article>',
        '<div class="region region-content"><article role="article" class="node node--type-page">{}</article></div>',
        '<main id="main" class="no-sidebar"><section>{}</section></main>',
    ],
)
def test_common_layouts_keep_heading_text_and_links(layout):
    # Made up: an article with links of its own between a menu and what follows articles.
    body = "<h1>A new pier</h1><p>" + "The harbour was rebuilt after the storm and opened again in spring. " * 3 + "</p>"
    linked = '<p>See <a href="/z">the full report</a> of the harbour office, which lists every pier and quay</p>' if "article" in layout or "main" in layout else ""
    listed = '<ul><li><a href="/x">Plans of the pier</a></li><li><a href="/y">Tide tables</a></li></ul>' if linked else ""
    rest = '<div class="related"><a href="/q">Remark</a></div><section id="comments"><article class="comment"><p>' + "A remark by a reader. " * 9 + "</p></article></section><footer>Remark</footer>"
    page = '<header><a href="/">Remark</a></header><nav><ul><li><a href="/">Remark</a></li><li><a href="/b">Remark</a></li></ul></nav>' + layout.format(body + linked + listed) + rest
    text = web_text.main_text(page, web_text.fit_tree(*web_text.labelled_blocks())).split("\n")
    assert text[0] == "A new pier" and text[1].startswith("The harbour") and len(text) == (5 if linked else 2)
    assert not any("emark" in block for block in text)


def test_license_notices_at_their_places(spark):
    notice = licenses.NOTICES["MIT"]
    changed = " ".join(w for i, w in enumerate(notice.upper().split()) if i % 12)
    texts = [f"intro\n{notice}\nrest", f"{changed} and {notice}", "The license of this work is under version control.", *ODD_TEXTS]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(0, "MIT"), (1, "MIT"), (1, "MIT")]
    first = next(r for r in found if r.doc_id == 0)
    assert texts[0][first.start_char : first.end_char] == notice.rstrip(".") and first.coverage == 1


@pytest.mark.parametrize(
    "text, license",
    [
        ("Released under the BSD License.", "BSD-short"),
        ("Released under the MIT License.", "MIT-short"),
        ("Released under the Foo License. Released under the MIT License.", "MIT-short"),
        ("Released under the Foo License.", None),
        ("Licensed under the Mozilla Public License, Version 2.0.", "MPL-2.0-short"),
        ("Licensed under the Apache License, Version 2.0.", "Apache-2.0-short"),
        ("Licensed under the Apache License, Version 1.1.", None),
        ("Licensed under CC BY 4.0.", "CC-BY-code"),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-short"),
        ("Licensed under CC BY NC 4.0.", None),
        ("Licensed under CC BY-SA 3.0.", "CC-BY-SA-code"),
        ("Licensed under CC0 1.0.", "CC0-short"),
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-short"),
        ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-short"),
        ("This work is licensed under the GNU Affero General Public License, version 3.", "AGPL-short"),
        ("This work is licensed under the GNU Library General Public License, version 2.", None),
        *((text, name) for name, text in licenses.NOTICES.items()),
    ],
)
def test_notices_that_differ_in_the_name(text, license):
    templates = [licenses.Template(name, notice, 0.8) for name, notice in licenses.NOTICES.items()]
    assert [name for name, *_ in licenses.scan_text(f"Some words before. {text} Some words after.", templates)] == ([license] if license else [])


def test_longest_increasing_is_longest():
    rng = random.Random(1)
    for _ in range(200):
        values = [rng.randrange(9) for _ in range(rng.randrange(8))]
        best = max((bin(m).count("1") for m in range(1 << len(values)) if (s := [v for i, v in enumerate(values) if m >> i & 1]) == sorted(set(s))), default=0)
        found = [values[i] for i in licenses.longest_increasing(values)]
        assert len(found) == best and found == sorted(set(found))


def test_fingerprints_follow_texts(spark, words):
    base, other = words(1, 400), words(2, 400)
    texts = [" ".join(base), " ".join(base[:270] + other[:130]), " ".join(other), *ODD_TEXTS]
    rows = spark.createDataFrame([(i, t, texts[0]) for i, t in enumerate(texts)], "doc_id long, text string, base string")
    marked = fingerprints.with_fingerprints(rows, ["text", "base"], fingerprints.common_words(rows, 3))
    near = {r.doc_id: r.near for r in marked.select("doc_id", fingerprints.likeness("text_fingerprint", "base_fingerprint").alias("near")).collect()}
    assert near[0] == 1 and 0.35 < near[1] < 0.7 and near[2] < 0.1 and near[3] == 0
    assert marked.where("doc_id IN (3, 4, 5)").select("text_fingerprint").distinct().collect()[0][0] == ""


def test_fingerprints_of_texts_around_any_length(spark, words):
    plain = [f"w{i}" for i in range(200)]  # no anchors
    pairs = [(words(n, n), words(n, n)[:-1]) for n in (20, 59, 60, 61, 120)] + [(plain, [*plain[:100], "the", *plain[100:]])]
    rows = spark.createDataFrame([(" ".join(a), " ".join(b)) for a, b in pairs], "one string, other string")
    marked = fingerprints.with_fingerprints(rows, ["one", "other"], fingerprints.common_words(rows.withColumnRenamed("one", "text")))
    assert min(r.near for r in marked.select(fingerprints.likeness("one_fingerprint", "other_fingerprint").alias("near")).collect()) > 0.8


def test_likeness_equals_jaccard_of_anchor_chains(spark, words):
    texts = [" ".join(words(seed % 5, n)[: n - seed]) for seed, n in enumerate([3, 9, 40, 80, 80, 30, 200, 80])] + ["The, of!", "of", "", None, "Only content here"]
    anchors = {"the", "of", "and"}

    def chains(text: str | None) -> set:
        found = re.findall("[a-z0-9]+", (text or "").lower())
        content = lambda at: tuple([w for w in found[at:] if w not in anchors][:2])
        return {(w, *content(k)) for k, w in enumerate(found) if w in anchors and len(content(k)) == 2} | ({("", *content(0))} if found else set())

    rows = spark.createDataFrame([(a, b) for a in texts for b in texts], "one string, other string")
    made = fingerprints.common_words(spark.createDataFrame([("the The OF of and, and",), (None,)], "text string"))
    marked = fingerprints.with_fingerprints(rows.withColumns({"a": F.col("one"), "b": F.col("other")}), ["a", "b"], made)
    for r in marked.select("*", fingerprints.likeness("a_fingerprint", "b_fingerprint").alias("near")).collect():
        one, other = chains(r.one), chains(r.other)
        assert r.near == pytest.approx(len(one & other) / len(one | other) if one | other else 1.0)


def test_alike_fingerprints_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 25)
    rng, sets = random.Random(2), []
    for size in (1, 4, 5, 10, 40, 90):
        base = rng.sample(range(1 << 32), size)
        for _ in range(30):  # sets that lost and gained up to a quarter
            kept = rng.sample(base, size - rng.randrange(size // 4 + 1))
            sets.append(frozenset(kept + rng.sample(range(1 << 32), rng.randrange(size // 8 + 1))))
    rows = [(k, "".join(f"{x:08x}" for x in sorted(s)), "x") for k, s in enumerate(sets)]
    odd = [(1000, None, "x"), (1001, "", "x"), (1002, "", "x"), (None, rows[0][1], "x"), (None, None, "x")]
    lowest = list(range(len(sets)))
    for _ in range(6):
        lowest = [min(lowest[b] for b, t in enumerate(sets) if 100 * len(s & t) >= 80 * len(s | t)) for s in sets]
    frame = spark.createDataFrame(rows + odd, "doc_id long, fingerprint string, rep string")
    found = fingerprints.alike_fingerprints(frame).collect()
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == dict(enumerate(lowest)) | {k: k for k in (1000, 1001, 1002)}
    assert sorted((r.component_id is None, r.kept) for r in found if r.doc_id is None) == [(False, False), (True, False)]
    assert fingerprints.alike_fingerprints(frame.limit(0)).collect() == []


def test_each_text_gets_its_follower(spark):
    rows = [(k * 7 % 101, f"text {k * 7 % 101}") for k in range(100)]
    found = {r.doc_id: r.following for r in with_following(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()}
    ids = sorted(found, reverse=True)
    assert found == {a: f"text {b}" for a, b in zip(ids, ids[1:] + ids[:1])}


@pytest.mark.parametrize("seed", range(3))
def test_chat_format_reads_back(spark, seed):
    # Made up: turns put together from the format's own control strings.
    rng, parts = random.Random(seed), ["<", "/turn>", "+>", "\\", "#", "## ", ": ", "\n", "é𝄞", "$1", "</turn>\n", "### ", "assistant"]
    rows = []
    for conversation in range(60):
        for turn in range(rng.choice([1, 2, 5])):
            text = None if rng.random() < 0.1 else "".join(rng.choice(parts) for _ in range(rng.randrange(10)))
            rows.append((conversation, turn, rng.choice(["user", "assistant", "a: b", "", None]), text))
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    made = chat_format.format_conversations(frame)
    read = made.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    for row in read.collect():
        expected = [(r or "", t or "") for c, _, r, t in rows if c == row.conv_id]
        assert [(t.role, t.text) for t in row.turns] == expected
        assert row.learned == [t for r, t in expected if r == "assistant"]
    assert "Python" not in made._jdf.queryExecution().toString()
