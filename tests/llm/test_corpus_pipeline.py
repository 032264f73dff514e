"""The corpus pipeline from documents to packed sequences on a small made-up table."""

from __future__ import annotations

import corpus_pipeline


def test_good_distinct_documents_are_packed_whole(spark, words, tmp_path):
    plain = {i: " ".join(words(i, 80 + i)) for i in range(60)}
    shouted = {100 + i: "!! ".join(w.upper() for w in words(i + 500, 90)) for i in range(60)}  # made up: what the labels call bad
    copies = {200 + i: f"{plain[i]} indeed" for i in range(0, 60, 3)} | {300: plain[7], 301: plain[7]}
    texts = plain | shouted | copies
    documents = spark.createDataFrame([(i, t, "web", "en") for i, t in texts.items()], "doc_id long, text string, source string, lang string")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i not in shouted), 0) for i in texts], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == set(plain)
    for doc_id in plain:  # one source is taken once, and no token is lost
        own = sorted((p.start, p.length, p.doc_tokens) for p in pieces if p.doc_id == doc_id)
        assert [start for start, *_ in own] == [sum(length for _, length, _ in own[:k]) for k in range(len(own))]
        assert sum(length for _, length, _ in own) == own[0][2]
    filled = {}
    for p in pieces:
        filled[p.sequence_id] = filled.get(p.sequence_id, 0) + p.length
    assert all(n <= 1024 and n & (n - 1) == 0 for n in filled.values())
