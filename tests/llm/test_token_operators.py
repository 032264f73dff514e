"""Tokens, packing, token files and mixing: exact round trips on small made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from convoy.llm import entropy_coding, mixing, packing, token_files
from convoy.llm.tokens import CachedTokenizer, tokenizer_definition

NAMES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
SCHEMA = "doc_id long, text string, source string, size string"


def odd_texts(count: int) -> list[str | None]:
    rng = random.Random(4)
    parts = [" ", " ", "\n", "\t", "\x85", "\xa0", "　", "\x1c", "a", "B", "é", "̈", "Σ", "漢", "'s", "12", "!?", "<|endoftext|>", " the", "word"]
    return [None, "", " ", "\n", *("".join(rng.choice(parts) for _ in range(rng.choice([1, 3, 20, 90]))) for _ in range(count))]


@pytest.mark.parametrize("name", NAMES)
def test_cached_ids_equal_the_tokenizer(name):
    tokenizer, plain = CachedTokenizer(tokenizer_definition(name), held=500), Tokenizer.from_str(tokenizer_definition(name))
    for text in odd_texts(3000) + ["a <|ENDOFTEXT|> b", "x<|startoftext|>y", "<| the"]:
        expected = plain.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(tokenizer.encode(text), "<u4").tolist() == expected, text


@pytest.fixture(scope="module")
def documents(spark, words):
    texts = odd_texts(300) + [" ".join(words(seed, seed * 7 % 900)) for seed in range(150)] + [" ".join(words(7, 9000))]
    return spark.createDataFrame([(i * 3 % 997, t, "abc"[i % 3] if i % 7 else None, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def test_packing_places_every_token_once(documents):
    definition = tokenizer_definition(NAMES[0])
    tokenizer = CachedTokenizer(definition)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(documents, definition, size=256).collect():
        assert len(row.ids) == 4 * row.length > 0
        pieces[row.doc_id].append((row.start, bytes(row.ids)))
        sequences[row.sequence_id].append((row.offset, row.length))
    for row in documents.collect():
        found = sorted(pieces[row.doc_id])
        assert b"".join(ids for _, ids in found) == tokenizer.encode(row.text) + bytes(4)
        assert [start for start, _ in found] == [sum(len(ids) // 4 for _, ids in found[:k]) for k in range(len(found))]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == 256 or at < 256 and at & (at - 1) == 0


@pytest.mark.parametrize("count", [0, 1, 1023, 1025, 300_000])
def test_entropy_coding_round_trip(count):
    numbers = (np.random.default_rng(count).zipf(1.4, count) % 5000).astype(np.uint32)
    table = entropy_coding.Table.of(entropy_coding.scaled(np.bincount(numbers, minlength=5000)))
    stream, points = entropy_coding.encode(numbers, table)
    assert np.array_equal(entropy_coding.decode(stream, points, count, table), numbers)
    assert np.array_equal(entropy_coding.decode(stream, points, count, table, count // 2, count), numbers[count // 2 :])


def test_token_files_round_trip(spark, documents, tmp_path):
    definition = tokenizer_definition(NAMES[1])
    tokenizer = CachedTokenizer(definition)
    token_files.write_token_files(documents, definition, 1, str(tmp_path / "files"))
    start = 0
    texts = {row.doc_id: row.text for row in documents.collect()}
    for row in sorted(token_files.read_token_files(spark, str(tmp_path / "files")).collect()):
        assert bytes(row.ids) == tokenizer.encode(texts.pop(row.doc_id)) + b"\1\0\0\0"
        assert (row.start, row.n_tokens) == (start, len(row.ids) // 4)
        start += row.n_tokens
    assert not texts


def test_mix_meets_every_target(documents):
    plan = mixing.mix_plan(documents).toPandas()
    assert len(plan) == documents.count()
    sources = plan.groupby("source", dropna=False).agg({"size": "sum", "source_size": "first", "target": "first", "taken": "sum"})
    assert (sources["size"] == sources.source_size).all()
    assert abs(sources.target.sum() - plan["size"].sum()) < 1e-6 and (abs(sources.taken - sources.target) <= 1).all()
    assert (plan.taken <= 3 * plan["size"]).all()
    again = mixing.mix_plan(documents.repartition(5)).toPandas()
    assert sorted(zip(plan.doc_id, plan.taken)) == sorted(zip(again.doc_id, again.taken))
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == documents.columns
    taken = mixed.toPandas()
    taken["words"] = [len((t or "").encode().split()) for t in taken.text]
    assert (abs(taken.groupby("source", dropna=False).words.sum() - sources.taken) <= 1).all()


def test_targets_stop_at_three_epochs(spark):
    rows = spark.createDataFrame([("a", 10, 1.0), ("b", 10, 2.0), ("c", 1000, 1.0), (None, 0, 3.0)], "source string, source_size long, weight double")
    assert {r.source: round(r.target, 6) for r in mixing.targets(rows, 3).collect()} == {"a": 30, "b": 30, "c": 960, None: 0}


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    definition = tokenizer_definition(NAMES[1])
    assert packing.pack_documents(none, definition).collect() == [] == mixing.mix_plan(none).collect() == mixing.mix_documents(none).collect()
    token_files.write_token_files(none, definition, 1, str(tmp_path / "files"))
    assert token_files.read_token_files(spark, str(tmp_path / "files")).collect() == []
