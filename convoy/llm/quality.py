"""Document quality by nearest-neighbour voting among labelled latent-semantic vectors.

Terms are byte trigrams and the degree to which a text repeats its words and
word pairs.  A truncated singular value decomposition of labelled texts' term
weights gives each text a short vector.  Every document is compared with every
labelled vector, a block at a time, and the nearest vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoy.llm.tables import binary_rows
from convoy.llm.words import Texts, distinct_per_text, mix, text_slices

TRIGRAMS = 2048
#: Terms for a text's repetition: shares of repeated words and of repeated word pairs, in eighths.
TERMS = TRIGRAMS + 16


@dataclass(frozen=True)
class QualityModel:
    """projection: term weights to latent vectors; vectors, labels, weights: the labelled texts."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    neighbours: int
    sharpness: float


def _repeated(owner: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    _, offsets = distinct_per_text(owner, hashes, texts)
    return 1 - np.diff(offsets) / np.maximum(np.bincount(owner, minlength=texts), 1)


def term_weights(texts: Texts) -> np.ndarray:
    """A row of damped, length-normalised term counts per text; all of a text counts."""
    count, data = len(texts), texts.data.astype(np.uint32)
    found = np.zeros((count, TERMS), dtype=np.float32)
    if len(data) > 2:
        owner = np.repeat(np.arange(count), np.diff(texts.offsets))
        code = (data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(21)
        inside = owner[2:] == owner[:-2]
        found[:, :TRIGRAMS] = np.bincount(owner[2:][inside] * TRIGRAMS + code[inside], minlength=count * TRIGRAMS).reshape(count, TRIGRAMS)
    found = np.log1p(found)
    found /= np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
    if len(texts.starts):
        hashes, owner = texts.hashes(), texts.text_of
        pairs, same = mix(hashes[:-1] * np.uint64(3) + hashes[1:]), owner[1:] == owner[:-1]
        shares = (_repeated(owner, hashes, count), _repeated(owner[1:][same], pairs[same], count))
        for first, share in zip((TRIGRAMS, TRIGRAMS + 8), shares):
            found[np.arange(count), first + np.minimum((share * 8).astype(int), 7)] = 0.35 * (np.diff(texts.first_word) > 0)
    return found


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in text_slices(batch.column("text")):
            yield pa.RecordBatch.from_arrays([batch.column("label").slice(row, len(texts)), pa.array([x.tobytes() for x in term_weights(texts)], pa.binary())], ["label", "terms"])


def fit_quality(documents: DataFrame, labels: DataFrame, most: int = 4000, size: int = 48, neighbours: int = 15, sharpness: float = 8.0) -> QualityModel:
    """Fit on a bounded sample of labelled documents.

    documents: ``doc_id``, ``text``.  labels: ``doc_id`` and ``label`` 0 or 1;
    other labels are ignored, and of a document's labels the lowest counts.  At
    most ``most`` documents are used, half of them of each label if there are as
    many, chosen by a hash of doc_id; votes are weighted so that each label keeps
    its share of all labels.  Without labelled documents every score is 0.5.
    """
    known = labels.where("label IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("label").cast("int").alias("label"))
    shares = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    chosen = [known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // 2) for label in (0, 1)]
    chosen = F.broadcast(chosen[0].union(chosen[1]))  # at most ``most`` rows
    rows = documents.select("doc_id", "text").join(chosen, "doc_id").select("label", "text").mapInArrow(_labelled, "label int, terms binary").toArrow()
    if not rows.num_rows:
        return QualityModel(np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0), np.zeros(0), neighbours, sharpness)
    terms, label = binary_rows(rows["terms"], "float32"), rows["label"].to_numpy()
    order = np.lexsort((terms @ np.arange(TERMS, dtype=np.float32), label))  # task order must not matter
    terms, label = terms[order], label[order]
    rarity = np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))).astype(np.float32) + 1
    weighted = terms * rarity
    base = np.linalg.qr(np.random.default_rng(7).standard_normal((TERMS, min(size, TERMS))).astype(np.float32))[0]
    for _ in range(8):  # subspace iteration to the leading right singular vectors
        base = np.linalg.qr(weighted.T @ (weighted @ base))[0]
    projection = rarity[:, None] * base
    counts = np.bincount(label, minlength=2)
    weights = np.array([shares.get(k, 0) / max(counts[k], 1) for k in (0, 1)])[label]
    return QualityModel(projection, _unit(terms @ projection), label.astype(np.float64), weights, neighbours, sharpness)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def vote(model: QualityModel, vectors: np.ndarray) -> np.ndarray:
    """Scores of unit vectors: the similarity-weighted share of label 1 among the nearest labelled vectors.

    A zero vector is near none, so its score is the share among all labels.
    """
    if not len(model.vectors):
        return np.full(len(vectors), 0.5)
    alike = vectors @ model.vectors.T
    near = np.argpartition(-alike, min(model.neighbours, alike.shape[1]) - 1, axis=1)[:, : model.neighbours]
    weight = np.maximum(np.take_along_axis(alike, near, axis=1), 1e-3).astype(np.float64) ** model.sharpness * model.weights[near]
    scores = np.clip((weight * model.labels[near]).sum(axis=1) / weight.sum(axis=1), 0, 1)
    return np.where(vectors.any(axis=1), scores, np.average(model.labels, weights=model.weights))


def _scored(model: QualityModel, column: pa.Array) -> np.ndarray:
    scores = [vote(model, _unit(term_weights(texts) @ model.projection)) for _, texts in text_slices(column)]
    return np.concatenate(scores) if scores else np.zeros(0)


def _scores(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in kept] + [pa.array(_scored(model.value, batch.column("text")))], kept + ["score"])

    return run


def score_quality(rows: DataFrame, model: QualityModel) -> DataFrame:
    """Replace ``text`` by ``score``, 0 to 1; higher means label 1 is likelier.

    Only the whole text is read for the score; other columns pass through, but
    for one named ``score``, which is replaced.  A null or empty text resembles no
    other and gets the share of label 1 among all labels.
    """
    rows = rows.drop("score")
    schema = rows.drop("text").schema.add("score", "double")
    return rows.mapInArrow(_scores(rows.sparkSession.sparkContext.broadcast(model)), schema)


def keep_good(documents: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The documents with a score of at least ``least``, with their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    place = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                yield part.filter(pa.array(_scored(shared.value, part.column(place)) >= least))

    return documents.mapInArrow(run, documents.schema)
