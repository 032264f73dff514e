"""Document fingerprints from spot signatures.

The most common words of a corpus are anchors, and so is the start of each text.
An anchor and the chain of content words after it form a signature.  A text keeps
most signatures when a part of it, or what stands around it, changes.  A
fingerprint is the text's set of signatures.

Alike sets are about equally long.  To find all alike fingerprints they are
partitioned by set length, and only those that share one of their rarest
signatures with a set of the same or the next partition are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convoy.llm.near_duplicates import linked_pieces, shared_counts
from convoy.llm.tables import spanning_labels, stored, whole_groups
from convoy.llm.words import Texts, distinct_per_text, mix, text_slices

#: Rows whose fingerprints are held at once; they take more memory than the texts.
ROWS = 500
#: How common signatures are is counted by their leading bits, whatever the number of documents.
CELL_BITS = 20

#: Stands for the start of a text among the anchors.
START = np.uint64(1)


def _plain_words(texts: Texts) -> Texts:
    """Lower-cased texts in which ASCII punctuation parts words."""
    signs = (texts.data < 48) | ((texts.data > 57) & (texts.data < 65)) | ((texts.data > 90) & (texts.data < 97)) | ((texts.data > 122) & (texts.data < 128))
    return Texts(np.where(signs, np.uint8(32), texts.data), texts.offsets).lower_ascii()


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_plain_words(texts).hashes() for _, texts in text_slices(batch.column("text"))]
        words, counts = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts.astype(np.int64))], ["word", "n"])


def common_words(texts: DataFrame, count: int = 100) -> np.ndarray:
    """Hashes of the most common words in the column ``text``, counted over all rows."""
    counts = texts.select("text").mapInArrow(_word_counts, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return np.sort(counts.orderBy(F.desc("n"), "word").limit(count).toArrow()["word"].to_numpy().view(np.uint64))


def spot_signatures(texts: Texts, anchors: np.ndarray, chain: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct signatures of each text as 32-bit numbers, and the texts' offsets in them.

    A signature is an anchor and every ``distance``-th of the content words
    after it, ``chain`` of them.  Where the text ends before that there is none,
    except for the chain at the text's start, so that every text with words has one.
    """
    texts = _plain_words(texts)
    hashes, owner = texts.hashes(), texts.text_of
    anchor = np.isin(hashes, anchors)
    content = np.flatnonzero(~anchor)
    begun = np.flatnonzero(np.diff(texts.first_word))  # texts with words
    at = np.concatenate([np.flatnonzero(anchor), texts.first_word[begun]])
    value = np.concatenate([hashes[anchor], np.full(len(begun), START)])
    of = np.concatenate([owner[anchor], begun])
    follows, whole = np.searchsorted(content, at), np.ones(len(at), dtype=bool)
    for step in range(chain):
        place = follows + step * distance
        inside = place < len(content)
        word = content[np.where(inside, place, 0)] if len(content) else np.zeros(len(at), dtype=np.int64)
        inside &= owner[word] == of
        whole &= inside | (np.arange(len(at)) >= len(at) - len(begun))  # the starts come last
        value = np.where(inside, mix(value * np.uint64(3) + hashes[word]), value)
    return distinct_per_text(of[whole], (mix(value[whole]) >> np.uint64(32)).astype(np.uint32), len(texts))


def _fingerprints(columns: list[str], anchors: np.ndarray, chain: int, distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (full.slice(at, ROWS) for full in batches for at in range(0, full.num_rows, ROWS)):
            # A text that stands in several columns or rows of the slice is read once.
            texts_of = [batch.column(name).cast(pa.large_string()).fill_null("") for name in columns]
            distinct = pa.concat_arrays(texts_of).dictionary_encode()
            values = []
            for _, texts in text_slices(distinct.dictionary):
                found, offsets = spot_signatures(texts, anchors, chain, distance)
                data = found.astype(">u4").tobytes()
                values += [data[4 * a : 4 * b].hex() for a, b in zip(offsets[:-1], offsets[1:])]
            whole = pa.array(values, pa.string()).take(distinct.indices)
            made = [whole.slice(k * batch.num_rows, batch.num_rows) for k in range(len(columns))]
            kept = [name for name in batch.schema.names if name not in columns]
            yield pa.RecordBatch.from_arrays([batch.column(name) for name in kept] + made, kept + [f"{name}_fingerprint" for name in columns])

    return run


def with_fingerprints(rows: DataFrame, columns: list[str], anchors: np.ndarray, chain: int = 2, distance: int = 1) -> DataFrame:
    """Replace each text column by ``<column>_fingerprint``; ``anchors`` come from ``common_words``.

    A fingerprint is its signatures in ascending order, eight hexadecimal digits
    each.  Equal texts have equal fingerprints.  A null text or one without words
    has none and its fingerprint is the empty string.  Every word of a text counts.
    """
    schema = rows.drop(*columns).schema
    for name in columns:
        schema = schema.add(f"{name}_fingerprint", "string")
    return rows.mapInArrow(_fingerprints(columns, anchors, chain, distance), schema)


def _likeness(one: str, other: str, least: float) -> float:
    if one == other:
        return 1.0
    small, large = sorted((len(one), len(other)))
    if small < least * large or not small:  # sets of such lengths can't be alike enough
        return 0.0
    a, b = (np.frombuffer(bytes.fromhex(x), dtype=">u4") for x in (one, other))
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def likeness(one: Column | str, other: Column | str, least: float = 0.0) -> Column:
    """The Jaccard similarity of two fingerprints, 0 to 1.

    With ``least``, pairs whose set lengths rule out that similarity are 0
    without a comparison.  Two empty fingerprints are alike, a null is like none.
    """

    @F.arrow_udf("double")
    def compare(ones: pa.Array, others: pa.Array) -> pa.Array:
        pairs = ((a.as_py(), b.as_py()) for a, b in zip(ones, others))
        return pa.array([0.0 if a is None or b is None else _likeness(a, b, least) for a, b in pairs], pa.float64())

    return compare(one, other)


def _signatures(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), dtype=">u4").astype(np.uint32)


def _cells(signatures: np.ndarray) -> np.ndarray:
    return signatures >> np.uint32(32 - CELL_BITS)


def _cell_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << CELL_BITS, dtype=np.int64)
    for batch in batches:
        for fingerprint in batch.column("fingerprint"):
            np.add.at(counts, _cells(_signatures(fingerprint.as_py())), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["cell", "n"])


def _postings(percent: int, lengths):
    """The rarest signatures of each set, as many as alike sets must share one of, under its length partition and the next."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.frombuffer(lengths.value, dtype=np.int64)
        width = np.log(100 / percent) * (1 + 1e-9)  # alike sets lie in one partition or in neighbouring ones
        for batch in batches:
            tokens, reps = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
            for rep, fingerprint in zip(batch.column("rep").to_pylist(), batch.column("fingerprint")):
                found = _signatures(fingerprint.as_py())
                rarest = np.lexsort((found, common[_cells(found)]))[: len(found) + (-percent * len(found)) // 100 + 1]
                part = int(np.log(len(found)) / width)
                tokens += [mix(found[rarest].astype(np.uint64) | np.uint64(k << 32)) for k in (part, part + 1)]
                reps.append(np.full(2 * len(rarest), rep, dtype=np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(tokens).view(np.int64)), pa.array(np.concatenate(reps))], ["token", "rep"])

    return run


def _alike(percent: int):
    """Links that join all alike members of a block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in whole_groups(batches, ["hub", "low", "high"], rows=512):
            reps, sets = table["rep"].to_numpy(), [_signatures(x.as_py()) for x in table["fingerprint"]]
            for start, end in zip(offsets[:-1], offsets[1:]):
                if end - start < 2:
                    continue
                size = np.array([len(s) for s in sets[start:end]], dtype=np.float64)
                near = 100 * np.minimum.outer(size, size) >= percent * np.maximum.outer(size, size)
                np.fill_diagonal(near, False)
                some = np.flatnonzero(near.any(axis=1))  # the others' lengths rule out every partner
                if not len(some):
                    continue
                shared = shared_counts([sets[start + k] for k in some])
                union = size[some][:, None] + size[some][None, :] - shared
                labels = spanning_labels(near[np.ix_(some, some)] & (100 * shared >= percent * union))
                moved = np.flatnonzero(labels != np.arange(len(labels)))
                yield pa.RecordBatch.from_arrays([pa.array(reps[start + some[moved]]), pa.array(reps[start + some[labels[moved]]])], ["a", "b"])

    return run


def alike_fingerprints(marked: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose fingerprints have a Jaccard similarity of at least ``percent`` percent.

    marked: ``doc_id`` BIGINT and ``fingerprint``; other columns are ignored.
    Returns a row per input row: doc_id, component_id (the lowest doc_id that
    links lead to) and kept (doc_id = component_id).  A null or empty fingerprint
    is linked with nothing.  Links of any row of a repeated doc_id count.  A row
    without an id joins the group of its fingerprint and is never kept.
    """
    marked = marked.select("doc_id", "fingerprint")
    sets = stored(marked.where("fingerprint <> '' AND doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("rep")), "fingerprints")
    counts = sets.select("fingerprint").mapInArrow(_cell_counts, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(1 << CELL_BITS, dtype=np.int64)
    common[counts["cell"].to_numpy()] = counts["n"].to_numpy()
    postings = sets.mapInArrow(_postings(percent, sets.sparkSession.sparkContext.broadcast(common.tobytes())), "token bigint, rep bigint")
    first = F.min(F.struct(F.xxhash64("rep"), F.col("rep")))["rep"]
    hubs = postings.groupBy("token").agg(first.alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    members = stored(postings.join(hubs, "token").select("hub", "rep").distinct(), "members")

    def links(dealt: DataFrame) -> DataFrame:
        key = ["hub", "low", "high"]
        whole = dealt.select(*key, "rep").join(sets, "rep").repartition(*key).sortWithinPartitions(*key)
        return whole.mapInArrow(_alike(percent), "a bigint, b bigint")

    groups = sets.join(linked_pieces(members, links), F.col("rep") == F.col("id"), "left")
    groups = groups.select("fingerprint", F.coalesce("component", "rep").alias("component"))
    found = marked.join(groups, "fingerprint", "left").withColumn("component_id", F.coalesce("component", "doc_id"))
    return found.select("doc_id", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))
