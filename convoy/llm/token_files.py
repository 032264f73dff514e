"""Token ids of a corpus in compressed files, in document order.

A file set is a folder with three Parquet datasets:

* ``blocks``: independent blocks of whole documents.  ``stream`` holds the ids,
  entropy-coded under the shared table; ``points`` its checkpoints; ``checksum``
  the CRC-32 of both.  ``doc_ids`` and ``lengths`` name the documents.  A block's
  place is its ``part`` and, within that, ``start`` (ids before it).
* ``parts``: the ids before each part.
* ``frequencies``: the shared table, a row per id that occurs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from convoy.llm import entropy_coding
from convoy.llm.tables import stored
from convoy.llm.tokens import tokenizer_for

#: A block closes at the first document end after so many ids.
BLOCK_IDS = 1 << 18
BLOCKS = "part int, start bigint, count bigint, stream binary, points binary, checksum bigint, doc_ids array<bigint>, lengths array<bigint>"


def _tokenized(definition, end_id: int, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_for(definition.value)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [np.frombuffer(tokenizer.encode(text.as_py()) + end, "<u4").astype(kind).tobytes() for text in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return run


def _counts(vocabulary: int, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                ids = b"".join(batch.column("ids").slice(at, 500).to_pylist())
                counts += np.bincount(np.frombuffer(ids, dtype=kind), minlength=vocabulary)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])

    return run


def _table(rows: pa.Table) -> bytes:
    """Frequencies by id as little-endian 64-bit integers; their number is that of the vocabulary."""
    shares = np.zeros(int(rows["id"].to_numpy().max(initial=-1)) + 1, dtype="<i8")
    shares[rows["id"].to_numpy()] = rows["frequency"].to_numpy()
    return shares.tobytes()


def _blocks(frequencies, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = entropy_coding.Table.of(np.frombuffer(frequencies.value, dtype="<i8"))
        part, start = TaskContext.get().partitionId(), 0
        doc_ids, held, size = [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate(held)
            stream, points = entropy_coding.encode(ids, table)
            values = [part, start, len(ids), stream, points, zlib.crc32(points, zlib.crc32(stream)), doc_ids, [len(x) for x in held]]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            names = ["part", "start", "count", "stream", "points", "checksum", "doc_ids", "lengths"]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

        for batch in batches:
            for doc_id, value in zip(batch.column("doc_id"), batch.column("ids")):
                doc_ids.append(doc_id.as_py())
                held.append(np.frombuffer(value.as_py(), dtype=kind))
                size += len(held[-1])
                if size >= BLOCK_IDS:
                    yield block()
                    start, doc_ids, held, size = start + size, [], [], 0
        if held:
            yield block()

    return run


def write_token_files(documents: DataFrame, definition: str, end_id: int, path: str) -> None:
    """Tokenize whole texts and write them to a new folder ``path`` in ascending doc_id order.

    documents: ``doc_id`` BIGINT and ``text``; other columns are ignored.
    definition: a tokenizer file's text.  Every document ends with ``end_id``; a
    null or empty text is that id alone.  A null doc_id comes first; rows that
    repeat an id are each written, in the order of their ids.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(definition)
    vocabulary = max(tokenizer_for(definition).tokenizer.get_vocab_size(), end_id + 1)
    kind = "<u2" if vocabulary <= 1 << 16 else "<u4"  # of the ids on their way to the files
    ids = stored(documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(_tokenized(shared, end_id, kind), "doc_id bigint, ids binary"), "token-ids")
    counts = ids.select("ids").mapInArrow(_counts(vocabulary, kind), "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toArrow().sort_by("id")
    rows = pa.table({"id": counts["id"], "frequency": pa.array(entropy_coding.scaled(counts["n"].to_numpy()), pa.int64())})
    spark.createDataFrame(rows).coalesce(1).write.parquet(f"{path}/frequencies")
    ordered = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(_blocks(spark.sparkContext.broadcast(_table(rows)), kind), BLOCKS).write.parquet(f"{path}/blocks")
    sizes = spark.read.schema(BLOCKS).parquet(f"{path}/blocks").groupBy("part").agg(F.sum("count").alias("count"))
    before = F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # a row per part
    sizes.select("part", F.coalesce(before, F.lit(0)).alias("before")).write.parquet(f"{path}/parts")


def _documents(frequencies):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = entropy_coding.Table.of(np.frombuffer(frequencies.value, dtype="<i8"))
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                if zlib.crc32(block["points"], zlib.crc32(block["stream"])) != block["checksum"]:
                    raise ValueError(f"damaged block: part {block['part']}, start {block['start']}")
                ids = entropy_coding.decode(block["stream"], block["points"], block["count"], table)
                ends = np.cumsum([0, *block["lengths"]])
                values = [ids[a:b].astype("<u4").tobytes() for a, b in zip(ends[:-1], ends[1:])]
                starts = block["before"] + block["start"] + ends[:-1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["doc_ids"], pa.int64()), pa.array(starts), pa.array(np.diff(ends)), pa.array(values, pa.binary())], ["doc_id", "start", "n_tokens", "ids"]
                )

    return run


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a file set: doc_id, start (ids of all documents before it), n_tokens and ids.

    ids are little-endian unsigned 32-bit integers.  Blocks are decoded in
    parallel; a block that doesn't match its checksum raises an error.
    """
    frequencies = spark.read.schema("id bigint, frequency bigint").parquet(f"{path}/frequencies").toArrow()
    parts = spark.read.schema("part int, before bigint").parquet(f"{path}/parts")
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks").join(F.broadcast(parts), "part")  # a row per written part
    table = spark.sparkContext.broadcast(_table(frequencies))
    return blocks.mapInArrow(_documents(table), "doc_id bigint, start bigint, n_tokens bigint, ids binary")
