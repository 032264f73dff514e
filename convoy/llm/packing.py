"""Packing tokenized documents into training sequences by the sum-of-squares rule.

Every task packs the documents it reads as they come.  What is left of a
document after its full windows goes to the fill level that keeps the sum of
squares of the numbers of partly filled windows per level lowest, so levels
that later documents can complete stay available.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoy.llm.tokens import tokenizer_for

PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


class Packer:
    """Online packing of pieces into windows of ``size`` tokens.

    levels[h] counts the open windows that hold h tokens; windows[h] holds
    their pieces.  A piece is (document, start, length).
    """

    def __init__(self, size: int):
        self.size = size
        self.levels = np.zeros(size + 1, dtype=np.int64)
        self.windows: list[list[list[tuple]]] = [[] for _ in range(size + 1)]

    def place(self, piece: tuple) -> list[tuple] | None:
        """Put a piece of less than a window somewhere; returns the window's pieces if that fills it."""
        length = piece[2]
        before = np.arange(0, self.size - length + 1)
        change = 2 * self.levels[before + length] + 1 + np.where(before > 0, 1 - 2 * self.levels[before], 0)
        change[-1] -= 2 * self.levels[self.size] + 1  # a full window counts no longer
        change[1:][self.levels[before[1:]] == 0] = np.iinfo(np.int64).max
        level = int(len(change) - 1 - np.argmin(change[::-1]))  # of equal levels the fullest
        window = self.windows[level].pop() if level else []
        self.levels[level] -= level > 0
        window.append(piece)
        if level + length == self.size:
            return window
        self.windows[level + length].append(window)
        self.levels[level + length] += 1
        return None

    def rest(self) -> Iterator[list[tuple]]:
        """Close what is open: cut the open windows' pieces into full windows, then into lengths that are powers of two."""
        pieces = [piece for level in self.windows[::-1] for window in level for piece in window]
        left = sum(piece[2] for piece in pieces)
        window, room = [], 0
        for document, start, length in pieces:
            while length:
                if not room:
                    room = self.size if left >= self.size else 1 << (left.bit_length() - 1)
                    left -= room
                taken = min(room, length)
                window.append((document, start, taken))
                start, length, room = start + taken, length - taken, room - taken
                if not room:
                    yield window
                    window = []


def _pack(definition, size: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = tokenizer_for(definition.value), Packer(size)
        sequence = TaskContext.get().partitionId() << 40
        end = np.array([end_id], dtype="<u4").tobytes()
        rows: list[tuple] = []

        def emit(window: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for (doc_id, ids), start, length in window:
                rows.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4, sequence, offset))
                offset += length
            sequence += 1

        def written() -> pa.RecordBatch:
            columns = list(zip(*rows))
            rows.clear()
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                document = (doc_id.as_py(), ids := tokenizer.encode(text.as_py()) + end)
                tokens = len(ids) // 4
                full = tokens - tokens % size
                for start in range(0, full, size):
                    emit([(document, start, size)])
                if tokens > full and (window := packer.place((document, full, tokens - full))):
                    emit(window)
                if len(rows) >= 2000:
                    yield written()
        for window in packer.rest():
            emit(window)
        if rows:
            yield written()

    return run


def pack_documents(documents: DataFrame, definition: str, size: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack all documents' tokens into sequences of at most ``size`` tokens.

    documents: ``doc_id`` BIGINT and ``text``; other columns are ignored.
    definition: a tokenizer file's text.  Each document is its ids and then
    ``end_id``, so a null or empty text has one token.  Returns a row per piece:
    doc_id, start (tokens of the document before it), length, ids (binary,
    little-endian unsigned 32-bit), doc_tokens, sequence_id and offset.

    Documents longer than a sequence are cut at its multiples.  The windows
    still open when a task's rows end are cut into full ones and into ones whose
    length is a power of two, which need no padding.  A task holds only its open
    windows; rows aren't moved between tasks.  Repeated rows are packed each.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(_pack(shared, size, end_id), PIECES)
