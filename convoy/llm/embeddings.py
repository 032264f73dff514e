"""Near-duplicate vectors: balanced binary codes in multi-index hash tables, reranked with the vectors.

Iterative quantisation turns the data so that the signs of its coordinates lose
least.  The sign bits are cut into substrings, each an index table.  There are so
many tables that vectors at the threshold agree in a whole substring of at least
one, but for a pair in a thousand.  Those whose codes are close as well are
compared exactly.  Identical vectors are one vector with a number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoy.llm.near_duplicates import PAIRS, block_pairs, in_blocks
from convoy.llm.tables import binary_rows, components, spanning_labels, stored, whole_groups
from convoy.llm.words import mix

BITS = 16
#: The share of links at the threshold that no table may hold.
MISSED = 0.001


def differing_bits(least: float, spread: float = 1.0) -> float:
    """The share of code bits that differ between unit vectors with cosine ``least``.

    spread: the mean squared length of the vectors once their mean is taken off,
    which widens the angle between them.
    """
    return float(np.arccos(np.clip(1 - (1 - least) / max(spread, 1e-9), -1, 1)) / np.pi)


def tables_needed(differing: float) -> float:
    """Tables until a pair agrees in a whole substring of one, but for a share of ``MISSED``."""
    agree = (1 - differing) ** BITS
    return np.ceil(np.log(MISSED) / np.log1p(-agree)) if 0 < agree < 1 else 1.0 if agree else np.inf


def learn_codes(sample: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, int]:
    """Centre and directions of the codes, and the most bits in which linked vectors differ.

    The mean is the centre unless the vectors lie so close around it that this
    would take more than twice the tables.
    """
    centre = sample.mean(axis=0)
    differing = differing_bits(least, 1 - centre @ centre)
    if tables_needed(differing) > 2 * tables_needed(differing_bits(least)):
        centre, differing = np.zeros_like(centre), differing_bits(least)
    bits = BITS * int(tables_needed(differing))
    # Vectors nearer to the centre than most differ in more bits, hence the quarter on top of six deviations.
    most = 1.25 * bits * differing + 6 * np.sqrt(bits * differing * (1 - differing))
    return centre, learn_rotations(sample - centre, bits), int(most) + 1


def learn_rotations(data: np.ndarray, bits: int, turns: int = 30) -> np.ndarray:
    """Directions whose signs are the code bits.

    Each set of directions is a rotation found by alternating between the signs
    and the rotation that fits them best; more bits than dimensions take more
    rotations, from other random starts.
    """
    size = data.shape[1]
    rng, found = np.random.default_rng(11), []
    for _ in range(-(-bits // size)):
        turned = np.linalg.qr(rng.standard_normal((size, size)))[0]
        for _ in range(turns):
            left, _, right = np.linalg.svd(data.T @ np.where(data @ turned >= 0, 1.0, -1.0))
            turned = left @ right
        found.append(turned)
    return np.concatenate(found, axis=1)[:, :bits]


def binary_codes(vectors: np.ndarray, centre: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """A row of 16-bit substrings per vector."""
    return np.packbits((vectors - centre) @ directions >= 0, axis=1).view(">u2").astype(np.uint16)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length one; none for a vector that has no direction."""
    for batch in batches:
        values = [np.array(x or [], dtype=np.float64) for x in batch.column("embedding").to_pylist()]
        good = [bool(np.isfinite(v).all() and v.any()) for v in values]
        unit = [(v / np.abs(v).max() / np.linalg.norm(v / np.abs(v).max())).tobytes() if ok else None for v, ok in zip(values, good)]
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(unit, pa.binary())], ["vec_id", "label", "unit"])


def _codes(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, directions, _ = model.value
        for batch in batches:
            if batch.num_rows:
                codes = binary_codes(binary_rows(batch.column("unit"), "float64"), centre, directions)
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array([x.tobytes() for x in codes], pa.binary())], ["id", "label", "code"])

    return run


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 4096):
            part = batch.slice(at, 4096)
            codes = binary_rows(part.column("code"), "uint16")
            label = mix(np.asarray(part.column("label")).astype(np.int64).view(np.uint64) + np.uint64(1))
            table = np.arange(codes.shape[1], dtype=np.uint64) << np.uint64(16)
            keys = mix(label[:, None] ^ (codes.astype(np.uint64) | table))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)), pa.array(np.tile(np.arange(codes.shape[1], dtype=np.int32), len(codes))), pa.array(np.repeat(np.asarray(part.column("id")), codes.shape[1]))],
                ["key", "index", "id"],
            )


def _close(most: int):
    """Members of a group whose code is close to another member's that no earlier table holds with them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in whole_groups(batches, ["key", "low", "high"]):
            codes = binary_rows(table["code"], "uint16")
            own, index, low, high = (table[c].to_numpy() for c in ("own", "index", "low", "high"))
            close = np.zeros(table.num_rows, dtype=bool)
            for left, right in block_pairs(own, offsets, low, high):
                for at in range(0, len(left), PAIRS):
                    a, b = left[at : at + PAIRS], right[at : at + PAIRS]
                    differing = codes[a] ^ codes[b]
                    hit = (np.bitwise_count(differing).sum(axis=1, dtype=np.int64) <= most) & ((differing == 0).argmax(axis=1) == index[a])
                    close[a[hit]] = close[b[hit]] = True
            yield from table.drop_columns(["code"]).filter(pa.array(close)).to_batches()

    return run


def _compared(model, least: float):
    """Links of each vector within a group, and the lowest vector of the group that they lead to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, directions, _ = model.value
        for table, offsets in whole_groups(batches, ["key", "low", "high"], rows=4000):
            unit = binary_rows(table["unit"], "float64")
            codes = binary_codes(unit, centre, directions)
            ids, copies, own, index, low, high = (table[c].to_numpy() for c in ("id", "copies", "own", "index", "low", "high"))
            for start, end in zip(offsets[:-1], offsets[1:]):
                part = slice(start, end)
                linked = unit[part] @ unit[part].T >= least
                np.fill_diagonal(linked, False)
                if low[start] != high[start]:
                    linked &= own[part][:, None] != own[part][None, :]
                if not linked.any():
                    continue
                labels = spanning_labels(linked)
                for earlier in range(index[start]):  # a pair counts in the first table that holds it
                    linked &= codes[part, earlier][:, None] != codes[part, earlier][None, :]
                rows = np.flatnonzero(linked.any(axis=1) | (labels != np.arange(len(labels))))
                yield pa.RecordBatch.from_arrays([pa.array(ids[part][rows]), pa.array((linked @ copies[part])[rows]), pa.array(ids[part][labels[rows]])], ["id", "links", "lowest"])

    return run


def linked_vectors(distinct: DataFrame, least: float, sample: int) -> DataFrame:
    """Links within a table of distinct unit vectors of one length: id, links, lowest (a vector that they lead to)."""
    taken = distinct.orderBy(F.xxhash64("id"), "id").limit(sample).select("unit").toArrow()
    learned = learn_codes(binary_rows(taken["unit"], "float64"), least)
    model = distinct.sparkSession.sparkContext.broadcast(learned)
    codes = stored(distinct.select("id", "label", "unit").mapInArrow(_codes(model), "id bigint, label bigint, code binary"), "codes")
    keys = codes.mapInArrow(_keys, "key bigint, index int, id bigint")
    order = ["key", "low", "high"]
    dealt = in_blocks(keys, "key", "id").join(codes.select("id", "code"), "id").repartition(*order).sortWithinPartitions(*order)
    close = dealt.select(*order, "own", "index", "id", "code").mapInArrow(_close(learned[2]), "key bigint, low int, high int, own int, index int, id bigint")
    dealt = close.join(distinct.select("id", "unit", "copies"), "id").repartition(*order).sortWithinPartitions(*order)
    return stored(dealt.select(*order, "own", "index", "id", "copies", "unit").mapInArrow(_compared(model, least), "id bigint, links bigint, lowest bigint"), "links")


def duplicate_vectors(vectors: DataFrame, least: float = 0.93, sample: int = 8000) -> DataFrame:
    """Link vectors of the same label whose cosine, in double precision, is at least ``least``.

    vectors: ``vec_id`` BIGINT, ``embedding`` array of numbers, ``label``
    integer; other columns are ignored.  Vectors of different lengths have no
    cosine; each length has codes of its own, learned from at most ``sample`` of
    its vectors, and every vector is indexed.  Returns a row per input row:
    vec_id, n_links (other vectors linked directly), component_id (the lowest
    vec_id reachable) and kept.  A vector without a label, or one that is null,
    empty, zero or not finite, is linked with nothing.  Rows that repeat a vec_id
    are vectors of their own with one component.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.col("embedding").cast("array<double>"))
    units = rows.mapInArrow(_units, "vec_id bigint, label bigint, unit binary")
    whole = F.struct(F.xxhash64("label", "unit"), F.xxhash64("unit", "label"))
    units = stored(units.withColumn("same", F.when(F.col("label").isNotNull() & F.col("unit").isNotNull(), whole)), "units")
    distinct = units.where("same IS NOT NULL AND vec_id IS NOT NULL").groupBy("same")
    distinct = stored(distinct.agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("unit").alias("unit")), "vectors")
    size = F.octet_length("unit")
    found = vectors.sparkSession.createDataFrame([], "id bigint, links bigint, lowest bigint")
    for row in distinct.groupBy(size.alias("size")).count().where("count > 1").orderBy("size").collect():
        found = found.union(linked_vectors(distinct.where(size == row["size"]), least, sample))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("lowest").alias("b")))
    known = distinct.select("same", "id", "copies").join(links, "id", "left").join(groups, "id", "left")
    known = known.select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    out = units.select("vec_id", "same").join(known, "same", "left").withColumn("component_id", F.coalesce("component", "vec_id"))
    return out.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept"))
