"""Near-duplicate documents: a join on minimum-hash signature coordinates, confirmed on whole word-pair sets.

1. Every text becomes its set of distinct word shingles; texts with equal sets
   are one set from here on, however many copies there are.
2. A set's signature holds, for each of 64 hash functions, the shingle with the
   lowest hash.  Two sets agree in a coordinate with a probability equal to
   their Jaccard similarity.
3. Each (coordinate, value) is a posting list.  Pairs agreeing in at least
   ``matches`` of the coordinates must share one of the ``coordinates -
   matches + 1`` least common postings of each side (the prefix), so only those
   are posted and the long lists of common phrases are skipped.
4. Lists are merged under their hub, the member with the lowest hashed id:
   lists with much the same members become one group.  Within a group,
   collisions are counted on whole signatures, and members with a partner above
   the threshold are compared on their whole sets.
5. A group gives back a spanning forest of its links, never its pairs, and
   connected components of the forests are the groups of near-duplicates.

A large group is first compared in blocks that share a few members.  Copies of
one text hang together through these, so only members that they leave apart are
compared with the whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convoy.llm.tables import binary_rows, components, spanning_labels, stored, whole_groups
from convoy.llm.words import BASE, Texts, distinct_per_text, mix, text_slices

#: How common shingles are is counted in 2**20 cells, whatever the number of documents.
CELL_BITS = 20
#: Which documents need their whole sets is marked in as many cells as this; a wrong mark only costs time.
MARKS = 1 << 22
#: Groups with more members are cut into blocks of about this size, and every pair of blocks is a task's work.
BLOCK = 512
PAIRS = 1 << 17
#: About as many members of a large group take part in each of its blocks.
PIVOTS = 8


@dataclass(frozen=True)
class Signature:
    """words: words per shingle; percent: least Jaccard similarity of a link; matches: least agreeing coordinates.

    At similarity 0.8 and 64 coordinates, fewer than 36 agree in about one
    pair in 100,000.
    """

    words: int = 5
    percent: int = 80
    coordinates: int = 64
    matches: int = 36

    def functions(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Odd multipliers and offsets of the hash functions, and the multipliers' inverses modulo 2**64."""
        seeds = np.arange(1, 2 * self.coordinates + 1, dtype=np.uint64) * np.uint64(BASE)
        factors = mix(seeds[: self.coordinates]) | np.uint64(1)
        return factors, mix(seeds[self.coordinates :]), np.array([pow(int(x), -1, 1 << 64) for x in factors], dtype=np.uint64)


def shingle_sets(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text and the texts' offsets in them.

    A text with fewer words than a shingle has its whole word sequence as one.
    """
    hashes, counts = texts.lower_ascii().hashes(), np.diff(texts.first_word)
    rolling, within = hashes, np.ones(len(hashes), dtype=bool)
    for step in range(1, words):
        if len(hashes) <= step:
            rolling, within = rolling[:0], within[:0]
            break
        rolling = mix(rolling[:-1] * np.uint64(3) + hashes[step:])
        within = texts.text_of[step:] == texts.text_of[:-step]
    shingles, owner = rolling[within], texts.text_of[: len(rolling)][within]
    for length in range(1, words):
        short = np.flatnonzero(counts == length)
        if len(short):
            first = texts.first_word[short]
            value = hashes[first]
            for step in range(1, length):
                value = mix(value * np.uint64(3) + hashes[first + step])
            shingles, owner = np.concatenate([shingles, mix(value + np.uint64(length))]), np.concatenate([owner, short])
    return distinct_per_text(owner, shingles, len(texts))


def _signatures(kind: Signature):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor, add, inverse = kind.functions()
        for batch in batches:
            for row, texts in text_slices(batch.column("text")):
                shingles, offsets = shingle_sets(texts, kind.words)
                sizes = np.diff(offsets)
                full = np.flatnonzero(sizes)
                lowest = np.zeros((len(sizes), kind.coordinates), dtype=np.uint64)
                digest = np.zeros((len(sizes), 2), dtype=np.uint64)
                if len(full):
                    starts = offsets[:-1][full]
                    for k in range(kind.coordinates):
                        lowest[full, k] = np.minimum.reduceat(shingles * factor[k] + add[k], starts)
                    digest[full, 0] = np.add.reduceat(mix(shingles), starts)
                    digest[full, 1] = np.add.reduceat(mix(shingles ^ np.uint64(BASE)), starts)
                chosen = (mix((lowest - add) * inverse) >> np.uint64(32)).astype(np.uint32)  # the shingle with the lowest hash
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, len(texts)),
                        pa.array(sizes.astype(np.int64)),
                        pa.array([x.tobytes() for x in digest], pa.binary(), mask=sizes == 0),
                        pa.array([x.tobytes() for x in chosen], pa.binary()),
                        pa.array([x.tobytes() for x in chosen.astype(np.uint8)], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "set_id", "signature", "short"],
                )

    return run


def _tokens(signature: np.ndarray) -> np.ndarray:
    """A 64-bit name for each (coordinate, shingle)."""
    return mix(signature.astype(np.uint64) + (np.arange(signature.shape[1], dtype=np.uint64) << np.uint64(32)))


def _cells(signature: np.ndarray) -> np.ndarray:
    return signature >> np.uint32(32 - CELL_BITS)


def _cell_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << CELL_BITS, dtype=np.int64)
    for batch in batches:
        if batch.num_rows:
            counts += np.bincount(_cells(binary_rows(batch.column("signature"), "uint32")).ravel(), minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["cell", "n"])


def _postings(kind: Signature, lengths):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.frombuffer(lengths.value, dtype=np.int64)
        prefix = kind.coordinates - kind.matches + 1
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                signature = binary_rows(part.column("signature"), "uint32")
                tokens = _tokens(signature)
                order = np.lexsort((tokens, common[_cells(signature)]), axis=1)[:, :prefix]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.take_along_axis(tokens, order, axis=1).ravel().view(np.int64)), pa.array(np.repeat(np.asarray(part.column("rep")), prefix))],
                    ["token", "rep"],
                )

    return run


def in_blocks(members: DataFrame, group: str, member: str) -> DataFrame:
    """Give each member of a large group a block, and a row for every pair of blocks that it takes part in."""
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / F.lit(BLOCK)).cast("int")
    own = F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")
    dealt = members.join(sizes, group).withColumn("_blocks", blocks).withColumn("own", own)
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return dealt.withColumns({"low": F.least("own", "_other"), "high": F.greatest("own", "_other")}).drop("_n", "_blocks", "_other")


def around_pivots(members: DataFrame) -> DataFrame:
    """Deal each member of a group into one block, and the group's hub and a few others into all blocks."""
    sizes = members.groupBy("hub").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / F.lit(BLOCK)).cast("int")
    pivot = (F.col("rep") == F.col("hub")) | (F.pmod(F.xxhash64(F.lit("pivot"), "rep"), F.col("_n")) < PIVOTS)
    places = F.when(pivot, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(F.pmod(F.xxhash64("rep"), blocks).cast("int")))
    dealt = members.join(sizes, "hub").withColumn("own", F.explode(places))
    return dealt.select("hub", F.col("own").alias("low"), F.col("own").alias("high"), "own", "rep", F.col("rep").alias("piece"))


def across_pieces(members: DataFrame, pieces: DataFrame) -> DataFrame | None:
    """Deal what links have left apart in large groups: all pairs of blocks, but for those within a group's largest piece.

    pieces: ``id`` and ``component`` of the members that have links so far.
    Gives None if every large group is one piece.
    """
    sizes = members.groupBy("hub").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > BLOCK).select("hub")
    large = members.join(sizes, "hub").join(pieces, F.col("rep") == F.col("id"), "left")
    large = stored(large.select("hub", "rep", F.coalesce("component", "rep").alias("piece")), "large-groups")
    counts = large.groupBy("hub", "piece").agg(F.count(F.lit(1)).alias("n"))
    largest = F.max(F.struct("n", "piece"))
    split = counts.groupBy("hub").agg(largest["piece"].alias("_main"), largest["n"].alias("_held"), F.sum("n").alias("_n"))
    split = stored(split.where("_n > _held"), "split-groups")
    if split.isEmpty():
        return None
    inner, outer = (F.ceil(n / F.lit(BLOCK)).cast("int") for n in (F.col("_held"), F.col("_n") - F.col("_held")))
    main, place = F.col("piece") == F.col("_main"), F.xxhash64("rep")
    own = F.when(main, F.pmod(place, inner)).otherwise(inner + F.pmod(place, outer)).cast("int")
    dealt = large.join(split, "hub").withColumn("own", own)
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.when(main, inner).otherwise(F.lit(0)), inner + outer - 1)))
    return dealt.select("hub", F.least("own", "_other").alias("low"), F.greatest("own", "_other").alias("high"), "own", "rep", "piece")


def linked_pieces(members: DataFrame, links: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The lowest id, ``component``, that links lead to from every ``id`` with a link.

    members: groups that hold every linked pair, as ``hub`` and ``rep``.  links:
    finds the links ``a``, ``b`` within dealt blocks.
    """
    pieces = components(links(around_pivots(members)))
    apart = across_pieces(members, pieces)
    if apart is None:
        return pieces
    return components(pieces.select(F.col("id").alias("a"), F.col("component").alias("b")).union(links(apart)))


def block_pairs(own: np.ndarray, offsets: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs to compare, some at a time: within one block, or across two."""
    left, right, held = [], [], 0
    for start, end in zip(offsets[:-1], offsets[1:]):
        n = end - start
        if n < 2:
            continue
        if low[start] == high[start]:
            a, b = np.triu_indices(n, 1)
        else:
            first, second = np.flatnonzero(own[start:end] == low[start]), np.flatnonzero(own[start:end] == high[start])
            a, b = np.repeat(first, len(second)), np.tile(second, len(first))
        left.append(a + start)
        right.append(b + start)
        held += len(a)
        if held >= PAIRS:
            yield np.concatenate(left), np.concatenate(right)
            left, right, held = [], [], 0
    if held:
        yield np.concatenate(left), np.concatenate(right)


def _colliding(kind: Signature):
    """Members of a block that agree with a member of another piece in enough coordinates.

    ``same`` names their set, so groups with the same such members are one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in whole_groups(batches, ["hub", "low", "high"]):
            signature = np.ascontiguousarray(binary_rows(table["short"], "uint8").T)
            own, low, high, piece = (table[c].to_numpy() for c in ("own", "low", "high", "piece"))
            alike = np.zeros(table.num_rows, dtype=bool)
            for left, right in block_pairs(own, offsets, low, high):
                for at in range(0, len(left), PAIRS):
                    a, b = left[at : at + PAIRS], right[at : at + PAIRS]
                    same = np.zeros(len(a), dtype=np.int16)
                    for k in range(kind.coordinates):
                        same += signature[k][a] == signature[k][b]
                    hit = (same >= kind.matches) & (piece[a] != piece[b])
                    alike[a[hit]] = alike[b[hit]] = True
            rep = table["rep"].to_numpy()
            name = np.add.reduceat(np.where(alike, mix(rep.view(np.uint64) ^ np.uint64(BASE)), np.uint64(0)), offsets[:-1])
            name = np.repeat(name, np.diff(offsets))
            yield pa.RecordBatch.from_arrays([pa.array(name[alike].view(np.int64)), pa.array(rep[alike])], ["same", "rep"])

    return run


def _sets(kind: Signature, marks):
    """Whole sets of the marked documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.frombuffer(marks.value, dtype=bool)
        for batch in batches:
            batch = batch.filter(pa.array(marked[_mark(batch.column("rep").to_numpy())]))
            for row, texts in text_slices(batch.column("text")):
                shingles, offsets = shingle_sets(texts, kind.words)
                sets = [shingles[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("rep").slice(row, len(texts)), pa.array(sets, pa.binary())], ["rep", "shingles"])

    return run


def _mark(rep: np.ndarray) -> np.ndarray:
    return mix(rep.view(np.uint64)) % np.uint64(MARKS)


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(_mark(batch.column("rep").to_numpy())).astype(np.int32))], ["mark"])


def shared_counts(sets: list[np.ndarray], cells: int = 1 << 22) -> np.ndarray:
    """Sizes of all pairwise intersections, by a product of incidence matrices over some shingles at a time."""
    lengths = np.array([len(s) for s in sets])
    values, where, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(times > 1) - 1  # shingles of one set only can't be shared
    member = np.repeat(np.arange(len(sets)), lengths)
    keep = times[where] > 1
    member, where = member[keep], column[where[keep]]
    order = np.argsort(where, kind="stable")
    member, where = member[order], where[order]
    shared = np.zeros((len(sets), len(sets)), dtype=np.float64)
    columns = int((times > 1).sum())
    width = max(1, min(columns, cells // len(sets)))
    for start in range(0, columns, width):
        a, b = np.searchsorted(where, [start, start + width])
        incidence = np.zeros((len(sets), width), dtype=np.float32)
        incidence[member[a:b], where[a:b] - start] = 1
        shared += incidence @ incidence.T
    return shared


def _links(kind: Signature):
    """A spanning forest of each group's links, confirmed on whole sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in whole_groups(batches, ["same"], rows=512):
            reps, sets = table["rep"].to_numpy(), [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in table["shingles"]]
            for start, end in zip(offsets[:-1], offsets[1:]):
                if end - start < 2:
                    continue
                size = np.array([len(s) for s in sets[start:end]], dtype=np.float64)
                shared = shared_counts(sets[start:end])
                linked = 100 * shared >= kind.percent * (size[:, None] + size[None, :] - shared)
                np.fill_diagonal(linked, False)
                labels = spanning_labels(linked)
                moved = np.flatnonzero(labels != np.arange(len(labels)))
                yield pa.RecordBatch.from_arrays([pa.array(reps[start:end][moved]), pa.array(reps[start:end][labels[moved]])], ["a", "b"])

    return run


def confirmed_links(documents: DataFrame, sets: DataFrame, dealt: DataFrame, kind: Signature) -> DataFrame:
    """Links ``a``, ``b`` that join all members of a block that are linked: found by signatures, confirmed on whole sets."""
    spark, key = documents.sparkSession, ["hub", "low", "high"]
    dealt = dealt.join(sets.select("rep", "short"), "rep").repartition(*key).sortWithinPartitions(*key)
    alike = dealt.select(*key, "own", "rep", "piece", "short").mapInArrow(_colliding(kind), "same bigint, rep bigint")
    alike = stored(alike.distinct(), "alike")
    marks = np.zeros(MARKS, dtype=bool)
    marks[alike.select("rep").mapInArrow(_marks, "mark int").distinct().toArrow()["mark"].to_numpy()] = True
    texts = documents.select(F.col("doc_id").alias("rep"), "text").where("rep IS NOT NULL")
    whole = texts.mapInArrow(_sets(kind, spark.sparkContext.broadcast(marks.tobytes())), "rep bigint, shingles binary").join(alike, "rep")
    return whole.repartition("same").sortWithinPartitions("same").select("same", "rep", "shingles").mapInArrow(_links(kind), "a bigint, b bigint")


def duplicate_groups(documents: DataFrame, kind: Signature = Signature()) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``kind.percent`` percent.

    documents: ``doc_id`` BIGINT and ``text``; other columns are ignored.
    Returns a row per input row: doc_id, n_shingles, component_id (the lowest
    doc_id reachable by links) and kept (doc_id = component_id).  A null or
    blank text has no shingles and is linked with nothing.  Rows that repeat an
    id are one document with several texts: each is returned, and links of any
    of its texts count.  A row without an id joins the group of the rows with
    the same set; it is never kept.  An empty table gives an empty table.
    """
    signatures = stored(
        documents.select("doc_id", "text").mapInArrow(_signatures(kind), "doc_id bigint, n_shingles bigint, set_id binary, signature binary, short binary"), "signatures"
    )
    sets = signatures.where("set_id IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("rep"), F.first("signature").alias("signature"), F.first("short").alias("short"))
    sets = stored(sets, "sets")

    spark = documents.sparkSession
    counts = sets.select("signature").mapInArrow(_cell_counts, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(1 << CELL_BITS, dtype=np.int64)
    common[counts["cell"].to_numpy()] = counts["n"].to_numpy()
    postings = sets.select("signature", "rep").mapInArrow(_postings(kind, spark.sparkContext.broadcast(common.tobytes())), "token bigint, rep bigint")
    order = F.struct(F.xxhash64("rep"), F.col("rep"))
    hubs = postings.groupBy("token").agg(F.min(order)["rep"].alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    members = stored(postings.join(hubs, "token").select("hub", "rep").distinct(), "members")

    pieces = linked_pieces(members, lambda dealt: confirmed_links(documents, sets, dealt, kind))
    groups = sets.select("set_id", "rep").join(pieces, F.col("rep") == F.col("id"), "left")
    groups = groups.select("set_id", F.coalesce("component", "rep").alias("component"))
    found = signatures.drop("signature", "short").join(groups, "set_id", "left").withColumn("component_id", F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", _kept().alias("kept"))


def _kept() -> Column:
    return F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))


def drop_duplicates(documents: DataFrame, kind: Signature = Signature()) -> DataFrame:
    """One document of each group of near-duplicates: the one with the lowest doc_id, with all its columns.

    Rows that repeat an id with different texts are documents of their own: each
    stays unless its own text is in a group that another row stands for.  Of
    rows that repeat both, one stays.  Rows without an id stay, as nothing tells
    them apart.
    """
    content = F.xxhash64("doc_id", "text")
    named = documents.where("doc_id IS NOT NULL").select("doc_id", content.alias("_content"), "text")
    groups = duplicate_groups(named.select(F.col("_content").alias("doc_id"), "text"), kind)
    groups = groups.select(F.col("doc_id").alias("_content"), F.col("component_id").alias("_group")).distinct()
    members = stored(named.select("doc_id", "_content").distinct().join(groups, "_content"), "members")
    first = members.groupBy("_group").agg(F.min(F.struct("doc_id", "_content"))["_content"].alias("_first"))
    dropped = members.join(first, F.col("_content") == F.col("_first"), "left_anti").select(F.col("_content").alias("_dropped"))
    rest = documents.withColumn("_content", content).join(dropped, F.col("doc_id").isNotNull() & (F.col("_content") == F.col("_dropped")), "left_anti")
    row = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return rest.withColumn("_row", row).dropDuplicates(["_content", "_row"]).drop("_content", "_row")
