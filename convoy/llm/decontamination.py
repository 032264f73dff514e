"""Benchmark passages in documents: a set join on rare shingles, confirmed word by word.

1. Every benchmark item is cut into windows of ten words, and a window into its
   shingles of five words.
2. One pass over the documents finds the places of such shingles, and with them
   how rare each one is.
3. A window lies in a document only if all of its shingles do.  So its prefix,
   the shingles that must be joined, is a single one: the rarest.  A window of
   which some shingle occurs nowhere is left out at once.
4. Where the rarest shingle stands in a document fixes where the window would
   lie.  It must fit between the document's ends, and its words must be the
   document's words there.

A word is a run of letters, digits and non-ASCII characters; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType

from convoy.llm.tables import stored
from convoy.llm.words import Texts, mix, text_slices

#: The filter of benchmark shingles grows with them up to 32 MB; a fuller one only lets more places through.
FILTER_BITS_PER_TOKEN, FILTER_BITS = 256, 1 << 28
#: Bits in one block of Spark's bitmap functions.
BLOCK_BITS = 1 << 15


def plain_words(texts: Texts) -> Texts:
    """The texts in lower case, with one space for every run of other signs."""
    data = texts.lower_ascii().data
    sign = (data < 48) | ((data > 57) & (data < 97)) | ((data > 122) & (data < 128))
    keep = ~sign
    keep[1:] |= ~sign[:-1]  # the first sign after a word
    kept = np.concatenate([[0], np.cumsum(keep)])
    return Texts(np.where(sign, np.uint8(32), data)[keep], kept[texts.offsets])


def shingles(texts: Texts, lengths: list[int]) -> dict[int, np.ndarray]:
    """For each length, a hash of the words from every place on; places too near their text's end are zero."""
    hashes, found = texts.hashes(), {}
    rolling = hashes
    for length in range(1, max(lengths) + 1):
        if length > 1:
            rolling = mix(rolling[:-1] * np.uint64(3) + hashes[length - 1 :]) if len(rolling) > 1 else rolling[:0]
        if length in lengths:
            whole = texts.text_of[length - 1 :] == texts.text_of[: len(rolling)] if len(rolling) else np.zeros(0, dtype=bool)
            found[length] = np.where(whole, mix(rolling + np.uint64(length)), np.uint64(0))
    return found


def _windows(window: int, shingle: int):
    """Each item's windows with the hashes of their shingles in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column("text")):
                texts = plain_words(texts)
                hashed = shingles(texts, list(range(1, shingle + 1)))
                items, found, tokens = [], [], []
                for k, item in enumerate(batch.column("item_id").slice(row, len(texts)).to_pylist()):
                    first, end = texts.first_word[k : k + 2]
                    words = min(window, end - first)
                    size = min(shingle, words)
                    for at in range(first, end - words + 1) if words else ():
                        items.append(item)
                        found.append(texts.data[texts.starts[at] : texts.ends[at + words - 1]].tobytes().decode())
                        tokens.append(hashed[size][at : at + words - size + 1].view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(items, batch.column("item_id").type), pa.array(found, pa.string()), pa.array(tokens, pa.list_(pa.int64()))], ["item_id", "window", "tokens"])

    return run


def shingle_filter(tokens: DataFrame) -> Broadcast:
    """A broadcast table of bits in which each token has set two."""
    bits = 1 << 16
    wanted = FILTER_BITS_PER_TOKEN * tokens.count()
    while bits < min(wanted, FILTER_BITS):
        bits *= 2
    place = tokens.select(F.explode(F.array(*[F.pmod(F.shiftrightunsigned("token", shift), F.lit(bits)) + 1 for shift in (0, 32)])).alias("place"))
    blocks = place.groupBy(F.bitmap_bucket_number("place").alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    table = np.zeros((bits // BLOCK_BITS, BLOCK_BITS // 8), dtype=np.uint8)
    for block, found in blocks.toLocalIterator():
        table[block - 1] = np.frombuffer(found, dtype=np.uint8)
    return tokens.sparkSession.sparkContext.broadcast(table.tobytes())


def _in_filter(table: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    """Places of hashes whose two bits are set; few of them belong to no token."""
    for shift in (0, 32):
        place = (hashed >> np.uint64(shift)) % np.uint64(8 * len(table))
        hit = (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1
        found = np.flatnonzero(hit) if not shift else found[hit.astype(bool)]
        hashed = hashed[hit.astype(bool)]
    return found[hashed != 0]


SPOTS = "array<struct<token:bigint,at:bigint,before:int,context:string>>"


def _spots(filter_bits: Broadcast, lengths: list[int], window: int):
    """Number of words of each text and the places of benchmark shingles in it, with the words around them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(filter_bits.value, dtype=np.uint8)
        for batch in batches:
            for row, texts in text_slices(batch.column("text")):
                texts = plain_words(texts)
                spots = [[] for _ in range(len(texts))]
                for length, hashed in shingles(texts, lengths).items():
                    for at in _in_filter(table, hashed):
                        text = texts.text_of[at]
                        first, end = texts.first_word[text : text + 2]
                        start, stop = max(first, at + length - window), min(end, at + window)
                        context = texts.data[texts.starts[start] : texts.ends[stop - 1]].tobytes().decode()
                        spots[text].append({"token": hashed[at].view(np.int64), "at": at - first, "before": at - start, "context": context})
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(row, len(texts)), batch.column("doc_id").slice(row, len(texts)), pa.array(np.diff(texts.first_word)), pa.array(spots, _SPOT_TYPE)],
                    ["row", "doc_id", "n_words", "spots"],
                )

    return run


_SPOT_TYPE = pa.list_(pa.struct([("token", pa.int64()), ("at", pa.int64()), ("before", pa.int32()), ("context", pa.string())]))


def contaminated_words(documents: DataFrame, benchmark: DataFrame, window: int = 10, shingle: int = 5) -> DataFrame:
    """Which words of each document lie in a passage of ``window`` words that a benchmark item also has.

    documents: ``doc_id``, ``text``; benchmark: ``item_id``, ``text``; other
    columns are ignored.  An item with fewer words than a window is one window; an item
    without words has none.  Returns a row per input row of documents: doc_id,
    n_words, spans (start and end, counted in words, of every window found), and item_ids (the
    items of these windows).  A null text has no words.  Rows that repeat a doc_id
    are documents of their own; rows that repeat an item_id are one item with
    several texts.  Passages of an item without an id count, but it is not
    listed.  Empty tables give no rows or no passages.
    """
    schema = benchmark.select("item_id").schema.add("window", "string").add("tokens", ArrayType(LongType()))
    windows = stored(benchmark.select("item_id", "text").mapInArrow(_windows(window, shingle), schema), "windows")
    tokens = windows.select(F.explode("tokens").alias("token")).distinct()
    words = F.size(F.split("window", " "))
    lengths = [r[0] for r in windows.select(F.least(words, F.lit(shingle))).distinct().collect()] or [shingle]
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    schema = rows.drop("text").schema.add("n_words", LongType()).add("spots", DataType.fromDDL(SPOTS))
    marked = stored(rows.mapInArrow(_spots(shingle_filter(tokens), lengths, window), schema), "spots")

    spots = marked.select("row", "n_words", F.inline("spots"))
    counts = spots.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    parts = windows.select("window", F.size("tokens").alias("of"), F.posexplode("tokens").alias("offset", "token")).distinct()
    rarest = parts.join(counts, "token").groupBy("window", "of").agg(F.min(F.struct("n", "token", "offset")).alias("rarest"), F.count(F.lit(1)).alias("present"))
    prefixes = rarest.where("present = of").select("window", "rarest.token", "rarest.offset", words.alias("length"))
    start, end = F.col("at") - F.col("offset"), F.col("at") - F.col("offset") + F.col("length")
    fits = (F.col("offset") <= F.col("before")) & (end <= F.col("n_words"))
    there = F.array_join(F.slice(F.split("context", " "), F.col("before") - F.col("offset") + 1, F.col("length")), " ")
    found = spots.join(prefixes, "token").where(fits).where(there == F.col("window"))
    found = stored(found.select("row", "window", start.alias("start"), end.alias("end")), "passages")

    spans = found.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    items = found.select("row", "window").distinct().join(windows.select("window", "item_id").distinct(), "window")
    items = items.groupBy("row").agg(F.collect_set("item_id").alias("item_ids"))
    whole = marked.drop("spots").join(spans, "row", "left").join(items, "row", "left")
    none = lambda column: F.coalesce(column, F.array().cast(whole.schema[column].dataType))
    return whole.select("doc_id", "n_words", none("spans").alias("spans"), none("item_ids").alias("item_ids"))


def words_hit(spans) -> F.Column:
    """How many words lie in at least one of the spans, which are sorted."""
    begin = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("words"))
    new = lambda seen, span: F.greatest(span["end"] - F.greatest(span["start"], seen["end"]), F.lit(0).cast("bigint"))
    step = lambda seen, span: F.struct(F.greatest(seen["end"], span["end"]).alias("end"), (seen["words"] + new(seen, span)).alias("words"))
    return F.aggregate(spans, begin, step, lambda seen: seen["words"])
