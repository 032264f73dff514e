"""Mixing document sources to target weights, exactly and repeatably.

Documents of a source are put in the order of a hash of their content.  Word
counts are summed per hash range, the ranges' running totals find the range in
which a source's budget ends, and only that range is sorted to find the
document.  A budget above the source's size repeats whole epochs first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convoy.llm.tables import stored
from convoy.llm.words import text_slices


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [np.diff(texts.first_word) for _, texts in text_slices(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in ("doc_id", "source", "place")] + [pa.array(np.concatenate(counts).astype(np.int64) if counts else [], pa.int64())],
            ["doc_id", "source", "place", "size"],
        )


def place() -> F.Column:
    """A document's random place in its source: a hash of its id and text."""
    return F.xxhash64(F.col("doc_id"), F.col("text"))


def cycling_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... cycle, 1, 2, ... for the sources in code point order, null last.

    sources: a row per source; their number, not that of documents, bounds the one sorted task.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.withColumn("weight", ((F.row_number().over(order) - 1) % cycle + 1).cast("double"))


def targets(sources: DataFrame, most_epochs: int) -> DataFrame:
    """Share the total of ``source_size`` by ``weight``, with no source above ``most_epochs`` times its size.

    The excess is shared again by weight among the others until none is above.
    Each turn needs two sums over the sources and fixes at least one source.
    """
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    cap = F.col("source_size") * F.lit(float(most_epochs))
    share = 0.0
    while total:
        below = cap > F.col("weight") * F.lit(share)
        fixed, weight = sources.agg(F.sum(F.when(~below, cap)), F.sum(F.when(below, F.col("weight")))).first()
        if not weight or (risen := (total - (fixed or 0.0)) / weight) <= share * (1 + 1e-12):
            break
        share = risen
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(share)))


def _measured(documents: DataFrame, most_epochs: int) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes, and per source its size, target, whole epochs, and the place and part at which the last epoch ends."""
    rows = documents.select("doc_id", F.col("source").cast("string").alias("source"), F.col("text").cast("string").alias("text")).withColumn("place", place())
    sized = stored(rows.mapInArrow(_sizes, rows.select("doc_id", "source", "place").schema.add("size", "long")), "sizes")
    sized = sized.withColumn("range", F.shiftrightunsigned("place", 52).cast("int"))  # the first 12 of 64 bits
    ranges = stored(sized.groupBy("source", "range").agg(F.sum("size").alias("words")), "ranges")
    sources = targets(cycling_weights(ranges.groupBy("source").agg(F.sum("words").alias("source_size"))), most_epochs).drop("weight")
    whole = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    budget = F.round(F.col("target") - whole * F.col("source_size")).cast("bigint")
    sources = stored(sources.withColumns({"epochs": whole, "budget": budget}), "targets")

    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    order = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    running = ranges.withColumn("before", F.coalesce(F.sum("words").over(order), F.lit(0)))
    ends = running.join(sources, same(running, sources)).where("before < budget AND before + words >= budget")
    ends = ends.select(running["source"], "range", (F.col("budget") - F.col("before")).alias("left"))

    last = sized.join(ends, same(sized, ends) & (sized["range"] == ends["range"])).select(sized["source"], "place", "size", "left")
    last = last.groupBy("source", "place").agg(F.sum("size").alias("here"), F.first("left").alias("left"))
    order = Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    last = last.withColumn("before", F.coalesce(F.sum("here").over(order), F.lit(0))).where("before < left AND before + here >= left")
    last = last.select("source", F.col("place").alias("cut"), ((F.col("left") - F.col("before")) / F.col("here")).alias("part"))
    known = sources.join(last, same(sources, last), "left").select(sources["source"].alias("_source"), "source_size", "target", "epochs", "cut", "part")
    return sized.drop("range"), stored(known, "cuts")


def _before_cut() -> F.Column:
    """Whether a document stands before the cut; hash ranges follow the unsigned order, so the sign bit is turned."""
    turned = lambda c: F.col(c).bitwiseXOR(F.lit(-(1 << 63)))
    return F.coalesce(turned("place") < turned("cut"), F.lit(False))


def mix_plan(documents: DataFrame, most_epochs: int = 3) -> DataFrame:
    """How many words of each document a mix takes.

    documents: ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Returns a row per input row: doc_id, source, size (its words; 0 for a null
    or blank text), source_size, target (its source's, in words) and taken
    (words the mix takes, repeats counted).  taken is whole copies of a document
    but for the one at which the source's budget ends, of which the first words
    are taken.  Rows with equal id and text stand at one place and share what
    is taken there.  Reruns on any cluster agree.  A null source is a source.
    """
    sized, known = _measured(documents, most_epochs)
    joined = sized.join(known, sized["source"].eqNullSafe(known["_source"]))
    extra = F.when(_before_cut(), F.col("size")).when(F.col("place") == F.col("cut"), F.round(F.col("size") * F.col("part"))).otherwise(0)
    return joined.select("doc_id", "source", "size", "source_size", "target", (F.col("epochs") * F.col("size") + extra).cast("bigint").alias("taken"))


def mix_documents(documents: DataFrame, most_epochs: int = 3) -> DataFrame:
    """The mix itself: the documents' rows, repeated and cut as ``mix_plan`` says, with the same columns.

    The texts aren't shuffled: each is compared with its source's cut.  Of the
    document at the cut the first words are kept, and none if that rounds to 0.
    Documents without words are taken as often as others.
    """
    _, known = _measured(documents, most_epochs)
    placed = documents.select(F.struct(*documents.columns).alias("row"), place().alias("place"))
    joined = placed.join(known, F.col("row.source").cast("string").eqNullSafe(known["_source"]))
    at_cut = F.coalesce(F.col("place") == F.col("cut"), F.lit(False))
    copies = F.col("epochs").cast("int") + (_before_cut() | at_cut).cast("int")
    dealt = joined.where(copies > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
    words = F.split(F.col("row.text"), r"(?<=[^\x09-\x0D ])(?=[\x09-\x0D ])")  # each with the white space before it
    head = F.array_join(F.slice(words, 1, F.round(F.size(words) * F.col("part")).cast("int")), "")
    cut_here = at_cut & (F.col("copy") > F.col("epochs"))
    text = F.when(cut_here, head).otherwise(F.col("row.text"))
    out = dealt.withColumn("text", text).where(~cut_here | (F.col("text") != ""))
    return out.select([F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns])
