"""What document filters remove in every order, and what each removes that no other does.

Each document gets one bit per filter that it fails.  Four filters read the text
alone; the fifth finds texts that another document with a smaller doc_id has as well, by a
left-semi self-join.  Failures and labels are united by document and
counted per combination of bits, of which there are few however many documents there
are.  The report for all orders is derived from these counts.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convoy.llm.tables import stored

FILTERS = "ABCDE"
COPY = FILTERS.index("E")
#: Bits for labels, above those of the filters.
GOOD, TOXIC = 1 << len(FILTERS), 2 << len(FILTERS)
#: Texts held by more than one in this many documents are dealt over several tasks; there can't be more of them than this.
COMMON_TEXTS = 10_000

WHITE_SPACE = "\t\n\x0b\f\r "


def words(text: Column) -> Column:
    """Maximal runs of anything but ASCII white space."""
    trimmed = F.trim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))


def text_failures(text: Column, found: Column) -> list[Column]:
    """Whether a text with the words found fails filters A to D: few words, repeated words, capitals, signs of code and markup."""
    return [
        F.size(found) < 100,
        100 * F.size(F.array_distinct(found)).cast("bigint") < 80 * F.size(found).cast("bigint"),
        100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("bigint") > 10 * F.char_length(text).cast("bigint"),
        text.rlike("[#$%&*|]"),
    ]


def later_copies(documents: DataFrame) -> DataFrame:
    """The doc_id of every document whose whole text another one with a smaller doc_id has.

    documents: ``doc_id`` and ``text``, neither of them null.  Texts whose hash no
    other has drop out first.  The right side of the join holds each remaining text
    once, with its smallest doc_id.  A text that very many documents share
    would send them all to one task, so both sides deal it over several.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("hash"))
    usual = max(texts.count() // COMMON_TEXTS, 1000)
    sizes = texts.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    sizes = stored(sizes.select("hash", F.ceil(F.col("n") / usual).cast("int").alias("shares")), "repeated-hashes")
    common, all_shares = F.broadcast(sizes.where("shares > 1")), F.explode(F.sequence(F.lit(0), F.coalesce("shares", F.lit(1)) - 1))
    dealt = texts.join(common, "hash", "left").withColumn("share", F.pmod(F.xxhash64("doc_id"), F.coalesce("shares", F.lit(1))).cast("int")).drop("shares")
    copied = stored(dealt.join(sizes.select("hash", all_shares.alias("share")), ["hash", "share"], "left_semi"), "repeated-texts")
    first = copied.groupBy("hash", "text").agg(F.min("doc_id").alias("first_id")).join(common, "hash", "left")
    first = first.select(F.col("hash").alias("first_hash"), F.col("text").alias("first_text"), "first_id", all_shares.alias("first_share"))
    same = (F.col("hash") == F.col("first_hash")) & (F.col("text") == F.col("first_text")) & (F.col("share") == F.col("first_share"))
    return copied.join(first, same & (F.col("first_id") < F.col("doc_id")), "left_semi").select("doc_id")


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and combination of failed filters and labels: part, bits, n."""
    text = F.coalesce("text", F.lit(""))
    whole = documents.select("doc_id", text.alias("text"), "lang").withColumn("words", words(F.col("text")))
    failed = text_failures(F.col("text"), F.col("words"))
    bits = sum((F.when(fails, F.lit(1 << k)).otherwise(F.lit(0)) for k, fails in enumerate(failed)), F.lit(0))
    unnamed = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())  # rows without an id are documents of their own
    own = whole.select("doc_id", unnamed.alias("row"), F.coalesce("lang", F.lit("")).alias("part"), bits.alias("bits"))
    more = lambda frame, value: frame.select("doc_id", F.lit(None).cast("bigint").alias("row"), F.lit(None).cast("string").alias("part"), value.alias("bits"))
    copies = more(later_copies(whole.where("doc_id IS NOT NULL")), F.lit(1 << COPY))
    labelled = F.when(F.col("quality") == 1, GOOD).otherwise(0) + F.when(F.col("toxic") == 1, TOXIC).otherwise(0)
    marks = more(labels.where("doc_id IS NOT NULL AND (quality = 1 OR toxic = 1)"), labelled)
    joined = own.unionByName(copies).unionByName(marks).groupBy("doc_id", "row").agg(F.max("part").alias("part"), F.bit_or("bits").alias("bits"))
    return joined.where("part IS NOT NULL").groupBy("part", "bits").agg(F.count(F.lit(1)).alias("n"))


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply five filters in all 120 orders and count what each step removes, per language.

    documents: ``doc_id``, ``text``, ``lang``; labels: ``doc_id``, ``quality``,
    ``toxic``; other columns are ignored.  A document fails A with under 100
    words, B if fewer than 80 % of its words are distinct, C if over 10 % of its characters are
    A-Z, D if it holds one of ``#$%&*|``, and E if a document with a smaller
    doc_id has the same text.  A null text is empty.

    Returns a row per part (language; null is the empty string), filter_order and
    step, with numbers of documents: kept after the step, removed by it,
    redundant (fail its filter but went earlier), unique_fails (fail
    its filter only), good_lost and toxic_lost (removed by it and so labelled), and
    shapley (removed by its filter, summed over all orders).  Rows that repeat a
    doc_id are one document, which fails what any of them fails; of its languages the
    last in order counts.  An empty table has no parts.
    """
    counts = stored(failure_counts(documents, labels), "failures")
    has = lambda bit: F.col("bits").bitwiseAND(F.lit(bit)) != 0
    failed = F.array_compact(F.array(*[F.when(has(1 << k), F.lit(name)) for k, name in enumerate(FILTERS)]))
    orders = ["".join(order) for order in permutations(FILTERS)]
    steps = counts.select("part", "bits", "n", failed.alias("failed"), F.explode(F.lit(orders)).alias("filter_order"))
    steps = steps.select("*", F.posexplode(F.split("filter_order", "")).alias("before", "name"))
    fails = F.array_contains("failed", F.col("name"))
    gone = F.arrays_overlap(F.slice(F.split("filter_order", ""), F.lit(1), F.col("before")), "failed")
    total = lambda condition, n=F.col("n"): F.sum(F.when(condition, n).otherwise(F.lit(0))).cast("bigint")
    return steps.groupBy("part", "filter_order", (F.col("before") + 1).alias("step")).agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(fails & (F.size("failed") == 1)).alias("unique_fails"),
        total(fails & ~gone & has(GOOD)).alias("good_lost"),
        total(fails & ~gone & has(TOXIC)).alias("toxic_lost"),
        # Of all filters that a document fails, each comes first in the same number of orders.
        total(fails, F.expr(f"n * {len(orders)} div size(failed)")).alias("shapley"),
    )
