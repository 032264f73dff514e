"""Chat transcripts as training text, with the characters on which to learn.

Turns are sorted, adjacent turns of one role merged under one heading, and the
parts concatenated, in Spark expressions only.  A transcript reads

    ### user: Hello</turn>
    ### assistant: Hi<+>How are you?</turn>

Strings in texts that look like marks get a backslash more than they have, so
a mark never occurs in a text and every text can be read back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, AFTER_ROLE, JOIN, END = "### ", ": ", "<+>", "</turn>\n"


def escape(text: Column) -> Column:
    """Text in which no mark occurs."""
    text = F.regexp_replace(text, r"<(\\*)(/turn>|\+>)", r"<\\$1$2")
    return F.regexp_replace(text, r"#(\\*)## ", r"#\\$1## ")


def unescape(text: Column) -> Column:
    """The text as it was before ``escape``."""
    text = F.regexp_replace(text, r"#\\(\\*)## ", r"#$1## ")
    return F.regexp_replace(text, r"<\\(\\*)(/turn>|\+>)", r"<$1$2")


def _escape_role(role: Column) -> Column:
    return F.regexp_replace(escape(role), r":(\\*) ", r":\\$1 ")


def _unescape_role(role: Column) -> Column:
    return unescape(F.regexp_replace(role, r":\\(\\*) ", r":$1 "))


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, and loss_spans.

    turns: ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  loss_spans are the places of ``learned_role``'s texts in
    ``formatted`` (start from 0 and length, in characters), without marks.  A
    null role or text is an empty one.  Turns of equal number, repeated rows
    too, stand in the order of role and text; a null number comes first.  Rows
    without a conv_id are one conversation.  A conversation is one text in the
    end, so its turns must fit in a task; conversations are spread by conv_id.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = F.sort_array(F.collect_list(turn))
    rows = turns.groupBy("conv_id").agg(sorted_turns.alias("turns"))

    def before(at: Column) -> Column:
        return F.element_at("turns", (at).cast("int"))["role"]  # positions count from 1, so this is the turn before

    def part(x: Column, at: Column) -> Column:
        merged = (at > 0) & (before(F.greatest(at, F.lit(1))) == x["role"])
        mark = F.when(merged, F.lit(JOIN)).otherwise(F.concat(F.when(at > 0, F.lit(END)).otherwise(F.lit("")), F.lit(HEAD), _escape_role(x["role"]), F.lit(AFTER_ROLE)))
        return F.struct(mark.alias("mark"), escape(x["text"]).alias("text"), (x["role"] == learned_role).alias("learned"))

    rows = rows.select("conv_id", F.transform("turns", part).alias("parts"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))

    def span(state: Column, x: Column) -> Column:
        begin = state["at"] + F.char_length(x["mark"])
        length = F.char_length(x["text"]).cast("long")
        here = F.array(F.struct(begin.alias("start"), length.alias("length")))
        return F.struct((begin + length).alias("at"), F.when(x["learned"], F.concat(state["spans"], here)).otherwise(state["spans"]).alias("spans"))

    formatted = F.concat(F.array_join(F.transform("parts", lambda x: F.concat(x["mark"], x["text"])), ""), F.lit(END))
    return rows.select("conv_id", formatted.alias("formatted"), F.aggregate("parts", start, span, lambda s: s["spans"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, read back: an array of role and text."""
    blocks = F.split(F.substring(formatted, F.lit(1), F.char_length(formatted) - len(END)), END)

    def turns(block: Column) -> Column:
        colon = F.locate(AFTER_ROLE, block, len(HEAD) + 1)
        role = _unescape_role(F.substring(block, F.lit(len(HEAD) + 1), colon - len(HEAD) - 1))
        texts = F.split(F.substring(block, colon + len(AFTER_ROLE), F.char_length(block)), r"<\+>")
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(loss_spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))
