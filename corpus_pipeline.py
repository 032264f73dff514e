"""A training corpus from raw documents, in stages that can be run and inspected one at a time.

Each stage is a function of (spark, docs, folder of tables).  Its result is
written as Parquet and read back as the next stage's docs, so a lost executor or
a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from convoy.llm import mixing, near_duplicates, packing, quality, queries
from convoy.llm.tables import stored
from convoy.llm.tokens import tokenizer_definition
from convoy.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, queries.quality_model(spark, source))


def distinct_documents(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_duplicates(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Take each source as often as its weight asks for; a document taken twice is two rows."""
    return mixing.mix_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Pack what is left into training sequences of 1024 tokens."""
    return packing.pack_documents(docs, tokenizer_definition("byte_bpe_50k.json"))


STAGES = [
    ("quality", good_documents),
    ("near-duplicates", distinct_documents),
    ("mixing", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, source, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source), name)
    return docs
