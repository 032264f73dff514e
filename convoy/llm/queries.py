"""The corpus operators over whole tables: functions of (spark, folder of tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.llm import centroids, decontamination, embeddings, filter_audit, licenses, mixing, near_duplicates, packing, quality, token_files, web_text
from convoy.llm.tokens import tokenizer_definition
from convoy.sources.tables import read_table, shared_work_dir


def held_out() -> F.Column:
    """A fixed third of the documents, from whose labels nothing is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def quality_model(spark: SparkSession, source: str) -> quality.QualityModel:
    """The quality classifier, learned from the labels that aren't held out."""
    labels = read_table(spark, source, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return quality.fit_quality(read_table(spark, source, "documents"), labels)


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Score every document's quality: doc_id, held_out, score, predicted."""
    documents = read_table(spark, source, "documents").select("doc_id", "text")
    scored = quality.score_quality(documents, quality_model(spark, source))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group documents whose sets of word pairs are at least 80 % alike."""
    return near_duplicates.duplicate_groups(read_table(spark, source, "documents"), near_duplicates.Signature(words=2))


def vector_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group vectors of one label with a cosine of at least 0.93."""
    return embeddings.duplicate_vectors(read_table(spark, source, "embeddings"))


def packed_documents(spark: SparkSession, source: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; a row per piece, with a checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, source, "documents"), tokenizer_definition("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Mix the sources by weights 1, 2, 3 in turn, each at most three times over."""
    plan = mixing.mix_plan(read_table(spark, source, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def license_notices(spark: SparkSession, source: str) -> DataFrame:
    """Find the license notices in all documents."""
    return licenses.scan_licenses(read_table(spark, source, "documents"))


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of all web pages."""
    texts = web_text.extract_text(read_table(spark, source, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def stored_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Write all documents' token ids to compressed files and read them back, with a checksum per document."""
    path = shared_work_dir(spark, "token-files") + "/files"
    token_files.write_token_files(read_table(spark, source, "documents"), tokenizer_definition("word_bpe_49k.json"), 1, path)
    documents = token_files.read_token_files(spark, path)
    return documents.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_passages(spark: SparkSession, source: str) -> DataFrame:
    """Find the benchmark's passages of ten words in all documents, to keep test questions out of training data."""
    found = decontamination.contaminated_words(read_table(spark, source, "documents"), read_table(spark, source, "benchmark"))
    found = found.withColumn("n_hit", decontamination.words_hit("spans"))
    listed = F.array_join(F.array_sort(F.transform("item_ids", lambda item: item.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"), F.sha2(listed, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def vector_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster all vectors around eight centroids."""
    return centroids.cluster_vectors(read_table(spark, source, "embeddings"))


def filter_effects(spark: SparkSession, source: str) -> DataFrame:
    """What five document filters remove in every order, and what each removes that no other does."""
    return filter_audit.audit_filters(read_table(spark, source, "documents"), read_table(spark, source, "labels"))
