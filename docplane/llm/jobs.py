"""The jobs over a folder's tables: each takes the session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docplane.llm import decontamination, language, line_dedup, near_duplicates, packing, quality, quality_rules, search, sentence_dedup, sharding, substring_dedup, token_alignment
from docplane.llm.text import held_out
from docplane.sources.storage import read_table

SHARDS = 40


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's text for quality, learning from the labels outside the held-out fifth."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    return quality.score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, learning from those outside the held-out fifth."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(docs)
    return language.identify_languages(docs.drop("lang"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents over the shards by their ids, and say where each would be with one shard more."""
    docs = read_table(spark, folder, "documents")
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = sharding.assign_shards(rows, [1.0] * SHARDS)
    return sharding.number_within(placed, "shard", ["doc_id", "text_crc32"]).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens with similar documents side by side."""
    return packing.pack(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents whose word 5-grams are at least 0.8 alike."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the lines that many sources show on otherwise different documents."""
    return line_dedup.remove_boilerplate(read_table(spark, folder, "documents"))


def documents_without_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of several sentences that an earlier document, or place, has already."""
    return sentence_dedup.remove_repeated_spans(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """List the benchmark items that each document holds, word for word or rephrased."""
    docs = read_table(spark, folder, "documents")
    return decontamination.find_leaks(docs, decontamination.fit_latent(docs, read_table(spark, folder, "benchmark")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth document, the ten that BM25 ranks highest for its whole text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return search.search(docs, docs.where("doc_id % 50 = 0").withColumnRenamed("doc_id", "query_id"))


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the 50-byte strings that an earlier document has, and give a digest of what stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of a byte-level and a sentence-piece vocabulary over all documents, with a digest of the groups."""
    aligned = token_alignment.align_tokens(read_table(spark, folder, "documents").select("doc_id", "text"))
    return aligned.select("doc_id", *token_alignment.FIGURES, F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"))


def rule_checked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Count words, symbols and repetition in every document, and say which ones the quality rules keep."""
    return quality_rules.apply_rules(read_table(spark, folder, "documents").select("doc_id", "text"), counts=quality_rules.COUNTS).drop("text")
