"""The corpus operators applied to a folder of tables, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm import decontamination, fingerprints, lines, mixing, packing, quality, resampling, secrets, similarity, substrings, toxicity, warc
from matchlake.session import new_output_dir
from matchlake.sources.tables import read_table


def repeated_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of lines removed from every document because an earlier one has them."""
    return lines.line_report(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the held-out ones marked."""
    return toxicity.held_out_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled good."""
    return quality.document_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels").where("quality = 1"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and list what reading them back gives."""
    archives = warc.write_archives(read_table(spark, folder, "pages"), new_output_dir(spark, "warc"))
    page_id = lambda c: F.substring_index(c, ":", -1).cast("long")
    return warc.read_archives(archives, payloads=False).select(
        page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_id("refers_to").alias("refers_to"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their 3-word shingles."""
    return similarity.similar_documents(read_table(spark, folder, "documents"), size=3, percent=90)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that an earlier document's passages cover."""
    return substrings.removal_report(read_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document."""
    return secrets.scan_secrets(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return decontamination.contamination_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it."""
    return fingerprints.fingerprint_robustness(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the training sequences."""
    return packing.pack_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document goes into a mix of the sources."""
    return mixing.mixing_report(read_table(spark, folder, "documents"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight by likeness to the benchmark's words, and the ranks of those drawn."""
    return resampling.ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
