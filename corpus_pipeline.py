"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, is written as
Parquet in the session's shared folder and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.decontamination import without_benchmark_documents
from matchlake.llm.lines import without_repeated_lines
from matchlake.llm.packing import pack_documents
from matchlake.llm.similarity import one_per_component
from matchlake.llm.storage import saved
from matchlake.llm.toxicity import fit_toxicity, toxicity_scores
from matchlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, learned from all labels, does not reject."""
    toxic = toxicity_scores(docs, fit_toxicity(docs, read_table(spark, folder, "labels"))).where("score >= 0.5").select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without later copies of line runs; those left without any line go."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    left = without_repeated_lines(docs.select("doc_id", "text", F.struct(*others).alias("others"))).where("_removed = 0 or _removed < _lines")
    n_chars = F.when(F.col("_removed") > 0, F.length("text")).otherwise(F.col("others.n_chars")).cast(dict(docs.dtypes)["n_chars"])
    columns = {c: F.col(f"others.`{c}`") for c in others} | {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": n_chars}
    return left.select(*(columns[c].alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its 5-word shingles."""
    return one_per_component(docs).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return without_benchmark_documents(docs, read_table(spark, folder, "benchmark")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's place in training sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
