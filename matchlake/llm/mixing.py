"""Mixing sources to target sizes by systematic sampling.

Every source gets a target: its weighted share of the mix, but at most ``most``
times its own words; what a source can't give is shared out again by weight.
A document's expected number of copies is its source's target over its source's
size. The documents of a source are put in order, their expected copies are summed
up from the first on, one random offset is added, and a document is taken once for
each whole number that its part of the sum crosses. So each is taken at most one
time more or less than expected, and the copies of any stretch of documents are
right to within one.

Documents are ordered by size: what one stretch takes too much or too little is then
made up by documents of about the same size, and the words taken differ from the
target by no more than the largest document.

Defined results: a null text has no words; null is a source of its own, the last;
sources without words have target 0 and give nothing; without any words the mix is
empty; repeated rows are documents of their own; rows without an id take part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.ordering import numbered
from matchlake.llm.storage import saved

# Expected copies are summed as whole multiples of 2**-UNIT_BITS: sums of any length are exact.
UNIT_BITS = 24


def word_count(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_sizes(sized: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``source, source_size, weight``: words of each source, with ``weights`` dealt to the sources in turn."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = numbered(sizes, [F.col("source").asc_nulls_last()], "turn")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("turn") % len(weights) + 1).cast("int"))
    return turn.select("source", "source_size", weight.alias("weight"))


def with_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Adds ``target``: ``share`` times all words, dealt by weight, and at most ``most`` times a source's own.

    Sources that reach their limit are set aside, and the others share what is left
    by weight, until no further source reaches its limit.
    """
    sources = saved(sources.where("source_size > 0").withColumn("limit", F.col("source_size") * F.lit(float(most))), "source-sizes")
    total, all_limits = sources.agg(F.sum("source_size"), F.sum("limit")).first()
    wanted, per_weight, full = min(share * (total or 0), all_limits or 0), 0.0, -1
    while True:
        reached = F.col("limit") <= F.col("weight") * F.lit(per_weight)
        taken, open_weight, n = sources.agg(F.sum(F.when(reached, F.col("limit"))), F.sum(F.when(~reached, F.col("weight"))), F.count_if(reached)).first()
        if n == full or not open_weight:
            break
        full, per_weight = n, (wanted - (taken or 0)) / open_weight
    return sources.withColumn("target", F.least("limit", F.col("weight") * F.lit(per_weight))).drop("limit")


def sampled_copies(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """``sized`` with ``source_size``, ``target`` and ``copies``, how often the mix takes each row.

    ``sized`` holds ``doc_id, source, size`` and whatever is to be carried along.
    """
    sized = saved(sized, "sized-documents")
    sources = source_sizes(sized, weights)
    targets = with_targets(sources, share, most).select("source", "target")
    same = F.col("_from").eqNullSafe(F.col("source"))
    sources = sources.join(targets.withColumnRenamed("source", "_from"), same, "left").select(
        F.col("source").alias("_from"), "source_size", F.coalesce("target", F.lit(0.0)).alias("target"))
    placed = numbered(sized, [F.col("source").asc_nulls_last(), F.col("size").desc(), F.col("doc_id")], "_place")
    firsts = placed.groupBy(F.col("source").alias("_from")).agg(F.min("_place").alias("_first"))
    sources = saved(sources.join(firsts.withColumnRenamed("_from", "source"), same).drop("source"), "source-targets")

    unit = 1 << UNIT_BITS
    expected = F.when(F.col("target") > 0, F.round(F.col("target") / F.col("source_size") * unit)).otherwise(0).cast("long")
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(unit))
    before = (F.col("_place") - F.col("_first")) * F.col("_expected") + offset
    copies = F.shiftright(before + F.col("_expected"), UNIT_BITS) - F.shiftright(before, UNIT_BITS)
    return (placed.join(sources, same).withColumn("_expected", expected).withColumn("copies", copies)
            .select(*sized.columns, "source_size", "target", "copies"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is taken, columns unchanged."""
    sized = docs.select("doc_id", "source", word_count("text").alias("size"), F.struct(*docs.columns).alias("row"))
    return sampled_copies(sized, weights, share, most, seed).where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mixing_report(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes of it."""
    sized = docs.select("doc_id", "source", word_count("text").alias("size"))
    return sampled_copies(sized).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
