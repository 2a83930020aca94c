"""Removal of repeated runs of lines, with DataFrame functions only.

A suffix array over each document's sequence of lines, built by prefix doubling:
lines get ranks in sorted order, then every position is ranked by its own rank
and the rank one depth further on, so the compared depth doubles each round.
Positions whose prefix is unique leave the array at once; the rounds end when
none are left. Positions of equal rank at a depth form an interval whose longest
common prefix is at least that deep: copies of one run of lines. In every
interval the first position, by document id and line number, is the source.

Later copies are deleted. Copies that touch or overlap merge into maximal runs.

Defined results: lines are compared exactly; only runs of ``min_lines`` or more
and single lines of ``min_words`` or more are removed, so short lines that recur in
clean text stay; words are parted by white space, and each Thai, Lao, Burmese, Khmer,
Japanese or Chinese character counts as one; runs repeated within one document count
too; a null text has no lines and stays null; rows without an id are kept as they
are; rows of equal id are taken for one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.session import shared_dir

# Characters of scripts without spaces between words.
_UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\x{20000}-\x{3ffff}"


def _has_words(column: str, n: int) -> Column:
    """Whether a text has ``n`` words; reads no further than the last of them."""
    pattern = rf"\A(?:\s*+(?:[^\s{_UNSPACED}]++|[{_UNSPACED}])){{{n}}}"
    return (F.octet_length(column) >= 2 * n - 1) & F.col(column).rlike(pattern)


def _ranked(rows: DataFrame, keys: list[str], *others: str) -> DataFrame:
    """Positions whose ``keys`` occur more than once, with the rank and first position of those keys."""
    shared = rows.groupBy(*keys).agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "line")).alias("source")).where("n > 1")
    ranks = shared.orderBy(*keys).select(*keys, "source", F.monotonically_increasing_id().alias("new_rank"))
    return rows.join(ranks, keys).select("doc_id", "line", F.col("new_rank").alias("rank"), "source", *others).checkpoint()


def repeated_runs(docs: DataFrame, min_lines: int = 2, min_words: int = 50) -> DataFrame:
    """Maximal runs of repeated lines: ``doc_id, start, stop, source``.

    Lines count from 0, ``stop`` is exclusive; ``source`` is the document and
    line where the longest copy that begins the run was first seen.
    """
    shared_dir(docs.sparkSession)
    lines = docs.where("doc_id is not null and text is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    hashed = lines.select("doc_id", "line", F.xxhash64("content").alias("a"), F.xxhash64(F.lit(1), "content").alias("b"), _has_words("content", min_words).alias("long"))
    level, depth, copies = _ranked(hashed, ["a", "b"], "long"), 1, None
    while not level.isEmpty():
        if depth == 1 or depth >= min_lines:
            counted = level if depth >= min_lines else level.where("long")
            later = counted.where(F.struct("doc_id", "line") > F.col("source")).select("doc_id", "line", F.lit(depth).alias("depth"), "source")
            copies = later if copies is None else copies.unionByName(later)
        step = depth if depth >= min_lines else min(depth, min_lines - depth)
        ahead = Window.partitionBy("doc_id").orderBy("line").rangeBetween(step, step)
        following = level.select("doc_id", "line", "rank", F.max("rank").over(ahead).alias("next")).where("next is not null")
        level, depth = _ranked(following, ["rank", "next"]), depth + step
    if copies is None:
        copies = level.select("doc_id", "line", F.lit(depth).alias("depth"), "source")

    deepest = copies.groupBy("doc_id", "line").agg(F.max(F.struct("depth", "source")).alias("copy")).select("doc_id", "line", "copy.*")
    before = Window.partitionBy("doc_id").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("doc_id").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    reach = F.coalesce(F.max(F.col("line") + F.col("depth")).over(before), F.lit(-1))
    return (deepest.withColumn("begins", (F.col("line") > reach).cast("int")).withColumn("run", F.sum("begins").over(so_far))
            .groupBy("doc_id", "run").agg(F.min("line").alias("start"), F.max(F.col("line") + F.col("depth")).alias("stop"), F.min_by("source", "line").alias("source"))
            .drop("run"))


def without_repeated_lines(docs: DataFrame, min_lines: int = 2, min_words: int = 50) -> DataFrame:
    """``docs`` with later copies of line runs deleted from ``text``.

    Adds ``_lines`` and ``_removed``, the numbers of lines before and of lines
    deleted, in place of columns of these names. Other columns stay as they are.
    """
    previous = F.coalesce(F.lag("stop").over(Window.partitionBy("doc_id").orderBy("start")), F.lit(0))
    runs = repeated_runs(docs, min_lines, min_words).withColumn("kept", F.col("start") - previous)
    # One letter per line up to the last removed one: k to keep, r to remove.
    letters = F.array_join(F.transform("runs", lambda r: F.concat(
        F.repeat(F.lit("k"), r["kept"]), F.repeat(F.lit("r"), r["stop"] - r["start"]))), "")
    marks = runs.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "stop", "kept"))).alias("runs")).select(
        "doc_id", letters.cast("binary").alias("letters"), F.aggregate("runs", F.lit(0), lambda n, r: n + r["stop"] - r["start"]).alias("gone"))
    # The marks grow with the corpus, so they are joined by sorting at any size.
    joined = docs.alias("docs").join(marks.alias("marks").hint("merge"), F.col("docs.doc_id") == F.col("marks.doc_id"), "left")
    text, lines = F.col("docs.text"), F.split("docs.text", "\n")
    kept = F.array_join(F.filter(lines, lambda _, i: F.substring(F.col("marks.letters"), i + 1, F.lit(1)) != F.lit(b"r")), "\n")
    columns = {c: F.col(f"docs.`{c}`") for c in docs.columns if c.lower() not in ("_lines", "_removed")}
    columns["text"] = F.when(F.col("marks.doc_id").isNull(), text).otherwise(kept)
    return joined.select(*(column.alias(c) for c, column in columns.items()), F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("_lines"),
                         F.coalesce("marks.gone", F.lit(0)).cast("long").alias("_removed"))


def line_report(docs: DataFrame) -> DataFrame:
    """Lines removed from every document, with a digest of the text that is left."""
    return without_repeated_lines(docs.select("doc_id", "text")).select(
        "doc_id", F.col("_lines").alias("n_lines"), F.col("_removed").alias("n_removed"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
