"""Checks on the decoded inputs: repeats, late batches, coverage and roster conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.functions import file_name, seq_bits
from matchlake.sources.files import demo_files_only


def duplicate_records(events: DataFrame) -> DataFrame:
    """(demo_name, seq) keys delivered in two or more rows, and how many versions differ."""
    g = events.groupBy("demo_name", "seq").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct("event_name", "tick", F.sha2("attrs", 256))).alias("versions"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"))
    return g.where(F.col("copies") >= 2)


def late_batches(events: DataFrame, lateness: str = "24 hours") -> DataFrame:
    """Demos with rows ingested more than ``lateness`` after their first batch.

    The records of a batch are folded to one row per 64 neighbouring ``seq`` values,
    with a count and one bit per value, before anything is joined; the per-demo
    first arrival is one small row per demo.
    """
    per_time = events.select("demo_name", "ingested_at", *seq_bits("seq")).groupBy("demo_name", "block", "ingested_at").agg(
        F.count(F.lit(1)).alias("n"), F.bit_or("bit").alias("seqs"))
    firsts = events.groupBy("demo_name").agg(F.min("ingested_at").alias("first_ingested"),
                                             F.max("ingested_at").alias("last_ingested"))
    flagged = per_time.join(firsts, "demo_name").withColumn(
        "late", F.col("ingested_at") > F.col("first_ingested") + F.expr(f"INTERVAL {lateness}"))
    seqs = lambda when: F.coalesce(F.bit_or(F.when(when, F.col("seqs"))), F.lit(0))
    per_block = flagged.groupBy("demo_name", "block").agg(
        F.sum(F.when(F.col("late"), F.col("n")).otherwise(0)).alias("late_n"),
        F.bit_count(seqs(F.col("late")).bitwiseAND(F.bitwise_not(seqs(~F.col("late"))))).alias("late_seqs"),
        F.first("first_ingested").alias("first_ingested"),
        F.first("last_ingested").alias("last_ingested"))
    per_demo = per_block.groupBy("demo_name").agg(
        F.first("first_ingested").alias("first_ingested"),
        F.first("last_ingested").alias("last_ingested"),
        F.sum("late_n").alias("late_rows"),
        F.sum("late_seqs").alias("late_seqs"))
    return per_demo.where(F.col("late_rows") > 0).select(
        "demo_name", "first_ingested", "last_ingested", F.col("late_rows").cast("long"), "late_seqs")


_COVERAGE_FLAGS = ["has_file", "has_events", "has_roster", "has_header", "has_start"]


def _flagged(names: DataFrame, **flags) -> DataFrame:
    cols = [flags.get(c, F.lit(False)).alias(c) for c in _COVERAGE_FLAGS]
    return names.select("demo_name", *cols)


def demo_coverage(files: DataFrame, events: DataFrame, players: DataFrame,
                  headers: DataFrame) -> DataFrame:
    """Which inputs exist for every demo name seen anywhere.

    One union of (name, flags) rows and one grouping; no chain of outer joins.
    """
    start = (F.col("event_name") == schemas.MATCH_START_EVENT) & F.col("tick").isNotNull()
    ev = events.groupBy("demo_name").agg(F.bool_or(start).alias("_s"))
    on = F.lit(True)
    u = (_flagged(demo_files_only(files).select(file_name("path").alias("demo_name")), has_file=on)
         .unionByName(_flagged(ev, has_events=on, has_start=F.col("_s")))
         .unionByName(_flagged(players.select("demo_name").distinct(), has_roster=on))
         .unionByName(_flagged(headers.select("demo_name").distinct(), has_header=on)))
    return u.groupBy("demo_name").agg(*[F.bool_or(c).alias(c) for c in _COVERAGE_FLAGS])


def roster_conflicts(players: DataFrame) -> DataFrame:
    """Players (not bots) listed more than once in one roster."""
    g = (players.where(F.col("steamid") != schemas.NOBODY)
         .groupBy("demo_name", "steamid")
         .agg(F.count(F.lit(1)).alias("entries"),
              F.array_sort(F.collect_list("user_id")).alias("user_ids"),
              F.array_sort(F.collect_set("starting_side")).alias("sides"),
              F.array_sort(F.collect_set("name")).alias("names")))
    return g.where(F.col("entries") >= 2)
