"""Rounds: numbering, halves, outcomes, streaks and which round a record falls in.

Rounds have no id in the event log; a round is the position of its
``round_end`` record in the demo, by tick then seq with null ticks last.
Numbering and streak detection use the bucketed helpers of ``ordering`` so a
demo with a very long history is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.functions import side_label
from matchlake.operators.events import match_start_ticks, typed_events
from matchlake.operators.ordering import number_rows, tick_bucket


def round_records(events: DataFrame) -> DataFrame:
    return typed_events(events, schemas.ROUND_END_EVENT, ["winner", "reason", "message"])


def numbered_rounds(events: DataFrame, half_length: int = schemas.HALF_LENGTH) -> DataFrame:
    """Every round_end record with ``round_no`` (1, 2, ...) and ``half``.

    No warm-up or restart filter: all rounds after ``half_length`` belong to
    the second half, overtime included.
    """
    rounds = number_rows(round_records(events), ["demo_name"], tick_bucket(),
                         [F.col("tick").asc_nulls_last(), F.col("seq").asc()], "round_no")
    return rounds.withColumn(
        "half", F.when(F.col("round_no") <= half_length, "first").otherwise("second"))


def round_outcomes(events: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """One row per round with its half and whether it ends after the match start."""
    starts = match_start_ticks(events) if starts is None else starts
    rounds = numbered_rounds(events).join(starts.select("demo_name", "start_tick"), "demo_name", "left")
    return rounds.select(
        "demo_name", "round_no", "seq", "tick", "winner", "reason", "message", "half",
        F.coalesce(F.col("tick") > F.col("start_tick"), F.lit(False)).alias("live"))


def half_scores(events: DataFrame) -> DataFrame:
    """Rounds won per half by each winner code, with the starting side credited.

    Grouping comes before labelling, so each unknown code keeps its own row
    with a null label.
    """
    won = numbered_rounds(events).where(F.col("winner").isNotNull())
    counts = won.groupBy("demo_name", "half", "winner").agg(F.count(F.lit(1)).alias("rounds"))
    return counts.select("demo_name", "half", "winner",
                         side_label("winner", "half").alias("winner_starting_side"), "rounds")


def live_rounds(outcomes: DataFrame) -> DataFrame:
    return outcomes.where("live")


def round_spans(rounds: DataFrame, starts: DataFrame,
                bits: int = schemas.TICK_BUCKET_BITS) -> DataFrame:
    """Tick interval (lo, hi] of each round, cut at the start tick, one row per tick bucket.

    Round k spans ticks above round k-1's end tick (any tick for round 1) up
    to its own end tick. Only live ticks (above the start tick) are kept, so
    the first round's open lower end becomes the start tick. Each span is
    listed once per ``tick >> bits`` bucket it touches, so assigning records
    becomes an equi-join on (demo_name, bucket) plus a range check.
    """
    ends = rounds.where(F.col("tick").isNotNull()).select("demo_name", "round_no", "tick")
    prev = ends.select("demo_name", (F.col("round_no") + 1).alias("round_no"),
                       F.col("tick").alias("prev_tick"))
    spans = (ends.join(prev, ["demo_name", "round_no"], "left")
             .join(starts.select("demo_name", "start_tick"), "demo_name")
             .select("demo_name", "round_no",
                     F.greatest(F.coalesce("prev_tick", "start_tick"), F.col("start_tick")).alias("lo"),
                     F.col("tick").alias("hi"))
             .where(F.col("hi") > F.col("lo")))
    return spans.withColumn(
        "_b", F.explode(F.sequence(F.shiftright(F.col("lo").cast("long"), bits),
                                   F.shiftright(F.col("hi").cast("long"), bits))))


def live_round_spans(outcomes: DataFrame, bits: int = schemas.TICK_BUCKET_BITS) -> DataFrame:
    """As ``round_spans``, for the live rounds only and whole: with their ticks before the match start.

    Players can spawn into the first live round before the start marker.
    """
    prev = outcomes.select("demo_name", (F.col("round_no") + 1).alias("round_no"), F.col("tick").alias("prev_tick"))
    spans = outcomes.where("live").join(prev, ["demo_name", "round_no"], "left").select(
        "demo_name", "round_no", F.coalesce("prev_tick", F.lit(-1 << bits)).alias("lo"), F.col("tick").alias("hi")).where("hi > lo")
    return spans.withColumn("_b", F.explode(F.sequence(F.shiftright(F.col("lo").cast("long"), bits), F.shiftright(F.col("hi").cast("long"), bits))))


def assign_rounds(records: DataFrame, spans: DataFrame,
                  bits: int = schemas.TICK_BUCKET_BITS) -> DataFrame:
    """Adds ``round_no`` to records that fall inside one of ``spans``; others drop out."""
    keyed = records.withColumn("_b", F.shiftright(F.col("tick").cast("long"), bits))
    s = spans.select("demo_name", "_b", "round_no", F.col("lo").alias("_lo"), F.col("hi").alias("_hi"))
    return (keyed.join(s, ["demo_name", "_b"])
            .where((F.col("tick") > F.col("_lo")) & (F.col("tick") <= F.col("_hi")))
            .drop("_b", "_lo", "_hi"))


def round_win_streaks(events: DataFrame) -> DataFrame:
    """Maximal runs of consecutive rounds won by the same (non-null) winner code.

    A round starts a streak when the previous round had another or no winner,
    and ends one when the next round does. The i-th start and the i-th end of
    a demo belong to the same streak, so both are numbered and joined; no
    window spans a whole demo.
    """
    rounds = numbered_rounds(events).select("demo_name", "round_no", "winner")
    prev = rounds.select("demo_name", (F.col("round_no") + 1).alias("round_no"),
                         F.col("winner").alias("prev_winner"))
    nxt = rounds.select("demo_name", (F.col("round_no") - 1).alias("round_no"),
                        F.col("winner").alias("next_winner"))
    marked = (rounds.where(F.col("winner").isNotNull())
              .join(prev, ["demo_name", "round_no"], "left")
              .join(nxt, ["demo_name", "round_no"], "left"))
    starts = marked.where(~F.col("prev_winner").eqNullSafe(F.col("winner"))).select(
        "demo_name", F.col("round_no").alias("first_round"), "winner")
    ends = marked.where(~F.col("next_winner").eqNullSafe(F.col("winner"))).select(
        "demo_name", F.col("round_no").alias("last_round"))
    bucket = F.shiftright(F.col("first_round").cast("long"), 12)
    starts_n = number_rows(starts, ["demo_name"], bucket, [F.col("first_round")], "k")
    ends_n = number_rows(ends, ["demo_name"], F.shiftright(F.col("last_round").cast("long"), 12),
                         [F.col("last_round")], "k")
    return (starts_n.join(ends_n, ["demo_name", "k"])
            .select("demo_name", "first_round", "last_round", "winner",
                    (F.col("last_round") - F.col("first_round") + 1).cast("int").alias("rounds")))
