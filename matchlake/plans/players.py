"""Jobs about what players did round by round, who won, and what late records change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.operators import combat, events, player_rounds as pr, rounds, tactics
from matchlake.plans import analytics
from matchlake.session import shared_dir
from matchlake.sources.tables import load_tables

KEY = ["demo_name", "steamid"]
COUNTS = ["kill_teammates", "headshot_kills", "kills", "death", "headshot_deaths", "assist"]


def player_rounds(spark: SparkSession, root: str) -> DataFrame:
    """One row per player and live round: side, result, kills, damage and survival."""
    return pr.player_rounds(load_tables(spark, root).game_events)


def match_results(spark: SparkSession, root: str) -> DataFrame:
    """Rounds won by each team per match, through side changes and overtime, and the winner."""
    t = load_tables(spark, root)
    starts = events.match_start_ticks(t.game_events)
    return pr.match_results(pr.player_rounds(t.game_events, starts), rounds.round_outcomes(t.game_events, starts), t.players)


def advanced_scoreboard(spark: SparkSession, root: str) -> DataFrame:
    """Per match and player: damage per round, share of rounds contributed to, openings, trades, multi-kills, clutches."""
    t = load_tables(spark, root)
    ge = t.game_events
    shared_dir(spark)
    starts = events.match_start_ticks(ge)
    spans = tactics.live_round_spans(ge, starts)
    sides = tactics.round_sides(ge, spans)
    # Both are read several times below.
    kills = tactics.sided_round_kills(ge, starts, spans, sides).checkpoint()
    played = pr.player_rounds(ge, starts).checkpoint()
    trades = tactics.trades(kills, tactics.tick_rates(t.match_headers))
    base = pr.contributed_rounds(played, kills, trades, t.players).groupBy(*KEY).agg(
        F.count("*").alias("rounds"), F.avg("damage").alias("damage_per_round"), F.avg(F.col("contributed").cast("int")).alias("kast"))

    first = kills.groupBy("demo_name", "round_no").agg(F.min(F.struct("tick", "seq", "attacker_steamid", "player_steamid", "a_side", "v_side")).alias("k")).select("demo_name", "round_no", "k.*")
    opened = first.where(~F.col("player_steamid").eqNullSafe(F.col("attacker_steamid")) & ~F.coalesce(F.col("a_side") == F.col("v_side"), F.lit(False)))
    multi = analytics.round_multi_kills(spark, root).withColumnRenamed("attacker_steamid", "steamid").join(played.select(*pr.KEY), pr.KEY, "left_semi")
    clutches = tactics.clutches(kills, sides, rounds.round_outcomes(ge, starts))
    out = base
    for name, found in (("opening_kills", opened.withColumnRenamed("attacker_steamid", "steamid").groupBy(*KEY).agg(F.count("*").alias("n"))),
                        ("trade_kills", tactics.trade_summary(trades).select(*KEY, F.col("trade_kills").alias("n"))),
                        ("multi_kills", multi.groupBy(*KEY).agg(F.count("*").alias("n"))),
                        ("clutches", clutches.groupBy(*KEY).agg(F.count("*").alias("n")))):
        out = out.join(found, KEY, "left").withColumn(name, F.coalesce("n", F.lit(0)).cast("long")).drop("n")
    return out


def win_probability_added(spark: SparkSession, root: str) -> DataFrame:
    """How much each player's kills and deaths changed their side's chance to win the round, per match."""
    ge = load_tables(spark, root).game_events
    shared_dir(spark)
    starts = events.match_start_ticks(ge)
    spans = tactics.live_round_spans(ge, starts)
    sides = tactics.round_sides(ge, spans)
    states = pr.round_states(sides, tactics.sided_round_kills(ge, starts, spans, sides), rounds.round_outcomes(ge, starts)).checkpoint()
    return pr.win_probability_added(states, sides.where(F.col("steamid") != schemas.NOBODY))


def late_report_corrections(spark: SparkSession, root: str, lateness: str = "24 hours") -> DataFrame:
    """Scoreboard lines that differ from those of the records that had arrived ``lateness`` after a demo's first."""
    t = load_tables(spark, root)
    ge = t.game_events
    first = ge.groupBy("demo_name").agg(F.min("ingested_at").alias("first_ingested"))
    in_time = ge.join(first, "demo_name").where(F.col("ingested_at") <= F.col("first_ingested") + F.expr(f"INTERVAL {lateness}")).drop("first_ingested")

    def lines(records: DataFrame, prefix: str) -> DataFrame:
        starts = events.match_start_ticks(records)
        board = combat.scoreboard(events.live_deaths(records, starts, events.SCORED_FIELDS), t.players, starts)
        return board.select(*KEY, *[F.col(c).alias(f"{prefix}_{c}") for c in COUNTS])

    both = lines(ge, "new").join(lines(in_time, "old").withColumn("was_reported", F.lit(True)), KEY, "left")
    same = F.col("was_reported")
    for c in COUNTS:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    both = both.withColumn("was_reported", F.coalesce("was_reported", F.lit(False)))
    return both.where(~same).select(*KEY, "was_reported", *[f"{age}_{c}" for c in COUNTS for age in ("old", "new")])
