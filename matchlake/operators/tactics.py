"""Round-level tactics: which side each player is on in a round, trades and clutches.

The roster's side label is one value per match, but players swap sides at
half-time; the spawn record a player gets at the start of every round
carries the side actually played (``teamnum``: 2 = T, 3 = CT). Everything
here is grouped by (match, round), so the largest group is one round of one
match, however long the match runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.operators import events, rounds

DEFAULT_TICK_RATE = 64


def tick_rates(headers: DataFrame, default: int = DEFAULT_TICK_RATE) -> DataFrame:
    """Ticks per second per demo from the header (playback ticks / playback seconds)."""
    h = headers.dropDuplicates(["demo_name"])
    ok = (F.col("playback_time") > 0) & (F.col("playback_ticks") > 0)
    return h.select("demo_name", F.when(ok, F.round(F.col("playback_ticks") / F.col("playback_time")))
                    .otherwise(F.lit(default)).cast("int").alias("tick_rate"))


def player_key(steamid: str, name: str) -> Column:
    """Player identity within a round: the steamid, or the name for bots (steamid 0)."""
    sid = F.col(steamid)
    return F.when(sid != schemas.NOBODY, sid.cast("string")).otherwise(
        F.concat(F.lit("bot:"), F.coalesce(F.col(name), F.lit(""))))


def live_round_spans(ge: DataFrame, starts: DataFrame) -> DataFrame:
    return rounds.live_round_spans(rounds.round_outcomes(ge, starts))


def round_spawns(ge: DataFrame, spans: DataFrame) -> DataFrame:
    """(demo_name, round_no, who, steamid, side, spawn_tick, spawn_seq): each player's last spawn in each round."""
    spawns = events.typed_events(ge, "player_spawn", ["player_steamid", "player_name", "teamnum"]).where(
        F.col("teamnum").isin(schemas.SIDE_T, schemas.SIDE_CT) & F.col("player_steamid").isNotNull())
    last = rounds.assign_rounds(spawns, spans).groupBy(
        "demo_name", "round_no", player_key("player_steamid", "player_name").alias("who")).agg(
        F.max(F.struct("tick", "seq", "teamnum", "player_steamid")).alias("s"))
    return last.select("demo_name", "round_no", "who", F.col("s.player_steamid").alias("steamid"), F.col("s.teamnum").alias("side"),
                       F.col("s.tick").alias("spawn_tick"), F.col("s.seq").alias("spawn_seq"))


def round_sides(ge: DataFrame, spans: DataFrame) -> DataFrame:
    """(demo_name, round_no, who, steamid, side): the side of the player's last spawn in the round."""
    return round_spawns(ge, spans).drop("spawn_tick", "spawn_seq")


def sided_round_kills(ge: DataFrame, starts: DataFrame, spans: DataFrame, sides: DataFrame) -> DataFrame:
    """Live kills inside rounds with both players' sides in that round."""
    kills = events.typed_events(ge, schemas.DEATH_EVENT, ["attacker_steamid", "attacker_name", "player_steamid",
                                                          "player_name", "assister", "headshot", "weapon"])
    kills = rounds.assign_rounds(events.after_start(kills, starts), spans)
    kills = kills.withColumn("a_who", F.when(F.col("attacker_steamid").isNotNull(),
                                             player_key("attacker_steamid", "attacker_name")))
    kills = kills.withColumn("v_who", F.when(F.col("player_steamid").isNotNull(),
                                             player_key("player_steamid", "player_name")))
    a = sides.select("demo_name", "round_no", F.col("who").alias("a_who"), F.col("side").alias("a_side"))
    v = sides.select("demo_name", "round_no", F.col("who").alias("v_who"), F.col("side").alias("v_side"))
    return (kills.join(a, ["demo_name", "round_no", "a_who"], "left")
            .join(v, ["demo_name", "round_no", "v_who"], "left"))


def trades(kills: DataFrame, rates: DataFrame, window_seconds: float = 5.0) -> DataFrame:
    """Pairs (kill, avenging kill): the killer of a player is killed by an enemy within the window.

    ``kills`` are sided round kills. A kill of victim V by attacker A is traded
    when, in the same round, A dies to a player of V's side at most
    ``window_seconds`` later. The join key is (match, round, A), so a group
    holds one player's kills and deaths in one round.
    """
    enemy = kills.where(F.col("a_side").isNotNull() & F.col("v_side").isNotNull()
                        & (F.col("a_side") != F.col("v_side")) & (F.col("a_who") != F.col("v_who")))
    first = enemy.select("demo_name", "round_no", F.col("a_who").alias("killer"), F.col("seq").alias("k_seq"),
                         F.col("tick").alias("k_tick"), F.col("player_steamid").alias("victim_steamid"),
                         F.col("v_who").alias("victim"))
    avenge = enemy.select("demo_name", "round_no", F.col("v_who").alias("killer"), F.col("seq").alias("t_seq"),
                          F.col("tick").alias("t_tick"), F.col("attacker_steamid").alias("avenger_steamid"),
                          F.col("a_who").alias("avenger"))
    pairs = first.join(avenge, ["demo_name", "round_no", "killer"]).join(
        rates.select("demo_name", "tick_rate"), "demo_name", "left")
    window = F.ceil(F.lit(window_seconds) * F.coalesce("tick_rate", F.lit(DEFAULT_TICK_RATE)))
    return pairs.where((F.col("t_tick") > F.col("k_tick")) & (F.col("t_tick") <= F.col("k_tick") + window)
                       & (F.col("avenger") != F.col("victim")))


def trade_summary(pairs: DataFrame) -> DataFrame:
    """Per match and player: kills that avenged a teammate, and own deaths that were avenged."""
    done = pairs.select("demo_name", F.col("avenger_steamid").alias("steamid"), "avenger",
                        F.col("t_seq").alias("seq")).distinct().groupBy("demo_name", "steamid").agg(
        F.count(F.lit(1)).alias("trade_kills"))
    got = pairs.select("demo_name", F.col("victim_steamid").alias("steamid"), "victim",
                       F.col("k_seq").alias("seq")).distinct().groupBy("demo_name", "steamid").agg(
        F.count(F.lit(1)).alias("traded_deaths"))
    out = done.join(got, ["demo_name", "steamid"], "full")
    return out.select("demo_name", "steamid", F.coalesce("trade_kills", F.lit(0)).alias("trade_kills"),
                      F.coalesce("traded_deaths", F.lit(0)).alias("traded_deaths"))


def clutches(kills: DataFrame, sides: DataFrame, outcomes: DataFrame, min_opponents: int = 2) -> DataFrame:
    """Rounds won by the last surviving player of a side that had ``min_opponents`` or more left.

    Alive counts come from the spawns of the round minus the deaths so far, in
    kill order, and begin with the spawns alone; the window holds the kills of
    one round. A side whose last player died as well has no row.
    """
    size = sides.groupBy("demo_name", "round_no").agg(
        F.count_if(F.col("side") == schemas.SIDE_T).alias("n_t"),
        F.count_if(F.col("side") == schemas.SIDE_CT).alias("n_ct"))
    deaths = kills.where(F.col("v_side").isNotNull())
    w = (Window.partitionBy("demo_name", "round_no").orderBy("tick", "seq")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = deaths.join(size, ["demo_name", "round_no"]).select(
        "demo_name", "round_no", "tick", "seq",
        (F.col("n_t") - F.sum(F.when(F.col("v_side") == schemas.SIDE_T, 1).otherwise(0)).over(w)).alias("alive_t"),
        (F.col("n_ct") - F.sum(F.when(F.col("v_side") == schemas.SIDE_CT, 1).otherwise(0)).over(w)).alias("alive_ct"))
    opening = size.select("demo_name", "round_no", F.lit(-1).alias("tick"), F.lit(-1).cast("long").alias("seq"),
                          F.col("n_t").alias("alive_t"), F.col("n_ct").alias("alive_ct"))
    moments = running.unionByName(opening).select(
        "demo_name", "round_no", "tick", "seq",
        F.explode(F.array(
            F.struct(F.lit(schemas.SIDE_T).alias("side"), F.col("alive_t").alias("own"), F.col("alive_ct").alias("opp")),
            F.struct(F.lit(schemas.SIDE_CT).alias("side"), F.col("alive_ct").alias("own"),
                     F.col("alive_t").alias("opp")))).alias("m"))
    alone = moments.where((F.col("m.own") == 1) & (F.col("m.opp") >= min_opponents)).groupBy(
        "demo_name", "round_no", F.col("m.side").alias("side")).agg(
        F.min(F.struct("tick", "seq", F.col("m.opp").alias("opp"))).alias("at"))
    won = outcomes.where("live").select("demo_name", "round_no", F.col("winner").alias("side"))
    clutch = alone.join(won, ["demo_name", "round_no", "side"])
    died = deaths.select("demo_name", "round_no", F.col("v_who").alias("who"))
    survivors = sides.join(died, ["demo_name", "round_no", "who"], "left_anti")
    return clutch.join(survivors, ["demo_name", "round_no", "side"]).select(
        "demo_name", "round_no", "steamid", "side", F.col("at.opp").alias("opponents"))


def round_features(ge: DataFrame, headers: DataFrame, early_seconds: float = 30.0) -> DataFrame:
    """Per live round with a T or CT winner: what happened early, and who won.

    The round begins at its freeze-end record (else where its span begins);
    "early" is the first ``early_seconds`` after that at the demo's tick rate.
    Features compare the T side (2) with the CT side (3): opening kill side,
    capped damage, detonated utility, and whether the bomb was planted, all of them early.
    """
    starts = events.match_start_ticks(ge)
    spans = rounds.round_spans(rounds.numbered_rounds(ge), starts)
    sides = round_sides(ge, live_round_spans(ge, starts))
    kills = sided_round_kills(ge, starts, spans, sides)
    rates = tick_rates(headers)
    freeze_rows = ge.where(F.col("event_name") == "round_freeze_end").select("demo_name", "seq", "tick").distinct()
    freeze = (rounds.assign_rounds(events.after_start(freeze_rows, starts), spans)
              .groupBy("demo_name", "round_no").agg(F.min("tick").alias("freeze_end")))
    begin = (spans.groupBy("demo_name", "round_no").agg(F.min("lo").alias("lo"))
             .join(freeze, ["demo_name", "round_no"], "left")
             .join(rates, "demo_name", "left")
             .select("demo_name", "round_no",
                     F.coalesce("freeze_end", "lo").alias("begin"),
                     (F.coalesce("freeze_end", "lo") + F.ceil(F.lit(early_seconds) * F.coalesce(
                         "tick_rate", F.lit(DEFAULT_TICK_RATE)))).alias("early_end")))
    early = lambda records: records.join(begin, ["demo_name", "round_no"]).where(F.col("tick") <= F.col("early_end"))
    opening = (early(kills).where(F.col("a_side").isNotNull()).groupBy("demo_name", "round_no")
               .agg(F.min(F.struct("tick", "seq", "a_side")).alias("o"))
               .select("demo_name", "round_no",
                       F.when(F.col("o.a_side") == schemas.SIDE_T, 1.0).otherwise(0.0).alias("opening_t")))
    hurts = rounds.assign_rounds(events.live_hurts(ge, starts), spans)
    a_side = sides.select("demo_name", "round_no", F.col("steamid").alias("attacker_steamid"), "side")
    dmg = (early(hurts).where(F.col("attacker_steamid") != schemas.NOBODY)
           .join(a_side, ["demo_name", "round_no", "attacker_steamid"])
           .groupBy("demo_name", "round_no")
           .agg(F.sum(F.when(F.col("side") == schemas.SIDE_T, 1).otherwise(-1)
                      * F.coalesce(F.least(F.col("dmg_health"), F.lit(schemas.DAMAGE_CAP)), F.lit(0)))
                .cast("double").alias("early_damage_diff")))
    nades = rounds.assign_rounds(events.after_start(events.typed_records(
        ge, ["flashbang_detonate", "hegrenade_detonate", "smokegrenade_detonate", "decoy_detonate",
             "inferno_startburn"], "flashbang_detonate", ["player_steamid"]), starts), spans)
    util = (early(nades).join(a_side.withColumnRenamed("attacker_steamid", "player_steamid"),
                              ["demo_name", "round_no", "player_steamid"])
            .groupBy("demo_name", "round_no")
            .agg(F.sum(F.when(F.col("side") == schemas.SIDE_T, 1.0).otherwise(-1.0)).alias("early_utility_diff")))
    plants = rounds.assign_rounds(events.after_start(
        events.typed_records(ge, ["bomb_planted"], "bomb_planted", ["site"]), starts), spans)
    planted = early(plants).select("demo_name", "round_no").distinct().withColumn("bomb_planted", F.lit(1.0))
    outcome = rounds.round_outcomes(ge, starts).where(
        F.col("live") & F.col("winner").isin(schemas.SIDE_T, schemas.SIDE_CT))
    key = ["demo_name", "round_no"]
    return (outcome.select(*key, F.when(F.col("winner") == schemas.SIDE_T, 1.0).otherwise(0.0).alias("t_won"))
            .join(opening, key, "left").join(dmg, key, "left").join(util, key, "left").join(planted, key, "left")
            .select(*key, "t_won", F.coalesce("opening_t", F.lit(0.5)).alias("opening_t"),
                    F.coalesce("early_damage_diff", F.lit(0.0)).alias("early_damage_diff"),
                    F.coalesce("early_utility_diff", F.lit(0.0)).alias("early_utility_diff"),
                    F.coalesce("bomb_planted", F.lit(0.0)).alias("bomb_planted")))
