"""One row per player and live round, and what follows from it: match winners, shares, worths.

A player's side is that of the last spawn in the round, so nothing here relies on
the roster's label, which names a team for the whole match. Everything is keyed by
(match, round, player), so one long-running match spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.functions import cap_hit
from matchlake.operators import combat, events, rounds, tactics

KEY = ["demo_name", "round_no", "steamid"]


def _opposed(records: DataFrame, players: DataFrame) -> DataFrame:
    """Records whose attacker has a side in the round, but for those on themselves or on their own side."""
    attacker = players.select(*KEY, "side")
    victim = players.select("demo_name", "round_no", F.col("steamid").alias("player_steamid"), F.col("side").alias("victim_side"))
    return (records.withColumnRenamed("attacker_steamid", "steamid").join(attacker, KEY)
            .join(victim, ["demo_name", "round_no", "player_steamid"], "left")
            .where(~F.col("steamid").eqNullSafe(F.col("player_steamid")) & ~F.col("side").eqNullSafe(F.col("victim_side"))))


def player_rounds(ge: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """Side, result, kills, damage and survival of every player in every live round.

    Kills and damage count against opponents and victims without a side. A death
    before the player's last spawn of the round is not final and does not count.
    """
    starts = events.match_start_ticks(ge) if starts is None else starts
    outcomes = rounds.round_outcomes(ge, starts).where("live").select("demo_name", "round_no", "winner")
    spans = tactics.live_round_spans(ge, starts)
    players = tactics.round_spawns(ge, spans).where(F.col("steamid") != schemas.NOBODY)

    kills = events.typed_events(ge, schemas.DEATH_EVENT, ["attacker_steamid", "player_steamid"])
    hurts = events.typed_events(ge, schemas.HURT_EVENT, ["attacker_steamid", "player_steamid", "dmg_health"])
    kills = rounds.assign_rounds(events.after_start(kills, starts), spans)
    hurts = rounds.assign_rounds(events.after_start(hurts, starts), spans)
    who = ["demo_name", "round_no", "attacker_steamid", "player_steamid"]
    done = _opposed(kills.select(*who, F.lit(1).alias("kill"), F.lit(None).cast("int").alias("damage"))
                    .unionByName(hurts.select(*who, F.lit(0).alias("kill"), cap_hit("dmg_health").alias("damage"))), players)
    totals = done.groupBy(*KEY).agg(F.sum("kill").alias("kills"), F.sum("damage").alias("damage"))
    last_death = kills.groupBy("demo_name", "round_no", F.col("player_steamid").alias("steamid")).agg(F.max(F.struct("tick", "seq")).alias("death"))

    decided = F.col("winner").isin(schemas.SIDE_T, schemas.SIDE_CT)
    return (players.join(outcomes, ["demo_name", "round_no"]).join(totals, KEY, "left").join(last_death, KEY, "left")
            .select(*KEY, "side", F.when(decided, F.col("winner") == F.col("side")).alias("won"),
                    F.coalesce("kills", F.lit(0)).cast("long").alias("kills"), F.coalesce("damage", F.lit(0)).cast("long").alias("damage"),
                    F.coalesce(F.col("death") > F.struct(F.col("spawn_tick").alias("tick"), F.col("spawn_seq").alias("seq")), F.lit(False)).alias("died")))


def match_results(played: DataFrame, outcomes: DataFrame, players: DataFrame) -> DataFrame:
    """Rounds won by each roster label per match, and the label that won the match.

    A label names the same players all match long. The label that most of a
    round's winners carry wins the round, whichever side they played.
    """
    labels = combat.player_sides(players).withColumnRenamed("side", "label").where(F.col("label").isin("CT", "T"))
    won = played.where("won").join(labels, ["demo_name", "steamid"]).groupBy("demo_name", "round_no").agg(
        F.count_if(F.col("label") == "CT").alias("ct"), F.count_if(F.col("label") == "T").alias("t"))
    counted = outcomes.where("live").select("demo_name", "round_no").join(won, ["demo_name", "round_no"], "left").groupBy("demo_name").agg(
        F.count_if(F.col("ct") > F.col("t")).alias("ct_team_rounds"), F.count_if(F.col("t") > F.col("ct")).alias("t_team_rounds"),
        F.count("*").alias("rounds"))
    ct, t = F.col("ct_team_rounds"), F.col("t_team_rounds")
    return counted.select("demo_name", ct, t, (F.col("rounds") - ct - t).alias("other_rounds"),
                          F.when(ct > t, "CT").when(t > ct, "T").when(ct > 0, "draw").alias("winner"))


def contributed_rounds(played: DataFrame, kills: DataFrame, trades: DataFrame, players: DataFrame) -> DataFrame:
    """``played`` with ``contributed``: the player killed, assisted, survived or was avenged in the round."""
    entries = combat.roster_entries(players).select("demo_name", F.col("user_id").alias("assister"), "steamid")
    assisted = kills.where(F.col("assister") != schemas.NOBODY).select("demo_name", "round_no", "assister").join(entries, ["demo_name", "assister"]).select(*KEY)
    avenged = trades.select("demo_name", "round_no", F.col("victim_steamid").alias("steamid"))
    helped = assisted.unionByName(avenged).distinct().withColumn("helped", F.lit(True))
    return played.join(helped, KEY, "left").withColumn("contributed", (F.col("kills") > 0) | ~F.col("died") | F.col("helped").isNotNull())


def round_states(sides: DataFrame, kills: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Players alive on both sides after every first death of a decided round, and before it.

    One row per death with the counts before (``ct, t``) and after it (``ct_after, t_after``),
    and one without a victim for the start of the round. The window holds one round.
    """
    size = sides.groupBy("demo_name", "round_no").agg(
        F.count_if(F.col("side") == schemas.SIDE_CT).alias("n_ct"), F.count_if(F.col("side") == schemas.SIDE_T).alias("n_t")).where("n_ct > 0 and n_t > 0")
    decided = outcomes.where(F.col("live") & F.col("winner").isin(schemas.SIDE_T, schemas.SIDE_CT)).select(
        "demo_name", "round_no", (F.col("winner") == schemas.SIDE_CT).cast("int").alias("ct_won")).join(size, ["demo_name", "round_no"])
    first = kills.where("v_side is not null").groupBy("demo_name", "round_no", "v_who").agg(
        F.min(F.struct("tick", "seq", "v_side", "a_side", "attacker_steamid", "player_steamid")).alias("d")).select("demo_name", "round_no", "d.*")
    so_far = Window.partitionBy("demo_name", "round_no").orderBy("tick", "seq").rowsBetween(Window.unboundedPreceding, 0)
    gone = lambda side: F.count_if(F.col("v_side") == side).over(so_far)
    ct, t = F.col("n_ct") - gone(schemas.SIDE_CT), F.col("n_t") - gone(schemas.SIDE_T)
    deaths = decided.join(first, ["demo_name", "round_no"]).withColumns({"ct_after": ct, "t_after": t}).withColumns({
        "ct": F.col("ct_after") + (F.col("v_side") == schemas.SIDE_CT).cast("int"), "t": F.col("t_after") + (F.col("v_side") == schemas.SIDE_T).cast("int")})
    return deaths.unionByName(decided.withColumns({"ct_after": F.col("n_ct"), "t_after": F.col("n_t")}), allowMissingColumns=True)


def win_probability_added(states: DataFrame, played: DataFrame) -> DataFrame:
    """Per match and player: chances to win that the player's kills added and own deaths lost.

    The worth of a state is the share of rounds that were ever in it and that side 3
    won; no state comes back within a round. There are as many states as pairs of team sizes.
    """
    worth = states.groupBy(F.col("ct_after").alias("a"), F.col("t_after").alias("b")).agg(F.avg("ct_won").alias("worth"))
    look = lambda name, ct, t: worth.select(F.col("a").alias(ct), F.col("b").alias(t), F.col("worth").alias(name))
    deaths = states.where("v_side is not null").join(look("before", "ct", "t"), ["ct", "t"]).join(look("after", "ct_after", "t_after"), ["ct_after", "t_after"])
    swing = F.when(F.col("v_side") == schemas.SIDE_CT, F.col("before") - F.col("after")).otherwise(F.col("after") - F.col("before"))
    # A suicide or a kill within the side costs the victim but earns nothing.
    earned = F.when(F.col("a_side") != F.col("v_side"), swing)
    swings = deaths.select("demo_name", F.inline(F.array(
        F.struct(F.col("attacker_steamid").alias("steamid"), earned.alias("added"), F.lit(None).cast("double").alias("lost")),
        F.struct(F.col("player_steamid").alias("steamid"), F.lit(None).cast("double").alias("added"), swing.alias("lost")))))
    totals = swings.groupBy("demo_name", "steamid").agg(F.sum("added").alias("added"), F.sum("lost").alias("lost"))
    listed = played.join(states.where("v_side is null").select("demo_name", "round_no"), ["demo_name", "round_no"], "left_semi").select("demo_name", "steamid").distinct()
    return listed.join(totals, ["demo_name", "steamid"], "left").select(
        "demo_name", "steamid", F.coalesce("added", F.lit(0.0)).alias("added"), F.coalesce("lost", F.lit(0.0)).alias("lost"))
