"""Per-match statistics jobs over a folder of input tables.

Every job takes ``(spark, root)``, where ``root`` is the folder holding the
input tables, and returns a lazy DataFrame; nothing runs until it is written
or collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators import combat, events, rounds
from matchlake.sources.tables import load_tables


def kda_scoreboard(spark: SparkSession, root: str) -> DataFrame:
    """Each rostered player's scoreboard line per started match."""
    t = load_tables(spark, root)
    ge = t.game_events
    starts = events.match_start_ticks(ge)
    live = events.live_deaths(ge, starts, events.SCORED_FIELDS)
    return combat.scoreboard(live, t.players, starts)


def match_start_ticks(spark: SparkSession, root: str) -> DataFrame:
    return events.match_start_ticks(load_tables(spark, root).game_events)


def death_events(spark: SparkSession, root: str) -> DataFrame:
    return events.death_events(load_tables(spark, root).game_events)


def hurt_events(spark: SparkSession, root: str) -> DataFrame:
    return events.hurt_events(load_tables(spark, root).game_events)


def _damage(spark: SparkSession, root: str) -> DataFrame:
    return combat.damage_totals(events.live_hurts(load_tables(spark, root).game_events, fields=events.DAMAGE_FIELDS))


def damage_health(spark: SparkSession, root: str) -> DataFrame:
    return _damage(spark, root).select("demo_name", "attacker_steamid", "tot_dmg_health")


def damage_armor(spark: SparkSession, root: str) -> DataFrame:
    return _damage(spark, root).select("demo_name", "attacker_steamid", "tot_dmg_armor")


def weapon_kills(spark: SparkSession, root: str) -> DataFrame:
    return combat.weapon_kills(events.live_deaths(load_tables(spark, root).game_events, fields=["attacker_steamid", "weapon"]))


def weapon_deaths(spark: SparkSession, root: str) -> DataFrame:
    return combat.weapon_deaths(events.live_deaths(load_tables(spark, root).game_events, fields=["player_steamid", "weapon"]))


def weapon_kills_pivot(spark: SparkSession, root: str) -> DataFrame:
    return combat.pivot_weapons(weapon_kills(spark, root), "attacker_steamid", "kills")


def weapon_deaths_pivot(spark: SparkSession, root: str) -> DataFrame:
    return combat.pivot_weapons(weapon_deaths(spark, root), "player_steamid", "deaths")


def kill_matrix(spark: SparkSession, root: str) -> DataFrame:
    return combat.kill_matrix(events.live_deaths(load_tables(spark, root).game_events, fields=["attacker_steamid", "player_steamid", "headshot"]))


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return combat.head_to_head(events.live_deaths(load_tables(spark, root).game_events, fields=["attacker_steamid", "player_steamid"]))


def damage_by_weapon(spark: SparkSession, root: str) -> DataFrame:
    return combat.damage_by_weapon(events.live_hurts(load_tables(spark, root).game_events))


def hitgroup_profile(spark: SparkSession, root: str) -> DataFrame:
    return combat.hitgroup_profile(events.live_hurts(load_tables(spark, root).game_events))


def half_scores(spark: SparkSession, root: str) -> DataFrame:
    return rounds.half_scores(load_tables(spark, root).game_events)


def round_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return rounds.round_outcomes(load_tables(spark, root).game_events)


def round_win_streaks(spark: SparkSession, root: str) -> DataFrame:
    return rounds.round_win_streaks(load_tables(spark, root).game_events)


def event_types(spark: SparkSession, root: str) -> DataFrame:
    return events.event_types(load_tables(spark, root).game_events)


def select_event_type(spark: SparkSession, root: str, name: str = "round_start",
                      mode: str = "exact") -> DataFrame:
    """Records of one event type (default ``round_start``, exact match)."""
    recs = events.earliest_records(events.select_event_type(load_tables(spark, root).game_events, name, mode))
    return recs.select("demo_name", "seq", "event_name", "tick", "attrs")


def unreadable_records(spark: SparkSession, root: str) -> DataFrame:
    return events.unreadable_records(load_tables(spark, root).game_events)


def damage_per_round(spark: SparkSession, root: str) -> DataFrame:
    """Average capped health damage per live round, per attacker and match."""
    ge = load_tables(spark, root).game_events
    starts = events.match_start_ticks(ge)
    totals = combat.damage_totals(events.live_hurts(ge, starts, events.DAMAGE_FIELDS))
    n_live = (rounds.round_outcomes(ge, starts).where("live")
              .groupBy("demo_name").agg(F.count(F.lit(1)).alias("live_rounds")))
    return (totals.join(n_live, "demo_name")
            .select("demo_name", "attacker_steamid", "tot_dmg_health", "live_rounds",
                    (F.col("tot_dmg_health") / F.col("live_rounds")).alias("adr")))
