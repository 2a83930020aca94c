"""Kill, death, assist and damage statistics per player and match.

Each statistic is a grouped count or sum over live records. Counts that the
scoreboard shows side by side are computed as conditional aggregates of one
grouping (``count_if``), so the kill records are grouped once per key rather
than once per statistic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.functions import cap_hit
from matchlake.session import shared_dir


def _not_nobody(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != schemas.NOBODY)


def roster_entries(players: DataFrame) -> DataFrame:
    """One row per (demo_name, user_id); repeated rows are identical copies."""
    return players.dropDuplicates(["demo_name", "user_id"])


def roster_players(players: DataFrame) -> DataFrame:
    """One row per (demo_name, steamid), described by its lowest user_id entry.

    A player who reconnected is listed under two user_ids; the lowest gives
    name, user_id and side. Bots (steamid 0) get no side.
    """
    first = F.min(F.struct("user_id", "name", "starting_side")).alias("e")
    per_player = roster_entries(players).groupBy("demo_name", "steamid").agg(first)
    return per_player.select(
        "demo_name", "steamid", F.col("e.name").alias("name"), F.col("e.user_id").alias("user_id"),
        F.when(F.col("steamid") != schemas.NOBODY, F.col("e.starting_side")).alias("side"))


def player_sides(players: DataFrame) -> DataFrame:
    """(demo_name, steamid, side) for rostered players other than bots."""
    return (roster_players(players).where(F.col("steamid") != schemas.NOBODY)
            .select("demo_name", "steamid", "side"))


def attach_sides(deaths: DataFrame, sides: DataFrame) -> DataFrame:
    """Adds ``attacker_side`` and ``player_side``; null when not on the roster."""
    a = sides.select("demo_name", F.col("steamid").alias("attacker_steamid"),
                     F.col("side").alias("attacker_side"))
    v = sides.select("demo_name", F.col("steamid").alias("player_steamid"),
                     F.col("side").alias("player_side"))
    return (deaths.join(a, ["demo_name", "attacker_steamid"], "left")
            .join(v, ["demo_name", "player_steamid"], "left"))


def is_team_kill() -> Column:
    """Attacker and victim on the same known side; suicides count. Not null-safe."""
    return F.coalesce(F.col("attacker_side") == F.col("player_side"), F.lit(False))


def kill_summary(sided: DataFrame, team_kill_weight: int = schemas.TEAM_KILL_WEIGHT) -> DataFrame:
    """Per attacker (not nobody): gross, team, headshot and net kills.

    A team kill first counts as a kill and then costs ``team_kill_weight``,
    so it nets -1 at the default weight; net kills can be negative.
    """
    agg = (sided.where(_not_nobody("attacker_steamid"))
           .groupBy("demo_name", "attacker_steamid")
           .agg(F.count(F.lit(1)).alias("gross_kills"),
                F.count_if(is_team_kill()).alias("kill_teammates"),
                F.count_if(F.col("headshot")).alias("headshot_kills")))
    return agg.select("demo_name", F.col("attacker_steamid").alias("steamid"), "gross_kills",
                      "kill_teammates", "headshot_kills",
                      (F.col("gross_kills") - team_kill_weight * F.col("kill_teammates")).alias("kills"))


def death_summary(live: DataFrame) -> DataFrame:
    """Per victim: deaths from any cause, and headshot deaths by an attacker other than nobody."""
    hs = F.col("headshot") & ~F.col("attacker_steamid").eqNullSafe(schemas.NOBODY)
    agg = (live.where(F.col("player_steamid").isNotNull())
           .groupBy("demo_name", "player_steamid")
           .agg(F.count(F.lit(1)).alias("death"), F.count_if(hs).alias("headshot_deaths")))
    return agg.withColumnRenamed("player_steamid", "steamid")


def assist_summary(live: DataFrame, players: DataFrame) -> DataFrame:
    """Per player: live deaths whose assister is one of the player's user_ids."""
    by_user = (live.where(_not_nobody("assister"))
               .groupBy("demo_name", "assister").agg(F.count(F.lit(1)).alias("n")))
    entries = roster_entries(players).select("demo_name", F.col("user_id").alias("assister"), "steamid")
    return (by_user.join(entries, ["demo_name", "assister"])
            .groupBy("demo_name", "steamid").agg(F.sum("n").alias("assist")))


SCOREBOARD_COLUMNS = ["demo_name", "steamid", "name", "user_id", "kill_teammates",
                      "headshot_kills", "kills", "death", "headshot_deaths", "assist"]


def scoreboard(live: DataFrame, players: DataFrame, starts: DataFrame) -> DataFrame:
    """One line per rostered player of each started match.

    Counts a player never reached stay null: a player without kills has
    null kill columns, one never killed has null death columns.
    """
    roster = roster_players(players).join(starts.select("demo_name"), "demo_name", "left_semi")
    sides = roster.where(F.col("steamid") != schemas.NOBODY).select("demo_name", "steamid", "side")
    kills = kill_summary(attach_sides(live, sides))
    deaths = death_summary(live)
    assists = assist_summary(live, players)
    key = ["demo_name", "steamid"]
    return (roster.join(kills, key, "left").join(deaths, key, "left").join(assists, key, "left")
            .select(*SCOREBOARD_COLUMNS))


def weapon_kills(live: DataFrame) -> DataFrame:
    """Kills per attacker and weapon, attacker 0 included, no team-kill penalty."""
    return (live.where(F.col("attacker_steamid").isNotNull() & F.col("weapon").isNotNull())
            .groupBy("demo_name", "attacker_steamid", "weapon")
            .agg(F.count(F.lit(1)).alias("kills")))


def weapon_deaths(live: DataFrame) -> DataFrame:
    """Deaths per victim and weapon, bots and any attacker included."""
    return (live.where(F.col("player_steamid").isNotNull() & F.col("weapon").isNotNull())
            .groupBy("demo_name", "player_steamid", "weapon")
            .agg(F.count(F.lit(1)).alias("deaths")))


def pivot_weapons(long: DataFrame, key: str, value: str, weapons: Sequence[str] | None = None) -> DataFrame:
    """One column per weapon (sorted by name), gaps as 0.

    Without an explicit list the weapon names are discovered with one
    distinct query; the list is bounded by the game's arsenal, not the data. The
    counts are kept for both steps.
    """
    if weapons is None:
        shared_dir(long.sparkSession)
        long = long.checkpoint()
        weapons = [r[0] for r in long.select("weapon").distinct().orderBy("weapon").collect()]
    wide = long.groupBy("demo_name", key).pivot("weapon", list(weapons)).agg(F.sum(value))
    return wide.fillna(0, subset=list(weapons))


def _capped_sum(c: str, cap: int) -> Column:
    return F.coalesce(F.sum(cap_hit(c, cap)), F.lit(0)).cast("long")


def damage_totals(live_hurts: DataFrame, cap: int = schemas.DAMAGE_CAP) -> DataFrame:
    """Per attacker (not nobody): health and armour damage, each hit capped at ``cap``.

    Team and self damage count and the roster is not consulted; one shared
    scan feeds both totals. An attacker whose values are all null gets 0.
    """
    return (live_hurts.where(_not_nobody("attacker_steamid"))
            .groupBy("demo_name", "attacker_steamid")
            .agg(_capped_sum("dmg_health", cap).alias("tot_dmg_health"),
                 _capped_sum("dmg_armor", cap).alias("tot_dmg_armor")))


def damage_by_weapon(live_hurts: DataFrame, cap: int = schemas.DAMAGE_CAP) -> DataFrame:
    return (live_hurts.where(_not_nobody("attacker_steamid") & F.col("weapon").isNotNull())
            .groupBy("demo_name", "attacker_steamid", "weapon")
            .agg(F.count(F.lit(1)).alias("hits"),
                 _capped_sum("dmg_health", cap).alias("dmg_health"),
                 _capped_sum("dmg_armor", cap).alias("dmg_armor")))


def kill_matrix(live: DataFrame) -> DataFrame:
    """Who killed whom per match; 0 kept, suicides give attacker = victim."""
    return (live.where(F.col("attacker_steamid").isNotNull() & F.col("player_steamid").isNotNull())
            .groupBy("demo_name", "attacker_steamid", "player_steamid")
            .agg(F.count(F.lit(1)).alias("kills"), F.count_if(F.col("headshot")).alias("headshots")))


def head_to_head(live: DataFrame) -> DataFrame:
    """Kills between ordered pairs of distinct real players over all matches.

    Pre-aggregated per match first, so the cross-match grouping shuffles one
    row per (match, pair) instead of one per kill.
    """
    counted = live.where(_not_nobody("attacker_steamid") & _not_nobody("player_steamid")
                         & (F.col("attacker_steamid") != F.col("player_steamid")))
    per_match = (counted.groupBy("demo_name", "attacker_steamid", "player_steamid")
                 .agg(F.count(F.lit(1)).alias("k")))
    return (per_match.groupBy("attacker_steamid", "player_steamid")
            .agg(F.sum("k").alias("kills"), F.count(F.lit(1)).alias("demos")))


def hitgroup_profile(live_hurts: DataFrame, cap: int = schemas.DAMAGE_CAP) -> DataFrame:
    """Hits and capped health damage per (weapon, body part), with the share of the weapon's hits."""
    counted = live_hurts.where(_not_nobody("attacker_steamid") & F.col("weapon").isNotNull()
                               & F.col("hitgroup").isNotNull())
    per_group = (counted.groupBy("weapon", "hitgroup")
                 .agg(F.count(F.lit(1)).alias("hits"), _capped_sum("dmg_health", cap).alias("dmg_health")))
    per_weapon = per_group.groupBy("weapon").agg(F.sum("hits").alias("_all"))
    return (per_group.join(per_weapon, "weapon")
            .select("weapon", "hitgroup", "hits", "dmg_health",
                    (F.col("hits") / F.col("_all")).cast("double").alias("share")))
