"""Jobs for a community website: player profiles, regular squads, and a copy of the data to give away."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake import schemas
from matchlake.operators import combat, events, ratings, squads, stand_ins
from matchlake.plans import analytics
from matchlake.session import new_output_dir, shared_dir
from matchlake.sources.sinks import read_json, write_json_replacing, write_replacing
from matchlake.sources.tables import load_tables, read_table, table_path

_L, _S = T.LongType(), T.StringType()
_MAPS = T.ArrayType(T.StructType([T.StructField("map_name", _S), T.StructField("matches", _L), T.StructField("wins", _L)]))
PROFILE = T.StructType([T.StructField(name, kind) for name, kind in (
    ("steamid", _L), ("name", _S), ("matches", _L), ("wins", _L), ("losses", _L), ("draws", _L), ("rating", T.DoubleType()), ("kills", _L),
    ("death", _L), ("maps", _MAPS), ("top_weapon", _S), ("top_victim", _L), ("top_rival", _L))])


def _most(counts: DataFrame, player: str, what: str, name: str) -> DataFrame:
    """Per player the value of ``what`` with most kills, the smallest one on a tie."""
    totals = counts.groupBy(F.col(player).alias("steamid"), what).agg(F.sum("kills").alias("kills"))
    return totals.groupBy("steamid").agg(F.min(F.struct(-F.col("kills"), what))[what].alias(name))


def profiles(board: DataFrame, matches: DataFrame, rated: DataFrame, weapon_kills: DataFrame, duels: DataFrame) -> DataFrame:
    """One row per player of ``board``, the scoreboard lines of all matches.

    ``matches`` has ``demo_name, steamid, played_at, result, map_name`` for every line, with
    ``win``, ``loss``, ``draw`` or null as the result.
    """
    played = board.select("demo_name", "steamid", "name").join(matches, ["demo_name", "steamid"])
    won = F.count_if(F.col("result") == "win")
    latest = F.max(F.when(F.col("name").isNotNull(), F.struct("played_at", "demo_name", "name")))["name"]
    results = played.groupBy("steamid").agg(latest.alias("name"), won.alias("wins"), F.count_if(F.col("result") == "loss").alias("losses"),
                                            F.count_if(F.col("result") == "draw").alias("draws"))
    per_map = played.where("map_name is not null").groupBy("steamid", "map_name").agg(F.count("*").alias("matches"), won.alias("wins"))
    maps = per_map.groupBy("steamid").agg(F.array_sort(F.collect_list(F.struct("map_name", "matches", "wins"))).alias("maps"))
    out = analytics.career(board).select("steamid", "matches", "kills", "death").join(results, "steamid")
    for part in (maps, rated.select("steamid", "rating"), _most(weapon_kills, "attacker_steamid", "weapon", "top_weapon"),
                 _most(duels, "attacker_steamid", "player_steamid", "top_victim"),
                 _most(duels, "player_steamid", "attacker_steamid", "top_rival")):
        out = out.join(part, "steamid", "left")
    return out.withColumn("maps", F.coalesce("maps", F.array().cast(_MAPS))).select(*PROFILE.names)


def _result(label: Column, winner: Column) -> Column:
    """A player's result in a match from the roster label and the winner's."""
    return F.when(label.isin("CT", "T"), F.when(winner == "draw", "draw").when(winner == label, "win").when(winner.isNotNull(), "loss"))


def player_profiles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Results, rating, maps, favourite weapon and rivals of every player, written as JSON.

    Written again to the same ``out``, a player's profile replaces the earlier one.
    """
    t = load_tables(spark, root)
    ge = t.game_events
    out = out or new_output_dir(spark, "profiles")
    shared_dir(spark)
    # Each of these is read several times below.
    starts = events.match_start_ticks(ge).checkpoint()
    live = events.live_deaths(ge, starts).checkpoint()
    board = combat.scoreboard(live, t.players, starts).where(F.col("steamid") != schemas.NOBODY).checkpoint()
    results = analytics.match_winners(ge, t.players, starts).checkpoint()
    times = analytics.match_times(ge, t.demo_manifest()).checkpoint()
    matches = (combat.player_sides(t.players).join(times, "demo_name").join(results.select("demo_name", "winner"), "demo_name", "left")
               .join(analytics.demo_maps(t.match_headers), "demo_name", "left")
               .select("demo_name", "steamid", "played_at", _result(F.col("side"), F.col("winner")).alias("result"), "map_name"))
    rated = ratings.elo(analytics.scored_results(results, times, t.players))
    rows = profiles(board, matches, rated, combat.weapon_kills(live), combat.head_to_head(live))
    write_json_replacing(rows, out, PROFILE, key="steamid")
    return read_json(spark, out, PROFILE).select(*PROFILE.names)


def regular_squads(spark: SparkSession, root: str, min_matches: int = 2) -> DataFrame:
    """Groups of players who played ``min_matches`` or more matches in one team, with their results."""
    t = load_tables(spark, root)
    return squads.regular_squads(squads.line_ups(t.players, analytics.match_winners(t.game_events, t.players), min_matches), min_matches)


def shareable_dataset(spark: SparkSession, root: str, secret: str | None = None, out: str | None = None) -> DataFrame:
    """Writes events and rosters with stand-ins for players to ``out`` and returns the events.

    ``out`` is a tables folder again, so every job that reads only events and rosters
    gives the same statistics there. Crosshair codes, which players share under their
    own name, are null. Without a ``secret`` a new one is made up and forgotten: the
    copy can then never be turned back or matched with another one.
    """
    t = load_tables(spark, root)
    secret = secret or secrets.token_hex(32)
    out = out or new_output_dir(spark, "shareable")
    readable, _ = events.readable_split(events.earliest_records(t.game_events))
    copied = readable.select("demo_name", "seq", "event_name", "tick", stand_ins.records("attrs", secret).alias("attrs"), "ingested_at")
    roster = t.players.withColumns({"steamid": stand_ins.ids("steamid", secret), "name": stand_ins.names("name", secret), "crosshair_code": F.lit(None).cast("string")})
    for name, table in (("game_events", copied), ("players", roster)):
        write_replacing(table, table_path(out, name), table.schema)
    return read_table(spark, out, "game_events").select("demo_name", "seq", "event_name", "tick", "attrs")
