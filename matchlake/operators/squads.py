"""Groups of players who keep playing in the same team.

A squad is a set of players that can't be enlarged: whoever else played with them
was missing at least once. Squads are found by growing them one player at a time,
all of them together in each step. A step counts, for every squad and every player
who could join it, in how many matches each other player was there too; those who
never missed one belong to the larger squad. Counts are summed up in every task
before they move, so a player with very many matches costs no more than others.

Every squad is reached once, by adding players in ascending order of their ids: a
larger squad that also takes in a skipped player with a smaller id is left to the
path that adds that player first. There are at most as many steps as a team has players.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators import combat
from matchlake.session import shared_dir

COUNTS = ["matches", "wins", "losses", "draws"]


def line_ups(players: DataFrame, results: DataFrame, min_matches: int) -> DataFrame:
    """Distinct teams, ``players`` ascending, with the matches they played in this line-up.

    Players with fewer than ``min_matches`` matches can't be in a squad and are left out.
    """
    members = combat.player_sides(players).where(F.col("side").isin("CT", "T"))
    regulars = members.groupBy("steamid").agg(F.count("*").alias("n")).where(F.col("n") >= min_matches).select("steamid")
    teams = members.join(regulars, "steamid", "left_semi").groupBy("demo_name", "side").agg(F.array_sort(F.collect_list("steamid")).alias("players"))
    winner = F.col("winner")
    return teams.join(results.select("demo_name", "winner"), "demo_name", "left").groupBy("players").agg(
        F.count("*").alias("matches"), F.count_if(winner == F.col("side")).alias("wins"),
        F.count_if(winner.isin("CT", "T") & (winner != F.col("side"))).alias("losses"), F.count_if(winner == "draw").alias("draws"))


def regular_squads(teams: DataFrame, min_matches: int = 2) -> DataFrame:
    """Squads of two or more with at least ``min_matches`` matches: ``players, matches, wins, losses, draws``.

    ``teams`` are distinct line-ups with their counts, as ``line_ups`` gives them.
    """
    shared_dir(teams.sparkSession)
    sums = [F.sum(c).alias(c) for c in COUNTS]
    left = teams.select(F.expr("CAST(array() AS array<bigint>)").alias("squad"), F.lit(None).cast("long").alias("last"), "players", *COUNTS).checkpoint()
    levels = []
    while not levels or not left.isEmpty():
        may_join = F.filter("players", lambda p: (F.col("last").isNull() | (p > F.col("last"))) & ~F.array_contains("squad", p))
        grown = left.select("squad", F.explode(may_join).alias("added"), "players", *COUNTS)
        together = grown.select("squad", "added", F.explode("players").alias("other"), *COUNTS).groupBy("squad", "added", "other").agg(*sums)
        # Whoever was there each time has the same counts as the added player, the highest ones.
        found = (together.where(F.col("matches") >= min_matches).groupBy("squad", "added")
                 .agg(F.max(F.struct(*COUNTS)).alias("played"), F.collect_list(F.struct("other", "matches")).alias("others"))
                 .select("squad", "added", "played.*", F.array_sort(F.transform(
                     F.filter("others", lambda o: o["matches"] == F.col("played.matches")), lambda o: o["other"])).alias("larger"))
                 .where(F.forall("larger", lambda p: (p >= F.col("added")) | F.array_contains("squad", p))).checkpoint())
        levels.append(found.where(F.size("larger") > 1).select(F.col("larger").alias("players"), *COUNTS))
        left = (grown.join(found.select("squad", "added", "larger"), ["squad", "added"])
                .where(F.exists("players", lambda p: (p > F.col("added")) & ~F.array_contains("larger", p)))
                .select(F.col("larger").alias("squad"), F.col("added").alias("last"), "players", *COUNTS).checkpoint())
    return reduce(DataFrame.unionByName, levels)
