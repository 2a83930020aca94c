"""Career, map, round and utility analytics built on the per-match operators.

Cross-match results are aggregated per match first and then across matches,
so the final shuffles carry one row per (match, key) rather than one per
event. Per-match maps come from the header table (one small row per demo).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.functions import cap_hit
from matchlake.operators import combat, events, graph, player_rounds, ratings, rounds, tactics
from matchlake.operators.ordering import running_sum
from matchlake.plans import stats
from matchlake.sources import files as demo_files
from matchlake.sources.tables import load_tables

GRENADE_TYPES = {"flashbang_detonate": "flashes", "hegrenade_detonate": "hes",
                 "smokegrenade_detonate": "smokes", "decoy_detonate": "decoys"}
HEATMAP_TYPES = [*GRENADE_TYPES, "inferno_startburn"]
BOMB_TYPES = {"bomb_planted": "planted", "bomb_defused": "defused", "bomb_exploded": "exploded"}
HEATMAP_CELL = 256


def demo_maps(headers: DataFrame) -> DataFrame:
    """``demo_name -> map_name`` for demos with a header naming a map."""
    return (headers.where(F.col("map_name").isNotNull()).select("demo_name", "map_name")
            .dropDuplicates(["demo_name"]))


def _live_typed(ge: DataFrame, starts: DataFrame, event_name: str, fields: list[str]) -> DataFrame:
    rows = events.typed_events(ge, event_name, fields)
    return events.after_start(rows, starts)


def _live_multi(ge: DataFrame, starts: DataFrame, names: list[str], schema_of: str,
                fields: list[str]) -> DataFrame:
    """Live records of several event types sharing the declared fields of ``schema_of``."""
    return events.after_start(events.typed_records(ge, names, schema_of, fields), starts)


def _count_by_type(types: dict[str, str]) -> list[Column]:
    return [F.count_if(F.col("event_name") == name).alias(alias) for name, alias in types.items()]


# ---------------------------------------------------------------- career


def career(board: DataFrame) -> DataFrame:
    """Totals per player over all matches; missing counts add 0."""
    totals = ["kills", "death", "assist", "headshot_kills", "kill_teammates"]
    g = (board.where(F.col("steamid") != schemas.NOBODY).groupBy("steamid")
         .agg(F.count(F.lit(1)).alias("matches"),
              *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in totals]))
    return g.withColumn("kd", F.when(F.col("death") != 0, F.col("kills") / F.col("death")))


def leaderboard(career_rows: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` players by net kills (ties by steamid); a bounded top-k, then numbered."""
    best = career_rows.orderBy(F.col("kills").desc(), F.col("steamid").asc()).limit(top)
    w = Window.orderBy(F.col("kills").desc(), F.col("steamid").asc())
    return best.select(F.row_number().over(w).alias("place"), "steamid", "kills", "death", "matches", "kd")


def player_career(spark: SparkSession, root: str) -> DataFrame:
    return career(stats.kda_scoreboard(spark, root)).select(
        "steamid", "matches", "kills", "death", "assist", "headshot_kills", "kill_teammates", "kd")


def kd_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return leaderboard(player_career(spark, root))


def player_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct name a player used, exactly as written, sorted by code point."""
    p = load_tables(spark, root).players.where(F.col("steamid") != schemas.NOBODY)
    g = p.groupBy("steamid").agg(F.array_sort(F.collect_set("name")).alias("names"),
                                 F.count_distinct("demo_name").alias("demos"))
    return g.select("steamid", "names", F.size("names").alias("n_names"), "demos")


# ---------------------------------------------------------------- maps


def map_round_wins(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    live = rounds.round_outcomes(t.game_events).where("live")
    per_demo = live.groupBy("demo_name").agg(
        F.count_if(F.col("winner") == schemas.SIDE_CT).alias("ct"),
        F.count_if(F.col("winner") == schemas.SIDE_T).alias("t"),
        F.count_if(~F.col("winner").isin(schemas.SIDE_CT, schemas.SIDE_T)).alias("o"))
    return (per_demo.join(demo_maps(t.match_headers), "demo_name").groupBy("map_name")
            .agg(F.sum("ct").alias("ct_wins"), F.sum("t").alias("t_wins"), F.sum("o").alias("other_wins"),
                 F.count(F.lit(1)).alias("demos")))


def weapon_by_map(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    live = events.live_deaths(t.game_events).where(F.col("weapon").isNotNull())
    per_demo = live.groupBy("demo_name", "weapon").agg(
        F.count(F.lit(1)).alias("k"), F.count_if(F.col("headshot")).alias("h"))
    return (per_demo.join(demo_maps(t.match_headers), "demo_name").groupBy("map_name", "weapon")
            .agg(F.sum("k").alias("kills"), F.sum("h").alias("headshots"), F.count(F.lit(1)).alias("demos")))


def top_weapons_per_map(spark: SparkSession, root: str, top: int = 3) -> DataFrame:
    """The deadliest weapons per map; the window holds one map's weapons."""
    w = Window.partitionBy("map_name").orderBy(F.col("kills").desc(), F.col("weapon").asc())
    ranked = weapon_by_map(spark, root).select("map_name", F.row_number().over(w).alias("place"),
                                               "weapon", "kills")
    return ranked.where(F.col("place") <= top)


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def grenade_heatmap(spark: SparkSession, root: str, cell: int = HEATMAP_CELL) -> DataFrame:
    """Detonations per map, grenade type and ``cell``-unit grid square (no live filter)."""
    t = load_tables(spark, root)
    xy = events.typed_records(t.game_events, HEATMAP_TYPES, "flashbang_detonate", ["x", "y"])
    pts = xy.where(_finite(F.col("x")) & _finite(F.col("y"))).select(
        "demo_name", "event_name",
        F.floor(F.col("x") / cell).cast("long").alias("x_bin"),
        F.floor(F.col("y") / cell).cast("long").alias("y_bin"))
    per_demo = pts.groupBy("demo_name", "event_name", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("c"))
    return (per_demo.join(demo_maps(t.match_headers), "demo_name")
            .groupBy("map_name", "event_name", "x_bin", "y_bin").agg(F.sum("c").alias("n")))


def approx_players_per_map(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct players per map (relative error ``rsd``)."""
    t = load_tables(spark, root)
    p = t.players.where(F.col("steamid") != schemas.NOBODY).select("demo_name", "steamid")
    return (p.join(demo_maps(t.match_headers), "demo_name").groupBy("map_name")
            .agg(F.approx_count_distinct("steamid", rsd).cast("double").alias("players")))


def approx_damage_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of capped health damage per hit, per weapon."""
    hurts = events.live_hurts(load_tables(spark, root).game_events)
    vals = hurts.where((F.col("attacker_steamid") != schemas.NOBODY) & F.col("dmg_health").isNotNull()
                       & F.col("weapon").isNotNull()).select("weapon", cap_hit("dmg_health").alias("v"))
    q = vals.groupBy("weapon").agg(F.count(F.lit(1)).alias("n"),
                                   F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("weapon", "n", *[F.col("q")[i].cast("int").alias(a) for i, a in enumerate(["p50", "p90", "p99"])])


# ---------------------------------------------------------------- rounds


def _live_deaths_in_rounds(ge: DataFrame, starts: DataFrame, with_sides: DataFrame | None = None) -> DataFrame:
    live = events.live_deaths(ge, starts)
    if with_sides is not None:
        live = combat.attach_sides(live, with_sides)
    spans = rounds.round_spans(rounds.numbered_rounds(ge), starts)
    return rounds.assign_rounds(live, spans)


def round_multi_kills(spark: SparkSession, root: str, at_least: int = 3) -> DataFrame:
    """Rounds where one player killed ``at_least`` enemies (no team kills or suicides)."""
    t = load_tables(spark, root)
    ge = t.game_events
    starts = events.match_start_ticks(ge)
    inr = _live_deaths_in_rounds(ge, starts, combat.player_sides(t.players))
    counted = inr.where((F.col("attacker_steamid") != schemas.NOBODY)
                        & ~F.col("player_steamid").eqNullSafe(F.col("attacker_steamid"))
                        & ~combat.is_team_kill())
    g = counted.groupBy("demo_name", "round_no", "attacker_steamid").agg(F.count(F.lit(1)).alias("kills"))
    return g.where(F.col("kills") >= at_least)


def opening_kills(spark: SparkSession, root: str) -> DataFrame:
    """First live kill of every round (smallest tick, then seq), as one aggregate per round."""
    ge = load_tables(spark, root).game_events
    starts = events.match_start_ticks(ge)
    inr = _live_deaths_in_rounds(ge, starts)
    first = inr.groupBy("demo_name", "round_no").agg(F.min(F.struct(
        "tick", "seq", "attacker_steamid", "player_steamid", "weapon", "headshot")).alias("k"))
    return first.select("demo_name", "round_no", "k.*")


def kill_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Kills per live round and running total for every rostered player of every match."""
    t = load_tables(spark, root)
    ge = t.game_events
    starts = events.match_start_ticks(ge)
    live_r = rounds.round_outcomes(ge, starts).where("live").select("demo_name", "round_no")
    roster = (t.players.where(F.col("steamid") != schemas.NOBODY).select("demo_name", "steamid").distinct())
    inr = _live_deaths_in_rounds(ge, starts)
    per_round = (inr.where(F.col("attacker_steamid").isNotNull())
                 .groupBy("demo_name", "round_no", F.col("attacker_steamid").alias("steamid"))
                 .agg(F.count(F.lit(1)).alias("k")))
    grid = (roster.join(live_r, "demo_name")
            .join(per_round, ["demo_name", "round_no", "steamid"], "left")
            .select("demo_name", "steamid", "round_no", F.coalesce("k", F.lit(0)).cast("long").alias("round_kills")))
    return running_sum(grid, ["demo_name", "steamid"], F.shiftright(F.col("round_no").cast("long"), 10),
                       [F.col("round_no")], F.col("round_kills"), "running_kills").select(
        "demo_name", "steamid", "round_no", "round_kills", F.col("running_kills").cast("long"))


def match_summary(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    ge = t.game_events
    starts = events.match_start_ticks(ge)
    lr = (rounds.round_outcomes(ge, starts).where("live").groupBy("demo_name")
          .agg(F.count(F.lit(1)).alias("live_rounds"), F.max("tick").alias("_last")))
    lk = events.live_deaths(ge, starts).groupBy("demo_name").agg(F.count(F.lit(1)).alias("live_kills"))
    pl = (t.players.where(F.col("steamid") != schemas.NOBODY).groupBy("demo_name")
          .agg(F.count_distinct("steamid").alias("players")))
    s = (starts.select("demo_name", "start_tick")
         .join(demo_maps(t.match_headers), "demo_name", "left")
         .join(lr, "demo_name", "left").join(lk, "demo_name", "left").join(pl, "demo_name", "left"))
    return s.select("demo_name", "start_tick", "map_name",
                    F.coalesce("live_rounds", F.lit(0)).cast("long").alias("live_rounds"),
                    F.coalesce("live_kills", F.lit(0)).cast("long").alias("live_kills"),
                    F.coalesce("players", F.lit(0)).cast("long").alias("players"),
                    (F.col("_last") - F.col("start_tick")).cast("int").alias("duration_ticks"))


# ---------------------------------------------------------------- utility and objectives


def mvp_counts(spark: SparkSession, root: str) -> DataFrame:
    ge = load_tables(spark, root).game_events
    mvps = _live_typed(ge, events.match_start_ticks(ge), "round_mvp", ["player_steamid"])
    return (mvps.where(F.col("player_steamid").isNotNull()).groupBy("demo_name", "player_steamid")
            .agg(F.count(F.lit(1)).alias("mvps")))


def grenade_usage(spark: SparkSession, root: str) -> DataFrame:
    ge = load_tables(spark, root).game_events
    live = _live_multi(ge, events.match_start_ticks(ge), list(GRENADE_TYPES), "flashbang_detonate",
                       ["player_steamid"])
    return (live.where(F.col("player_steamid").isNotNull()).groupBy("demo_name", "player_steamid")
            .agg(*_count_by_type(GRENADE_TYPES)))


def bomb_site_outcomes(spark: SparkSession, root: str) -> DataFrame:
    ge = load_tables(spark, root).game_events
    live = _live_multi(ge, events.match_start_ticks(ge), list(BOMB_TYPES), "bomb_planted", ["site"])
    return (live.where(F.col("site").isNotNull()).groupBy("demo_name", "site")
            .agg(*_count_by_type(BOMB_TYPES)))


# ---------------------------------------------------------------- landing folder and activity


def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per name date: demo files landed, how many were decoded, and distinct players."""
    t = load_tables(spark, root)
    man = t.demo_manifest().where(F.col("match_date").isNotNull()).select(
        "file_name", "match_date")
    decoded = t.game_events.select(F.col("demo_name").alias("file_name")).distinct()
    flagged = man.join(decoded.withColumn("_d", F.lit(True)), "file_name", "left")
    files = flagged.groupBy("match_date").agg(F.count(F.lit(1)).alias("files"),
                                              F.count_if(F.coalesce("_d", F.lit(False))).alias("decoded"))
    names = man.distinct()
    people = (t.players.where(F.col("steamid") != schemas.NOBODY)
              .select(F.col("demo_name").alias("file_name"), "steamid").distinct()
              .join(names, "file_name").groupBy("match_date")
              .agg(F.count_distinct("steamid").alias("players")))
    return (files.join(people, "match_date", "left")
            .select("match_date", "files", "decoded", F.coalesce("players", F.lit(0)).cast("long").alias("players")))


# ---------------------------------------------------------------- graphs


def player_communities(spark: SparkSession, root: str) -> DataFrame:
    """Players grouped into communities linked by shared match rosters."""
    return graph.roster_communities(load_tables(spark, root).players)


def kill_rank(spark: SparkSession, root: str) -> DataFrame:
    """Random-surfer rank over the kill graph: each victim passes rank to its killers."""
    h2h = combat.head_to_head(events.live_deaths(load_tables(spark, root).game_events))
    return graph.weighted_pagerank(h2h, "player_steamid", "attacker_steamid", "kills")


# ---------------------------------------------------------------- round tactics


def _tactics_inputs(ge: DataFrame):
    starts = events.match_start_ticks(ge)
    spans = tactics.live_round_spans(ge, starts)
    sides = tactics.round_sides(ge, spans)
    kills = tactics.sided_round_kills(ge, starts, spans, sides)
    return starts, spans, sides, kills


def trade_kills(spark: SparkSession, root: str, window_seconds: float = 5.0) -> DataFrame:
    """Per match and player: kills that avenged a teammate within ``window_seconds``, and
    own deaths avenged that quickly. Sides are those played in each round (spawn records)."""
    t = load_tables(spark, root)
    _, _, _, kills = _tactics_inputs(t.game_events)
    pairs = tactics.trades(kills, tactics.tick_rates(t.match_headers), window_seconds)
    return tactics.trade_summary(pairs)


def clutch_rounds(spark: SparkSession, root: str, min_opponents: int = 2) -> DataFrame:
    """Live rounds won by a side after it was down to one player against ``min_opponents``+."""
    ge = load_tables(spark, root).game_events
    starts, _, sides, kills = _tactics_inputs(ge)
    return tactics.clutches(kills, sides, rounds.round_outcomes(ge, starts), min_opponents)


# ---------------------------------------------------------------- ratings and style


def suspicious_players(spark: SparkSession, root: str, min_matches: int = 3,
                       threshold: float = 3.0) -> DataFrame:
    """Players with at least ``min_matches`` matches and their headshot and kill z-scores;
    ``flagged`` marks those above ``threshold`` for manual review."""
    return ratings.outlier_flags(player_career(spark, root), min_matches, threshold)


def player_style_clusters(spark: SparkSession, root: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Players clustered by weapon mix, headshot share, utility use and opening kills."""
    feats = ratings.style_features(player_career(spark, root), stats.weapon_kills(spark, root),
                                   grenade_usage(spark, root), opening_kills(spark, root))
    return ratings.style_clusters(feats, k, seed)


def match_winners(ge: DataFrame, players: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """Rounds won by each roster label per match, and the label that won (see ``player_rounds.match_results``).

    ``starts`` are the matches' start ticks, if they are known already.
    """
    starts = events.match_start_ticks(ge) if starts is None else starts
    return player_rounds.match_results(player_rounds.player_rounds(ge, starts), rounds.round_outcomes(ge, starts), players)


def match_times(ge: DataFrame, manifest: DataFrame) -> DataFrame:
    """When each match was played: day and hour from the demo's file name, else the first arrival of its records."""
    named = demo_files.manifest_by_name(manifest).where("match_date is not null").select("demo_name", "match_date")
    hour = F.regexp_extract("demo_name", r"_(\d{2})\.dem$", 1)
    arrival = ge.groupBy("demo_name").agg(F.min("ingested_at").alias("arrived"))
    return arrival.join(named, "demo_name", "left").select("demo_name", F.coalesce(
        F.try_to_timestamp(F.concat_ws(" ", "match_date", hour), F.lit("yyyy-MM-dd HH")), F.col("match_date").cast("timestamp"), "arrived").alias("played_at"))


def scored_results(results: DataFrame, times: DataFrame, players: DataFrame) -> DataFrame:
    """(demo_name, played_at, steamid, team, score) for rostered players of decided matches.

    A team is a roster label, and its score comes from the rounds that its players won.
    """
    teams = combat.player_sides(players).where(F.col("side").isin("CT", "T")).withColumnRenamed("side", "team")
    score = F.when(F.col("winner") == "draw", 0.5).when(F.col("winner") == F.col("team"), 1.0).otherwise(0.0)
    return teams.join(results.where("winner is not null"), "demo_name").join(times, "demo_name").select("demo_name", "played_at", "steamid", "team", score.alias("score"))


def dated_results(ge: DataFrame, players: DataFrame, manifest: DataFrame) -> DataFrame:
    """Scored results of all matches, with the time each was played."""
    return scored_results(match_winners(ge, players), match_times(ge, manifest), players)


def player_elo(spark: SparkSession, root: str, k_factor: float = 32.0) -> DataFrame:
    """Elo rating per player after all matches, updated match by match in the order played."""
    t = load_tables(spark, root)
    return ratings.elo(dated_results(t.game_events, t.players, t.demo_manifest()), k_factor)


def round_winner_model(spark: SparkSession, root: str, early_seconds: float = 30.0) -> DataFrame:
    """Predicted chance of the T side winning each live round from its first ``early_seconds``;
    the model is fitted on four of five match folds and ``held_out`` marks the fifth."""
    t = load_tables(spark, root)
    return ratings.round_winner_model(tactics.round_features(t.game_events, t.match_headers, early_seconds))
