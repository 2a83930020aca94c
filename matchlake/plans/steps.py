"""The building blocks of the scoreboard, reports and ingest, each runnable on its own.

These jobs expose intermediate results of the composed jobs (sided kill
records, per-statistic counts, half labels, file-name parts, ...) over a
folder of input tables, for inspection and for reuse in other pipelines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake import schemas
from matchlake.functions import cap_hit, crc32_hex, date_slice, file_name, parse_date, side_label, strip_suffix
from matchlake.operators import combat, events, profile, rounds
from matchlake.plans import ingest, report, stats
from matchlake.session import new_output_dir
from matchlake.sources import files as demo_files
from matchlake.sources.sinks import read_csv, read_json, read_table, write_json_replacing, write_replacing, write_table
from matchlake.sources.tables import load_tables
from matchlake.streaming import jobs as streaming


def _ge(spark: SparkSession, root: str) -> DataFrame:
    return load_tables(spark, root).game_events


def _live(spark: SparkSession, root: str) -> DataFrame:
    return events.live_deaths(_ge(spark, root))


def _sided(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return combat.attach_sides(events.live_deaths(t.game_events), combat.player_sides(t.players))


# ---------------------------------------------------------------- sources and sinks


def demo_file_scan(spark: SparkSession, root: str) -> DataFrame:
    """Landing-folder demo files (path, length, content) with the ``.dem`` suffix."""
    return demo_files.demo_files_only(load_tables(spark, root).demo_files).select("path", "length", "content")


def event_table(spark: SparkSession, root: str, event_name: str = schemas.ROUND_END_EVENT) -> DataFrame:
    """One event type as a typed table, absent fields null (default ``round_end``)."""
    return events.typed_events(_ge(spark, root), event_name)


def roster_table(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return ingest.stamped_roster(t.players, t.match_ids())


def header_table(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return ingest.stamped_headers(t.match_headers, t.match_ids())


def csv_sink(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the roster as CSV (header row, exact text), replacing that of the same demos, and reads it back."""
    out = out or new_output_dir(spark, "csv_sink")
    roster = load_tables(spark, root).players
    write_replacing(roster, out, roster.schema, "csv")
    return read_csv(spark, out, T.StructType([*roster.schema, T.StructField("bucket", T.IntegerType())])).drop("bucket")


def split_by_event_type(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes rosters, headers and all events by type (one partitioned write); returns rows per table.

    Another run replaces the event types it has, and the rosters and headers of its demos.
    """
    t = load_tables(spark, root)
    out = out or new_output_dir(spark, "split")
    clean, _ = ingest.clean_events(t.game_events, t.match_ids())
    write_table(clean, f"{out}/events", ["event_name"])
    written = read_table(spark, f"{out}/events").select(F.col("event_name").cast("string").alias("table"))
    for name, table in (("players", roster_table(spark, root)), ("match_headers", header_table(spark, root))):
        write_replacing(table, f"{out}/{name}", table.schema)
        written = written.unionByName(read_table(spark, f"{out}/{name}").select(F.lit(name).alias("table")))
    return written.groupBy("table").agg(F.count(F.lit(1)).alias("rows"))


def report_json_sink(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the labelled reports as JSON (nulls kept), replacing those of the same demos, and reads them back."""
    out = out or new_output_dir(spark, "report_sink")
    t = load_tables(spark, root)
    df = report.labelled_reports(t.game_events, t.players, t.match_headers, t.demo_manifest())
    write_json_replacing(df, out, report.ANALYSIS_SCHEMA)
    return read_json(spark, out, report.ANALYSIS_SCHEMA)


def incremental_ingest(spark: SparkSession, root: str) -> DataFrame:
    return streaming.incremental_demo_ingest(spark, root)


# ---------------------------------------------------------------- projections and filters


def drop_null_columns(spark: SparkSession, root: str) -> DataFrame:
    """Fields that are entirely missing per demo and event type."""
    return profile.field_profile(_ge(spark, root)).where("all_null").select("demo_name", "event_name", "field")


def drop_zero_columns(spark: SparkSession, root: str) -> DataFrame:
    """Fields that are entirely 0 or false per demo and event type."""
    return profile.field_profile(_ge(spark, root)).where("all_zero").select("demo_name", "event_name", "field")


def stamp_match_id(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return ingest.stamp_match_id(t.match_headers.select("demo_name").distinct(), t.match_ids())


def prefix_columns(spark: SparkSession, root: str, event_name: str = schemas.ROUND_END_EVENT) -> DataFrame:
    """An event table with columns renamed ``EVENT.COLUMN`` in upper case."""
    df = event_table(spark, root, event_name)
    return df.toDF(*[f"{event_name}.{c}".upper() for c in df.columns])


def project_sides(spark: SparkSession, root: str) -> DataFrame:
    return combat.player_sides(load_tables(spark, root).players).select(
        "demo_name", "steamid", F.col("side").alias("starting_side"))


def after_warmup(spark: SparkSession, root: str) -> DataFrame:
    return _live(spark, root)


def exclude_nobody(spark: SparkSession, root: str) -> DataFrame:
    return _live(spark, root).where(~F.col("attacker_steamid").eqNullSafe(schemas.NOBODY))


def headshot_events(spark: SparkSession, root: str) -> DataFrame:
    return _live(spark, root).where(F.col("headshot"))


def same_side_events(spark: SparkSession, root: str) -> DataFrame:
    return _sided(spark, root).where(F.col("attacker_side") == F.col("player_side"))


def fill_missing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Kill and death counts of every player with either, missing ones set to 0."""
    counts = kill_summary(spark, root).join(death_summary(spark, root), ["demo_name", "steamid"], "full")
    return counts.fillna(0, subset=counts.columns[2:])


# ---------------------------------------------------------------- joins


def attach_attacker_side(spark: SparkSession, root: str) -> DataFrame:
    return _sided(spark, root).drop("player_side")


def attach_victim_side(spark: SparkSession, root: str) -> DataFrame:
    return _sided(spark, root).drop("attacker_side")


def kill_summary(spark: SparkSession, root: str) -> DataFrame:
    return combat.kill_summary(_sided(spark, root))


def death_summary(spark: SparkSession, root: str) -> DataFrame:
    return combat.death_summary(_live(spark, root))


def roster_kills_deaths(spark: SparkSession, root: str) -> DataFrame:
    return stats.kda_scoreboard(spark, root).drop("assist")


def roster_assists(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    starts = events.match_start_ticks(t.game_events)
    live = events.live_deaths(t.game_events, starts)
    roster = combat.roster_players(t.players).join(starts.select("demo_name"), "demo_name", "left_semi")
    return roster.join(combat.assist_summary(live, t.players), ["demo_name", "steamid"], "left").select(
        "demo_name", "steamid", "name", "user_id", "assist")


# ---------------------------------------------------------------- aggregations


def match_start_tick(spark: SparkSession, root: str) -> DataFrame:
    return events.match_start_ticks(_ge(spark, root)).select("demo_name", "start_tick")


def gross_kills(spark: SparkSession, root: str) -> DataFrame:
    return (_live(spark, root).where(F.col("attacker_steamid") != schemas.NOBODY)
            .groupBy("demo_name", "attacker_steamid").agg(F.count(F.lit(1)).alias("kills")))


def headshot_kills(spark: SparkSession, root: str) -> DataFrame:
    return (_live(spark, root).where((F.col("attacker_steamid") != schemas.NOBODY) & F.col("headshot"))
            .groupBy("demo_name", "attacker_steamid").agg(F.count(F.lit(1)).alias("headshot_kills")))


def team_kills(spark: SparkSession, root: str) -> DataFrame:
    return (_sided(spark, root).where(F.col("attacker_side") == F.col("player_side"))
            .groupBy("demo_name", "attacker_steamid").agg(F.count(F.lit(1)).alias("kill_teammates")))


def deaths(spark: SparkSession, root: str) -> DataFrame:
    return (_live(spark, root).where(F.col("player_steamid").isNotNull())
            .groupBy("demo_name", "player_steamid").agg(F.count(F.lit(1)).alias("death")))


def headshot_deaths(spark: SparkSession, root: str) -> DataFrame:
    hs = F.col("headshot") & ~F.col("attacker_steamid").eqNullSafe(schemas.NOBODY)
    return (_live(spark, root).where(F.col("player_steamid").isNotNull() & hs)
            .groupBy("demo_name", "player_steamid").agg(F.count(F.lit(1)).alias("headshot_deaths")))


def assists(spark: SparkSession, root: str) -> DataFrame:
    return (_live(spark, root).where(F.col("assister").isNotNull() & (F.col("assister") != schemas.NOBODY))
            .groupBy("demo_name", "assister").agg(F.count(F.lit(1)).alias("assist")))


def _half(spark: SparkSession, root: str, half: str) -> DataFrame:
    return rounds.half_scores(_ge(spark, root)).where(F.col("half") == half).select(
        "demo_name", "winner_starting_side", "rounds")


def score_first_half(spark: SparkSession, root: str) -> DataFrame:
    return _half(spark, root, "first")


def score_second_half(spark: SparkSession, root: str) -> DataFrame:
    return _half(spark, root, "second")


def match_map(spark: SparkSession, root: str) -> DataFrame:
    return (load_tables(spark, root).match_headers.dropDuplicates(["demo_name"])
            .select("demo_name", F.col("map_name").alias("match_map")))


def round_halves(spark: SparkSession, root: str) -> DataFrame:
    return rounds.numbered_rounds(_ge(spark, root)).select("demo_name", "seq", "tick", "round_no", "half")


# ---------------------------------------------------------------- scalar functions


def match_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """The CRC-32 of each demo file."""
    return demo_files.demo_files_only(load_tables(spark, root).demo_files).select("path", crc32_hex("content").alias("match_id"))


def match_date_from_name(spark: SparkSession, root: str) -> DataFrame:
    raw = date_slice("path")
    return load_tables(spark, root).demo_files.select(
        "path", raw.alias("match_date_raw"), parse_date(raw).alias("match_date"))


def net_kills(spark: SparkSession, root: str) -> DataFrame:
    return kill_summary(spark, root).select("demo_name", "steamid", "kills")


def cap_damage(spark: SparkSession, root: str) -> DataFrame:
    return events.hurt_events(_ge(spark, root)).select(
        "demo_name", "seq", "dmg_health", cap_hit("dmg_health").alias("capped_health"),
        "dmg_armor", cap_hit("dmg_armor").alias("capped_armor"))


def side_labels(spark: SparkSession, root: str) -> DataFrame:
    return rounds.numbered_rounds(_ge(spark, root)).select(
        "demo_name", "round_no", "half", "winner", side_label("winner", "half").alias("winner_starting_side"))


def file_name_parts(spark: SparkSession, root: str) -> DataFrame:
    name = file_name("path")
    return load_tables(spark, root).demo_files.select(
        "path", name.alias("file_name"), strip_suffix(name, ".dem").alias("stem"),
        F.col("path").endswith(".dem").alias("is_demo"))


def records_json(spark: SparkSession, root: str) -> DataFrame:
    """The scoreboard of each match as a JSON array of objects (nulls written)."""
    t = load_tables(spark, root)
    return report.labelled_reports(t.game_events, t.players, t.match_headers, t.demo_manifest()).where(
        F.col("report") == "kda").select("demo_name", "data")
