"""Match reports: each started match's scoreboard wrapped with map, date and half scores.

A report is one row per match with nested arrays; the export form carries the
same content as JSON text and adds the two damage reports. Arrays are built
per match with ``collect_list`` over rows that are already one per player
(or per winner code), then sorted, so their size is the size of the report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake import schemas
from matchlake.operators import combat, events, rounds
from matchlake.plans import ingest
from matchlake.session import new_output_dir
from matchlake.sources import files as demo_files
from matchlake.sources.sinks import read_json, read_table, write_json_replacing
from matchlake.sources.tables import load_tables

REPORT_COLUMNS = ["match_id", "demo_name", "match_map", "match_date", "score_first_half",
                  "score_second_half", "data"]
_SCORE_FIELDS = ["winner_starting_side", "rounds"]
_PLAYER_FIELDS = [f.name for f in schemas.SCOREBOARD.fields]


def _sorted_structs(sort_key: str, fields: list[str]) -> Column:
    """Array of ``fields`` structs of a group, ascending by ``sort_key``."""
    ordered = F.array_sort(F.collect_list(F.struct(sort_key, *[f for f in fields if f != sort_key])))
    return F.transform(ordered, lambda s: F.struct(*[s[f].alias(f) for f in fields]))


def _empty_if_null(c: str, element: str) -> Column:
    return F.coalesce(F.col(c), F.expr(f"CAST(array() AS array<{element}>)"))


def report_parts(ge: DataFrame, players: DataFrame, headers: DataFrame,
                 manifest: DataFrame) -> dict[str, DataFrame]:
    """Per-match pieces shared by the report forms, keyed by ``demo_name``."""
    starts = events.match_start_ticks(ge)
    live = events.live_deaths(ge, starts, events.SCORED_FIELDS)
    board = combat.scoreboard(live, players, starts)
    damage = combat.damage_totals(events.live_hurts(ge, starts, events.DAMAGE_FIELDS))
    halves = rounds.half_scores(ge)
    per_half = {
        h: halves.where(F.col("half") == h).groupBy("demo_name").agg(
            _sorted_structs("winner", ["winner", *_SCORE_FIELDS]).alias("s")).select(
            "demo_name", F.transform("s", lambda x: F.struct(*[x[f].alias(f) for f in _SCORE_FIELDS])).alias(
                f"score_{h}_half"))
        for h in ("first", "second")
    }
    ids = demo_files.manifest_by_name(manifest)
    maps = headers.groupBy("demo_name").agg(F.first("map_name").alias("match_map"))
    return {"starts": starts, "board": board, "damage": damage, "first": per_half["first"],
            "second": per_half["second"], "ids": ids, "maps": maps}


def _header_columns(parts: dict[str, DataFrame]) -> DataFrame:
    base = parts["starts"].select("demo_name")
    return (base.join(parts["ids"], "demo_name", "left").join(parts["maps"], "demo_name", "left")
            .join(parts["first"], "demo_name", "left").join(parts["second"], "demo_name", "left"))


def match_reports(ge: DataFrame, players: DataFrame, headers: DataFrame, manifest: DataFrame) -> DataFrame:
    parts = report_parts(ge, players, headers, manifest)
    data = parts["board"].groupBy("demo_name").agg(_sorted_structs("steamid", _PLAYER_FIELDS).alias("data"))
    score_t = "struct<winner_starting_side:string,rounds:bigint>"
    player_t = ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in schemas.SCOREBOARD.fields)
    return (_header_columns(parts).join(data, "demo_name", "left")
            .select("match_id", "demo_name", "match_map", "match_date",
                    _empty_if_null("score_first_half", score_t).alias("score_first_half"),
                    _empty_if_null("score_second_half", score_t).alias("score_second_half"),
                    _empty_if_null("data", f"struct<{player_t}>").alias("data")))


def _json(c: str | Column) -> Column:
    return F.to_json(F.col(c) if isinstance(c, str) else c, {"ignoreNullFields": "false"})


def labelled_reports(ge: DataFrame, players: DataFrame, headers: DataFrame, manifest: DataFrame) -> DataFrame:
    """Three rows per started match (``kda``, ``damage_health``, ``damage_armor``), JSON text."""
    parts = report_parts(ge, players, headers, manifest)
    head = _header_columns(parts)
    kda = parts["board"].groupBy("demo_name").agg(_sorted_structs("steamid", _PLAYER_FIELDS).alias("d"))
    dmg = parts["damage"]
    health = dmg.groupBy("demo_name").agg(
        _sorted_structs("attacker_steamid", ["attacker_steamid", "tot_dmg_health"]).alias("d"))
    armor = dmg.groupBy("demo_name").agg(
        _sorted_structs("attacker_steamid", ["attacker_steamid", "tot_dmg_armor"]).alias("d"))
    data = (kda.select("demo_name", F.lit("kda").alias("report"), _json("d").alias("data"))
            .unionByName(health.select("demo_name", F.lit("damage_health").alias("report"), _json("d").alias("data")))
            .unionByName(armor.select("demo_name", F.lit("damage_armor").alias("report"), _json("d").alias("data"))))
    labels = F.explode(F.array(*[F.lit(r) for r in ("kda", "damage_health", "damage_armor")])).alias("report")
    grid = head.select("*", labels)
    return (grid.join(data, ["demo_name", "report"], "left")
            .select("match_id", "demo_name", "report", "match_map", "match_date",
                    F.coalesce(_json("score_first_half"), F.lit("[]")).alias("score_first_half"),
                    F.coalesce(_json("score_second_half"), F.lit("[]")).alias("score_second_half"),
                    F.coalesce("data", F.lit("[]")).alias("data")))


# ---------------------------------------------------------------- jobs


def match_report(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return match_reports(t.game_events, t.players, t.match_headers, t.demo_manifest())


def report_json_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes match reports as JSON Lines and reads them back.

    Files are partitioned by a hash bucket of the demo name; writing a match
    again replaces that match's reports only.
    """
    out = out or new_output_dir(spark, "reports")
    write_json_replacing(match_report(spark, root), out, schemas.MATCH_REPORT)
    return read_json(spark, out, schemas.MATCH_REPORT).select(*REPORT_COLUMNS)


def analyze_matches(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole run: ingest events, rosters and headers, then write three reports per match.

    Reports are computed from the ingested tables (clean and quarantined
    records together, so an unreadable round still holds its round number)
    and written as JSON Lines in hash buckets of the demo name; rerunning a
    match replaces its reports. A match without a start marker gets no report and
    does not stop the others.
    """
    out = out or new_output_dir(spark, "analysis")
    t = load_tables(spark, root)
    clean = ingest.event_log_ingest(spark, root, f"{out}/ingest")
    quarantined = read_table(spark, f"{out}/ingest/quarantine", t.game_events.schema).select(*events.RECORD_COLUMNS)
    ingested = clean.select(*events.RECORD_COLUMNS).unionByName(quarantined)
    roster = ingest.roster_ingest(spark, root, f"{out}/roster").drop("match_id")
    headers = ingest.header_ingest(spark, root, f"{out}/headers").drop("match_id")
    reports = labelled_reports(ingested, roster, headers, t.demo_manifest())
    write_json_replacing(reports, f"{out}/reports", ANALYSIS_SCHEMA)
    return read_json(spark, f"{out}/reports", ANALYSIS_SCHEMA).select(*ANALYSIS_COLUMNS)


ANALYSIS_COLUMNS = ["match_id", "demo_name", "report", "match_map", "match_date",
                    "score_first_half", "score_second_half", "data"]
ANALYSIS_SCHEMA = T.StructType([T.StructField(c, T.DateType() if c == "match_date" else T.StringType())
                                for c in ANALYSIS_COLUMNS])
