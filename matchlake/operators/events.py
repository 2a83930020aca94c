"""Decoded event records: repeats removed, typed per event type, live window.

Decoded batches can be delivered more than once, so every statistic reads one
record per (demo_name, seq): the copy with the earliest ``ingested_at``.
Filtering by event name happens before the de-duplication so that the
Parquet scan only reads the row groups of the wanted types.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.functions import is_json_object, with_event_fields

RECORD_COLUMNS = ["demo_name", "seq", "event_name", "tick", "attrs", "ingested_at"]


def select_event_type(events: DataFrame, name: str = "round_start", mode: str = "exact") -> DataFrame:
    """Rows whose ``event_name`` equals ``name`` (or contains it, ``mode='substring'``).

    The empty name selects every row in either mode. Case-sensitive, no trimming.
    """
    if name == "":
        return events
    if mode == "exact":
        return events.where(F.col("event_name") == name)
    if mode == "substring":
        return events.where(F.col("event_name").contains(name))
    raise ValueError(f"unknown mode {mode!r}; use 'exact' or 'substring'")


def earliest_records(events: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """One row per (demo_name, seq): the earliest-ingested copy.

    Copies with the same ``ingested_at`` are identical, so taking the minimum
    of a struct led by ``ingested_at`` is deterministic. The aggregation is
    partial on the map side, so repeats are folded before the shuffle.
    """
    if names is not None:
        events = events.where(F.col("event_name").isin(list(names)))
    best = F.min(F.struct("ingested_at", "event_name", "tick", "attrs")).alias("r")
    return (events.groupBy("demo_name", "seq").agg(best)
            .select("demo_name", "seq", "r.event_name", "r.tick", "r.attrs", "r.ingested_at"))


def typed_events(events: DataFrame, event_name: str, fields: Sequence[str] | None = None,
                 keep: Sequence[str] = ("demo_name", "seq", "tick")) -> DataFrame:
    """Records of one event type with their declared JSON fields as columns.

    The payload is parsed before the de-duplication: the shuffle then carries
    compact typed fields instead of JSON text, and filters on the fields stay
    above the aggregate, so Catalyst cannot duplicate the parse while pushing
    them down.
    """
    declared = [f.name for f in schemas.EVENT_FIELDS[event_name].fields]
    wanted = list(fields) if fields is not None else declared
    rows = with_event_fields(events.where(F.col("event_name") == event_name), event_name, wanted)
    best = F.min(F.struct("ingested_at", "tick", "_f")).alias("r")
    deduped = rows.groupBy("demo_name", "seq").agg(best).select(
        "demo_name", "seq", F.col("r.tick").alias("tick"), F.col("r._f").alias("_f"))
    return deduped.select(*keep, *[F.col("_f")[n].alias(n) for n in wanted])


def typed_records(events: DataFrame, names: Sequence[str], schema_of: str,
                  fields: Sequence[str]) -> DataFrame:
    """Records of several event types that share the declared ``fields`` of ``schema_of``.

    Parsed before de-duplication, as in ``typed_events``; keeps ``event_name``.
    """
    rows = with_event_fields(events.where(F.col("event_name").isin(list(names))), schema_of, list(fields))
    best = F.min(F.struct("ingested_at", "event_name", "tick", "_f")).alias("r")
    deduped = rows.groupBy("demo_name", "seq").agg(best)
    return deduped.select("demo_name", "seq", F.col("r.event_name").alias("event_name"),
                          F.col("r.tick").alias("tick"), *[F.col("r._f")[n].alias(n) for n in fields])


DEATH_FIELDS = ["attacker_steamid", "player_steamid", "assister", "headshot", "weapon"]
HURT_FIELDS = ["attacker_steamid", "player_steamid", "dmg_health", "dmg_armor", "health", "armor", "hitgroup", "weapon"]
# What the scoreboard and the damage totals read. Spark can't drop fields from the
# aggregate that removes repeats, so jobs that need no others ask for these only.
SCORED_FIELDS = ["attacker_steamid", "player_steamid", "assister", "headshot"]
DAMAGE_FIELDS = ["attacker_steamid", "dmg_health", "dmg_armor"]


def death_events(events: DataFrame, fields: Sequence[str] = DEATH_FIELDS) -> DataFrame:
    """Kill records: ids exact, assister a roster user_id (0 = nobody)."""
    return typed_events(events, schemas.DEATH_EVENT, fields)


def hurt_events(events: DataFrame, fields: Sequence[str] = HURT_FIELDS) -> DataFrame:
    """Damage records, uncapped and unfiltered."""
    return typed_events(events, schemas.HURT_EVENT, fields)


def match_start_ticks(events: DataFrame) -> DataFrame:
    """Per demo: the first start marker's tick and the number of distinct markers.

    The smallest tick wins even when a restart follows. Repeated deliveries of
    a marker change neither the minimum nor the distinct count, so no separate
    de-duplication pass is needed.
    """
    markers = events.where((F.col("event_name") == schemas.MATCH_START_EVENT)
                           & F.col("tick").isNotNull())
    return markers.groupBy("demo_name").agg(
        F.min("tick").alias("start_tick"),
        F.count_distinct("seq").alias("n_markers"))


def after_start(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Records strictly after their demo's start tick; demos without a marker drop out.

    The bound differs per demo, so it is a join condition. The start table has
    one small row per demo; adaptive execution broadcasts it when its measured
    size is small and otherwise runs a shuffle join with skew splitting.
    """
    return (records.join(starts.select("demo_name", "start_tick"), "demo_name")
            .where(F.col("tick") > F.col("start_tick")))


def live_deaths(events: DataFrame, starts: DataFrame | None = None, fields: Sequence[str] = DEATH_FIELDS) -> DataFrame:
    starts = match_start_ticks(events) if starts is None else starts
    return after_start(death_events(events, fields), starts)


def live_hurts(events: DataFrame, starts: DataFrame | None = None, fields: Sequence[str] = HURT_FIELDS) -> DataFrame:
    starts = match_start_ticks(events) if starts is None else starts
    return after_start(hurt_events(events, fields), starts)


def event_types(events: DataFrame) -> DataFrame:
    """Event types per demo in order of first appearance.

    The window runs over one row per (demo, type), a few dozen per demo.
    """
    per_type = events.groupBy("demo_name", "event_name").agg(
        F.min("seq").alias("first_seq"), F.count_distinct("seq").alias("records"))
    w = Window.partitionBy("demo_name").orderBy("first_seq")
    return per_type.select("demo_name", "event_name", "first_seq",
                           F.row_number().over(w).alias("appearance"), "records")


def readable_split(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records whose attrs is one strict JSON object, the others)."""
    flagged = records.withColumn("_ok", is_json_object("attrs"))
    return flagged.where("_ok").drop("_ok"), flagged.where(~F.col("_ok")).drop("_ok")


def unreadable_records(events: DataFrame) -> DataFrame:
    """Rows whose attrs is null or not a single strict JSON object, one per copy key."""
    bad = events.where(~is_json_object("attrs"))
    return (bad.groupBy("demo_name", "seq", "ingested_at")
            .agg(F.first("event_name").alias("event_name"), F.first("attrs").alias("attrs")))
