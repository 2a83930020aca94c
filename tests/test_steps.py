"""The building blocks of the reports on one small invented match, with results worked out by hand."""

import datetime as dt
import zlib

import pytest
from builders import BASE_ID, T0, events_df, pid, players_df
from matchlake import schemas
from matchlake.plans import players, stats, steps
from matchlake.sources.tables import table_path
from pyspark.sql import functions as F

DEMO = "scrim_2026-04-01_10.dem"
SIDES = {1: 3, 2: 3, 3: 2, 4: 2}
# seq, tick, attacker, victim, assister, headshot, weapon: warm-up, kill, team kill, fall, suicide
DEATHS = [(2, 5, 1, 3, 0, True, "ak47"), (3, 20, 1, 3, 2, True, "ak47"), (4, 30, 1, 2, 0, False, "ak47"), (5, 40, 0, 1, 0, True, "world"), (6, 50, 3, 3, 0, False, "hegrenade")]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    rows = [(DEMO, 1, "round_announce_match_start", 10, {}), (DEMO, 7, "round_end", 100, {"winner": 3, "reason": 8}),
            (DEMO, 8, "player_hurt", 20, {"attacker_steamid": pid(1), "player_steamid": pid(3), "dmg_health": 130, "dmg_armor": 20})]
    rows += [(DEMO, 10 + p, "player_spawn", 6, {"player_steamid": pid(p), "player_name": f"p{p}", "teamnum": s}) for p, s in SIDES.items()]
    rows += [(DEMO, s, "player_death", t, {"attacker_steamid": pid(a), "attacker_name": f"p{a}", "player_steamid": pid(v), "player_name": f"p{v}",
                                           "assister": x, "headshot": h, "weapon": w}) for s, t, a, v, x, h, w in DEATHS]
    header = spark.createDataFrame([(DEMO, "de_test")], "demo_name string, map_name string")
    header = header.select(*[header[f.name] if f.name in header.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.MATCH_HEADERS])
    files = [(f"/in/{DEMO}", T0, 3, bytearray(b"abc")), ("/in/notes.txt", T0, 1, bytearray(b"n"))]
    folder = str(tmp_path_factory.mktemp("tables"))
    tables = {"game_events": events_df(spark, rows), "match_headers": header, "demo_files": spark.createDataFrame(files, schemas.DEMO_FILES),
              "players": players_df(spark, [(DEMO, pid(p), f"p{p}", p, "CT" if s == 3 else "T") for p, s in SIDES.items()])}
    for name, table in tables.items():
        table.write.parquet(table_path(folder, name))
    return folder


EXPECTED = {
    "gross_kills": {(1, 2), (3, 1)},
    "headshot_kills": {(1, 1)},
    "team_kills": {(1, 1), (3, 1)},
    "deaths": {(1, 1), (2, 1), (3, 2)},
    "headshot_deaths": {(3, 1)},
    "assists": {(2, 1)},
    "net_kills": {(1, 0), (3, -1)},
    "kill_summary": {(1, 2, 1, 1, 0), (3, 1, 1, 0, -1)},
    "death_summary": {(1, 1, 0), (2, 1, 0), (3, 2, 1)},
    "fill_missing_counts": {(1, 2, 1, 1, 0, 1, 0), (2, 0, 0, 0, 0, 1, 0), (3, 1, 1, 0, -1, 2, 1)},
    "project_sides": {(1, "CT"), (2, "CT"), (3, "T"), (4, "T")},
    "roster_assists": {(1, "p1", 1, None), (2, "p2", 2, 1), (3, "p3", 3, None), (4, "p4", 4, None)},
    "match_start_tick": {(10,)},
    "match_map": {("de_test",)},
    "cap_damage": {(8, 130, 100, 20, 20)},
    "round_halves": {(7, 100, 1, "first")},
    "side_labels": {(1, "first", 3, "ct")},
    "score_first_half": {("ct", 1)},
    "score_second_half": set(),
}


def _short(value):
    return value - BASE_ID if isinstance(value, int) and value > BASE_ID else value


@pytest.mark.parametrize("name", EXPECTED)
def test_values(spark, root, name):
    rows = getattr(steps, name)(spark, root).drop("demo_name").collect()
    assert {tuple(map(_short, r)) for r in rows} == EXPECTED[name] and len(rows) == len(EXPECTED[name])


@pytest.mark.parametrize("name,seqs", [("after_warmup", {3, 4, 5, 6}), ("exclude_nobody", {3, 4, 6}), ("headshot_events", {3, 5}), ("same_side_events", {4, 6})])
def test_filters(spark, root, name, seqs):
    assert {r.seq for r in getattr(steps, name)(spark, root).collect()} == seqs


def test_sides_are_attached(spark, root):
    assert {r.seq: r.attacker_side for r in steps.attach_attacker_side(spark, root).collect()} == {3: "CT", 4: "CT", 5: None, 6: "T"}
    assert {r.seq: r.player_side for r in steps.attach_victim_side(spark, root).collect()} == {3: "T", 4: "CT", 5: "CT", 6: "T"}


def test_pivots(spark, root):
    kills = {_short(r.attacker_steamid): (r.ak47, r.hegrenade, r.world) for r in stats.weapon_kills_pivot(spark, root).collect()}
    deaths = {_short(r.player_steamid): (r.ak47, r.hegrenade, r.world) for r in stats.weapon_deaths_pivot(spark, root).collect()}
    assert kills == {0: (0, 0, 1), 1: (2, 0, 0), 3: (0, 1, 0)}
    assert deaths == {1: (0, 0, 1), 2: (1, 0, 0), 3: (1, 1, 0)}


def test_files(spark, root):
    assert [tuple(r) for r in steps.demo_file_scan(spark, root).collect()] == [(f"/in/{DEMO}", 3, bytearray(b"abc"))]
    assert steps.match_fingerprint(spark, root).first().match_id == f"{zlib.crc32(b'abc'):08x}"
    assert {r.path: r.match_date for r in steps.match_date_from_name(spark, root).collect()} == {f"/in/{DEMO}": dt.date(2026, 4, 1), "/in/notes.txt": None}
    assert {tuple(r)[1:] for r in steps.file_name_parts(spark, root).collect()} == {(DEMO, DEMO[:-4], True), ("notes.txt", "notes.txt", False)}


def test_event_tables(spark, root):
    row = steps.event_table(spark, root).first()
    assert (row.winner, row.reason, row.message) == (3, 8, None)
    assert steps.prefix_columns(spark, root).columns[:3] == ["ROUND_END.DEMO_NAME", "ROUND_END.SEQ", "ROUND_END.TICK"]


def test_advanced_scoreboard_counts_each_kind_of_contribution(spark, root):
    """Player 1 killed, 2 assisted, 4 survived; 3 did none of it."""
    got = {_short(r.steamid): tuple(r)[2:] for r in players.advanced_scoreboard(spark, root).collect()}
    assert got == {1: (1, 100.0, 1.0, 1, 0, 0, 0), 2: (1, 0.0, 1.0, 0, 0, 0, 0), 3: (1, 0.0, 0.0, 0, 0, 0, 0), 4: (1, 0.0, 1.0, 0, 0, 0, 0)}
