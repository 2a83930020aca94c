"""Player profiles from a few made-up scoreboard lines."""

from builders import data_dir
from compare import rows_of
from matchlake.operators import combat, events
from matchlake.plans import analytics, community
from matchlake.sources.sinks import read_json, write_json_replacing
from matchlake.sources.tables import load_tables

BIG = 76400100963546462


def test_profile_fields(spark, tmp_path):
    counts = ", ".join(f"{c} long" for c in combat.SCOREBOARD_COLUMNS[3:])
    board = spark.createDataFrame([
        ("a", BIG, "old", 1, 0, 0, 5, 2, 0, 0), ("b", BIG, "new", 1, 1, 0, 3, None, None, 1), ("c", BIG, None, 1, None, None, None, 1, 0, None),
        ("a", 2, None, 2, None, None, None, 7, 0, None)], f"demo_name string, steamid long, name string, {counts}")
    matches = spark.sql("""SELECT * FROM VALUES ('a', 76400100963546462, timestamp'2026-05-01 10:00', 'win', 'de_mirage'), ('b', 76400100963546462, timestamp'2026-05-01 10:00', 'loss', 'de_mirage'),
        ('c', 76400100963546462, timestamp'2026-05-02 10:00', 'draw', null), ('a', 2L, timestamp'2026-05-01 10:00', null, 'de_mirage') AS t(demo_name, steamid, played_at, result, map_name)""")
    rated = spark.createDataFrame([(BIG, 1516.25)], "steamid long, rating double")
    weapons = spark.createDataFrame([("a", BIG, "m4a1", 2), ("b", BIG, "ak47", 1), ("c", BIG, "ak47", 1), ("a", BIG, "awp", 1)], "demo_name string, attacker_steamid long, weapon string, kills long")
    duels = spark.createDataFrame([(BIG, 9, 3), (BIG, 2, 3), (BIG, 1, 2), (2, BIG, 1)], "attacker_steamid long, player_steamid long, kills long")
    rows = community.profiles(board, matches, rated, weapons, duels)
    out = str(tmp_path / "profiles")
    for _ in range(2):
        write_json_replacing(rows, out, community.PROFILE, key="steamid")
    found = {r.steamid: tuple(r)[1:] for r in read_json(spark, out, community.PROFILE).select(*community.PROFILE.names).collect()}
    assert found == {BIG: ("new", 3, 1, 1, 1, 1516.25, 8, 3, [("de_mirage", 2, 1)], "ak47", 2, 2),
                     2: (None, 1, 0, 0, 0, None, 0, 7, [("de_mirage", 1, 0)], None, BIG, BIG)}
    assert read_json(spark, out, community.PROFILE).count() == 2


def test_winners_from_known_starts_read_the_events_less_often(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    found = analytics.match_winners(t.game_events, t.players)
    known = analytics.match_winners(t.game_events, t.players, events.match_start_ticks(t.game_events).localCheckpoint())
    scans = [df._jdf.queryExecution().optimizedPlan().toString().count("attrs#") for df in (found, known)]
    assert scans[1] < scans[0]
    assert rows_of(known) == rows_of(found) != []
