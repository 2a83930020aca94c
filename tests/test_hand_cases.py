"""Hand-computed cases for the scoreboard, damage, weapons, half scores and pruning rules."""

import pytest

from builders import events_df, pid, players_df
from matchlake.operators import combat, events, rounds

DEMO = "pug_2026-03-01_12.dem"


@pytest.fixture(scope="module")
def match(spark):
    seq = iter(range(1, 1000))
    rows = [(DEMO, next(seq), "round_announce_match_start", 100, {}),
            (DEMO, next(seq), "round_announce_match_start", 150, {})]
    deaths = [  # tick, attacker, victim, assister, headshot, weapon
        (50, 1, 3, 3, True, "ak47"), (100, 1, 3, 0, False, "ak47"), (120, 1, 3, 3, True, "ak47"),
        (200, 1, 4, 0, False, "awp"), (300, 1, 2, 0, True, "ak47"), (400, 3, 3, 0, False, "hegrenade"),
        (500, 0, 4, 0, True, "world"), (600, 9, 1, 5, True, "glock"), (700, 4, 0, 0, False, "glock"),
        (800, 0, 0, 0, False, "world")]
    for tick, a, v, s, hs, w in deaths:
        rows.append((DEMO, next(seq), "player_death", tick,
                     {"attacker_steamid": pid(a), "player_steamid": pid(v), "assister": s,
                      "headshot": hs, "weapon": w}))
    hurts = [(100, 1, 50, 5), (120, 1, 448, 120), (200, 1, 100, 0), (300, 1, 27, 3),
             (400, 3, None, 7), (500, 0, 30, 0)]
    for tick, a, h, ar in hurts:
        rows.append((DEMO, next(seq), "player_hurt", tick,
                     {"attacker_steamid": pid(a), "player_steamid": pid(2), "dmg_health": h, "dmg_armor": ar}))
    winners = [2, 2, 2, 2, 3, 3, 3, 2, 2, 2, 3, 3, 3, 3, 2, 3, 3, 2, 2, 3, 3, 3, 3, 3, 2, 3]
    for i, w in enumerate(winners):
        rows.append((DEMO, next(seq), "round_end", 1000 + 100 * i, {"winner": w}))
    ge = events_df(spark, rows)
    pl = players_df(spark, [(DEMO, pid(1), "a", 2, "CT"), (DEMO, pid(2), "b", 3, "CT"),
                            (DEMO, pid(3), "c", 4, "T"), (DEMO, pid(4), "d", 5, "T"),
                            (DEMO, pid(5), "e", 6, "T")])
    return ge, pl


def test_scoreboard(match):
    ge, pl = match
    starts = events.match_start_ticks(ge)
    board = combat.scoreboard(events.live_deaths(ge, starts), pl, starts)
    got = {r["steamid"] - 76561197960265728: tuple(r)[4:] for r in board.collect()}
    assert got == {
        1: (1, 2, 1, 1, 1, None),
        2: (None, None, None, 1, 1, 1),
        3: (1, 0, -1, 2, 1, None),
        4: (0, 0, 1, 2, 0, 1),
        5: (None, None, None, None, None, None),
    }


def test_start_tick_first_marker_wins(match):
    ge, _ = match
    row = events.match_start_ticks(ge).collect()[0]
    assert (row["start_tick"], row["n_markers"]) == (100, 2)


def test_weapon_kills_keep_attacker_zero(match):
    ge, _ = match
    wk = combat.weapon_kills(events.live_deaths(ge))
    got = sorted((r["attacker_steamid"] and r["attacker_steamid"] - 76561197960265728, r["weapon"], r["kills"])
                 for r in wk.collect())
    assert got == [(0, "world", 2), (1, "ak47", 2), (1, "awp", 1), (3, "hegrenade", 1),
                   (4, "glock", 1), (9, "glock", 1)]


def test_damage_caps_each_hit(match):
    ge, _ = match
    dmg = combat.damage_totals(events.live_hurts(ge))
    got = {r["attacker_steamid"] - 76561197960265728: (r["tot_dmg_health"], r["tot_dmg_armor"]) for r in dmg.collect()}
    assert got == {1: (227, 103), 3: (0, 7)}


def test_half_scores(match):
    ge, _ = match
    hs = rounds.half_scores(ge)
    got = {(r["half"], r["winner_starting_side"]): r["rounds"] for r in hs.collect()}
    assert got == {("first", "t"): 8, ("first", "ct"): 7, ("second", "ct"): 3, ("second", "t"): 8}


def test_round_streaks_sum_to_rounds(match):
    ge, _ = match
    st = rounds.round_win_streaks(ge).orderBy("first_round").collect()
    assert sum(r["rounds"] for r in st) == 26
    assert [(r["first_round"], r["last_round"], r["winner"]) for r in st[:3]] == [(1, 4, 2), (5, 7, 3), (8, 10, 2)]


def test_repeated_records_count_once(spark):
    import datetime as dt
    later = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
    attrs = {"attacker_steamid": pid(1), "player_steamid": pid(2), "assister": 0, "headshot": True, "weapon": "awp"}
    ge = events_df(spark, [("m.dem", 1, "round_announce_match_start", 10, {}),
                           ("m.dem", 2, "player_death", 20, attrs),
                           ("m.dem", 2, "player_death", 20, attrs, later),
                           ("m.dem", 3, "player_death", 30, '{"attacker_steamid": 7656')])
    d = events.death_events(ge).orderBy("seq").collect()
    assert len(d) == 2
    assert d[0]["attacker_steamid"] == pid(1)
    assert d[1]["attacker_steamid"] is None
