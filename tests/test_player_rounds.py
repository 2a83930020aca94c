"""Player rounds, match winners and worth of kills on small invented matches with known answers."""

import pytest
from builders import BASE_ID, events_df, pid, players_df
from matchlake.operators import events, player_rounds, rounds, tactics

DEMO = "scrim_2026-04-01_10.dem"


def _match(spark, played):
    """``played``: per round its winner, the players' sides, and kills (attacker, victim); all invented."""
    rows, seq = [], iter(range(1, 10_000))
    for i, (winner, sides, kills) in enumerate(played):
        at = 1000 * i
        rows += [(DEMO, next(seq), "player_spawn", at + 5, {"player_steamid": pid(p), "player_name": f"p{p}", "teamnum": s}) for p, s in sides.items()]
        if i == 0:
            rows.append((DEMO, next(seq), "round_announce_match_start", at + 10, {}))
        for k, (a, v) in enumerate(kills):
            tick = at + 100 + 10 * k
            rows.append((DEMO, next(seq), "player_hurt", tick, {"attacker_steamid": pid(a), "player_steamid": pid(v), "dmg_health": 130}))
            rows.append((DEMO, next(seq), "player_death", tick, {"attacker_steamid": pid(a), "attacker_name": f"p{a}", "player_steamid": pid(v),
                                                                 "player_name": f"p{v}", "assister": 0, "headshot": False, "weapon": "ak47"}))
        rows.append((DEMO, next(seq), "round_end", at + 1000, {"winner": winner}))
    return events_df(spark, rows)


START, SWAPPED = {1: 3, 2: 3, 3: 2, 4: 2}, {1: 2, 2: 2, 3: 3, 4: 3}


def test_sides_follow_the_last_spawn(spark):
    """Sides swap after the first round; in the second, player 4 dies and comes back on the other side."""
    ge = _match(spark, [(3, START, [(1, 3), (2, 1)]), (2, SWAPPED, [(1, 4), (1, 3)])])
    again = events_df(spark, [(DEMO, 9_000, "player_spawn", 1500, {"player_steamid": pid(4), "player_name": "p4", "teamnum": 2})])
    got = {(r.round_no, r.steamid - BASE_ID): (r.side, r.won, r.kills, r.damage, r.died) for r in player_rounds.player_rounds(ge.unionByName(again)).collect()}
    assert got == {
        (1, 1): (3, True, 1, 100, True), (1, 2): (3, True, 0, 0, False), (1, 3): (2, False, 0, 0, True), (1, 4): (2, False, 0, 0, False),
        (2, 1): (2, True, 1, 100, False), (2, 2): (2, True, 0, 0, False), (2, 3): (3, False, 0, 0, True), (2, 4): (2, True, 0, 0, False)}


@pytest.mark.parametrize("winners,expected", [([3, 2, 2, 1], (3, 0, 1, "CT")), ([3, 3, 3, 3], (2, 2, 0, "draw")), ([1, 1, 1, 1], (0, 0, 4, None)), ([2, 3, 1, 1], (0, 2, 2, "T"))])
def test_winner_follows_players_through_side_changes(spark, winners, expected):
    """Round 1 and the last one are played on the starting sides, as in overtime."""
    ge = _match(spark, [(w, s, []) for w, s in zip(winners, [START, SWAPPED, SWAPPED, START])])
    roster = players_df(spark, [(DEMO, pid(p), f"p{p}", p, "CT" if p < 3 else "T") for p in range(1, 5)])
    outcomes = rounds.round_outcomes(ge)
    (row,) = player_rounds.match_results(player_rounds.player_rounds(ge), outcomes, roster).collect()
    assert tuple(row)[1:] == expected
    assert sum(tuple(row)[1:4]) == outcomes.where("live").count()


def test_swings_match_a_replay(spark):
    played = [(3, START, [(1, 3), (1, 4)]), (2, START, [(3, 1), (3, 2)]), (3, START, [(3, 1), (2, 2), (1, 4)]), (2, SWAPPED, [(1, 3), (3, 1), (2, 4)])]
    ge = _match(spark, played)
    starts = events.match_start_ticks(ge)
    spans = tactics.live_round_spans(ge, starts)
    sides = tactics.round_sides(ge, spans)
    states = player_rounds.round_states(sides, tactics.sided_round_kills(ge, starts, spans, sides), rounds.round_outcomes(ge, starts))
    got = {r.steamid - BASE_ID: (r.added, r.lost) for r in player_rounds.win_probability_added(states, sides).collect()}

    visits, deaths = {}, []
    for winner, side, kills in played:
        alive = {3: 2, 2: 2}
        visits.setdefault((2, 2), []).append(winner == 3)
        for a, v in kills:
            before = alive[3], alive[2]
            alive[side[v]] -= 1
            deaths.append((a, v, side, before, (alive[3], alive[2])))
            visits.setdefault((alive[3], alive[2]), []).append(winner == 3)
    worth = {s: sum(w) / len(w) for s, w in visits.items()}
    expected = {p: [0.0, 0.0] for p in range(1, 5)}
    for a, v, side, before, after in deaths:
        swing = (worth[before] - worth[after]) * (1 if side[v] == 3 else -1)
        expected[v][1] += swing
        if side[a] != side[v]:
            expected[a][0] += swing
    assert {p: pytest.approx(tuple(e)) for p, e in expected.items()} == got
