"""Regular squads against all intersections of teams; teams are made up."""

import random
from itertools import combinations

import pytest
from builders import pid, players_df
from matchlake.operators.squads import line_ups, regular_squads


def brute(teams, min_matches):
    """``teams``: (players, result). Every squad is the common part of the teams that hold it."""
    found, new = set(), {frozenset(t) for t, _ in teams}
    while new:
        found |= new
        new = {a & b for a, b in combinations(found, 2)} - found
    out = {}
    for squad in found:
        results = [r for t, r in teams if squad <= set(t)]
        if len(squad) > 1 and len(results) >= min_matches and frozenset.intersection(*[frozenset(t) for t, _ in teams if squad <= set(t)]) == squad:
            out[tuple(sorted(squad))] = (len(results), results.count("win"), results.count("loss"), results.count("draw"))
    return out


@pytest.mark.parametrize("seed,min_matches", [(1, 2), (2, 3)])
def test_matches_all_intersections(spark, seed, min_matches):
    rng = random.Random(seed)
    roster, results, teams = [], [], []
    for m in range(14):
        demo, winner = f"m{m}.dem", rng.choice(["CT", "T", "draw", None])
        people = rng.sample(range(1, 13), 9)
        sides = {"CT": people[:5], "T": people[5:]} if m % 5 else {"CT": [1, 2, 3, 4, 5], "T": people[:0]}
        for side, members in sides.items():
            roster += [(demo, pid(p), f"p{p}", p, side) for p in members]
            teams.append((members, {None: None, "draw": "draw", side: "win"}.get(winner, "loss")))
        roster += [(demo, 0, "bot", 90, "CT"), (demo, 0, "bot", 91, "T"), (demo, pid(50), "coach", 50, None)]
        if m != 3:  # a match without a result row
            results.append((demo, winner))
        else:
            teams[-2:] = [(t, None) for t, _ in teams[-2:]]
    found = regular_squads(line_ups(players_df(spark, roster), spark.createDataFrame(results, "demo_name string, winner string"), min_matches), min_matches).collect()
    assert len({tuple(r.players) for r in found}) == len(found)
    assert {tuple(r.players): tuple(r)[1:] for r in found} == {tuple(map(pid, k)): v for k, v in brute(teams, min_matches).items()}


def test_same_team_twice_and_no_team_at_all(spark):
    roster = [(f"m{m}.dem", pid(p), None, p, "T") for m in range(2) for p in (1, 2, 3)]
    results = spark.createDataFrame([("m0.dem", "T")], "demo_name string, winner string")
    assert [tuple(r) for r in regular_squads(line_ups(players_df(spark, roster), results, 2)).collect()] == [([pid(1), pid(2), pid(3)], 2, 1, 0, 0)]
    assert regular_squads(line_ups(players_df(spark, roster[:3]), results, 2)).count() == 0
