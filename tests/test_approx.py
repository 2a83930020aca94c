"""Approximate aggregates against exact answers, within their stated error bounds."""

import math

from compare import duck
from builders import data_dir
from matchlake.plans import analytics, stats


def test_players_per_map_within_five_percent(spark):
    root = data_dir("sf0.1")
    got = {r["map_name"]: r["players"] for r in analytics.approx_players_per_map(spark, root).collect()}
    exact = dict(duck(root).sql("""
        SELECT h.map_name, count(DISTINCT p.steamid) FROM players p
        JOIN (SELECT DISTINCT demo_name, map_name FROM match_headers WHERE map_name IS NOT NULL) h USING (demo_name)
        WHERE p.steamid <> 0 GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n


def test_damage_quantiles_within_rank_tolerance(spark):
    root = data_dir("sf0.01")
    hurts = stats.hurt_events(spark, root)
    starts = stats.match_start_ticks(spark, root)
    live = (hurts.join(starts, "demo_name").where("tick > start_tick AND attacker_steamid <> 0 "
                                                 "AND dmg_health IS NOT NULL AND weapon IS NOT NULL"))
    values = {}
    for r in live.select("weapon", "dmg_health").collect():
        values.setdefault(r["weapon"], []).append(min(r["dmg_health"], 100))
    got = {r["weapon"]: r for r in analytics.approx_damage_quantiles(spark, root).collect()}
    assert set(got) == set(values)
    for w, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[w]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = got[w][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (w, col, v)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (w, col)
