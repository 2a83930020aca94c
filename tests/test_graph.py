"""Iterative graph jobs against small brute-force versions."""

import numpy as np

from builders import players_df
from matchlake.operators import graph
from matchlake.operators.components import connected_components


def test_communities_are_components(spark):
    rows = [("m1", 10, "a", 1, "T"), ("m1", 20, "b", 2, "CT"), ("m2", 20, "b", 1, "T"),
            ("m2", 30, "c", 2, "CT"), ("m3", 50, "e", 1, "T"), ("m3", 40, "d", 2, "T"),
            ("m4", 60, "f", 1, "T"), ("m4", 0, "bot", 2, None), ("m5", 40, "d", 1, "T"),
            ("m5", 40, "d", 1, "T")]
    out = {r["steamid"]: (r["community"], r["members"])
           for r in graph.roster_communities(players_df(spark, rows)).collect()}
    assert out == {10: (10, 3), 20: (10, 3), 30: (10, 3), 40: (40, 2), 50: (40, 2), 60: (60, 1)}


def test_weighted_pagerank_matches_power_iteration(spark):
    edges = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 2.0), (3, 1, 1.0), (4, 3, 5.0), (1, 5, 1.0)]
    df = spark.createDataFrame(edges, "v long, a long, w double")
    got = {r["steamid"]: r["score"] for r in graph.weighted_pagerank(df, "v", "a", "w").collect()}
    ids = sorted({x for e in edges for x in e[:2]})
    idx = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    m = np.zeros((n, n))
    for v, a, w in edges:
        m[idx[v], idx[a]] += w
    out = m.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(1000):
        dang = s[out == 0].sum()
        flow = (s[out > 0, None] * (m[out > 0] / out[out > 0, None])).sum(axis=0)
        s = 0.15 / n + 0.85 * (flow + dang / n)
    assert abs(sum(got.values()) - 1.0) < 1e-8
    for v in ids:
        assert abs(got[v] - s[idx[v]]) < 1e-8


def test_long_chain_is_one_community(spark):
    rows = [r for i in range(1000) for r in ((f"m{i}", 1000 + (i * 8) % 1001, "a", 1, "T"), (f"m{i}", 1000 + ((i + 1) * 8) % 1001, "b", 2, "CT"))]
    out = graph.roster_communities(players_df(spark, rows)).collect()
    assert {(r["community"], r["members"]) for r in out} == {(1000, 1001)}


def test_components_of_random_graphs(spark):
    rng = np.random.default_rng(3)
    edges = [tuple(map(int, e)) for e in rng.integers(0, 400, (300, 2))] + [(7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "x long, y long"), "x", "y").collect()}
    label = {n: n for e in edges[:-1] for n in e}
    for _ in label:
        for x, y in edges[:-1]:
            label[x] = label[y] = min(label[x], label[y])
    assert found == label
