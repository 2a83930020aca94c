"""Trades and clutches on a small invented match with known answers."""


from builders import BASE_ID, events_df, pid
from matchlake.operators import events, rounds, tactics

DEMO = "scrim_2026-04-01_10.dem"


def _match(spark):
    rows, seq = [], iter(range(1, 1000))
    rows.append((DEMO, next(seq), "round_announce_match_start", 10, {}))
    for tick, swap in ((20, False), (1010, True)):
        for p in range(1, 7):
            side = (3 if p <= 3 else 2) if not swap else (2 if p <= 3 else 3)
            rows.append((DEMO, next(seq), "player_spawn", tick,
                         {"player_steamid": pid(p), "player_name": f"p{p}", "teamnum": side}))
    kills = [(100, 4, 1), (200, 2, 4), (300, 5, 2), (500, 3, 5), (600, 3, 6), (1100, 1, 4), (1500, 5, 1)]
    for tick, a, v in kills:
        rows.append((DEMO, next(seq), "player_death", tick,
                     {"attacker_steamid": pid(a), "attacker_name": f"p{a}", "player_steamid": pid(v),
                      "player_name": f"p{v}", "assister": 0, "headshot": False, "weapon": "ak47"}))
    rows.append((DEMO, next(seq), "round_end", 1000, {"winner": 3}))
    rows.append((DEMO, next(seq), "round_end", 2000, {"winner": 2}))
    return events_df(spark, rows)


def _inputs(ge):
    starts = events.match_start_ticks(ge)
    spans = tactics.live_round_spans(ge, starts)
    sides = tactics.round_sides(ge, spans)
    return starts, sides, tactics.sided_round_kills(ge, starts, spans, sides)


def test_round_sides_follow_spawns(spark):
    _, sides, _ = _inputs(_match(spark))
    got = {(r["round_no"], r["steamid"]): r["side"]
           for r in sides.collect()}
    assert got[(1, pid(1))] == 3 and got[(2, pid(1))] == 2 and got[(2, pid(6))] == 3


def test_trades_within_window(spark):
    ge = _match(spark)
    _, _, kills = _inputs(ge)
    rates = spark.createDataFrame([], "demo_name string, tick_rate int")
    summary = tactics.trade_summary(tactics.trades(kills, rates, 5.0))
    got = {r["steamid"] - BASE_ID: (r["trade_kills"], r["traded_deaths"]) for r in summary.collect()}
    assert got == {1: (0, 1), 2: (1, 1), 3: (1, 0), 4: (0, 1), 5: (1, 0)}


def test_clutch_one_versus_two(spark):
    ge = _match(spark)
    starts, sides, kills = _inputs(ge)
    got = tactics.clutches(kills, sides, rounds.round_outcomes(ge, starts)).collect()
    assert [(r["round_no"], r["steamid"], r["side"], r["opponents"]) for r in got] == [
        (1, pid(3), 3, 2)]


def _sided(spark, deaths, spawned):
    """One live round won by side 3: ``deaths`` in order, ``spawned`` as player -> side."""
    sides = spark.createDataFrame([("d", 1, str(p), p, s) for p, s in spawned.items()],
                                  "demo_name string, round_no int, who string, steamid bigint, side int")
    kills = spark.createDataFrame([("d", 1, 10 * i, i, str(p), spawned[p]) for i, p in enumerate(deaths, 1)],
                                  "demo_name string, round_no int, tick int, seq bigint, v_who string, v_side int")
    won = spark.createDataFrame([("d", 1, 3, True)], "demo_name string, round_no int, winner int, live boolean")
    return [(r["steamid"], r["opponents"]) for r in tactics.clutches(kills, sides, won).collect()]


def test_clutch_lists_survivors_and_counts_the_opening(spark):
    one_against_two = {1: 3, 2: 2, 3: 2}
    assert _sided(spark, [2, 3], one_against_two) == [(1, 2)]
    assert _sided(spark, [2, 1], one_against_two) == []


def test_round_features_ignore_what_happens_late(spark):
    headers = spark.createDataFrame([], "demo_name string, playback_time double, playback_ticks bigint")
    kill = {"attacker_steamid": pid(4), "attacker_name": "p4", "player_steamid": pid(1), "player_name": "p1"}

    def features(tick):
        rows = [(DEMO, 1, "round_announce_match_start", 1, {})]
        rows += [(DEMO, 2 + i, "player_spawn", 5, {"player_steamid": pid(p), "player_name": f"p{p}", "teamnum": s})
                 for i, (p, s) in enumerate([(1, 3), (4, 2)])]
        rows += [(DEMO, 5, "player_death", tick, kill), (DEMO, 6, "bomb_planted", tick, {"site": 1}), (DEMO, 7, "round_end", 9000, {"winner": 2})]
        return tactics.round_features(events_df(spark, rows), headers).select("opening_t", "bomb_planted").collect()

    assert [tuple(r) for r in features(500)] == [(1.0, 1.0)]
    assert [tuple(r) for r in features(8000)] == [(0.5, 0.0)]
