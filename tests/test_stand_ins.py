"""Copies of the data with stand-ins. All ids, names and secrets here are made up."""

import json

from builders import data_dir, pid
from matchlake.operators.stand_ins import id_stand_in, name_stand_in, record_with_stand_ins
from matchlake.plans import community, stats
from matchlake.sources.tables import load_tables


def test_ids_and_names_differ_and_depend_on_the_secret():
    ids = [*map(pid, range(1, 3000)), *range(1, 3000), 2**62 - 1, 2**62, 2**63 - 1, -5]
    given = {id_stand_in("a", i) for i in ids}
    assert len(given) == len(ids) and min(given) > 0 and max(given) < 2**63 and not given & set(ids)
    assert id_stand_in("a", 7) == id_stand_in("a", 7) != id_stand_in("b", 7)
    assert id_stand_in("a", 0) == 0 and name_stand_in("a", "") == ""
    assert len({name_stand_in("a", n) for n in ("x", "X", "x ", "﻿x")}) == 4


def test_only_identifying_fields_change():
    raw = ('{"attacker_steamid": 76400050022423393, "player_name":"a \\"name\\": \\\\", "xuid" : "76400050022423393", "weapon":"name", "distance": 1.50, '
           '"big": 18000000000844025832, "weapon_itemid": 99, "weapon_fauxitemid": 0, "text": "hi", "address": "", "name": null, '
           '"steamid": 0, "more": {"name": "b"}, "list": ["name", 1], "networkid": "ID_1"}')
    got = record_with_stand_ins("s", raw)
    assert '"distance": 1.50' in got
    player = id_stand_in("s", 76400050022423393)
    assert json.loads(got) == json.loads(raw) | {
        "attacker_steamid": player, "xuid": str(player), "player_name": name_stand_in("s", 'a "name": \\'), "weapon_itemid": None, "text": None,
        "networkid": None, "more": {"name": name_stand_in("s", "b")}}


def test_scoreboard_of_the_copy_is_the_same_once_turned_back(spark, tmp_path):
    root, out = data_dir("sf0.001"), str(tmp_path / "copy")
    community.shareable_dataset(spark, root, "made-up secret", out)
    copied = community.shareable_dataset(spark, root, "made-up secret", out)
    assert copied.count() == copied.select("demo_name", "seq").distinct().count() > 0
    roster = load_tables(spark, root).players.select("steamid", "name", "crosshair_code").collect()
    ids = {id_stand_in("made-up secret", r.steamid): r.steamid for r in roster}
    names = {name_stand_in("made-up secret", r.name): r.name for r in roster if r.name is not None} | {None: None}
    back = sorted((r.demo_name, ids[r.steamid], names[r.name], *r[3:]) for r in stats.kda_scoreboard(spark, out).collect())
    same = lambda rows: sorted(map(repr, rows))
    assert same(back) == same(tuple(r) for r in stats.kda_scoreboard(spark, root).collect())
    written = load_tables(spark, out).players
    assert written.count() == len(roster) and written.where("crosshair_code is not null").isEmpty()
    assert not {r.steamid for r in written.collect()} & {r.steamid for r in roster} - {0}
