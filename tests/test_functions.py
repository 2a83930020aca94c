"""Scalar column functions against Python's own implementations."""

import zlib

from pyspark.sql import functions as F

from matchlake.functions import crc32_hex, date_slice, is_json_object, parse_date, strip_suffix


def test_crc32_matches_zlib(spark):
    data = [b"123456789", b"", b"\x00\xff" * 100, "héllo".encode()]
    df = spark.createDataFrame([(bytearray(d),) for d in data], "c binary")
    got = [r[0] for r in df.select(crc32_hex("c")).collect()]
    assert got == [format(zlib.crc32(d), "08x") for d in data]
    assert got[:2] == ["cbf43926", "00000000"]


def test_date_slice_equals_python_slice(spark):
    paths = ["/landing/pug_2023-05-19_21.dem", "short_12.dem", "a.dem", "", "x" * 17,
             "/d/retake247_hub_2026-07-01_00.dem", "/d/1234567890123.dem"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    rows = df.select(date_slice("path").alias("raw"), parse_date(date_slice("path")).alias("d")).collect()
    assert [r["raw"] for r in rows] == [p[-17:-7] for p in paths]
    assert str(rows[0]["d"]) == "2023-05-19"
    assert rows[1]["raw"] == "short" and rows[1]["d"] is None


def test_strip_suffix(spark):
    df = spark.createDataFrame([("a.dem",), ("a.dem.part",), ("A.DEM",)], "n string")
    assert [r[0] for r in df.select(strip_suffix("n", ".dem")).collect()] == ["a", "a.dem.part", "A.DEM"]


def test_strict_json_object(spark):
    cases = {'{"a": 1}': True, '  {"a": 1}\n': True, "{}": True, '{"a": 1': False, "{'a': 1}": False,
             '{"a": 1} x': False, '{"a":1}{"b":2}': False, '{"a":1}]': False, '{"a":1}}': False,
             '{"a":1}, {"b":2}': False, "[1]": False, '"s"': False, "null": False, "": False,
             '{"a": NaN}': False, "/*c*/{}": False,
             '{"a": 1, "a": 2}': True, '{"a": {"b": 1, "b": 2}}': True, '{"a": 1}] x': False}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r[0]: r[1] for r in df.select("s", is_json_object("s")).collect()}
    assert got.pop(None) is False
    assert got == cases


def test_cap_keeps_null(spark):
    from matchlake.functions import cap_hit
    df = spark.createDataFrame([(150,), (None,), (-5,), (100,)], "v int")
    assert [r[0] for r in df.select(cap_hit("v")).collect()] == [100, None, -5, 100]
    assert df.select(F.least("v", F.lit(100))).collect()[1][0] == 100


def test_fields_keep_only_their_declared_json_type(spark):
    from builders import events_df, pid
    from matchlake.operators.events import death_events
    # Invented payloads, some of them broken on purpose.
    texts = ['{"weapon": "ak47", "attacker_steamid": %d, "headshot": true}' % pid(1), '{"weapon": 47, "attacker_steamid": "5"}',
             '{"weapon": {"a": 1}, "headshot": false}', '{"weapon": "awp"} x', '{"weapon": "awp"}]', '{"weapon": "47", "weapon": "48"}', None]
    ge = events_df(spark, [("d", i, "player_death", i, t) for i, t in enumerate(texts)])
    got = {r["seq"]: (r["weapon"], r["attacker_steamid"], r["headshot"]) for r in death_events(ge).collect()}
    none = (None, None, None)
    assert got == {0: ("ak47", pid(1), True), 1: none, 2: (None, None, False), 3: none, 4: none, 5: ("48", None, None), 6: none}
