"""Typed event tables on small invented records: types, exact values and reruns."""

from decimal import Decimal

from builders import events_df
from matchlake.plans.typed_tables import column_names, json_values, write_typed_tables

RECORDS = [
    '{"id": 76561197960265729, "big": 17300000000000000001, "x": 1, "flag": true, "mixed": 1.50, "none": null, "Tick": 7}',
    '{"id": 5, "big": 3, "x": 2.5, "flag": false, "mixed": "a b", "none": null, "huge": 123456789012345678901}',
    '{"id": 1, "id": null, "late": {"k": [1, 2]}}',
]


def test_types_cover_all_values(spark, tmp_path):
    rows = [(f"m{i}", i, "odd_event", i, text) for i, text in enumerate(RECORDS)] + [("m0", 9, "bare", None, {}), ("m0", 10, "odd_event", 1, '{"cut": ')]
    out = str(tmp_path / "typed")
    for _ in range(2):
        found = {(r.event_name, r.field): (r.field_type, r.filled, r.records) for r in write_typed_tables(events_df(spark, rows), out).collect()}
    assert found == {("odd_event", f): (t, n, 3) for f, t, n in [
        ("id", "bigint", 2), ("big", "decimal(20,0)", 2), ("x", "double", 2), ("flag", "boolean", 2), ("mixed", "string", 2),
        ("none", "string", 0), ("Tick", "bigint", 1), ("huge", "double", 1), ("late", "string", 1)]}
    table = {r.seq: r for r in spark.read.parquet(f"{out}/event_name=odd_event").collect()}
    assert len(table) == 3
    assert (table[0].id, table[0].big, table[0].x, table[0].mixed, table[0].Tick_2) == (76561197960265729, Decimal("17300000000000000001"), 1.0, "1.5", 7)
    assert (table[1].mixed, table[1].flag, table[2].id, table[2].late) == ("a b", False, None, '{"k":[1,2]}')
    assert spark.read.parquet(f"{out}/event_name=bare").columns == ["demo_name", "seq", "tick"]


def test_column_names_stay_apart():
    assert column_names(["seq", "a", "A", "", "a_2"]) == ["seq_2", "a", "A_2", "_", "a_2_2"]


def test_payloads_are_parsed_once_for_text_and_once_for_kinds(spark):
    plan = events_df(spark, []).select(json_values("attrs"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("from_json") == 2
