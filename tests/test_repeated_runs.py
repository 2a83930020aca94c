"""Runs that are repeated, or follow other batches, into one output folder."""

import os

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from matchlake.plans import report, steps
from matchlake.sources.files import demo_manifest
from matchlake.sources.tables import TABLE_NAMES, table_path


def tables(spark, folder, events):
    source = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    for name in TABLE_NAMES:
        rows = spark.read.parquet(table_path(source, name))
        (rows.where(events) if name == "game_events" else rows).write.parquet(table_path(str(folder), name))
    return str(folder)


@pytest.mark.parametrize("sink", [steps.csv_sink, steps.report_json_sink, steps.split_by_event_type])
def test_sinks_replace_an_earlier_run(spark, tmp_path, sink):
    folder, out = f"{os.environ['TEST_DATA_DIR']}/sf0.001", str(tmp_path / "out")
    first = rows_of(sink(spark, folder, out))
    assert first and rows_of(sink(spark, folder, out)) == first
    if sink is steps.csv_sink:
        assert first == rows_of(spark.read.parquet(table_path(folder, "players")))


def test_analysis_runs_twice_and_on_clean_input(spark, tmp_path):
    clean = tables(spark, tmp_path / "clean", F.try_parse_json("attrs").isNotNull())
    out = str(tmp_path / "out")
    first = rows_of(report.analyze_matches(spark, clean, out))
    assert first and rows_of(report.analyze_matches(spark, clean, out)) == first


def test_ingested_types_are_written_with_rosters_and_headers(spark, tmp_path):
    folder = tables(spark, tmp_path / "t", F.lit(True))
    rows = {r["table"]: r["rows"] for r in steps.split_by_event_type(spark, folder, str(tmp_path / "out")).collect()}
    assert rows["players"] == spark.read.parquet(table_path(folder, "players")).count()
    assert {"match_headers", "player_death", "round_end"} <= set(rows)
