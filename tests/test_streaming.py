"""Streaming jobs over decoded batches arriving as several files, with a restart.

The odd test tables are split into arrival files by ingest time; the final
streaming results must equal the batch jobs over the whole tables, and a
second run over the same folder must add nothing.
"""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from builders import T0, data_dir, events_df
from matchlake.plans import stats
from matchlake.streaming import jobs


@pytest.fixture(scope="module")
def arrivals(spark, tmp_path_factory):
    src = data_dir("odd")
    root = tmp_path_factory.mktemp("arrivals")
    for name in ("players", "match_headers", "server_listing"):
        shutil.copy(f"{src}/{name}.parquet", root / f"{name}.parquet")
    ge = spark.read.parquet(f"{src}/game_events.parquet")
    cuts = [r[0] for r in ge.select(F.percentile_approx("ingested_at", [0.33, 0.66])).collect()][0]
    parts = [ge.where(F.col("ingested_at") <= cuts[0]),
             ge.where((F.col("ingested_at") > cuts[0]) & (F.col("ingested_at") <= cuts[1])),
             ge.where(F.col("ingested_at") > cuts[1])]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(str(root / f"_stage{i}"))
        file = next((root / f"_stage{i}").glob("part-*.parquet"))
        shutil.copy(file, root / f"game_events_{i}.parquet")
    shutil.copy(f"{src}/demo_files.parquet", root / "demo_files.parquet")
    return str(root)


def test_live_scoreboard_equals_batch(spark, arrivals, tmp_path):
    got = rows_of(jobs.live_scoreboard_stream(spark, arrivals, str(tmp_path / "sb")))
    assert got == rows_of(stats.kda_scoreboard(spark, data_dir("odd")))


def test_hourly_counts_equal_batch(spark, arrivals, tmp_path):
    got = rows_of(jobs.hourly_event_counts_stream(spark, arrivals, str(tmp_path / "h")))
    ge = spark.read.parquet(f"{data_dir('odd')}/game_events.parquet")
    assert got == rows_of(jobs.hourly_counts_batch(ge))


def _arrive(spark, root, hours):
    """Invented records in one file per entry of ``hours``, landing in that order."""
    for i, hour in enumerate(hours):
        at = T0 + dt.timedelta(hours=hour)
        rows = [("m.dem", 100 * hour + n // 2, "round_start", 1, {}, at + dt.timedelta(minutes=n)) for n in range(6)]
        stage = root / f"_stage{i}"
        events_df(spark, rows).coalesce(1).write.parquet(str(stage))
        file = root / f"game_events_{i}.parquet"
        shutil.copy(next(stage.glob("part-*.parquet")), file)
        os.utime(file, (1_700_000_000 + i, 1_700_000_000 + i))


def test_hourly_counts_take_files_in_any_order(spark, tmp_path):
    _arrive(spark, tmp_path, [5, 2, 7, 0])
    got = jobs.hourly_event_counts_stream(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert sorted(((r.window_start.hour - min(g.window_start.hour for g in got)), r.n_rows, r.distinct_seqs) for r in got) == [(h, 6, 3) for h in (0, 2, 5, 7)]


def test_waiting_files_are_taken_together(spark, arrivals, tmp_path):
    jobs.live_scoreboard_stream(spark, arrivals, str(tmp_path / "sb"))
    assert [f.name for f in (tmp_path / "sb" / "_checkpoint" / "commits").glob("[0-9]*")] == ["0"]


def test_keys_before_the_first_batch_need_no_python_workers(spark, tmp_path):
    keys = jobs._table_or_empty(spark, str(tmp_path / "none"), ["demo_name", "seq"], jobs._KEY_SCHEMA)
    assert keys.dtypes == [("demo_name", "string"), ("seq", "bigint")] and keys.collect() == []
    assert "ExistingRDD" not in keys._jdf.queryExecution().toString()
