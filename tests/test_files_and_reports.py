"""Landing-folder, ingest and report jobs against plain-Python versions of the same rules."""

import hashlib
import zlib

import pandas as pd

from compare import rows_of
from builders import data_dir
from matchlake.plans import report
from matchlake.sources import files


def _files(spark, sf="odd"):
    return spark.read.parquet(f"{data_dir(sf)}/demo_files.parquet")


def test_duplicate_and_download_checks_on_built_rows(spark):
    import datetime as dt

    t = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    # Made-up landing folder: two copies of one replay, a partial file and a non-demo file.
    landing = spark.createDataFrame([
        ("/l/a_2026-01-01_10.dem", t, 3, bytearray(b"abc")),
        ("/l/copy/a_2026-01-01_10.dem", t, 3, bytearray(b"abc")),
        ("/l/b_2026-01-02_11.dem", t, 2, bytearray(b"xy")),
        ("/l/c_2026-01-02_11.dem.part", t, 1, bytearray(b"z")),
        ("/l/empty.dem", t, 0, bytearray(b"")),
    ], "path string, modification_time timestamp, length bigint, content binary")
    listing = spark.createDataFrame([
        ("a_2026-01-01_10.dem", 3, t), ("b_2026-01-02_11.dem", 10, t), ("b_2026-01-02_11.dem", None, t),
        ("c_2026-01-02_11.dem", 5, t), ("c_2026-01-02_11.dem", 7, t), ("notes.txt", 1, t), ("empty.dem", 4, t),
    ], "file_name string, size bigint, listed_at timestamp")
    dups = files.duplicate_demos(files.demo_manifest(landing)).collect()
    assert [(r["n_files"], r["n_contents"], r["collision"], r["paths"]) for r in dups] == [
        (2, 1, False, ["/l/a_2026-01-01_10.dem", "/l/copy/a_2026-01-01_10.dem"])]
    pend = files.pending_demos(listing, landing).collect()
    assert [(r["file_name"], r["listed_size"]) for r in pend] == [("c_2026-01-02_11.dem", 7)]
    part = sorted((r["path"], r["listed_size"]) for r in files.partial_downloads(listing, landing).collect())
    assert part == [("/l/b_2026-01-02_11.dem", 10), ("/l/empty.dem", 4)]


def test_report_json_round_trip(spark, tmp_path):
    direct = rows_of(report.match_report(spark, data_dir("odd")))
    out = str(tmp_path / "rep")
    back = rows_of(report.report_json_export(spark, data_dir("odd"), out))
    assert back == direct
    again = rows_of(report.report_json_export(spark, data_dir("odd"), out))
    assert again == direct


def test_analysis_reports_parse_to_report_rows(spark, tmp_path):
    import json

    reports = report.analyze_matches(spark, data_dir("odd"), str(tmp_path / "an")).collect()
    nested = {r["demo_name"]: r for r in report.match_report(spark, data_dir("odd")).collect()}
    assert len(reports) == 3 * len(nested)
    for r in reports:
        if r["report"] != "kda":
            continue
        want = [row.asDict() for row in nested[r["demo_name"]]["data"]]
        assert json.loads(r["data"]) == want
        first = [row.asDict() for row in nested[r["demo_name"]]["score_first_half"]]
        assert json.loads(r["score_first_half"]) == first


def test_rewriting_some_keys_keeps_the_others(spark, tmp_path):
    from pyspark.sql import types as T

    from matchlake.sources.sinks import read_json, write_json_replacing

    schema = T.StructType([T.StructField("demo_name", T.StringType()), T.StructField("v", T.LongType())])
    out = str(tmp_path / "j")
    first = spark.createDataFrame([(f"d{i}.dem", i) for i in range(40)], schema)
    write_json_replacing(first, out, schema, buckets=8)
    again = spark.createDataFrame([("d3.dem", 300), ("d17.dem", 1700), ("new.dem", 5)], schema)
    write_json_replacing(again, out, schema, buckets=8)
    got = {r["demo_name"]: r["v"] for r in read_json(spark, out, schema).collect()}
    want = {f"d{i}.dem": i for i in range(40)}
    want.update({"d3.dem": 300, "d17.dem": 1700, "new.dem": 5})
    assert got == want


def test_a_partition_is_written_as_one_file(spark, tmp_path):
    from matchlake.sources.sinks import write_table

    rows = spark.range(4000, numPartitions=8).selectExpr("id", "id % 5 AS kind")
    write_table(rows, str(tmp_path / "t"), ["kind"])
    assert len(list((tmp_path / "t").glob("kind=*/*.parquet"))) == 5
    assert spark.read.parquet(str(tmp_path / "t")).count() == 4000
