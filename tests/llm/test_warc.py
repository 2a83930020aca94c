import base64
import gzip
import hashlib
import io
import random

import pytest
from matchlake.llm import warc
from matchlake.session import new_output_dir
from pyspark.sql import functions as F

PAGES = [(5, "http://a", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "http://b\r\nX: y", None), (4, "", ""), (9, "http://c", "é" * 200_000),
         (7, "http://d", "WARC/1.1\r\n\r\nWARC-Type: response\r\n\r\n"), (8, "http://e", "<p>same</p>")]


def pages(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, record_id string")


@pytest.mark.parametrize("range_bytes", [97, 1 << 20])
def test_round_trip_in_ranges_of_any_size(spark, range_bytes):
    archives = warc.write_archives(pages(spark, PAGES), new_output_dir(spark, "warc"))
    rows = warc.read_archives(archives, range_bytes).collect()
    assert len(rows) == len(PAGES)
    found = {int(r.record_id.rsplit(":", 1)[1]): r for r in rows}
    for page_id, _, html in PAGES:
        payload, r = (html or "").encode(), found[page_id]
        first = min(p for p, _, other in PAGES if (other or "") == (html or ""))
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.payload_bytes == len(payload)
        assert (r.record_type, r.refers_to) == (("response", None) if first == page_id else ("revisit", f"urn:page:{first}"))
        assert bytes(r.payload) == (payload if first == page_id else b"")


def test_large_payloads_only_are_shared(spark):
    archives = warc.write_archives(pages(spark, PAGES), new_output_dir(spark, "warc"), revisit_bytes=12)
    assert {r.record_type for r in warc.read_archives(archives, payloads=False).collect()} == {"response"}


def test_damage_and_false_magic_are_skipped():
    def member(i):
        return warc._record("response", f"urn:page:{i}", None, "1970-01-01T00:00:00Z", "x", 1, None, b"p")
    data = warc.MAGIC + b"junk" + member(1) + gzip.compress(b"other data") + member(2)[:-30] + member(3)
    records = [warc.parse(r)["record_id"] for r in warc.members(io.BytesIO(data), 0, len(data))]
    assert records[0] == "urn:page:1" and records[-1] == "urn:page:3"


def test_empty_table(spark):
    assert warc.read_archives(warc.write_archives(pages(spark, []), new_output_dir(spark, "warc"))).count() == 0


def test_ranges_are_read_by_several_tasks(spark, tmp_path):
    table = spark.createDataFrame([(i, "u", str(random.Random(i).random()) * 50) for i in range(400)], "page_id long, url string, html string")
    records = warc.read_archives(warc.write_archives(table, str(tmp_path)), range_bytes=4096)
    assert records.count() == 400
    assert records.select(F.spark_partition_id()).distinct().count() > 3
