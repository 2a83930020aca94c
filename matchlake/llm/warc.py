"""WARC archives: a writer with revisit records and a splittable reader.

Every page becomes one gzip member holding one WARC record. Pages with the same
payload are stored once: the page with the smallest id is a ``response``, the
others are ``revisit`` records that point to it.

The reader splits archives into byte ranges. A task looks for the gzip magic in
its range, takes a candidate for a member only if it inflates to a WARC header,
and owns the records that start inside its range, reading past the end of the
range for the last one. So one large archive is read by many tasks, and no
record is read twice or missed.

Archives are opened with ``pyarrow.fs``, by local path or URI of any file
system that it knows; the folder must be one that all executors share.

Defined results: a null payload is empty; a null address is left out of the
record; line breaks in an address are escaped; an empty table writes no
archive; damaged members are skipped up to the next valid one.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.ranges import default_blocks
from matchlake.llm.storage import saved

MAGIC = b"\x1f\x8b\x08"
_STEP = 1 << 16
RECORD_SCHEMA = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(5, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _record(kind: str, record_id: str, uri: str | None, date: str, digest: str, n_bytes: int, refers_to: str | None, payload: bytes) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n".encode()
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date}
    if uri is not None:
        fields["WARC-Target-URI"] = uri.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<{refers_to}>"}
    fields |= {"WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response", "Content-Length": len(http) + len(payload)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return _gzip(head.encode() + http + payload + b"\r\n\r\n")


def _responses(date: str):
    def pack(batches):
        for batch in batches:
            payloads = [p or b"" for p in batch.column("payload").to_pylist()]
            digests = [base64.b32encode(hashlib.sha1(p).digest()).decode() for p in payloads]
            ids, uris = batch.column("record_id").to_pylist(), batch.column("uri").to_pylist()
            members = [_record("response", i, u, date, d, len(p), None, p) for i, u, d, p in zip(ids, uris, digests, payloads)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("record_id"), batch.column("uri"), pa.array(digests), pa.array([len(p) for p in payloads], pa.int64()), pa.array(members, pa.binary())],
                names=["page_id", "record_id", "uri", "digest", "n_bytes", "member"])
    return pack


def _archive(folder: str, date: str):
    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        handle, length = None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if handle is None:
                    store.create_dir(root, recursive=True)
                    handle = store.open_output_stream(f"{root}/{name}", compression=None)
                member = row["member"]
                if row["refers_to"] is not None:
                    member = _record("revisit", row["record_id"], row["uri"], date, row["digest"], row["n_bytes"], row["refers_to"], b"")
                length += handle.write(member)
        if handle is not None:
            handle.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "length": [length]})
    return write


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) to WARC files in ``folder``.

    Returns the files written (``path, length``); only these are complete, a
    lost task may leave others. Equal payloads of at least ``revisit_bytes``
    are stored once. Record ids are ``urn:page:<page_id>``. Pages are packed
    where they lie and only packed records are moved.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = pages.select("page_id", F.sha1(payload).alias("sha1"), F.length(payload).alias("n")).where(F.col("n") >= revisit_bytes)
    shared = digests.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = (digests.join(shared, "sha1").where("page_id > first")
                .select("page_id", F.concat(F.lit("urn:page:"), "first").alias("refers_to")))
    packed = pages.select("page_id", F.concat(F.lit("urn:page:"), "page_id").alias("record_id"), F.col("url").alias("uri"), payload.alias("payload")).mapInArrow(
        _responses(date), f"page_id {dict(pages.dtypes)['page_id']}, record_id string, uri string, digest string, n_bytes long, member binary")
    return saved(packed.join(revisits, "page_id", "left").mapInArrow(_archive(folder, date), "path string, length long"), "archives")


def _inflate(handle, at: int) -> tuple[bytes, int] | None:
    """The member at ``at`` and where it ends, or None if no WARC record is there."""
    unpacker, parts, head = zlib.decompressobj(31), [], b""
    while not unpacker.eof:
        handle.seek(at)
        data = handle.read(_STEP)
        try:
            part = unpacker.decompress(data)
        except zlib.error:
            return None
        at += len(data) - len(unpacker.unused_data)
        parts.append(part)
        if len(head) < 7:
            head += part[:7]
            if not b"WARC/1.".startswith(head[:7]):
                return None
        if not data:
            return None
    return b"".join(parts), at


def members(handle, start: int, stop: int) -> Iterator[bytes]:
    """Inflated records of the members that start in ``start:stop``."""
    at = start
    while at < stop:
        handle.seek(at)
        data = handle.read(min(_STEP, stop - at) + len(MAGIC) - 1)
        found = data.find(MAGIC)
        if found < 0:
            at += max(1, len(data) - len(MAGIC) + 1)
        elif member := _inflate(handle, at + found):
            record, at = member
            yield record
        else:
            at += found + 1


def parse(record: bytes) -> dict:
    """Fields of one record; digest and size describe the full payload, also for a revisit."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode()
    length = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"]) if revisit else len(payload)
    return {"record_id": fields["WARC-Record-ID"][1:-1], "record_type": fields["WARC-Type"], "target_uri": fields.get("WARC-Target-URI"),
            "refers_to": fields["WARC-Refers-To"][1:-1] if revisit else None, "payload_bytes": length, "payload_digest": digest, "payload": payload}


def _reader(payloads: bool):
    schema = RECORD_SCHEMA if payloads else RECORD_SCHEMA.remove(RECORD_SCHEMA.get_field_index("payload"))

    def read(batches):
        for batch in batches:
            for part in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(part["path"])
                with store.open_input_file(path) as handle:
                    rows, held = [], 0
                    for record in members(handle, part["start"], part["stop"]):
                        rows.append(parse(record))
                        held += len(record)
                        if held > 1 << 24:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)
    return read


def read_archives(archives: DataFrame, range_bytes: int = 8 << 20, payloads: bool = True) -> DataFrame:
    """Records of ``archives`` (``path, length``), read in ranges of ``range_bytes``."""
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes).cast("long")))
    parts = archives.select("path", "length", start.alias("start")).select("path", "start", F.least("length", F.col("start") + range_bytes).alias("stop"))
    schema = "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, payload_digest string"
    # Without a number, Spark would merge these few small rows into one task.
    tasks = min(parts.count(), 16 * max(archives.sparkSession.sparkContext.defaultParallelism, default_blocks(archives)))
    return parts.repartition(max(1, tasks)).mapInArrow(_reader(payloads), schema + ", payload binary" * payloads)
