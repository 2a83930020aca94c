"""Removal of passages that an earlier document already holds.

Every window of ``size`` consecutive words gets a Rabin-Karp hash. Documents are
cut into blocks of consecutive ids. Tasks send the distinct hashes of each
block, packed by hash range; for each range Spark counts in which blocks a hash
occurs and tells every block which of its hashes an earlier block has. Within a
block the order of ids decides. Windows that start in a document with a smaller
id are repeats; overlapping repeats merge into maximal removal intervals.

Texts move once, hashes once, and only repeats travel back. Windows are compared
by 64-bit hashes of the exact words.

Defined results: a null text has no words; a text shorter than a window loses
nothing; a window repeated within one document only is kept; windows are judged
on the texts as given, so a passage stays in the first document that holds it.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.blobs import by_range, pack, unpack
from matchlake.llm.ranges import block_bounds, block_of
from matchlake.llm.words import SPACED, covered, kept_words, split_words, text_chunks, windows


def _block_hashes(size: int, ranges: int, chunk_bytes: int = 1 << 23):
    def send(batches):
        held, n = defaultdict(list), 0

        def packed():
            rows = [(part, block, pack(hashes[at])) for block, parts in held.items()
                    for hashes in [np.unique(np.concatenate(parts))] for part, at in by_range(hashes, ranges)]
            held.clear()
            columns = list(zip(*rows)) or [[], [], []]
            return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.binary())], names=["part", "block", "hashes"])

        for batch in batches:
            blocks = batch.column("block").to_numpy()
            for first, chunk in text_chunks(batch.column("text").to_pylist()):
                words = split_words(chunk, SPACED)
                hashes, at = windows(words, size)
                of = blocks[first:first + len(chunk)][words.text_of[at]]
                for block in np.unique(of):
                    held[int(block)].append(hashes[of == block])
                n += sum(map(len, chunk))
                if n >= chunk_bytes:
                    yield packed()
                    n = 0
        yield packed()
    return send


def _seen_earlier(table: pa.Table) -> pa.Table:
    """For each block, which hashes of this range an earlier block has too."""
    blocks = table.column("block").to_numpy()
    order = np.argsort(blocks, kind="stable")
    parts = table.column("hashes").to_pylist()
    values = [unpack(parts[i]) for i in order]
    block = np.repeat(blocks[order], [len(v) for v in values])
    hashes = np.concatenate(values)
    order = np.argsort(hashes, kind="stable")
    hashes, block = hashes[order], block[order]
    first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
    repeated = block > np.repeat(block[first], np.diff(np.append(first, len(hashes))))
    hashes, block = hashes[repeated], block[repeated]
    found = np.unique(block)
    return pa.table({"block": pa.array(found, pa.int32()), "hashes": pa.array([pack(np.unique(hashes[block == b])) for b in found], pa.binary())})


def _remove(size: int, id_type: pa.DataType):
    schema = pa.schema([("doc_id", id_type), ("n_words", pa.int64()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), ("kept_text", pa.binary())])

    def remove(docs: pa.Table, repeats: pa.Table) -> pa.Table:
        docs = docs.sort_by("doc_id")
        ids, texts = docs.column("doc_id"), docs.column("text").to_pylist()
        seen = np.sort(np.concatenate([np.zeros(0, np.uint64), *map(unpack, repeats.column("hashes").to_pylist())]))
        number = np.cumsum(np.append(0, np.diff(ids.to_numpy()) != 0)) if len(texts) else np.zeros(0, np.int64)
        own_hashes, own_docs = [], []
        for first, chunk in text_chunks(texts):
            words = split_words(chunk, SPACED)
            hashes, at = windows(words, size)
            own_hashes.append(hashes)
            own_docs.append(number[first + words.text_of[at]])
        hashes, of = (np.concatenate(x) if x else np.zeros(0, np.uint64) for x in (own_hashes, own_docs))
        order = np.argsort(hashes, kind="stable")
        start = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order][:1])) if len(hashes) else np.zeros(0, np.int64)
        repeated = np.zeros(len(hashes), bool)
        repeated[order] = of[order] > np.repeat(of[order][start], np.diff(np.append(start, len(hashes))))
        if len(seen):
            repeated |= seen[np.minimum(np.searchsorted(seen, hashes), len(seen) - 1)] == hashes
        n_words, removed, kept_texts, done = [], [], [], 0
        for _, chunk in text_chunks(texts):
            words = split_words(chunk, SPACED)
            _, at = windows(words, size)
            gone = covered(at[repeated[done:done + len(at)]], size, len(words.hashes))
            done += len(at)
            n_words += np.diff(words.first).tolist()
            kept_texts += kept_words(words, gone)
            for a, b in zip(words.first[:-1], words.first[1:]):
                edges = np.flatnonzero(np.diff(gone[a:b].astype(np.int8), prepend=0, append=0)) if gone[a:b].any() else np.zeros(0, np.int64)
                removed.append([{"start": s, "stop": e} for s, e in edges.reshape(-1, 2).tolist()])
        return pa.table([ids.cast(id_type), pa.array(n_words, pa.int64()), pa.array(removed, schema.field("removed").type), pa.array(kept_texts, pa.binary())], schema=schema)
    return remove


def remove_repeated_passages(docs: DataFrame, size: int = 13, block_bytes: int = 16 << 20) -> DataFrame:
    """Per document: ``doc_id, n_words, removed, kept_text``.

    ``removed`` lists the maximal intervals of removed words (end exclusive);
    ``kept_text`` is the other words joined by one space. Blocks hold about
    ``block_bytes`` of text; a task handles one block at a time.
    """
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text")).where("doc_id is not null")
    total = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    bounds = block_bounds(docs, "doc_id", int(total // block_bytes) + 1)
    blocks = len(bounds) + 1
    placed = docs.withColumn("block", block_of("doc_id", bounds))
    id_type = pa.int64() if dict(docs.dtypes)["doc_id"] == "bigint" else pa.int32()
    repeats = (placed.mapInArrow(_block_hashes(size, blocks), "part int, block int, hashes binary")
               .repartition(blocks, "part").groupBy("part").applyInArrow(_seen_earlier, "block int, hashes binary"))
    return (placed.repartition(blocks, "block").groupBy("block")
            .cogroup(repeats.repartition(blocks, "block").groupBy("block"))
            .applyInArrow(_remove(size, id_type), f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, removed array<struct<start:long,stop:long>>, kept_text binary"))


def removal_report(docs: DataFrame) -> DataFrame:
    """Words removed from every document, with a digest of what is kept."""
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["stop"] - r["start"])
    return remove_repeated_passages(docs).select("doc_id", "n_words", n_removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))
