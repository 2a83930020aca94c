"""Benchmark decontamination: find passages of test items in training documents.

Items and documents are normalised alike: A-Z in lower case, words of letters,
digits and non-ASCII characters. Every 10-word window of an item (the whole
item if it is shorter) goes into a hash set that all tasks receive; documents
are scanned once where they lie, without a shuffle, and every hash hit is
verified word by word.

The set's size is bounded: items beyond ``block_bytes`` of text are split over
several sets, which the documents pass through one after the other.

Defined results: a null or empty text has no words and no hits; null or empty
items are never found; items of equal text are all reported; with no items no
document is hit. Further columns of either table are ignored.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.words import ALPHANUMERIC_LOWER, covered, split_words, text_chunks, windows

_FILTER_BITS = 20


class ItemWindows:
    """Hash set of the items' windows: sorted hashes by window length, each with its place in the items' words.

    Its arrays take a few times the size of the items' text, whatever the text.
    """

    def __init__(self, items: list[tuple[str, bytes]], size: int):
        self.ids = [item_id for item_id, _ in items]
        self.words = split_words([text for _, text in items], ALPHANUMERIC_LOWER)
        self.item_of, n_words = self.words.text_of.astype(np.int32), np.diff(self.words.first)
        self.windows = {}
        for length in np.unique(np.minimum(n_words[n_words > 0], size)).tolist():
            hashes, at = windows(self.words, length)
            if length < size:  # only items of that many words are one window
                own = n_words[self.item_of[at]] == length
                hashes, at = hashes[own], at[own]
            order = np.argsort(hashes, kind="stable")
            seen = np.zeros(1 << _FILTER_BITS, bool)
            seen[hashes >> np.uint64(64 - _FILTER_BITS)] = True
            self.windows[length] = hashes[order], at[order], seen

    def scan(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[set[str]]]:
        """First word of each text, which words are hit, and the items found in each text."""
        words = split_words(texts, ALPHANUMERIC_LOWER)
        text_of, hit = words.text_of, np.zeros(len(words.hashes), bool)
        items: list[set[str]] = [set() for _ in texts]
        for length, (known, places, seen) in self.windows.items():
            hashes, at = windows(words, length)
            likely = np.flatnonzero(seen[hashes >> np.uint64(64 - _FILTER_BITS)])
            first, last = (np.searchsorted(known, hashes[likely], side) for side in ("left", "right"))
            starts, ids = [], {}
            for start, a, b in zip(*(x[last > first].tolist() for x in (at[likely], first, last))):
                phrase = words.phrase(start, start + length)
                if (found := ids.get(phrase)) is None:
                    found = ids[phrase] = {self.ids[self.item_of[i]] for i in places[a:b].tolist() if self.words.phrase(i, i + length) == phrase}
                if found:
                    items[text_of[start]] |= found
                    starts.append(start)
            if starts:
                hit |= covered(np.array(starts), length, len(hit))
        return words.first, hit, items


def _scanner(shared, last: bool):
    def scan(batches):
        windows_of_items = shared.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            before_hits, before_items = batch.column("hits").to_pylist(), batch.column("items").to_pylist()
            n_words, hits, items = [], [], []
            for first_text, chunk in text_chunks(texts):
                first, hit, found = windows_of_items.scan(chunk)
                for d in range(len(chunk)):
                    own = hit[first[d]:first[d + 1]]
                    if before := before_hits[first_text + d]:
                        own = own | np.unpackbits(np.frombuffer(before, np.uint8), count=len(own)).astype(bool)
                    n_words.append(len(own))
                    hits.append((int(own.sum()), np.packbits(own).tobytes() if own.any() else None))
                    items.append(sorted(found[d].union(before_items[first_text + d])))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.nulls(len(texts), pa.binary()) if last else batch.column("text"),
                pa.array(n_words, pa.int64()), pa.array([n for n, _ in hits], pa.int64()),
                pa.array([h for _, h in hits], pa.binary()), pa.array(items, pa.list_(pa.string())),
            ], names=["doc_id", "text", "n_words", "n_hit", "hits", "items"])
    return scan


def benchmark_hits(docs: DataFrame, items: DataFrame, size: int = 10, block_bytes: int = 8 << 20) -> DataFrame:
    """Per document: ``doc_id, n_words, n_hit, hits, items``.

    ``hits`` marks the hit words, one bit each from the first word on (null
    without hits); ``items`` lists the ids of the items found, as sorted strings.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text")).where("text is not null and item_id is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    found = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.lit(None).cast("binary").alias("hits"),
                        F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast(ItemWindows([tuple(r) for r in part.collect()], size))
        found = found.mapInArrow(_scanner(shared, last=block == blocks - 1),
                                 f"doc_id {dict(docs.dtypes)['doc_id']}, text binary, n_words long, n_hit long, hits binary, items array<string>")
    return found.drop("text")


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Hit words and items of every document, with a digest of the item ids."""
    return benchmark_hits(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def without_benchmark_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no benchmark passage was found, columns unchanged."""
    hit = benchmark_hits(docs, items).where("n_hit > 0").select("doc_id")
    return docs.join(hit, "doc_id", "left_anti")
