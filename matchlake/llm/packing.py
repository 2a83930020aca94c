"""Best-fit packing of tokenised documents into fixed-length training sequences.

Documents are tokenised where they lie; only piece lengths travel on. Pieces
are range-sorted by length, longest first. All pieces of one length are alike
to a packer, as are all sequences with one gap, so each superstep places every
piece of the next length at once: a sweep finds the tightest gap that holds
them, ranks decide which piece gets which sequence, the gaps are updated, and
the sweep repeats until the length is used up. That gives best-fit decreasing
packing. The supersteps read a table of at most one count per length, whatever
the size of the corpus; each piece then finds its place by its rank.

Defined results: a null or empty text is just its end mark; only documents
longer than a sequence are cut, into full pieces after a first piece that may
be shorter; repeated rows are packed once each; an empty table gives no rows.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchlake.llm.storage import saved

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class WordwiseEncoder:
    """Byte-level BPE ids of texts, remembering the ids of words.

    A single space between two words always starts a new pre-token, so a text
    without other white space beside its spaces can be encoded word by word.
    Any other text, or one that holds a special token, is encoded whole.
    ``remembered`` bounds the number of words kept; then they are forgotten.
    """

    def __init__(self, tokenizer_file: str, remembered: int = 400_000):
        self.whole = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        letters = _byte_letters()
        with open(tokenizer_file, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in self.special}
        self.ranks = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.words: dict[str, bytes] = {}
        self.remembered = remembered

    def ids(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        first, *words = text.split(" ")
        try:
            known = b"".join(map(self.words.__getitem__, words))
        except KeyError:
            new = [w for w in set(words) if w not in self.words]
            if not all(w and not w[0].isspace() and not w[-1].isspace() for w in new):
                return self._whole(text)
            if len(self.words) + len(new) > self.remembered:
                self.words.clear()
                new = set(words)
            for w in new:
                self.words[w] = np.array(self.ranks.encode_ordinary(" " + w), "<u4").tobytes()
            known = b"".join(map(self.words.__getitem__, words))
        if words and (not first or first[-1].isspace()) or any(s in text for s in self.special):
            return self._whole(text)
        return np.array(self.ranks.encode_ordinary(first), "<u4").tobytes() + known

    def _whole(self, text: str) -> bytes:
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def _cut(tokenizer_file: str, capacity: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches):
        encoder = WordwiseEncoder(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encoder.ids(text or "") + end
                length = len(ids) // 4
                start, stop = 0, length % capacity or capacity
                for piece in range(-(-length // capacity)):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start, stop = stop, stop + capacity
            columns = list(zip(*rows)) or [[]] * 5
            types = [batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return pieces


def best_fit(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Supersteps of best-fit decreasing over ``counts`` of pieces by length.

    Each row places the pieces of ``length`` with ranks from ``rank`` on, one
    each, into the sequences from ``sequence`` on, at ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    steps, opened = [], 0

    def leave(gap: int, sequence: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((sequence, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                n = -(-left // (capacity // length))
                leave(capacity, opened, n)
                opened += n
                continue
            gap = sizes[at]
            sequence, n = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[at]
            placed = min(n, left)
            steps.append((length, rank, sequence, capacity - gap))
            leave(gap, sequence + placed, n - placed)
            leave(gap - length, sequence, placed)
            rank, left = rank + placed, left - placed
    return pd.DataFrame(steps, columns=["length", "rank", "sequence", "offset"]).sort_values(["length", "rank"])


def _place(shared):
    def place(frames):
        runs, steps = shared.value
        run_keys = runs["part"].to_numpy() << 33 | runs["first"].to_numpy()
        step_keys = steps["length"].to_numpy() << 44 | steps["rank"].to_numpy()
        for frame in frames:
            row, length = frame["row"].to_numpy(), frame["length"].to_numpy()
            run = np.searchsorted(run_keys, row, "right") - 1
            rank = row - run_keys[run] + runs["rank"].to_numpy()[run]
            step = np.searchsorted(step_keys, length << 44 | rank, "right") - 1
            frame["sequence_id"] = steps["sequence"].to_numpy()[step] + rank - steps["rank"].to_numpy()[step]
            frame["offset"] = steps["offset"].to_numpy()[step]
            yield frame.drop(columns="row")
    return place


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    ``tokenizer_file`` is a byte-level BPE file that every executor can open.
    """
    spark = docs.sparkSession
    id_type = dict(docs.dtypes)["doc_id"]
    pieces = saved(docs.select("doc_id", "text").mapInArrow(
        _cut(tokenizer_file, capacity, end_id), f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"), "pieces")
    order = [F.desc("length"), "doc_id", "piece"]
    rows = saved(pieces.repartitionByRange(*order).sortWithinPartitions(*order)
                 .withColumn("row", F.monotonically_increasing_id()), "ranked-pieces")
    # A length fills one stretch of a partition: at most (lengths + partitions) stretches.
    runs = (rows.groupBy(F.shiftright("row", 33).alias("part"), "length")
            .agg(F.min(F.col("row").bitwiseAND((1 << 33) - 1)).alias("first"), F.count("*").alias("n")).toPandas())
    if runs.empty:
        return rows.drop("row").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    runs = runs.sort_values(["part", "first"], ignore_index=True)
    runs["rank"] = runs.groupby("length")["n"].cumsum() - runs["n"]
    steps = best_fit({int(k): int(v) for k, v in runs.groupby("length")["n"].sum().items()}, capacity)
    shared = spark.sparkContext.broadcast((runs, steps))
    return rows.mapInPandas(_place(shared), f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
