"""Finding and collapsing periodic runs of words, as looping text generators leave them.

A run is a stretch of words that repeats with a smallest period q, is at least
``max(min_words, min_repeats * q)`` words long, and can't be extended. Every run of a
text is found, whatever its period:

1. Short periods, up to ``min_words / min_repeats``, are found by comparing the text
   with itself at each lag.
2. Longer ones are sought by scale. At the scale of period P, every stretch of P words
   is hashed and each window of P/3 neighbouring stretches marks its least hash (a
   minimizer). Inside a run the same minimizers come back one period later, and since
   a stretch is no shorter than the period, none comes back earlier. So pairs of
   equal minimizers that follow one another within P words are the seeds.
3. Each seed is extended to both sides as far as the words agree with those one
   period away, by binary search over hashes of whole stretches.

Scales grow by half, so a run of period q > P/1.5 has at least 3q words: enough for
one whole window and its copy one period on. No run is missed.

Defined results: texts are compared word by word, words are parted by white space and
taken unchanged; a null text has no words; texts without runs are kept as they are
but for white space; repeated rows are documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.words import _BASE, _INVERSE, SPACED, kept_words, mix, powers, split_words, text_chunks

RUNS = "array<struct<start:long,length:long,period:long>>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class Stretches:
    """Hashes of any stretch of words, each from two prefix sums."""

    def __init__(self, words: np.ndarray):
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * powers(_BASE, len(words)), out=self.sums[1:])
        self.shift = powers(_INVERSE, len(words) + 1)

    def hashed(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.shift[start]

    def agreeing(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from ``a`` and ``b`` on, or before them, agree; at most ``limit``."""
        low, high = np.zeros(len(a), np.int64), limit.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            shift = middle if back else 0
            same = self.hashed(a - shift, middle) == self.hashed(b - shift, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """Least of every ``size`` neighbouring values.

    Values are cut into blocks of that size; a window is the end of one and the start of the next.
    """
    n = len(values) - size + 1
    filled = np.append(values, np.full(-len(values) % size, np.iinfo(values.dtype).max, values.dtype)).reshape(-1, size)
    to_end = np.minimum.accumulate(filled[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(filled, axis=1).ravel()
    return np.minimum(to_end[:n], from_start[size - 1:size - 1 + n])


def minimizers(hashes: np.ndarray, size: int) -> np.ndarray:
    """Positions that hold the least hash of some window of ``size`` hashes."""
    least = window_minima(hashes, size)
    # The greatest of the minima of all windows around a position is its own hash, or it is never the least.
    return np.flatnonzero(~window_minima(~np.pad(least, size - 1), size) == hashes)


def scales(shortest: int, longest: int) -> Iterator[tuple[int, int]]:
    """Ranges of periods, each up to half as long again as the one before, that cover ``shortest`` to ``longest``."""
    while shortest <= longest:
        top = max(shortest, (shortest - 1) * 3 // 2)
        yield shortest, top
        shortest = top + 1


def _seeds(stretches: Stretches, text_of: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Equal minimizers that follow one another within ``period`` words: the first, and how far the next is."""
    hashes = mix(stretches.hashed(np.arange(len(text_of) - period + 1), period))
    at = minimizers(hashes, max(1, period // 3))
    at = at[text_of[at] == text_of[at + period - 1]]
    at = at[np.argsort(hashes[at], kind="stable")]
    lag = np.diff(at)
    near = (lag > 0) & (lag <= period) & (hashes[at[1:]] == hashes[at[:-1]]) & (text_of[at[1:]] == text_of[at[:-1]])
    return at[:-1][near], lag[near]


def find_runs(hashes: np.ndarray, first: np.ndarray, min_words: int = 24, min_repeats: int = 3) -> np.ndarray:
    """Runs of the texts whose words are ``hashes[first[d]:first[d + 1]]``.

    Rows are (start, length, period), sorted by start and period; ``start`` counts
    through all texts. ``min_repeats`` must be 3 or more.
    """
    sizes = np.diff(first)
    text_of, found = np.repeat(np.arange(len(sizes)), sizes), [np.zeros((0, 3), np.int64)]
    short = min_words // min_repeats
    for period in range(1, min(short, len(hashes) - 1) + 1):
        same = np.zeros(len(hashes) - period + 2, np.int8)
        same[1:-1] = (hashes[period:] == hashes[:-period]) & (text_of[period:] == text_of[:-period])
        start, stop = np.flatnonzero(np.diff(same)).reshape(-1, 2).T
        long = stop - start + period >= min_words
        found.append(np.column_stack([start[long], (stop - start)[long] + period, np.full(long.sum(), period)]))
    for low, period in scales(short + 1, int(sizes.max(initial=0)) // min_repeats):
        words = np.flatnonzero(np.repeat(sizes >= min_repeats * low, sizes))
        own = text_of[words]
        stretches = Stretches(hashes[words])
        start, lag = _seeds(stretches, own, period)
        begin, stop = np.searchsorted(own, own[start]), np.searchsorted(own, own[start], side="right")
        before = stretches.agreeing(start, start + lag, start - begin, back=True)
        after = stretches.agreeing(start, start + lag, stop - start - lag)
        found.append(np.column_stack([words[start - before], before + after + lag, lag]))
    runs = np.concatenate(found)
    runs = np.unique(runs[runs[:, 1] >= np.maximum(min_words, min_repeats * runs[:, 2])], axis=0)
    # Multiples of a run's period give the same stretch again; its smallest period comes first.
    new = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(texts: list[bytes], min_words: int, min_repeats: int) -> Iterator[tuple[int, np.ndarray, bytes]]:
    """For each text: its number of words, its runs, and its words without the repeats."""
    words = split_words(texts, SPACED)
    runs = find_runs(words.hashes, words.first, min_words, min_repeats)
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = kept_words(words, np.cumsum(change[:-1]) > 0)
    at = np.searchsorted(runs[:, 0], words.first)
    for d, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
        yield b - a, runs[at[d]:at[d + 1]] - [a, 0, 0], kept[d]


def periodic_runs(docs: DataFrame, min_words: int = 24, min_repeats: int = 3) -> DataFrame:
    """Per document: ``doc_id, n_words, runs, kept_text``.

    ``runs`` lists every run by start, then period, in words from 0. ``kept_text`` is
    the text's words joined by one space, without those that any run has after its
    first period.
    """
    def find(batches):
        for batch in batches:
            found = [x for _, chunk in text_chunks(batch.column("text").to_pylist()) for x in _collapsed(chunk, min_words, min_repeats)]
            runs = [[dict(zip(("start", "length", "period"), r)) for r in own.tolist()] for _, own, _ in found]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([n for n, _, _ in found], pa.int64()), pa.array(runs, _RUNS), pa.array([k for _, _, k in found], pa.binary()),
            ], names=["doc_id", "n_words", "runs", "kept_text"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        find, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, runs {RUNS}, kept_text binary")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one with most repeats, and digests of all runs and of the kept text."""
    # Quotients of whole numbers this small are equal as doubles only if they are equal.
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("earliest"), (-r["period"]).alias("shortest"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    period = -F.col("most.shortest")
    return periodic_runs(docs).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.earliest")).alias("start"), F.col("most.length").alias("length"), period.alias("period"),
        F.expr("1000 * most.length div -most.shortest").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("kept_text", 256).alias("collapsed_sha256"))
