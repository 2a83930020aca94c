"""Context-triggered piecewise hashing of documents, and likeness of fingerprints.

A rolling hash over seven bytes ends a chunk wherever it hits a trigger value,
so chunk borders depend on nearby text only and survive edits elsewhere. Each
chunk gives one letter. Triggers fire about once per block size, a power of two
chosen by text length to give at most about 64 letters; the fingerprint holds
the letters for that block size and for the next one:
``block size:letters:letters``.

Two fingerprints are compared at a block size that both hold, by the edit
distance (insertions and deletions) of their letters: likeness is 1 minus the
distance over the summed lengths. Without such a block size, or without seven
letters in a row in common, likeness is 0; equal fingerprints have likeness 1.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.ranges import block_bounds, block_of, default_blocks
from matchlake.llm.words import _BASE, _CODES, _INVERSE, mix, powers, text_chunks

WINDOW = 7
LETTERS = 64
_ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def _signatures(sums: np.ndarray, triggers: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    """Letters of the chunks of each text; what follows the 63rd border is one chunk."""
    text = np.searchsorted(starts, triggers, "right") - 1
    inner = triggers + 1 < ends[text]
    triggers, text = triggers[inner], text[inner]
    rank = np.arange(len(text)) - np.searchsorted(text, text)
    triggers, text = triggers[rank < LETTERS - 1], text[rank < LETTERS - 1]
    filled = np.flatnonzero(ends > starts)
    chunk_ends = np.concatenate([triggers + 1, ends[filled]])
    order = np.argsort(chunk_ends, kind="stable")
    chunk_ends, text = chunk_ends[order], np.concatenate([text, filled])[order]
    chunk_starts = np.maximum(np.concatenate([[0], chunk_ends[:-1]]), starts[text])
    hashes = mix((sums[chunk_ends] - sums[chunk_starts]) * powers(_INVERSE, len(sums))[chunk_starts])
    letters = _ALPHABET[hashes >> np.uint64(58)].tobytes().decode()
    at = np.searchsorted(text, np.arange(len(starts) + 1))
    return [letters[a:b] for a, b in zip(at[:-1], at[1:])]


def fingerprints(texts: Sequence[bytes]) -> list[str]:
    out = []
    for _, chunk in text_chunks(texts):
        gap = bytes(WINDOW)  # the rolling hash starts afresh in each text
        raw = np.frombuffer(gap + gap.join(chunk) + gap, np.uint8)
        lengths = np.array([len(t) for t in chunk])
        starts = WINDOW + np.cumsum(lengths + WINDOW) - lengths - WINDOW
        ends = starts + lengths
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_CODES[raw] * powers(_BASE, len(raw)), out=sums[1:])
        rolling = mix((sums[WINDOW + 1:] - sums[1:-WINDOW]) * powers(_INVERSE, len(raw) + 1)[1:-WINDOW])
        blocks = np.array([1 << max(0, (int(n) - 1) // LETTERS).bit_length() for n in lengths], np.uint64)
        need = np.repeat(blocks - np.uint64(1), lengths + WINDOW)
        missing = ~rolling[:len(need)] & need  # the last byte of each window
        single = np.flatnonzero(missing == 0) + WINDOW
        double = single[(rolling[single - WINDOW] & (need[single - WINDOW] + np.uint64(1))) != 0]
        first, second = (_signatures(sums, t, starts, ends) for t in (single, double))
        out += [f"{b}:{one}:{two}" for b, one, two in zip(blocks.tolist(), first, second)]
    return out


def _codes(signatures: Sequence[str], filler: int) -> np.ndarray:
    rows = "".join(s.ljust(LETTERS, chr(filler)) for s in signatures).encode()
    return np.frombuffer(rows, np.uint8).reshape(-1, LETTERS)


def letter_likeness(left: Sequence[str], right: Sequence[str]) -> np.ndarray:
    """Likeness of strings of up to 64 letters, pair by pair.

    One bit per letter of ``left``: the longest common subsequence grows by
    64-bit additions, one for each letter of ``right``.
    """
    a, b = _codes(left, 1), _codes(right, 2)
    free = np.full(len(a), ~np.uint64(0))
    common = np.zeros(len(a), bool)
    runs = [np.zeros(len(a), np.uint64)] * (WINDOW - 1)
    for j in range(LETTERS):
        same = np.packbits(a == b[:, j:j + 1], axis=1, bitorder="little").view(np.uint64).ravel()
        hit = free & same
        free = (free + hit) | (free - hit)
        runs = [same, *((run << np.uint64(1)) & same for run in runs)]
        common |= runs.pop() != 0
    lengths = np.array([len(x) + len(y) for x, y in zip(left, right)])
    shared = np.bitwise_count(~free).astype(float)
    return np.where(common, 2 * shared / np.maximum(lengths, 1), 0.0)


def likeness(left: Sequence[str], right: Sequence[str]) -> np.ndarray:
    """Likeness (0 to 1) of fingerprints, pair by pair."""
    out = np.array([float(x == y) for x, y in zip(left, right)])
    pairs = []
    for i, (x, y) in enumerate(zip(left, right)):
        if x == y:
            continue
        (size_x, one_x, two_x), (size_y, one_y, two_y) = x.split(":"), y.split(":")
        if size_x == size_y:
            pairs += [(i, one_x, one_y), (i, two_x, two_y)]
        elif int(size_x) == 2 * int(size_y):
            pairs.append((i, one_x, two_y))
        elif 2 * int(size_x) == int(size_y):
            pairs.append((i, two_x, one_y))
    if pairs:
        at, xs, ys = zip(*pairs)
        np.maximum.at(out, np.array(at), letter_likeness(xs, ys))
    return out


def _compare(frames):
    held = None
    for frame in frames:
        frame["text"] = [t or "" for t in frame["text"]]
        frame["fingerprint"] = fingerprints([t.encode() for t in frame["text"]])
        if held is not None:
            frame = pd.concat([held, frame], ignore_index=True)
        held = frame.tail(1)
        own = (~frame["carried"].to_numpy(bool))[:-1]
        here, following = frame[:-1][own], frame[1:][own]
        if here.empty:
            continue
        edited = [t[:len(t) - len(t) // 2] + n[:len(t) // 2] for t, n in zip(here["text"], following["text"])]
        encoded = [t.encode() for t in edited]
        edited_prints = fingerprints(encoded)
        prints = here["fingerprint"].tolist()
        yield pd.DataFrame({
            "doc_id": here["doc_id"].to_numpy(), "n_chars": [len(t) for t in here["text"]],
            "edited_sha256": [hashlib.sha256(t).hexdigest() for t in encoded],
            "fingerprint": prints, "edited_fingerprint": edited_prints,
            "near_edited": likeness(prints, edited_prints), "near_next": likeness(prints, following["fingerprint"].tolist())})


def fingerprint_robustness(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, an edited version of it and its neighbour.

    The neighbour is the next document by descending ``doc_id`` (after the last,
    the first). The edit replaces the last half of the text, rounded down, by as
    much of the neighbour's beginning as there is. Texts move once, into blocks
    of consecutive ids; the first document of each block is copied to the block
    that ends just before it.

    Defined results: a null text is empty; an only document is its own
    neighbour; rows of equal id follow one another; rows without an id are left
    out, as they have no place in the order.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    bounds = block_bounds(docs, "doc_id", default_blocks(docs))
    block = block_of("doc_id", bounds)
    # One row per block: at most len(bounds) + 1.
    heads = sorted((r["block"], r["head"]) for r in docs.select("doc_id", block.alias("block")).groupBy("block").agg(F.max("doc_id").alias("head")).collect())
    above = {head: heads[(i + 1) % len(heads)][0] for i, (_, head) in enumerate(heads)}
    targets = F.create_map(*(F.lit(x) for pair in above.items() for x in pair)) if above else F.lit(None).cast("map<long,int>")
    own = F.struct(block.alias("block"), F.lit(False).alias("carried"))
    copy = F.struct(F.try_element_at(targets, F.col("doc_id")).alias("block"), F.lit(True).alias("carried"))
    placed = docs.select("doc_id", "text", F.inline(F.when(copy["block"].isNotNull(), F.array(own, copy)).otherwise(F.array(own))))
    return (placed.repartition(len(bounds) + 1, "block")
            .sortWithinPartitions("block", "carried", F.desc("doc_id"), F.desc("text"))
            .mapInPandas(_compare, f"doc_id {dict(docs.dtypes)['doc_id']}, n_chars long, edited_sha256 string, fingerprint string, "
                                   "edited_fingerprint string, near_edited double, near_next double"))
