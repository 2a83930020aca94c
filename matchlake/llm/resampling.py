"""Drawing documents whose words are distributed like those of a target text.

Words and pairs of neighbouring words are hashed to buckets. The gain of a bucket
is the log ratio of its share in the target text to its share in all documents; a
document's weight is the mean gain of its features, looked up in one array. Adding
Gumbel noise to the weights and taking the highest sums draws without replacement,
in proportion to the weights.

The sums are ranked by a radix sort over all documents: the lowest digit of the
composite key (sum, then id) first, one stable counting sort per digit. Each pass
counts the digits of every block of rows, sums the counts up to offsets, and gives
each row its destination: the offset of its digit in its block, plus the number of
rows of that digit before it in the block. A pass thus moves every row once and
gathers no more than a block's rows of one digit. The last destinations are the ranks.

Defined results: a null text has no words; documents with fewer than ``min_words``
words, or without an id, are scored but never drawn; without features the weight is
0; rows of equal id and sum are drawn in any order; an empty target or an empty
table of documents is allowed.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.storage import saved
from matchlake.llm.words import ALPHANUMERIC_LOWER, Words, split_words, text_chunks

BUCKETS = 10_000
DIGIT_BITS = 12
BLOCK_BITS = 18
_LONG = 64  # longer words are hashed one by one


def _crc_table() -> np.ndarray:
    """CRC-32 register after one byte, for a register whose low byte is 0 to 255."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def crc32_after(before: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of text of CRC ``before`` followed by ``data[start:end]``, for many texts at once."""
    state, length = ~before, ends - starts
    short = np.flatnonzero(length <= _LONG)
    short = short[np.argsort(-length[short], kind="stable")]
    own, at, left = state[short], starts[short], np.bincount(length[short], minlength=_LONG + 1)
    reach = len(short) - np.cumsum(left)  # how many words are longer than i bytes
    for i in range(_LONG):
        n = reach[i]
        if not n:
            break
        own[:n] = _CRC[(own[:n] ^ data[at[:n] + i]) & 255] ^ (own[:n] >> np.uint32(8))
    state[short] = own
    out = ~state
    for i in np.flatnonzero(length > _LONG):
        out[i] = zlib.crc32(data[starts[i]:ends[i]], int(before[i]))
    return out


def feature_buckets(words: Words, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every word and of every pair of neighbouring words."""
    single = crc32_after(np.zeros(len(words.starts), np.uint32), words.folded, words.starts, words.ends)
    text = words.text_of
    first = np.flatnonzero(text[:-1] == text[1:])
    spaced = _CRC[(~single[first] ^ np.uint32(32)) & 255] ^ (~single[first] >> np.uint32(8))
    pairs = crc32_after(~spaced, words.folded, words.starts[first + 1], words.ends[first + 1])
    return np.concatenate([single, pairs]) % np.uint32(buckets), np.concatenate([text, text[first]])


def _count(batches):
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, chunk in text_chunks(batch.column("text").to_pylist()):
            total += np.bincount(feature_buckets(split_words(chunk, ALPHANUMERIC_LOWER))[0], minlength=BUCKETS)
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Features of all ``texts`` in each bucket; tasks send at most one number per bucket."""
    counted = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in counted:
        total[bucket] = n
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to its share in the documents."""
    s, t = documents.astype(np.float64), target.astype(np.float64)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def _weigher(gains: np.ndarray):
    def weigh(batches):
        for batch in batches:
            n_words, n_features, sums = [], [], []
            for _, chunk in text_chunks(batch.column("text").to_pylist()):
                words = split_words(chunk, ALPHANUMERIC_LOWER)
                buckets, text = feature_buckets(words)
                order = np.argsort(text, kind="stable")
                first = np.searchsorted(text[order], np.arange(len(chunk) + 1))
                n_words.append(np.diff(words.first))
                n_features.append(np.diff(first))
                sums.append(np.diff(np.append(0, np.cumsum(gains[buckets[order]]))[first]))
            columns = [np.concatenate(x).astype(np.int64) if x else np.zeros(0, np.int64) for x in (n_words, n_features, sums)]
            weight = columns[2] // np.maximum(columns[1], 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (columns[0], columns[1], weight))], names=["doc_id", "n_words", "n_features", "weight"])
    return weigh


def with_noise(weight: str, seed: int) -> Column:
    """The weight plus Gumbel noise in thousandths, fixed by ``seed`` and the document's id."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.col(weight) + F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0))))


def _digits(rows: DataFrame, keys: list[tuple[str, bool]]) -> list[Column]:
    """Digits that tell rows apart, the least significant first; keys are (column, whether descending)."""
    ends = rows.agg(*[f(k) for k, _ in keys for f in (F.min, F.max)]).first()
    digits = []
    for i, (key, descending) in reversed(list(enumerate(keys))):
        low, high = ends[2 * i], ends[2 * i + 1]
        if low is None:
            return []
        if high - low < 1 << 63:
            value, bits = (F.lit(high) - F.col(key) if descending else F.col(key) - F.lit(low)), (high - low).bit_length()
        else:
            value, bits = F.col(key).bitwiseXOR(F.lit((1 << 63) - 1 if descending else -(1 << 63))), 64
        passes = -(-bits // DIGIT_BITS)
        width = -(-bits // passes) if passes else 0
        digits += [F.shiftrightunsigned(value, p * width).bitwiseAND(F.lit((1 << width) - 1)).cast("int") for p in range(passes)]
    return digits


def radix_sorted(rows: DataFrame, keys: list[tuple[str, bool]], block_bits: int = BLOCK_BITS) -> DataFrame:
    """``rows`` with ``position``, their place from 0 in the order of ``keys``, whole numbers without nulls."""
    rows = saved(rows.withColumn("position", F.monotonically_increasing_id()), "unsorted")
    # A last pass without digits closes the gaps between the first positions.
    for digit in _digits(rows, keys) or [F.lit(0)]:
        dealt = rows.withColumn("_block", F.shiftright("position", block_bits)).withColumn("_digit", digit)
        counts = dealt.groupBy("_digit", "_block").agg(F.count("*").alias("_n"))
        lower = Window.orderBy("_digit").rowsBetween(Window.unboundedPreceding, -1)  # one row per digit value
        digits = counts.groupBy("_digit").agg(F.sum("_n").alias("_all")).select("_digit", F.coalesce(F.sum("_all").over(lower), F.lit(0)).alias("_lower"))
        earlier = Window.partitionBy("_digit").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)  # one row per block
        offsets = counts.select("_digit", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier")).join(F.broadcast(digits), "_digit")
        within = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("position")) - 1
        rows = saved(dealt.withColumn("_within", within).join(offsets, ["_digit", "_block"])
                     .withColumn("position", F.col("_lower") + F.col("_earlier") + F.col("_within")).select(*rows.columns), "sorted-by-digit")
    return rows


def ranked_documents(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """Per document: ``doc_id, n_features, weight, score, rank``; documents not drawn have no rank.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are drawn.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    weighed = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        _weigher(gains), f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, n_features long, weight long")
    scored = saved(weighed.withColumn("score", with_noise("weight", seed)), "scored-documents")
    able = (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()
    entered = radix_sorted(scored.where(able), [("score", True), ("doc_id", False)])
    drawn = entered.count() * percent // 100
    rank = F.when(F.col("position") < drawn, F.col("position") + 1)
    return entered.withColumn("rank", rank).drop("position", "n_words").unionByName(
        scored.where(~able).drop("n_words").withColumn("rank", F.lit(None).cast("long")))


def resampled_documents(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """The documents drawn, columns unchanged."""
    drawn = ranked_documents(docs, target, percent, min_words, seed).where("rank is not null").select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi")
