"""Text quality by perplexity under a model of trusted text.

The model is an interpolated modified Kneser-Ney model of four-character
sequences. Characters count as they are, in any script; only white space and
control characters are one sign, the break. The counts are a Spark table that
grows with the corpus. Lower orders count how many different characters precede
a sequence; discounts, context totals and the share of the lower order are
aggregated and joined in Spark, sharded by sequence.

Documents are dealt into blocks. Each block asks for the probabilities of its
distinct sequences by a join, and scores its texts with the answers. So texts
move once, and a sequence once per block instead of once per document.

A document passes if its perplexity is at most the ``quantile`` of the trusted
documents in its own language. One in ``held_out`` trusted documents is kept
from the counts, and only these set the thresholds.

Defined results: a text without characters has no perplexity and passes; a
language (null is one) without held-out documents uses the quantile of all
held-out documents; if there are none at all, the documents learned from take
their place; without any trusted document everything passes.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.id_filter import likely_in
from matchlake.llm.words import mix, text_chunks
from matchlake.session import shared_dir

ORDER = 4
_PLACES = np.arange(ORDER)
_FACTORS = mix(np.arange(1, ORDER + 1, dtype=np.uint64)) | np.uint64(1)


def _keys(characters: Sequence[np.ndarray]) -> np.ndarray:
    """64-bit hash of each sequence, from its first characters, second characters and so on."""
    return sum(c.astype(np.uint64) * f for c, f in zip(characters, _FACTORS))


def sequences(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The sequence that ends at each character, as a hash and a place in ``codes``, and where each text starts.

    A text is read as if breaks came before it.
    """
    decoded = [t.decode(errors="replace") for t in texts]
    gap = " " * (ORDER - 1)
    codes = np.frombuffer((gap + gap.join(decoded)).encode("utf-32-le"), np.uint32)
    codes = np.where(codes < 32, np.uint32(32), codes)
    lengths = np.array([len(t) for t in decoded])
    places = np.arange(lengths.sum()) + np.repeat(np.arange(len(texts)) * (ORDER - 1), lengths)
    keys = _keys([codes[k:len(codes) - ORDER + 1 + k] for k in _PLACES])
    return keys[places], places, codes, np.append(0, np.cumsum(lengths))


def distinct_sequences(texts: Sequence[bytes]) -> pa.Table:
    """``gram, n``: the different sequences of some texts and how often they occur."""
    keys, places, codes, _ = sequences(texts)
    _, first, n = np.unique(keys, return_index=True, return_counts=True)
    grams = np.ascontiguousarray(codes[places[first][:, None] + _PLACES]).view(f"<U{ORDER}").ravel()
    return pa.table({"gram": pa.array(grams.tolist(), pa.string()), "n": pa.array(n, pa.int64())})


def _merged(held: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(held).group_by("gram").aggregate([("n", "sum")]).rename_columns(["gram", "n"])


def _count(batches, limit: int = 1 << 20):
    """Counts of the sequences in a task's texts, merged before they are sent."""
    held = []
    for batch in batches:
        for _, chunk in text_chunks(batch.column("text").to_pylist()):
            held.append(distinct_sequences(chunk))
            if sum(map(len, held)) > limit:
                held = [_merged(held)]
                if len(held[0]) > limit // 2:
                    yield from held.pop().to_batches()
    if held:
        yield from _merged(held).to_batches()


def _interpolated(level: DataFrame, lower: DataFrame | None) -> DataFrame:
    """``gram, p``: probability of the last character of each sequence of ``level``.

    ``level`` holds ``gram, n``, with 0 for sequences that trusted text lacks;
    ``lower`` has the probabilities of the same sequences without their first character.
    """
    seen = dict(level.where("n between 1 and 4").groupBy("n").count().collect())
    one, two, three, four = (seen.get(n, 0) for n in (1, 2, 3, 4))
    part = one / (one + 2 * two) if one else 0.5
    cut = [min(max(k - (k + 1) * part * b / a, 0.1), k - 0.1) if a and b else 0.5 for k, a, b in ((1, one, two), (2, two, three), (3, three, four))]
    discount = F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1]).otherwise(cut[2])
    # A context is followed by at most as many sequences as there are characters.
    context = Window.partitionBy(F.expr("left(gram, length(gram) - 1)"))
    level = level.withColumn("discount", discount).withColumn("total", F.sum("n").over(context)).withColumn("taken", F.sum("discount").over(context))
    if lower is None:
        level = level.withColumn("rest", 1 / (F.count("*").over(context)))
    else:
        level = level.withColumn("end", F.expr("substring(gram, 2)")).join(lower.select(F.col("gram").alias("end"), F.col("p").alias("rest")), "end")
    known = (F.col("n") - F.col("discount") + F.col("taken") * F.col("rest")) / F.col("total")
    return level.select("gram", F.when(F.col("total") > 0, known).otherwise(F.col("rest")).alias("p"))


def kneser_ney(counts: DataFrame) -> DataFrame:
    """``gram, p`` for every sequence of ``counts`` (``gram, n``; n may be 0)."""
    levels = [counts]
    for _ in range(ORDER - 1):
        levels.append(levels[-1].groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(F.count_if(F.col("n") > 0).alias("n")).checkpoint())
    lower = None
    for level in reversed(levels):
        lower = _interpolated(level, lower).checkpoint()
    return lower


def _compress(batches):
    """Texts as small as they get before they move; the shuffle's own compression saves little on them."""
    for batch in batches:
        texts = [zlib.compress(t or b"", 1) for t in batch.column("text").to_pylist()]
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.binary()))


def _texts(block: pa.Table) -> list[bytes]:
    return [zlib.decompress(t) for t in block.column("text").to_pylist()]


def _ask(block: pa.Table) -> pa.Table:
    held = [distinct_sequences(chunk) for _, chunk in text_chunks(_texts(block))]
    grams = _merged(held).column("gram")
    return pa.table({"block": pa.repeat(block.column("block")[0], len(grams)), "gram": grams})


def _score(id_type: pa.DataType):
    def score(block: pa.Table, model: pa.Table) -> pa.Table:
        grams = np.array(model.column("gram").to_pylist(), f"<U{ORDER}").view(np.uint32).reshape(-1, ORDER)
        keys = _keys(grams.T)
        order = np.argsort(keys)
        keys, logs = keys[order], np.log(model.column("p").to_numpy())[order]
        found = []
        for _, chunk in text_chunks(_texts(block)):
            own, _, _, first = sequences(chunk)
            different, back = np.unique(own, return_inverse=True)
            sums = np.append(0, np.cumsum(logs[np.searchsorted(keys, different)][back]))[first] if len(own) else np.zeros(len(first))
            found += [float(np.exp(-s / n)) if n else None for s, n in zip(np.diff(sums), np.diff(first).tolist())]
        return pa.table({"doc_id": block.column("doc_id").cast(id_type), "lang": block.column("lang").cast(pa.string()), "perplexity": pa.array(found, pa.float64())})
    return score


def perplexities(docs: DataFrame, model: DataFrame, block_bytes: int = 16 << 20) -> DataFrame:
    """``doc_id, lang, perplexity`` of every document; ``model`` knows all their sequences.

    Blocks hold about ``block_bytes`` of text; a task handles one block at a time.
    """
    total = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    placed = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
    placed = placed.mapInArrow(_compress, placed.schema).repartition(blocks, "block")
    answers = placed.groupBy("block").applyInArrow(_ask, "block int, gram string").join(model, "gram").select("block", "gram", "p")
    id_type = docs.select("doc_id").limit(0).toArrow().schema.field("doc_id").type
    return placed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(id_type), f"doc_id {dict(docs.dtypes)['doc_id']}, lang string, perplexity double")


def document_quality(docs: DataFrame, trusted: DataFrame, quantile: float = 0.99, held_out: int = 5) -> DataFrame:
    """``doc_id, lang, perplexity, threshold, passes`` for every document.

    ``trusted`` holds the ids (``doc_id``) of the documents to learn from. With
    ``held_out`` 0 all of them are learned from and set the thresholds too.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select("doc_id", "lang", F.col("text").cast("binary").alias("text"))
    aside = F.pmod(F.xxhash64("doc_id"), F.lit(held_out)) == 0 if held_out else F.lit(False)
    trusted = trusted.select("doc_id").where("doc_id is not null").distinct().withColumn("aside", aside)
    learned = trusted.where("not aside").select("doc_id")
    known = likely_in(docs, learned, "doc_id").join(learned, "doc_id", "left_semi").select("text").mapInArrow(_count, "gram string, n long")
    asked = docs.select("text").mapInArrow(_count, "gram string, n long").withColumn("n", F.lit(0).cast("long"))
    model = kneser_ney(known.unionByName(asked).groupBy("gram").agg(F.sum("n").alias("n")).checkpoint())
    scores = perplexities(docs, model).checkpoint()

    judged = scores.join(trusted, "doc_id").where("perplexity is not null")
    at = F.percentile_approx("perplexity", quantile, 10_000).alias("own")
    overall = dict(judged.groupBy("aside").agg(at).collect())
    setters = judged.where(F.col("aside") == F.lit(True in overall))
    limits = setters.groupBy("lang").agg(at).withColumnRenamed("lang", "of")
    threshold = F.coalesce("own", F.lit(overall.get(True, overall.get(False))).cast("double"))
    return scores.join(limits, F.col("lang").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "lang", "perplexity", threshold.alias("threshold"), F.coalesce(F.col("perplexity") <= threshold, F.lit(True)).alias("passes"))
