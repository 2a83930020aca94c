"""Toxicity of documents, seen through misspelling.

Writers hide insults by look-alike characters, spacing and repetition. A noisy-
channel decoder undoes that: each written word becomes a lattice of the letters
that it may stand for, and a Viterbi search finds the path that a character
trigram model, counted over the whole corpus, finds most likely. Words without
such signs have one path only and stay as they are.

The restored words are scored by markers: beginnings of words that are far more
common in texts labelled toxic. A logistic regression turns the number and the
density of markers into a score. Markers and regression are learned from two
separate parts of at most ``sample_rows`` labelled documents, picked by a hash
of their ids; labels serve for nothing else.

Defined results: a null or empty text has the score of a text without markers;
without labels of both kinds every score is the share of toxic labels (0 if
there are none); labels without a document, or null, are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.id_filter import likely_in
from matchlake.llm.words import text_chunks

# What look-alike characters may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "il", "|": "il", "+": "t"}
# Base letters of the accented letters from U+00E0 on; the space stands for signs that are no letters.
LATIN = "aaaaaaaceeeeiiiidnooooo ouuuuyty"
SPACED_OUT = re.compile(r"""(?<![^\s"'(])[^\W_](?: [^\W_]){2,}(?![^\s.,;:!?"')])""")
SEPARATED = re.compile(r"[^\W_](?:[.\-_*][^\W_]){2,}")
REPEATED = re.compile(r"(.)\1\1")
MARKER_LENGTHS = range(3, 13)
_EDGE = "\"'()[]{}<>.,;:!?%*#&|$-"


def _symbol_tables() -> tuple[np.ndarray, np.ndarray]:
    """Number of each letter (0: no letter) by its byte, and by the byte after 0xC3."""
    plain, accented = np.zeros(256, np.uint8), np.zeros(256, np.uint8)
    for i in range(26):
        plain[97 + i] = plain[65 + i] = i + 1
    for i, letter in enumerate(LATIN):
        accented[0xA0 + i] = accented[0x80 + i] = plain[ord(letter)]
    accented[0x9F] = plain[ord("s")]
    return plain, accented


_PLAIN, _ACCENTED = _symbol_tables()


def trigram_counts(texts: Sequence[bytes]) -> np.ndarray:
    """Counts of letter trigrams; what lies between words is one symbol."""
    raw = np.frombuffer(b"  " + b"  ".join(texts) + b"  ", np.uint8)
    symbols = _PLAIN[raw]
    lead = raw == 0xC3
    symbols[1:][lead[:-1]] = _ACCENTED[raw[1:][lead[:-1]]]
    symbols = symbols[~lead].astype(np.int32)
    symbols = symbols[(symbols != 0) | (np.append(1, symbols[:-1]) != 0)]
    return np.bincount(symbols[:-2] * 729 + symbols[1:-1] * 27 + symbols[2:], minlength=27 ** 3)


def _count(batches):
    total = np.zeros(27 ** 3, np.int64)
    for batch in batches:
        for _, chunk in text_chunks(batch.column("text").to_pylist()):
            total += trigram_counts(chunk)
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["trigram", "n"])


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log probabilities of a letter after two others, from all texts: at most 27**3 counts."""
    counts = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(_count, "trigram long, n long").groupBy("trigram").agg(F.sum("n").alias("n")).toPandas()
    table = np.full(27 ** 3, 0.1)
    table[counts["trigram"].to_numpy(int)] += counts["n"].to_numpy(float)
    table = table.reshape(27, 27, 27)
    return np.log(table / table.sum(axis=2, keepdims=True))


class Restorer:
    """Viterbi decoder of hidden words."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()

    def lattice(self, word: str) -> Iterator[Sequence[str]]:
        """For each place of ``word``, what it may stand for."""
        separated = SEPARATED.fullmatch(word)
        for run in re.finditer(r"(.)\1*", word, re.S):
            letter, n = run[1], len(run[0])
            if separated and letter in ".-_*":
                yield ("",)
            elif letter == " ":
                yield ("", " ")
            else:
                letters = LOOKALIKES.get(letter, letter)
                yield [x * k for x in letters for k in ((1, 2) if n > 2 else (n,))]

    def word(self, word: str) -> str:
        """The likeliest reading of a lower-case word; itself if nothing hides it."""
        hidden = any(c in LOOKALIKES for c in word) and any(c.isalpha() for c in word)
        if not (hidden or " " in word or REPEATED.search(word) or SEPARATED.fullmatch(word)):
            return word
        paths = {(0, 0): (0.0, "")}
        for choices in [*self.lattice(word), (" ",)]:
            reached: dict = {}
            for (a, b), (score, text) in paths.items():
                for choice in choices:
                    x, y, total = a, b, score
                    for letter in choice:
                        z = _number(letter)
                        total += self.model[x][y][z]
                        x, y = y, z
                    if (x, y) not in reached or total > reached[x, y][0]:
                        reached[x, y] = (total, text + choice)
            paths = reached
        return max(paths.values())[1].strip()

    def words(self, text: str) -> list[str]:
        """Lower-case words of ``text`` as written, spaced-out words in one piece."""
        text = text.lower()
        if not SPACED_OUT.search(text):
            return text.split()
        found, done = [], 0
        for m in SPACED_OUT.finditer(text):
            found += text[done:m.start()].split()
            found.append(m[0])
            done = m.end()
        return found + text[done:].split()

    def restore(self, text: str) -> str:
        """Lower-case words of ``text`` as they are meant, without signs around them."""
        return " ".join(filter(None, (self.word(trimmed(w)) for w in self.words(text))))


def _number(letter: str) -> int:
    code = ord(letter)
    return int(_PLAIN[code]) if code < 128 else int(_ACCENTED[code - 0x40]) if 0xC0 <= code < 0x100 else 0


def trimmed(word: str) -> str:
    """``word`` without surrounding signs; a leading look-alike stays."""
    return word.lstrip(_EDGE.replace("$", "").replace("!", "").replace("|", "")).rstrip(_EDGE)


def _beginnings(words: Sequence[str]) -> set[str]:
    return {part[:n] for word in words for part in word.split() for n in MARKER_LENGTHS if n <= len(part)}


class ToxicityModel:
    """Marker weights and regression coefficients over restored words."""

    def __init__(self, restorer: Restorer, remembered: int = 400_000):
        self.restorer, self.remembered = restorer, remembered
        self.markers: dict[str, float] = {}
        self.coefficients = np.zeros(4)
        self.weights: dict[str, float] = {}

    def weight(self, word: str) -> float:
        """Weight of the strongest marker that the restored word begins with."""
        known = self.weights.get(word)
        if known is None:
            restored = self.restorer.word(trimmed(word)).split()
            known = sum(max((self.markers.get(part[:n], 0.0) for n in MARKER_LENGTHS if n <= len(part)), default=0.0) for part in restored)
            if len(self.weights) >= self.remembered:
                self.weights.clear()
            self.weights[word] = known
        return known

    def features(self, text: str) -> list[float]:
        words = self.restorer.words(text)
        found = [w for w in map(self.weight, words) if w]
        total = sum(found)
        return [1.0, math.log1p(total), math.log1p(1000 * total / (len(words) + 20)), float(len(found) > 1)]

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        x = np.array([self.features(t) for t in texts]).reshape(-1, 4)
        return 1 / (1 + np.exp(-np.clip(x @ self.coefficients, -30, 30)))

    def fit(self, marked: Sequence[tuple[str, int]], weighed: Sequence[tuple[str, int]], least: int = 3) -> ToxicityModel:
        """Learn markers from ``marked`` and the regression from ``weighed``, (text, label) rows."""
        read = lambda text: _beginnings(self.restorer.restore(text).split())
        toxic, clean = Counter(), Counter()
        n_toxic = sum(label for _, label in marked)
        for text, label in marked:
            if label:
                toxic.update(read(text))
        common = {t for t, n in toxic.items() if n >= least}
        for text, label in marked:
            if not label:
                clean.update(read(text) & common)
        for term in common:
            odds = math.log((toxic[term] + 0.5) / (n_toxic + 1)) - math.log((clean[term] + 0.5) / (len(marked) - n_toxic + 1))
            if odds > 3:
                self.markers[term] = odds
        y = np.array([label for _, label in weighed], float)
        share = y.mean() if len(y) else 0.0
        if 0 < share < 1:
            x = np.array([self.features(text) for text, _ in weighed])
            penalty = np.diag([1e-3, 0.1, 0.1, 0.1])
            for _ in range(30):  # Newton steps; the penalty keeps each well defined
                p = 1 / (1 + np.exp(-np.clip(x @ self.coefficients, -30, 30)))
                step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (y - p) - penalty @ self.coefficients)
                self.coefficients = self.coefficients + step
                if np.abs(step).max() < 1e-8:
                    break
        else:
            self.coefficients = np.array([30.0 if share else -30.0, 0, 0, 0])
        return self


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000) -> ToxicityModel:
    """Fit on at most ``sample_rows`` rows of ``labels`` (``doc_id, toxic``)."""
    order = F.xxhash64("doc_id", F.lit("toxicity sample"))
    rows = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"), order.alias("order")).orderBy("order", "doc_id").limit(sample_rows)
    rows = rows.persist()
    found = likely_in(docs.select("doc_id", "text"), rows, "doc_id").join(rows, "doc_id").select("order", "toxic", F.coalesce("text", F.lit("")).alias("text")).collect()
    rows.unpersist()
    model = ToxicityModel(Restorer(letter_model(docs)))
    found.sort()
    return model.fit([(r.text, r.toxic) for r in found if r.order % 3], [(r.text, r.toxic) for r in found if not r.order % 3])


def _score(shared):
    def score(batches):
        model = shared.value
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(texts))], names=["doc_id", "score"])
    return score


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` (0 to 1, higher: more likely toxic) of every whole text."""
    model.weights = {}
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(_score(shared), f"doc_id {dict(docs.dtypes)['doc_id']}, score double")


def held_out_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all documents by a model that a fifth of the ids is kept from.

    A document is held out if the CRC-32 of its id, as text, is divisible by 5.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(docs, labels.where(~held_out))
    return toxicity_scores(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
