"""Runs are compared with a search over all periods and stretches of small texts, made up here."""

import hashlib
import random

import numpy as np
import pytest
from corpus_builders import ODD_TEXTS, documents, words
from matchlake.llm.periods import periodic_runs, run_report


def brute(w, min_words=24, min_repeats=3):
    found = {}
    for q in range(1, len(w) // min_repeats + 1):
        start = None
        for i in range(len(w) - q + 1):
            same = i < len(w) - q and w[i] == w[i + q]
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i - start + q
                if length >= max(min_words, min_repeats * q):
                    found.setdefault((start, length), q)  # periods ascend
                start = None
    return sorted((s, n, q) for (s, n), q in found.items())


def collapsed(w, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(x for i, x in enumerate(w) if i not in gone)


def looping_texts(seed, n=60):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        text = []
        for _ in range(rng.randrange(1, 6)):
            text += [rng.choice("abcdefgh"[:rng.randrange(1, 9)]) for _ in range(rng.randrange(40))]
            block = [rng.choice("abcdxyz"[:rng.randrange(2, 8)]) for _ in range(rng.choice([1, 2, 5, 8, 9, 11, 12, 13, 18, 19, 27, 28, 40, 41, 70]))]
            times = rng.choice([2.9, 3, 3, 3.1, 4.5, 9])
            text += (block * 10)[:round(len(block) * times)]
        out.append(" ".join(text))
    return out


@pytest.mark.parametrize("seed", range(4))
def test_finds_every_run(spark, seed):
    texts = looping_texts(seed) + ODD_TEXTS + ["ab " * 24, "ab " * 23, " ".join(map(str, range(300)))]
    rows = {r.doc_id: r for r in periodic_runs(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        w = words(text)
        runs = brute(w)
        assert rows[i].n_words == len(w)
        assert [tuple(r) for r in rows[i].runs] == runs
        assert rows[i].kept_text.decode() == collapsed(w, runs)


def test_long_periods_in_a_long_text(spark):
    rng = random.Random(1)
    fresh = lambda n: [str(rng.randrange(10**9)) for _ in range(n)]
    a, b = fresh(5000), fresh(777)
    text = fresh(100) + a * 3 + fresh(50) + b * 7 + b[:300] + fresh(9)
    (row,) = periodic_runs(documents(spark, [" ".join(text)])).collect()
    assert [tuple(r) for r in row.runs] == [(100, 15000, 5000), (15150, 777 * 7 + 300, 777)]


def test_report_names_the_run_with_most_repeats(spark):
    text = " ".join(["x", "y"] * 12 + ["stop"] + ["z"] * 30 + ["end"] + ["z"] * 30)
    runs = brute(words(text))
    (row,) = run_report(documents(spark, [text])).collect()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 25, 30, 1, 30000)
    assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
    assert row.collapsed_sha256 == hashlib.sha256(b"x y stop z end z").hexdigest()


def test_text_without_runs_and_empty_table(spark):
    (row,) = run_report(documents(spark, [None])).collect()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(row) == (0, 0, None, None, None, None, empty, empty)
    assert run_report(documents(spark, [])).count() == 0
