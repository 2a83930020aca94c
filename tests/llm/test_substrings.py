import hashlib
import random

import pytest
from corpus_builders import ODD_TEXTS, documents, words
from matchlake.llm import substrings


def brute(texts, size):
    first = {}
    for i, text in enumerate(texts):
        w = words(text)
        for a in range(len(w) - size + 1):
            first.setdefault(tuple(w[a:a + size]), i)
    out = []
    for i, text in enumerate(texts):
        w = words(text)
        gone = {a + k for a in range(len(w) - size + 1) if first[tuple(w[a:a + size])] < i for k in range(size)}
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def texts(seed=0):
    rng = random.Random(seed)
    fresh = lambda n: " ".join(str(rng.randrange(10**6)) for _ in range(n))
    shared = [fresh(30), fresh(13), fresh(12)]
    mixed = [f"{fresh(rng.randrange(20))} {rng.choice(shared)}\n {fresh(rng.randrange(20))}  {rng.choice(shared)}" for _ in range(40)]
    return ODD_TEXTS + mixed + [mixed[3], mixed[3], shared[0], f"{shared[0]} {shared[0]}", "Case " + shared[1], "é " * 40, "é " * 40]


@pytest.mark.parametrize("block_bytes", [400, 1 << 20])
def test_matches_brute_force(spark, block_bytes):
    rows = substrings.remove_repeated_passages(documents(spark, texts()), block_bytes=block_bytes).collect()
    found = sorted((r.doc_id, r.n_words, sum(x.stop - x.start for x in r.removed), bytes(r.kept_text).decode()) for r in rows)
    assert found == brute(texts(), 13)


def test_report_and_empty_table(spark):
    want = [(i, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, n, gone, kept in brute(texts(1), 13)]
    assert sorted(map(tuple, substrings.removal_report(documents(spark, texts(1))).collect())) == want
    assert substrings.removal_report(documents(spark, [])).count() == 0
