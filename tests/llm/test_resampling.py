import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from corpus_builders import ODD_TEXTS, documents
from matchlake.llm.resampling import radix_sorted, ranked_documents, resampled_documents


def features(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return len(w), [zlib.crc32(f.encode()) % 10000 for f in w + [f"{a} {b}" for a, b in zip(w, w[1:])]]


def brute(texts, target):
    s, t = Counter(), Counter()
    for counts, group in ((s, texts), (t, target)):
        for text in group:
            counts.update(features(text)[1])
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + 10000) / ((s[b] + 1) * (total_t + 10000))))
    rows, able = [], []
    for i, text in enumerate(texts):
        n, found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([i, len(found), weight, score, None])
        if n >= 20:
            able.append((-score, i))
    for rank, (_, i) in enumerate(sorted(able)[:25 * len(able) // 100]):
        rows[i][4] = rank + 1
    return [tuple(r) for r in rows]


def test_matches_brute_force(spark):
    rng = random.Random(2)
    vocabulary = ["the", "THE", "été", "x" * 70, "y" * 64, "z" * 65, "a1", "中文字", *map(str, range(60))]
    make = lambda n: rng.choice([" ", ", "]).join(rng.choice(vocabulary) for _ in range(n))
    texts = [make(rng.randrange(60)) for _ in range(150)] + ODD_TEXTS + [make(3000)]
    target = [make(30) for _ in range(20)] + [None, ""]
    items = spark.createDataFrame([(str(i), t) for i, t in enumerate(target)], "item_id string, text string")
    docs = documents(spark, texts)
    expected = brute(texts, target)
    assert sorted(map(tuple, ranked_documents(docs, items).collect())) == expected
    kept = resampled_documents(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [r[0] for r in expected if r[4]]


@pytest.mark.parametrize("low,high", [(-5, 5), (-(1 << 63), (1 << 63) - 1), (7, 7), (0, 1 << 40)])
def test_radix_sort_over_small_blocks(spark, low, high):
    rng = random.Random(5)
    rows = [(rng.randint(-300, 70000), rng.randint(low, high)) for _ in range(700)] + [(1, low), (1, high), (1, low)]
    placed = radix_sorted(spark.createDataFrame(rows, "score long, id long"), [("score", True), ("id", False)], block_bits=5).collect()
    assert sorted(r.position for r in placed) == list(range(len(rows)))
    assert [(r.score, r.id) for r in sorted(placed, key=lambda r: r.position)] == sorted(rows, key=lambda r: (-r[0], r[1]))


def test_empty_tables(spark):
    items = spark.createDataFrame([], "item_id string, text string")
    assert ranked_documents(documents(spark, []), items).count() == 0
    assert [r.rank for r in ranked_documents(documents(spark, ["a " * 30]), items).collect()] == [None]
