import hashlib
import pickle
import random
import re

from corpus_builders import ODD_TEXTS, documents
from matchlake.llm import decontamination as d

ITEM = "One two three four five six seven eight nine ten eleven TWELVE."


def norm(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(texts, items):
    out = []
    for i, text in enumerate(texts):
        w, hit, found = norm(text), set(), set()
        for item_id, item in items:
            iw = norm(item)
            n = min(10, len(iw))
            for a in range(len(iw) - n + 1) if n else ():
                for b in range(len(w) - n + 1):
                    if w[b:b + n] == iw[a:a + n]:
                        hit |= set(range(b, b + n))
                        found.add(str(item_id))
        out.append((i, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    return out


def run(spark, texts, items, **options):
    table = spark.createDataFrame(items, "item_id long, text string")
    if options:
        return d.benchmark_hits(documents(spark, texts), table, **options)
    return d.contamination_report(documents(spark, texts), table)


def test_matches_brute_force(spark):
    texts = ODD_TEXTS + [
        ITEM, f"before {ITEM} after", "one, two; three four-five six seven eight nine ten", "one two three four five six seven eight nine",
        f"{ITEM} {ITEM}", "a short item here", "Ähnlich émoi", "short", "x " * 500 + ITEM]
    items = [(2, ITEM), (10, ITEM + " more"), (3, "short item"), (4, ""), (5, None), (6, "ähnlich émoi"), (7, "Ähnlich émoi")]
    assert sorted(map(tuple, run(spark, texts, items).collect())) == brute(texts, items)


def test_blocks_of_items_give_the_same_hits(spark):
    texts = [ITEM, "alpha beta gamma", f"alpha beta {ITEM}", None]
    items = [(i, t) for i, t in enumerate([ITEM, "alpha beta", "gamma", "beta gamma"])]
    one = sorted(map(tuple, run(spark, texts, items, size=10).collect()))
    many = sorted(map(tuple, run(spark, texts, items, block_bytes=16).collect()))
    assert one == many


def test_empty_tables_and_clean_documents(spark):
    assert run(spark, [], [(1, ITEM)]).count() == 0
    assert [r.n_hit for r in run(spark, [ITEM, None], []).collect()] == [0, 0]
    docs = documents(spark, [ITEM, "clean text", None])
    kept = d.without_benchmark_documents(docs, spark.createDataFrame([(1, ITEM, "x")], "item_id long, text string, lang string"))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_size_of_the_hash_set():
    """The set that every task holds stays within a few times the items' text."""
    rng = random.Random(1)
    items = [(str(i), " ".join(f"w{rng.randrange(10**6)}" for _ in range(400)).encode()) for i in range(300)]
    held = pickle.dumps(d.ItemWindows(items, 10))
    assert len(held) < 12 * sum(len(t) for _, t in items) + 2 * (1 << 20)
