import random

import numpy as np
import pytest
from corpus_builders import ODD_TEXTS, documents, words
from matchlake.llm.similarity import _group_visits, _hub_visits, _parts, _sets, _shared_parts, one_per_component, part_hashes, similar_documents


def brute(texts, size, percent):
    sets = []
    for text in texts:
        w = words(text, lower=True)
        sets.append({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} - {()})
    label = list(range(len(texts)))
    pairs = [(i, j) for i in range(len(texts)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    for i, j in pairs:
        low, high = sorted((label[i], label[j]))
        label = [low if x == high else x for x in label]
    return [(i, len(s), label[i]) for i, s in enumerate(sets)]


def texts(seed):
    """Families of texts that differ by a few words, around the threshold."""
    rng = random.Random(seed)
    out = list(ODD_TEXTS) + ["Word", "word", "one two", "ONE two"]
    for n in (9, 10, 11, 12, 20, 35, 60, 150, 400):
        base = [str(rng.randrange(10**6)) for _ in range(n)]
        for _ in range(9):
            text = list(base)
            for _ in range(rng.randrange(2 + n // 25)):
                at = rng.randrange(len(text))
                text[at:at + rng.randrange(2)] = [str(rng.randrange(10**6))] * rng.randrange(2)
            out.append(" ".join(text))
            base = text if rng.random() < 0.5 else base
    boilerplate = " ".join(str(rng.randrange(10**6)) for _ in range(50))
    return out + [f"{boilerplate} {rng.random()} {i} {rng.random()}" for i in range(30)] + [out[20], out[20], out[40]]


@pytest.mark.parametrize("size,percent,task_tokens", [(3, 90, 1 << 21), (5, 80, 500)])
def test_matches_brute_force(spark, size, percent, task_tokens):
    for seed in range(2):
        rows = similar_documents(documents(spark, texts(seed)), size, percent, task_tokens).collect()
        assert sorted(map(tuple, rows)) == brute(texts(seed), size, percent)


def test_large_family_of_near_copies(spark):
    """More different copies than one group holds, among texts that are like none."""
    rng = random.Random(3)
    base = [str(rng.randrange(10**6)) for _ in range(60)]
    family = [" ".join(base[:at] + [f"new{i}"] + base[at + 1:]) for i in range(400) for at in [rng.randrange(60)]]
    mixed = family + [" ".join(str(rng.randrange(10**6)) for _ in range(30)) for _ in range(50)] + family[:5]
    rng.shuffle(mixed)
    rows = similar_documents(documents(spark, mixed), 3, 90).collect()
    assert sorted(map(tuple, rows)) == brute(mixed, 3, 90)


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, texts(5))
    kept = one_per_component(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, _, c in brute(texts(5), 5, 80) if i == c]


def test_short_unrelated_texts_do_not_meet():
    """Sets of few tokens share parts only with sets that share tokens."""
    rng = np.random.default_rng(4)
    seen = set()
    for n in rng.integers(4, 200, 4000):
        parts = set(part_hashes(np.unique(rng.integers(0, 1 << 64, n, np.uint64)), 80)[0].tolist())
        assert not parts & seen
        seen |= parts


def test_visits_grow_with_the_family_not_its_square(spark):
    """Different copies of one text are compared with one hub; few are left for the groups."""
    rng = random.Random(6)
    base = [str(rng.randrange(10**6)) for _ in range(200)]
    family = [" ".join(base[:at] + [f"new{i}"] + base[at + 1:]) for i in range(600) for at in [rng.randrange(200)]]
    docs = documents(spark, family)
    sets = docs.selectExpr("doc_id", "cast(text as binary) text").mapInArrow(_sets(5, 80), "doc_id long, n_shingles long, set_id long, need long")
    classes = sets.selectExpr("set_id", "doc_id first", "n_shingles", "need", "0L component")
    shared = docs.selectExpr("cast(text as binary) text").mapInArrow(_parts(5, 80, 1), "part int, hashes binary, owners binary").groupBy("part").applyInArrow(_shared_parts, "shared long, set_id long")
    hubs = _hub_visits(shared, classes)
    assert hubs.count() <= 600 and hubs.select("hub").distinct().count() <= 3
    assert _group_visits(shared, classes, 80)[0].count() == 0
    assert {r.component_id for r in similar_documents(docs, 5, 80).collect()} == {0}


def test_texts_of_the_same_passages_meet_in_few_groups(spark):
    """Texts of one family are alike, but not enough to link; each visits a few groups, not all."""
    rng = random.Random(8)
    mixed = []
    for _ in range(8):
        base = [str(rng.randrange(10**6)) for _ in range(200)]
        for _ in range(130):
            text = list(base)
            for at in rng.sample(range(200), 4):
                text[at] = str(rng.randrange(10**9))
            mixed.append(" ".join(text))
    rng.shuffle(mixed)
    docs = documents(spark, mixed)
    sets = docs.selectExpr("doc_id", "cast(text as binary) text").mapInArrow(_sets(5, 80), "doc_id long, n_shingles long, set_id long, need long")
    classes = sets.selectExpr("set_id", "doc_id first", "n_shingles", "need", "doc_id component")
    shared = docs.selectExpr("cast(text as binary) text").mapInArrow(_parts(5, 80, 1), "part int, hashes binary, owners binary").groupBy("part").applyInArrow(_shared_parts, "shared long, set_id long")
    visits, members = _group_visits(shared, classes, 80)
    groups = members.select("visited").distinct().count()
    assert groups > 8 and len(mixed) < visits.count() < len(mixed) * groups / 2


def test_empty_table(spark):
    assert similar_documents(documents(spark, []), 3, 90).count() == 0
