import random
from collections import Counter, defaultdict

import pytest
from corpus_builders import ODD_TEXTS, words
from matchlake.llm.mixing import mixed_documents, mixing_report, sampled_copies


def targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Shares by weight, reshared until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    out, left = {s: 0.0 for s in order if not sizes[s]}, share * sum(sizes.values())
    open_ = [s for s in order if sizes[s]]
    while open_:
        rate = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * rate >= most * sizes[s]]
        if not full:
            out.update({s: weight[s] * rate for s in open_})
            break
        for s in full:
            out[s] = most * sizes[s]
            left -= out[s]
        open_ = [s for s in open_ if s not in full]
    return out


def table(spark, rows):
    return spark.createDataFrame([(i, s, t, -i) for i, (s, t) in enumerate(rows)], "doc_id long, source string, text string, copies int")


@pytest.mark.parametrize("seed", range(2))
def test_sources_come_near_their_targets(spark, seed):
    rng = random.Random(seed)
    names = ["web", "", "Böcke", "a", None, "empty", "zz"]
    rows = [(rng.choices(names[:5] + names[6:], [60, 5, 3, 20, 5, 2])[0], "w " * int(rng.paretovariate(1.1))) for _ in range(1500)]
    rows += [("empty", None), ("empty", " ")] + [("a", t) for t in ODD_TEXTS]
    got = mixing_report(table(spark, rows)).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(rows)))
    sizes, largest, taken = Counter(), Counter(), Counter()
    for source, text in rows:
        sizes[source] += len(words(text))
        largest[source] = max(largest[source], len(words(text)))
    expected = targets(sizes)
    for r in got:
        source, text = rows[r.doc_id]
        assert (r.size, r.source_size) == (len(words(text)), sizes[source])
        assert r.target == pytest.approx(expected[source])
        assert r.taken % max(1, r.size) == 0 and r.taken <= 2 * r.size
        taken[source] += r.taken
    for source in sizes:
        assert abs(taken[source] - expected[source]) <= largest[source] + 1e-3 * sizes[source]
    assert sorted(got) == sorted(mixing_report(table(spark, rows)).collect())


def test_copies_follow_the_prefix_sums(spark):
    """Equal documents: any stretch of them is taken as often as expected, to within one copy."""
    rows = [("a" if i % 2 else "b", "one two three") for i in range(200)]
    copies = defaultdict(list)
    for r in sorted(sampled_copies(table(spark, rows).selectExpr("doc_id", "source", "3L as size")).collect()):
        copies[r.source].append(r.copies)
    for source, target in targets({"a": 300, "b": 300}).items():
        for stop in range(1, 101):
            assert abs(sum(copies[source][:stop]) - stop * target / 300) <= 1 + 1e-4


def test_mix_repeats_whole_rows(spark):
    rows = [("a", "x y"), ("a", "x y"), ("b", "z"), (None, "q " * 50), ("b", None)]
    docs = table(spark, rows)
    mix = mixed_documents(docs)
    taken = {r.doc_id: r.taken for r in mixing_report(docs).collect()}
    assert mix.columns == docs.columns
    got = Counter(r.doc_id for r in mix.collect())
    assert all(got[i] * len(words(t)) == taken[i] for i, (_, t) in enumerate(rows))


def test_empty_table(spark):
    assert mixing_report(table(spark, [])).count() == 0
    assert [r.taken for r in mixing_report(table(spark, [("a", None)])).collect()] == [0]
