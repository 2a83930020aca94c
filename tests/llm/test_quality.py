import math
import random
from collections import Counter, defaultdict

from corpus_builders import ODD_TEXTS, documents
from matchlake.llm import quality as q


def characters(text):
    return [" "] * 3 + [" " if c < " " else c for c in text]


def plain_model(texts, alphabet):
    """Interpolated modified Kneser-Ney by its textbook formulas."""
    counts = [Counter(tuple(c[i:i + 4]) for t in texts for c in [characters(t)] for i in range(len(c) - 3))]
    for _ in range(3):
        counts.append(Counter(g[1:] for g in counts[-1]))
    counts.reverse()
    discounts, contexts = [], []
    for level in counts:
        n = Counter(level.values())
        y = n[1] / (n[1] + 2 * n[2]) if n[1] else 0.5
        discounts.append([0] + [min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.1), k - 0.1) if n[k] and n[k + 1] else 0.5 for k in (1, 2, 3)])
        by = defaultdict(list)
        for g, c in level.items():
            by[g[:-1]].append(c)
        contexts.append(by)

    def p(gram):
        if not gram:
            return 1 / alphabet
        k = len(gram) - 1
        seen, d = contexts[k].get(gram[:-1]), discounts[k]
        if not seen:
            return p(gram[1:])
        c = counts[k][gram]
        return (max(c - d[min(c, 3)], 0) + sum(d[min(x, 3)] for x in seen) * p(gram[1:])) / sum(seen)
    return p


def test_perplexity_matches_the_formulas(spark):
    texts = ["the cat sat on the mat.", "the dog sat, too", "Été à la mer", "THE MAT", "", None, "cat|dog 12", "zzz qqq", "Мать\tи 河水流过"]
    rows = {r.doc_id: r for r in q.document_quality(documents(spark, texts), spark.createDataFrame([(0,), (1,), (2,), (2,), (99,)], "doc_id long"), held_out=0).collect()}
    p = plain_model(texts[:3], len({c for t in texts for c in characters(t or "")[3:]}))
    for i, text in enumerate(texts):
        if text:
            c = characters(text)
            want = math.exp(-sum(math.log(p(tuple(c[k:k + 4]))) for k in range(len(c) - 3)) / (len(c) - 3))
            assert math.isclose(rows[i].perplexity, want, rel_tol=1e-4)
        else:
            assert rows[i].perplexity is None and rows[i].passes


def test_noise_fails_and_trusted_like_text_passes(spark):
    good = [f"the river runs past the old mill number {i % 7} in autumn" for i in range(300)]
    texts = good + ["%%% &&& ### zxq", "the old mill runs past the river"] + ODD_TEXTS
    rows = {r.doc_id: r for r in q.document_quality(documents(spark, texts), spark.range(300).toDF("doc_id")).collect()}
    assert len(rows) == len(texts) and not rows[300].passes and rows[301].perplexity < rows[300].perplexity / 4
    assert sum(rows[i].passes for i in range(300)) >= 290


def test_without_trusted_documents(spark):
    none = spark.createDataFrame([], "doc_id long")
    assert all(r.passes for r in q.document_quality(documents(spark, ["a text", None]), none).collect())
    assert q.document_quality(documents(spark, []), none).count() == 0


def test_scrambled_text_fails_in_any_script(spark):
    rng = random.Random(3)
    words = {"ru": "река течёт мимо старой мельницы осенью и зимой тихо".split(), "zh": ["河水", "流过", "旧磨坊", "秋天", "冬天", "安静", "村庄", "山谷"]}
    good = [(lang, " ".join(rng.choices(known, k=12))) for lang, known in words.items() for _ in range(80)]
    scrambled = [(lang, "".join(rng.sample(text, len(text)))) for lang, text in good[::16]]
    rows = [(i, lang, text) for i, (lang, text) in enumerate(good + scrambled)]
    found = q.document_quality(spark.createDataFrame(rows, "doc_id long, lang string, text string"), spark.range(160).toDF("doc_id"), quantile=1.0).collect()
    passes = {r.doc_id: r.passes for r in found}
    assert sum(passes[i] for i in range(160)) >= 152
    assert not any(passes[i] for i in range(160, len(rows)))
