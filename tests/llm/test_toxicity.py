import os
import random
import zlib

import numpy as np
from corpus_builders import ODD_TEXTS, documents
from matchlake.llm.toxicity import Restorer, held_out_scores, letter_model, trigram_counts

# Made-up rude words in made-up prose.
RUDE = ["blorgnut", "snivelwit", "grubface"]
PLAIN = "the river runs past an old stone mill where people bring their grain in autumn and talk about weather".split()


def prose(rng, n, rude=0):
    return " ".join(rng.choices(PLAIN, k=n) + rng.choices(RUDE, k=rude))


def corpus(n=600):
    rng = random.Random(4)
    labels = [int(rng.random() < 0.3) for _ in range(n)]
    return [prose(rng, rng.randrange(5, 80), 2 * label) for label in labels], labels


def test_hidden_words_are_restored(spark):
    restorer = Restorer(letter_model(documents(spark, corpus()[0] + [None])))
    for hidden, plain in [("bl0rgnut", "blorgnut"), ("sn1v3lw1t", "snivelwit"), ("gruuuubface", "grubface"), ("g.r.u.b.f.a.c.e", "grubface"),
                          ("g r u b f a c e", "grubface"), ("river", "river"), ("2024", "2024"), ("$tone", "stone")]:
        assert restorer.restore(f"the {hidden}, mill") == f"the {plain} mill"


def test_viterbi_finds_the_best_path_of_the_lattice():
    rng = np.random.default_rng(0)
    model = np.log(rng.dirichlet(np.ones(27), (27, 27)))
    restorer = Restorer(model)
    for word in ["1a1", "b1!|", "aaa1", "5xxx1"]:
        paths = [""]
        for choices in restorer.lattice(word):
            paths = [p + c for p in paths for c in choices]

        def score(path):
            s = [0, 0] + [ord(c) - 96 for c in path] + [0]
            return sum(model[a, b, c] for a, b, c in zip(s, s[1:], s[2:]))
        assert restorer.word(word) == max(paths, key=score)


def test_trigrams_fold_accents_and_gaps():
    counts = trigram_counts(["É, é".encode()])
    assert counts.sum() == 3 and counts[0 * 729 + 5 * 27 + 0] == 2 and counts[5 * 729 + 0 * 27 + 5] == 1


def test_held_out_and_hidden_documents(spark):
    texts, labels = corpus()
    hidden = ["the bl0rgnut and the sn1ve1wit by the mill", "a g r u b f a c e and a blooorgnut", "the mill by the river in autumn"]
    table = spark.createDataFrame([(i, 1, y) for i, y in enumerate(labels)] + [(10**6, 1, 1), (3 * 10**6, 1, None)], "doc_id long, quality int, toxic int")
    rows = {r.doc_id: r for r in held_out_scores(documents(spark, texts + hidden + ODD_TEXTS), table).collect()}
    assert len(rows) == len(texts) + 3 + len(ODD_TEXTS)
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r.score <= 1 for i, r in rows.items())
    assert np.mean([rows[i].predicted == y for i, y in enumerate(labels) if rows[i].held_out]) > 0.97
    assert [rows[len(texts) + k].predicted for k in range(3)] == [1, 1, 0]
    assert not any(rows[len(texts) + 3 + k].predicted for k in range(len(ODD_TEXTS)))


def test_without_labels_and_documents(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in held_out_scores(documents(spark, ["a text", None]), none).collect()] == [0, 0]
    assert held_out_scores(documents(spark, []), none).count() == 0


def test_held_out_accuracy_on_the_sample_tables(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    found = held_out_scores(docs, labels).where("held_out").join(labels, "doc_id").toPandas()
    toxic = found.toxic == 1
    assert (found.predicted[toxic] == 1).mean() > 0.85 and (found.predicted[~toxic] == 0).mean() > 0.99
