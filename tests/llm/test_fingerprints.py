import hashlib
import random

from corpus_builders import ODD_TEXTS, documents
from matchlake.llm.fingerprints import fingerprint_robustness, fingerprints, likeness


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(n))


def lcs(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        above, row = row, [0]
        for j, y in enumerate(b):
            row.append(above[j] + 1 if x == y else max(above[j + 1], row[j]))
    return row[-1]


def test_edited_texts_and_neighbours(spark):
    texts = ODD_TEXTS + [prose(i, 5 + 40 * i) for i in range(20)] + [prose(3, 125)]
    rows = {r.doc_id: r for r in fingerprint_robustness(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        edited = text[:len(text) - len(text) // 2] + following[:len(text) // 2]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i].n_chars == len(text)
        assert [rows[i].fingerprint, rows[i].edited_fingerprint] == fingerprints([text.encode(), edited.encode()])
        assert rows[i].near_next == likeness([rows[i].fingerprint], [rows[i - 1 if i else len(texts) - 1].fingerprint])[0]
    long = [rows[i] for i in range(len(ODD_TEXTS) + 3, len(texts))]
    # Half of each text stays, so about half of its letters do, give or take where the triggers fall.
    assert min(r.near_edited for r in long) > 0.3 and max(r.near_next for r in long) == 0


def test_fingerprint_does_not_depend_on_the_batch():
    texts = [prose(i, 30 * i).encode() for i in range(8)]
    assert fingerprints(texts) == [fingerprints([t])[0] for t in texts]


def test_likeness_is_edit_distance_of_letters():
    a, b = "4:ABCDEFGHIJKLMNOPQR:AB", "4:ABXDEFGHIJKLMNPQRST:XY"
    want = 2 * lcs(a.split(":")[1], b.split(":")[1]) / (18 + 19)
    assert abs(likeness([a], [b])[0] - want) < 1e-9
    assert likeness(["1::", "4:ABCDEFGH:A"], ["1::", "16:ABCDEFGH:A"]).tolist() == [1.0, 0.0]


def test_small_tables(spark):
    assert fingerprint_robustness(documents(spark, [])).count() == 0
    (only,) = fingerprint_robustness(documents(spark, ["alone " * 30])).collect()
    assert only.near_next == 1.0
