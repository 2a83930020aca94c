import hashlib
import random

import pytest
from corpus_builders import ODD_TEXTS, documents
from matchlake.llm.lines import line_report, repeated_runs, without_repeated_lines
from pyspark.sql import functions as F


def brute(texts, m):
    first, out = {}, []
    lines = [t.split("\n") if t is not None else [] for t in texts]
    for i, own in enumerate(lines):
        for a in range(len(own) - m + 1):
            first.setdefault(tuple(own[a:a + m]), (i, a))
    for i, own in enumerate(lines):
        gone = {a + k for a in range(len(own) - m + 1) if first[tuple(own[a:a + m])] < (i, a) for k in range(m)}
        out.append((i, len(own), len(gone), "\n".join(x for k, x in enumerate(own) if k not in gone)))
    return out


def texts(seed):
    rng = random.Random(seed)
    notice = [f"notice {i}" for i in range(9)]
    out = list(ODD_TEXTS)
    for i in range(60):
        a, b = sorted(rng.choices(range(10), k=2))
        out.append("\n".join([f"own {i}", *notice[a:b], f"more {i}", *rng.choices(["x", "y", ""], k=rng.randrange(5))]))
    return out + [out[20], out[20] + "\nend", "\n".join(notice * 3)]


@pytest.mark.parametrize("min_lines", [1, 2, 3])
def test_matches_brute_force(spark, min_lines):
    rows = without_repeated_lines(documents(spark, texts(min_lines)), min_lines).collect()
    assert sorted((r.doc_id, r._lines, r._removed, r.text or "") for r in rows) == brute(texts(min_lines), min_lines)


def test_runs_are_maximal_and_name_their_source(spark):
    docs = documents(spark, ["a\nb\nc\nd\ne", "x\nb\nc\nd\ny\na\nb", "b\nc\nd\ne"])
    runs = {(r.doc_id, r.start, r.stop, tuple(r.source)) for r in repeated_runs(docs).collect()}
    assert runs == {(1, 1, 4, (0, 1)), (1, 5, 7, (0, 0)), (2, 0, 4, (0, 1))}


def test_report_columns_and_small_tables(spark):
    want = [(i, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, n, gone, kept in brute(texts(7), 2)]
    assert sorted(map(tuple, line_report(documents(spark, texts(7))).collect())) == want
    assert line_report(documents(spark, [])).count() == 0
    assert [r.n_removed for r in line_report(documents(spark, ["only\none"])).collect()] == [0]


def test_one_long_line_is_a_run(spark):
    passage, short = " ".join(f"word{i}" for i in range(50)), " ".join(f"word{i}" for i in range(49))
    unspaced = "\u6cb3\u6c34\u6d41\u8fc7\u65e7\u78e8\u574a" * 8
    docs = documents(spark, [f"a\n{passage}\nb", f"c\n{passage}\nd", passage, f"{short}\ne", f"{short}\nf", unspaced, unspaced])
    rows = {r.doc_id: (r._removed, r.text) for r in without_repeated_lines(docs).collect()}
    assert [rows[i] for i in (1, 2, 4, 6)] == [(1, "c\nd"), (1, ""), (0, f"{short}\nf"), (1, "")]
    assert rows[0][0] == rows[3][0] == rows[5][0] == 0


def test_other_columns_may_have_any_name(spark):
    names = ["_id", "_lines", "_removed", "line", "rank", "letters", "gone", "doc.id"]
    docs = documents(spark, ["a\nb\nc", "x\na\nb"]).withColumns({n: F.lit(n) for n in names})
    rows = without_repeated_lines(docs).orderBy("doc_id").collect()
    assert [(r.text, r._lines, r._removed) for r in rows] == [("a\nb\nc", 3, 0), ("x", 3, 2)]
    assert all(r[n] == n for r in rows for n in names if n not in ("_lines", "_removed"))
