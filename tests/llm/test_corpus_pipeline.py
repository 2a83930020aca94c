import random

import corpus_pipeline
from corpus_builders import ODD_TEXTS, documents
from pyspark.sql import functions as F


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    rng = random.Random(2)  # all texts are made up
    fresh = lambda n: " ".join("".join(rng.choices("aeioulmnrst", k=5)) for _ in range(n))
    labelled = [fresh(30) + (" blorgnut" * 3 if i % 3 == 0 else "") for i in range(150)]
    base, item, notice = fresh(100), fresh(15), f"{fresh(12)}\n{fresh(12)}"
    texts = labelled + [fresh(10) + " bl0rgnut b l o r g n u t blorgnut", base, base + " end", f"{fresh(20)} {item}", f"{fresh(20)}\n{notice}", f"{fresh(20)}\n{notice}", fresh(3000)] + ODD_TEXTS
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(150)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    gone = {i for i in range(150) if i % 3 == 0} | {150, 152, 153}
    assert kept == set(range(len(texts))) - gone


def _tables(spark, folder, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, 1, 0), (1, 0, 1)], "doc_id long, quality int, toxic int").join(docs.select("doc_id"), "doc_id").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_empty_tables(spark, tmp_path):
    _tables(spark, tmp_path, documents(spark, []))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_other_columns_stay_whatever_their_name(spark, tmp_path):
    """Texts are made up."""
    names = ["_id", "_lines", "_removed", "score", "component_id", "n_shingles", "items", "n_hit", "part", "block", "hashes"]
    texts = ["the river runs past the old mill and the bridge", "blorgnut you blorgnut", "one\ntwo\nthree four", "five\none\ntwo"]
    docs = documents(spark, texts).withColumns({n: F.lit(n) for n in names})
    _tables(spark, tmp_path, docs)
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns and kept.schema.simpleString() == docs.schema.simpleString()
    rows = {r.doc_id: r for r in kept.collect()}
    assert rows[3].text == "five" and rows[3].n_chars == 4 and all(r[n] == n for r in rows.values() for n in names)
