"""Small document tables for the tests. All texts here are made up."""

import re

ODD_TEXTS = [None, "", " ", "\n\n", "word", "two words", "Éa ñu　x", "a\x00b c", "x" * 3000, "tab\tand  double  space \n end\n"]


def documents(spark, texts, first_id=0):
    rows = [(first_id + i, t, None if i % 3 == 0 else "en", None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def words(text, lower=False):
    """White-space separated words, with only A-Z folded."""
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)
