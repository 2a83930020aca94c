import os
import zlib

import numpy as np
import pytest
from corpus_builders import ODD_TEXTS, documents
from matchlake.llm.packing import WordwiseEncoder, best_fit, pack_documents
from tokenizers import Tokenizer

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ODD_TEXTS + ["It's  a test\r\n of spaces ", "a <|endoftext|> b", "don't stop 123,456 now!\nNext line ", "word " * 700, " lead", "Été ñandú ß 漢字 🙂 end"]


def test_wordwise_ids_equal_whole_text_ids():
    whole, encoder = Tokenizer.from_file(FILE), WordwiseEncoder(FILE, remembered=5)
    for text in TEXTS:
        assert np.frombuffer(encoder.ids(text or ""), "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("capacity", [64, 2048])
def test_packing_is_gapless_whole_and_tight(spark, capacity):
    texts = TEXTS + [f"word {i} " * (i % 40) for i in range(300)]
    rows = pack_documents(documents(spark, texts), FILE, capacity).toPandas()
    whole = Tokenizer.from_file(FILE)
    for doc_id, text in enumerate(texts):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [0]
        own = rows[rows.doc_id == doc_id].sort_values("piece")
        assert own.piece.tolist() == list(range(-(-len(ids) // capacity)))
        assert own.length.sum() == len(ids) and (own.length[1:] == capacity).all()
        for r in own.itertuples():
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes())
    for _, s in rows.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *s.length.cumsum()[:-1]] and s.length.sum() <= capacity
    assert rows.sequence_id.nunique() <= 1.03 * rows.length.sum() / capacity + 1


def test_best_fit_equals_one_by_one_packing():
    rng = np.random.default_rng(1)
    lengths = sorted(rng.integers(1, 101, 500).tolist(), reverse=True)
    gaps = []
    for n in lengths:
        fitting = [g for g in gaps if g >= n]
        if fitting:
            gaps.remove(min(fitting))
            gaps.append(min(fitting) - n)
        else:
            gaps.append(100 - n)
    steps = best_fit({n: lengths.count(n) for n in set(lengths)}, 100)
    ends = {n: lengths.count(n) for n in set(lengths)}
    used = set()
    for n, run in steps.groupby("length"):
        stops = [*run["rank"][1:], ends[n]]
        for first, stop, sequence in zip(run["rank"], stops, run["sequence"]):
            used |= set(range(sequence, sequence + stop - first))
    assert len(used) == len(gaps)


def test_empty_table(spark):
    assert pack_documents(documents(spark, []), FILE).count() == 0
