"""Language profiles: held-out accuracy and odd texts."""

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import language_id


def test_held_out_accuracy(documents):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    prototypes = language_id.learn_prototypes(documents.where(~held_out))
    judged = language_id.identify(documents.where(held_out), prototypes)
    right = judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.95


def test_odd_texts(spark):
    rows = [(1, "the cat", "en", "a"), (2, None, "en", "b"), (3, "", None, "c"), (4, "12 !?", "en", None), (5, "x" * 50, None, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score_note string")
    prototypes = language_id.learn_prototypes(docs)
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(docs, prototypes).collect()}
    assert found[1][0] == "en" and found[1][1] > 0.99
    assert found[2] == found[3] == found[4] == ("und", 0.0)
    assert found[5][0] == "en" and 0 <= found[5][1] < 0.3
    assert {r.lang_pred for r in language_id.identify(docs, {}).collect()} == {"und"}
    assert language_id.learn_prototypes(docs.limit(0)) == {}


def test_long_text_in_parts_equals_whole(monkeypatch):
    text = "Many words, some short; others considerably longer! " * 7
    whole = language_id.profiles([text], [0], 1)
    monkeypatch.setattr(language_id, "BLOCK_CHARS", 11)
    assert np.array_equal(whole, language_id.profiles([text], [0], 1))
