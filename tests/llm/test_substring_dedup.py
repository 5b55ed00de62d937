"""Removal of repeated strings against brute force."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from quarry.llm import jobs, substring_dedup
from quarry.llm.sorted_keys import packed, unpacked


def brute_force(texts, length):
    seen = Counter(text[i:i + length] for text in texts for i in range(len(text) - length + 1))
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        yield len(text), sum(gone), bytes(b for b, g in zip(text, gone) if not g)


@pytest.mark.parametrize("length, block", [(40, 500), (7, 100_000), (90, 2_000)])
def test_matches_brute_force(spark, monkeypatch, length, block):
    monkeypatch.setattr(substring_dedup, "BLOCK_CHARS", block)
    rng = random.Random(length)
    passages = ["".join(rng.choices("abcdé ", k=rng.randint(length - 3, 3 * length))) for _ in range(6)]
    texts = ["".join(rng.choice([*passages, "".join(rng.choices("xyz", k=30))]) for _ in range(rng.randint(0, 6))) for _ in range(60)]
    texts += [None, "", "z" * (2 * length), passages[0], passages[0]]
    texts += [texts[0], *texts[5:15], texts[5], texts[5], (texts[5] or "") + "end"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, starts string")
    found = sorted(substring_dedup.drop_repeated_strings(docs, length).collect())
    assert [(r.n_bytes, r.n_removed, bytes(r.kept)) for r in found] == list(brute_force([(t or "").encode() for t in texts], length))
    assert all(sum(s.end - s.start for s in r.spans) == r.n_removed for r in found)


def test_cover_has_every_difference():
    for r in range(4):
        member, period = substring_dedup.difference_cover(r)
        at = member.nonzero()[0]
        assert {(a - b) % period for a in at for b in at} == set(range(period)) and len(at) <= 6 * r + 4


def test_empty_table(spark):
    assert substring_dedup.drop_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_packed_keys_need_less_room():
    rng = np.random.default_rng(1)
    for keys in (rng.integers(0, 2**56, 5000, np.uint64), np.array([0, 2**64 - 1], np.uint64), np.zeros(0, np.uint64)):
        keys = np.unique(keys)
        assert (unpacked(packed(keys)) == keys).all() and len(unpacked(packed(keys))) == len(keys)
    keys = np.unique(rng.integers(0, 2**56, 5000, np.uint64))
    assert len(zlib.compress(packed(keys), 1)) < 0.8 * len(keys.tobytes())


def test_query_returns_remaining_texts(spark, tmp_path):
    passage = "".join(random.Random(5).choices("abcdefgh ", k=450))
    texts = ["a1" + passage + "2b", "c3" + passage, "é alone", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.text for r in jobs.documents_without_repeated_strings(spark, str(tmp_path)).collect()}
    assert found == {0: "a12b", 1: "c3", 2: "é alone", 3: ""}
