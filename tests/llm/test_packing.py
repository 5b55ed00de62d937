"""Packing: exact round trip of ids, no overlap, few sequences."""

import os
import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from quarry.llm import packing


def test_plan_places_every_piece_once_and_wastes_little():
    rng = random.Random(3)
    counts = dict(Counter(rng.randint(1, 100) for _ in range(20_000)) + Counter({12: 9_000}))
    placed, used = Counter(), {}
    for length, rank, n, sequence, offset in packing.plan_sequences(counts, 100):
        placed.update((length, rank + i) for i in range(n))
        for i in range(n):
            used.setdefault(sequence + i, []).append((offset, length))
    assert placed == Counter((length, i) for length, n in counts.items() for i in range(n))
    for own in used.values():
        own.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(own, own[1:])) and own[0][0] == 0 and sum(own[-1]) <= 100
    assert len(used) <= 1.02 * sum(k * n for k, n in counts.items()) / 100 + 1


def test_packed_documents_hold_the_tokenizers_ids(spark, documents, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "a  b\n" * 9_000), (-3, "same id")], "doc_id long, text string")
    docs = documents.select("doc_id", "text").union(odd)
    packed = packing.pack_documents(docs, path, 512).toPandas()
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in docs.collect():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        for piece, at in enumerate(range(0, len(ids), 512)):
            own = ids[at:at + 512]
            expected[doc_id, piece, at, len(own), zlib.crc32(own.tobytes())] += 1
    assert Counter(packed[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)) == expected
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]] and own["length"].sum() <= 512


def test_empty_table(spark, tokenizers_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, os.path.join(tokenizers_dir, "word_bpe_49k.json")).count() == 0


def test_ids_of_capitals_with_marks(tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    for word in ("İ̧stanbul", "İ", "DỊ̇́", "ΣΙΣ"):
        want = Tokenizer.from_file(path).encode(word, add_special_tokens=False).ids
        assert np.frombuffer(packing.word_ids(path)[word.encode()], "<u4").tolist() == want
