"""Prefix token counts against the tokenizer library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from quarry.llm.token_counts import PrefixCounter, count_tokens

PARTS = ["a", "b", " ", "  ", "\n", "'s", "'re", "é", "　", "\x1c", "日本", "<|endoftext|>", "1", "!", "the", "don't", "\xa0", "😀", "\t"]


@pytest.fixture(scope="module")
def path(tokenizers_dir):
    return os.path.join(tokenizers_dir, "byte_bpe_50k.json")


def test_every_prefix_has_the_librarys_count(path):
    counter, library, rng = PrefixCounter(path), Tokenizer.from_file(path), random.Random(2)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    for _ in range(500):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 12)))
        table = counter.prefixes(text)
        assert counter.count(text) == count(text) and len(table) == len(text) + 1
        assert all(n is None or n == count(text[:i]) for i, n in enumerate(table))


def test_documents(spark, documents, path):
    library = Tokenizer.from_file(path)
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-2, ""), (-3, "word " * 30_000)], "doc_id long, text string")
    docs = documents.select("doc_id", "text").union(odd)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = count_tokens(docs, path, limit=100).collect()
    assert len(found) == docs.count()
    for row in found:
        text = texts[row.doc_id]
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 100)
        assert len(library.encode(text[:row.cut_chars], add_special_tokens=False).ids) <= 100
    assert count_tokens(docs.limit(0), path).count() == 0
