"""PPM scores against a plain implementation with one trie."""

import math
from collections import Counter

import pytest

from quarry.llm import language_model as lm

ROWS = [(1, "The cat sat on the mat", False), (2, "the  cat\nsat", False), (3, "a dog sat", True), (4, "", False), (5, None, True),
        (6, "The cat sat on the mat", None), (7, "zé \x00", True), (8, "mat " * 500, True)]


def probability(counts, context, symbol):
    excluded, p = set(), 1.0
    for n in range(lm.ORDER, -1, -1):
        seen = {s: c for s, c in counts[context[lm.ORDER - n:]].items() if s not in excluded}
        total, kinds = sum(seen.values()), len(seen)
        if symbol in seen:
            return p * seen[symbol] / (total + kinds)
        if total:
            p *= kinds / (total + kinds)
        excluded |= set(seen)
    return p / (lm.SYMBOLS - len(excluded))


def coded(text):
    return lm.END * lm.ORDER + b"".join(word + b" " for word in lm.words_of(text or "")) + lm.END


def test_scores_equal_plain_ppm(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, held boolean")
    counts, words, ends = {}, Counter(), 0
    for _, text, held in ROWS:
        if not held:
            data, ends = coded(text), ends + 1
            words.update(lm.words_of(text or ""))
            for at in range(lm.ORDER, len(data)):
                for n in range(lm.ORDER + 1):
                    counts.setdefault(data[at - n:at], Counter())[data[at]] += 1
    counts = Counter() | {} if not counts else type("Counts", (dict,), {"__missing__": lambda self, key: {}})(counts)
    n, v = sum(words.values()) + ends, len(words) + 1
    found = {r.doc_id: r for r in lm.score_texts(docs, "held").collect()}
    assert len(found) == len(ROWS)
    for doc_id, text, held in ROWS:
        data, own, row = coded(text), lm.words_of(text or ""), found[doc_id]
        expected = sum(math.log10(probability(counts, data[at - lm.ORDER:at], data[at])) for at in range(lm.ORDER, len(data)))
        base = sum(math.log10((c + 1) / (n + v + 1)) for c in [ends, *(words[w] for w in own)])
        assert row.score == pytest.approx(expected) and row.base_score == pytest.approx(base)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (bool(held), len(own) + 1, n)
        assert row.n_known == 1 + sum(words[w] > 0 for w in own)


def test_empty_table(spark):
    assert lm.score_texts(spark.createDataFrame([], "doc_id long, text string, held boolean"), "held").count() == 0


def test_blocks_send_few_rows(spark):
    """Rows don't grow with the number of different words and byte groups."""
    texts = [(" ".join(f"w{n * i}" for n in range(500)), i % 3 == 0, 0) for i in range(1, 20)]
    blocks = spark.createDataFrame(texts, "text string, held_out boolean, block long").coalesce(1)
    sent = lm.word_counts(lm.deal(blocks, 4, lm._words, lambda keys: keys)).collect()
    assert len(sent) <= 4
    assert sum(r.total for r in sent) == sum(500 for _, held, _ in texts if not held)
    assert sum(r.kinds for r in sent) == len({w for text, held, _ in texts if not held for w in text.split()})
