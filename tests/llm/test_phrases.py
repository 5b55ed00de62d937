"""Phrase counts and collocations against counting in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from quarry.llm import jobs, phrases
from quarry.llm.phrases import collocations, phrase_counts, word_numbers

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
LOWER = {at: at + 32 for at in range(65, 91)}


def pieces(text):
    for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
        yield re.findall("[^ \t]+", piece)


def count(texts, longest):
    found = Counter()
    for text in texts:
        for words in pieces(text):
            found.update(" ".join(words[a:a + n]) for n in range(1, longest + 1) for a in range(len(words) - n + 1))
    return found


def brute_force(rows, longest=3, least=10, top=2000, inside=50):
    texts, out = defaultdict(list), []
    for lang, text in rows:
        texts["und" if lang is None else lang].append(text)
    for lang, own in texts.items():
        f, ranked = count(own, longest), []
        n = sum(c for p, c in f.items() if " " not in p)
        candidates = {p: a for p, a in f.items() if " " in p and a >= least}
        for p, a in candidates.items():
            words = p.split(" ")
            if any(f" {p} " in f" {q} " and 100 * b >= inside * a for q, b in candidates.items() if q.count(" ") > p.count(" ")):
                continue
            cuts = [(f[" ".join(words[:k])], f[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            ranked.append((-score, -a, p.encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, n, -score))
    return sorted(out)


@pytest.mark.parametrize("longest", [1, 2, 3, 5])
def test_index_counts_every_phrase(longest):
    rng = random.Random(longest)
    texts = ["".join(rng.choice(["a", "B ", " b", "é ", " ", ".", "\n", "\t", "c d "]) for _ in range(rng.randint(0, 80))) for _ in range(9)]
    numbers, words = word_numbers(texts)
    names = words.to_pylist()
    found = {" ".join(names[w] for w in p): n for rows, ns in phrase_counts(numbers, len(words), longest) for p, n in zip(rows.tolist(), ns.tolist())}
    assert found == count(texts, longest)


@pytest.mark.parametrize("longest", [3, 4])
def test_collocations_of_odd_rows(spark, monkeypatch, longest):
    rng = random.Random(3)
    vocabulary = ["the", "of", "New", "york", "City", "été", "日本", "a b", "x", "Ǆ", "\x00"]
    rows = [(rng.choice(["en", "fr", None, "und"]), rng.choice([" ", "\t "]).join(
        rng.choice([*vocabulary, "new york city", ".", "x,"]) for _ in range(rng.randint(0, 60)))) for _ in range(300)]
    rows += [("en", None), (None, None), ("de", ""), ("en", "new york " * 500), ("en", rows[0][1]), ("en", rows[0][1])]
    table = spark.createDataFrame([(*row, "x") for row in rows], "lang string, text string, phrase string").repartition(3)
    monkeypatch.setattr(phrases, "SHARD_CHARS", 2_000)
    found = collocations(table, longest=longest, top=50)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == brute_force(rows, longest, top=50)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_job_over_documents(spark, documents, small_dir):
    found = jobs.document_collocations(spark, small_dir).collect()
    assert sorted(map(tuple, found)) == brute_force(map(tuple, documents.select("lang", "text").collect())) != []
