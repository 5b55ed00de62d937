"""Fingerprints: equality, order, insertion and deletion, and likeness against counted windows."""

import random

import numpy as np
import pytest

from quarry.llm import fingerprints
from quarry.llm.fingerprints import fingerprint, fingerprint_versions, likeness, revised


def prose(rng, words):
    return " ".join("".join(rng.choice("abcdefgé") for _ in range(rng.randint(2, 9))) for _ in range(words))


def test_order_and_changes_of_paragraphs():
    a, b, c = "first\n", "second one\n", "日本語 third"
    assert np.array_equal(fingerprint(a + b + c), fingerprint(b + a + c))
    assert not np.array_equal(fingerprint(a + b + c), fingerprint(a + a + c))
    assert not np.array_equal(fingerprint("a\nb"), fingerprint("a\n\nb"))
    whole = fingerprint("x\ny\nz")
    assert np.array_equal(whole - fingerprint("y"), fingerprint("x\nz"))
    assert np.array_equal(fingerprint("x\nz") + fingerprint("y"), whole)


def test_revised_equals_a_new_fingerprint():
    rng = random.Random(1)
    for _ in range(60):
        old = "\n".join(prose(rng, rng.randint(0, 6)) for _ in range(rng.randint(1, 5)))
        cut = rng.randint(0, len(old))
        new = old[:cut] + rng.choice(["", "\n", "zz", old[:5]]) + old[cut:][rng.randint(0, 3):]
        assert np.array_equal(revised(fingerprint(old), old, new), fingerprint(new))


def test_likeness_estimates_the_shared_text():
    rng = random.Random(2)
    for _ in range(40):
        a, b = ("\n".join(prose(rng, 40) for _ in range(8)) for _ in range(2))
        a += "\nthe same line again and again" * rng.randint(0, 30)
        cut = rng.randint(0, len(a))
        mixed = a[:cut] + b[:len(a) - cut]
        shared = 2 * cut / (len(a) + len(mixed))
        assert likeness(fingerprint(a), fingerprint(mixed)) == pytest.approx(shared, abs=0.25 * (1.1 - shared) + 0.03)
    assert likeness(fingerprint(a), fingerprint(a)) == 1


def test_very_long_texts_are_read_in_steps(monkeypatch):
    text = prose(random.Random(3), 3_000) + "\nshort\n\n" + "a" * 50_000
    whole = fingerprint(text)
    monkeypatch.setattr(fingerprints, "STEP", 4_096)
    assert np.array_equal(fingerprint(text), whole)


def test_rows_with_nulls_repeats_and_clashing_columns(spark):
    rows = [(1, "one\ntwo", "one\nthree", "old"), (1, "one\ntwo", "one\nthree", "old"), (2, None, "", None), (None, "two\none", None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, edited string, fingerprint string")
    found = fingerprint_versions(table, revisions=["edited"])
    assert found.columns == ["doc_id", "text", "edited", "fingerprint", "edited_fingerprint", "near_edited"]
    first, again, empty, other = found.collect()
    assert first == again and first.fingerprint == other.fingerprint != empty.fingerprint
    assert empty.near_edited == 1 and other.near_edited < 0.2 and first.near_edited < 1
    assert fingerprint_versions(table.limit(0), others=["edited"]).count() == 0
