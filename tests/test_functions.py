"""Column functions checked against plain-Python statements of the same rules."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions import parse, strings, text

ODD_TEXTS = ["  a b ", " x　", "\t\n", "", None, "\x1c\x1fy\x1e", "mid dle", " é "]


def test_strip_matches_python(spark):
    df = spark.createDataFrame([(s,) for s in ODD_TEXTS], "s string")
    got = [r[0] for r in df.select(strings.strip("s")).collect()]
    assert got == [None if s is None else s.strip() for s in ODD_TEXTS]


def test_clean_turns_blank_into_null(spark):
    df = spark.createDataFrame([(s,) for s in ODD_TEXTS], "s string")
    got = [r[0] for r in df.select(strings.clean("s")).collect()]
    assert got == [None if s is None or not s.strip() else s.strip() for s in ODD_TEXTS]


def test_split_helpers(spark):
    rows = [(" a  b c ", " x, ,y ,, z "), ("", ","), (None, None)]
    df = spark.createDataFrame(rows, "w string, c string")
    got = df.select(strings.split_whitespace("w"), strings.split_strip_commas("c")).collect()
    assert [list(r[0]) if r[0] is not None else None for r in got] == [["a", "b", "c"], [], None]
    assert [list(r[1]) if r[1] is not None else None for r in got] == [["x", "y", "z"], [], None]


def test_parse_int32_bounds_and_junk(spark):
    texts = ["12", "+7", "-2147483648", "2147483647", "2147483648", "1.0", "1e3", "", "abc", " 3", None, "007"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse.parse_int32(F.col("t"))).collect()]
    want = []
    for t in texts:
        ok = t is not None and re.fullmatch(r"[+-]?[0-9]+", t) and -(2**31) <= int(t) < 2**31
        want.append(int(t) if ok else None)
    assert got == want


def test_parse_decimal_rounds_half_up_and_checks_width(spark):
    texts = ["40.1234565", "-73.9", ".5", "5.", "999.9999994", "999.9999995", "1000", "1e2", "x", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse.parse_decimal(F.col("t"))).collect()]
    assert got == [Decimal("40.123457"), Decimal("-73.900000"), Decimal("0.500000"), Decimal("5.000000"),
                   Decimal("999.999999"), None, None, None, None, None]


def test_parse_local_datetime(spark):
    texts = ["2025-01-06 08:30:00", "2025-01-06T08:30", "2025-01-06", "2025-02-30 10:00:00", "06/01/2025", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse.parse_local_datetime(F.col("t"))).collect()]
    assert got == [datetime(2025, 1, 6, 8, 30), datetime(2025, 1, 6, 8, 30), datetime(2025, 1, 6), None, None, None]


def _python_top_keywords(s: str | None, k: int) -> list[str]:
    toks = [w for w in re.findall("[a-z]{3,}", (s or "").lower()) if w not in set(text.STOPWORDS)]
    first = {}
    for i, w in enumerate(toks):
        first.setdefault(w, i)
    counts = Counter(toks)
    return sorted(counts, key=lambda w: (-counts[w], first[w]))[:k]


WORDS = ["graph", "neural", "the", "and", "model", "data", "use", "Graph", "x", "ab", "learning", "über", "co-op"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.sampled_from(WORDS), max_size=30).map(" ".join), min_size=1, max_size=20),
       st.integers(min_value=1, max_value=6))
def test_top_keywords_matches_counting(spark, abstracts, k):
    df = spark.createDataFrame([(i, a) for i, a in enumerate(abstracts)], "i int, a string")
    got = {r.i: list(r.kw) for r in df.select("i", text.top_keywords(F.col("a"), k).alias("kw")).collect()}
    assert got == {i: _python_top_keywords(a, k) for i, a in enumerate(abstracts)}


def test_top_keywords_null_and_empty(spark):
    df = spark.createDataFrame([(None,), ("",), ("the and of",)], "a string")
    assert [list(r[0]) for r in df.select(text.top_keywords(F.col("a"))).collect()] == [[], [], []]
