"""Bit-sliced search against brute force."""

import math
import random

from quarry.llm.vector_search import search_grid, top_k

SCHEMA = "vec_id long, embedding array<float>, rank string"


def brute_force(rows, k, scale):
    usable = [(i, [math.floor(scale * x) for x in v]) for i, v, _ in rows
              if v and all(x is not None and math.isfinite(x) for x in v)]
    expected = set()
    for q, a in usable:
        if q % 10:
            continue
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q and len(a) == len(b))
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])}
    return expected


def test_matches_brute_force_with_ties_and_odd_vectors(spark):
    rng = random.Random(5)
    rows = [(i, [rng.choice([-1.5, -0.25, 0.0, 0.5, 1.0]) for _ in range(3)], "x") for i in range(300)]
    rows += [(300, None, None), (310, [float("nan"), 1.0, 1.0], None), (320, [None, 1.0, 1.0], None), (330, [], None),
             (340, [1.0, 2.0], "other length"), (341, [1.0, 3.0], None), (350, [float("inf"), 0.0, 0.0], None)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = top_k(table, table.where("vec_id % 10 = 0"), k=7, scale=4).collect()
    assert {tuple(r) for r in found} == brute_force(rows, 7, 4)
    assert len(found) == len(set(found))


def test_copies_do_not_grow_with_the_index():
    for cores in (1, 8, 1000):
        shares, lanes = search_grid(10**4, cores)
        assert shares * lanes >= cores and search_grid(10**9, cores) == (shares, lanes)
    assert search_grid(0, 8)[0] == 1


def test_empty_table(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert top_k(table, table).count() == 0
