"""Iterative graph operators against direct Python computations on small graphs."""

from __future__ import annotations

import heapq
import random

import numpy as np
import pytest

from quarry.operators import graph


def _components(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components(spark, seed):
    rng = random.Random(seed)
    vertices = [f"v{i:03d}" for i in range(60)]
    edges = [(rng.choice(vertices), rng.choice(vertices)) for _ in range(45)]
    edges += [(vertices[i], vertices[i + 1]) for i in range(20, 40)]  # a long chain needs many rounds
    v = spark.createDataFrame([(x,) for x in vertices], "id string")
    e = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: (r.component, r.component_size) for r in graph.connected_components(v, e).collect()}
    assert got == _components(vertices, edges)


def test_shortest_paths_matches_dijkstra(spark):
    rng = random.Random(7)
    nodes = [f"n{i}" for i in range(40)]
    edges = [(rng.choice(nodes), rng.choice(nodes), float(rng.randint(0, 9))) for _ in range(120)]
    adj = {}
    for a, b, w in edges:
        adj.setdefault(a, []).append((b, w))
    dist, heap = {"n0": 0.0}, [(0.0, "n0")]
    while heap:
        d, u = heapq.heappop(heap)
        if d > dist[u]:
            continue
        for v, w in adj.get(u, []):
            if d + w < dist.get(v, float("inf")):
                dist[v] = d + w
                heapq.heappush(heap, (d + w, v))
    e = spark.createDataFrame(edges, "src string, dst string, weight double")
    got = {r.id: r.distance for r in graph.shortest_paths(e, "n0").collect()}
    assert got == dist


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(3)
    vertices = [f"a{i}" for i in range(30)]
    edges = {tuple(sorted(rng.sample(vertices, 2))) for _ in range(50)}
    idx = {v: i for i, v in enumerate(vertices)}
    n = len(vertices)
    a = np.zeros((n, n))
    for x, y in edges:
        a[idx[x], idx[y]] = a[idx[y], idx[x]] = 1.0
    deg = a.sum(axis=1)
    r = np.ones(n)
    for _ in range(2000):
        share = np.divide(r, deg, out=np.zeros(n), where=deg > 0)
        r = 0.15 + 0.85 * a.dot(share)
    v = spark.createDataFrame([(x,) for x in vertices], "id string")
    e = spark.createDataFrame(sorted(edges), "src string, dst string")
    got = {row.id: (row.degree, row.rank) for row in graph.pagerank(v, e).collect()}
    for x in vertices:
        assert got[x][0] == int(deg[idx[x]])
        assert got[x][1] == pytest.approx(r[idx[x]], abs=1e-8)
