"""Clustering against a plain version in Python's own integers."""

import hashlib
import math
import random

import pytest

from quarry.llm import jobs, vector_clusters
from quarry.llm.vector_clusters import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def brute_force(rows, k, rounds, dims, scale):
    kept = [(i, tuple(math.floor(scale * x) for x in v)) for i, v, *_ in rows
            if v and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    hashed = sorted(((hashlib.sha256(f"3:{i}".encode()).hexdigest() if i is not None else "~", v) for i, v in kept))
    centroids = [v for _, v in hashed[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), at) for at, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for at, own in groups.items():
            centroids[at] = tuple(sum(column) // len(own) for column in zip(*own))
    found = [(i, *reversed(nearest(v))) for i, v in kept]
    inertia = [sum(d for _, c, d in found if c == at) for at in range(len(centroids))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, c, d, inertia[c], sum(inertia), digest[c]) for i, c, d in found), key=repr)


@pytest.mark.parametrize("dims", [4, 5])
def test_matches_brute_force_with_ties_and_odd_vectors(spark, monkeypatch, dims):
    rng = random.Random(dims)
    rows = [(i, [rng.choice([-1.3, -0.2, 0.0, 0.45, 1.0]) for _ in range(dims)], "x") for i in range(400)]
    rows += [(7, [0.5] * dims, None), (None, [0.25] * dims, None), (None, [-0.25] * dims, None), (500, [9.0] * dims, None)]
    rows += [rows[3], (501, None, None), (502, [], None), (503, [1.0], None), (504, [None] + [1.0] * (dims - 1), None),
             (505, [float("nan")] * dims, None), (506, [float("-inf")] * dims, None)]
    monkeypatch.setattr(vector_clusters, "CHUNK_ROWS", 64)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = cluster_vectors(table, k=6, rounds=4, dims=dims, scale=16)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, found.collect()), key=repr) == brute_force(rows, 6, 4, dims, 16)


def test_fewer_vectors_than_clusters_and_none(spark):
    rows = [(1, [1.0, 0.0], "x"), (2, [0.0, 1.0], "x")]
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA), k=8, dims=2).collect()
    assert sorted((r.vec_id, r.distance) for r in found) == [(1, 0), (2, 0)]
    assert cluster_vectors(spark.createDataFrame([], SCHEMA), dims=2).count() == 0


def test_job_clusters_the_embeddings_table(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id", "embedding").collect()
    found = jobs.vector_clusters_of_table(spark, small_dir).collect()
    assert sorted(map(tuple, found), key=repr) == brute_force(map(tuple, rows), 8, 10, 64, 1024)
