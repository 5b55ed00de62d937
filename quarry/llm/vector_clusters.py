"""Exact k-means over integer vectors, with distances summed from subvector dictionaries.

Every chunk of vectors is stored as codes: the dimensions are cut into short
blocks, and each block keeps a dictionary of the distinct subvectors that occur
in the chunk.  A round works out the squared distance of every distinct
subvector to every centroid once, and a vector's distance is the sum of what its
codes point to.  The new centroids come from the same dictionaries, weighted by
how often each subvector occurs in a cluster.  All arithmetic is in integers, so
the result doesn't depend on how the rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import stored

#: Vectors of a task that share dictionaries.
CHUNK_ROWS = 65_536
#: Dimensions of a subvector. Longer ones repeat less often.
BLOCK_DIMS = 2
#: Quantised components must be smaller, so that squared distances fit into 63 bits.
MOST = 1 << 27


def quantised(vectors: DataFrame, dims: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``(id, v)`` with ``v`` as integers ``floor(scale * x)``, of the vectors with ``dims`` finite components."""
    size = F.coalesce(F.size(vector_col), F.lit(0)) == dims
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))

    def whole(x):
        y = F.floor(x.cast("double") * scale)
        return F.when(F.abs(y) < MOST, y).otherwise(F.raise_error(F.lit(f"a component is too large for scale {scale}")).cast("long"))

    return vectors.where(size & finite).select(F.col(id_col).alias("id"), F.transform(vector_col, whole).alias("v"))


def encode(vectors: DataFrame, dims: int) -> DataFrame:
    """One row per chunk of ``(id, v)``: its ids, and for each dimension block the distinct subvectors and the codes."""

    def chunk(ids: list[pa.Array], parts: list[np.ndarray]) -> pa.RecordBatch:
        own, values = pa.concat_arrays(ids), np.concatenate(parts)
        subvectors, codes = [], []
        for at in range(0, dims, BLOCK_DIMS):
            block = np.ascontiguousarray(values[:, at:at + BLOCK_DIMS])
            # one number per subvector: components are shifted to be positive and take 28 bits each
            key = np.zeros(len(block), np.int64)
            for column in block.T:
                key = key * (2 * MOST) + column + MOST
            _, first, code = np.unique(key, return_index=True, return_inverse=True)
            subvectors.append(block[first].astype(np.int32).tobytes())
            codes.append(code.astype(np.uint32).tobytes())
        one = [pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own)]
        return pa.RecordBatch.from_arrays([*one, pa.array([subvectors]), pa.array([codes])], ["ids", "subvectors", "codes"])

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, rows = [], [], 0
        for batch in batches:
            if batch.num_rows:
                ids.append(batch.column("id"))
                parts.append(batch.column("v").flatten().to_numpy().reshape(-1, dims))
                rows += batch.num_rows
            if rows >= CHUNK_ROWS:
                yield chunk(ids, parts)
                ids, parts, rows = [], [], 0
        if rows:
            yield chunk(ids, parts)

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(chunks, f"ids array<{kind}>, subvectors array<binary>, codes array<binary>")


def _blocks(subvectors: list[bytes], codes: list[bytes], dims: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    for at, (values, own) in enumerate(zip(subvectors, codes)):
        columns = slice(at * BLOCK_DIMS, min((at + 1) * BLOCK_DIMS, dims))
        yield columns, np.frombuffer(values, np.int32).reshape(-1, columns.stop - columns.start).astype(np.int64), np.frombuffer(own, np.uint32)


def assign(subvectors: list[bytes], codes: list[bytes], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of every vector in a chunk; ties go to the smaller number."""
    total = 0
    for columns, values, own in _blocks(subvectors, codes, centroids.shape[1]):
        distances = np.square(values[None] - centroids[:, None, columns]).sum(axis=2)
        total = total + distances[:, own]
    return total.argmin(axis=0), total.min(axis=0)


def cluster_totals(encoded: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """Count, summed squared distance and componentwise sum of each centroid's vectors."""
    k, dims = centroids.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.select(["subvectors", "codes"]).to_pylist():
                cluster, distance = assign(row["subvectors"], row["codes"], centroids)
                sums = np.zeros((k, dims), np.int64)
                for columns, values, own in _blocks(row["subvectors"], row["codes"], dims):
                    times = np.bincount(cluster * len(values) + own, minlength=k * len(values)).reshape(k, -1)
                    sums[:, columns] = times @ values
                inertia = np.zeros(k, np.int64)
                np.add.at(inertia, cluster, distance)
                yield pa.RecordBatch.from_pydict({
                    "cluster": pa.array(range(k), pa.int32()), "n": np.bincount(cluster, minlength=k), "inertia": inertia,
                    "sums": pa.array(sums.tolist(), pa.list_(pa.int64())),
                })

    found = encoded.mapInArrow(totals, "cluster int, n long, inertia long, sums array<long>")
    sums = F.array(*[F.sum(F.col("sums")[d]) for d in range(dims)])
    found = found.groupBy("cluster").agg(F.sum("n").alias("n"), F.sum("inertia").alias("inertia"), sums.alias("sums"))
    return {r.cluster: (r.n, r.inertia, r.sums) for r in found.collect()}


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024, seed: str = "3",
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` of every vector with ``dims`` finite components.

    Components are quantised to ``floor(scale * x)``.  The first centroids are
    the ``k`` vectors with the smallest SHA-256 of ``<seed>:<id>``; rows without
    an id come last there, and rows that share one in the order of their
    vectors.  Each round assigns all vectors and moves every centroid to the
    floor of its vectors' mean; a centroid without vectors stays.  Distances are
    squared.  Every row gets its own result, also where ids repeat or are null.
    Vectors that are null, of another length, or hold a null or non-finite
    component take no part.  With fewer than ``k`` vectors there are fewer
    clusters, and an empty table gives an empty result.  Other columns are
    ignored.
    """
    usable = quantised(vectors, dims, scale, id_col, vector_col)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = usable.orderBy(digest.asc_nulls_last(), "v").limit(k).collect()
    kind = usable.schema["id"].dataType.simpleString()
    fields = f"`{id_col}` {kind}, cluster int, distance long"
    centroids = np.array([row.v for row in first], np.int64).reshape(len(first), dims)
    encoded = stored(encode(usable, dims), "subvector-codes")
    for _ in range(rounds if first else 0):
        for cluster, (n, _, sums) in cluster_totals(encoded, centroids).items():
            if n:
                centroids[cluster] = [total // n for total in sums]
    totals = cluster_totals(encoded, centroids) if first else {}

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            for at, row in enumerate(batch.select(["subvectors", "codes"]).to_pylist()):
                cluster, distance = assign(row["subvectors"], row["codes"], centroids)
                yield pa.RecordBatch.from_arrays([ids[at].values, pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                                 [id_col, "cluster", "distance"])

    summary = [(c, total[1], sum(t[1] for t in totals.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
               for c, total in totals.items()]
    summary = vectors.sparkSession.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    found = encoded.mapInArrow(members, fields).join(F.broadcast(summary), "cluster")  # a row per cluster
    return found.select(id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
