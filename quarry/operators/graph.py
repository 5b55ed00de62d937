"""Iterative graph operators over edge DataFrames.

Each iteration is a join and an aggregation; the loop on the Spark driver only
reads a single count per round to detect convergence, and state is
checkpointed into the shared checkpoint folder so lineage stays short and a
lost executor recomputes at most a few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import stored


def _store(df: DataFrame) -> DataFrame:
    return stored(df, "graph")


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge, without self loops or repeats."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _roots(parent: DataFrame) -> DataFrame:
    """Follow ``(id, parent)`` pointers to their ends; the number of steps is logarithmic in the longest path."""
    while True:
        up = parent.select(F.col("id").alias("parent"), F.col("parent").alias("_up"))
        jumped = stored(parent.join(up, "parent", "left").select("id", F.coalesce("_up", "parent").alias("parent"), F.col("parent").alias("_old")), "roots")
        if jumped.where(F.col("parent") != F.col("_old")).isEmpty():
            return jumped.select("id", "parent")
        parent = jumped.select("id", "parent")


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component, component_size)``: component is the smallest id connected to each vertex.

    Each round attaches every component to its smallest neighbouring component,
    follows those pointers to their roots, and replaces the edges by edges
    between roots.  The graph shrinks by a constant factor per round, so a
    chain takes a logarithmic number of rounds wherever its smallest id lies.
    """
    links = stored(undirected(edges), "links")
    labels = vertices.select("id").distinct().withColumn("component", F.col("id"))
    while not links.isEmpty():
        parent = links.groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("_near"))
        root = _roots(stored(parent.select("id", F.least("id", "_near").alias("parent")), "parents"))
        labels = stored(
            labels.join(root.select(F.col("id").alias("component"), "parent"), "component", "left")
            .select("id", F.coalesce("parent", "component").alias("component")), "components")
        ends = links.join(root.toDF("src", "_src"), "src").join(root.toDF("dst", "_dst"), "dst")
        links = stored(ends.where("_src <> _dst").select(F.col("_src").alias("src"), F.col("_dst").alias("dst")).distinct(), "links")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("id", "component", "component_size")


def shortest_paths(edges: DataFrame, origin) -> DataFrame:
    """``(id, distance)`` from ``origin`` over directed edges ``(src, dst, weight)`` with weight >= 0.

    Frontier-based Bellman-Ford: only vertices whose distance improved in the
    last round relax their out-edges in the next.
    """
    e = _store(edges.select("src", "dst", F.col("weight").cast("double").alias("weight")))
    spark = edges.sparkSession
    dist = _store(spark.createDataFrame([(origin, 0.0)], "id string, distance double"))
    frontier = dist
    while True:
        cand = (
            frontier.withColumnRenamed("id", "src")
            .join(e, "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.min(F.col("distance") + F.col("weight")).alias("distance"))
        )
        improved = _store(
            cand.join(dist.withColumnRenamed("distance", "_old"), "id", "left")
            .where(F.col("_old").isNull() | (F.col("distance") < F.col("_old")))
            .select("id", "distance")
        )
        if improved.isEmpty():
            return dist
        dist = _store(
            dist.join(improved.withColumnRenamed("distance", "_new"), "id", "full")
            .select("id", F.coalesce(F.col("_new"), F.col("distance")).alias("distance"))
        )
        frontier = improved


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-9) -> DataFrame:
    """``(id, degree, rank)``: fixed point of r(a) = (1 - d) + d * sum over neighbours b of r(b) / degree(b).

    Edges are undirected; a vertex without neighbours keeps 1 - d.
    """
    adj = _store(undirected(edges))
    deg = adj.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("degree"))
    v = vertices.select("id").distinct().join(deg, "id", "left").withColumn("degree", F.coalesce("degree", F.lit(0)))
    return settled_ranks(v, adj, damping, tol)


def settled_ranks(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-9, rounds: int = 10) -> DataFrame:
    """``vertices`` with ``rank``, the fixed point of r(a) = (1 - d) + d * sum over edges from b to a of r(b) / edges from b.

    ``edges`` are distinct ``(src, dst)``.  Ranks are stored every ``rounds``
    rounds and compared with those stored before.  As each round shrinks the
    changes by the damping factor, what is still missing is a known part of that.
    """
    v = _store(vertices)
    out = edges.groupBy("src").agg((1 / F.count(F.lit(1))).alias("share"))
    weighted = _store(edges.join(out, "src"))
    ranks = v.select("id", F.lit(1.0).alias("rank"))
    missing = damping**rounds / (1 - damping**rounds)
    while True:
        new = ranks
        for _ in range(rounds):
            sums = weighted.join(new.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id"))
            sums = sums.agg(F.sum(F.col("rank") * F.col("share")).alias("_in"))
            new = v.select("id").join(sums, "id", "left").select("id", ((1 - damping) + damping * F.coalesce("_in", F.lit(0.0))).alias("rank"))
        new = _store(new)
        change = new.join(ranks.toDF("id", "_old"), "id").agg(F.max(F.abs(F.col("rank") - F.col("_old")))).first()[0]
        ranks = new
        if change is None or change * missing < tol:
            return v.join(ranks, "id")
