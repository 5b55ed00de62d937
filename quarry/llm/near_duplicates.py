"""Near-duplicate documents by DartMinHash signatures.

A document is a weighted set of word shingles, weighted by occurrences.  Every
unit of a shingle's weight throws darts: a hashed Poisson process of ranks,
each at a hashed coordinate.  The earliest dart at each coordinate is the
signature, so two documents agree at a coordinate as often as their weighted
Jaccard similarity says, and only a few darts per shingle are ever thrown.
Documents that share a band of coordinates are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import text_rows
from quarry.operators.graph import connected_components
from quarry.session import sent_if_few, stored

SHINGLE_WORDS = 5
BANDS = 37
BAND_ROWS = 4
COORDINATES = BANDS * BAND_ROWS
#: Similarity of copies with about every thirteenth word replaced, as each replaced word changes up to five shingles.
#: Unrelated texts that share a few common lines stay well below it.
EDITED_COPIES = 0.5
BLOCK_BYTES = 400_000
#: Odd base of the rolling hash modulo 2**64, its inverse, and a random value for each byte.
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.Generator(np.random.Philox(key=7)).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: each input bit changes about half of the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, np.uint64(base % 2**64), np.uint64)]), dtype=np.uint64)


class Shingler:
    """Hashed shingles of texts; the k-th occurrence of a shingle has a value of its own."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def elements(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``(row, value)`` of all units of weight, sorted by row and shingle."""
        words = [text.lower().encode("utf-8", "replace").split() for text in texts]
        data = np.frombuffer(b" ".join(word for own in words for word in own), np.uint8)
        if len(data) >= len(self.up):
            self.up, self.down = powers(BASE, len(data)), powers(pow(BASE, -1, 2**64), len(data))
        n_words = np.array([len(own) for own in words])
        n_shingles = np.where(n_words > 0, np.maximum(n_words - SHINGLE_WORDS + 1, 1), 0)
        if not n_shingles.sum():
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        ends = np.append(np.flatnonzero(data == 32), len(data))
        starts = np.concatenate([[0], ends[:-1] + 1])
        row = np.repeat(np.arange(len(texts)), n_shingles)
        first = np.arange(len(row)) + np.repeat(np.cumsum(n_words - n_shingles) - (n_words - n_shingles), n_shingles)
        last = first + np.minimum(n_words, SHINGLE_WORDS)[row] - 1
        sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUES[data] * self.up[:len(data)], dtype=np.uint64)])
        value = mix((sums[ends[last]] - sums[starts[first]]) * self.down[starts[first]])
        order = np.lexsort((value, row))
        row, value = row[order], value[order]
        new = np.concatenate([[True], (value[1:] != value[:-1]) | (row[1:] != row[:-1])])
        at = np.arange(len(value))
        occurrence = at - np.maximum.accumulate(np.where(new, at, 0))
        return row, value + occurrence.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)


def signatures(row: np.ndarray, value: np.ndarray, n_rows: int) -> np.ndarray:
    """The earliest dart at each coordinate, one line per row; rows without elements stay 0."""
    out = np.zeros((n_rows, COORDINATES), np.uint64)
    weight = np.bincount(row, minlength=n_rows)
    reach = (np.log(COORDINATES) + 2) / np.maximum(weight, 1)
    open_rows = weight > 0
    while open_rows.any():
        chosen = open_rows[row]
        element, owner = value[chosen], row[chosen]
        rank, hits = np.zeros(len(element)), []
        throw = 0
        while len(element):
            throw += 1
            dart = mix(element ^ np.uint64(throw * BASE % 2**64))
            rank = rank - np.log1p(-(dart >> np.uint64(11)).astype(np.float64) * 2.0**-53) / COORDINATES
            near = rank < reach[owner]
            element, owner, rank, dart = element[near], owner[near], rank[near], dart[near]
            coordinate = ((dart & np.uint64(0x7FF)) * np.uint64(COORDINATES) >> np.uint64(11)).astype(np.int64)
            hits.append((owner * COORDINATES + coordinate, rank, dart))
        cell, rank, dart = (np.concatenate(x) for x in zip(*hits))
        order = np.argsort(-rank)
        out.reshape(-1)[cell[order]] = dart[order]  # the last one written, the earliest dart, stays
        open_rows &= (out == 0).any(axis=1)
        reach = np.where(open_rows, reach * 2, reach)
    return out


def _blocks(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
    sizes = frame["text"].str.len().cumsum() // BLOCK_BYTES
    for _, part in frame.groupby(sizes, sort=False):
        yield part


def sign(rows: DataFrame) -> DataFrame:
    """``(id, copy, digest, bands)`` of ``(id, text, copy)``; digest is null for texts without words."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        for frame in frames:
            for part in _blocks(frame):
                row, value = shingler.elements(part["text"].tolist())
                lines = signatures(row, value, len(part)).reshape(len(part), BANDS, BAND_ROWS)
                keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(part), BANDS))
                for at in range(BAND_ROWS):
                    keys = mix(keys * np.uint64(BASE) + lines[:, :, at])
                edges = np.searchsorted(row, np.arange(len(part) + 1))
                digests = [xxhash.xxh3_128_digest(value[a:b].tobytes()) if b > a else None for a, b in zip(edges, edges[1:])]
                yield pd.DataFrame({"id": part["id"], "copy": part["copy"], "digest": digests, "bands": list(keys.view(np.int64))})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(run, f"id {kind}, copy long, digest binary, bands array<long>")


def _similar(pairs: DataFrame, rows: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """The pairs of nodes ``(a, b)`` whose texts are similar enough, by exact comparison."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node").select("node", "id", "copy")
    wanted = stored(wanted, "compared-texts")

    def shingle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        for frame in frames:
            for part in _blocks(frame):
                row, value = shingler.elements(part["text"].tolist())
                edges = np.searchsorted(row, np.arange(len(part) + 1))
                sets = [np.sort((value[a:b] >> np.uint64(32)).astype(np.uint32)).tobytes() for a, b in zip(edges, edges[1:])]
                yield pd.DataFrame({"node": part["node"], "shingles": sets})

    sets = stored(rows.join(sent_if_few(wanted), ["id", "copy"]).select("node", "text").mapInPandas(shingle, "node long, shingles binary"), "shingles")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keep = []
            for x, y in zip(frame["x"], frame["y"]):
                x, y = np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(shared >= threshold * (len(both) - shared))
            yield frame.loc[keep, ["a", "b"]]

    joined = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
    joined = joined.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
    return joined.mapInPandas(compare, "a long, b long")


def _text_classes(docs: DataFrame, threshold: float, id_col: str, text_col: str) -> DataFrame:
    """``(id, copy, first)`` of every row: the hash of its text as ``copy``, and the id and copy that stand for its class.

    Distinct texts are numbered as nodes, since different texts may share an id.
    """
    rows = text_rows(docs, id_col, text_col).withColumn("copy", F.xxhash64("text"))
    signed = stored(sign(rows), "signatures")
    named = signed.where("digest is not null and id is not null")
    copies = named.groupBy("digest").agg(F.min(F.struct("id", "copy", "bands")).alias("first"))
    copies = stored(copies.select("digest", F.monotonically_increasing_id().alias("node"), "first.*"), "texts")
    nodes = copies.select("digest", "node", "id", "copy")
    buckets = stored(copies.select("node", F.explode("bands").alias("band")), "bands")

    # every member of a band is compared with the band's first text
    shared = buckets.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("_last")).where("a <> _last").drop("_last")
    members = stored(buckets.join(shared, "band").select("band", F.col("node").alias("b"), "a"), "band-members")
    tried = stored(members.where("a <> b").select("a", "b").distinct(), "pairs")
    links = stored(_similar(tried, rows, nodes, threshold), "links")
    ids = members.select(F.col("b").alias("id")).distinct()
    linked = connected_components(ids, links.toDF("src", "dst")).select("id", "component")

    # bands whose texts are still in several classes: compare those of different classes
    placed = members.select("band", F.col("b").alias("id")).join(linked, "id")
    several = placed.groupBy("band").agg(F.min("component").alias("_x"), F.max("component").alias("_y")).where("_x <> _y")
    placed = stored(placed.join(several.select("band"), "band"), "open-bands")
    left, right = placed.toDF("a", "band", "_ca"), placed.toDF("b", "band", "_cb")
    more = left.join(right, "band").where("a < b and _ca <> _cb").select("a", "b").distinct().join(tried, ["a", "b"], "left_anti")
    more = stored(_similar(stored(more, "pairs"), rows, nodes, threshold), "links")
    classes = connected_components(ids, links.union(more).toDF("src", "dst")).select(F.col("id").alias("node"), "component")

    joined = classes.join(nodes, "node")
    best = joined.groupBy("component").agg(F.min(F.struct("id", "copy")).alias("_best"))
    best = joined.join(best, "component").select("digest", "_best")
    firsts = nodes.select("digest", F.struct("id", "copy").alias("_own")).join(best, "digest", "left")
    found = signed.select("id", "copy", "digest").join(firsts, "digest", "left")
    return found.select("id", "copy", F.coalesce("_best", "_own", F.struct("id", "copy")).alias("first"))


def duplicate_classes(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, class_id)``: documents linked by a similarity of at least ``threshold``, directly or through others.

    ``class_id`` is the smallest id of the class.  Words are lower-cased and
    split at white space; texts of fewer than five words are one shingle.
    Texts that are null or have no word are each a class of their own.
    Repeated rows count once.  Rows without an id belong to the class of their
    exact copies; ``class_id`` is null if none of these has an id.  Different
    texts that share an id are classed apart, each with a row of its own unless
    both get the same ``class_id``.
    """
    classes = _text_classes(docs, threshold, id_col, text_col)
    return classes.select(F.col("id").alias(id_col), F.col("first.id").alias("class_id")).distinct()


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the smallest id of each class of near duplicates.

    Rows without an id stay if no exact copy has one.  Of rows with the same id
    and text, one stays.  Different texts that share an id are judged apart.
    """
    classes = _text_classes(docs, threshold, id_col, text_col)
    kept = classes.where(F.struct("id", "copy").eqNullSafe(F.col("first"))).select(F.col("id").alias("_id"), F.col("copy").alias("_copy"))
    kept = kept.groupBy("_id", "_copy").agg(F.count(F.lit(1)).alias("_rows"))
    rows = docs.withColumn("_text", F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))))
    found = stored(rows.join(kept, rows[id_col].eqNullSafe(kept["_id"]) & (rows["_text"] == kept["_copy"])).drop("_id", "_copy"), "kept")
    repeated = found.where("_rows > 1").dropDuplicates([id_col, "_text"])
    return found.where("_rows = 1").union(repeated).select(*docs.columns)
