"""Exact top-k inner-product search over a bit-sliced index.

The index holds, for blocks of vectors, one bitmap per dimension and binary
digit of the quantised components.  A query's scores for a whole block come
from adding bitmaps: each set digit of a query component adds that dimension's
slices, shifted.  The sum is again a set of bitmaps, one per digit of the
score, and the best rows are picked from the most significant digit downward;
rows that tie at the border are resolved by id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import stored

BLOCK_ROWS = 8_192
QUERY_ROWS = 128
#: Searches run in about so many parts for each core.
PARTS_PER_CORE = 6
FIELDS = "dims int, ids binary, low binary, digits int, slices binary"


def _quantise(values: pd.Series, scale: int) -> np.ndarray:
    return np.floor(np.stack(values.to_numpy()).astype(np.float64) * scale).astype(np.int64)


def _by_length(frames: Iterator[pd.DataFrame], rows: int) -> Iterator[tuple[int, pd.DataFrame]]:
    """Groups of up to ``rows`` usable vectors of one length."""
    waiting: dict[int, list[pd.DataFrame]] = {}
    for frame in frames:
        usable = frame["v"].map(lambda v: v is not None and len(v) > 0 and bool(np.isfinite(np.asarray(v, float)).all()))
        frame = frame[usable & frame["id"].notna()]
        for dims, own in frame.groupby(frame["v"].map(len)):
            waiting.setdefault(dims, []).append(own)
            if sum(map(len, waiting[dims])) >= rows:
                whole = pd.concat(waiting.pop(dims))
                for lo in range(0, len(whole), rows):
                    yield dims, whole.iloc[lo:lo + rows]
    for dims, own in waiting.items():
        yield dims, pd.concat(own)


def _slices(values: np.ndarray, digits: int) -> np.ndarray:
    """Bitmaps over the rows, by dimension and digit: shape (dims, digits, words)."""
    rows = -(-len(values) // 64) * 64
    out = np.zeros((values.shape[1], digits, rows // 8), np.uint8)
    for digit in range(digits):
        bits = np.packbits((values >> digit & 1).astype(np.uint8).T, axis=1, bitorder="little")
        out[:, digit, :bits.shape[1]] = bits
    return out.view(np.uint64)


def _add(columns: dict[int, list[np.ndarray]]) -> list[np.ndarray]:
    """Sum bitmaps given by digit; three of a digit become one of it and one of the next (a carry-save adder)."""
    out, digit = [], min(columns, default=0)
    lowest = digit
    while columns:
        stack = np.concatenate(columns.pop(digit)) if digit in columns else None
        while stack is not None and len(stack) > 1:
            n = len(stack) // 3 or 1
            a, b = stack[:n], stack[n:2 * n]
            c = stack[2 * n:3 * n] if len(stack) > 2 else np.zeros_like(a)
            half = a ^ b
            columns.setdefault(digit + 1, []).append(a & b | c & half)
            stack = np.concatenate([half ^ c, stack[3 * n:]])
        out.append(stack[0] if stack is not None else None)
        digit += 1
    return [None] * lowest + out


def _best(sums: list[np.ndarray], rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps of the rows surely among the k highest sums, and of those that tie for the last places."""
    sure, open_ = np.zeros_like(rows), rows
    for digit in reversed(sums):
        if digit is None:
            continue
        higher = sure | open_ & digit
        n = int(np.bitwise_count(higher).sum())
        if n > k:
            open_ = open_ & digit
        else:
            sure, open_ = higher, open_ & ~digit
    return sure, open_


def _members(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def search_block(block: dict, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """``(query id, row id, score)`` of a block's k best rows other than the query's own."""
    ids, low, slices, full = block["ids"], block["low"], block["slices"], block["full"]
    columns: dict[int, list[np.ndarray]] = {}
    size, digits = np.abs(query), slices.shape[1]
    for shift in range(int(size.max()).bit_length()):
        has = size >> shift & 1 == 1
        for sign, source in ((query > 0, slices), (query < 0, block["flipped"])):
            if (own := has & sign).any():
                part = source[own]
                for digit in range(digits):
                    columns.setdefault(shift + digit, []).append(part[:, digit])
    # a negative component multiplies the flipped value, which is `full` less the value
    constant = int(query @ low) + int(full) * int(query[query < 0].sum())
    sums = _add(columns)
    rows = block["rows"] & ~np.packbits(np.pad(ids == query_id, (0, block["pad"])), bitorder="little").view(np.uint64)
    sure, tied = _best(sums, rows, k)
    sure, tied = _members(sure), _members(tied)
    tied = tied[np.argsort(ids[tied], kind="stable")][:max(0, k - len(sure))]
    chosen = np.concatenate([sure, tied])
    scores = np.full(len(chosen), constant, np.int64)
    for digit, bitmap in enumerate(sums):
        if bitmap is not None:
            scores += (bitmap[chosen // 64] >> (chosen % 64).astype(np.uint64) & np.uint64(1)).astype(np.int64) << digit
    return [(query_id, int(ids[row]), int(score)) for row, score in zip(chosen, scores)]


def build_index(vectors: DataFrame, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per block: ids, each dimension's least value, and the slices of what lies above it."""

    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for dims, own in _by_length(frames, BLOCK_ROWS):
            values = _quantise(own["v"], scale)
            low = values.min(axis=0)
            digits = max(1, int((values - low).max()).bit_length())
            yield pd.DataFrame([{
                "dims": dims, "ids": own["id"].to_numpy(np.int64).tobytes(), "low": low.tobytes(), "digits": digits,
                "slices": _slices(values - low, digits).tobytes(),
            }])

    return vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).mapInPandas(blocks, FIELDS)


def search_grid(blocks: int, cores: int) -> tuple[int, int]:
    """Into how many shares to deal the index, and into how many lanes the queries.

    Every share meets every lane, so the index is copied once for each lane and
    the queries once for each share.  Both numbers depend on the cores and not
    on the rows (a small index has few shares), so what is shuffled grows with
    the rows and not with their square.
    """
    parts = PARTS_PER_CORE * cores
    shares = max(1, min(blocks, math.ceil(4 * math.sqrt(parts))))
    return shares, math.ceil(parts / shares)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, id, score)``: the k rows of ``vectors`` with the highest inner product for each query.

    Components are quantised to ``floor(scale * x)``.  A query never finds rows
    with its own id; equal scores go to the smaller id; fewer than k rows come
    back if there are no more.  Vectors that are null, empty or hold a null or
    non-finite component take no part, and vectors of different lengths are
    not compared.  Queries should have unique ids.  Quantised components and
    scores must fit into 63 bits.
    """
    index = stored(build_index(vectors, scale, id_col, vector_col), "bit-slices")
    shares, lanes = search_grid(index.count(), vectors.sparkSession.sparkContext.defaultParallelism)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = index.withColumn("share", F.pmod(F.xxhash64("ids"), F.lit(shares)).cast("int")).withColumn("lane", every(lanes))

    def groups(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for dims, own in _by_length(frames, QUERY_ROWS):
            yield pd.DataFrame([{"dims": dims, "query_ids": own["id"].to_numpy(np.int64).tobytes(),
                                 "queries": _quantise(own["v"], scale).tobytes()}])

    asked = queries.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
    asked = asked.mapInPandas(groups, "dims int, query_ids binary, queries binary")
    asked = asked.withColumn("lane", F.pmod(F.xxhash64("query_ids"), F.lit(lanes)).cast("int")).withColumn("share", every(shares))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for row in frame.itertuples():
                ids = np.frombuffer(row.ids, np.int64)
                slices = np.frombuffer(row.slices, np.uint64).reshape(row.dims, row.digits, -1)
                pad = slices.shape[2] * 64 - len(ids)
                block = {
                    "ids": ids, "low": np.frombuffer(row.low, np.int64), "slices": slices, "flipped": ~slices, "pad": pad,
                    "full": (1 << row.digits) - 1,
                    "rows": np.packbits(np.pad(np.ones(len(ids), bool), (0, pad)), bitorder="little").view(np.uint64),
                }
                queries_here = np.frombuffer(row.queries, np.int64).reshape(-1, row.dims)
                for query_id, query in zip(np.frombuffer(row.query_ids, np.int64).tolist(), queries_here):
                    found += search_block(block, query_id, query, k)
            yield pd.DataFrame(found, columns=["query_id", "id", "score"])

    # merging deals both sides over the cores; a broadcast would leave a small index to the few tasks that read it
    pairs = index.join(asked.hint("merge"), ["dims", "share", "lane"])
    found = pairs.mapInPandas(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_col), "score")
