"""Packing tokenized documents into sequences of a fixed length.

The plan follows the linear grouping scheme for bin packing.  It works on the
histogram of piece lengths, which has at most one entry per possible length
however many documents there are:

1. Large lengths, sorted, fall into groups of equal cardinality and are rounded
   up to their group's largest length.
2. Few sizes are left, so good configurations (sets of sizes that fill a
   sequence) are found by dynamic programming and used as often as possible.
3. Real lengths take the place of the rounded ones, which leaves gaps.
4. Small pieces fill the gaps, best fit first.

The plan says for every length which ranks go where, so that placing the
documents is a lookup per row, spread over the cluster.
"""

from __future__ import annotations

import unicodedata
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.token_counts import BYTE_LETTERS
from quarry.llm.texts import text_rows
from quarry.session import stored

#: Rows of one length are ranked in so many independent parts, as copies may give one length a large share of all rows.
RANK_PARTS = 256
CACHED_WORDS = 500_000
#: The tokenizer's split of a normalised word.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class WordIds(dict):
    """Token ids of words as little-endian unsigned 32-bit bytes; a dict that fills itself."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        text = word.decode("utf-8", "replace")
        if "<|" in text or "\u03a3" in text or "\u0130" in text:  # special tokens, and capitals whose small form depends on their place
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            found = np.array(ids, "<u4").tobytes()
        else:
            pieces = PIECE.findall(unicodedata.normalize("NFC", text).lower())
            if len(pieces) == 1:
                letters = "".join([BYTE_LETTERS[byte] for byte in pieces[0].encode("utf-8")])
                found = array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()
            else:
                found = b"".join([self[piece.encode("utf-8")] for piece in pieces])
        self[word] = found
        return found


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id, piece, start, length, ids_crc32)``: each text's ids and ``end_id``, cut into ``capacity`` ids at most.

    ``tokenizer`` is the path of a byte-pair file that normalises words (NFC,
    lower case) and drops white space, so that a text's ids are those of its
    words in a row.  A null text counts as empty and is the
    end id alone.
    """
    rows = text_rows(docs, id_col, text_col)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of, end = word_ids(tokenizer), np.array([end_id], "<u4").tobytes()
        for frame in frames:
            out = []
            for doc, text in zip(frame["id"], frame["text"]):
                ids = b"".join(map(ids_of.__getitem__, text.encode("utf-8", "replace").split())) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    out.append((doc, piece, at // 4, len(own) // 4, zlib.crc32(own)))
            yield pd.DataFrame(out, columns=["id", "piece", "start", "length", "ids_crc32"])
        ids_of.clear()  # the worker lives on, for tasks that need its memory

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("id", id_col)


def _fill(room: int, sizes: list[int], left: dict[int, int]) -> dict[int, int]:
    """The fullest set of sizes that fits into ``room``, as size -> times; sizes with the most pieces left are preferred."""
    last = np.zeros(room + 1, np.int32)
    last[0] = -1
    for size in sorted(sizes, key=lambda s: (-left[s], -s)):
        fresh = last != 0
        for _ in range(min(left[size], room // size)):
            reached = np.zeros(room + 1, bool)
            reached[size:] = fresh[:room + 1 - size]
            fresh = reached & (last == 0)
            if not fresh.any():
                break
            last[fresh] = size
        if last[room]:
            break
    at, chosen = int(np.flatnonzero(last)[-1]), {}
    while at:
        size = int(last[at])
        chosen[size] = chosen.get(size, 0) + 1
        at -= size
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int, groups: int = 400, small: float = 1 / 4) -> list[tuple]:
    """Rows ``(length, first_rank, n, sequence, offset)``: where the pieces of each length go.

    Piece ``first_rank + i`` of its length lies at ``offset`` in ``sequence + i``.
    """
    border = int(capacity * small)
    runs: list[list] = []  # [times, [(length, first rank)], room]: so many sequences with the same lengths
    large = sorted((n for n in counts if border < n < capacity), reverse=True)
    if counts.get(capacity):
        runs.append([counts[capacity], [(capacity, 0)], 0])

    # 1. groups of equal cardinality, rounded up to their largest length
    total = sum(counts[n] for n in large)
    members: dict[int, list[list[int]]] = {}  # rounded size -> [length, first rank, n]
    each, seen, size = max(1, -(-total // groups)), 0, 0
    for length in large:
        rank = 0
        while rank < counts[length]:
            if seen % each == 0 or not size:
                size = length
            n = min(counts[length] - rank, each - seen % each)
            members.setdefault(size, []).append([length, rank, n])
            rank, seen = rank + n, seen + n
    left = {size: sum(m[2] for m in own) for size, own in members.items()}

    # 2. configurations of few sizes; 3. real lengths in their places
    while left:
        sizes = sorted(left, reverse=True)
        first = sizes[0]
        left[first] -= 1
        chosen = _fill(capacity - first, [s for s in sizes if s <= capacity - first and left[s]], left)
        left[first] += 1
        chosen[first] = chosen.get(first, 0) + 1
        times = min(left[s] // k for s, k in chosen.items())
        slots = [s for s, k in chosen.items() for _ in range(k)]
        for s, k in chosen.items():
            left[s] -= k * times
        taken = []
        for s in slots:
            need, own = times, []
            while need:
                head = members[s][0]
                n = min(need, head[2])
                own.append((head[0], head[1], n))
                head[1], head[2], need = head[1] + n, head[2] - n, need - n
                if not head[2]:
                    members[s].pop(0)
            taken.append(own)
        left = {s: n for s, n in left.items() if n}
        while taken[0]:
            n = min(own[0][2] for own in taken)
            parts = [(own[0][0], own[0][1]) for own in taken]
            runs.append([n, parts, capacity - sum(p[0] for p in parts)])
            for own in taken:
                length, rank, more = own[0]
                own[:1] = [(length, rank + n, more - n)] if more > n else []

    # 4. small pieces, longest first, each into the smallest gap that holds it
    gaps: dict[int, list[list]] = {}
    done = []
    for run in runs:
        gaps.setdefault(run[2], []).append(run) if run[2] else done.append(run)
    rooms = sorted(gaps)
    for length in sorted((n for n in counts if n <= border and n < capacity), reverse=True):
        rank = 0
        while rank < counts[length]:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                fits = capacity // length
                run = [max(1, (counts[length] - rank) // fits), [], capacity]
            else:
                run = gaps[rooms[at]].pop()
                if not gaps[rooms[at]]:
                    del gaps[rooms[at]]
                    rooms.pop(at)
            times, parts, room = run
            n = min(times, counts[length] - rank)
            pieces = [([n, [*parts, (length, rank)], room - length])]
            if n < times:
                pieces.append([times - n, [(size, first + n) for size, first in parts], room])
            rank += n
            for piece in pieces:
                if not piece[2]:
                    done.append(piece)
                    continue
                if piece[2] not in gaps:
                    insort(rooms, piece[2])
                gaps.setdefault(piece[2], []).append(piece)
    rows, sequence = [], 0
    for times, parts, _ in [*done, *(run for own in gaps.values() for run in own)]:
        offset = 0
        for length, rank in parts:
            rows.append((length, rank, times, sequence, offset))
            offset += length
        sequence += times
    return rows


def pack(pieces: DataFrame, capacity: int, id_col: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Rows need a unique ``(id, piece)``; rows that repeat it are still packed
    each, in a place of their own.  An empty table gives no row.
    """
    part = F.pmod(F.xxhash64(id_col, "piece", F.monotonically_increasing_id()), F.lit(RANK_PARTS)).cast("int")
    rows = stored(pieces.withColumn("_part", part), "pieces")
    sizes = rows.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_from"))
    counts = {r[0]: r[1] for r in sizes.groupBy("length").agg(F.sum("_n")).collect()}  # at most `capacity` rows
    plan = np.array(sorted(plan_sequences(counts, capacity)), np.int64).reshape(-1, 5)
    keys = (plan[:, 0] << 48) + plan[:, 1]
    ranked = rows.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("length", "_part").orderBy(id_col, "piece")) - 1
    ).join(starts, ["length", "_part"]).withColumn("_rank", F.col("_rank") + F.col("_from"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy() << 48) + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": plan[at, 3] + rank.to_numpy() - plan[at, 1], "offset": plan[at, 4]})

    placed = ranked.withColumn("_at", place("length", "_rank"))
    own = [c for c in rows.columns if c != "_part"]
    return placed.select(*own, "_at.sequence_id", "_at.offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Tokenize whole texts and pack them into as few sequences of ``capacity`` ids as possible.

    Only documents longer than a sequence are cut.  See :func:`token_pieces`
    for null and empty texts and :func:`pack` for repeated rows.
    """
    return pack(token_pieces(docs, tokenizer, capacity, id_col=id_col, text_col=text_col), capacity, id_col)
