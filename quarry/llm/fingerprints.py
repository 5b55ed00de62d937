"""Document fingerprints that add up: a homomorphic hash of the multiset of a text's paragraphs.

Every paragraph (a line) hashes to a wide vector of 32-bit numbers, and a text's
fingerprint is the sum of its paragraphs' vectors modulo 2**32.  So the order of
paragraphs doesn't matter, and a paragraph is inserted or deleted by adding or
subtracting its vector, without reading the rest of the text.

The vector has two parts.  The first holds 512 bits of the paragraph's digest
and settles equality.  The second tells how much text two documents share: the
paragraph is cut into short pieces where its own bytes say so, and each piece
adds its length times numbers drawn from a Cauchy distribution by the piece's
hash.  In the difference of two sums only unshared pieces are left, and the
median size of its numbers estimates their total length.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import small_batches

#: Numbers of a fingerprint that hold digests; one with the number of bytes follows.
DIGEST_LANES = 16
#: Numbers that estimate unshared text; the estimate is off by about 1.6 / sqrt(LANES).
LANES = 256
#: A piece ends before one in so many byte positions, so that it has about five words.
PIECE_BYTES = 32
#: Bytes or pieces worked on at once, which bounds the memory that a very long text takes.
STEP = 1 << 20
MIXER = np.uint64(0x9E3779B97F4A7C15)
#: A random odd multiplier for each lane, and whole Cauchy numbers (in eighths) for all values of 16 bits.
MULTIPLIERS = np.random.default_rng(1).integers(0, 1 << 31, LANES, np.uint32) * np.uint32(2) + np.uint32(1)
CAUCHY = np.rint(8 * np.tan(np.pi * ((np.arange(1 << 16) + 0.5) / (1 << 16) - 0.5)))


def _piece_starts(data: bytes) -> Iterator[np.ndarray]:
    """Positions where a line's own next eight bytes start a new piece."""
    for low in range(0, len(data) - 7, STEP):
        n = min(STEP, len(data) - 7 - low)
        words = np.ndarray((n,), "<u8", data, low, (1,))
        breaks = np.cumsum(np.frombuffer(data, np.uint8, n + 7, low) == ord("\n"))
        inside = breaks[7:] == np.concatenate([[0], breaks[:n - 1]])
        yield low + np.flatnonzero(((words * MIXER >> np.uint64(32)) % np.uint64(PIECE_BYTES) == 0) & inside)


def _shares(data: bytes) -> np.ndarray:
    """The summed Cauchy numbers of the pieces of all lines."""
    breaks = np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n"))
    bounds = np.unique(np.concatenate([[0, len(data)], breaks, breaks + 1, *_piece_starts(data)])).astype(np.int64)
    summed = np.zeros(LANES, np.int64)
    step = STEP // LANES
    for low in range(0, len(bounds) - 1, step):
        own = bounds[low:low + step + 1].tolist()
        # lines that repeat a few words may have no start inside, so that pieces are also cut by length
        pieces = [data[at:min(at + 2 * PIECE_BYTES, b)] for a, b in zip(own, own[1:]) for at in range(a, b, 2 * PIECE_BYTES)]
        pieces = [piece for piece in pieces if piece != b"\n"]
        for first in range(0, len(pieces), step):
            part = pieces[first:first + step]
            hashes = np.array([xxhash.xxh32_intdigest(piece) for piece in part], np.uint32)
            numbers = CAUCHY.take((hashes[:, None] * MULTIPLIERS) >> np.uint32(16))
            summed += (np.array([len(piece) for piece in part], float) @ numbers).astype(np.int64)  # exact: far below 2**53
    return summed


def fingerprint(text: str) -> np.ndarray:
    """The summed vectors of a text's lines."""
    data = text.encode("utf-8", "surrogatepass")
    paragraphs = data.split(b"\n")
    digests = b"".join(hashlib.blake2b(p, digest_size=4 * DIGEST_LANES).digest() for p in paragraphs)
    summed = np.frombuffer(digests, "<u4").reshape(-1, DIGEST_LANES).sum(axis=0, dtype=np.uint32)
    size = sum(map(len, paragraphs))
    return np.concatenate([summed, np.array([size, *_shares(data)]).astype(np.uint32)])


def _same_start(a: str, b: str) -> int:
    """Length of the longest common start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def revised(known: np.ndarray, old: str, new: str) -> np.ndarray:
    """The fingerprint of ``new`` from that of ``old``: paragraphs that changed are taken out and put in."""
    start = old.rfind("\n", 0, _same_start(old, new)) + 1
    return known - fingerprint(old[start:]) + fingerprint(new[start:])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of text that two fingerprints' documents have in common, 1 for equal fingerprints."""
    if np.array_equal(a, b):
        return 1.0
    both = int(a[DIGEST_LANES]) + int(b[DIGEST_LANES])
    apart = np.median(np.abs((a - b)[DIGEST_LANES + 1:].view(np.int32).astype(np.int64))) / 8
    return max(0.0, 1.0 - float(apart) / both) if both else 0.0


def written(vector: np.ndarray) -> str:
    return base64.b64encode(vector.astype("<u4").tobytes()).decode()


def fingerprint_versions(docs: DataFrame, text_col: str = "text", revisions: Sequence[str] = (), others: Sequence[str] = ()) -> DataFrame:
    """``docs`` with the fingerprint of each row's text and of further texts in the same row.

    Adds ``fingerprint``, then ``<column>_fingerprint`` and ``near_<column>`` for
    every further text column: its likeness to the text, from 0 to 1.  Columns
    in ``revisions`` hold edited versions of the text, whose fingerprints are
    updated from the text's own; those in ``others`` hold unrelated texts.  Null
    texts count as empty.  Rows need no id, repeated rows get equal results, and
    columns of ``docs`` with a new column's name are replaced.
    """
    compared = [*revisions, *others]
    fields = ["fingerprint string", *(f"{c}_fingerprint string, near_{c} double" for c in compared)]
    names = ["fingerprint", *(name for c in compared for name in (f"{c}_fingerprint", f"near_{c}"))]

    def work(*texts: pd.Series) -> pd.DataFrame:
        found, known = [], lru_cache(maxsize=2)(fingerprint)  # sorted rows often hold a neighbour's text
        for text, *versions in zip(*texts):
            own = known(text)
            row = [written(own)]
            for at, version in enumerate(versions):
                vector = revised(own, text, version) if at < len(revisions) else known(version)
                row += [written(vector), likeness(own, vector)]
            found.append(row)
        return pd.DataFrame(found, columns=names)

    texts = [F.coalesce(F.col(c), F.lit("")) for c in (text_col, *compared)]
    marked = small_batches(docs).withColumn("_found", F.pandas_udf(work, ", ".join(fields))(*texts))
    return marked.select(*[docs[c] for c in docs.columns if c not in names], *[F.col(f"_found.{name}") for name in names])
