"""Removal of repeated lines and sentences across a corpus.

Units are whole lines of any length, and the sentences inside them.  A unit is
known by the hash of its normalised words; of equal units the one in the
smallest document id (then the first in the text) stays and all others go.
Short sentences go only between removed units, and only if a copy stays
elsewhere.  What is removed is reported as spans of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import text_rows
from quarry.session import stored

LINE = re.compile(r"[^\n]+")
SENTENCE = re.compile(r"[^.!?。！？]+[.!?。！？]*|[.!?。！？]+")
#: Shorter sentences inside a line repeat by chance. In characters, as not all scripts put spaces between words.
MIN_CHARS = 10
#: The filter of repeated units has two to this power of bits. When it fills up, more rows are shuffled and none is lost.
FILTER_POWER = 27
#: How a unit can go: by itself, never, or only between two removed units.
ALONE, NEVER, BETWEEN = range(3)
SPANS = "array<struct<start:int,end:int>>"


def units_of(text: str) -> Iterator[tuple[str, int, int, int]]:
    """``(normalised, start, end, goes)`` of every line that isn't blank, and of all sentences of lines with several."""
    for line in LINE.finditer(text):
        whole = " ".join(line[0].lower().split())
        if not whole:
            continue
        yield whole, line.start(), line.end(), ALONE
        found = [(" ".join(s[0].lower().split()), s.start(), s.end()) for s in SENTENCE.finditer(text, line.start(), line.end())]
        long = [at for at, (unit, _, _) in enumerate(found) if len(unit) >= MIN_CHARS]
        for at, (unit, start, end) in enumerate(found):
            if unit and unit != whole:
                inside = bool(long) and long[0] < at < long[-1]
                yield unit, start, end, ALONE if len(unit) >= MIN_CHARS else BETWEEN if inside else NEVER


def units(docs: DataFrame) -> DataFrame:
    """``(digest, chars, id, copy, start, end, goes)`` of every unit in ``(id, text, copy)``."""

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lo in range(0, len(frame), 1_000):
                part, out = frame.iloc[lo:lo + 1_000], []
                for doc, text, copy in zip(part["id"], part["text"], part["copy"]):
                    for unit, start, end, goes in units_of(text):
                        digest = xxhash.xxh3_64_intdigest(unit.encode("utf-8", "replace")) - (1 << 63)
                        out.append((digest, len(unit), doc, copy, start, end, goes))
                yield pd.DataFrame(out, columns=["digest", "chars", "id", "copy", "start", "end", "goes"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInPandas(split, f"digest long, chars int, id {kind}, copy long, start int, end int, goes int")


def _places(digests: np.ndarray) -> np.ndarray:
    return (digests.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_POWER)


def repeated_filter(digests: DataFrame) -> np.ndarray:
    """A bit for each ``digest``, in a fixed number of bytes."""

    def mark(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            place = _places(frame["digest"].to_numpy())
            yield pd.DataFrame({"at": (place >> np.uint64(6)).astype(np.int64), "bit": np.left_shift(np.uint64(1), place & np.uint64(63)).view(np.int64)})

    found = digests.mapInPandas(mark, "at long, bit long").groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(1 << FILTER_POWER - 6, np.int64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bits.view(np.uint64)


def _cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    kept, removed = [], []
    for text, own in zip(texts, spans):
        merged: list[list[int]] = []
        reach = 0  # end of the last removed unit and of the short ones right after it
        for start, end, goes in sorted((s["start"], s["end"], s["goes"]) for s in own) if own is not None else ():
            joins = bool(merged) and not text[reach:start].strip()
            if goes == BETWEEN:
                reach = max(end, reach) if joins else reach
                continue
            if joins:
                merged[-1][1] = max(end, merged[-1][1])
            else:
                merged.append([start, end])
            reach = merged[-1][1]
        at, pieces = 0, []
        for start, end in merged:
            pieces.append(text[at:start])
            at = end
        kept.append("".join([*pieces, text[at:]]) if merged else text)
        removed.append([{"start": start, "end": end} for start, end in merged])
    return pd.DataFrame({"text": kept, "removed": removed})


def drop_repeated_units(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated units cut out of the text, and ``removed``: their spans in the original text.

    Null texts stay null and empty ones empty, with no span.  Different texts
    may share an id or have none; rows with the same id and text are treated as
    one document.
    """
    rows = text_rows(docs, id_col, text_col).withColumn("copy", F.xxhash64("text"))
    found = stored(units(rows), "text-units")
    # a short sentence that may go with its neighbours is the one to stay only if there is no other copy
    place = F.struct((F.col("goes") == BETWEEN).alias("between"), "id", "copy", "start")
    first = found.groupBy("digest", "chars").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    first = stored(first.where("n > 1").drop("n"), "repeated-units")
    bits = repeated_filter(first.select("digest"))

    def repeats(digests: pd.Series) -> pd.Series:
        at = _places(digests.to_numpy())
        return pd.Series((bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool))

    # most units occur once and need not be shuffled again
    again = found.where(F.col("goes") != NEVER).where(F.pandas_udf(repeats, "boolean")("digest"))
    later = again.join(first, ["digest", "chars"]).where(place != F.col("first"))
    spans = later.groupBy(F.col("id").alias("_id"), F.col("copy").alias("_copy")).agg(F.collect_list(F.struct("start", "end", "goes")).alias("_spans"))
    joined = docs.join(spans, docs[id_col].eqNullSafe(spans["_id"]) & (F.xxhash64(docs[text_col]) == spans["_copy"]), "left")
    cut = joined.withColumn("_cut", F.pandas_udf(_cut, f"text string, removed {SPANS}")(F.col(text_col), F.col("_spans")))
    columns = [F.col("_cut.text").alias(c) if c == text_col else docs[c] for c in docs.columns if c != "removed"]
    return cut.select(*columns, F.col("_cut.removed").alias("removed"))
