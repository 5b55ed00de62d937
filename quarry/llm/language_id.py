"""Language identification with hyperdimensional profiles.

Each letter has a fixed random vector of +1 and -1.  Three neighbouring letters
are bound into one vector: permute each by its place, then multiply.  A text's
profile is the sum of its letter groups' vectors, a language's prototype the sum
over its documents, and a text gets the language of the closest prototype by
cosine.  Prototypes have a fixed size, whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import small_batches

DIMENSIONS = 1024
#: Characters profiled at once; longer texts are taken in parts.
BLOCK_CHARS = 250_000
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """True at the code points that are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=20_000)
def _letter_vector(code: int) -> np.ndarray:
    return np.random.Generator(np.random.Philox(key=code)).integers(0, 2, DIMENSIONS).astype(np.float32) * 2 - 1


def _parts(texts: list[str], rows: list[int]) -> Iterator[list[tuple[int, str, bool, bool]]]:
    """Blocks of (row, characters, has one before, has one behind); the neighbours come along but don't count."""
    block, size = [], 0
    for row, text in zip(rows, texts):
        text = text.lower()
        for lo in range(0, len(text), BLOCK_CHARS):
            hi = min(len(text), lo + BLOCK_CHARS)
            block.append((row, text[max(0, lo - 1):hi + 1], lo > 0, hi < len(text)))
            size += hi - lo
            if size >= BLOCK_CHARS:
                yield block
                block, size = [], 0
    if block:
        yield block


def profiles(texts: list[str], rows: list[int], n_rows: int) -> np.ndarray:
    """Sums of letter-group vectors, one line for each number in ``rows``."""
    out = np.zeros((n_rows, DIMENSIONS), np.float32)
    for block in _parts(texts, rows):
        codes = np.frombuffer("\n".join(["", *(part[1] for part in block), ""]).encode("utf-32-le", "replace"), np.uint32)
        letter = _letters()[codes]
        codes = np.where(letter, codes, 32)
        ends = np.cumsum([len(part[1]) + 1 for part in block])
        letter[[end - len(part[1]) for part, end in zip(block, ends) if part[2]]] = False
        letter[[end - 1 for part, end in zip(block, ends) if part[3]]] = False
        middle = np.flatnonzero(letter)
        if not len(middle):
            continue
        own, index = np.unique([part[0] for part in block], return_inverse=True)
        alphabet = np.flatnonzero(np.bincount(codes))
        place = np.zeros(alphabet[-1] + 1, np.int64)
        place[alphabet] = np.arange(len(alphabet))
        small, n = place[codes], len(alphabet)
        row = np.repeat(index, np.diff(ends, prepend=0))[middle - 1]
        key = ((row * n + small[middle - 1]) * n + small[middle]) * n + small[middle + 1]
        key, times = np.unique(key, return_counts=True)
        groups, column = np.unique(key % n**3, return_inverse=True)
        vectors = np.stack([_letter_vector(int(code)) for code in alphabet])
        for lo in range(0, len(groups), 4_000):  # bounds memory
            some = groups[lo:lo + 4_000]
            bound = np.roll(vectors, 2, axis=1)[some // n**2]
            bound *= np.roll(vectors, 1, axis=1)[some // n % n]
            bound *= vectors[some % n]
            here = (column >= lo) & (column < lo + len(some))
            counts = np.zeros((len(own), len(some)), np.float32)
            counts[key[here] // n**3, column[here] - lo] = times[here]
            out[own] += counts @ bound
    return out


def learn_prototypes(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Unit prototype vector of each language, from all rows with a text and a language."""
    rows = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    rows = small_batches(rows.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")))

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for frame in frames:
            langs, index = np.unique(frame["lang"].to_numpy(str), return_inverse=True)
            for lang, vector in zip(langs, profiles(frame["text"].tolist(), index.tolist(), len(langs))):
                total[lang] = total.get(lang, 0) + vector.astype(np.float64)
        if total:
            yield pd.DataFrame({"lang": list(total), "vector": [v.tolist() for v in total.values()]})

    parts = rows.mapInPandas(sums, "lang string, vector array<double>")
    summed = parts.select("lang", F.posexplode("vector").alias("at", "x")).groupBy("lang", "at").agg(F.sum("x").alias("x"))
    found: dict[str, np.ndarray] = {}
    for lang, at, x in summed.collect():  # languages x dimensions
        found.setdefault(lang, np.zeros(DIMENSIONS))[at] = x
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(found.items()) if np.any(v)}


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the cosine, at least 0) to all rows of ``docs``.

    A text that is null or has no letter gets ``und`` and 0, as has every text
    if no language was learned.  Of equally close languages the first in
    alphabetical order wins.  Repeated rows are judged each.
    """
    names = np.array([*prototypes], dtype=object)
    matrix = np.array([*prototypes.values()], np.float32).reshape(len(names), DIMENSIONS)

    @F.pandas_udf("lang_pred string, score double")
    def closest(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0}, index=texts.index)
        for lo in range(0, len(texts) if len(names) else 0, 2_000):
            part = texts.iloc[lo:lo + 2_000].fillna("").tolist()
            vectors = profiles(part, list(range(len(part))), len(part))
            length = np.linalg.norm(vectors, axis=1)
            cosine = vectors @ matrix.T / np.maximum(length, 1e-9)[:, None]
            known = np.flatnonzero(length > 0)
            out.iloc[lo + known, 0] = names[cosine[known].argmax(axis=1)]
            out.iloc[lo + known, 1] = cosine[known].max(axis=1).clip(0, 1).astype(float)
        return out

    return small_batches(docs).withColumn("_lang", closest(text_col)).select("*", "_lang.lang_pred", "_lang.score").drop("_lang")
