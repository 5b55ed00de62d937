"""Scoring texts with prediction by partial matching (PPM).

The model predicts each byte from the bytes before it.  It starts at the
longest context; if the byte never followed there, it pays for an escape and
goes on with a shorter context, where all bytes seen in the longer one are
excluded (escape method C).  The context trie is dealt into buckets by the
three bytes nearest to the predicted one, so that all longer contexts of a byte
lie in one bucket.  It can grow with the corpus: no machine holds it whole.
Only counts of groups of up to three bytes are sent to all.

Texts are scored in blocks: each block sends the byte groups that occur in it
to their buckets, once, and gets back their probabilities.  Words go the same
way, each as a 64-bit hash, and come back with their counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.near_duplicates import mix
from quarry.llm.sorted_keys import packed, unpacked
from quarry.llm.substring_dedup import Part
from quarry.llm.texts import in_blocks, text_rows
from quarry.session import stored

#: Bytes of the longest context; a group is one more, and at most seven fit into a key of 63 bits.
ORDER = 5
BLOCK_CHARS = 16_000_000
PART_BYTES = 1_000_000
#: Ends a text and stands before its start; white space is normalised, so that no text has this byte.
END = b"\n"
#: The bytes and the end.
SYMBOLS = 257
#: Groups of this many bytes are few enough to be counted for all buckets.
SHORT = 3
BUCKETS_PER_BLOCK = 2


def words_of(text: str) -> list[bytes]:
    """Words between white space, with A to Z in lower case."""
    return text.encode("utf-8", "replace").lower().split()


def _grams(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the byte groups that end at each byte of the texts, and how many each text has."""
    coded = [b"".join(word + b" " for word in words) + END for words in texts]
    sizes = np.array([len(text) for text in coded])
    data = np.frombuffer(b"".join(END * ORDER + text for text in coded), np.uint8).astype(np.int64)
    keys = np.zeros(len(data) - ORDER, np.int64)
    for at in range(ORDER + 1):
        keys = keys << 8 | data[at:len(data) - ORDER + at]
    starts = np.cumsum(sizes + ORDER) - sizes - ORDER
    inside = np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    return keys[inside], sizes


def _words(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' words, and how many each text has."""
    part = Part([b"".join(word + b" " for words in texts for word in words)])
    ends = np.flatnonzero(part.data == ord(" "))
    starts = np.concatenate([[0], ends + 1])[:-1]
    return part.keys(starts, ends - starts), np.array([len(words) for words in texts])


def _parts(texts: pd.Series) -> Iterator[tuple[int, list[list[bytes]]]]:
    """Neighbouring texts, split into words, of about PART_BYTES together, with the first one's position."""
    first, size, part = 0, 0, []
    for at, text in enumerate(texts):
        part.append(words_of(text))
        size += len(text)
        if size >= PART_BYTES:
            yield first, part
            first, size, part = at + 1, 0, []
    if part:
        yield first, part


def _merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their summed counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], np.add.reduceat(counts, first)


def count_short(blocks: DataFrame) -> DataFrame:
    """``(gram, n)``: groups of three bytes, with how often the training texts have them."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, parts in _by_block(frames):
            grams = []
            for held_out, part in parts:
                keys, counts = np.unique(_grams(part)[0] & ((1 << 8 * SHORT) - 1), return_counts=True)
                grams.append((keys, counts * (not held_out)))
            keys, counts = _merge(*(np.concatenate(x) for x in zip(*grams)))
            yield pd.DataFrame({"gram": keys, "n": counts})

    return blocks.mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _by_block(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[int, Iterator[tuple[bool, list[list[bytes]]]]]]:
    """Neighbouring rows of a block, as parts of texts that are either all held out or all not."""
    runs = ((block, own) for frame in frames for block, own in frame.groupby("block"))
    for block, run in groupby(runs, key=lambda x: x[0]):
        yield block, ((held_out, part) for _, own in run for held_out, some in own.groupby("held_out") for _, part in _parts(some["text"]))


def deal(blocks: DataFrame, buckets: int, keys_of: Callable, nearest: Callable) -> DataFrame:
    """``(bucket, block, keys, counts)``: each block's distinct keys in order, with how often its training texts have them.

    ``keys_of`` gives the keys of some texts, and ``nearest`` what of a key decides on its bucket.
    """

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, parts in _by_block(frames):
            found = []
            for held_out, part in parts:
                keys, counts = np.unique(keys_of(part)[0].astype(np.uint64), return_counts=True)
                found.append((keys, counts * (not held_out)))
                if len(found) > 20:
                    found = [_merge(*(np.concatenate(x) for x in zip(*found)))]
            keys, counts = _merge(*(np.concatenate(x) for x in zip(*found)))
            bucket = (mix(nearest(keys)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            numbers, first = np.unique(bucket[order], return_index=True)
            own = zip(np.split(keys[order], first[1:]), np.split(counts[order], first[1:]))
            rows = [(at, block, packed(k), packed(np.cumsum(n))) for at, (k, n) in zip(numbers, own)]
            yield pd.DataFrame(rows, columns=["bucket", "block", "keys", "counts"])

    return blocks.mapInPandas(send, "bucket long, block long, keys binary, counts binary")


def _counts(data: bytes) -> np.ndarray:
    return np.diff(unpacked(data).astype(np.int64), prepend=0)


def word_counts(dealt: DataFrame) -> DataFrame:
    """``(block, words, counts, total, kinds)``: how often all training texts have each word of a block.

    ``total`` and ``kinds`` add up to the number of words and of different words in training texts.
    """

    def count(bucket: pd.DataFrame) -> pd.DataFrame:
        own = [unpacked(keys) for keys in bucket["keys"]]
        keys, n = _merge(np.concatenate(own), np.concatenate([_counts(counts) for counts in bucket["counts"]]))
        once = np.arange(len(own)) == 0
        counts = [packed(np.cumsum(n[np.searchsorted(keys, some)])) for some in own]
        return pd.DataFrame({"block": bucket["block"], "words": bucket["keys"], "counts": counts, "total": n.sum() * once, "kinds": (n > 0).sum() * once})

    return dealt.groupBy("bucket").applyInPandas(count, "block long, words binary, counts binary, total long, kinds long")


class Level(NamedTuple):
    """Groups of one length in order: their counts, what their context has seen, and what a shorter context gives them."""

    keys: np.ndarray
    n: np.ndarray
    total: np.ndarray
    kinds: np.ndarray
    lower: np.ndarray


def next_level(grams: np.ndarray, counts: np.ndarray, length: int, shorter: Level | None) -> Level:
    """The level of contexts of ``length`` bytes, from all groups that end with one of these contexts and a byte."""
    keys, n = _merge(grams & ((1 << 8 * (length + 1)) - 1), counts)
    context = keys >> 8
    first = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]]))
    sizes = np.diff(np.append(first, len(keys)))

    def over_context(values: np.ndarray) -> np.ndarray:
        return np.repeat(np.add.reduceat(values, first), sizes)

    total, kinds = over_context(n), over_context((n > 0).astype(np.int64))
    if shorter is None:
        return Level(keys, n, total, kinds, -np.log10(SYMBOLS - kinds))
    at = np.searchsorted(shorter.keys, keys & ((1 << 8 * length) - 1))
    short_n = shorter.n[at]
    # what the longer context has seen is excluded from the shorter one
    mass = shorter.total[at] - over_context(np.where(n > 0, short_n, 0))
    escapes = shorter.kinds[at] - kinds
    with np.errstate(divide="ignore", invalid="ignore"):
        escape = np.where(mass > 0, np.log10(escapes / (mass + escapes)), 0.0)
        lower = np.where(short_n > 0, np.log10(short_n / (mass + escapes)), shorter.lower[at] + escape)
    return Level(keys, n, total, kinds, lower)


def gram_scores(dealt: DataFrame, short: DataFrame) -> DataFrame:
    """``(block, grams, scores)``: log10 probability of each group's last byte after the others.

    ``short`` has the counts of all groups of three bytes, of which text has few.
    Groups with a count of 0 are those that only texts to be scored have.
    """
    table, level = short.toPandas().astype(np.int64), None
    for length in range(SHORT if len(table) else 0):
        level = next_level(table["gram"].to_numpy(), table["n"].to_numpy(), length, level)
    shared = dealt.sparkSession.sparkContext.broadcast(level)

    def score(bucket: pd.DataFrame) -> pd.DataFrame:
        own = [unpacked(keys).astype(np.int64) for keys in bucket["keys"]]
        counts = np.concatenate([_counts(counts) for counts in bucket["counts"]])
        grams, level = np.concatenate(own), shared.value
        grams, counts = _merge(grams, counts)
        for length in range(SHORT, ORDER + 1):
            level = next_level(grams, counts, length, level)
        both = level.total + level.kinds
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(level.total > 0, np.log10(level.kinds / both), 0.0)
            value = np.where(level.n > 0, np.log10(level.n / both), level.lower + escape)
        scores = [value[np.searchsorted(level.keys, keys)].tobytes() for keys in own]
        return pd.DataFrame({"block": bucket["block"], "grams": bucket["keys"], "scores": scores})

    return dealt.groupBy("bucket").applyInPandas(score, "block long, grams binary, scores binary")


def score_texts(docs: DataFrame, held_out: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score all texts with a model of those whose boolean column ``held_out`` is false.

    Returns ``(id, held_out, n_tokens, n_known, train_tokens, base_score,
    score)``.  A text is its words in lower case (A to Z), each followed by a
    space, and an end; white space is normalised.  ``score`` is the model's
    log10 probability of that, ``base_score`` the same for single words with
    add-one smoothing, where the end counts as a token.  Null texts count as
    empty, and a null ``held_out`` as false; repeated rows count and are scored
    each.  Without training texts both models give all symbols equal chances.
    """
    rows = text_rows(docs.withColumn("held_out", F.coalesce(F.col(held_out), F.lit(False))), id_col, text_col, "held_out")
    kind = rows.schema["id"].dataType.simpleString()
    blocks = stored(in_blocks(rows, BLOCK_CHARS), "text-blocks")
    buckets = BUCKETS_PER_BLOCK * max(1, blocks.select("block").distinct().count())
    words = stored(word_counts(deal(blocks, buckets, _words, lambda keys: keys)), "word-counts")
    n_words, n_kinds = words.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    n_ends = blocks.where(~F.col("held_out")).count()
    n_train, n_kinds = n_words + n_ends, n_kinds + (n_ends > 0)
    grams = deal(blocks, buckets, _grams, lambda keys: keys >> np.uint64(8) & np.uint64((1 << 8 * SHORT) - 1))
    asked = gram_scores(grams, count_short(blocks)).unionByName(words.select("block", "words", "counts"), allowMissingColumns=True)

    def in_order(keys: pd.Series, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate([np.zeros(0, np.uint64), *map(unpacked, keys)])
        order = np.argsort(keys)
        return keys[order], values[order]

    def score(texts: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        of_grams, of_words = table[table["grams"].notna()], table[table["words"].notna()]
        grams, scores = in_order(of_grams["grams"], np.frombuffer(b"".join(of_grams["scores"])))
        words, counts = in_order(of_words["words"], np.concatenate([np.zeros(0, np.int64), *map(_counts, of_words["counts"])]))
        out = []
        for _, part in _parts(texts["text"]):
            own, sizes = _grams(part)
            sums = np.add.reduceat(scores[np.searchsorted(grams, own.astype(np.uint64))], np.cumsum(sizes) - sizes)
            own, sizes = _words(part)
            n, text = counts[np.searchsorted(words, own)], np.repeat(np.arange(len(part)), sizes)
            known, base = np.bincount(text[n > 0], minlength=len(part)), np.bincount(text, np.log10(n + 1.0), len(part))
            out.append(pd.DataFrame({"n_tokens": sizes + 1, "n_known": known, "base": base, "score": sums}))
        return pd.concat([texts[["id", "held_out"]].reset_index(drop=True), pd.concat(out, ignore_index=True)], axis=1)

    fields = f"id {kind}, held_out boolean, n_tokens long, n_known long, base double, score double"
    scored = blocks.groupBy("block").cogroup(asked.groupBy("block")).applyInPandas(score, fields)
    end = float(np.log10(n_ends + 1))
    base = F.col("base") + end - F.col("n_tokens") * float(np.log10(n_train + n_kinds + 1))
    return scored.select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("n_known") + int(n_ends > 0)).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"), base.alias("base_score"), "score",
    )
