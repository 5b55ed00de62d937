"""Collocations: phrases whose words occur together more often than apart.

Texts are indexed in shards.  A shard's words become numbers, and a
Burrows-Wheeler transform of the number sequence and one of its reverse let a
phrase's interval be extended by a word on either side.  Starting from single
words, all phrases up to a length are enumerated that way with their counts, and
the counts are summed across shards.  A shard hands on each of its phrases once,
so a very common phrase costs no more than one row per shard.

A phrase can't be more frequent than its parts.  So phrases are counted by
length, and longer ones only where a filter of fixed size says that both shorter
parts may be frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.texts import small_batches
from quarry.session import stored

#: Characters of a shard. Its index takes about 40 times as many bytes.
SHARD_CHARS = 8_000_000
#: Rows handed on at once.
BATCH_ROWS = 100_000
#: Piece ends become line feeds, and tabs spaces.
MARKS = b".,;:!?\n\x0b\x0c\r"
SPLIT = bytes.maketrans(MARKS + b"\t", b"\n" * len(MARKS) + b" ")
#: Language of texts without one.
UNKNOWN = "und"
#: The filter of frequent phrases has two to this power of bits, two for each phrase. A full filter costs time, not phrases.
FILTER_POWER = 26


def word_numbers(texts: list[str]) -> tuple[np.ndarray, pa.Array]:
    """The texts' words as numbers, 0 standing for the end of a piece, and the words by number in byte order."""
    data = b"\n".join([b"", *[text.encode("utf-8", "replace").lower().translate(SPLIT) for text in texts], b""])
    words = pc.split_pattern(pa.array([data.replace(b"\n", b" \n ")], pa.large_binary()), b" ").flatten()
    words = words.filter(pc.not_equal(words, pa.scalar(b"", words.type))).dictionary_encode()
    order = pc.sort_indices(words.dictionary).to_numpy().astype(np.int64)
    end = pc.index(words.dictionary, pa.scalar(b"\n", words.dictionary.type)).as_py()
    order = np.concatenate([[end], order[order != end]])
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    return number[words.indices.to_numpy()], words.dictionary.take(pa.array(order)).cast(pa.binary()).cast(pa.string())


class Transform:
    """The word before each suffix of ``words``, suffixes being sorted by their first ``depth`` words."""

    def __init__(self, words: np.ndarray, size: int, depth: int):
        rank = words
        for ahead in range(1, depth):
            rank = np.unique(rank, return_inverse=True)[1] if ahead > 1 else rank
            rank = rank * size + np.roll(words, -ahead)
        order = np.argsort(rank, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.before = words[order - 1]
        #: Place of the suffix that starts one word earlier.
        self.earlier = place[order - 1]

    def extended(self, phrase: np.ndarray, start: np.ndarray, other: np.ndarray, n: np.ndarray, size: int):
        """All extensions of phrases by the word before them.

        ``start`` and ``other`` are where the phrases' intervals start here and in
        the transform of the reversed words, ``n`` is their length.  Returns, by
        extension: the row of ``phrase`` it extends, the word, both starts and the
        count.
        """
        total = np.cumsum(n)
        row = np.repeat(np.arange(len(n)), n)
        at = np.arange(len(row)) + np.repeat(start - (total - n), n)
        key = row * size + self.before[at]
        order = np.argsort(key, kind="stable")
        key = key[order]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
        count = np.diff(np.append(first, len(key)))
        here = np.minimum.reduceat(self.earlier[at[order]], first) if len(first) else first
        row, word = key[first] // size, key[first] % size
        there = other[row] + first - (total - n)[row]  # the other side sorts a phrase's extensions by this word
        real = word > 0
        return row[real], word[real], here[real], there[real], count[real]


def phrase_counts(words: np.ndarray, size: int, longest: int, frequent=None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(phrases, counts)`` of every length up to ``longest``; a phrase is a row of word numbers.

    With ``frequent``, a test of phrases of two words or more, those with a
    shorter part that fails it are left out.
    """
    left, right = Transform(words, size, longest), Transform(words[::-1], size, longest)
    n = np.bincount(words, minlength=size)
    phrase, start = np.arange(1, size)[:, None], np.cumsum(n)[:-1]
    in_left, in_right, n = start, start, n[1:]
    for length in range(1, longest + 1):
        if length > 2 and frequent is not None:
            good = frequent(phrase[:, 1:]) & frequent(phrase[:, :-1])
            phrase, in_left, in_right, n = phrase[good], in_left[good], in_right[good], n[good]
        yield phrase, n
        if length == longest:
            return
        if length > 1 and frequent is not None:
            good = frequent(phrase)
            phrase, in_left, in_right, n = phrase[good], in_left[good], in_right[good], n[good]
        if length % 2:  # the reversed words have the next word where the others have the one before
            row, word, in_right, in_left, n = right.extended(phrase, in_right, in_left, n, size)
            phrase = np.column_stack([phrase[row], word])
        else:
            row, word, in_left, in_right, n = left.extended(phrase, in_left, in_right, n, size)
            phrase = np.column_stack([word, phrase[row]])


def phrase_filter(counts: DataFrame) -> np.ndarray:
    """The bits that the phrases of ``counts`` set, in 64-bit numbers."""

    def turned(hashed: Column, word: Column) -> Column:
        return (F.shiftleft(hashed, 1).bitwiseOR(F.shiftrightunsigned(hashed, 63))).bitwiseXOR(F.xxhash64(word))

    hashed = F.aggregate(F.split("phrase", " "), F.lit(0).cast("long"), turned)
    bits = counts.select(hashed.alias("h")).select(F.explode(F.array(
        F.shiftrightunsigned("h", 64 - FILTER_POWER), F.col("h").bitwiseAND((1 << FILTER_POWER) - 1))).alias("bit"))
    numbers = bits.groupBy(F.shiftright("bit", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits"))
    found = numbers.toArrow()
    out = np.zeros(1 << FILTER_POWER - 6, np.int64)
    out[found["at"].to_numpy()] = found["bits"].to_numpy()
    return out.view(np.uint64)


def _in_filter(bits: np.ndarray, words: pa.Array):
    """A test whether phrases of the numbered ``words`` may be in a filter."""
    hashes = np.array([xxhash.xxh64_intdigest(word, 42) for word in words.to_pylist()], np.uint64)

    def test(phrase: np.ndarray) -> np.ndarray:
        h = np.zeros(len(phrase), np.uint64)
        for column in phrase.T:
            h = (h << np.uint64(1) | h >> np.uint64(63)) ^ hashes[column]
        places = h >> np.uint64(64 - FILTER_POWER), h & np.uint64((1 << FILTER_POWER) - 1)
        one, other = (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1) for at in places)
        return (one & other).astype(bool)

    return test


def shard_phrases(docs: DataFrame, shortest: int, longest: int, frequent: np.ndarray | None = None) -> DataFrame:
    """``(lang, phrase, n)`` of the phrases in each shard of ``(lang, text)``.

    Of longer phrases than two words, only those whose parts are in the filter
    ``frequent``.  With single words comes the empty phrase, which counts them all.
    """

    def counted(texts: dict[str, list[str]]) -> Iterator[pa.RecordBatch]:
        for lang, own in texts.items():
            numbers, words = word_numbers(own)
            if shortest == 1:
                yield batch(lang, pa.array([""]), np.array([np.count_nonzero(numbers)]))
            test = None if frequent is None else _in_filter(frequent, words)
            for phrase, n in phrase_counts(numbers, len(words), longest, test):
                if phrase.shape[1] < shortest:
                    continue
                order = np.lexsort(phrase.T[::-1])  # neighbours with a common start shuffle as fewer bytes
                phrase, n = phrase[order], n[order]
                for low in range(0, len(n), BATCH_ROWS):
                    part = phrase[low:low + BATCH_ROWS]
                    joined = [words.take(pa.array(column)) for column in part.T]
                    joined = pc.binary_join_element_wise(*joined, " ") if len(joined) > 1 else joined[0]
                    yield batch(lang, joined, n[low:low + BATCH_ROWS])

    def batch(lang: str, phrase: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.repeat(lang, len(phrase)), phrase, pa.array(n, pa.int64())], ["lang", "phrase", "n"])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, chars = {}, 0
        for rows in batches:
            for lang, text in zip(rows.column("lang").to_pylist(), rows.column("text").to_pylist()):
                texts.setdefault(lang, []).append(text)
                chars += len(text)
                if chars >= SHARD_CHARS:
                    yield from counted(texts)
                    texts, chars = {}, 0
        yield from counted(texts)

    return small_batches(docs).mapInArrow(shards, "lang string, phrase string, n long")


def frequent_phrases(texts: DataFrame, longest: int, least: int) -> DataFrame:
    """``(lang, phrase, n)`` of all phrases of ``(lang, text)`` that occur ``least`` times, in all texts of a language."""
    found, frequent = None, None
    for length in range(2, max(longest, 2) + 1):
        counts = shard_phrases(texts, 1 if length == 2 else length, length, frequent)
        # dealt by key first, as a shard's rows are distinct and adding them up before the shuffle would gain nothing
        counts = counts.repartition("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        counts = stored(counts.where(F.col("n") >= least), "phrase-counts")
        found = counts if found is None else found.union(counts)
        if length < longest:
            bits = phrase_filter(counts.where(F.size(F.split("phrase", " ")) == length))
            frequent = bits if frequent is None else frequent | bits
    return found


def _parts(words: Column, longest: int) -> Column:
    """All runs of at least two words that are shorter than the whole."""

    def runs(n: int) -> Column:
        found = F.transform(F.sequence(F.lit(1), F.size(words) - n + 1), lambda at: F.array_join(F.slice(words, at, n), " "))
        return F.when(F.size(words) > n, found).otherwise(F.array().cast("array<string>"))

    return F.flatten(F.array(*[runs(n) for n in range(2, longest)]))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2_000, inside_percent: int = 50,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``top`` phrases of 2 to ``longest`` words.

    A-Z count as lower case.  Phrases lie between the marks ``.,;:!?`` and line
    breaks, and words between spaces and tabs.  ``a`` is how often the phrase
    occurs, ``least`` times or more; ``l`` and ``r`` are the counts of its two
    parts at the cut with the lowest score, ``floor(1000000 * a * a / (l * r))``,
    and ``n`` counts all words of the language.  Phrases that lie in a longer one
    with ``inside_percent`` of their count are dropped.  Equal scores go to the
    larger ``a``, then to the smaller phrase in byte order.

    Rows without a text count as empty, those without a language as ``und``.
    Repeated rows count each time.  An empty table gives no rows, and other
    columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counts = frequent_phrases(texts, longest, least)
    words = F.split("phrase", " ")
    found = counts.where(F.size(words) > 1).withColumnRenamed("n", "a")

    cuts = found.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size(words) - 1))).select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice(words, 1, F.col("cut")), " ").alias("first"),
        F.array_join(F.slice(words, F.col("cut") + 1, F.size(words)), " ").alias("rest"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}  # products may pass 64 bits
    cuts = cuts.withColumn("_above", exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)"))
    cuts = cuts.withColumn("_below", exact["l"] * exact["r"]).withColumn("score", F.expr("_above div _below"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("_cut"))

    longer = found.where(F.size(words) > 2).select("lang", F.explode(_parts(words, longest)).alias("phrase"), F.col("a").alias("_longer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("_longer").alias("_longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("_longer") < inside_percent * F.col("a"), F.lit(True)))
    kept = kept.select("lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.score")

    # each language's phrases are ranked in shares first, so that no task sorts them all
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept = kept.withColumn("_share", F.pmod(F.xxhash64("phrase"), F.lit(shares)))
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_share").orderBy(*order))).where(F.col("rank") <= top)
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return kept.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
