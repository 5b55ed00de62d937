"""Removal of long byte strings that occur more than once in a corpus.

Comparing all suffixes of a corpus costs far more memory than the corpus has.
A difference cover avoids that: of any two suffixes, some equally distant pair
of positions lies in the cover, so repeats show up in a small sample first.

1. Suffixes at cover positions are dealt into buckets by their first bytes'
   hash.  One bucket is sorted at a time; suffixes that tie belong to a class of
   repeated samples.
2. Only suffixes just before such a sample can start a long repeat.  They are
   dealt into buckets and sorted the same way, each known by the hash of its
   first ``length`` bytes, since what follows doesn't matter.

Documents that are exact copies go whole.  Only the first of them takes part in
the second step, for other texts that share a string with it.

Each block of documents sends a bucket its distinct keys only, and gets back
those that others have too, so that a text with many copies doesn't fill one
bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.near_duplicates import BASE, BYTE_VALUES, mix, powers
from quarry.llm.sorted_keys import among, distinct, packed, unpacked
from quarry.llm.texts import in_blocks, text_rows
from quarry.session import stored

BLOCK_CHARS = 8_000_000
PART_BYTES = 1_000_000
BUCKETS_PER_BLOCK = 2
#: Bits of a sample's hash that are compared within a bucket. Samples only tell where to look, so a few false ones do no harm.
SAMPLE_BITS = 30


def difference_cover(r: int) -> tuple[np.ndarray, int]:
    """Membership by residue, and the period, of a difference cover with 6r + 4 members (Colbourn and Ling)."""
    gaps = [1] * r + [r + 1] + [2 * r + 1] * r + [4 * r + 3] * (2 * r + 1) + [2 * r + 2] * (r + 1) + [1] * r
    period = 24 * r * r + 36 * r + 13
    member = np.zeros(period, bool)
    member[np.cumsum([0, *gaps]) % period] = True
    return member, period


def cover_for(length: int) -> tuple[np.ndarray, int]:
    """The largest cover whose period leaves at least half of ``length`` to compare."""
    r = 0
    while difference_cover(r + 1)[1] <= length // 2:
        r += 1
    return difference_cover(r) if length >= 26 else (np.ones(1, bool), 1)


class Part:
    """Some documents' bytes in a row, with hashes of their substrings."""

    up = down = np.ones(1, np.uint64)

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.sizes = np.array([len(text) for text in texts])
        self.ends = np.cumsum(self.sizes)
        self.starts = self.ends - self.sizes
        if len(self.data) >= len(Part.up):
            Part.up, Part.down = powers(BASE, len(self.data)), powers(pow(BASE, -1, 2**64), len(self.data))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUES[self.data] * Part.up[:len(self.data)], dtype=np.uint64)])

    def keys(self, at: np.ndarray, length: int) -> np.ndarray:
        return mix((self.sums[at + length] - self.sums[at]) * Part.down[at])

    def samples(self, member: np.ndarray, period: int, length: int) -> np.ndarray:
        """Cover positions that have ``length`` bytes of their document before them."""
        place = np.arange(len(self.data)) - np.repeat(self.starts, self.sizes)
        return np.flatnonzero(member[place % period] & (place + length <= np.repeat(self.sizes, self.sizes)))

    def near(self, samples: np.ndarray, period: int, length: int) -> np.ndarray:
        """Starts of whole strings of ``length`` bytes less than a period before one of the samples."""
        mark = np.zeros(len(self.data) + 1, np.int32)
        doc = np.searchsorted(self.ends, samples, side="right")
        np.add.at(mark, np.maximum(samples - period + 1, self.starts[doc]), 1)
        np.add.at(mark, samples + 1, -1)
        left = np.repeat(self.ends, self.sizes) - np.arange(len(self.data))
        return np.flatnonzero((np.cumsum(mark[:-1]) > 0) & (left >= length))


def _parts(texts: pd.Series) -> Iterator[tuple[int, Part]]:
    first, size, part = 0, 0, []
    for at, text in enumerate(texts):
        part.append(text.encode("utf-8", "replace"))
        size += len(part[-1])
        if size >= PART_BYTES:
            yield first, Part(part)
            first, size, part = at + 1, 0, []
    if part:
        yield first, Part(part)


def _dealt(block: int, keys: np.ndarray, kept: int) -> pd.DataFrame:
    """A block's distinct keys by bucket, which is what stands above the ``kept`` lower bits."""
    keys = distinct(keys)
    found, first = np.unique(keys >> np.uint64(kept), return_index=True)
    groups = np.split(keys & np.uint64((1 << kept) - 1), first[1:])
    return pd.DataFrame({"bucket": found.astype(np.int64), "block": block, "keys": [packed(g) for g in groups[:len(found)]]})


def shared_keys(dealt: DataFrame) -> DataFrame:
    """``(block, bucket, keys)``: of each block's keys, those that another block has too."""

    def compare(bucket: pd.DataFrame) -> pd.DataFrame:
        own = [unpacked(keys) for keys in bucket["keys"]]
        every = np.sort(np.concatenate(own))
        twice = every[1:][every[1:] == every[:-1]]
        kept = [packed(keys[among(keys, twice)]) for keys in own]
        return pd.DataFrame({"block": bucket["block"], "bucket": bucket["bucket"], "keys": kept})

    return dealt.groupBy("bucket").applyInPandas(compare, "block long, bucket long, keys binary").where(F.length("keys") > 0)


def _repeated(keys: np.ndarray, shared: pd.DataFrame, kept: int) -> np.ndarray:
    """Which keys of a block occur again, in it or elsewhere."""
    others = [unpacked(own) | np.uint64(int(bucket) << kept) for bucket, own in zip(shared["bucket"], shared["keys"])]
    order = np.argsort(keys)
    keys = keys[order]
    again = among(keys, np.sort(np.concatenate([np.zeros(0, np.uint64), *others])))
    same = keys[1:] == keys[:-1]
    again[1:] |= same
    again[:-1] |= same
    found = np.empty(len(keys), bool)
    found[order] = again
    return found


def exact_copies(blocks: DataFrame, length: int) -> DataFrame:
    """``(block, digest, first)`` of texts of ``length`` bytes or more that several rows have; ``first`` in one block each."""
    held = blocks.where(F.octet_length("text") >= length).groupBy(F.sha2("text", 256).alias("digest"), "block").agg(F.count(F.lit(1)).alias("n"))
    several = held.groupBy("digest").agg(F.sum("n").alias("_n"), F.min("block").alias("_first")).where("_n > 1")
    return held.join(several, "digest").select("block", "digest", (F.col("block") == F.col("_first")).alias("first"))


def drop_repeated_strings(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that starts anywhere else too.

    Returns ``(id, n_bytes, n_removed, spans, kept)`` for every row: ``spans``
    are the removed runs as ``(start, end)`` in bytes of the original text, and
    ``kept`` the bytes that stay, which may cut a character.  Repeats may
    overlap and lie in one document; they are judged on the input.  Null texts
    count as empty; rows that share an id are separate documents.
    """
    rows = text_rows(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    blocks = stored(in_blocks(rows, BLOCK_CHARS), "text-blocks")
    bucket_bits = (BUCKETS_PER_BLOCK * max(1, blocks.select("block").distinct().count()) - 1).bit_length()
    key_bits, unused = 64 - bucket_bits, np.uint64(64 - bucket_bits - SAMPLE_BITS)
    member, period = cover_for(length)
    sampled = length - period + 1

    def deal_samples(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, keys = None, []
        for frame in frames:
            for number, own in frame.groupby("block"):
                if number != block and keys:
                    yield _dealt(block, np.concatenate(keys), SAMPLE_BITS)
                    keys = []
                block = number
                keys += [part.keys(part.samples(member, period, sampled), sampled) >> unused for _, part in _parts(own["text"])]
        if keys:
            yield _dealt(block, np.concatenate(keys), SAMPLE_BITS)

    samples = shared_keys(blocks.mapInPandas(deal_samples, "bucket long, block long, keys binary"))
    known = samples.unionByName(exact_copies(blocks, length), allowMissingColumns=True)

    def mark(texts: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        """Each document with the starts to examine, as bits over its bytes, and whether it is a copy."""
        waiting = dict(shared.loc[shared["digest"].notna(), ["digest", "first"]].itertuples(index=False))
        digests = [hashlib.sha256(text.encode("utf-8", "replace")).hexdigest() if waiting else "" for text in texts["text"]]
        copied = [digest in waiting for digest in digests]
        examine = []
        for digest in digests:
            examine.append(waiting.get(digest, True))
            if digest in waiting:
                waiting[digest] = False
        places = [part.samples(member, period, sampled) for _, part in _parts(texts["text"])]
        keys = [part.keys(at, sampled) >> unused for at, (_, part) in zip(places, _parts(texts["text"]))]
        again = _repeated(np.concatenate(keys), shared[shared["digest"].isna()], SAMPLE_BITS) if keys else np.zeros(0, bool)
        bits, done = [], 0
        for at, (_, part) in zip(places, _parts(texts["text"])):
            flags = np.zeros(len(part.data), bool)
            flags[part.near(at[again[done:done + len(at)]], period, length)] = True
            done += len(at)
            bits += [np.packbits(flags[a:b]).tobytes() if flags[a:b].any() else None for a, b in zip(part.starts, part.ends)]
        bits = [own if wanted else None for own, wanted in zip(bits, examine)]
        return texts[["id", "text", "block"]].assign(starts=bits, copied=copied)

    marked = blocks.groupBy("block").cogroup(known.groupBy("block")).applyInPandas(mark, f"id {kind}, text string, block long, starts binary, copied boolean")
    marked = stored(marked, "marked-texts")

    def starts_of(part: Part, bits: pd.Series) -> np.ndarray:
        found = [np.flatnonzero(np.unpackbits(np.frombuffer(own, np.uint8))) + start for own, start in zip(bits, part.starts)]
        return np.concatenate(found)

    def examined(own: pd.DataFrame) -> Iterator[tuple[int, Part, np.ndarray]]:
        for first, part in _parts(own["text"]):
            yield first, part, starts_of(part, own["starts"].iloc[first:first + len(part.sizes)])

    def deal_starts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for block, own in frame.groupby("block"):
                keys = np.concatenate([part.keys(at, length) for _, part, at in examined(own)])
                yield _dealt(block, keys, key_bits)

    suspects = marked.where("starts is not null")
    strings = shared_keys(suspects.mapInPandas(deal_starts, "bucket long, block long, keys binary"))

    def cut(texts: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        keys = [part.keys(at, length) for _, part, at in examined(texts)]
        again = _repeated(np.concatenate(keys), shared, key_bits) if keys else np.zeros(0, bool)
        out, done = [], 0
        for first, part, at in examined(texts):
            starts = at[again[done:done + len(at)]]
            done += len(at)
            mark = np.zeros(len(part.data) + 1, np.int32)
            mark[starts] += 1
            np.add.at(mark, starts + length, -1)
            gone = np.cumsum(mark[:-1]) > 0
            for doc, copied, a, b in zip(texts["id"].iloc[first:], texts["copied"].iloc[first:], part.starts, part.ends):
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[a:b], [False]]).astype(np.int8)))
                spans = [{"start": int(s), "end": int(e)} for s, e in edges.reshape(-1, 2)]
                out.append((doc, b - a, int(gone[a:b].sum()), spans, part.data[a:b][~gone[a:b]].tobytes(), copied))
        return pd.DataFrame(out, columns=["id", "n_bytes", "n_removed", "spans", "kept", "copied"])

    fields = f"id {kind}, n_bytes long, n_removed long, spans array<struct<start:long,end:long>>, kept binary, copied boolean"
    found = suspects.groupBy("block").cogroup(strings.groupBy("block")).applyInPandas(cut, fields)
    whole = marked.where("starts is null").select(
        "id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)").alias("spans"), F.col("text").cast("binary").alias("kept"), "copied",
    )
    every = found.union(whole)
    all_of_it = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end")))
    return every.select(
        F.col("id").alias(id_col), "n_bytes", F.when(F.col("copied"), F.col("n_bytes")).otherwise(F.col("n_removed")).alias("n_removed"),
        F.when(F.col("copied"), all_of_it).otherwise(F.col("spans")).alias("spans"),
        F.when(F.col("copied"), F.lit(b"")).otherwise(F.col("kept")).alias("kept"),
    )
