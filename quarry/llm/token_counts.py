"""Exact byte-level BPE token counts of every prefix of a text.

A byte-level BPE encoding is valid exactly when every two neighbouring tokens
are what the merges make of their joined bytes.  So the last token of each
prefix follows from the last tokens of shorter prefixes, and one pass over a
word stores the token count at every position: ``count[i] = count[j] + 1`` for
the one token ``word[j:i]`` that may follow the last token of ``word[:j]``.
Budget and truncation questions then read the table instead of encoding again.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pandas as pd
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from quarry.llm.texts import text_rows

#: Unicode white space as the tokenizer's pattern sees it.
SPACE = r"\t-\r \x85\xa0  -     　"
#: Pieces that never share a token: an optional space with a word, or white space.
CHUNK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
#: The tokenizer's own split of such a piece.
PRETOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHED_CHUNKS = 1_300_000


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


#: The printable character that stands for each byte in vocabulary files.
BYTE_LETTERS = _byte_letters()


class PrefixCounter(dict):
    """Token counts of chunks (as a dict that fills itself) and of all prefixes of a text."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.model = Tokenizer.from_file(path).model
        self.tokens = {t for t in spec["model"]["vocab"] if len(self.model.tokenize(t)) == 1}
        self.longest: dict[str, int] = {}
        for token in self.tokens:
            self.longest[token[-1]] = max(len(token), self.longest.get(token[-1], 0))
        self.pairs: dict[tuple[str, str], bool] = {}

    def _may_follow(self, left: str, right: str) -> bool:
        if len(self.pairs) > 500_000:
            self.pairs.clear()
        made = self.model.tokenize(left + right)
        self.pairs[left, right] = valid = len(made) == 2 and made[0].value == left
        return valid

    def word_prefixes(self, word: str) -> list[int]:
        """Token counts of the prefixes of one pre-token, by bytes: entry i for the first i bytes."""
        text = "".join(map(BYTE_LETTERS.__getitem__, word.encode("utf-8", "replace")))
        tokens, longest, known, may_follow = self.tokens, self.longest, self.pairs.get, self._may_follow
        counts, last = [0], [""]
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - longest[text[end - 1]]), end):
                token = text[start:end]
                if token not in tokens:
                    continue
                valid = known((last[start], token)) if start else True
                if valid or valid is None and may_follow(last[start], token):
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
        return counts

    def __missing__(self, chunk: str) -> int:
        if len(self) > CACHED_CHUNKS:
            self.clear()
        words = PRETOKEN.findall(chunk)
        count = self.word_prefixes(chunk)[-1] if len(words) == 1 else sum([self[word] for word in words])
        self[chunk] = count
        return count

    def parts(self, text: str) -> list[str]:
        """Chunks and special tokens of a text, in order."""
        if not self.split_special or not any(s in text for s in self.special):
            return CHUNK.findall(text)
        parts: list[str] = []
        for piece in self.split_special.split(text):
            parts += [piece] if piece in self.special else CHUNK.findall(piece)
        return parts

    def count(self, text: str) -> int:
        """Tokens of the whole text."""
        if self.split_special and any(s in text for s in self.special):
            return sum(1 if part in self.special else self[part] for part in self.parts(text))
        return sum(map(self.__getitem__, CHUNK.findall(text)))

    def prefixes(self, text: str) -> list[int | None]:
        """Token counts of ``text[:i]`` for every i; None inside a special token."""
        table: list[int | None] = [0]
        before, blank_from, blank_count = 0, None, 0
        for part in self.parts(text):
            if part in self.special:
                table += [None] * (len(part) - 1) + [before + 1]
                before, blank_from = before + 1, None
                continue
            for i in range(1, len(part) + 1):
                head = part[:i]
                if head.isspace():  # a prefix that ends in white space has that white space as one run
                    if blank_from is None:
                        blank_from, blank_count = len(table) - 1, table[-1]
                    table.append(blank_count + self[text[blank_from:len(table)]])
                else:
                    table.append(before + self[head])
            before += self[part]
            if not part.isspace():
                blank_from = None
        return table

    def cut(self, text: str, budget: int) -> int:
        """Characters of the longest prefix made of whole chunks that has at most ``budget`` tokens."""
        parts = self.parts(text)
        sums = accumulate(1 if part in self.special else self[part] for part in parts)
        kept = 0
        for part, total in zip(parts, sums):
            if total > budget:
                break
            kept += len(part)
        return kept


@lru_cache(maxsize=2)
def prefix_counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, n_tokens, over_limit, cut_chars)`` of every whole text.

    ``tokenizer`` is the path of a byte-level BPE file, readable on every
    worker.  Special tokens written in a text count as one token.
    ``cut_chars`` is where to cut the text at a word border so that at most
    ``limit`` tokens stay.  A null text counts as empty; repeated rows are
    counted each; other columns are ignored; an empty table gives no row.
    """
    rows = text_rows(docs, id_col, text_col)

    def counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = prefix_counter(tokenizer)
        for frame in frames:
            tokens = [counter.count(text) for text in frame["text"]]
            cuts = [counter.cut(text, limit) if n > limit else len(text) for text, n in zip(frame["text"], tokens)]
            yield pd.DataFrame({
                "id": frame["id"],
                "n_bytes": [len(text.encode("utf-8", "replace")) for text in frame["text"]],
                "n_tokens": tokens, "over_limit": [n > limit for n in tokens], "cut_chars": cuts,
            })

    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInPandas(counts, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean, cut_chars long")
    return counted.withColumnRenamed("id", id_col)
