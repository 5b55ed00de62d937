"""Tokens and keyword ranking for paper abstracts.

A token is a maximal run of three or more ASCII letters in the lowercased text,
so digits, hyphens and accented letters split words.  Keyword ranking runs per
row with array functions: no explode and no shuffle, whatever the text length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.quality import evaluate_once

TOKEN_PATTERN = "[a-z]{3,}"

# Stopwords removed before ranking keywords: the general English list and the
# academic terms (use, using, based, approach, method, paper, propose, proposed,
# show, our).  Only words of three or more letters can ever match a token, and
# these are all of them, in alphabetical order.
STOPWORDS = (
    "about all also and approach are based been being both but can could did does during each every few for "
    "from had has have how into may method might more most not only other our paper propose proposed she "
    "should show some such than that the these they this those through too use using very was were what when "
    "where which who why will with would you"
).split()


def tokens(text: Column) -> Column:
    """All tokens of a text in order, repeats kept."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def remove_stopwords(toks: Column, stopwords=STOPWORDS) -> Column:
    """Drop stopwords, keeping order and repeats."""
    words = F.array(*[F.lit(w) for w in stopwords])
    return F.filter(toks, lambda w: ~F.array_contains(words, w))


def word_places(toks: Column) -> Column:
    """Sorted (word, position) pairs."""
    return F.array_sort(F.transform(toks, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))


def top_k_by_count(toks: Column, k: int) -> Column:
    """The ``k`` most frequent elements, most frequent first, ties by first occurrence."""
    return top_k_of_places(word_places(toks), k)


def top_k_of_places(pairs: Column, k: int) -> Column:
    """The ``k`` most frequent words of :func:`word_places`, ties by first occurrence.

    Marks where each run of equal words starts,
    and ranks the runs by (-length, first position): O(n log n) per row and no
    shuffle.  Lambdas only see their own elements (``zip_with`` over whole
    arrays instead of indexing outer arrays), so inlining by the optimizer
    repeats work a constant number of times at most.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n = F.size(pairs)
    none = F.lit(None).cast("struct<w:string,i:int>")
    prev = F.slice(F.concat(F.array(none), pairs), 1, n)
    flagged = F.zip_with(
        pairs, prev, lambda cur, p: F.struct(cur["w"].alias("w"), cur["i"].alias("i"), (p.isNull() | (p["w"] != cur["w"])).alias("s"))
    )
    starts = F.filter(
        F.transform(flagged, lambda x, j: F.struct(x["w"].alias("w"), x["i"].alias("i"), x["s"].alias("s"), j.alias("j"))),
        lambda x: x["s"],
    )
    m = F.size(starts)
    nexts = F.concat(F.transform(F.slice(starts, 2, F.greatest(m - 1, F.lit(0))), lambda x: x["j"]), F.array(n))
    runs = F.zip_with(
        starts,
        nexts,
        lambda a, nj: F.struct((a["j"] - nj).alias("neg_count"), a["i"].alias("first"), a["w"].alias("w")),
    )
    top = F.transform(F.slice(F.array_sort(runs), 1, k), lambda x: x["w"])
    return F.when(n <= 0, F.array().cast("array<string>")).otherwise(top)


def top_keywords(abstract: Column, k: int = 10) -> Column:
    """The ``k`` most frequent non-stopword tokens of a text."""
    return top_k_by_count(remove_stopwords(tokens(abstract)), k)


def with_top_keywords(df: DataFrame, text_col: str = "abstract", out_col: str = "keywords", k: int = 10) -> DataFrame:
    """Add the ``k`` most frequent non-stopword tokens of ``text_col``, tokenizing each text once."""
    placed = evaluate_once(df.withColumn("_places", word_places(remove_stopwords(tokens(F.col(text_col))))))
    return placed.withColumn(out_col, top_k_of_places(F.col("_places"), k)).drop("_places")
