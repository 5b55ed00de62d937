"""Search for benchmark items in documents, also with other numbers, names and units.

Texts become templates: numbers, names inside sentences and units of measure
turn into typed placeholders, several names or numbers in a row into one.
Windows of template tokens are hashed and joined, and an item counts as leaked
where enough of its windows lie in one place of a document, a few added or
missing words apart, and the placeholders in these windows are filled
consistently: one value of the item always stands for one value of the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.quality import evaluate_once
from quarry.session import sent_if_few, stored

#: Tokens of a window, and how many of them must be ordinary words for a benchmark window to count.
WINDOW = 8
MIN_WORDS = 4
#: Items of fewer tokens are not searched for.
MIN_TOKENS = 3
#: Share of an item's windows that must be found in one place.
MIN_SHARE = 0.5
#: Windows count together if words added or missing between them shift them by no more tokens than this.
MAX_SHIFT = 8
#: Benchmark windows are broadcast up to this number (16 bytes each); beyond it, Spark joins by shuffling.
BROADCAST_WINDOWS = 1_000_000
UNITS = ["mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles", "mg", "g", "kg", "ton", "tons",
         "ounce", "ounces", "pound", "pounds", "ml", "l", "liter", "liters", "litre", "litres", "gallon", "gallons", "second", "seconds",
         "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year", "years", "dollar", "dollars",
         "euro", "euros", "cent", "cents", "percent"]


def tokens_of(text: Column) -> Column:
    """Lower-case words and numbers; a capitalised word inside a sentence is marked with @ as a name.

    Names in a row are one token, and so are numbers.  Possessive repeats
    (``*+``) match rows of any length, where plain ones would overflow the stack.
    """
    named = F.regexp_replace(text, r"(?<=[\p{L}\p{N},;] )(?=\p{Lu}\p{Ll})", "@")
    return F.regexp_extract_all(F.lower(named), F.lit(r"@\p{L}+(?:\s+@\p{L}+)*+|\p{L}+|\p{N}+(?:(?:[.,]|\s+)\p{N}+)*+"), F.lit(0))


def template_of(tokens: Column) -> Column:
    """Tokens with names as ``@``, numbers as ``#`` and units as ``%``."""
    return F.transform(tokens, lambda t: F.when(t < ":", "#").when(t < "a", "@").when(t.isin(UNITS), "%").otherwise(t))


def plain(tokens: Column) -> Column:
    """Tokens without the marks of names, which depend on the word before."""
    return F.transform(tokens, lambda t: F.replace(t, F.lit("@"), F.lit("")))


def windows_of(tokens: Column, length: int = WINDOW) -> Column:
    """``(at, window)`` of all windows: the first token's number and a hash; none if there are fewer tokens."""
    starts = F.sequence(F.lit(0), F.size(tokens) - length)
    windows = F.transform(starts, lambda at: F.struct(at.alias("at"), F.xxhash64(F.slice(tokens, at + 1, length)).alias("window")))
    return F.when(F.size(tokens) >= length, windows).otherwise(F.array().cast("array<struct<at:int,window:bigint>>"))


def with_template(rows: DataFrame) -> DataFrame:
    """Add ``tokens`` and ``template`` of ``text``, each computed once per row."""
    rows = evaluate_once(rows.withColumn("tokens", tokens_of(F.col("text"))))
    return evaluate_once(rows.withColumn("template", template_of(F.col("tokens"))))


def row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart that lack an id or share it; rows that repeat both have one key."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def wanted_windows(items: DataFrame) -> DataFrame:
    """``(key, length, exact, at, window)``: the windows by which each benchmark item is found.

    These are its template windows with enough ordinary words.  An item without
    any is found by its real tokens instead, and one shorter than a window as a
    whole: by its template if that has enough ordinary words, else by its tokens.
    """
    words = lambda tokens: F.size(F.filter(tokens, lambda t: ~t.isin("#", "@", "%")))
    size = F.size("item_template")
    worded = F.filter(windows_of(F.col("item_template")), lambda w: words(F.slice("item_template", w["at"] + 1, WINDOW)) >= MIN_WORDS)
    items = evaluate_once(items.withColumns({"worded": worded, "length": F.least(size, F.lit(WINDOW))}))
    exact = (F.size("worded") == 0) & ((size >= WINDOW) | (words(F.col("item_template")) < MIN_WORDS))
    items = items.where(size >= MIN_TOKENS).withColumn("exact", exact)
    tokens = F.when(F.col("exact"), plain(F.col("item_tokens"))).otherwise(F.col("item_template"))
    whole = F.array(F.struct(F.lit(0).alias("at"), F.xxhash64(tokens).alias("window")))
    found = F.when(F.size("worded") > 0, F.col("worded")).when(size < WINDOW, whole).otherwise(windows_of(plain(F.col("item_tokens"))))
    return items.select("key", "length", "exact", F.inline(found))


def _located(docs: DataFrame, benchmark: DataFrame, id_col: str, text_col: str, item_col: str, item_text_col: str) -> DataFrame:
    """``(row, id, item, start, share)`` of the leaks, with each document's :func:`row_key`."""
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"), row_key(item_col, item_text_col).alias("key"))
    items = with_template(items.distinct()).select("key", "item", F.col("tokens").alias("item_tokens"), F.col("template").alias("item_template"))
    wanted = stored(wanted_windows(items), "benchmark-windows")
    kinds = {(WINDOW, False), *map(tuple, wanted.select("length", "exact").distinct().collect())}  # a dozen at most

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), row_key(id_col, text_col).alias("row"))
    windows = [windows_of(plain(F.col("tokens")) if exact else F.col("template"), length) for length, exact in sorted(kinds)]
    windows = with_template(rows).select("row", F.inline(F.concat(*windows)).alias("place", "window"))
    asked = sent_if_few(wanted.select("key", "at", "window"), BROADCAST_WINDOWS)
    offset = (F.col("place") - F.col("at")).alias("start")
    hits = windows.join(asked, "window").groupBy("row", "key", offset).agg(F.collect_set("at").alias("ats"))

    # areas of twice the shift overlap by half, so that offsets up to the shift apart share one
    areas = F.explode(F.array(*[F.floor(F.col("start") / MAX_SHIFT) + n for n in (0, 1)])).alias("area")
    near = hits.select("row", "key", areas, F.struct(F.size("ats").alias("n"), (-F.col("start")).alias("back"), "ats").alias("offset"))
    near = near.groupBy("row", "key", "area").agg(F.sort_array(F.collect_list("offset"), asc=False).alias("offsets"))
    sizes = wanted.groupBy("key").agg(F.count(F.lit(1)).alias("all"))
    found = F.size(F.array_distinct(F.flatten("offsets.ats")))
    likely = near.join(sizes, "key").where(found >= MIN_SHARE * F.col("all")).drop("area").distinct()
    likely = stored(likely.join(items, "key"), "likely-leaks")
    texts = rows.join(sent_if_few(stored(likely.select("row").distinct(), "likely-rows")), "row", "left_semi")
    placed = likely.join(texts, "row")
    placed = evaluate_once(placed.withColumn("doc_tokens", tokens_of(F.col("text"))).drop("text"))
    slots = F.expr(
        f"transform(offsets, o -> struct(-o.back as start, o.ats as ats, array_distinct(transform(filter("
        f"array_distinct(flatten(transform(o.ats, at -> sequence(at, at + {WINDOW - 1})))), i -> get(item_template, i) in ('#', '@', '%')),"
        " i -> struct(item_tokens[i] as ours, get(doc_tokens, i - o.back) as theirs))) as slots))"
    )
    placed = evaluate_once(placed.withColumn("offsets", slots).drop("doc_tokens", "item_tokens", "item_template"))
    # the fullest offset first, then all that fill the placeholders as those before
    placed = placed.withColumn("leak", F.expr(
        "aggregate(offsets, struct(cast(null as int) as start, cast(array() as array<int>) as ats,"
        " cast(array() as array<struct<ours:string,theirs:string>>) as slots), (sum, o) -> if("
        "size(array_union(sum.slots, o.slots)) = size(array_distinct(transform(array_union(sum.slots, o.slots), p -> p.ours))),"
        " struct(coalesce(sum.start, o.start) as start, array_union(sum.ats, o.ats) as ats, array_union(sum.slots, o.slots) as slots), sum))"
    ))
    placed = evaluate_once(placed.select("row", "id", "item", "leak.start", (F.size("leak.ats") / F.col("all")).alias("share")))
    best = F.max_by(F.struct("start", "share"), F.struct("share", -F.col("start"))).alias("best")
    leaks = placed.where(F.col("share") >= MIN_SHARE).groupBy("row", "id", "item").agg(best)
    return leaks.select("row", "id", "item", "best.start", "best.share")


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(id, item, start, share)``: benchmark items found in documents, with the first token's number and the share of windows.

    One row per document and item, for the place with the largest share (then
    the first).  Items shorter than a window must be found whole.  Null and empty
    texts match nothing, nor do items of fewer than ``MIN_TOKENS`` tokens, which
    any text may hold.  Rows that repeat id and text count once; documents and
    items that lack an id or share it are judged apart.
    """
    leaks = _located(docs, benchmark, id_col, text_col, item_col, item_text_col)
    return leaks.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "start", "share")


def drop_leaked(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, told apart as in :func:`find_leaks`."""
    leaked = _located(docs, benchmark, id_col, text_col, "item_id", "text").select("row").distinct()
    leaked = sent_if_few(stored(leaked, "leaked-rows"))
    return docs.join(leaked, row_key(id_col, text_col) == leaked["row"], "left_anti")
