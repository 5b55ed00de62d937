"""Paper lookups and reports over the loaded paper table and its postings.

Lookups filter the narrow postings first (category, author or keyword with the
sort key ``published#arxiv_id``), cut them to the requested rows and only then
join the wide paper rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.strings import clean
from quarry.functions.text import tokens
from quarry.operators.quality import evaluate_once
from quarry.plans.papers_load import PAPER_COLUMNS, category_index, keyword_index, author_index, sort_key
from quarry.session import sent_if_few, stored


def project_paper(papers: DataFrame) -> DataFrame:
    """The seven paper fields, lists never null."""
    empty = F.array().cast("array<string>")
    return papers.select(
        "arxiv_id",
        "title",
        F.coalesce("authors", empty).alias("authors"),
        "published",
        F.coalesce("categories", empty).alias("categories"),
        "abstract",
        F.coalesce("keywords", empty).alias("keywords"),
    )


def _check_limit(limit: int) -> None:
    if limit < 1:
        raise ValueError("limit must be at least 1")


def _with_papers(postings: DataFrame, papers: DataFrame, descending: bool) -> DataFrame:
    joined = postings.select("arxiv_id", "sort_key").join(project_paper(papers), "arxiv_id")
    order = F.col("sort_key").desc() if descending else F.col("sort_key").asc()
    return joined.orderBy(order).select(*PAPER_COLUMNS)


def recent_in_category(papers: DataFrame, category: str, limit: int = 20, postings: DataFrame | None = None) -> DataFrame:
    """Newest ``limit`` papers of a category; equal times go to the higher id."""
    _check_limit(limit)
    idx = postings if postings is not None else category_index(papers)
    top = idx.where(F.col("category") == category).orderBy(F.col("sort_key").desc()).limit(limit)
    return _with_papers(top, papers, True)


def recent_in_category_page(papers: DataFrame, category: str, page_size: int = 20, page: int = 1,
                            postings: DataFrame | None = None) -> DataFrame:
    """Page ``page`` of a category's papers, newest first, with the rank of each paper."""
    if page_size < 1 or page < 1:
        raise ValueError("page_size and page must be at least 1")
    idx = postings if postings is not None else category_index(papers)
    skip = (page - 1) * page_size
    cut = idx.where(F.col("category") == category).orderBy(F.col("sort_key").desc()).offset(skip).limit(page_size)
    w = Window.orderBy(F.col("sort_key").desc())
    ranked = cut.select("arxiv_id", "sort_key", (F.row_number().over(w) + skip).cast("bigint").alias("rank"))
    joined = ranked.join(project_paper(papers), "arxiv_id")
    return joined.orderBy("rank").select(*PAPER_COLUMNS, "rank")


def papers_by_author(papers: DataFrame, author: str, postings: DataFrame | None = None) -> DataFrame:
    """Every paper listing the author exactly, newest first."""
    idx = postings if postings is not None else author_index(papers)
    return _with_papers(idx.where(F.col("author") == author), papers, True)


def get_paper_by_id(papers: DataFrame, arxiv_id: str) -> DataFrame:
    """Zero or one paper."""
    return project_paper(papers.where(F.col("arxiv_id") == arxiv_id))


def papers_in_date_range(papers: DataFrame, category: str, start: str, end: str,
                         postings: DataFrame | None = None) -> DataFrame:
    """Papers of a category whose sort key lies between the day bounds (inclusive), oldest first.

    Bounds compare as text: ``start + 'T00:00:00Z'`` to ``end + 'T23:59:59Z#zzzzzz'``,
    which is exact for ``YYYY-MM-DDTHH:MM:SSZ`` publication times.
    """
    if start > end:
        raise ValueError("start must not be after end")
    lo, hi = f"{start}T00:00:00Z", f"{end}T23:59:59Z#zzzzzz"
    idx = postings if postings is not None else category_index(papers)
    hits = idx.where((F.col("category") == category) & F.col("sort_key").between(lo, hi))
    return _with_papers(hits, papers, False)


def papers_by_keyword(papers: DataFrame, word: str, limit: int = 20, postings: DataFrame | None = None) -> DataFrame:
    """Newest ``limit`` papers having the lowercased word among their top keywords."""
    _check_limit(limit)
    idx = postings if postings is not None else keyword_index(papers)
    top = idx.where(F.col("keyword") == word.lower()).orderBy(F.col("sort_key").desc()).limit(limit)
    return _with_papers(top, papers, True)


def author_paper_counts(papers: DataFrame) -> DataFrame:
    """Distinct papers per author string, most first."""
    return (
        author_index(papers)
        .groupBy("author")
        .agg(F.count_distinct("arxiv_id").alias("papers"))
        .orderBy(F.desc("papers"), F.asc("author"))
    )


def publication_month():
    return F.when(F.col("published").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.substring("published", 1, 7))


def category_monthly_counts(papers: DataFrame) -> DataFrame:
    """Distinct papers per category and publication month (null month when undated)."""
    p = papers.select("arxiv_id", publication_month().alias("month"), F.explode(F.array_distinct("categories")).alias("category"))
    return p.groupBy("category", "month").agg(F.count_distinct("arxiv_id").alias("papers"))


def keyword_trends_by_month(papers: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` keywords per publication month by number of papers; ties to the lower word."""
    p = papers.select("arxiv_id", publication_month().alias("month"), F.explode(F.array_distinct("keywords")).alias("keyword"))
    counts = p.where(F.col("month").isNotNull()).groupBy("month", "keyword").agg(F.count(F.lit(1)).alias("papers"))
    w = Window.partitionBy("month").orderBy(F.desc("papers"), F.asc("keyword"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("month", "rank", "keyword", "papers")
    )


def unordered_pairs(df: DataFrame, group: str, items: str, a: str, b: str) -> DataFrame:
    """Every pair (x < y) of distinct elements of each row's ``items`` array.

    Each element first gets a row with the elements behind it, so no self-join
    shuffles the rows and no row holds all pairs of a long list.
    """
    distinct = df.select(group, F.array_sort(F.array_distinct(F.filter(items, lambda x: x.isNotNull()))).alias("_xs"))
    firsts = distinct.select(group, "_xs", F.posexplode("_xs").alias("_i", a))
    behind = F.slice("_xs", F.col("_i") + 2, F.size("_xs"))
    return firsts.select(group, a, F.explode(behind).alias(b))


def coauthor_pairs(papers: DataFrame) -> DataFrame:
    """Pairs of distinct author strings sharing papers, with the number of shared papers."""
    pairs = unordered_pairs(papers, "arxiv_id", "authors", "author_a", "author_b")
    return pairs.groupBy("author_a", "author_b").agg(F.count(F.lit(1)).alias("papers"))


def author_collaboration_growth(papers: DataFrame) -> DataFrame:
    """New and total co-authors by author and publication month.

    A co-author is new in the month of the first paper that the two share.
    Months in which an author has papers but no new co-author are kept.
    """
    dated = papers.select("authors", publication_month().alias("month")).where(F.col("month").isNotNull())
    # months of dated papers sort like the papers, so the first shared month is that of the first shared paper
    pairs = unordered_pairs(dated, "month", "authors", "a", "b").groupBy("a", "b").agg(F.min("month").alias("month"))
    new = pairs.select("month", F.explode(F.array("a", "b")).alias("author"), F.lit(1).alias("new"))
    active = dated.select("month", F.explode("authors").alias("author"), F.lit(0).alias("new")).where(F.col("author").isNotNull())
    months = active.union(new.select(active.columns)).groupBy("author", "month").agg(F.sum("new").alias("new_coauthors"))
    so_far = Window.partitionBy("author").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select("author", "month", "new_coauthors", F.sum("new_coauthors").over(so_far).alias("total_coauthors"))


def category_cross_listing(papers: DataFrame) -> DataFrame:
    """Pairs of categories that papers list together, with the share of each one's papers."""
    pairs = unordered_pairs(papers, "arxiv_id", "categories", "category_a", "category_b")
    pairs = pairs.groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("papers"))
    sizes = papers.select(F.explode(F.array_distinct("categories")).alias("category")).groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    both = pairs.join(sizes.toDF("category_a", "_a"), "category_a").join(sizes.toDF("category_b", "_b"), "category_b")
    return both.select("category_a", "category_b", "papers", (F.col("papers") / F.col("_a")).alias("share_a"), (F.col("papers") / F.col("_b")).alias("share_b"))


def citation_links(citations: DataFrame) -> DataFrame:
    """``(arxiv_id, citing)``: distinct links to a paper from another one."""
    links = citations.select(clean("cited_id").alias("arxiv_id"), clean("citing_id").alias("citing"))
    return links.where("citing <> arxiv_id").distinct()


def most_cited_papers(papers: DataFrame, citations: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` papers that most others cite; equal counts go to the lower id.

    A link counts once however often it is listed.  Links with a missing id,
    from a paper to itself, or to a paper that isn't loaded don't count.
    """
    _check_limit(k)
    counts = citation_links(citations).groupBy("arxiv_id").agg(F.count(F.lit(1)).alias("citations"))
    top = papers.select("arxiv_id", "title", "published").join(counts, "arxiv_id").orderBy(F.desc("citations"), "arxiv_id").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("citations"), "arxiv_id"))  # over k rows
    return top.select(rank.cast("int").alias("rank"), "arxiv_id", "title", "published", "citations")


def all_lookups(papers: DataFrame, categories: DataFrame, authors: DataFrame, keywords: DataFrame, limit: int = 20) -> DataFrame:
    """``(kind, value, rank, arxiv_id, title, published)``: each value's papers, newest first.

    Categories and keywords keep ``limit`` papers, which Spark cuts before the
    shuffle as well; authors keep all.
    """
    _check_limit(limit)
    kinds = {"category": categories, "author": authors, "keyword": keywords}
    order = Window.partitionBy("value").orderBy(F.desc("sort_key"), F.desc("arxiv_id"))
    ranked = []
    for kind, postings in kinds.items():
        rows = postings.where(F.col(kind).isNotNull()).select(F.col(kind).alias("value"), "arxiv_id", "sort_key")
        rows = rows.withColumn("rank", F.row_number().over(order))
        rows = rows if kind == "author" else rows.where(F.col("rank") <= limit)
        ranked.append(rows.select(F.lit(kind).alias("kind"), "value", F.col("rank").cast("long").alias("rank"), "arxiv_id"))
    found = ranked[0].union(ranked[1]).union(ranked[2])
    return found.join(papers.select("arxiv_id", "title", "published"), "arxiv_id").select("kind", "value", "rank", "arxiv_id", "title", "published")


def keyword_cooccurrence(papers: DataFrame, min_papers: int = 2) -> DataFrame:
    """Pairs of keywords found together in at least ``min_papers`` papers."""
    pairs = unordered_pairs(papers, "arxiv_id", "keywords", "keyword_a", "keyword_b")
    return (
        pairs.groupBy("keyword_a", "keyword_b")
        .agg(F.count(F.lit(1)).alias("papers"))
        .where(F.col("papers") >= min_papers)
    )


def full_text_search(papers: DataFrame, word: str) -> DataFrame:
    """Papers whose title or abstract has the word as a token, with its occurrences; newest first."""
    w = word.lower()
    toks = F.concat(tokens(F.col("title")), tokens(F.col("abstract")))
    hits = papers.select("arxiv_id", "published", F.size(F.filter(toks, lambda t: t == w)).cast("bigint").alias("occurrences"))
    return (
        hits.where(F.col("occurrences") > 0)
        .withColumn("_sk", F.concat(F.col("published"), F.lit("#"), F.col("arxiv_id")))
        .orderBy(F.col("_sk").desc())
        .drop("_sk")
    )


def newest_title(papers: DataFrame) -> str:
    """The title of the newest paper whose title has a token; empty if there is none."""
    worded = papers.where(F.size(tokens(F.col("title"))) > 0)
    found = worded.agg(F.max_by("title", F.concat("published", F.lit("#"), "arxiv_id"))).first()[0]
    return found or ""


def relevance_search(papers: DataFrame, query: str) -> DataFrame:
    """Papers with any of the query's words in title or abstract, the best match first (BM25).

    Rare words weigh more, and words in short texts.  Texts are tokenized once,
    into a stored table of a few numbers per paper.
    """
    terms = papers.sparkSession.range(1).select(F.array_sort(F.array_distinct(tokens(F.lit(query))))).first()[0]
    if not terms:
        return papers.select("arxiv_id", F.lit(0).cast("long").alias("matched_terms"), F.lit(0.0).alias("score")).limit(0)
    toks = F.concat(tokens(F.col("title")), tokens(F.col("abstract")))
    texts = evaluate_once(papers.select("arxiv_id", toks.alias("toks")))
    found = F.transform(F.array(*map(F.lit, terms)), lambda term: F.size(F.filter("toks", lambda t: t == term)))
    texts = stored(texts.select("arxiv_id", F.size("toks").alias("len"), found.alias("found")), "query-words")
    having = [F.count_if(F.col("found")[at] > 0) for at in range(len(terms))]
    n_papers, mean, *having = texts.agg(F.count(F.lit(1)), F.avg("len"), *having).first()
    weights = F.array(*[F.lit(math.log1p((n_papers - n + 0.5) / (n + 0.5))) for n in having])
    long = 1.2 * (0.25 + 0.75 * F.col("len") / F.lit(mean))
    parts = F.zip_with("found", weights, lambda f, weight: weight * 2.2 * f / (f + long))
    matched = F.size(F.filter("found", lambda f: f > 0)).cast("long")
    scored = texts.select("arxiv_id", matched.alias("matched_terms"), F.aggregate(parts, F.lit(0.0), lambda a, b: a + b).alias("score"))
    return scored.where("matched_terms > 0").orderBy(F.desc("score"), "arxiv_id")


def similar_papers(papers: DataFrame, arxiv_id: str, k: int = 10, postings: DataFrame | None = None) -> DataFrame:
    """The ``k`` papers with the highest keyword-set Jaccard similarity to one paper.

    Candidates come from the keyword postings of the target's (at most ``k``
    keyword) words, so only papers sharing a keyword are ever compared.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    idx = postings if postings is not None else keyword_index(papers)
    target = papers.where(F.col("arxiv_id") == arxiv_id).select(F.array_distinct("keywords").alias("_kw"))
    words = target.select(F.explode("_kw").alias("keyword"), F.size("_kw").alias("_na"))
    shared = (
        idx.join(F.broadcast(words), "keyword")
        .where(F.col("arxiv_id") != arxiv_id)
        .groupBy("arxiv_id", "_na")
        .agg(F.count(F.lit(1)).alias("_shared"))
    )
    sizes = papers.select("arxiv_id", F.size(F.array_distinct("keywords")).alias("_nb"))
    sim = shared.join(sizes, "arxiv_id").select(
        "arxiv_id", (F.col("_shared") / (F.col("_na") + F.col("_nb") - F.col("_shared"))).alias("similarity")
    )
    w = Window.orderBy(F.desc("similarity"), F.asc("arxiv_id"))
    top = sim.where(F.col("similarity") > 0).orderBy(F.desc("similarity"), F.asc("arxiv_id")).limit(k)
    return top.select("arxiv_id", F.row_number().over(w).cast("int").alias("rank"), "similarity").orderBy("rank")


def approx_distinct_authors_by_category(papers: DataFrame, lg_k: int = 14) -> DataFrame:
    """Papers per category (exact) and distinct authors (HLL sketch, exact in practice for small sets)."""
    per = papers.select("arxiv_id", "authors", F.explode(F.array_distinct("categories")).alias("category"))
    authors = per.select("category", F.explode("authors").alias("author"))
    a = authors.groupBy("category").agg(F.hll_sketch_estimate(F.hll_sketch_agg("author", lg_k)).alias("authors"))
    p = per.groupBy("category").agg(F.count(F.lit(1)).alias("papers"))
    return p.join(a, "category", "left").select(
        "category", "papers", F.coalesce("authors", F.lit(0)).cast("bigint").alias("authors")
    )


def _with_signatures(sets: DataFrame, threshold: float) -> DataFrame:
    """Rows ``(signature, rep, n, low, high)``, of which sets with a Jaccard index of ``threshold`` share a signature.

    Such sets differ in few tokens.  When tokens are dealt by hash into one part
    more than that, at least one part is equal in both.  The number of parts
    depends on a level of similar sizes; each set takes part in its own level and
    in the next one.  ``low`` and ``high`` tell whether an even or odd number of
    tokens falls on each of 128 places, so two sets differ there in no more places
    than tokens.
    """
    step = math.log(1 / threshold) or 1.0
    level = F.floor(F.log(F.size("toks").cast("double")) / step + 1e-9)
    hashes = evaluate_once(sets.select("rep", F.size("toks").alias("n"), level.alias("level"), F.transform("toks", lambda t: F.xxhash64(t)).alias("hashes")))

    def odd(word: int) -> Column:
        return F.expr(f"aggregate(filter(hashes, h -> (h & 64) = {64 * word}), 0L, (odd, h) -> odd ^ shiftleft(1L, cast(h & 63 as int)))")

    levels = hashes.select("rep", "n", "hashes", odd(0).alias("low"), odd(1).alias("high"), F.explode(F.array("level", F.col("level") + 1)).alias("level"))
    differing = 2 * (1 - threshold) / (1 + threshold) * F.exp((F.col("level") + 1) * F.lit(step))
    parts = evaluate_once(levels.withColumn("parts", F.floor(differing + 1e-6) + 1))
    signatures = F.expr("transform(sequence(1L, parts), part -> xxhash64(level, part, aggregate("
                        "filter(hashes, h -> pmod(shiftright(h, 7), parts) = part - 1), 0L, (all, h) -> all ^ h)))")
    return parts.select(F.explode(signatures).alias("signature"), "rep", "n", "low", "high")


def near_duplicate_abstracts(papers: DataFrame, threshold: float = 0.9, min_tokens: int = 5) -> DataFrame:
    """Pairs of papers whose abstract token sets have Jaccard index >= ``threshold``.

    An exact similarity join.  Token sets are first collapsed to distinct sets
    (copies share one representative).  Only sets that have a whole part of their
    tokens in common meet, however common the single tokens are, and only those
    that may be similar enough are compared.  Pairs of papers with identical sets
    are expanded from the representatives.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    sets = papers.select("arxiv_id", F.array_sort(F.array_distinct(tokens(F.col("abstract")))).alias("toks")).where(
        F.size("toks") >= min_tokens
    )
    joined = F.array_join("toks", " ")
    set_id = F.concat_ws(":", F.xxhash64(joined).cast("string"), F.hash(joined).cast("string"), F.size("toks").cast("string"))
    sets = sets.withColumn("set_id", set_id)
    reps = sets.groupBy("set_id").agg(F.first("toks").alias("toks")).withColumn("rep", F.monotonically_increasing_id())
    reps = stored(reps, "token-sets")
    a, b = (_with_signatures(reps, threshold).alias(side) for side in "ab")
    places = F.bit_count(F.col("a.low").bitwiseXOR(F.col("b.low"))) + F.bit_count(F.col("a.high").bitwiseXOR(F.col("b.high")))
    may_be_similar = (
        (F.col("a.rep") < F.col("b.rep"))
        & (F.least("a.n", "b.n") >= F.lit(threshold) * F.greatest("a.n", "b.n") - 1e-9)
        & (places <= (F.col("a.n") + F.col("b.n")) * F.lit((1 - threshold) / (1 + threshold)) + 1e-6)
    )
    cands = a.join(b, F.col("a.signature") == F.col("b.signature")).where(may_be_similar)
    cands = stored(cands.select(F.col("a.rep").alias("ra"), F.col("b.rep").alias("rb")).distinct(), "similar-sets")
    named = stored(cands.select(F.explode(F.array("ra", "rb")).alias("rep")).distinct(), "named-sets")
    named = reps.join(sent_if_few(named), "rep", "left_semi")
    ra = named.select(F.col("rep").alias("ra"), F.col("set_id").alias("sa"), F.col("toks").alias("ta"))
    rb = named.select(F.col("rep").alias("rb"), F.col("set_id").alias("sb"), F.col("toks").alias("tb"))
    inter = F.size(F.array_intersect("ta", "tb"))
    scored = cands.join(ra, "ra").join(rb, "rb").select(
        "sa", "sb", (inter / (F.size("ta") + F.size("tb") - inter)).alias("similarity")
    ).where(F.col("similarity") >= threshold - 1e-12)
    members = sets.select("set_id", "arxiv_id")
    cross_sets = (
        scored.join(members.select(F.col("set_id").alias("sa"), F.col("arxiv_id").alias("x")), "sa")
        .join(members.select(F.col("set_id").alias("sb"), F.col("arxiv_id").alias("y")), "sb")
        .select("x", "y", "similarity")
    )
    same_set = (
        members.select("set_id", F.col("arxiv_id").alias("x"))
        .join(members.select("set_id", F.col("arxiv_id").alias("y")), "set_id")
        .where(F.col("x") < F.col("y"))
        .select("x", "y", F.lit(1.0).alias("similarity"))
    )
    both = cross_sets.unionByName(same_set).where(F.col("x") != F.col("y"))
    return both.select(
        F.least("x", "y").alias("arxiv_a"), F.greatest("x", "y").alias("arxiv_b"), "similarity"
    ).dropDuplicates(["arxiv_a", "arxiv_b"])
