"""What citations say about papers and authors.

Links count once however often they are listed; those with a missing id or from
a paper to itself don't count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.graph import settled_ranks
from quarry.plans.paper_queries import citation_links


def _paper_authors(papers: DataFrame) -> DataFrame:
    """``(arxiv_id, author)``, once for each author string of a paper."""
    return papers.select("arxiv_id", F.explode(F.array_distinct("authors")).alias("author")).where("author is not null")


def author_h_index(papers: DataFrame, citations: DataFrame) -> DataFrame:
    """Papers, citations and h-index of every author string.

    Papers are first counted by author and number of citations.  The h-index
    then is the largest value of the smaller of two numbers: some number of
    citations, and the papers that have at least as many.
    """
    cited = citation_links(citations).groupBy("arxiv_id").agg(F.count(F.lit(1)).alias("cited"))
    written = _paper_authors(papers).join(cited, "arxiv_id", "left").withColumn("cited", F.coalesce("cited", F.lit(0)))
    counts = written.groupBy("author", "cited").agg(F.count(F.lit(1)).alias("papers"))
    as_many = F.sum("papers").over(Window.partitionBy("author").orderBy(F.desc("cited")))
    return counts.withColumn("h", F.least("cited", as_many)).groupBy("author").agg(
        F.sum("papers").alias("papers"), F.sum(F.col("papers") * F.col("cited")).alias("citations"), F.max("h").alias("h_index"))


def papers_cited_together(papers: DataFrame, citations: DataFrame, k: int = 10) -> DataFrame:
    """For every paper the ``k`` papers most often cited alongside it; equal counts go to the lower id.

    Pairs come from a join, which Spark splits where one citing id has very many
    links, and are counted in one direction only.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    links = citation_links(citations).join(papers.select("arxiv_id"), "arxiv_id")
    pairs = links.toDF("a", "citing").join(links.toDF("b", "citing"), "citing").where("a < b")
    shared = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
    ways = F.inline(F.array(F.struct(F.col("a").alias("arxiv_id"), F.col("b").alias("related_id")), F.struct(F.col("b").alias("arxiv_id"), F.col("a").alias("related_id"))))
    order = Window.partitionBy("arxiv_id").orderBy(F.desc("shared"), "related_id")
    ranked = shared.select(ways, "shared").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("arxiv_id", F.col("rank").cast("int").alias("rank"), "related_id", "shared")


def author_citation_rank(papers: DataFrame, citations: DataFrame) -> DataFrame:
    """How many authors cite each author, and a rank in which citations by highly ranked authors weigh more.

    Each author shares 85 % of their rank equally among the authors they cite,
    however many papers support it.  Citing oneself doesn't count.
    """
    written = _paper_authors(papers)
    links = citation_links(citations).join(written.withColumnRenamed("author", "dst"), "arxiv_id")
    links = links.select("citing", "dst").distinct().join(written.toDF("citing", "src"), "citing")
    cites = links.where("src <> dst").select("src", "dst").distinct()
    cited_by = cites.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("cited_by"))
    authors = written.select(F.col("author").alias("id")).distinct().join(cited_by, "id", "left").withColumn("cited_by", F.coalesce("cited_by", F.lit(0)))
    return settled_ranks(authors, cites).select(F.col("id").alias("author"), "cited_by", "rank")
