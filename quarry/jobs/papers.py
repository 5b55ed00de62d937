"""Paper jobs over a folder holding ``paper_dumps`` and ``paper_feed``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.graph import connected_components, pagerank
from quarry.plans import citations as pc
from quarry.plans import paper_queries as pq
from quarry.plans import papers_load as pl
from quarry.plans.paper_tables import loaded_papers
from quarry.session import scratch_path, stored
from quarry.sources import sinks
from quarry.sources.keyed_tables import read_keyed, update_keyed, write_keyed
from quarry.sources.tables import json_lines_scan, json_scan, read_table

log = logging.getLogger(__name__)

DEFAULT_CATEGORY = "ml.core"
DEFAULT_AUTHOR = "Quillan Ardevo"
ITEM_KEY = ("pk", "sk")


def normalize_papers(spark: SparkSession, root: str) -> DataFrame:
    return loaded_papers(spark, root).records


def paper_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected inputs, as stored by the load."""
    return loaded_papers(spark, root).quarantine


def load_papers(spark: SparkSession, root: str) -> DataFrame:
    """The stored paper table; rejected inputs are stored as well, and both counts are logged."""
    tables = loaded_papers(spark, root)
    log.info("%d papers loaded, %d inputs rejected", tables.papers.count(), tables.quarantine.count())
    return tables.papers


def load_paper_files(spark: SparkSession, documents: str, lines: str, target: str | None = None) -> DataFrame:
    """Load papers from a folder of JSON files and one of JSON Lines files.

    The last record of an id wins, in the order of the files' paths: JSON files
    first, then JSON Lines files.  Papers and rejected documents, lines and
    records become one new version under ``target``; their numbers are logged.
    """
    target = target or scratch_path(spark, "paper-files")
    sent = F.lit(None).cast("timestamp_ntz").alias("received_at")  # files carry no time of arrival
    dumps = json_scan(spark, documents).select(F.col("src_file").alias("file_name"), sent, "body")
    feed = json_lines_scan(spark, lines).select(F.col("src_file").alias("file_name"), F.col("src_line").alias("feed_seq"), sent, "payload")
    units = stored(pl.classify(pl.raw_units(dumps, feed)), "paper-units")
    version, path = sinks.new_version(target)
    pl.load_papers(units.where("reason is null")).write.parquet(f"{path}/papers")
    units.where("reason is not null").select(*pl.QUARANTINE_COLUMNS).write.parquet(f"{path}/quarantine")
    sinks.publish(spark, target, version)
    papers, rejected = (sinks.read_current(spark, target, name) for name in ("papers", "quarantine"))
    log.info("%d papers loaded, %d inputs rejected", papers.count(), rejected.count())
    return papers


def top_keywords(spark: SparkSession, root: str) -> DataFrame:
    return loaded_papers(spark, root).papers.select("arxiv_id", "keywords")


def category_index(spark: SparkSession, root: str) -> DataFrame:
    return loaded_papers(spark, root).category_index


def author_index(spark: SparkSession, root: str) -> DataFrame:
    return loaded_papers(spark, root).author_index


def keyword_index(spark: SparkSession, root: str) -> DataFrame:
    return loaded_papers(spark, root).keyword_index


def denormalized_items(spark: SparkSession, root: str) -> DataFrame:
    return pl.denormalized_items(loaded_papers(spark, root).records)


def denormalization_stats(spark: SparkSession, root: str) -> DataFrame:
    return pl.denormalization_stats(loaded_papers(spark, root).records)


def upsert_items(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write every record's items over the item table published under ``target`` (none: a new one).

    Only parts of the table that change are rewritten, as a new version that
    readers see once it is complete.  A repeated run writes nothing.
    """
    target = target or scratch_path(spark, "item-table")
    items = pl.last_items(loaded_papers(spark, root).records)
    return update_keyed(spark, target, "items", ITEM_KEY, items)


def remove_stale_items(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Remove what older versions of reloaded papers left in the item table, and return the removed keys.

    Without a ``target`` the item table is written first.  The old version stays
    readable until the new one is complete, and a second run removes nothing.
    """
    if target is None:
        target = scratch_path(spark, "item-table")
        upsert_items(spark, root, target)
    items = read_keyed(spark, target, "items")
    stale = stored(pl.stale_items(items, loaded_papers(spark, root).papers), "stale-items")
    update_keyed(spark, target, "items", ITEM_KEY, items.limit(0), removed=stale)
    return stale


def paper_reload_history(spark: SparkSession, root: str) -> DataFrame:
    return pl.paper_reload_history(loaded_papers(spark, root).records)


def recent_in_category(spark: SparkSession, root: str, category: str = DEFAULT_CATEGORY, limit: int = 20) -> DataFrame:
    t = loaded_papers(spark, root)
    return pq.recent_in_category(t.papers, category, limit, postings=t.category_index)


def recent_in_category_page(spark: SparkSession, root: str, category: str = DEFAULT_CATEGORY,
                            page_size: int = 20, page: int = 1) -> DataFrame:
    t = loaded_papers(spark, root)
    return pq.recent_in_category_page(t.papers, category, page_size, page, postings=t.category_index)


def papers_by_author(spark: SparkSession, root: str, author: str = DEFAULT_AUTHOR) -> DataFrame:
    t = loaded_papers(spark, root)
    return pq.papers_by_author(t.papers, author, postings=t.author_index)


def get_paper_by_id(spark: SparkSession, root: str, arxiv_id: str | None = None) -> DataFrame:
    papers = loaded_papers(spark, root).papers
    if arxiv_id is None:
        first = papers.agg({"arxiv_id": "min"}).first()[0]
        arxiv_id = first if first is not None else ""
    return pq.get_paper_by_id(papers, arxiv_id)


def papers_in_date_range(spark: SparkSession, root: str, category: str = DEFAULT_CATEGORY,
                         start: str = "2024-01-01", end: str = "2024-03-31") -> DataFrame:
    t = loaded_papers(spark, root)
    return pq.papers_in_date_range(t.papers, category, start, end, postings=t.category_index)


def papers_by_keyword(spark: SparkSession, root: str, word: str = "jaltherlo", limit: int = 20) -> DataFrame:
    t = loaded_papers(spark, root)
    return pq.papers_by_keyword(t.papers, word, limit, postings=t.keyword_index)


def author_paper_counts(spark: SparkSession, root: str) -> DataFrame:
    return pq.author_paper_counts(loaded_papers(spark, root).papers)


def category_monthly_counts(spark: SparkSession, root: str) -> DataFrame:
    return pq.category_monthly_counts(loaded_papers(spark, root).papers)


def keyword_trends_by_month(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return pq.keyword_trends_by_month(loaded_papers(spark, root).papers, k)


def author_collaboration_growth(spark: SparkSession, root: str) -> DataFrame:
    return pq.author_collaboration_growth(loaded_papers(spark, root).papers)


def coauthor_pairs(spark: SparkSession, root: str) -> DataFrame:
    return pq.coauthor_pairs(loaded_papers(spark, root).papers)


def keyword_cooccurrence(spark: SparkSession, root: str, min_papers: int = 2) -> DataFrame:
    return pq.keyword_cooccurrence(loaded_papers(spark, root).papers, min_papers)


def full_text_search(spark: SparkSession, root: str, word: str = "torostcy") -> DataFrame:
    return pq.full_text_search(loaded_papers(spark, root).papers, word)


def similar_papers(spark: SparkSession, root: str, arxiv_id: str | None = None, k: int = 10) -> DataFrame:
    papers = loaded_papers(spark, root).papers
    if arxiv_id is None:
        first = papers.agg({"arxiv_id": "min"}).first()[0]
        arxiv_id = first if first is not None else ""
    return pq.similar_papers(papers, arxiv_id, k)


def near_duplicate_abstracts(spark: SparkSession, root: str) -> DataFrame:
    return pq.near_duplicate_abstracts(loaded_papers(spark, root).papers)


def approx_distinct_authors_by_category(spark: SparkSession, root: str) -> DataFrame:
    return pq.approx_distinct_authors_by_category(loaded_papers(spark, root).papers)


def category_cross_listing(spark: SparkSession, root: str) -> DataFrame:
    return pq.category_cross_listing(loaded_papers(spark, root).papers)


def most_cited_papers(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return pq.most_cited_papers(loaded_papers(spark, root).papers, read_table(spark, root, "paper_citations"), k)


def author_h_index(spark: SparkSession, root: str) -> DataFrame:
    return pc.author_h_index(loaded_papers(spark, root).papers, read_table(spark, root, "paper_citations"))


def papers_cited_together(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return pc.papers_cited_together(loaded_papers(spark, root).papers, read_table(spark, root, "paper_citations"), k)


def author_citation_rank(spark: SparkSession, root: str) -> DataFrame:
    return pc.author_citation_rank(loaded_papers(spark, root).papers, read_table(spark, root, "paper_citations"))


def relevance_search(spark: SparkSession, root: str, query: str | None = None) -> DataFrame:
    """Papers that match a text, the best first; by default the title of the newest paper."""
    papers = loaded_papers(spark, root).papers
    return pq.relevance_search(papers, pq.newest_title(papers) if query is None else query)


def publish_paper_lookups(spark: SparkSession, root: str, limit: int = 20, target: str | None = None) -> DataFrame:
    """Answers to the category, author and keyword lookups of every value, stored for serving under ``target``."""
    t = loaded_papers(spark, root)
    answers = pq.all_lookups(t.papers, t.category_index, t.author_index, t.keyword_index, limit)
    target = target or scratch_path(spark, "paper-lookups")
    version, path = sinks.new_version(target)
    answers.repartitionByRange("kind", "value", "rank").sortWithinPartitions("kind", "value", "rank").write.parquet(f"{path}/answers")
    sinks.publish(spark, target, version)
    return sinks.read_current(spark, target, "answers")


def _author_graph(spark: SparkSession, root: str):
    papers = loaded_papers(spark, root).papers
    vertices = pl.author_index(papers).select(pl.F.col("author").alias("id")).distinct()
    edges = pq.coauthor_pairs(papers).select(pl.F.col("author_a").alias("src"), pl.F.col("author_b").alias("dst"))
    return vertices, edges


def author_components(spark: SparkSession, root: str) -> DataFrame:
    vertices, edges = _author_graph(spark, root)
    cc = connected_components(vertices, edges)
    return cc.select(pl.F.col("id").alias("author"), "component", "component_size")


def author_rank(spark: SparkSession, root: str) -> DataFrame:
    vertices, edges = _author_graph(spark, root)
    return pagerank(vertices, edges).select(pl.F.col("id").alias("author"), "degree", "rank")


def export_paper_results(spark: SparkSession, root: str, query_type: str = "recent_in_category",
                         out_path: str | None = None, **params) -> DataFrame:
    """Run one lookup and write it as a JSON document; returns (query_type, parameters, count)."""
    from quarry.plans.exports import export_paper_results as export

    defaults = {
        "recent_in_category": {"category": DEFAULT_CATEGORY},
        "papers_by_author": {"author": DEFAULT_AUTHOR},
        "papers_in_date_range": {"category": DEFAULT_CATEGORY, "start": "2024-01-01", "end": "2024-03-31"},
        "papers_by_keyword": {"word": "jaltherlo"},
        "get_paper_by_id": {"arxiv_id": ""},
    }
    args = {**defaults.get(query_type, {}), **params}
    papers = loaded_papers(spark, root).papers
    return export(spark, papers, out_path or scratch_path(spark, "paper-result"), query_type, **args)


def load_paper_items(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Whole paper load into a versioned folder; returns the denormalization counts.

    Writes papers, quarantine, the three posting tables and the item table
    (upserted over the previously published items) into a new version, then
    publishes it in one step.  Rerunning on the same input gives the same
    tables and counts.
    """
    target = target or scratch_path(spark, "paper-tables")
    tables = loaded_papers(spark, root)
    version, path = sinks.new_version(target)
    tables.papers.write.option("compression", "zstd").parquet(f"{path}/papers")
    tables.quarantine.write.option("compression", "zstd").parquet(f"{path}/quarantine")
    pl.sorted_by_value(pl.category_index(tables.papers)).write.option("compression", "zstd").parquet(f"{path}/category_index")
    pl.sorted_by_value(pl.author_index(tables.papers)).write.option("compression", "zstd").parquet(f"{path}/author_index")
    pl.sorted_by_value(pl.keyword_index(tables.papers)).write.option("compression", "zstd").parquet(f"{path}/keyword_index")
    write_keyed(spark, target, version, "items", ITEM_KEY, pl.last_items(tables.records))
    sinks.publish(spark, target, version)
    return pl.denormalization_stats(tables.records)


def category_classifier(spark: SparkSession, root: str) -> DataFrame:
    from quarry.plans.models import category_classifier as train_and_score

    return train_and_score(loaded_papers(spark, root).papers)


def topic_clusters(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    from quarry.plans.models import topic_clusters as cluster

    return cluster(loaded_papers(spark, root).papers, k)
