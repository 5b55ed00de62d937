"""Loaded paper tables for an input folder, each stored when it is first asked for.

``loaded_papers`` normalizes dumps and feed, keeps the last record per id and
stores the results as Parquet.  Postings are stored sorted by value, so that a
lookup reads only the files and row groups that may hold its value.  Changed
input files are loaded again.
"""

from __future__ import annotations

import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import papers_load as pl
from quarry.session import stored
from quarry.sources.tables import PAPER_TABLES, read_table, table_version


class PaperTables:
    """Valid records, papers, postings and rejected inputs of one folder."""

    def __init__(self, dumps: DataFrame, feed: DataFrame):
        self.dumps, self.feed = dumps, feed

    @cached_property
    def records(self) -> DataFrame:
        return stored(pl.normalize_papers(self.dumps, self.feed), "paper-records")

    @cached_property
    def quarantine(self) -> DataFrame:
        return stored(pl.paper_quarantine(self.dumps, self.feed), "paper-quarantine")

    @cached_property
    def papers(self) -> DataFrame:
        return stored(pl.load_papers(self.records), "papers", key="arxiv_id")

    @cached_property
    def category_index(self) -> DataFrame:
        return stored(pl.sorted_by_value(pl.category_index(self.papers)), "category-index")

    @cached_property
    def author_index(self) -> DataFrame:
        return stored(pl.sorted_by_value(pl.author_index(self.papers)), "author-index")

    @cached_property
    def keyword_index(self) -> DataFrame:
        return stored(pl.sorted_by_value(pl.keyword_index(self.papers)), "keyword-index")


_CACHE: dict[tuple, PaperTables] = {}
_LOCK = threading.Lock()


def raw_papers(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "paper_dumps"), read_table(spark, root, "paper_feed")


def loaded_papers(spark: SparkSession, root: str) -> PaperTables:
    key = (spark.sparkContext.applicationId, *(table_version(spark, root, name) for name in PAPER_TABLES))
    with _LOCK:
        if key not in _CACHE:
            _CACHE[key] = PaperTables(*raw_papers(spark, root))
        return _CACHE[key]
