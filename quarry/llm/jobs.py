"""Corpus jobs over the tables of one folder: ``documents``, ``pages``, ``embeddings`` and ``benchmark``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontaminate, language_id, language_model, near_duplicates, packing, phrases, substring_dedup, token_counts, unit_dedup, url_filter, vector_clusters, vector_search
from quarry.sources.tables import read_table

#: Hosts and path prefixes that are always allowed or blocked.
URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(id_col: str, folds: int, fold: int):
    """Whether a row belongs to one of ``folds`` parts, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten rows with the highest inner product for every hundredth vector."""
    vectors = table(spark, folder, "embeddings")
    return vector_search.top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out from learning."""
    docs = table(spark, folder, "documents").withColumn("held_out", in_fold("doc_id", 5, 0))
    prototypes = language_id.learn_prototypes(docs.where(~F.col("held_out")))
    return language_id.identify(docs.select("doc_id", "held_out", "text"), prototypes).drop("text")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces in sequences of 2048."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, and where to cut those of more than 512 tokens."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the URL models."""
    return url_filter.filter_urls(table(spark, folder, "pages"), URL_RULES)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with lines and sentences that an earlier document has cut out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return unit_dedup.drop_repeated_units(docs).withColumn("n_removed", F.size("removed"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that each document belongs to, edited copies included."""
    return near_duplicates.duplicate_classes(table(spark, folder, "documents"), near_duplicates.EDITED_COPIES)


def document_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; a seventh of them is held out from learning."""
    docs = table(spark, folder, "documents").withColumn("held_out", in_fold("doc_id", 7, 2))
    return language_model.score_texts(docs, "held_out")


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What removing strings of 400 bytes that occur again leaves of every document; ``text`` shows a cut character as U+FFFD."""
    cut = substring_dedup.drop_repeated_strings(table(spark, folder, "documents"))
    return cut.select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def vector_clusters_of_table(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector, after ten rounds with eight centroids."""
    return vector_clusters.cluster_vectors(table(spark, folder, "embeddings"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    return phrases.collocations(table(spark, folder, "documents"))
