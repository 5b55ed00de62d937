"""Streaming paper upserts and category counts over feed delivery files.

The landing folder receives Parquet files of raw feed rows
(``feed_seq, received_at, batch_id, payload``), one file per delivery batch,
in delivery order.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.times import hour_start
from quarry.plans import papers_load as pl
from quarry.session import stored
from quarry.sources import sinks
from quarry.streaming import state

FEED_SCHEMA = "feed_seq long, received_at timestamp_ntz, batch_id string, payload string"


def feed_stream(spark: SparkSession, landing: str, batch_bytes: int = state.BATCH_BYTES) -> DataFrame:
    """Raw feed rows, about ``batch_bytes`` of delivery files per micro-batch, oldest file first."""
    return spark.readStream.schema(FEED_SCHEMA).option("maxBytesPerTrigger", batch_bytes).parquet(landing)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    q = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _feed_units(batch: DataFrame) -> DataFrame:
    empty_dumps = batch.sparkSession.createDataFrame([], "file_name string, received_at timestamp_ntz, body string")
    return pl.classify(pl.raw_units(empty_dumps, batch))


def stream_paper_upserts(spark: SparkSession, landing: str, out_dir: str, k: int = 10,
                         batch_bytes: int = state.BATCH_BYTES) -> DataFrame:
    """Keep a paper table where a feed record replaces its paper only when (received_at, feed_seq) is greater.

    Each batch writes a complete new table version ``batch-<id>`` from the
    previous batch's version and publishes it; rejected records go to the
    quarantine.  A replayed batch rebuilds the same version.  Returns the
    published table.
    """
    table_root, quarantine = f"{out_dir}/papers", f"{out_dir}/quarantine"

    def version_name(batch_id: int) -> str:
        return f"batch-{batch_id:010d}"

    def handle(batch: DataFrame, batch_id: int) -> None:
        units = stored(_feed_units(batch), "feed-units")
        state.write_batch(units.where(F.col("reason").isNotNull()).select(*pl.QUARANTINE_COLUMNS), quarantine, batch_id)
        records = units.where(F.col("reason").isNull()).withColumn("_order", F.struct("received_at", "position"))
        newest = records.groupBy("arxiv_id").agg(F.max_by(F.struct(*records.columns), F.col("_order")).alias("r")).select("r.*")
        previous = None
        for prior in range(batch_id - 1, -1, -1):
            try:
                previous = spark.read.parquet(f"{table_root}/{version_name(prior)}")
                break
            except Exception as exc:
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
        cols = [*pl.PAPER_COLUMNS, "_order"]
        if previous is None:
            winners = newest
            merged_old = None
        else:
            both = newest.select("arxiv_id", F.col("_order").alias("_new")).join(
                previous.select("arxiv_id", F.col("_order").alias("_old")), "arxiv_id", "inner"
            )
            losers = both.where(F.col("_new") <= F.col("_old")).select("arxiv_id")
            winners = newest.join(losers, "arxiv_id", "left_anti")
            merged_old = previous.join(winners.select("arxiv_id"), "arxiv_id", "left_anti").select(*cols)
        fresh = pl.with_keywords(winners, k).select(*cols)
        table = fresh if merged_old is None else merged_old.unionByName(fresh)
        table.write.mode("overwrite").parquet(f"{table_root}/{version_name(batch_id)}")
        sinks.publish(spark, table_root, version_name(batch_id))

    _run(feed_stream(spark, landing, batch_bytes), handle, f"{out_dir}/_checkpoint")
    current = sinks.current_version(spark, table_root)
    if current is None:
        return spark.createDataFrame([], "arxiv_id string, title string, authors array<string>, published string, "
                                         "categories array<string>, abstract string, keywords array<string>")
    return spark.read.parquet(current).select(*pl.PAPER_COLUMNS)


def stream_category_counts(spark: SparkSession, landing: str, out_dir: str, delay_hours: float = 1,
                           batch_bytes: int = state.BATCH_BYTES) -> DataFrame:
    """Valid feed records per category in hourly windows of received_at, with a late cutoff.

    A record is dropped when its received_at is earlier than the largest
    received_at of all earlier deliveries (``batch_id``) minus the delay, however
    many deliveries a micro-batch reads.  Windows are emitted
    once the cutoff passes their end; the return value is the final count over
    the whole stream.
    """
    marks, partials, emitted = (f"{out_dir}/{n}" for n in ("marks", "partials", "emitted"))
    delay = timedelta(hours=delay_hours)
    hour = timedelta(hours=1)
    cache: dict[int, object] = {}

    def prior_mark(batch_id: int):
        if batch_id - 1 in cache:
            return cache[batch_id - 1]
        return state.read_before(spark, marks, batch_id, "mark timestamp_ntz").agg(F.max("mark")).first()[0]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        before = prior_mark(batch_id)
        deliveries = batch.groupBy("batch_id").agg(F.min("feed_seq").alias("first"), F.max("received_at").alias("newest"))
        newest = [(r.batch_id, r.newest) for r in sorted(deliveries.collect(), key=lambda r: r.first)]
        cutoffs, now = state.cutoffs(newest, before, delay)
        limits = F.broadcast(spark.createDataFrame(cutoffs, "batch_id string, _cutoff timestamp_ntz"))
        kept = batch.join(limits, "batch_id").where(F.col("_cutoff").isNull() | (F.col("received_at") >= F.col("_cutoff")))
        units = _feed_units(kept).where(F.col("reason").isNull())
        counts = (
            units.select(hour_start(F.col("received_at")).alias("window_start"),
                         F.explode(F.array_distinct("categories")).alias("category"))
            .groupBy("category", "window_start").agg(F.count(F.lit(1)).alias("records"))
        )
        state.write_batch(counts, partials, batch_id)
        state.write_batch(spark.createDataFrame([(now,)], "mark timestamp_ntz"), marks, batch_id)
        cache[batch_id] = now
        if now is not None:
            closing = state.read_all(spark, partials, "category string, window_start timestamp_ntz, records long")
            closing = closing.where(F.col("window_start") <= F.lit(now - delay - hour))
            if before is not None:
                closing = closing.where(F.col("window_start") > F.lit(before - delay - hour))
            closed = closing.groupBy("category", "window_start").agg(F.sum("records").alias("records"))
            state.write_batch(closed, emitted, batch_id)
        batch.unpersist()

    _run(feed_stream(spark, landing, batch_bytes), handle, f"{out_dir}/_checkpoint")
    return (
        state.read_all(spark, partials, "category string, window_start timestamp_ntz, records long")
        .groupBy("category", "window_start").agg(F.sum("records").cast("bigint").alias("records"))
    )
