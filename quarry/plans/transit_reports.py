"""Load reports, violations, table refresh and incremental event merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parse import parse_local_datetime
from quarry.functions.strings import clean
from quarry.plans import transit_load as tl
from quarry.plans.transit_tables import load_all
from quarry.session import stored
from quarry.sources import sinks
from quarry.sources.tables import TRANSIT_TABLES


def transit_violations(results: dict[str, tl.LoadResult]) -> DataFrame:
    """Every rejected input row of the five loads, once per rule and column."""
    out = None
    for name in TRANSIT_TABLES:
        v = results[name].violations.select(*tl.VIOLATION_COLUMNS)
        out = v if out is None else out.unionByName(v)
    return out.distinct()


def transit_load_report(spark: SparkSession, raws: dict[str, DataFrame]) -> DataFrame:
    """Rows read per raw table and in total (table_name null), every repeat and invalid row counted."""
    names = spark.createDataFrame([(n,) for n in TRANSIT_TABLES], "table_name string")
    counts = None
    for name in TRANSIT_TABLES:
        c = raws[name].select(F.lit(name).alias("table_name"))
        counts = c if counts is None else counts.unionByName(c)
    per = names.join(counts.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")), "table_name", "left").select(
        "table_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows_read")
    )
    return per.rollup("table_name").agg(F.sum("rows_read").cast("bigint").alias("rows_read")).select(
        "table_name", "rows_read"
    )


def late_arrivals_report(raw_events: DataFrame) -> DataFrame:
    """Per delivery file: rows, rows for earlier service days and the largest lag in days."""
    file_date = F.to_date(F.regexp_extract("src_file", r"stop_events_([0-9]{8})", 1), "yyyyMMdd")
    sch = parse_local_datetime(clean(F.col("scheduled")))
    days = F.datediff(F.col("file_date"), F.to_date(F.col("_sch")))
    e = raw_events.select("src_file", file_date.alias("file_date"), sch.alias("_sch"))
    return e.groupBy("src_file").agg(
        F.first("file_date").alias("file_date"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(days >= 1).alias("late_rows"),
        F.max(days).cast("int").alias("max_days_late"),
    )


def refresh_transit_tables(spark: SparkSession, raws: dict[str, DataFrame], target: str) -> DataFrame:
    """Replace all five tables under ``target`` only when no input row is rejected.

    All five loads are validated before anything is written.  On success the
    tables are written parents first into a fresh version folder, which is
    then published in one step; otherwise the published version is left as
    it was.  Returns one row per table with its counts and status.
    """
    from quarry.session import checkpoint_root

    checkpoint_root(spark)
    results = load_all(raws, lambda df: df.checkpoint(eager=True))
    stats = []
    for name in TRANSIT_TABLES:
        r = results[name]
        read = raws[name].count()
        loaded = r.table.count()
        rejected = r.violations.select("src_file", "src_line").distinct().count()
        stats.append((name, read, loaded, rejected))
    ok = all(s[3] == 0 for s in stats)
    if ok:
        version, path = sinks.new_version(target)
        for name in TRANSIT_TABLES:
            results[name].table.write.mode("errorifexists").parquet(f"{path}/{name}")
        sinks.publish(spark, target, version)
    status = "replaced" if ok else "kept"
    return spark.createDataFrame(
        [(n, a, b, c, status) for n, a, b, c in stats],
        "table_name string, rows_read bigint, rows_loaded bigint, rows_rejected bigint, status string",
    )


def write_load(result: tl.LoadResult, table_path: str, quarantine_path: str) -> None:
    """Write a loaded table and its rejected rows (with rule and column)."""
    result.table.write.mode("overwrite").parquet(table_path)
    result.violations.write.mode("overwrite").parquet(quarantine_path)


EVENT_KEY = ["trip_id", "stop_name", "scheduled"]


def merge_stop_event_delivery(
    spark: SparkSession,
    table_path: str,
    quarantine_path: str,
    delivery: str,
    raw_rows: DataFrame,
    trips: DataFrame,
    stops: DataFrame,
) -> None:
    """Merge one delivery of raw event rows into the events table (insert if the key is new).

    The table and its quarantine are Parquet folders partitioned by
    ``_delivery``.  A key counts as present when the table holds it or when
    its first row was rejected for an unknown parent, exactly as in a full
    load where the first row per key is the one checked.  The delivery's own
    partition is rewritten as a whole and ignored when looking for present
    keys, so merging the same delivery again, or after an interruption,
    yields the same table.  Present keys are read only within the delivery's
    scheduled-time range, which Parquet statistics can prune.
    """
    r = tl.load_stop_events(raw_rows, trips, stops)
    typed = r.checked.select(
        "src_file", "src_line", "_checks", "trip_id", "stop_name",
        F.col("_sch").alias("scheduled"), F.col("_act").alias("actual"),
        F.col("_on").alias("passengers_on"), F.col("_off").alias("passengers_off"),
    )
    checked = stored(typed, "delivered-events")  # so that the text is parsed once
    passing = tl.passing(checked).drop("_checks")
    first_rows = tl.first_row_wins(passing, EVENT_KEY, tl.FILE_ORDER)
    bounds = passing.agg(F.min("scheduled"), F.max("scheduled")).first()
    present = None
    for path in (table_path, quarantine_path + "_keys"):
        present_rows = sinks.read_parquet_or_none(spark, path)
        if present_rows is None:
            continue
        prior = present_rows.where(F.col("_delivery") != delivery)
        if bounds[0] is not None:
            prior = prior.where(F.col("scheduled").between(bounds[0], bounds[1]))
        keys = prior.select(*EVENT_KEY)
        present = keys if present is None else present.unionByName(keys)
    fresh = first_rows if present is None else first_rows.join(present, EVENT_KEY, "left_anti")
    from quarry.operators.quality import attach_foreign_keys

    annotated = attach_foreign_keys(fresh, [("trip_id", trips, "trip_id"), ("stop_name", stops, "stop_name")])
    annotated = stored(annotated.withColumn("_delivery", F.lit(delivery)), "merged-events")
    rows = annotated.where(F.size("_fk") == 0).select(*tl.OUTPUT_COLUMNS["stop_events"], "_delivery")
    fk_keys = annotated.where(F.size("_fk") > 0).select(*EVENT_KEY, "_delivery")
    rejected = (
        tl.explode_checks(checked, "stop_events")
        .unionByName(tl.explode_checks(annotated, "stop_events", "_fk"))
        .distinct()
        .withColumn("_delivery", F.lit(delivery))
    )
    opts = {"partitionOverwriteMode": "dynamic"}
    rows.write.mode("overwrite").options(**opts).partitionBy("_delivery").parquet(table_path)
    fk_keys.write.mode("overwrite").options(**opts).partitionBy("_delivery").parquet(quarantine_path + "_keys")
    rejected.write.mode("overwrite").options(**opts).partitionBy("_delivery").parquet(quarantine_path)


def read_events_table(spark: SparkSession, table_path: str) -> DataFrame:
    rows = sinks.read_parquet_or_none(spark, table_path)
    if rows is None:
        return spark.createDataFrame([], "trip_id string, stop_name string, scheduled timestamp_ntz, "
                                         "actual timestamp_ntz, passengers_on int, passengers_off int")
    return rows.select(*tl.OUTPUT_COLUMNS["stop_events"])
