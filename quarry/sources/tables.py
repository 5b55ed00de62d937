"""Reading raw input tables.

Raw transit inputs are CSV files; each data line becomes one row of text
fields plus its position (``src_file``, ``src_line``), which fixes file order.
They can be read from the original CSV files or from a Parquet copy that
already carries the positions.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import sent_if_few, stored

TRANSIT_TABLES = ("transit_lines", "stops", "line_stops", "trips", "stop_events")
PAPER_TABLES = ("paper_dumps", "paper_feed")

# Raw text columns of each transit CSV file, by header name.
TRANSIT_COLUMNS = {
    "transit_lines": ("line_name", "vehicle_type"),
    "stops": ("stop_name", "latitude", "longitude"),
    "line_stops": ("line_name", "stop_name", "sequence", "time_offset"),
    "trips": ("trip_id", "line_name", "scheduled_departure", "vehicle_id"),
    "stop_events": ("trip_id", "stop_name", "scheduled", "actual", "passengers_on", "passengers_off"),
}
MULTI_FILE_TABLES = ("trips", "stop_events")

#: Tables of up to so many bytes may be shuffled to use all cores.
SMALL_BYTES = 256 << 20


def table_version(spark: SparkSession, root: str, name: str) -> tuple:
    """Path, size and time of change of the files of ``<root>/<name>.parquet``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listStatus(path)
    return tuple(sorted((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in files))


def spread_small_table(df: DataFrame, size: int) -> DataFrame:
    """Spread a small table with fewer splits than the session has cores over all cores.

    A table stored as one row group scans as a single task, so that the per-row
    cleaning and parsing after it would run on one core.  Tables of more than
    ``SMALL_BYTES`` are returned unchanged, so no more than that is ever shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if size <= SMALL_BYTES and df.rdd.getNumPartitions() < cores else df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<root>/<name>.parquet``, spread over all cores when small."""
    size = sum(length for _, length, _ in table_version(spark, root, name))
    return spread_small_table(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"), size)


def read_raw_transit(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw transit table with ``src_file`` (null for single-file tables), ``src_line`` and text fields."""
    df = read_table(spark, root, name)
    src_file = F.col("src_file") if name in MULTI_FILE_TABLES else F.lit(None).cast("string")
    return df.select(
        src_file.alias("src_file"),
        F.col("src_line").cast("int").alias("src_line"),
        *[F.col(c).cast("string").alias(c) for c in TRANSIT_COLUMNS[name]],
    )


def csv_headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Files below ``path`` by their header line."""
    lines = spark.read.text(path).where("_metadata.file_block_start = 0")
    lines = lines.select(F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("at"))
    first = lines.groupBy("file").agg(F.min_by("value", "at").alias("header"))
    return {r.header: r.files for r in first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).collect()}


def number_rows(rows: DataFrame, first: int) -> DataFrame:
    """Replace ``_block`` and ``_row`` of a file scan by ``src_line``, counting from ``first`` in each ``src_file``.

    ``_block`` is where a row's split starts in its file and ``_row`` increases
    by one within it.  A split's first number follows from the rows of the splits
    before it, so that large files are read by many tasks.
    """
    splits = rows.groupBy("src_file", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("src_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + first - F.col("_first")
    shifts = stored(splits.select("src_file", "_block", shift.alias("_shift")), "row-numbers")
    placed = rows.join(sent_if_few(shifts), ["src_file", "_block"])  # rows stay where they are
    line = (F.col("_row") + F.col("_shift")).cast("int").alias("src_line")
    return placed.select("src_file", line, *[c for c in rows.columns if c not in ("src_file", "_block", "_row")])


#: Where a scanned row stands: its file, the start of its split, and a number that grows by one within the split.
SCANNED = ("_metadata.file_path as src_file", "_metadata.file_block_start as _block", "monotonically_increasing_id() as _row")


def csv_scan(spark: SparkSession, path: str, columns: Sequence[str], line_breaks: bool = True) -> DataFrame:
    """Rows of UTF-8 CSV files as text, each file's columns bound by its own header.

    Column order and further columns don't matter; a file that lacks one of
    ``columns`` raises a ``ValueError``.  Quoted fields may hold commas and
    quotes, and line breaks too unless ``line_breaks`` is off: then large files
    are split over tasks.  ``src_file`` is the file's path and ``src_line`` the
    data row's number plus one, as the header is line 1.  The rows are stored as
    Parquet, so that the text is parsed once.
    """
    fields = ["src_file string", "_block long", "_row long", *(f"`{c}` string" for c in columns)]
    found = spark.createDataFrame([], ", ".join(fields))
    for header, files in csv_headers(spark, path).items():
        names = [name.strip() for name in next(csv.reader([header.removeprefix("\ufeff")]))]
        if missing := [c for c in columns if c not in names]:
            raise ValueError(f"{files[0]} has no column {', '.join(missing)}")
        place = {name: f"c{at}" for at, name in enumerate(names)}
        rows = (
            spark.read.schema(", ".join(f"c{at} string" for at in range(len(names))))
            .options(header=True, enforceSchema=True, multiLine=line_breaks, escape='"')
            .csv(files)
        )
        found = found.union(rows.selectExpr(*SCANNED, *[f"{place[c]} as `{c}`" for c in columns]))
    return number_rows(stored(found, "csv-rows"), 2)


def json_scan(spark: SparkSession, path: str) -> DataFrame:
    """``(src_file, body)``: every JSON file below ``path`` as one row."""
    return spark.read.text(path, wholetext=True).selectExpr("_metadata.file_path as src_file", "value as body")


def json_lines_scan(spark: SparkSession, path: str) -> DataFrame:
    """``(src_file, src_line, payload)``: every line of the JSON Lines files below ``path``.

    Only a line feed ends a line.  Large files are split over tasks.
    """
    rows = spark.read.text(path, lineSep="\n").selectExpr(*SCANNED, "value as payload")
    return number_rows(stored(rows, "json-lines"), 1)
