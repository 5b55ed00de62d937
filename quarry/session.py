"""Session helpers: a sensible local session and the shared scratch area.

Iterative jobs cut their lineage with ``DataFrame.checkpoint()`` and sinks
write intermediate tables into the folder named by ``spark.checkpoint.dir``.
On a cluster that setting must name shared storage; it is read from the
session and only filled in here when nothing set it (local runs and tests).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def local_session(app_name: str = "quarry", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, AQE on, UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the session's checkpoint directory, else ``spark.checkpoint.dir``;
    when neither is set, a folder under the SQL warehouse is registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        configured = warehouse.rstrip("/") + "/_quarry_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint root (not yet created)."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str, key: str | None = None, split_by: str | None = None) -> DataFrame:
    """``df`` written to a new Parquet table in the shared scratch folder and read back.

    This cuts the lineage like a checkpoint, computes each row once, and keeps
    column pruning and filter pushdown for what reads it.  Files are sorted by
    ``key`` and carry Bloom filters for it, so that looking up one value reads a
    small part of few files.  Rows are kept in a folder for each value of
    ``split_by``.
    """
    path = scratch_path(df.sparkSession, label)
    order = [c for c in (split_by, key) if c]
    writer = (df.sortWithinPartitions(*order) if order else df).write.option("compression", "zstd")
    if key:
        writer = writer.option(f"parquet.bloom.filter.enabled#{key}", "true").option("parquet.bloom.filter.adaptive.enabled", "true")
    (writer.partitionBy(split_by) if split_by else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Keys of rows to find are sent to all tasks up to this number, so that a large table need not be shuffled for them.
BROADCAST_KEYS = 2_000_000


def sent_if_few(keys: DataFrame, most: int = BROADCAST_KEYS) -> DataFrame:
    """Stored ``keys``, marked for a broadcast if there are few; with more, Spark joins by shuffling."""
    return F.broadcast(keys) if keys.count() <= most else keys


def is_local_path(path: str) -> bool:
    return path.startswith("file:") or "://" not in path


def local_os_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def ensure_dir(path: str) -> None:
    if is_local_path(path):
        os.makedirs(local_os_path(path), exist_ok=True)
