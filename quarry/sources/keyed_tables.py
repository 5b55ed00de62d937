"""Tables of keyed rows whose updates rewrite only what they touch.

A table is split into parts by a hash of its first key column.  Each version
holds a list of parts and the folders of their files; parts that an update
leaves alone keep the folders of earlier versions.  A version becomes visible
when its root publishes it (see ``quarry.sources.sinks``), so readers never see a
half-written update.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.session import sent_if_few, stored
from quarry.sources import sinks

#: Parts of a new table. More parts mean that a small update rewrites less.
PARTS = 128
#: Keys named by an update are sent to all tasks up to this number.
BROADCAST_KEYS = 500_000
LISTING = "parts int, fields string, folders map<int,string>"


def _listing(spark: SparkSession, root: str, table: str):
    """The published version's number of parts, schema and part folders, or None."""
    version = sinks.current_version(spark, root)
    return spark.read.schema(LISTING).parquet(f"{version}/{table}/listing").first() if version else None


def _rows(spark: SparkSession, root: str, fields: StructType, folders: Sequence[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], fields)
    return spark.read.schema(fields).parquet(*[f"{root.rstrip('/')}/{folder}" for folder in folders])


def read_keyed(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The published rows of a keyed table, or None when there is no version yet."""
    listing = _listing(spark, root, table)
    return _rows(spark, root, StructType.fromJson(json.loads(listing.fields)), sorted(listing.folders.values())) if listing else None


def _same(left: str, right: str, columns: Sequence[str]) -> Column:
    return reduce(Column.__and__, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns])


def write_keyed(spark: SparkSession, root: str, version: str, table: str, keys: Sequence[str], written: DataFrame,
                removed: DataFrame | None = None, parts: int = PARTS) -> list[int]:
    """Add an updated keyed table to the unpublished folder of ``version`` and return the parts that changed.

    ``written`` holds whole rows with distinct keys, which replace rows with the
    same keys; rows with the keys in ``removed`` go, unless they are written as
    well.  Null keys are equal to each other.  Parts whose rows would stay the
    same are not written, so a repeated update changes none.
    """
    root = root.rstrip("/")
    listing = _listing(spark, root, table)
    parts, folders = (listing.parts, dict(listing.folders)) if listing else (parts, {})
    part = F.pmod(F.xxhash64(keys[0]), F.lit(parts)).cast("int").alias("part")
    fields = written.schema
    changes = written.select(part, F.lit(False).alias("gone"), *keys, F.struct(*fields.names).alias("row"))
    if removed is not None:
        gone = removed.select(*keys).distinct().select(part, F.lit(True).alias("gone"), *keys).alias("x")
        gone = gone.join(written.select(*keys).alias("y"), _same("x", "y", keys), "left_anti")
        changes = changes.unionByName(gone, allowMissingColumns=True)
    changes = stored(changes, "keyed-changes")

    # a part number per row of the listing, so this list is as short as the table has parts
    named = [r.part for r in changes.select("part").distinct().collect()]
    old = [folders[p] for p in named if p in folders]
    before = _rows(spark, root, fields, old).select(part, *keys, F.struct(*fields.names).alias("row"))
    rows = changes.where(~F.col("gone"))
    if not old:
        differing = rows.select("part")
    else:
        # few removed keys go to the stored rows, which then need no shuffle
        gone = sent_if_few(changes.where("gone").select("part", *keys), BROADCAST_KEYS)
        differing = before.alias("old").join(gone.alias("new"), _same("new", "old", ["part", *keys]), "left_semi").select("part")
        if not rows.isEmpty():
            pairs = rows.alias("new").join(before.alias("old"), _same("new", "old", ["part", *keys]), "left")
            differing = differing.union(pairs.where(~F.col("new.row").eqNullSafe(F.col("old.row"))).select("new.part"))
    touched = sorted(r.part for r in differing.distinct().collect())
    if touched:
        here = F.col("part").isin(touched)
        rows = rows.where(here).select("part", "row")
        if old:
            named_keys = sent_if_few(changes.where(here).select("part", *keys), BROADCAST_KEYS)
            kept = before.where(here).alias("old").join(named_keys.alias("new"), _same("new", "old", ["part", *keys]), "left_anti")
            rows = kept.select("part", "row").unionByName(rows)
        new = f"{version}/{table}/rows"
        # large parts become several files of even size
        rows.select("part", "row.*").hint("rebalance", "part").write.option("compression", "zstd").partitionBy("part").parquet(f"{root}/{new}")
        filled = {r.part for r in spark.read.schema("part int").parquet(f"{root}/{new}").distinct().collect()}
        folders = {p: f for p, f in folders.items() if p not in touched} | {p: f"{new}/part={p}" for p in filled}
    spark.createDataFrame([(parts, fields.json(), folders)], LISTING).coalesce(1).write.parquet(f"{root}/{version}/{table}/listing")
    return touched


def update_keyed(spark: SparkSession, root: str, table: str, keys: Sequence[str], written: DataFrame,
                 removed: DataFrame | None = None, parts: int = PARTS) -> DataFrame:
    """Write an update, publish it if it changes anything, and return the table's rows."""
    version, _ = sinks.new_version(root)
    changed = write_keyed(spark, root, version, table, keys, written, removed, parts)
    if changed or sinks.current_version(spark, root) is None:
        sinks.publish(spark, root, version)
    return read_keyed(spark, root, table)
