"""The five transit loads, each run when it is first asked for.

Queries read the tables as loaded: cleaned, typed, first row per key, rejected
rows excluded.  A load needs its parents only, so a question about stops never
reads stop events.  Loaded tables are stored as Parquet in the shared scratch
folder, where later queries prune columns and push filters; they are loaded
again when the input files change.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import transit_load as tl
from quarry.session import stored
from quarry.sources.tables import TRANSIT_TABLES, read_raw_transit, table_version

#: Each table's load and the tables it checks references against.
LOADS = {
    "transit_lines": (tl.load_transit_lines, ()),
    "stops": (tl.load_stops, ()),
    "line_stops": (tl.load_line_stops, ("transit_lines", "stops")),
    "trips": (tl.load_trips, ("transit_lines",)),
    "stop_events": (tl.load_stop_events, ("trips", "stops")),
}
#: Columns by which single rows of large tables are looked up.
LOOKUP_KEYS = {"trips": "trip_id", "stop_events": "trip_id"}
_CACHE: dict[tuple, tl.LoadResult] = {}
_LOCK = threading.RLock()


def load_all(raws: dict[str, DataFrame], materialize: Callable[[DataFrame], DataFrame] | None = None) -> dict[str, tl.LoadResult]:
    """Run the five loads, parents first.  ``materialize`` stores each load's outcome."""
    keep = materialize or (lambda df: df)

    def done(result: tl.LoadResult) -> tl.LoadResult:
        result.outcome = keep(result.outcome)
        return result

    lines = done(tl.load_transit_lines(raws["transit_lines"]))
    stops = done(tl.load_stops(raws["stops"]))
    line_stops = done(tl.load_line_stops(raws["line_stops"], lines.table, stops.table))
    trips = done(tl.load_trips(raws["trips"], lines.table))
    events = done(tl.load_stop_events(raws["stop_events"], trips.table, stops.table))
    return {r.name: r for r in (lines, stops, line_stops, trips, events)}


def raw_transit(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_raw_transit(spark, root, name) for name in TRANSIT_TABLES}


class LoadedTransit(Mapping):
    """Load results of an input folder by table name, each computed once per session and input."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _version(self, name: str) -> tuple:
        own = table_version(self.spark, self.root, name)
        return (name, own, *(self._version(parent) for parent in LOADS[name][1]))

    def __getitem__(self, name: str) -> tl.LoadResult:
        load, parents = LOADS[name]
        key = (self.spark.sparkContext.applicationId, self._version(name))
        with _LOCK:
            if key not in _CACHE:
                result = load(read_raw_transit(self.spark, self.root, name), *(self[parent].table for parent in parents))
                result.outcome = stored(result.outcome, name, key=LOOKUP_KEYS.get(name), split_by="rejected")
                _CACHE[key] = result
            return _CACHE[key]

    def __iter__(self) -> Iterator[str]:
        return iter(LOADS)

    def __len__(self) -> int:
        return len(LOADS)


class _Tables(Mapping):
    """The tables of load results."""

    def __init__(self, results: LoadedTransit):
        self.results = results

    def __getitem__(self, name: str) -> DataFrame:
        return self.results[name].table

    def __iter__(self) -> Iterator[str]:
        return iter(self.results)

    def __len__(self) -> int:
        return len(self.results)


def loaded_transit(spark: SparkSession, root: str) -> Mapping[str, tl.LoadResult]:
    """Load results for an input folder, by raw table name."""
    return LoadedTransit(spark, root)


def loaded_tables(spark: SparkSession, root: str) -> Mapping[str, DataFrame]:
    """Just the loaded DataFrames, by raw table name."""
    return _Tables(LoadedTransit(spark, root))
