"""Typed, validated transit tables from raw CSV rows.

Every load follows the same steps:

1. strip every field and turn blanks into null;
2. convert text to types and check nulls, widths and types on every row;
3. among rows that pass, keep the first row per key in file order
   (``src_file``, then ``src_line``) and skip later ones silently;
4. reject kept rows whose references have no parent in the loaded parents.

Each loader marks every row as kept or rejected in a single pass over the raw
rows.  Its outcome, once stored, gives both the loaded table and the violations
(``table_name, src_file, src_line, rule, column_name``).  Parents are loaded
tables, so loads run lines and stops first, then line stops and trips, then
stop events.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.parse import invalid, parse_decimal, parse_int32, parse_local_datetime
from quarry.functions.strings import clean
from quarry.operators.quality import (
    attach_checks,
    attach_foreign_keys,
    evaluate_once,
    explode_checks,
    first_row_wins,
    later_duplicates,
    passing,
    too_long,
)

FILE_ORDER = ("src_file", "src_line")

# Declared column widths (characters) of the transit tables.
WIDTHS = {
    "transit_lines": {"line_name": 50, "vehicle_type": 10},
    "stops": {"stop_name": 100},
    "line_stops": {"line_name": 50, "stop_name": 100},
    "trips": {"trip_id": 20, "line_name": 50, "vehicle_id": 50},
    "stop_events": {"trip_id": 20, "stop_name": 100},
}

OUTPUT_COLUMNS = {
    "transit_lines": ("line_name", "vehicle_type"),
    "stops": ("stop_name", "latitude", "longitude"),
    "line_stops": ("line_name", "sequence", "stop_name", "time_offset"),
    "trips": ("trip_id", "line_name", "scheduled_departure", "vehicle_id"),
    "stop_events": ("trip_id", "stop_name", "scheduled", "actual", "passengers_on", "passengers_off"),
}

VIOLATION_COLUMNS = ("table_name", "src_file", "src_line", "rule", "column_name")


@dataclass
class LoadResult:
    """A load's kept and rejected rows in one table, and the raw rows with their row checks.

    ``outcome`` has each row's place, typed columns, the ``faults`` it was
    rejected for, and ``rejected``.  Later rows of a key are in neither part.
    """

    name: str
    outcome: DataFrame
    checked: DataFrame

    @property
    def table(self) -> DataFrame:
        return self.outcome.where(~F.col("rejected")).select(*OUTPUT_COLUMNS[self.name])

    @property
    def violations(self) -> DataFrame:
        return explode_checks(self.outcome.where("rejected"), self.name, "faults").distinct()


def _cleaned(raw: DataFrame, columns) -> DataFrame:
    # parsing reads each cleaned value several times
    return evaluate_once(raw.select("src_file", "src_line", *[clean(F.col(c)).alias(c) for c in columns]))


def _widths(name: str):
    return [("max_length", c, too_long(c, w)) for c, w in WIDTHS[name].items()]


def _not_null(*columns):
    return [("not_null", c, F.col(c).isNull()) for c in columns]


def _finish(name: str, checked: DataFrame, typed: dict[str, str], key: Sequence[str], references) -> LoadResult:
    """Keep the first passing row per ``key`` and check its references; ``typed`` names the parsed form of columns."""
    columns = [F.col(typed.get(c, c)).alias(c) for c in OUTPUT_COLUMNS[name]]
    # rows that fail a check stand alone, as many may share a key or have none
    alone = F.when(F.size("_checks") > 0, F.struct(*FILE_ORDER)).alias("_alone")
    # References come first: rows dealt out by a large parent's key are then in place for finding the first of each key.
    referred = attach_foreign_keys(checked.select(*FILE_ORDER, "_checks", alone, *columns), references)
    annotated = first_row_wins(referred, [*key, "_alone"], FILE_ORDER)
    faults = F.when(F.size("_checks") > 0, F.col("_checks")).otherwise(F.col("_fk"))
    outcome = annotated.select(*FILE_ORDER, *OUTPUT_COLUMNS[name], faults.alias("faults"), (F.size(faults) > 0).alias("rejected"))
    return LoadResult(name, outcome, checked)


def load_transit_lines(raw: DataFrame) -> LoadResult:
    """Lines keyed by name; a name seen on an earlier file line is a duplicate_key violation."""
    c = _cleaned(raw, ("line_name", "vehicle_type"))
    rules = _not_null("line_name", "vehicle_type") + _widths("transit_lines") + [
        ("duplicate_key", "line_name", later_duplicates("line_name", FILE_ORDER)),
    ]
    checked = attach_checks(c, rules)
    return _finish("transit_lines", checked, {}, ["line_name"], [])


def load_stops(raw: DataFrame) -> LoadResult:
    """Stops keyed by name, coordinates rounded half up to six decimals; first row per name wins."""
    c = _cleaned(raw, ("stop_name", "latitude", "longitude"))
    c = c.withColumn("_lat", parse_decimal(F.col("latitude"))).withColumn("_lon", parse_decimal(F.col("longitude")))
    rules = _not_null("stop_name") + _widths("stops") + [
        ("type", "latitude", F.col("_lat").isNull()),
        ("type", "longitude", F.col("_lon").isNull()),
    ]
    checked = attach_checks(c, rules)
    return _finish("stops", checked, {"latitude": "_lat", "longitude": "_lon"}, ["stop_name"], [])


def load_line_stops(raw: DataFrame, lines: DataFrame, stops: DataFrame) -> LoadResult:
    """Route positions keyed by (line, sequence); a stop may repeat on a line; unknown parents rejected."""
    c = _cleaned(raw, ("line_name", "stop_name", "sequence", "time_offset"))
    c = c.withColumn("_seq", parse_int32(F.col("sequence"))).withColumn("_off", parse_int32(F.col("time_offset")))
    rules = _not_null("line_name", "sequence") + _widths("line_stops") + [
        ("type", "sequence", F.col("_seq").isNull()),
        ("type", "time_offset", F.col("_off").isNull()),
    ]
    checked = attach_checks(c, rules)
    refs = [("line_name", lines, "line_name"), ("stop_name", stops, "stop_name")]
    return _finish("line_stops", checked, {"sequence": "_seq", "time_offset": "_off"}, ["line_name", "sequence"], refs)


def load_trips(raw: DataFrame, lines: DataFrame) -> LoadResult:
    """Trips keyed by id; every other column may be null; first row per trip wins."""
    c = _cleaned(raw, ("trip_id", "line_name", "scheduled_departure", "vehicle_id"))
    c = c.withColumn("_dep", parse_local_datetime(F.col("scheduled_departure")))
    rules = _not_null("trip_id") + _widths("trips") + [
        ("type", "scheduled_departure", invalid(F.col("scheduled_departure"), F.col("_dep"))),
    ]
    checked = attach_checks(c, rules)
    return _finish("trips", checked, {"scheduled_departure": "_dep"}, ["trip_id"], [("line_name", lines, "line_name")])


def load_stop_events(raw: DataFrame, trips: DataFrame, stops: DataFrame) -> LoadResult:
    """Stop events keyed by (trip, stop, scheduled); corrections and repeats after the first are skipped."""
    c = _cleaned(raw, ("trip_id", "stop_name", "scheduled", "actual", "passengers_on", "passengers_off"))
    c = (
        c.withColumn("_sch", parse_local_datetime(F.col("scheduled")))
        .withColumn("_act", parse_local_datetime(F.col("actual")))
        .withColumn("_on", parse_int32(F.col("passengers_on")))
        .withColumn("_off", parse_int32(F.col("passengers_off")))
    )
    rules = _not_null("trip_id", "stop_name", "scheduled") + _widths("stop_events") + [
        ("type", "scheduled", invalid(F.col("scheduled"), F.col("_sch"))),
        ("type", "actual", invalid(F.col("actual"), F.col("_act"))),
        ("type", "passengers_on", F.col("_on").isNull()),
        ("type", "passengers_off", F.col("_off").isNull()),
    ]
    checked = attach_checks(c, rules)
    refs = [("trip_id", trips, "trip_id"), ("stop_name", stops, "stop_name")]
    typed = {"scheduled": "_sch", "actual": "_act", "passengers_on": "_on", "passengers_off": "_off"}
    return _finish("stop_events", checked, typed, ["trip_id", "stop_name", "scheduled"], refs)
