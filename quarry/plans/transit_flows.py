"""How vehicles and riders move: speeds between stops, flows between stops, and changes between lines.

Each function takes loaded DataFrames and returns a lazy DataFrame.  All
work along the time line of a trip or a stop, so their rows grow with the events
and never with pairs of events.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.times import epoch_micros, seconds_between


def _events_with_line(trips: DataFrame, events: DataFrame) -> DataFrame:
    return events.join(trips.where(F.col("line_name").isNotNull()).select("trip_id", "line_name"), "trip_id")


def _distance_at(at: Column, before: Column, after: Column) -> Column:
    """Distance at a time, linear between the readings before and after it; null without both."""
    share = seconds_between(before["read_at"], at) / seconds_between(before["read_at"], after["read_at"])
    between = before["distance_m"] + (after["distance_m"] - before["distance_m"]) * share
    return F.when(before["read_at"] == at, before["distance_m"]).otherwise(between)


def stop_to_stop_speeds(trips: DataFrame, events: DataFrame, readings: DataFrame) -> DataFrame:
    """Runs, distance, duration and speed between neighbouring observed stops, by line.

    Readings and events of a trip lie on one time line, where running maxima and
    minima give every event the nearest reading before and after it.  Readings
    with a missing or non-finite field don't count, and of readings at the same
    time that with the lowest id does.
    """
    finite = F.abs("distance_m") < float("inf")
    usable = readings.where(finite & F.col("reading_id").isNotNull() & F.col("trip_id").isNotNull() & F.col("read_at").isNotNull())
    read = F.struct("read_at", (-F.col("reading_id")).alias("newest_first"), "distance_m")
    seen = _events_with_line(trips, events.where(F.col("actual").isNotNull()))
    event = F.struct("line_name", "scheduled", "stop_name", "actual")
    line = usable.select("trip_id", F.col("read_at").alias("at"), read.alias("reading")).unionByName(
        seen.select("trip_id", F.col("actual").alias("at"), event.alias("event")), allowMissingColumns=True)

    trip = Window.partitionBy("trip_id")
    before = F.max("reading").over(trip.orderBy("at"))  # rows at the same time are included
    oldest_first = F.struct("reading.read_at", (-F.col("reading.newest_first")).alias("id"), "reading.distance_m")
    after = F.min(F.when(F.col("reading").isNotNull(), oldest_first)).over(trip.orderBy(F.desc("at")))
    placed = line.select("trip_id", "event", before.alias("before"), after.alias("after")).where(F.col("event").isNotNull())
    placed = placed.select("trip_id", "event.*", _distance_at(F.col("event.actual"), F.col("before"), F.col("after")).alias("m"))

    stop = F.struct("stop_name", "actual", "m")
    runs = placed.withColumn("last", F.lag(stop).over(trip.orderBy("scheduled", "stop_name")))
    runs = runs.where((F.col("last.m").isNotNull()) & F.col("m").isNotNull() & (F.col("actual") > F.col("last.actual")))
    found = runs.groupBy("line_name", F.col("last.stop_name").alias("from_stop"), F.col("stop_name").alias("to_stop")).agg(
        F.count(F.lit(1)).alias("runs"), F.sum(F.col("m") - F.col("last.m")).alias("distance_m"),
        F.sum(seconds_between(F.col("last.actual"), F.col("actual"))).alias("duration_s"))
    return found.withColumn("speed_kmh", 3.6 * F.col("distance_m") / F.col("duration_s"))


def _ride(lines: np.ndarray, calls: np.ndarray, names: int, stop: np.ndarray, on: np.ndarray, off: np.ndarray) -> Iterator:
    """Riders by line, from and to stop, one step of all trips after the other.

    Trips come with the most calls first, and their calls lie one after another
    in ``stop``, ``on`` and ``off``.  At each step riders leave in proportion to
    those aboard from each earlier stop, then others board.
    """
    start = np.concatenate([[0], np.cumsum(calls)[:-1]])
    aboard, boarded_at = np.zeros((len(calls), 0)), np.zeros((len(calls), 0), np.int64)
    for step in range(calls.max(initial=0)):
        going = np.searchsorted(-calls, -step, "left")  # trips with more calls than that
        here = start[:going] + step
        aboard, boarded_at = aboard[:going], boarded_at[:going]
        total = aboard.sum(axis=1)
        share = np.divide(np.minimum(off[here], total), total, out=np.zeros(going), where=total > 0)[:, None]
        pair = (lines[:going, None] * names + boarded_at) * names + stop[here][:, None]
        found, at = np.unique(pair, return_inverse=True)
        yield found, np.bincount(at.ravel(), (aboard * share).ravel(), len(found))
        aboard = np.hstack([aboard * (1 - share), on[here][:, None]])
        boarded_at = np.hstack([boarded_at, stop[here][:, None]])


def _flows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``line_name, from_stop, to_stop, riders`` of trips with their ``stops`` in order, added up by batch."""
    for batch in batches:
        trips = pa.table({"line_name": batch["line_name"], "stops": batch["stops"], "calls": pc.list_value_length(batch["stops"])})
        trips = trips.sort_by([("calls", "descending")]).combine_chunks()
        lines = trips["line_name"].combine_chunks().dictionary_encode()
        rows = trips["stops"].combine_chunks().flatten()
        stops = rows.field("stop_name").dictionary_encode()
        on, off = (rows.field(c).to_numpy(zero_copy_only=False).astype(float) for c in ("passengers_on", "passengers_off"))
        names = len(stops.dictionary)
        calls = trips["calls"].to_numpy().astype(np.int64)
        for pair, riders in _ride(lines.indices.to_numpy().astype(np.int64), calls, names, stops.indices.to_numpy().astype(np.int64), on, off):
            yield pa.record_batch({
                "line_name": lines.dictionary.take(pa.array(pair // names**2)), "from_stop": stops.dictionary.take(pa.array(pair // names % names)),
                "to_stop": stops.dictionary.take(pa.array(pair % names)), "riders": pa.array(riders, pa.float64())})


def line_od_flows(trips: DataFrame, events: DataFrame) -> DataFrame:
    """Estimated riders between each pair of stops of a line, from boardings and alightings alone.

    Every trip is followed from stop to stop with the riders aboard by the stop
    where they boarded.  Alightings beyond the riders aboard are ignored, so that
    no more leave than boarded.
    """
    on, off = (F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)).alias(c) for c in ("passengers_on", "passengers_off"))
    calls = events.groupBy("trip_id").agg(F.array_sort(F.collect_list(F.struct("scheduled", "stop_name", on, off))).alias("stops"))
    rides = _events_with_line(trips, calls).select("line_name", "stops")
    flows = rides.mapInArrow(_flows, "line_name string, from_stop string, to_stop string, riders double")
    return flows.groupBy("line_name", "from_stop", "to_stop").agg(F.round(F.sum("riders"), 6).alias("passengers"))


def _stop_times(trips: DataFrame, events: DataFrame, most: int, block: int) -> DataFrame:
    """Observed events by stop and time block, each block with the events of up to ``most`` before it.

    ``at`` counts microseconds.  Rows that are only there for later events have ``now`` false.
    """
    seen = _events_with_line(trips, events.where(F.col("actual").isNotNull() & F.col("stop_name").isNotNull()))
    seen = seen.withColumn("at", epoch_micros(F.col("actual")))
    own = F.floor(F.col("at") / block)
    blocks = F.explode(F.array_distinct(F.array(own, F.floor((F.col("at") + most) / block))))
    return seen.withColumn("block", blocks).withColumn("now", F.col("block") == own)


def _lines_before(rows: pa.Table, least: int, most: int) -> tuple[list[str], np.ndarray, pa.Table, Iterator]:
    """Names of a block's lines, each current row's line, the current rows, and what was there before them.

    The last gives, line by line in the order of names, the line's rows in the
    order of time, and for every current row which of them are ``least`` to
    ``most`` earlier, as the first one's place and that after the last.
    """
    rows = rows.sort_by("at")
    codes = rows["line_name"].combine_chunks().dictionary_encode()
    found = codes.dictionary.to_pylist()
    names = sorted(found)
    line = np.array([names.index(name) for name in found])[codes.indices.to_numpy()]
    now = rows["now"].to_numpy()
    current = rows.filter(rows["now"])
    at = current["at"].to_numpy()

    def before() -> Iterator:
        for code in range(len(names)):
            own = rows.filter(pa.array(line == code))
            times = own["at"].to_numpy()
            yield code, own, np.searchsorted(times, at - most, "left"), np.searchsorted(times, at - least, "right")

    return names, line[now], current, before()


def _running(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def line_pair_transfer_volume(trips: DataFrame, events: DataFrame, line_stops: DataFrame, min_wait_s: float = 60,
                              max_wait_s: float = 600, block_s: float = 86_400) -> DataFrame:
    """Boardings by the line that the riders most likely arrived on, ``min_wait_s`` to ``max_wait_s`` earlier.

    For each event with boardings, the alightings of every other line that was
    at the stop lately are the difference of two running totals, read at both
    ends of the wait window.  So events meet lines, not each other's events.
    Events are shuffled once, to their stop's block of ``block_s``, which keeps
    busy stops apart.
    """
    if not 0 <= min_wait_s <= max_wait_s or max_wait_s <= 0:
        raise ValueError("need 0 <= min_wait <= max_wait and max_wait > 0")
    least, most, block = (int(s * 1_000_000) for s in (min_wait_s, max_wait_s, max(block_s, max_wait_s)))
    served = line_stops.where(F.col("stop_name").isNotNull()).groupBy("stop_name").agg(F.count_distinct("line_name").alias("_lines"))
    shared = events.where("passengers_on > 0 or passengers_off > 0").join(served.where("_lines > 1"), "stop_name", "left_semi")
    on, off = (F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)).alias(c) for c in ("passengers_on", "passengers_off"))
    times = _stop_times(trips, shared, most, block).select("stop_name", "block", "line_name", "at", "now", on, off)

    def attribute(rows: pa.Table) -> pa.Table:
        names, line, current, before = _lines_before(rows, least, most)
        boarded = current["passengers_on"].to_numpy().astype(np.int64)
        most_riders, source = np.zeros(len(line), np.int64), np.full(len(line), -1)
        for code, own, first, end in before:
            total = _running(own["passengers_off"].to_numpy())
            riders = np.where(line == code, 0, total[np.maximum(first, end)] - total[first])
            source[riders > most_riders] = code  # equal numbers stay with the lower name
            most_riders = np.maximum(riders, most_riders)
        known = (source >= 0) & (boarded > 0)
        return pa.table({"from_line": pa.array([names[c] for c in source[known]], pa.string()),
                         "to_line": pa.array([names[c] for c in line[known]], pa.string()), "passengers": boarded[known]}).group_by(
            ["from_line", "to_line"]).aggregate([("passengers", "sum"), ("passengers", "count")]).rename_columns(
            ["from_line", "to_line", "boardings", "boarding_events"])

    found = times.groupBy("stop_name", "block").applyInArrow(attribute, "from_line string, to_line string, boardings long, boarding_events long")
    return found.groupBy("from_line", "to_line").agg(*[F.sum(c).alias(c) for c in ("boardings", "boarding_events")])


def transfer_opportunities(trips: DataFrame, events: DataFrame, min_wait_s: float = 60, max_wait_s: float = 600,
                           block_s: float = 86_400) -> DataFrame:
    """Arrivals on one line followed, at the same stop, by an event of another line within the wait window.

    Pairs are counted, not formed: an event reads from each other line's running
    totals how many of its events were in the window, and when.
    """
    if max_wait_s <= 0 or min_wait_s > max_wait_s:
        raise ValueError("need 0 < max_wait and min_wait <= max_wait")
    least, most, block = (int(s * 1_000_000) for s in (max(min_wait_s, 0), max_wait_s, max(block_s, max_wait_s)))
    times = _stop_times(trips, events, most, block).select("stop_name", "block", "line_name", "at", "now")

    def count(key: tuple, rows: pa.Table) -> pa.Table:
        names, line, current, before = _lines_before(rows, least, most)
        start = rows["at"].to_numpy().min()  # small numbers, so that sums of times stay exact
        at, pairs = current["at"].to_numpy() - start, []
        for code, own, first, end in before:
            total = _running(own["at"].to_numpy() - start)
            end = np.maximum(first, end)
            transfers = np.zeros(len(names), np.int64)
            np.add.at(transfers, line, end - first)
            waited = np.bincount(line, ((end - first) * at - (total[end] - total[first])) / 1e6, len(names))
            pairs += [(names[code], names[to], transfers[to], waited[to]) for to in np.flatnonzero(transfers) if to != code]
        from_line, to_line, transfers, waited = zip(*pairs) if pairs else ((), (), (), ())
        return pa.table({"stop_name": pa.array([key[0].as_py()] * len(pairs), pa.string()), "from_line": pa.array(from_line, pa.string()),
                         "to_line": pa.array(to_line, pa.string()), "transfers": pa.array(transfers, pa.int64()),
                         "waited": pa.array(waited, pa.float64())})

    found = times.groupBy("stop_name", "block").applyInArrow(
        count, "stop_name string, from_line string, to_line string, transfers long, waited double")
    return found.groupBy("stop_name", "from_line", "to_line").agg(
        F.sum("transfers").alias("transfers"), (F.sum("waited") / F.sum("transfers")).alias("mean_wait_s"))
