"""Speeds, flows and changes of line against plain Python over made-up trips."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pyarrow as pa
import pytest

from quarry.jobs import transit as jt
from quarry.plans import transit_flows as tf

TRIPS = "trip_id string, line_name string"
EVENTS = "trip_id string, stop_name string, scheduled timestamp_ntz, actual timestamp_ntz, passengers_on int, passengers_off int"
READINGS = "reading_id long, trip_id string, read_at timestamp_ntz, distance_m double"
START = datetime(2025, 1, 6, 23, 40)


@pytest.fixture(scope="module")
def made_up():
    """Trips on four lines around midnight, with repeated times, unobserved stops and odd readings."""
    rng = random.Random(11)
    trips = [(f"T{i}", rng.choice(["Route 1", "Route 2", "Rail", "rail", None])) for i in range(60)]
    events, readings = [], []
    for trip, _ in trips:
        for at, stop in enumerate(rng.sample("ABCDE", 4) + ["A"]):
            planned = START + timedelta(minutes=5 * at + rng.randint(0, 25), seconds=at)
            seen = None if rng.random() < 0.15 else planned + timedelta(seconds=30 * rng.randint(-4, 12))
            events.append((trip, stop, planned, seen, rng.randint(-1, 9), rng.randint(-1, 9)))
        for _ in range(rng.randint(0, 6)):
            distance = rng.choice([None, float("nan"), float("inf"), *[float(rng.randint(0, 9_000)) for _ in range(9)]])
            readings.append((len(readings), trip, START + timedelta(seconds=30 * rng.randint(0, 90)), distance))
    readings += [(-5, *readings[0][1:3], 77.0), (9_999, None, START, 1.0), (9_998, "T0", None, 1.0)]
    return trips, events, readings


def by_trip(trips, events, observed):
    line, out = dict(trips), defaultdict(list)
    for e in events:
        if line.get(e[0]) is not None and (e[3] is not None or not observed):
            out[e[0]].append(e)
    return [(line[t], sorted(own, key=lambda e: (e[2], e[1]))) for t, own in out.items()]


def speeds(trips, events, readings):
    known = defaultdict(dict)
    for _, trip, at, distance in sorted((r for r in readings if r[3] is not None and abs(r[3]) < float("inf") and None not in r), reverse=True):
        known[trip][at] = distance

    def distance(trip, at):
        before, after = max((t for t in known[trip] if t <= at), default=None), min((t for t in known[trip] if t >= at), default=None)
        if before is None or after is None:
            return None
        x, y = known[trip][before], known[trip][after]
        return x if before == after else x + (y - x) * ((at - before) / (after - before))

    out = defaultdict(lambda: [0, 0.0, 0.0])
    for line, own in by_trip(trips, events, True):
        for a, b in zip(own, own[1:]):
            x, y = distance(a[0], a[3]), distance(b[0], b[3])
            if x is not None and y is not None and b[3] > a[3]:
                row = out[line, a[1], b[1]]
                row[0], row[1], row[2] = row[0] + 1, row[1] + y - x, row[2] + (b[3] - a[3]).total_seconds()
    return {k: (*v, 3.6 * v[1] / v[2]) for k, v in out.items()}


def flows(trips, events):
    out = Counter()
    for line, own in by_trip(trips, events, False):
        aboard = []
        for _, stop, _, _, on, off in own:
            total = sum(n for _, n in aboard)
            share = min(max(off, 0), total) / total if total else 0
            for at, (start, n) in enumerate(aboard):
                out[line, start, stop] += n * share
                aboard[at] = (start, n * (1 - share))
            aboard.append((stop, max(on, 0)))
    return out


def changes(trips, events, served, least, most):
    seen = [(line, e) for line, own in by_trip(trips, events, True) for e in own if len(served[e[1]]) > 1]
    out = defaultdict(lambda: [0, 0])
    for line, e in seen:
        sums = Counter()
        for other, a in seen:
            if other != line and a[1] == e[1] and a[5] > 0 and least <= (e[3] - a[3]).total_seconds() <= most:
                sums[other] += a[5]
        if e[4] > 0 and sums:
            best = min(sums, key=lambda name: (-sums[name], name))
            out[best, line] = [out[best, line][0] + e[4], out[best, line][1] + 1]
    return {k: tuple(v) for k, v in out.items()}


def test_speeds_between_readings(spark, made_up):
    trips, events, readings = made_up
    found = tf.stop_to_stop_speeds(*(spark.createDataFrame(*x) for x in zip(made_up, (TRIPS, EVENTS, READINGS))))
    assert found.columns == ["line_name", "from_stop", "to_stop", "runs", "distance_m", "duration_s", "speed_kmh"]
    want = speeds(trips, events, readings)
    got = {tuple(r[:3]): tuple(r[3:]) for r in found.collect()}
    assert got.keys() == want.keys() and len(got) > 20
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_flows_between_stops(spark, made_up):
    trips, events, _ = made_up
    found = tf.line_od_flows(spark.createDataFrame(trips, TRIPS), spark.createDataFrame(events, EVENTS)).collect()
    want = flows(trips, events)
    assert {tuple(r[:3]) for r in found} == want.keys()
    assert all(r.passengers == pytest.approx(want[tuple(r[:3])], abs=1e-5) for r in found)
    line = dict(trips)
    boarded = sum(max(e[4], 0) for e in events if line[e[0]])
    assert 0 < sum(r.passengers for r in found) <= boarded


def test_flows_of_trips_with_unequal_numbers_of_stops():
    """Trips are followed side by side, and each ends at its own last stop."""
    stop = lambda at, name, on, off: {"scheduled": at, "stop_name": name, "passengers_on": on, "passengers_off": off}
    trips = [("Rail", [stop(1, "A", 5, 0)]), ("Route 1", [stop(1, "A", 8, 3), stop(2, "B", 4, 2), stop(3, "C", 0, 99)]),
             ("Route 1", [stop(1, "A", 2, 0), stop(2, "B", 0, 1)])]
    batch = pa.RecordBatch.from_pylist([{"line_name": line, "stops": stops} for line, stops in trips])
    found = defaultdict(float)
    for part in tf._flows(iter([batch])):
        for r in part.to_pylist():
            found[r["line_name"], r["from_stop"], r["to_stop"]] += r["riders"]
    assert found == {("Route 1", "A", "B"): 3, ("Route 1", "A", "C"): 6, ("Route 1", "B", "C"): 4}


@pytest.mark.parametrize("wait", [(60, 600), (0, 30), (600, 600)])
def test_changes_between_lines(spark, made_up, wait):
    trips, events, _ = made_up
    positions = [("Route 1", s) for s in "ABCD"] + [("Route 2", s) for s in "ABCE"] + [("Rail", "D"), ("Rail", None), ("rail", None)]
    served = defaultdict(set)
    for name, stop in positions:
        served[stop].add(name)
    tables = spark.createDataFrame(trips, TRIPS), spark.createDataFrame(events, EVENTS), spark.createDataFrame(positions, "line_name string, stop_name string")
    want = changes(trips, events, served, *wait)
    for block in (600, 86_400):
        found = tf.line_pair_transfer_volume(*tables, *wait, block_s=block)
        assert {tuple(r[:2]): tuple(r[2:]) for r in found.collect()} == want
    assert want


def test_jobs_over_the_loaded_tables(spark, small_dir):
    flow = jt.line_od_flows(spark, small_dir).groupBy().sum("passengers").first()[0]
    boarded = jt.line_pair_transfer_volume(spark, small_dir).groupBy().sum("boardings").first()[0]
    total = jt.avg_ridership_by_line(spark, small_dir).count()
    assert flow > boarded > 0 and total > 0
    assert jt.stop_to_stop_speeds(spark, small_dir).where("speed_kmh between 1 and 120").count() > 0


@pytest.mark.parametrize("wait", [(60, 600), (0, 30), (600, 600)])
def test_transfers_between_lines(spark, made_up, wait):
    trips, events, _ = made_up
    seen, want = [(line, e) for line, own in by_trip(trips, events, True) for e in own], defaultdict(list)
    for (a, x), (b, y) in itertools.permutations(seen, 2):
        if a != b and x[1] == y[1] and wait[0] <= (y[3] - x[3]).total_seconds() <= wait[1]:
            want[x[1], a, b].append((y[3] - x[3]).total_seconds())
    tables = spark.createDataFrame(trips, TRIPS), spark.createDataFrame(events, EVENTS)
    for block in (600, 86_400):
        found = {tuple(r[:3]): tuple(r[3:]) for r in tf.transfer_opportunities(*tables, *wait, block_s=block).collect()}
        assert found == {k: (len(v), pytest.approx(sum(v) / len(v))) for k, v in want.items()}
    assert want


def test_a_very_busy_stop_is_counted_without_forming_pairs(spark):
    """Two lines call 200,000 times each within a minute: 4e10 pairs."""
    trips = spark.createDataFrame([("T0", "Rail"), ("T1", "Route 1")], TRIPS)
    start = "timestamp_ntz'2025-01-06 08:00:00' + make_dt_interval(0, 0, 5 * (id % 2), (id % 60))"
    events = spark.range(400_000).selectExpr("concat('T', id % 2) trip_id", "'A' stop_name", f"{start} scheduled", f"{start} actual",
                                             "1 passengers_on", "1 passengers_off")
    assert [tuple(r) for r in tf.transfer_opportunities(trips, events).collect()] == [("A", "Rail", "Route 1", 4 * 10**10, pytest.approx(301))]
    served = spark.createDataFrame([("Rail", "A"), ("Route 1", "A")], "line_name string, stop_name string")
    assert [tuple(r) for r in tf.line_pair_transfer_volume(trips, events, served).collect()] == [("Rail", "Route 1", 200_000, 200_000)]
