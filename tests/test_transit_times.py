"""Waits, knock-on delays, estimated times, day types and arrivals against plain Python over made-up trips."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from quarry.plans import transit_network as tn
from quarry.plans import transit_times as tt

START = datetime(2025, 1, 6, 22, 0)
LINES = ["Route 1", "Route 2", "Rail", "rail"]


@pytest.fixture(scope="module")
def made_up():
    """Trips on four lines over two days, with repeated stops and times, gaps and missing fields."""
    rng = random.Random(3)
    positions = [(line, at, rng.choice([*"ABCDEF", None]), 4 * at - rng.choice([0, 0, 0, 6]) if at else 0) for line in LINES for at in range(7)]
    trips = [(f"T{i}", rng.choice([*LINES, None]), None if rng.random() < 0.1 else START + timedelta(minutes=10 * rng.randint(0, 150)), rng.choice(["V1", "v1", "V2", None]))
             for i in range(80)]
    events = {}
    for trip, line, departure, _ in trips:
        for name, at, stop, offset in positions:
            if name == line and stop and departure and rng.random() < 0.7:
                planned = departure + timedelta(minutes=offset)
                actual = None if rng.random() < 0.2 else planned + timedelta(seconds=30 * rng.randint(-4, 40))
                events[trip, stop, planned] = (actual, rng.choice([None, 0, 3, 8]))
    return positions, trips, [(*k, *v) for k, v in events.items()]


@pytest.fixture(scope="module")
def tables(spark, made_up):
    schemas = ("line_name string, sequence int, stop_name string, time_offset int",
               "trip_id string, line_name string, scheduled_departure timestamp_ntz, vehicle_id string",
               "trip_id string, stop_name string, scheduled timestamp_ntz, actual timestamp_ntz, passengers_on int")
    return [spark.createDataFrame(*x) for x in zip(made_up, schemas)]


def calls_of(positions, trips):
    return {t: [(at, stop, departure + timedelta(minutes=offset)) for name, at, stop, offset in positions if name == line and stop]
            for t, line, departure, _ in trips if departure and line}


def test_estimated_times(made_up, tables):
    positions, trips, events = made_up
    seen = {(t, stop, planned): (actual - planned).total_seconds() for t, stop, planned, actual, _ in events if actual}
    want = {}
    for trip, calls in calls_of(positions, trips).items():
        known = [(at, planned, seen[trip, stop, planned]) for at, stop, planned in calls if (trip, stop, planned) in seen]
        for at, stop, planned in calls:
            low, high = [k for k in known if k[0] < at], [k for k in known if k[0] > at]
            if (trip, stop, planned) not in seen and low and high:
                (_, t0, d0), (_, t1, d1) = low[-1], high[0]
                want[trip, at, stop, planned] = d0 if t0 == t1 else d0 + (d1 - d0) * ((planned - t0) / (t1 - t0))
    found = {tuple(r[:4]): r[4] for r in tt.estimated_stop_times(tables[1], tables[0], tables[2]).collect()}
    assert found == pytest.approx(want, abs=1e-5) and len(want) > 20


def test_delay_carried_on(made_up, tables):
    _, trips, events = made_up
    own, days, want = defaultdict(list), defaultdict(list), {}
    for t, stop, planned, actual, _ in events:
        if actual:
            own[t].append((planned, stop, actual))
    for t, _, departure, vehicle in trips:
        if departure and vehicle and own[t]:
            days[vehicle, departure.date()].append((departure, t))
    late = lambda event: (event[2] - event[0]).total_seconds()
    for (vehicle, _), runs in days.items():
        runs.sort()
        for (_, before), (departure, t) in zip(runs, runs[1:]):
            last = max(own[before])
            want[vehicle, t, before] = (late(last), late(min(own[t])), max(0.0, (last[2] - departure).total_seconds()))
    found = {tuple(r[:3]): tuple(r[3:]) for r in tt.delay_carried_to_next_trip(tables[1], tables[2]).collect()}
    assert found == want and len(want) > 10


def test_excess_wait(made_up, tables):
    _, trips, events = made_up
    line, groups, gaps = {t[0]: t[1] for t in trips}, defaultdict(list), defaultdict(lambda: ([], []))
    for t, stop, planned, actual, _ in events:
        if actual and line[t]:
            groups[line[t], stop, planned.date()].append((planned, actual))
    for (name, stop, _), times in groups.items():
        for kind in (0, 1):
            ordered = sorted(x[kind] for x in times)
            gaps[name, stop][kind].extend((b - a).total_seconds() for a, b in zip(ordered, ordered[1:]))
    mean = lambda own: sum(g * g for g in own) / (2 * sum(own))
    want = {k: (len(real), mean(planned), mean(real), mean(real) - mean(planned)) for k, (planned, real) in gaps.items() if sum(planned) and sum(real)}
    found = {tuple(r[:2]): tuple(r[2:]) for r in tt.excess_wait_by_line_stop(tables[1], tables[2]).collect()}
    assert found.keys() == want.keys() and len(want) > 5
    assert all(found[k] == pytest.approx(want[k]) for k in want)


def test_day_types(spark, made_up, tables):
    _, trips, events = made_up
    first, rng = START.date(), random.Random(8)
    calendar = [(i, rng.choice([None, *(first + timedelta(days=d) for d in range(-1, 5))]), rng.choice([None, None, "Route 1", "Rail", "Gone"]),
                 rng.choice(["weekday", "holiday", None])) for i in range(20)]
    lines = [*LINES, "Unused"]
    line, want = {t[0]: t[1] for t in trips}, defaultdict(lambda: [0, 0])
    last = max(e[2] for e in events).date()
    for name in lines:
        day = min(e[2] for e in events).date()
        while day <= last:
            entries = [e for e in calendar if e[1] == day and e[3]]
            chosen = [e for e in entries if e[2] == name] or [e for e in entries if e[2] is None]
            if chosen:
                row = want[name, max(chosen)[3]]
                row[0] += 1
                row[1] += sum(e[4] or 0 for e in events if line[e[0]] == name and e[2].date() == day)
            day += timedelta(days=1)
    entries = spark.createDataFrame(calendar, "entry_id long, service_date date, line_name string, day_type string")
    found = tt.ridership_by_day_type(spark.createDataFrame([(n,) for n in lines], "line_name string"), tables[1], tables[2], entries).collect()
    assert {tuple(r[:2]): [r.days, r.boardings] for r in found} == want and want
    assert all(r.mean_boardings == r.boardings / r.days for r in found)


def test_earliest_arrivals(spark, made_up, tables):
    positions, trips, _ = made_up
    stops = spark.createDataFrame([(s,) for s in "ABCDEFZ"], "stop_name string")
    for origin, start in (("A", START + timedelta(minutes=95)), ("B", START), ("Z", START), ("nowhere", START)):
        want, changed = {origin: start} if origin in "ABCDEFZ" else {}, True
        while changed:
            changed = False
            for calls in calls_of(positions, trips).values():
                for at, stop, planned in calls:
                    for later, end, arrival in calls:
                        if stop in want and want[stop] <= planned <= arrival and later > at and arrival < want.get(end, datetime.max):
                            want[end], changed = arrival, True
        found = tn.earliest_arrivals(stops, tables[0], tables[1], origin, str(start))
        assert dict(map(tuple, found.collect())) == want


def test_arrivals_store_no_call_of_every_trip(spark, monkeypatch):
    trips = [(f"T{i}", "Route 1", START + timedelta(minutes=i), None) for i in range(100)]
    positions = spark.createDataFrame([("Route 1", i, s, 5 * i) for i, s in enumerate("ABCDEF")], "line_name string, sequence int, stop_name string, time_offset int")
    sizes, store = [], tn.stored
    monkeypatch.setattr(tn, "stored", lambda df, *names: sizes.append(df.count()) or store(df, *names))
    tables = spark.createDataFrame([(s,) for s in "ABCDEF"], "stop_name string"), positions, spark.createDataFrame(
        trips, "trip_id string, line_name string, scheduled_departure timestamp_ntz, vehicle_id string")
    found = dict(map(tuple, tn.earliest_arrivals(*tables, "A", str(START + timedelta(minutes=3))).collect()))
    assert found == {s: START + timedelta(minutes=3 + 5 * i) for i, s in enumerate("ABCDEF")}
    assert max(sizes) <= len(trips)


def test_empty_tables(tables):
    positions, trips, events = (t.limit(0) for t in tables)
    assert tt.estimated_stop_times(trips, positions, events).count() == tt.excess_wait_by_line_stop(trips, events).count() == 0
    assert tt.delay_carried_to_next_trip(trips, events).count() == 0
