"""Small hand-written cases whose expected rows follow from each job's definition."""

from __future__ import annotations

from datetime import datetime

import pytest

from quarry.operators.graph import connected_components
from quarry.plans import papers_load, transit_queries


def at(text: str) -> datetime:
    return datetime.fromisoformat(f"2025-01-06 {text}")


def test_no_segment_across_a_position_without_stop(spark):
    line_stops = spark.createDataFrame(
        [("L", 1, "A", 0), ("L", 2, None, 5), ("L", 3, "C", 9), ("L", 4, "D", 12)], "line_name string, sequence int, stop_name string, time_offset int")
    trips = spark.createDataFrame([("T", "L", at("08:00"))], "trip_id string, line_name string, scheduled_departure timestamp_ntz")
    events = spark.createDataFrame(
        [("T", "A", at("08:00"), at("08:00")), ("T", "C", at("08:09"), at("08:10")), ("T", "D", at("08:12"), at("08:14"))],
        "trip_id string, stop_name string, scheduled timestamp_ntz, actual timestamp_ntz")
    found = transit_queries.segment_travel_times(trips, line_stops, events).collect()
    assert [(r.from_stop, r.to_stop, r.n, r.mean_s) for r in found] == [("C", "D", 1, 240.0)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_time_of_day_ignores_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    trips = spark.createDataFrame([("T", "L", datetime(2025, 3, 9, 2, 30))], "trip_id string, line_name string, scheduled_departure timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert transit_queries.trips_in_time_window(trips, "02:30", "02:31").count() == 1
        assert transit_queries.trips_in_time_window(trips, "03:00", "24:00").count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_results_are_read_where_papers_is_no_array(spark):
    record = '{"id": "1", "title": "t", "abstract": "a", "authors": ["x"], "categories": ["c"], "published": "2025-01-01"}'
    bodies = [('{"papers": null, "results": [%s]}' % record,), ('{"papers": {}, "results": 3}',)]
    dumps = spark.createDataFrame([(f"f{i}", at("08:00"), b) for i, (b,) in enumerate(bodies)], "file_name string, received_at timestamp_ntz, body string")
    feed = spark.createDataFrame([], "feed_seq long, received_at timestamp_ntz, batch_id string, payload string")
    units = papers_load.raw_units(dumps, feed).select("file_name", "fault").collect()
    assert sorted(map(tuple, units)) == [("f0", None), ("f1", "no_records")]


def test_a_long_chain_is_one_component(spark):
    n = 5_000
    chain = spark.range(n).selectExpr(f"(id * 37) % {n} as place", "id").selectExpr("place as src", f"(place + 1) % {n} as dst").where("src < dst")
    found = connected_components(spark.range(n), chain).groupBy("component", "component_size").count().collect()
    assert [tuple(r) for r in found] == [(0, n, n)]
