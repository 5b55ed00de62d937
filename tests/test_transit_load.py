"""How the transit loads check rows and find the first of each key."""

from pyspark.sql import functions as F

from quarry.operators.quality import attach_checks
from quarry.plans import transit_load as tl


def test_checks_name_the_broken_rules_only(spark):
    rows = spark.createDataFrame([(1, "a"), (None, "a"), (5, None), (None, None)], "n int, name string")
    checked = attach_checks(rows, [("small", "n", F.col("n") > 3), ("not_null", "name", F.col("name").isNull())])
    found = {(r.n, r.name): [tuple(c) for c in r._checks] for r in checked.collect()}
    both = [("small", "n"), ("not_null", "name")]
    assert found == {(1, "a"): [], (None, "a"): [], (5, None): both, (None, None): both[1:]}
    assert not checked.schema["_checks"].nullable


def test_events_are_dealt_out_once(spark, capsys):
    """With many trips, one shuffle serves both their lookup and the search for first rows."""
    fields = ("trip_id", "stop_name", "scheduled", "actual", "passengers_on", "passengers_off")
    rows = [("f", i, "T1", "A", "2025-01-01 08:00", None, str(i), "0") for i in range(3)]
    raw = spark.createDataFrame(rows, "src_file string, src_line int, " + ", ".join(f"{c} string" for c in fields))
    trips, stops = spark.createDataFrame([("T1",)], "trip_id string"), spark.createDataFrame([("A",)], "stop_name string")
    load = tl.load_stop_events(raw, trips.hint("merge"), F.broadcast(stops))
    load.outcome.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2  # events and trips
    assert [r.passengers_on for r in load.table.collect()] == [0]
