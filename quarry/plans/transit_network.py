"""Route-network questions: reachability by boardings, stop components, fastest paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.times import plus_minutes
from quarry.operators.graph import connected_components, shortest_paths
from quarry.session import checkpoint_root, stored

DEFAULT_ORIGIN = "Harbor Gate Terminal"
DEFAULT_START = "2025-01-06 07:00:00"


def _consecutive_stops(line_stops: DataFrame) -> DataFrame:
    """Consecutive non-null stops of each line in sequence order, with the time between them."""
    pos = line_stops.where(F.col("stop_name").isNotNull())
    w = Window.partitionBy("line_name").orderBy("sequence")
    return pos.select(
        "line_name",
        F.col("stop_name").alias("src"),
        F.col("time_offset").alias("_t0"),
        F.lead("stop_name").over(w).alias("dst"),
        F.lead("time_offset").over(w).alias("_t1"),
    ).where(F.col("dst").isNotNull())


def min_boardings_from_stop(line_stops: DataFrame, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Fewest line boardings from ``origin`` to every reachable stop (0 for the origin).

    Breadth-first over the stop-line incidence: each round boards every line
    not yet used at the stops reached last round and reaches all their stops.
    """
    checkpoint_root(line_stops.sparkSession)
    inc = line_stops.where(F.col("stop_name").isNotNull()).select("line_name", "stop_name").distinct().checkpoint()
    reached = inc.where(F.col("stop_name") == origin).select("stop_name").distinct().withColumn("boardings", F.lit(0))
    reached = reached.checkpoint()
    frontier = reached.select("stop_name")
    used = inc.limit(0).select("line_name")
    level = 0
    while True:
        lines = frontier.join(inc, "stop_name").select("line_name").distinct().join(used, "line_name", "left_anti")
        lines = lines.checkpoint()
        if lines.isEmpty():
            break
        level += 1
        used = used.unionByName(lines).checkpoint()
        new_stops = lines.join(inc, "line_name").select("stop_name").distinct().join(
            reached.select("stop_name"), "stop_name", "left_anti"
        ).checkpoint()
        if new_stops.isEmpty():
            break
        reached = reached.unionByName(new_stops.withColumn("boardings", F.lit(level))).checkpoint()
        frontier = new_stops
    return reached.select("stop_name", F.col("boardings").cast("int"))


def stop_network_components(stops: DataFrame, line_stops: DataFrame) -> DataFrame:
    """Every loaded stop with the smallest stop name it connects to and the component size."""
    edges = _consecutive_stops(line_stops).select("src", "dst")
    vertices = stops.select(F.col("stop_name").alias("id"))
    cc = connected_components(vertices, edges)
    return cc.select(F.col("id").alias("stop_name"), "component", "component_size").join(
        stops.select("stop_name"), "stop_name"
    )


def fastest_scheduled_paths(line_stops: DataFrame, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Least scheduled minutes from ``origin`` riding lines in route direction; changes are free."""
    legs = _consecutive_stops(line_stops).select(
        "src", "dst", (F.col("_t1").cast("bigint") - F.col("_t0")).alias("weight")
    ).where(F.col("weight") >= 0)
    known = line_stops.where(F.col("stop_name") == origin).limit(1)
    if known.isEmpty():
        return line_stops.sparkSession.createDataFrame([], "stop_name string, minutes bigint")
    dist = shortest_paths(legs, origin)
    return dist.select(F.col("id").alias("stop_name"), F.col("distance").cast("bigint").alias("minutes"))


def earliest_arrivals(stops: DataFrame, line_stops: DataFrame, trips: DataFrame, origin: str = DEFAULT_ORIGIN,
                      start: str = DEFAULT_START) -> DataFrame:
    """The earliest time at which a rider who is at ``origin`` at ``start`` can be at every stop.

    All trips of a line take the same times between its positions.  So of those
    that a rider can still board at a position, the first to depart is first
    everywhere.  Each round looks at the stops that were reached earlier than
    before, finds that departure for every line there, and follows it.  Changing
    takes no time.
    """
    leaving = F.lit(start).cast("timestamp_ntz")
    positions = stored(line_stops.where("stop_name is not null and time_offset is not null")
                       .select("line_name", "sequence", "stop_name", "time_offset"), "positions")
    departures = trips.where("line_name is not null and scheduled_departure is not null").select("line_name", "scheduled_departure").distinct()
    departures = stored(departures, "departures")
    reached = stored(stops.where(F.col("stop_name") == origin).select("stop_name", leaving.alias("arrival")).distinct(), "arrivals")
    nearer = reached
    while not nearer.isEmpty():
        ready = F.col("arrival") - F.make_dt_interval(mins="time_offset")  # when a trip must depart at the earliest
        waiting = positions.join(nearer, "stop_name").select("line_name", "sequence", "time_offset", ready.alias("ready"))
        departs = departures.join(waiting.select("line_name", "ready").distinct(), "line_name").where("scheduled_departure >= ready")
        departs = departs.groupBy("line_name", "ready").agg(F.min("scheduled_departure").alias("departure"))
        boarded = waiting.join(departs, ["line_name", "ready"]).select(
            "line_name", "departure", F.col("sequence").alias("since"), F.col("time_offset").alias("boarding"))
        rides = positions.join(boarded, "line_name").where("sequence > since and time_offset >= boarding")
        found = rides.groupBy("stop_name").agg(F.min(plus_minutes(F.col("departure"), F.col("time_offset"))).alias("arrival"))
        known = reached.withColumnRenamed("arrival", "before")
        nearer = stored(found.join(known, "stop_name", "left").where("before is null or arrival < before").select("stop_name", "arrival"), "nearer-stops")
        reached = stored(reached.join(nearer, "stop_name", "left_anti").union(nearer), "arrivals")
    return reached


def nearby_stop_pairs(stops: DataFrame, radius_m: float = 250.0) -> DataFrame:
    """Unordered pairs of distinct stops within ``radius_m`` (haversine), ``stop_a < stop_b``.

    A grid join in 3-D: points on the sphere fall into cubes whose side is the
    radius.  Two points within the radius along the surface are also within it
    in a straight line, so they sit in the same or adjacent cubes; each point
    meets only the 27 cubes around it, never the whole table.
    """
    from quarry.functions.geo import EARTH_RADIUS_M, haversine_m, unit_vector

    if radius_m <= 0:
        raise ValueError("radius_m must be positive")
    x, y, z = unit_vector(F.col("latitude"), F.col("longitude"))
    cell = EARTH_RADIUS_M / radius_m
    pts = stops.select(
        "stop_name",
        "latitude",
        "longitude",
        F.floor(x * cell).alias("_cx"),
        F.floor(y * cell).alias("_cy"),
        F.floor(z * cell).alias("_cz"),
    )
    offsets = F.array(*[F.lit(o) for o in (-1, 0, 1)])
    a = (
        pts.select(
            F.col("stop_name").alias("stop_a"),
            F.col("latitude").alias("_la"),
            F.col("longitude").alias("_oa"),
            "_cx", "_cy", "_cz",
        )
        .withColumn("_dx", F.explode(offsets))
        .withColumn("_dy", F.explode(offsets))
        .withColumn("_dz", F.explode(offsets))
        .select(
            "stop_a", "_la", "_oa",
            (F.col("_cx") + F.col("_dx")).alias("_cx"),
            (F.col("_cy") + F.col("_dy")).alias("_cy"),
            (F.col("_cz") + F.col("_dz")).alias("_cz"),
        )
    )
    b = pts.select(
        F.col("stop_name").alias("stop_b"), F.col("latitude").alias("_lb"), F.col("longitude").alias("_ob"),
        "_cx", "_cy", "_cz",
    )
    d = haversine_m(F.col("_la"), F.col("_oa"), F.col("_lb"), F.col("_ob"))
    return (
        a.join(b, ["_cx", "_cy", "_cz"])
        .where(F.col("stop_a") < F.col("stop_b"))
        .select("stop_a", "stop_b", d.alias("distance_m"))
        .where(F.col("distance_m") <= radius_m)
    )
