"""Route, ridership and delay queries over loaded transit tables.

Each function takes loaded DataFrames and returns a lazy DataFrame; ordered
results end with their ``orderBy``.  Names compare by binary value and nulls
sort last in ascending order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.times import (
    micros_of_day,
    parse_time_of_day,
    plus_minutes,
    plus_seconds,
    seconds_between,
)

DEFAULT_SERVING_STOPS = ("Wilshire / Veteran", "Le Conte / Broxton")


def _activity() -> Column:
    return F.col("passengers_on").cast("bigint") + F.col("passengers_off").cast("bigint")


def late_condition(late_seconds: float = 120) -> Column:
    """Strictly later than scheduled plus the threshold; null actual is never late."""
    return F.col("actual") > plus_seconds(F.col("scheduled"), late_seconds)


def _event_lines(trips: DataFrame, events: DataFrame) -> DataFrame:
    return events.join(trips.select("trip_id", "line_name"), "trip_id")


def route_stops(lines: DataFrame, stops: DataFrame, line_stops: DataFrame, line: str = "Route 20") -> DataFrame:
    """Stops of one line in route order; a stop listed twice gives two rows."""
    return (
        line_stops.where(F.col("line_name") == line)
        .join(lines.select("line_name"), "line_name")
        .join(stops.select("stop_name"), "stop_name")
        .select("stop_name", "sequence", "time_offset")
        .orderBy("sequence")
    )


def trips_in_time_window(trips: DataFrame, start: str = "07:00:00", end: str = "09:00:00") -> DataFrame:
    """Trips whose departure time of day t satisfies start <= t < end, at full precision."""
    lo, hi = parse_time_of_day(start), parse_time_of_day(end)
    t = micros_of_day(F.col("scheduled_departure"))
    return (
        trips.where(F.col("scheduled_departure").isNotNull() & (t >= lo) & (t < hi))
        .select("trip_id", "line_name", "scheduled_departure")
        .orderBy("scheduled_departure", "trip_id")
    )


def transfer_stops(line_stops: DataFrame, min_lines: int = 2) -> DataFrame:
    """Stops on at least ``min_lines`` distinct lines; null stop is a group of its own."""
    return (
        line_stops.groupBy("stop_name")
        .agg(F.count_distinct("line_name").alias("line_count"))
        .where(F.col("line_count") >= min_lines)
        .orderBy(F.desc("line_count"), F.col("stop_name").asc_nulls_last())
    )


def trip_itinerary(trips: DataFrame, events: DataFrame, line_stops: DataFrame, trip: str = "T0001") -> DataFrame:
    """Events of one trip paired with every route position of its line at the event's stop."""
    t = trips.where(F.col("trip_id") == trip).select("trip_id", "line_name")
    e = events.where(F.col("trip_id") == trip).select("trip_id", "stop_name", "scheduled", "actual")
    return (
        e.join(t, "trip_id")
        .join(line_stops.select("line_name", "stop_name", "sequence"), ["line_name", "stop_name"])
        .select("trip_id", "stop_name", "sequence", "scheduled", "actual")
        .orderBy("sequence", "scheduled")
    )


def lines_serving_all(line_stops: DataFrame, stops: Sequence[str] = DEFAULT_SERVING_STOPS) -> DataFrame:
    """Relational division: lines whose positions cover every distinct listed stop."""
    wanted = sorted(set(stops))
    if not wanted:
        raise ValueError("stops must not be empty")
    return (
        line_stops.where(F.col("stop_name").isin(wanted))
        .groupBy("line_name")
        .agg(F.count_distinct("stop_name").alias("_n"))
        .where(F.col("_n") == len(wanted))
        .select("line_name")
        .orderBy("line_name")
    )


def avg_ridership_by_line(trips: DataFrame, events: DataFrame) -> DataFrame:
    """Mean of boardings plus alightings per stop event, per trip line (null line is a group)."""
    return (
        _event_lines(trips, events)
        .groupBy("line_name")
        .agg(F.avg(_activity()).alias("avg_passengers"))
        .orderBy(F.col("line_name").asc_nulls_last())
    )


def stop_activity(events: DataFrame) -> DataFrame:
    return events.groupBy("stop_name").agg(F.sum(_activity()).alias("total_activity"))


def busiest_stops(events: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` stops by boardings plus alightings; a tie at the cut keeps the lower name."""
    if k < 1:
        raise ValueError("k must be at least 1")
    return stop_activity(events).orderBy(F.desc("total_activity"), F.col("stop_name").asc_nulls_last()).limit(k)


def delays_by_line(trips: DataFrame, events: DataFrame, late_seconds: float = 120) -> DataFrame:
    """Late events per trip line; lines without late events are absent."""
    late = events.where(late_condition(late_seconds)).select("trip_id")
    return (
        late.join(trips.select("trip_id", "line_name"), "trip_id")
        .groupBy("line_name")
        .agg(F.count(F.lit(1)).alias("delay_count"))
        .orderBy(F.desc("delay_count"), F.col("line_name").asc_nulls_last())
    )


def delayed_trips(events: DataFrame, late_seconds: float = 120, min_stops: int = 3) -> DataFrame:
    """Trips with at least ``min_stops`` late events, counted as rows."""
    return (
        events.where(late_condition(late_seconds))
        .groupBy("trip_id")
        .agg(F.count(F.lit(1)).alias("delayed_stop_count"))
        .where(F.col("delayed_stop_count") >= min_stops)
        .orderBy(F.desc("delayed_stop_count"), "trip_id")
    )


def above_average_stops(events: DataFrame) -> DataFrame:
    """Stops whose boardings strictly exceed the mean of per-stop totals.

    The comparison is exact: total * stops > sum of totals, in integers.
    """
    totals = events.groupBy("stop_name").agg(F.sum(F.col("passengers_on").cast("bigint")).alias("total_boardings"))
    stats = totals.agg(F.sum("total_boardings").alias("s"), F.count(F.lit(1)).alias("n"))
    s, n = stats.select("s").scalar(), stats.select("n").scalar()
    return (
        totals.where(F.col("total_boardings").cast("decimal(38,0)") * n > s)
        .orderBy(F.desc("total_boardings"), F.col("stop_name").asc_nulls_last())
    )


def off_route_events(trips: DataFrame, line_stops: DataFrame, events: DataFrame) -> DataFrame:
    """Events whose stop appears at no route position of their trip's (non-null) line."""
    e = _event_lines(trips.where(F.col("line_name").isNotNull()), events)
    route = line_stops.where(F.col("stop_name").isNotNull()).select("line_name", "stop_name").distinct()
    return e.join(route, ["line_name", "stop_name"], "left_anti").select("trip_id", "line_name", "stop_name", "scheduled")


def expected_positions(trips: DataFrame, line_stops: DataFrame) -> DataFrame:
    """Every scheduled route position of each trip with a line and departure.

    ``line_stops`` is one row per route position, so it is small next to the
    trips and Spark broadcasts it when its size allows.
    """
    t = trips.where(F.col("line_name").isNotNull() & F.col("scheduled_departure").isNotNull())
    pos = line_stops.where(F.col("stop_name").isNotNull()).select("line_name", "sequence", "stop_name", "time_offset")
    return t.select("trip_id", "line_name", "scheduled_departure").join(pos, "line_name").withColumn(
        "expected_scheduled", plus_minutes(F.col("scheduled_departure"), F.col("time_offset"))
    )


def _served_join(expected: DataFrame, events: DataFrame, how: str) -> DataFrame:
    e = events.select(
        F.col("trip_id").alias("_t"), F.col("stop_name").alias("_s"), F.col("scheduled").alias("_sch"), "actual"
    )
    cond = (
        (expected["trip_id"] == e["_t"])
        & (expected["stop_name"] == e["_s"])
        & (expected["expected_scheduled"] == e["_sch"])
    )
    return expected.join(e, cond, how)


def missing_stop_events(trips: DataFrame, line_stops: DataFrame, events: DataFrame) -> DataFrame:
    """Route positions of each trip with no event at that stop and expected time."""
    return _served_join(expected_positions(trips, line_stops), events, "left_anti").select(
        "trip_id", "sequence", "line_name", "stop_name", "expected_scheduled"
    )


def trip_completeness(trips: DataFrame, line_stops: DataFrame, events: DataFrame) -> DataFrame:
    """Positions and served positions per trip; trips without events have served 0."""
    served = _served_join(expected_positions(trips, line_stops), events, "left_semi").groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("served")
    )
    positions = (
        line_stops.where(F.col("stop_name").isNotNull()).groupBy("line_name").agg(F.count(F.lit(1)).alias("positions"))
    )
    t = trips.where(F.col("line_name").isNotNull() & F.col("scheduled_departure").isNotNull()).select(
        "trip_id", "line_name"
    )
    return (
        t.join(positions, "line_name")
        .join(served, "trip_id", "left")
        .select(
            "trip_id",
            "line_name",
            "positions",
            F.coalesce("served", F.lit(0)).cast("bigint").alias("served"),
        )
        .withColumn("served_share", F.col("served") / F.col("positions"))
    )


def segment_travel_times(trips: DataFrame, line_stops: DataFrame, events: DataFrame) -> DataFrame:
    """Observed running time between consecutive route positions of each line.

    A segment joins a position to the next higher sequence of its line, if both
    have a stop; an observation is a trip that served both with observed times.  The median is
    Spark's exact ``percentile``, which keeps one count per distinct value.
    """
    w = Window.partitionBy("line_name").orderBy("sequence")
    segments = line_stops.select(
        "line_name",
        F.col("sequence").alias("from_sequence"),
        F.col("stop_name").alias("from_stop"),
        F.lead("sequence").over(w).alias("to_sequence"),
        F.lead("stop_name").over(w).alias("to_stop"),
    ).where(F.col("from_stop").isNotNull() & F.col("to_stop").isNotNull())
    served = (
        _served_join(expected_positions(trips, line_stops), events, "inner")
        .where(F.col("actual").isNotNull())
        .select("trip_id", "line_name", "sequence", "actual")
    )
    a = served.select("trip_id", "line_name", F.col("sequence").alias("from_sequence"), F.col("actual").alias("a0"))
    b = served.select("trip_id", "line_name", F.col("sequence").alias("to_sequence"), F.col("actual").alias("a1"))
    obs = a.join(segments, ["line_name", "from_sequence"]).join(b, ["trip_id", "line_name", "to_sequence"])
    value = seconds_between(F.col("a0"), F.col("a1"))
    return obs.groupBy("line_name", "from_sequence", "to_sequence", "from_stop", "to_stop").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(value).alias("mean_s"),
        F.percentile(value, 0.5).alias("median_s"),
    )


def vehicle_daily_summary(trips: DataFrame) -> DataFrame:
    """Trips, distinct lines and first and last departures per vehicle and service day."""
    t = trips.where(F.col("vehicle_id").isNotNull() & F.col("scheduled_departure").isNotNull())
    return t.groupBy("vehicle_id", F.to_date("scheduled_departure").alias("service_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("line_name").alias("lines"),
        F.min("scheduled_departure").alias("first_departure"),
        F.max("scheduled_departure").alias("last_departure"),
    )


def vehicle_duty_blocks(trips: DataFrame, gap_minutes: float = 90) -> DataFrame:
    """Split each vehicle's trips into blocks wherever consecutive departures are more than ``gap`` apart."""
    t = trips.where(F.col("vehicle_id").isNotNull() & F.col("scheduled_departure").isNotNull())
    w = Window.partitionBy("vehicle_id").orderBy("scheduled_departure", "trip_id")
    prev = F.lag("scheduled_departure").over(w)
    starts = t.withColumn(
        "_new",
        F.when(prev.isNull() | (F.col("scheduled_departure") > plus_seconds(prev, gap_minutes * 60)), 1).otherwise(0),
    )
    numbered = starts.withColumn("block_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return numbered.groupBy("vehicle_id", "block_no").agg(
        F.min("scheduled_departure").alias("block_start"),
        F.max("scheduled_departure").alias("block_end"),
        F.count(F.lit(1)).alias("trips"),
    )


def busiest_stop_per_line(trips: DataFrame, events: DataFrame) -> DataFrame:
    """The stop with the most boardings plus alightings on each line's trips; ties to the lower name."""
    per = (
        _event_lines(trips.where(F.col("line_name").isNotNull()), events)
        .groupBy("line_name", "stop_name")
        .agg(F.sum(_activity()).alias("total_activity"))
    )
    w = Window.partitionBy("line_name").orderBy(F.desc("total_activity"), F.asc("stop_name"))
    return per.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("line_name", "stop_name", "total_activity")


def on_time_by_line_day(trips: DataFrame, events: DataFrame, late_seconds: float = 120) -> DataFrame:
    """Events, observed and late counts and the on-time share per line and service day."""
    e = _event_lines(trips, events)
    out = e.groupBy("line_name", F.to_date("scheduled").alias("service_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count("actual").alias("observed"),
        F.count_if(late_condition(late_seconds)).alias("late"),
    )
    return out.withColumn(
        "on_time_share", F.when(F.col("observed") > 0, 1 - F.col("late") / F.col("observed"))
    )


def _delays(events: DataFrame) -> DataFrame:
    return events.where(F.col("actual").isNotNull()).withColumn(
        "delay_s", seconds_between(F.col("scheduled"), F.col("actual"))
    )


def delay_percentiles_by_stop_hour(events: DataFrame) -> DataFrame:
    """Exact median and 90th percentile (linear interpolation) of delay per stop and scheduled hour."""
    d = _delays(events)
    return d.groupBy("stop_name", F.hour("scheduled").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("delay_s").alias("mean_delay_s"),
        F.percentile("delay_s", 0.5).alias("p50_delay_s"),
        F.percentile("delay_s", 0.9).alias("p90_delay_s"),
    )


def trip_delay_progression(events: DataFrame) -> DataFrame:
    """Delay at each observed event of a trip and its change since the previous observed event."""
    d = _delays(events)
    w = Window.partitionBy("trip_id").orderBy("scheduled", "stop_name")
    return d.select(
        "trip_id",
        "stop_name",
        "scheduled",
        F.row_number().over(w).cast("int").alias("stop_index"),
        "delay_s",
        (F.col("delay_s") - F.lag("delay_s").over(w)).alias("delay_change_s"),
    )


def trip_delay_recovery(events: DataFrame, min_recovery_s: float = 120.0) -> DataFrame:
    """Events whose delay is at least ``min_recovery_s`` below that of the trip's previous observed event."""
    if min_recovery_s <= 0:
        raise ValueError("min_recovery_s must be above 0")
    w = Window.partitionBy("trip_id").orderBy("scheduled", "stop_name")
    d = _delays(events).withColumns({"prev_stop_name": F.lag("stop_name").over(w), "prev_delay_s": F.lag("delay_s").over(w)})
    d = d.withColumn("recovered_s", F.round(F.col("prev_delay_s") - F.col("delay_s"), 6)).where(F.col("recovered_s") >= min_recovery_s)
    return d.select("trip_id", "stop_name", "scheduled", "prev_stop_name", "prev_delay_s", "delay_s", "recovered_s")


def headways_by_stop_line(trips: DataFrame, events: DataFrame) -> DataFrame:
    """Gaps between consecutive observed arrivals of a line at a stop, across service days.

    Ordering a whole (stop, line) group in one task would put a hub's busiest
    line on a single executor, so the window runs per (stop, line, day) and the
    first arrival of each day takes its predecessor from the last arrival of the
    group's previous day, looked up in a small per-day table.
    """
    e = (
        _event_lines(trips.where(F.col("line_name").isNotNull()), events.where(F.col("actual").isNotNull()))
        .select("stop_name", "line_name", "trip_id", "actual")
        .withColumn("_day", F.to_date("actual"))
    )
    keys = ["stop_name", "line_name"]
    w = Window.partitionBy(*keys, "_day").orderBy("actual", "trip_id")
    within = e.select(
        *keys,
        "_day",
        "trip_id",
        "actual",
        F.lag("trip_id").over(w).alias("prev_trip_id"),
        F.lag("actual").over(w).alias("prev_actual"),
    )
    last_of_day = e.groupBy(*keys, "_day").agg(F.max(F.struct("actual", "trip_id")).alias("_last"))
    wd = Window.partitionBy(*keys).orderBy("_day")
    carry = last_of_day.select(*keys, "_day", F.lag("_last").over(wd).alias("_carry"))
    joined = within.join(carry, [*keys, "_day"], "left")
    prev_trip = F.coalesce(F.col("prev_trip_id"), F.col("_carry.trip_id"))
    prev_actual = F.coalesce(F.col("prev_actual"), F.col("_carry.actual"))
    return joined.where(prev_actual.isNotNull()).select(
        *keys,
        "trip_id",
        prev_trip.alias("prev_trip_id"),
        "actual",
        seconds_between(prev_actual, F.col("actual")).alias("headway_s"),
    )


def bunching_by_line(headways: DataFrame, threshold_s: float = 120) -> DataFrame:
    """Share of headways per line strictly shorter than ``threshold_s``."""
    return (
        headways.groupBy("line_name")
        .agg(F.count(F.lit(1)).alias("headways"), F.count_if(F.col("headway_s") < threshold_s).alias("bunched"))
        .withColumn("bunched_share", F.col("bunched") / F.col("headways"))
    )


def trip_load_profile(events: DataFrame) -> DataFrame:
    """Running on-board load (boardings minus alightings) after each event of a trip."""
    w = Window.partitionBy("trip_id").orderBy("scheduled", "stop_name").rowsBetween(Window.unboundedPreceding, 0)
    delta = F.col("passengers_on").cast("bigint") - F.col("passengers_off").cast("bigint")
    return events.select("trip_id", "stop_name", "scheduled", F.sum(delta).over(w).alias("load"))


def peak_load_by_trip(profile: DataFrame) -> DataFrame:
    """Highest running load per trip and the earliest event reaching it."""
    best = F.min_by(
        F.struct("stop_name", "scheduled"),
        F.struct((-F.col("load")).alias("neg"), F.col("scheduled"), F.col("stop_name")),
    )
    return profile.groupBy("trip_id").agg(F.max("load").alias("peak_load"), best.alias("_p")).select(
        "trip_id", "peak_load", F.col("_p.stop_name").alias("peak_stop"), F.col("_p.scheduled").alias("peak_scheduled")
    )


def ridership_rollup(trips: DataFrame, events: DataFrame) -> DataFrame:
    """Activity by (line, day, hour) with line-day, line and grand-total subtotals."""
    e = _event_lines(trips, events).select(
        "line_name",
        F.to_date("scheduled").alias("service_date"),
        F.hour("scheduled").alias("hour"),
        _activity().alias("_a"),
    )
    g = e.rollup("line_name", "service_date", "hour").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("events"), F.sum("_a").alias("activity")
    )
    level = (
        F.when(F.col("_gid") == 0, "line_date_hour")
        .when(F.col("_gid") == 1, "line_date")
        .when(F.col("_gid") == 3, "line")
        .otherwise("all")
    )
    return g.select(level.alias("level"), "line_name", "service_date", "hour", "events", "activity")


def daily_ridership_trend(trips: DataFrame, events: DataFrame) -> DataFrame:
    """Daily activity per line and its trailing seven-calendar-day mean.

    Days without events count as 0; days before the line's first event day are
    not counted, so the divisor is min(7, days since the first day + 1).
    """
    daily = (
        _event_lines(trips.where(F.col("line_name").isNotNull()), events)
        .groupBy("line_name", F.to_date("scheduled").alias("service_date"))
        .agg(F.sum(_activity()).alias("activity"))
    )
    day_no = F.datediff("service_date", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("line_name").orderBy(day_no).rangeBetween(-6, 0)
    first = F.min("service_date").over(Window.partitionBy("line_name"))
    span = F.least(F.lit(7), F.datediff("service_date", first) + 1)
    return daily.select("line_name", "service_date", "activity", (F.sum("activity").over(w) / span).alias("mean_7d"))


def stop_hour_matrix(events: DataFrame) -> DataFrame:
    """Boardings per stop with one column per scheduled hour (h00..h23) and a total."""
    hours = list(range(24))
    pivoted = (
        events.select("stop_name", F.hour("scheduled").alias("_h"), F.col("passengers_on").cast("bigint").alias("_on"))
        .groupBy("stop_name")
        .pivot("_h", hours)
        .agg(F.sum("_on"))
    )
    cols = [F.coalesce(F.col(str(h)), F.lit(0)).cast("bigint").alias(f"h{h:02d}") for h in hours]
    out = pivoted.select("stop_name", *cols)
    return out.withColumn("total", sum((F.col(f"h{h:02d}") for h in hours), F.lit(0).cast("bigint")))


def approx_delay_quantiles_by_line(trips: DataFrame, events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile delay per line (rank error about n / accuracy)."""
    d = _event_lines(trips.where(F.col("line_name").isNotNull()), _delays(events))
    q = F.percentile_approx("delay_s", [0.5, 0.9], accuracy)
    return d.groupBy("line_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "line_name", "n", F.col("_q")[0].alias("p50_delay_s"), F.col("_q")[1].alias("p90_delay_s")
    )


def approx_distinct_vehicles_by_stop_day(trips: DataFrame, events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct vehicles per stop and service day with mergeable HLL sketches."""
    t = trips.where(F.col("vehicle_id").isNotNull()).select("trip_id", "vehicle_id")
    e = events.select("trip_id", "stop_name", F.to_date("scheduled").alias("service_date")).join(t, "trip_id")
    return e.groupBy("stop_name", "service_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("vehicle_id", lg_k)).alias("vehicles")
    )


def route_lengths(stops: DataFrame, line_stops: DataFrame) -> DataFrame:
    """Haversine length of each line's path through its non-null stops in sequence order."""
    from quarry.functions.geo import haversine_m

    pos = line_stops.where(F.col("stop_name").isNotNull()).join(
        stops.select("stop_name", "latitude", "longitude"), "stop_name"
    )
    w = Window.partitionBy("line_name").orderBy("sequence")
    legs = pos.select(
        "line_name",
        haversine_m(
            F.lag("latitude").over(w), F.lag("longitude").over(w), F.col("latitude"), F.col("longitude")
        ).alias("_d"),
    )
    return legs.groupBy("line_name").agg(
        F.count(F.lit(1)).alias("positions"), (F.coalesce(F.sum("_d"), F.lit(0.0)) / 1000.0).alias("length_km")
    )
