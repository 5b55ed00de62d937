"""Waiting, knock-on delays, estimated times and ridership by kind of day.

Each function takes loaded DataFrames and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.times import plus_minutes, seconds_between


def scheduled_calls(trips: DataFrame, line_stops: DataFrame) -> DataFrame:
    """``(trip_id, sequence, stop_name, planned)``: where and when each trip should stop.

    Trips without a line or departure and positions without a stop or time give no rows.
    """
    at = plus_minutes(F.col("scheduled_departure"), F.col("time_offset")).alias("planned")
    positions = line_stops.where("stop_name is not null").select("line_name", "sequence", "stop_name", "time_offset")
    calls = trips.select("trip_id", "line_name", "scheduled_departure").join(positions, "line_name")
    return calls.select("trip_id", "sequence", "stop_name", at).where("planned is not null")


def estimated_stop_times(trips: DataFrame, line_stops: DataFrame, events: DataFrame) -> DataFrame:
    """Delays at stops without an observed time, on a straight line between the observed stops around them.

    Stops before a trip's first observed stop or after its last one have no row.
    """
    seen = events.where("actual is not null").select(
        "trip_id", "stop_name", F.col("scheduled").alias("planned"), seconds_between(F.col("scheduled"), F.col("actual")).alias("delay"))
    calls = scheduled_calls(trips, line_stops).join(seen, ["trip_id", "stop_name", "planned"], "left")
    observed = F.when(F.col("delay").isNotNull(), F.struct("planned", "delay"))
    trip = Window.partitionBy("trip_id")
    nearest = lambda order: F.last(observed, ignorenulls=True).over(trip.orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    calls = calls.withColumns({"low": nearest(F.asc("sequence")), "high": nearest(F.desc("sequence"))})
    calls = calls.where("delay is null and low is not null and high is not null")
    share = F.try_divide(seconds_between(F.col("low.planned"), F.col("planned")), seconds_between(F.col("low.planned"), F.col("high.planned")))
    delay = F.col("low.delay") + (F.col("high.delay") - F.col("low.delay")) * F.coalesce(share, F.lit(0.0))
    return calls.select("trip_id", "sequence", "stop_name", "planned", F.round(delay, 6).alias("delay_s"))


def delay_carried_to_next_trip(trips: DataFrame, events: DataFrame) -> DataFrame:
    """How late each vehicle ended its previous trip of the day and started this one.

    ``overrun_s`` is by how much the previous trip ran into this one's
    departure.  Trips without a vehicle, a departure or an observed stop are
    left out, also as previous trips.
    """
    stop = F.struct("scheduled", "stop_name", "actual")
    ends = events.where("actual is not null").groupBy("trip_id").agg(F.min(stop).alias("first"), F.max(stop).alias("last"))
    runs = trips.where("vehicle_id is not null and scheduled_departure is not null").join(ends, "trip_id")
    day = Window.partitionBy("vehicle_id", F.to_date("scheduled_departure")).orderBy("scheduled_departure", "trip_id")
    runs = runs.withColumn("prev", F.lag(F.struct("trip_id", "last")).over(day)).where("prev is not null")
    return runs.select(
        "vehicle_id", "trip_id", F.col("prev.trip_id").alias("prev_trip_id"),
        seconds_between(F.col("prev.last.scheduled"), F.col("prev.last.actual")).alias("end_delay_s"),
        seconds_between(F.col("first.scheduled"), F.col("first.actual")).alias("start_delay_s"),
        F.greatest(F.lit(0.0), seconds_between(F.col("scheduled_departure"), F.col("prev.last.actual"))).alias("overrun_s"),
    )


def excess_wait_by_line_stop(trips: DataFrame, events: DataFrame) -> DataFrame:
    """How much longer riders who come at random wait than the timetable promises.

    Their mean wait is the sum of the squared gaps between vehicles over twice
    the sum of the gaps.  Gaps lie within one line, stop and scheduled date.
    """
    lines = trips.where("line_name is not null").select("trip_id", "line_name")
    seen = events.where("actual is not null").select("trip_id", "stop_name", "scheduled", "actual").join(lines, "trip_id")
    day = Window.partitionBy("line_name", "stop_name", F.to_date("scheduled"))
    gap = lambda at: seconds_between(F.lag(at).over(day.orderBy(at)), F.col(at))
    gaps = seen.select("line_name", "stop_name", gap("scheduled").alias("planned"), gap("actual").alias("real"))
    wait = lambda gap: F.try_divide(F.sum(F.col(gap) * F.col(gap)), 2 * F.sum(gap))
    waits = gaps.groupBy("line_name", "stop_name").agg(
        F.count("real").alias("gaps"), wait("planned").alias("scheduled_wait_s"), wait("real").alias("actual_wait_s"))
    waits = waits.where("scheduled_wait_s is not null and actual_wait_s is not null")
    return waits.withColumn("excess_wait_s", F.col("actual_wait_s") - F.col("scheduled_wait_s"))


def ridership_by_day_type(lines: DataFrame, trips: DataFrame, events: DataFrame, calendar: DataFrame) -> DataFrame:
    """Mean daily boardings of each line by the calendar's day types, from the first to the last date with events.

    An entry for a line goes before one for all lines, and a later entry before
    an earlier one.  Days without events count, with no boardings.  Lines that
    follow the general calendar are counted by its totals, so that no row is
    made for every line and date.
    """
    date = F.to_date("scheduled").alias("date")
    period = events.agg(F.min(date).alias("_from"), F.max(date).alias("_to"))
    entries = calendar.select(F.to_date("service_date").alias("date"), "line_name", "day_type", "entry_id").where("date is not null and day_type is not null")
    entries = entries.join(F.broadcast(period), F.col("date").between(F.col("_from"), F.col("_to")))
    newest: Column = F.max_by("day_type", "entry_id")
    general = entries.where("line_name is null").groupBy("date").agg(newest.alias("general"))
    special = entries.join(lines.select("line_name"), "line_name").groupBy("line_name", "date").agg(newest.alias("special"))

    # days of the general calendar, less those on which a line has a day type of its own, plus the latter
    usual = general.groupBy(F.col("general").alias("day_type")).agg(F.count(F.lit(1)).alias("days"))
    usual = lines.select("line_name").crossJoin(F.broadcast(usual))  # about one row of the result each
    changes = special.join(general, "date", "left").select(
        "line_name", F.inline(F.array(F.struct(F.col("special").alias("day_type"), F.lit(1).alias("days")),
                                      F.struct(F.col("general").alias("day_type"), F.lit(-1).alias("days")))))
    days = usual.select("line_name", "day_type", "days").union(changes.where("day_type is not null"))
    days = days.groupBy("line_name", "day_type").agg(F.sum("days").alias("days")).where("days > 0")

    riders = events.join(trips.select("trip_id", "line_name"), "trip_id").groupBy("line_name", date).agg(F.sum("passengers_on").alias("boardings"))
    riders = riders.join(special, ["line_name", "date"], "left").join(general, "date", "left")
    riders = riders.groupBy("line_name", F.coalesce("special", "general").alias("day_type")).agg(F.sum("boardings").alias("boardings"))
    found = days.join(riders, ["line_name", "day_type"], "left").withColumn("boardings", F.coalesce("boardings", F.lit(0)).cast("long"))
    return found.select("line_name", "day_type", "days", "boardings", (F.col("boardings") / F.col("days")).alias("mean_boardings"))
