"""Transit jobs over a folder of raw transit tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import transit_flows as tf
from quarry.plans import transit_network as tn
from quarry.plans import transit_queries as tq
from quarry.plans import transit_reports as tr
from quarry.plans import transit_times as tt
from quarry.plans.transit_tables import load_all, loaded_tables
from quarry.session import scratch_path, stored
from quarry.sources import sinks
from quarry.sources.tables import TRANSIT_COLUMNS, csv_scan, read_table


def _t(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return loaded_tables(spark, root)


def route_stops(spark: SparkSession, root: str, line: str = "Route 20") -> DataFrame:
    t = _t(spark, root)
    return tq.route_stops(t["transit_lines"], t["stops"], t["line_stops"], line)


def trips_in_time_window(spark: SparkSession, root: str, start: str = "07:00:00", end: str = "09:00:00") -> DataFrame:
    return tq.trips_in_time_window(_t(spark, root)["trips"], start, end)


def transfer_stops(spark: SparkSession, root: str, min_lines: int = 2) -> DataFrame:
    return tq.transfer_stops(_t(spark, root)["line_stops"], min_lines)


def trip_itinerary(spark: SparkSession, root: str, trip: str = "T0001") -> DataFrame:
    t = _t(spark, root)
    return tq.trip_itinerary(t["trips"], t["stop_events"], t["line_stops"], trip)


def lines_serving_all(spark: SparkSession, root: str, stops=tq.DEFAULT_SERVING_STOPS) -> DataFrame:
    return tq.lines_serving_all(_t(spark, root)["line_stops"], stops)


def avg_ridership_by_line(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return tq.avg_ridership_by_line(t["trips"], t["stop_events"])


def busiest_stops(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return tq.busiest_stops(_t(spark, root)["stop_events"], k)


def delays_by_line(spark: SparkSession, root: str, late_seconds: float = 120) -> DataFrame:
    t = _t(spark, root)
    return tq.delays_by_line(t["trips"], t["stop_events"], late_seconds)


def delayed_trips(spark: SparkSession, root: str, late_seconds: float = 120, min_stops: int = 3) -> DataFrame:
    return tq.delayed_trips(_t(spark, root)["stop_events"], late_seconds, min_stops)


def above_average_stops(spark: SparkSession, root: str) -> DataFrame:
    return tq.above_average_stops(_t(spark, root)["stop_events"])


def off_route_events(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return tq.off_route_events(t["trips"], t["line_stops"], t["stop_events"])


def trip_completeness(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return tq.trip_completeness(t["trips"], t["line_stops"], t["stop_events"])


def missing_stop_events(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return tq.missing_stop_events(t["trips"], t["line_stops"], t["stop_events"])


def segment_travel_times(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return tq.segment_travel_times(t["trips"], t["line_stops"], t["stop_events"])


def vehicle_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return tq.vehicle_daily_summary(_t(spark, root)["trips"])


def vehicle_duty_blocks(spark: SparkSession, root: str, gap_minutes: float = 90) -> DataFrame:
    return tq.vehicle_duty_blocks(_t(spark, root)["trips"], gap_minutes)


def busiest_stop_per_line(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return tq.busiest_stop_per_line(t["trips"], t["stop_events"])


def on_time_by_line_day(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return tq.on_time_by_line_day(t["trips"], t["stop_events"])


def delay_percentiles_by_stop_hour(spark: SparkSession, root: str) -> DataFrame:
    return tq.delay_percentiles_by_stop_hour(_t(spark, root)["stop_events"])


def trip_delay_progression(spark: SparkSession, root: str) -> DataFrame:
    return tq.trip_delay_progression(_t(spark, root)["stop_events"])


def trip_delay_recovery(spark: SparkSession, root: str, min_recovery_s: float = 120.0) -> DataFrame:
    return tq.trip_delay_recovery(_t(spark, root)["stop_events"], min_recovery_s)


def headways_by_stop_line(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return tq.headways_by_stop_line(t["trips"], t["stop_events"])


def bunching_by_line(spark: SparkSession, root: str, threshold_s: float = 120) -> DataFrame:
    return tq.bunching_by_line(headways_by_stop_line(spark, root), threshold_s)


def trip_load_profile(spark: SparkSession, root: str) -> DataFrame:
    return tq.trip_load_profile(_t(spark, root)["stop_events"])


def peak_load_by_trip(spark: SparkSession, root: str) -> DataFrame:
    return tq.peak_load_by_trip(trip_load_profile(spark, root))


def ridership_rollup(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return tq.ridership_rollup(t["trips"], t["stop_events"])


def daily_ridership_trend(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return tq.daily_ridership_trend(t["trips"], t["stop_events"])


def stop_hour_matrix(spark: SparkSession, root: str) -> DataFrame:
    return tq.stop_hour_matrix(_t(spark, root)["stop_events"])


def transfer_opportunities(spark: SparkSession, root: str, min_wait_s: float = 60, max_wait_s: float = 600) -> DataFrame:
    t = _t(spark, root)
    return tf.transfer_opportunities(t["trips"], t["stop_events"], min_wait_s, max_wait_s)


def approx_delay_quantiles_by_line(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return tq.approx_delay_quantiles_by_line(t["trips"], t["stop_events"])


def approx_distinct_vehicles_by_stop_day(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return tq.approx_distinct_vehicles_by_stop_day(t["trips"], t["stop_events"])


def route_lengths(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return tq.route_lengths(t["stops"], t["line_stops"])


def nearby_stop_pairs(spark: SparkSession, root: str, radius_m: float = 250.0) -> DataFrame:
    return tn.nearby_stop_pairs(_t(spark, root)["stops"], radius_m)


def min_boardings_from_stop(spark: SparkSession, root: str, origin: str = tn.DEFAULT_ORIGIN) -> DataFrame:
    return tn.min_boardings_from_stop(_t(spark, root)["line_stops"], origin)


def stop_network_components(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return tn.stop_network_components(t["stops"], t["line_stops"])


def fastest_scheduled_paths(spark: SparkSession, root: str, origin: str = tn.DEFAULT_ORIGIN) -> DataFrame:
    return tn.fastest_scheduled_paths(_t(spark, root)["line_stops"], origin)


def _results(spark: SparkSession, root: str):
    from quarry.plans.transit_tables import loaded_transit

    return loaded_transit(spark, root)


def _written_load(spark: SparkSession, root: str, name: str, out_dir: str | None) -> DataFrame:
    from quarry.plans.transit_reports import write_load

    out = out_dir or scratch_path(spark, f"load-{name}")
    result = _results(spark, root)[name]
    write_load(result, f"{out}/{name}", f"{out}/{name}_quarantine")
    return spark.read.parquet(f"{out}/{name}")


def load_transit_lines(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed lines table and its quarantine; return the written table."""
    return _written_load(spark, root, "transit_lines", out_dir)


def load_stops(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _written_load(spark, root, "stops", out_dir)


def load_line_stops(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _written_load(spark, root, "line_stops", out_dir)


def load_trips(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _written_load(spark, root, "trips", out_dir)


def load_stop_events(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _written_load(spark, root, "stop_events", out_dir)


def transit_violations(spark: SparkSession, root: str) -> DataFrame:
    from quarry.plans.transit_reports import transit_violations as violations

    return violations(_results(spark, root))


def transit_load_report(spark: SparkSession, root: str) -> DataFrame:
    from quarry.plans.transit_reports import transit_load_report as report
    from quarry.plans.transit_tables import raw_transit

    return report(spark, raw_transit(spark, root))


def late_arrivals_report(spark: SparkSession, root: str) -> DataFrame:
    from quarry.plans.transit_reports import late_arrivals_report as report
    from quarry.sources.tables import read_raw_transit

    return report(read_raw_transit(spark, root, "stop_events"))


def refresh_transit_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Validate all five raw tables and replace the published set under ``target`` only if all pass."""
    from quarry.plans.transit_reports import refresh_transit_tables as refresh
    from quarry.plans.transit_tables import raw_transit

    return refresh(spark, raw_transit(spark, root), target or scratch_path(spark, "transit-tables"))


def export_transit_results(spark: SparkSession, root: str, out_dir: str | None = None, only: str | None = None) -> DataFrame:
    from quarry.plans.exports import export_transit_results as export

    return export(spark, _t(spark, root), out_dir or scratch_path(spark, "transit-results"), only)


def incremental_stop_events_merge(spark: SparkSession, root: str, split: str | None = None,
                                  out_dir: str | None = None) -> DataFrame:
    """Load events from files before ``split``, then merge the later files into that table.

    With no ``split`` the middle delivery file is used.  The final table
    equals a full load over all files.
    """
    from pyspark.sql import functions as F

    from quarry.plans.transit_reports import merge_stop_event_delivery, read_events_table
    from quarry.sources.tables import read_raw_transit

    t = _t(spark, root)
    raw = read_raw_transit(spark, root, "stop_events")
    if split is None:
        files = raw.select("src_file").distinct()
        middle = files.orderBy("src_file").offset(files.count() // 2).first()
        split = middle[0] if middle else ""
    out = out_dir or scratch_path(spark, "stop-events-merge")
    table, quarantine = f"{out}/stop_events", f"{out}/stop_events_quarantine"
    merge_stop_event_delivery(spark, table, quarantine, "initial", raw.where(F.col("src_file") < split), t["trips"], t["stops"])
    merge_stop_event_delivery(spark, table, quarantine, "later", raw.where(F.col("src_file") >= split), t["trips"], t["stops"])
    return read_events_table(spark, table)


def stop_to_stop_speeds(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return tf.stop_to_stop_speeds(t["trips"], t["stop_events"], read_table(spark, root, "odometer_readings"))


def line_od_flows(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return tf.line_od_flows(t["trips"], t["stop_events"])


def line_pair_transfer_volume(spark: SparkSession, root: str, min_wait_s: float = 60, max_wait_s: float = 600) -> DataFrame:
    t = _t(spark, root)
    return tf.line_pair_transfer_volume(t["trips"], t["stop_events"], t["line_stops"], min_wait_s, max_wait_s)


def estimated_stop_times(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return tt.estimated_stop_times(t["trips"], t["line_stops"], t["stop_events"])


def delay_carried_to_next_trip(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return tt.delay_carried_to_next_trip(t["trips"], t["stop_events"])


def excess_wait_by_line_stop(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return tt.excess_wait_by_line_stop(t["trips"], t["stop_events"])


def ridership_by_day_type(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return tt.ridership_by_day_type(t["transit_lines"], t["trips"], t["stop_events"], read_table(spark, root, "service_calendar"))


def earliest_arrivals(spark: SparkSession, root: str, origin: str = tn.DEFAULT_ORIGIN, start: str = tn.DEFAULT_START) -> DataFrame:
    t = _t(spark, root)
    return tn.earliest_arrivals(t["stops"], t["line_stops"], t["trips"], origin, start)


def delay_prediction_model(spark: SparkSession, root: str) -> DataFrame:
    from quarry.plans.models import delay_prediction_model as train_and_score

    t = _t(spark, root)
    return train_and_score(t["trips"], t["stop_events"])


def ridership_forecast(spark: SparkSession, root: str) -> DataFrame:
    from quarry.plans.models import ridership_forecast as forecast

    t = _t(spark, root)
    return forecast(t["trips"], t["stop_events"])


#: Where each transit table's CSV files lie in a delivery folder.
CSV_FILES = {"transit_lines": "lines.csv", "stops": "stops.csv", "line_stops": "line_stops.csv", "trips": "trips", "stop_events": "stop_events"}


def load_transit_csv(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load a folder of CSV files and return every event with its trip, line and stop.

    The five typed tables, the rejected rows with rule and column
    (``quarantine``) and the rows read per table (``report``) are written as one
    new version under ``target``.  ``trips`` and ``stop_events`` are folders of
    files, whose paths give the order in which the first row of a key wins.
    """
    target = target or scratch_path(spark, "transit-tables")
    raws = {name: csv_scan(spark, f"{folder}/{files}", TRANSIT_COLUMNS[name]) for name, files in CSV_FILES.items()}
    loads = load_all(raws, lambda df: stored(df, "transit-table"))
    version, path = sinks.new_version(target)
    for name, load in loads.items():
        load.table.write.option("compression", "zstd").parquet(f"{path}/{name}")
    tr.transit_violations(loads).write.parquet(f"{path}/quarantine")
    tr.transit_load_report(spark, raws).write.parquet(f"{path}/report")
    sinks.publish(spark, target, version)
    lines, stops, _, trips, events = (sinks.read_current(spark, target, name) for name in CSV_FILES)
    whole = events.join(trips, "trip_id").join(lines, "line_name", "left").join(stops, "stop_name")
    return whole.select(*events.columns, "line_name", "vehicle_type", "scheduled_departure", "vehicle_id", "latitude", "longitude")
