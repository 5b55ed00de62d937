"""Reference SQL (DuckDB dialect) for the transit loads and queries.

Each statement restates a job's definition over the raw tables, registered as
views under their own names, independently of the Spark plans: tests run both
and compare the rows.  ``LOADED_TRANSIT`` is a CTE list giving the loaded
tables (``lines_l``, ``stops_l``, ``line_stops_l``, ``trips_l``,
``stop_events_l``).
"""

from __future__ import annotations

# Python's str.strip() white space: Unicode White_Space plus 0x1C-0x1F (RE2 syntax).
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_DT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"


def _clean(x: str) -> str:
    return f"NULLIF(regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g'), '')"


def _int32(x: str) -> str:
    return (f"(CASE WHEN regexp_matches({x}, '^[+-]?[0-9]+$') AND TRY_CAST({x} AS HUGEINT) BETWEEN -2147483648 "
            f"AND 2147483647 THEN CAST({x} AS INTEGER) END)")


def _dec(x: str) -> str:
    r = f"round(TRY_CAST({x} AS DECIMAL(38,30)), 6)"
    return (f"(CASE WHEN regexp_matches({x}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') AND abs({r}) < 1000 "
            f"THEN CAST({r} AS DECIMAL(9,6)) END)")


def _ts(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '{_DT}') THEN TRY_CAST(replace({x}, 'T', ' ') AS TIMESTAMP) END)"


def _ok(*conds: str) -> str:
    return " AND ".join(f"COALESCE({c}, FALSE)" for c in conds)


LOADED_TRANSIT = f"""
l_c AS (SELECT src_line, {_clean('line_name')} AS line_name, {_clean('vehicle_type')} AS vehicle_type FROM transit_lines),
l_r AS (SELECT *, CASE WHEN line_name IS NULL THEN 1
               ELSE row_number() OVER (PARTITION BY line_name ORDER BY src_line) END AS rn FROM l_c),
lines_l AS (SELECT line_name, vehicle_type FROM l_r
            WHERE {_ok('line_name IS NOT NULL', 'vehicle_type IS NOT NULL', 'length(line_name) <= 50',
                       'length(vehicle_type) <= 10', 'rn = 1')}),
s_c AS (SELECT src_line, {_clean('stop_name')} AS stop_name, {_clean('latitude')} AS lat_t,
               {_clean('longitude')} AS lon_t FROM stops),
s_t AS (SELECT *, {_dec('lat_t')} AS lat, {_dec('lon_t')} AS lon FROM s_c),
s_k AS (SELECT *, row_number() OVER (PARTITION BY stop_name ORDER BY src_line) AS rn FROM s_t
        WHERE {_ok('stop_name IS NOT NULL', 'length(stop_name) <= 100', 'lat IS NOT NULL', 'lon IS NOT NULL')}),
stops_l AS (SELECT stop_name, lat AS latitude, lon AS longitude FROM s_k WHERE rn = 1),
ls_c AS (SELECT src_line, {_clean('line_name')} AS line_name, {_clean('stop_name')} AS stop_name,
                {_clean('sequence')} AS seq_t, {_clean('time_offset')} AS off_t FROM line_stops),
ls_t AS (SELECT *, {_int32('seq_t')} AS seq, {_int32('off_t')} AS off FROM ls_c),
ls_k AS (SELECT *, row_number() OVER (PARTITION BY line_name, seq ORDER BY src_line) AS rn FROM ls_t
         WHERE {_ok('line_name IS NOT NULL', 'seq IS NOT NULL', 'off IS NOT NULL', 'length(line_name) <= 50',
                    'COALESCE(length(stop_name) <= 100, TRUE)')}),
line_stops_l AS (SELECT line_name, seq AS sequence, stop_name, off AS time_offset FROM ls_k
                 WHERE rn = 1 AND line_name IN (SELECT line_name FROM lines_l)
                   AND (stop_name IS NULL OR stop_name IN (SELECT stop_name FROM stops_l))),
t_c AS (SELECT src_file, src_line, {_clean('trip_id')} AS trip_id, {_clean('line_name')} AS line_name,
               {_clean('scheduled_departure')} AS dep_t, {_clean('vehicle_id')} AS vehicle_id FROM trips),
t_t AS (SELECT *, {_ts('dep_t')} AS dep FROM t_c),
t_k AS (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY src_file, src_line) AS rn FROM t_t
        WHERE {_ok('trip_id IS NOT NULL', 'length(trip_id) <= 20', 'COALESCE(length(line_name) <= 50, TRUE)',
                   'COALESCE(length(vehicle_id) <= 50, TRUE)', '(dep_t IS NULL OR dep IS NOT NULL)')}),
trips_l AS (SELECT trip_id, line_name, dep AS scheduled_departure, vehicle_id FROM t_k
            WHERE rn = 1 AND (line_name IS NULL OR line_name IN (SELECT line_name FROM lines_l))),
e_c AS (SELECT src_file, src_line, {_clean('trip_id')} AS trip_id, {_clean('stop_name')} AS stop_name,
               {_clean('scheduled')} AS sch_t, {_clean('actual')} AS act_t, {_clean('passengers_on')} AS on_t,
               {_clean('passengers_off')} AS off_t FROM stop_events),
e_t AS (SELECT *, {_ts('sch_t')} AS sch, {_ts('act_t')} AS act, {_int32('on_t')} AS p_on, {_int32('off_t')} AS p_off
        FROM e_c),
e_k AS (SELECT *, row_number() OVER (PARTITION BY trip_id, stop_name, sch ORDER BY src_file, src_line) AS rn FROM e_t
        WHERE {_ok('trip_id IS NOT NULL', 'stop_name IS NOT NULL', 'sch IS NOT NULL', 'length(trip_id) <= 20',
                   'length(stop_name) <= 100', '(act_t IS NULL OR act IS NOT NULL)', 'p_on IS NOT NULL',
                   'p_off IS NOT NULL')}),
stop_events_l AS (SELECT trip_id, stop_name, sch AS scheduled, act AS actual, p_on AS passengers_on,
                         p_off AS passengers_off FROM e_k
                  WHERE rn = 1 AND trip_id IN (SELECT trip_id FROM trips_l)
                    AND stop_name IN (SELECT stop_name FROM stops_l)),
ev_l AS (SELECT e.*, t.line_name FROM stop_events_l e JOIN trips_l t USING (trip_id))
"""

_LATE = "actual > scheduled + INTERVAL 120 SECOND"
_DELAY = "(epoch_us(actual) - epoch_us(scheduled)) / 1e6"
_ACT = "(CAST(passengers_on AS BIGINT) + passengers_off)"

TRANSIT_QUERIES = {
    "load_transit_lines": "SELECT line_name, vehicle_type FROM lines_l",
    "load_stops": "SELECT stop_name, latitude, longitude FROM stops_l",
    "load_line_stops": "SELECT line_name, sequence, stop_name, time_offset FROM line_stops_l",
    "load_trips": "SELECT trip_id, line_name, scheduled_departure, vehicle_id FROM trips_l",
    "load_stop_events": "SELECT * FROM stop_events_l",
    "incremental_stop_events_merge": "SELECT * FROM stop_events_l",
    "route_stops": """SELECT ls.stop_name, ls.sequence, ls.time_offset FROM line_stops_l ls
        JOIN lines_l USING (line_name) JOIN stops_l USING (stop_name)
        WHERE ls.line_name = 'Route 20' ORDER BY ls.sequence""",
    "trips_in_time_window": """SELECT trip_id, line_name, scheduled_departure FROM trips_l
        WHERE CAST(scheduled_departure AS TIME) >= TIME '07:00:00' AND CAST(scheduled_departure AS TIME) < TIME '09:00:00'
        ORDER BY scheduled_departure, trip_id""",
    "transfer_stops": """SELECT stop_name, count(DISTINCT line_name) AS line_count FROM line_stops_l
        GROUP BY stop_name HAVING count(DISTINCT line_name) >= 2 ORDER BY line_count DESC, stop_name NULLS LAST""",
    "trip_itinerary": """SELECT e.trip_id, e.stop_name, ls.sequence, e.scheduled, e.actual FROM ev_l e
        JOIN line_stops_l ls ON ls.line_name = e.line_name AND ls.stop_name = e.stop_name
        WHERE e.trip_id = 'T0001' ORDER BY ls.sequence, e.scheduled""",
    "lines_serving_all": """SELECT line_name FROM line_stops_l
        WHERE stop_name IN ('Wilshire / Veteran', 'Le Conte / Broxton')
        GROUP BY line_name HAVING count(DISTINCT stop_name) = 2 ORDER BY line_name""",
    "avg_ridership_by_line": f"""SELECT line_name, avg({_ACT}) AS avg_passengers FROM ev_l
        GROUP BY line_name ORDER BY line_name NULLS LAST""",
    "busiest_stops": f"""SELECT stop_name, CAST(sum({_ACT}) AS BIGINT) AS total_activity FROM stop_events_l
        GROUP BY stop_name ORDER BY total_activity DESC, stop_name LIMIT 10""",
    "delays_by_line": f"""SELECT line_name, count(*) AS delay_count FROM ev_l WHERE {_LATE}
        GROUP BY line_name ORDER BY delay_count DESC, line_name NULLS LAST""",
    "delayed_trips": f"""SELECT trip_id, count(*) AS delayed_stop_count FROM stop_events_l WHERE {_LATE}
        GROUP BY trip_id HAVING count(*) >= 3 ORDER BY delayed_stop_count DESC, trip_id""",
    "above_average_stops": """WITH tot AS (SELECT stop_name, CAST(sum(passengers_on) AS BIGINT) AS total_boardings
        FROM stop_events_l GROUP BY stop_name)
        SELECT * FROM tot WHERE total_boardings > (SELECT avg(total_boardings) FROM tot)
        ORDER BY total_boardings DESC, stop_name""",
    "off_route_events": """SELECT e.trip_id, e.line_name, e.stop_name, e.scheduled FROM ev_l e
        WHERE e.line_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM line_stops_l ls
        WHERE ls.line_name = e.line_name AND ls.stop_name = e.stop_name)""",
    "missing_stop_events": """SELECT t.trip_id, ls.sequence, t.line_name, ls.stop_name,
            t.scheduled_departure + to_minutes(ls.time_offset) AS expected_scheduled
        FROM trips_l t JOIN line_stops_l ls ON ls.line_name = t.line_name
        WHERE t.scheduled_departure IS NOT NULL AND ls.stop_name IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM stop_events_l e WHERE e.trip_id = t.trip_id AND e.stop_name = ls.stop_name
            AND e.scheduled = t.scheduled_departure + to_minutes(ls.time_offset))""",
    "trip_completeness": """WITH pos AS (SELECT t.trip_id, t.line_name, ls.sequence,
            EXISTS (SELECT 1 FROM stop_events_l e WHERE e.trip_id = t.trip_id AND e.stop_name = ls.stop_name
                    AND e.scheduled = t.scheduled_departure + to_minutes(ls.time_offset)) AS served
        FROM trips_l t JOIN line_stops_l ls ON ls.line_name = t.line_name
        WHERE t.scheduled_departure IS NOT NULL AND ls.stop_name IS NOT NULL)
        SELECT trip_id, line_name, count(*) AS positions, CAST(sum(CAST(served AS INT)) AS BIGINT) AS served,
               sum(CAST(served AS INT)) / count(*) AS served_share FROM pos GROUP BY trip_id, line_name""",
    "vehicle_daily_summary": """SELECT vehicle_id, CAST(scheduled_departure AS DATE) AS service_date, count(*) AS trips,
            count(DISTINCT line_name) AS lines, min(scheduled_departure) AS first_departure,
            max(scheduled_departure) AS last_departure
        FROM trips_l WHERE vehicle_id IS NOT NULL AND scheduled_departure IS NOT NULL GROUP BY 1, 2""",
    "vehicle_duty_blocks": """WITH t AS (SELECT vehicle_id, trip_id, scheduled_departure AS d,
            lag(scheduled_departure) OVER (PARTITION BY vehicle_id ORDER BY scheduled_departure, trip_id) AS p
            FROM trips_l WHERE vehicle_id IS NOT NULL AND scheduled_departure IS NOT NULL),
        b AS (SELECT *, sum(CASE WHEN p IS NULL OR d > p + INTERVAL 90 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY vehicle_id ORDER BY d, trip_id ROWS UNBOUNDED PRECEDING) AS block_no FROM t)
        SELECT vehicle_id, CAST(block_no AS INTEGER) AS block_no, min(d) AS block_start, max(d) AS block_end,
               count(*) AS trips FROM b GROUP BY 1, 2""",
    "busiest_stop_per_line": f"""WITH a AS (SELECT line_name, stop_name, CAST(sum({_ACT}) AS BIGINT) AS total_activity
            FROM ev_l WHERE line_name IS NOT NULL GROUP BY 1, 2)
        SELECT line_name, stop_name, total_activity FROM (SELECT *, row_number() OVER (PARTITION BY line_name
            ORDER BY total_activity DESC, stop_name) AS r FROM a) WHERE r = 1""",
    "on_time_by_line_day": f"""SELECT line_name, CAST(scheduled AS DATE) AS service_date, count(*) AS events,
            count(actual) AS observed, count(*) FILTER (WHERE {_LATE}) AS late,
            CASE WHEN count(actual) > 0 THEN 1 - (count(*) FILTER (WHERE {_LATE})) / count(actual) END AS on_time_share
        FROM ev_l GROUP BY 1, 2""",
    "delay_percentiles_by_stop_hour": f"""SELECT stop_name, CAST(hour(scheduled) AS INTEGER) AS hour, count(*) AS n,
            avg({_DELAY}) AS mean_delay_s, quantile_cont({_DELAY}, 0.5) AS p50_delay_s,
            quantile_cont({_DELAY}, 0.9) AS p90_delay_s
        FROM stop_events_l WHERE actual IS NOT NULL GROUP BY 1, 2""",
    "trip_delay_progression": f"""WITH d AS (SELECT trip_id, stop_name, scheduled, {_DELAY} AS delay_s
            FROM stop_events_l WHERE actual IS NOT NULL)
        SELECT trip_id, stop_name, scheduled,
            CAST(row_number() OVER (PARTITION BY trip_id ORDER BY scheduled, stop_name) AS INTEGER) AS stop_index,
            delay_s, delay_s - lag(delay_s) OVER (PARTITION BY trip_id ORDER BY scheduled, stop_name) AS delay_change_s
        FROM d""",
    "trip_load_profile": """SELECT trip_id, stop_name, scheduled, CAST(sum(CAST(passengers_on AS BIGINT) - passengers_off)
            OVER (PARTITION BY trip_id ORDER BY scheduled, stop_name ROWS UNBOUNDED PRECEDING) AS BIGINT) AS load
        FROM stop_events_l""",
    "peak_load_by_trip": """WITH p AS (SELECT trip_id, stop_name, scheduled, sum(CAST(passengers_on AS BIGINT) - passengers_off)
            OVER (PARTITION BY trip_id ORDER BY scheduled, stop_name ROWS UNBOUNDED PRECEDING) AS load
            FROM stop_events_l)
        SELECT trip_id, CAST(load AS BIGINT) AS peak_load, stop_name AS peak_stop, scheduled AS peak_scheduled FROM (
            SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY load DESC, scheduled, stop_name) AS r FROM p)
        WHERE r = 1""",
    "ridership_rollup": f"""SELECT CASE GROUPING(line_name, d, h) WHEN 0 THEN 'line_date_hour' WHEN 1 THEN 'line_date'
                WHEN 3 THEN 'line' ELSE 'all' END AS level,
            line_name, d AS service_date, h AS hour, count(*) AS events, CAST(sum(a) AS BIGINT) AS activity
        FROM (SELECT line_name, CAST(scheduled AS DATE) AS d, CAST(hour(scheduled) AS INTEGER) AS h, {_ACT} AS a FROM ev_l)
        GROUP BY ROLLUP (line_name, d, h)""",
    "daily_ridership_trend": f"""WITH d AS (SELECT line_name, CAST(scheduled AS DATE) AS service_date,
            CAST(sum({_ACT}) AS BIGINT) AS activity FROM ev_l WHERE line_name IS NOT NULL GROUP BY 1, 2)
        SELECT line_name, service_date, activity,
            sum(activity) OVER (PARTITION BY line_name ORDER BY service_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING
                AND CURRENT ROW) / least(7, date_diff('day', min(service_date) OVER (PARTITION BY line_name),
                service_date) + 1) AS mean_7d
        FROM d""",
    "stop_hour_matrix": "SELECT stop_name, "
    + ", ".join(f"CAST(COALESCE(sum(passengers_on) FILTER (WHERE hour(scheduled) = {h}), 0) AS BIGINT) AS h{h:02d}" for h in range(24))
    + ", CAST(sum(passengers_on) AS BIGINT) AS total FROM stop_events_l GROUP BY stop_name",
    "headways_by_stop_line": """SELECT * FROM (SELECT stop_name, line_name, trip_id,
            lag(trip_id) OVER w AS prev_trip_id, actual,
            (epoch_us(actual) - epoch_us(lag(actual) OVER w)) / 1e6 AS headway_s
        FROM ev_l WHERE line_name IS NOT NULL AND actual IS NOT NULL
        WINDOW w AS (PARTITION BY stop_name, line_name ORDER BY actual, trip_id)) WHERE prev_trip_id IS NOT NULL""",
    "bunching_by_line": """WITH h AS (SELECT line_name, (epoch_us(actual) - epoch_us(lag(actual) OVER
            (PARTITION BY stop_name, line_name ORDER BY actual, trip_id))) / 1e6 AS headway_s
            FROM ev_l WHERE line_name IS NOT NULL AND actual IS NOT NULL)
        SELECT line_name, count(*) AS headways, count(*) FILTER (WHERE headway_s < 120) AS bunched,
            (count(*) FILTER (WHERE headway_s < 120)) / count(*) AS bunched_share
        FROM h WHERE headway_s IS NOT NULL GROUP BY line_name""",
    "segment_travel_times": """WITH pos AS (SELECT line_name, sequence, stop_name,
            lead(sequence) OVER (PARTITION BY line_name ORDER BY sequence) AS nseq,
            lead(stop_name) OVER (PARTITION BY line_name ORDER BY sequence) AS nstop
            FROM line_stops_l),
        served AS (SELECT t.trip_id, t.line_name, ls.sequence, e.actual FROM trips_l t
            JOIN line_stops_l ls ON ls.line_name = t.line_name
            JOIN stop_events_l e ON e.trip_id = t.trip_id AND e.stop_name = ls.stop_name
             AND e.scheduled = t.scheduled_departure + to_minutes(ls.time_offset)
            WHERE ls.stop_name IS NOT NULL AND e.actual IS NOT NULL),
        obs AS (SELECT p.line_name, p.sequence AS from_sequence, p.nseq AS to_sequence, p.stop_name AS from_stop,
                p.nstop AS to_stop, (epoch_us(b.actual) - epoch_us(a.actual)) / 1e6 AS v
            FROM pos p JOIN served a ON a.line_name = p.line_name AND a.sequence = p.sequence
            JOIN served b ON b.trip_id = a.trip_id AND b.line_name = p.line_name AND b.sequence = p.nseq
            WHERE p.stop_name IS NOT NULL AND p.nstop IS NOT NULL)
        SELECT line_name, from_sequence, to_sequence, from_stop, to_stop, count(*) AS n, avg(v) AS mean_s,
               quantile_cont(v, 0.5) AS median_s FROM obs GROUP BY 1, 2, 3, 4, 5""",
    "route_lengths": """WITH p AS (SELECT ls.line_name, ls.sequence, CAST(s.latitude AS DOUBLE) AS la,
            CAST(s.longitude AS DOUBLE) AS lo FROM line_stops_l ls JOIN stops_l s USING (stop_name)),
        legs AS (SELECT line_name, la, lo, lag(la) OVER w AS pla, lag(lo) OVER w AS plo FROM p
            WINDOW w AS (PARTITION BY line_name ORDER BY sequence))
        SELECT line_name, count(*) AS positions, COALESCE(sum(2 * 6371.0088 * asin(least(1, sqrt(
            pow(sin(radians(la - pla) / 2), 2) + cos(radians(pla)) * cos(radians(la)) * pow(sin(radians(lo - plo) / 2), 2)
        )))), 0) AS length_km FROM legs GROUP BY line_name""",
    "nearby_stop_pairs": """WITH s AS (SELECT stop_name, CAST(latitude AS DOUBLE) AS la, CAST(longitude AS DOUBLE) AS lo FROM stops_l),
        d AS (SELECT a.stop_name AS stop_a, b.stop_name AS stop_b, 2 * 6371008.8 * asin(least(1, sqrt(
            pow(sin(radians(b.la - a.la) / 2), 2) + cos(radians(a.la)) * cos(radians(b.la)) * pow(sin(radians(b.lo - a.lo) / 2), 2)
            ))) AS distance_m FROM s a JOIN s b ON a.stop_name < b.stop_name
            WHERE abs(a.la - b.la) < 0.01)
        SELECT * FROM d WHERE distance_m <= 250""",
    "transit_load_report": """WITH c AS (SELECT 'transit_lines' AS table_name, count(*) AS n FROM transit_lines
            UNION ALL SELECT 'stops', count(*) FROM stops UNION ALL SELECT 'line_stops', count(*) FROM line_stops
            UNION ALL SELECT 'trips', count(*) FROM trips UNION ALL SELECT 'stop_events', count(*) FROM stop_events)
        SELECT table_name, CAST(n AS BIGINT) AS rows_read FROM c
        UNION ALL SELECT NULL, CAST(sum(n) AS BIGINT) FROM c""",
    "late_arrivals_report": f"""WITH e AS (SELECT src_file, strptime(regexp_extract(src_file, 'stop_events_([0-9]{{8}})', 1), '%Y%m%d')::DATE
            AS file_date, {_ts(_clean('scheduled'))} AS sch FROM stop_events)
        SELECT src_file, any_value(file_date) AS file_date, count(*) AS rows,
            count(*) FILTER (WHERE date_diff('day', CAST(sch AS DATE), file_date) >= 1) AS late_rows,
            CAST(max(date_diff('day', CAST(sch AS DATE), file_date)) AS INTEGER) AS max_days_late
        FROM e GROUP BY src_file""",
    "transfer_stops_min3": """SELECT stop_name, count(DISTINCT line_name) AS line_count FROM line_stops_l
        GROUP BY stop_name HAVING count(DISTINCT line_name) >= 3 ORDER BY line_count DESC, stop_name NULLS LAST""",
}


def transit_sql(name: str) -> str:
    """A complete statement: the loaded-table CTEs followed by the query."""
    body = TRANSIT_QUERIES[name].strip()
    if body.upper().startswith("WITH "):
        return f"WITH {LOADED_TRANSIT.strip()},\n{body[5:]}"
    return f"WITH {LOADED_TRANSIT.strip()}\n{body}"


def all_queries() -> dict[str, str]:
    return {name: transit_sql(name) for name in TRANSIT_QUERIES if name != "transfer_stops_min3"}
