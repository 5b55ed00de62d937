"""Result exports: query results as JSON files with a manifest of counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import paper_queries as pq
from quarry.plans import transit_queries as tq
from quarry.sources import sinks

TRANSIT_QUERIES = (
    ("Q1", "route_stops", "Stops of one line in route order"),
    ("Q2", "trips_in_time_window", "Trips departing within a time-of-day window"),
    ("Q3", "transfer_stops", "Stops served by at least two distinct lines"),
    ("Q4", "trip_itinerary", "Events of one trip with their route positions"),
    ("Q5", "lines_serving_all", "Lines serving every listed stop"),
    ("Q6", "avg_ridership_by_line", "Mean boardings plus alightings per stop event by line"),
    ("Q7", "busiest_stops", "Top stops by boardings plus alightings"),
    ("Q8", "delays_by_line", "Late stop events per line"),
    ("Q9", "delayed_trips", "Trips with at least three late stop events"),
    ("Q10", "above_average_stops", "Stops with above-average total boardings"),
)


def transit_query(name: str, t: dict[str, DataFrame]) -> DataFrame:
    """One of the ten fixed transit queries with its default parameters."""
    lines, stops, ls, trips, ev = (t[n] for n in ("transit_lines", "stops", "line_stops", "trips", "stop_events"))
    return {
        "route_stops": lambda: tq.route_stops(lines, stops, ls),
        "trips_in_time_window": lambda: tq.trips_in_time_window(trips),
        "transfer_stops": lambda: tq.transfer_stops(ls),
        "trip_itinerary": lambda: tq.trip_itinerary(trips, ev, ls),
        "lines_serving_all": lambda: tq.lines_serving_all(ls),
        "avg_ridership_by_line": lambda: tq.avg_ridership_by_line(trips, ev),
        "busiest_stops": lambda: tq.busiest_stops(ev),
        "delays_by_line": lambda: tq.delays_by_line(trips, ev),
        "delayed_trips": lambda: tq.delayed_trips(ev),
        "above_average_stops": lambda: tq.above_average_stops(ev),
    }[name]()


def export_transit_results(spark: SparkSession, t: dict[str, DataFrame], out_dir: str, only: str | None = None) -> DataFrame:
    """Write each fixed query's result as JSON records in query order, plus a manifest.

    ``only`` (a query name such as ``Q3``) runs and writes just that query.
    """
    rows = []
    for qname, fn, description in TRANSIT_QUERIES:
        if only is not None and only.upper() != qname:
            continue
        result = transit_query(fn, t).checkpoint(eager=True)
        sinks.write_json_records(result, f"{out_dir.rstrip('/')}/{qname}")
        rows.append((qname, description, result.count()))
    manifest = spark.createDataFrame(rows, "query_name string, description string, row_count bigint")
    manifest.coalesce(1).write.mode("overwrite").json(f"{out_dir.rstrip('/')}/manifest")
    return manifest


PAPER_LOOKUPS = {
    "recent_in_category": (pq.recent_in_category, {"category": None, "limit": 20}),
    "papers_by_author": (pq.papers_by_author, {"author": None}),
    "get_paper_by_id": (pq.get_paper_by_id, {"arxiv_id": None}),
    "papers_in_date_range": (pq.papers_in_date_range, {"category": None, "start": None, "end": None}),
    "papers_by_keyword": (pq.papers_by_keyword, {"word": None, "limit": 20}),
}


def export_paper_results(spark: SparkSession, papers: DataFrame, out_path: str, query_type: str, **params) -> DataFrame:
    """Run one paper lookup and write ``{query_type, parameters, count, results}`` as a JSON document."""
    if query_type not in PAPER_LOOKUPS:
        raise ValueError(f"unknown query type {query_type!r}")
    fn, defaults = PAPER_LOOKUPS[query_type]
    args = {**{k: v for k, v in defaults.items() if v is not None}, **params}
    missing = [k for k, v in defaults.items() if v is None and k not in args]
    if missing:
        raise ValueError(f"missing parameters: {missing}")
    shown = {k: (str(v).lower() if k == "word" else str(v)) for k, v in args.items()}
    count = sinks.write_json_document(fn(papers, **args), out_path, {"query_type": query_type, "parameters": shown})
    return papers.sparkSession.createDataFrame([(query_type, shown, count)], "query_type string, parameters map<string,string>, count bigint")
