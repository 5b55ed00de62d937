"""Transit loads and queries against their DuckDB reference SQL.

Each reference statement restates a job over the raw tables independently of
the Spark plan; both run over the same Parquet files and must return the same
rows (floats compared to six decimals).
"""

from __future__ import annotations

import datetime
import decimal
import os

import duckdb
import pytest

from quarry.jobs import transit as jt
from quarry.plans import reference_sql

from table_folders import data_folders

RAW_TABLES = ("transit_lines", "stops", "line_stops", "trips", "stop_events")
# Streaming jobs need delivery folders built first; they are compared elsewhere.
BATCH_QUERIES = sorted(n for n in reference_sql.all_queries() if hasattr(jt, n))


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_dir):
    cons = {}
    for folder in data_folders():
        con = duckdb.connect()
        for t in RAW_TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(data_dir, folder, t)}.parquet'")
        cons[folder] = con
    yield cons
    for con in cons.values():
        con.close()


@pytest.mark.parametrize("folder", data_folders())
@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_matches_reference_sql(spark, duck, data_dir, folder, name):
    expected = _rows(duck[folder].execute(reference_sql.transit_sql(name)).fetchall())
    got = _rows(getattr(jt, name)(spark, os.path.join(data_dir, folder)).collect())
    assert got == expected


def test_transfer_stops_threshold(spark, duck, small_dir):
    expected = _rows(duck["sf0.001"].execute(reference_sql.transit_sql("transfer_stops_min3")).fetchall())
    got = _rows(jt.transfer_stops(spark, small_dir, min_lines=3).collect())
    assert got == expected
