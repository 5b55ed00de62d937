"""Exports hold the query's rows, in its order, with nulls."""

from __future__ import annotations

import json

import pytest
from quarry.jobs import transit as jt
from quarry.plans import exports


def written(folder):
    return [json.loads(line) for part in sorted(folder.glob("part-*")) for line in part.read_text().splitlines()]


def test_transit_results_in_query_order(spark, small_dir, tmp_path):
    manifest = {r.query_name: r.row_count for r in jt.export_transit_results(spark, small_dir, f"file:{tmp_path}").collect()}
    assert list(manifest) == [name for name, _, _ in exports.TRANSIT_QUERIES]
    assert {name: len(written(tmp_path / name)) for name in manifest} == manifest
    assert [r["stop_name"] for r in written(tmp_path / "Q7")] == [r.stop_name for r in jt.busiest_stops(spark, small_dir).collect()]
    only = jt.export_transit_results(spark, small_dir, f"file:{tmp_path}/one", "q3").collect()
    assert [r.query_name for r in only] == ["Q3"] and not (tmp_path / "one" / "Q1").exists()
