"""Streams over deliveries that are made up for the tests: results don't depend on how many a micro-batch takes."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta

import pytest

from quarry.streaming import papers as sp

START = datetime(2025, 1, 6, 8)
TYPED = "trip_id string, stop_name string, line_name string"


def land(spark, folder, deliveries, schema):
    """One file for each delivery, a second apart."""
    for at, rows in enumerate(deliveries):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/d={at}")
        for name in os.listdir(f"{folder}/d={at}"):
            os.utime(f"{folder}/d={at}/{name}", (1_700_000_000 + at,) * 2)
    return str(folder)


def micro_batches(out):
    return len([name for name in os.listdir(f"{out}/_checkpoint/offsets") if name.isdigit()])


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    """Five deliveries; some records are late, and papers come again with older and newer times."""
    deliveries, seq = [], 0
    for d in range(5):
        rows = []
        for i in range(6):
            seq += 1
            sent = START + timedelta(minutes=50 * d - (100 if i == 3 else 0) + i)
            paper = {"id": f"p{seq % 7}", "title": f"t{seq}", "published": "2024-01-01", "categories": ["a", "b"][: 1 + i % 2], "abstract": f"word{'x' * d}"}
            rows.append((seq, sent, f"feed-{d}", json.dumps(paper) if i != 5 else "{"))
        deliveries.append(rows)
    return land(spark, tmp_path_factory.mktemp("feed"), deliveries, sp.FEED_SCHEMA), deliveries


def test_category_counts_cut_late_records_by_delivery(spark, feed, tmp_path):
    landing, deliveries = feed
    want, newest = {}, None
    for rows in deliveries:
        for _, sent, _, text in rows:
            if text != "{" and (newest is None or sent >= newest - timedelta(hours=1)):
                for category in json.loads(text)["categories"]:
                    key = category, sent.replace(minute=0)
                    want[key] = want.get(key, 0) + 1
        newest = max([r[1] for r in rows] + ([newest] if newest else []))
    for name, size, batches in (("one", 1, 5), ("all", 1 << 30, 1)):
        found = sp.stream_category_counts(spark, landing, str(tmp_path / name), batch_bytes=size)
        assert {tuple(r[:2]): r.records for r in found.collect()} == want
        assert micro_batches(tmp_path / name) == batches


def test_upserts_keep_the_newest_record(spark, feed, tmp_path):
    landing, deliveries = feed
    last = {}
    for seq, sent, _, text in (r for rows in deliveries for r in rows if r[3] != "{"):
        paper = json.loads(text)
        last[paper["id"]] = max(last.get(paper["id"], (START - timedelta(days=9), 0, "")), (sent, seq, paper["title"]))
    for name, size, batches in (("one", 1, 5), ("all", 1 << 30, 1)):
        found = sp.stream_paper_upserts(spark, landing, str(tmp_path / name), batch_bytes=size)
        assert {r.arxiv_id: r.title for r in found.collect()} == {k: v[2] for k, v in last.items()}
        assert micro_batches(tmp_path / name) == batches
