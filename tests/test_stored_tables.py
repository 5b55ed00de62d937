"""Loads that write tables, and the lookups that read them."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from quarry.jobs import papers as jp
from quarry.plans import paper_queries as pq
from quarry.plans import papers_load as pl
from quarry.plans import transit_queries as tq
from quarry.plans.paper_tables import loaded_papers
from quarry.plans.transit_tables import loaded_transit
from quarry.session import stored
from quarry.sources.keyed_tables import read_keyed, update_keyed
from quarry.sources.tables import csv_scan


def test_a_lookup_of_every_value_equals_the_single_lookups(spark, small_dir):
    found = jp.publish_paper_lookups(spark, small_dir, 3).collect()
    answers: dict = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        answers.setdefault((r["kind"], r["value"]), []).append(r["arxiv_id"])
    lookups = {"category": jp.recent_in_category, "author": jp.papers_by_author, "keyword": jp.papers_by_keyword}
    for kind, lookup in lookups.items():
        value = min(v for k, v in answers if k == kind)
        limit = () if kind == "author" else (3,)
        assert answers[kind, value] == [r.arxiv_id for r in lookup(spark, small_dir, value, *limit).collect()]


def test_large_csv_files_keep_their_line_numbers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("n,text\n" + "".join(f'{at},"a, b {at}"\n' for at in range(2, 5_002)))
    (tmp_path / "2.csv").write_text("text,n\nx,2\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    try:
        rows = csv_scan(spark, f"file:{tmp_path}", ["n", "text"], line_breaks=False).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 5_001 and all(int(r.n) == r.src_line for r in rows)


def test_a_repeated_upsert_writes_nothing(spark, small_dir, tmp_path):
    target = f"file:{tmp_path}/items"
    first = jp.upsert_items(spark, small_dir, target)
    again = jp.upsert_items(spark, small_dir, target)
    assert sorted(first.inputFiles()) == sorted(again.inputFiles())
    assert first.count() == first.select("pk", "sk").distinct().count() > 0
    last = {}
    for r in pl.denormalized_items(loaded_papers(spark, small_dir).records, with_order=True).collect():
        place = (tuple(r["_arrival"]), r["_item_pos"])
        if (r.pk, r.sk) not in last or last[r.pk, r.sk][0] < place:
            last[r.pk, r.sk] = (place, tuple(r)[:-2])
    assert sorted(map(repr, map(tuple, first.collect()))) == sorted(repr(row) for _, row in last.values())


def test_an_update_rewrites_only_the_parts_it_touches(spark, tmp_path):
    root, fields = f"file:{tmp_path}/table", "k string, at int, v array<string>"
    rows = [(f"k{i}", i % 3, ["a", None]) for i in range(60)] + [(None, 1, None), ("k1", None, [])]
    table = update_keyed(spark, root, "t", ["k", "at"], spark.createDataFrame(rows, fields), parts=8)
    before = set(table.inputFiles())
    changed = [("k5", 2, ["new"]), (None, 1, ["x"])]
    table = update_keyed(spark, root, "t", ["k", "at"], spark.createDataFrame(changed, fields), spark.createDataFrame([("k1", None), ("none", 3)], "k string, at int"))
    kept = before & set(table.inputFiles())
    assert 5 <= len({f.split("part=")[1].split("/")[0] for f in kept}) < 8
    want = {(k, at): v for k, at, v in rows + changed}
    del want["k1", None]
    assert {(r.k, r.at): r.v for r in table.collect()} == want and table.count() == len(want)
    emptied = update_keyed(spark, root, "t", ["k", "at"], table.limit(0), table)
    assert emptied.count() == 0 and emptied.columns == ["k", "at", "v"]


def test_stale_items_go_once(spark, small_dir, tmp_path):
    target = f"file:{tmp_path}/items"
    items = {(r.pk, r.sk): r for r in jp.upsert_items(spark, small_dir, target).collect()}
    papers = {r.arxiv_id: r for r in loaded_papers(spark, small_dir).papers.collect()}

    def current(p):
        sort = f"{p.published}#{p.arxiv_id}"
        return {(f"PAPER#{p.arxiv_id}", "META"), *((f"CATEGORY#{c}", sort) for c in p.categories),
                *((f"PAPER#{p.arxiv_id}", f"AUTHOR#{a}") for a in p.authors), *((f"PAPER#{p.arxiv_id}", f"KEYWORD#{w}") for w in p.keywords)}

    want = {key for key, r in items.items() if r.arxiv_id in papers and key not in current(papers[r.arxiv_id])}
    removed = jp.remove_stale_items(spark, small_dir, target)
    assert {(r.pk, r.sk) for r in removed.collect()} == want != set() and removed.columns == ["pk", "sk", "arxiv_id", "published"]
    assert {(r.pk, r.sk) for r in read_keyed(spark, target, "items").collect()} == items.keys() - want
    assert jp.remove_stale_items(spark, small_dir, target).count() == 0


def test_citations_count_each_link_once(spark):
    papers = spark.createDataFrame([("a", "A", "2025"), ("b", "B", "2025"), ("c", "C", "2025")], "arxiv_id string, title string, published string")
    links = [("a", "b"), ("a", " b"), ("b", "b"), ("x", "c"), ("b", None), ("a", "missing"), ("", "c"), ("x", "a"), ("b", "a")]
    found = pq.most_cited_papers(papers, spark.createDataFrame(links, "citing_id string, cited_id string"))
    assert [(r["rank"], r["arxiv_id"], r["citations"]) for r in found.collect()] == [(1, "a", 2), (2, "b", 1), (3, "c", 1)]


def test_shares_of_categories_listed_together(spark):
    papers = spark.createDataFrame([("1", ["x", "y", "x"]), ("2", ["x", None]), ("3", ["y", "x"]), ("4", []), ("5", None)], "arxiv_id string, categories array<string>")
    assert [tuple(r) for r in pq.category_cross_listing(papers).collect()] == [("x", "y", 2, 2 / 3, 1.0)]


def test_a_fall_of_exactly_the_threshold_is_a_recovery(spark):
    day = lambda text: datetime.fromisoformat(f"2025-01-06 {text}")
    rows = [("T", "A", day("08:00"), day("08:05")), ("T", "B", day("08:10"), None), ("T", "C", day("08:20"), day("08:23")), ("T", "D", day("08:30"), day("08:31:01"))]
    events = spark.createDataFrame(rows, "trip_id string, stop_name string, scheduled timestamp_ntz, actual timestamp_ntz")
    assert [(r.prev_stop_name, r.stop_name, r.recovered_s) for r in tq.trip_delay_recovery(events).collect()] == [("A", "C", 120.0)]


def test_csv_columns_bind_by_each_file_s_header(spark, tmp_path):
    (tmp_path / "1.csv").write_text('a,b\n1,"x, ""y""\nz"\n2,\n')
    (tmp_path / "2.csv").write_text("more,b,a\n-,w,3\n")
    found = sorted((r.src_file[-5:], r.src_line, r.a, r.b) for r in csv_scan(spark, f"file:{tmp_path}", ["a", "b"]).collect())
    assert found == [("1.csv", 2, "1", 'x, "y"\nz'), ("1.csv", 3, "2", None), ("2.csv", 2, "3", "w")]
    with pytest.raises(ValueError, match="no column c"):
        csv_scan(spark, f"file:{tmp_path}", ["a", "c"])


def test_a_key_is_found_in_few_rows(spark):
    rows = spark.range(400_000).selectExpr("concat('T', id % 100000) as trip_id", "id").repartition(4, "trip_id")
    hit = stored(rows, "keyed-rows", key="trip_id").where("trip_id = 'T4711'")
    assert len(hit.collect()) == 4
    scan = hit._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 40_000


def test_a_load_keeps_each_row_in_one_place(spark, small_dir):
    load = loaded_transit(spark, small_dir)["stop_events"]
    places = load.outcome.groupBy("src_file", "src_line").count()
    assert places.where("count > 1").count() == 0
    assert load.table.count() + load.violations.select("src_file", "src_line").distinct().count() == places.count()
    assert load.table.inputFiles() and all("rejected=" in f for f in load.table.inputFiles())


def test_last_items_compare_keys_without_papers(spark):
    fields = ("source string, file_name string, position long, received_at timestamp_ntz, arxiv_id string, title string, abstract string,"
              " authors array<string>, categories array<string>, published string")
    rows = [("feed", None, at, None, "p1", title, "several words", ["A"], [category], "2024") for at, title, category in ((1, "old", "x"), (2, "new", "y"))]
    items = pl.last_items(spark.createDataFrame(rows, fields))
    found = {(r.pk, r.sk): r.title for r in items.collect()}
    assert found["CATEGORY#x", "2024#p1"] == "old" and found["CATEGORY#y", "2024#p1"] == found["PAPER#p1", "META"] == "new"
    compared = items._jdf.queryExecution().optimizedPlan().toString().split("Window", 1)[1].split("Relation", 1)[0]
    assert "abstract" not in compared


def test_numbering_leaves_large_files_in_place(spark, tmp_path):
    """Without broadcasts by size, as for large files, rows are not shuffled to be numbered."""
    (tmp_path / "a.csv").write_text("a,b\n1,2\n3,4\n")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = csv_scan(spark, f"file:{tmp_path}", ["a", "b"])
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted((r.src_line, r.a, r.b) for r in rows.collect()) == [(2, "1", "2"), (3, "3", "4")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
