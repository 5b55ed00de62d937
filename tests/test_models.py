"""Models over small made-up tables."""

from datetime import date, timedelta

import pytest

from quarry.plans import models
from quarry.plans.models import category_classifier


def test_papers_without_a_category_get_one(spark):
    texts = {"math": "proof theorem lemma algebra", "bio": "protein cell genome enzyme"}
    rows = [(f"{name}{i}", "Study", texts[name], [name]) for name in texts for i in range(40)]
    rows += [("new1", "Study", texts["bio"], []), ("new2", "Theorem", texts["math"], None)]
    found = {r.arxiv_id: r for r in category_classifier(spark.createDataFrame(rows, "arxiv_id string, title string, abstract string, categories array<string>")).collect()}
    assert (found["new1"].predicted_category, found["new2"].predicted_category) == ("bio", "math")
    assert found["new1"].correct is None and found["new2"].true_category is None
    assert len(found) > 2 and all(r.correct for r in found.values() if r.true_category)


@pytest.fixture
def rides(spark):
    trips = [(f"T{i}", f"Route {i % 2}") for i in range(60)]
    events = [(t, f"S{k}", f"2025-01-{1 + i % 28:02d} 0{k}:00:00", f"2025-01-{1 + i % 28:02d} 0{k}:0{i % 5}:00", i) for i, (t, _) in enumerate(trips) for k in range(3)]
    columns = "trip_id string, stop_name string, scheduled string, actual string, passengers_on int"
    times = {c: f"cast({c} as timestamp_ntz)" for c in ("scheduled", "actual")}
    loaded = spark.createDataFrame(events, columns).selectExpr("trip_id", "stop_name", *[f"{v} as {c}" for c, v in times.items()], "passengers_on")
    return spark.createDataFrame(trips, "trip_id string, line_name string"), loaded


def test_delays_are_joined_once(rides):
    found = models.delay_prediction_model(*rides)
    assert any("delays-" in file for file in found.inputFiles())
    assert found.count() > 0 and found.where("predicted_delay_s is null").isEmpty()


def test_forecast_reads_stored_days(rides):
    found = models.ridership_forecast(*rides, weeks=1)
    assert found.inputFiles() and all("daily-boardings-" in file for file in found.inputFiles())
    daily = {}
    for i in range(60):
        daily[i % 2, 1 + i % 28] = daily.get((i % 2, 1 + i % 28), 0) + 3 * i
    got = {(r.line_name, r.service_date): r.forecast_boardings for r in found.collect()}
    want = {}
    for line in (0, 1):
        last = max(day for own, day in daily if own == line)
        for ahead in range(1, 8):
            want[f"Route {line}", date(2025, 1, 1) + timedelta(days=last + ahead - 1)] = daily.get((line, last + ahead - 7), 0)
    assert got == want


def test_topics_read_stored_words(spark):
    rows = [(f"{w}{i}", "Study", f"{w} {w} theory", [w]) for w in ("algebra", "protein") for i in range(10)]
    found = models.topic_clusters(spark.createDataFrame(rows, "arxiv_id string, title string, abstract string, keywords array<string>"), k=2)
    assert found.inputFiles() and all("paper-topics-" in file for file in found.inputFiles())
    assert len({(r.arxiv_id[:7], r.topic) for r in found.collect()}) == 2
