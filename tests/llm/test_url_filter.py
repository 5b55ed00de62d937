"""URL rules, and the models' accuracy on URLs that no rule covers."""

from quarry.llm.url_filter import SAMPLE_ROWS, Rule, _sample, filter_urls

RULES = [Rule("allow", "org", "/"), Rule("block", "a.org", "/x"), Rule("allow", "a.org", "/x/y"), Rule("block", "bad.net", "/")]


def test_longest_rule_wins_and_odd_urls(spark):
    urls = ["http://b.A.org/x/1?q#f", "https://a.org/x/y", "http://aa.org/x", "http://a.org", None, "", "a.org/x",
            "http://u://v/w", "x://bad.net/#z", "http://a.org/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, RULES).collect()}
    assert found == {
        0: ("b.a.org", "/x/1", "a.org/x", "block"), 1: ("a.org", "/x/y", "a.org/x/y", "allow"), 2: ("aa.org", "/x", "org/", "allow"),
        3: ("a.org", "", None, found[3][3]), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, found[6][3]),
        7: ("u:", "//v/w", None, found[7][3]), 8: ("bad.net", "/", "bad.net/", "block"), 9: ("a.org", "/x", "a.org/x", "block"),
    }


def test_models_judge_the_rest(spark):
    # invented addresses: one kind of name under either rule, and the same kinds under hosts without a rule
    good = [f"http://news-{i}.paper.{end}/story/{i * 7}" for i in range(150) for end in ("org", "io")]
    bad = [f"http://{host}/casino-bonus/{i * 13}?win=1" for i in range(150) for host in ("bad.net", "worse.io")]
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(good + bad)], "page_id long, url string, host string")
    judged = [r for r in filter_urls(pages, RULES).collect() if r.rule is None]
    right = sum((r.verdict == "allow") == (r.page_id < len(good)) for r in judged)
    assert len(judged) == 300 and right >= 290


def test_no_examples_of_one_class_allows_the_rest(spark):
    pages = spark.createDataFrame([(1, "http://a.io/1"), (2, "http://b.org/1")], "page_id long, url string")
    assert {r.verdict for r in filter_urls(pages, RULES).collect()} == {"allow"}
    assert filter_urls(pages.limit(0), RULES).count() == 0


def test_every_task_keeps_only_its_part_of_the_sample(spark):
    urls = spark.range(2 * SAMPLE_ROWS + 20).selectExpr("concat('http://a.org/', id) as url", "if(id < 10, 'block', 'allow') as verdict")
    sample = _sample(urls)
    assert {r.verdict: r["count"] for r in sample.groupBy("verdict").count().collect()} == {"allow": SAMPLE_ROWS, "block": 10}
    plan = sample._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan and "Window" not in plan
