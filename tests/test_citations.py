"""Citation queries and relevance search against plain Python over made-up papers."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from quarry.plans import citations as pc
from quarry.plans import paper_queries as pq

PAPERS = "arxiv_id string, title string, abstract string, published string, authors array<string>"
WORDS = ["Graph", "graph", "neural", "off", "deep", "sets", "rare", "one"]


@pytest.fixture(scope="module")
def made_up(spark):
    """Papers with repeated and missing authors; links that repeat, miss an id, are padded, or lead to themselves or nowhere."""
    rng = random.Random(6)
    text = lambda n: " ".join(rng.choices(WORDS, k=rng.randint(0, n)))
    papers = [(f"p{i}", text(4), rng.choice([None, text(30)]), f"2024-01-{i % 9 + 10}", rng.choice([None, rng.choices([*"abcdefg", " a", None], k=3)])) for i in range(30)]
    ids = [p[0] for p in papers] + ["gone", "P1", "", None]
    links = [(rng.choice(ids), rng.choice(ids[:12] + ids[28:])) for _ in range(200)] + [(" p1\t", "p2 "), ("p1", "p2")]
    return papers, links, spark.createDataFrame(papers, PAPERS), spark.createDataFrame(links, "citing_id string, cited_id string")


def clean_links(links):
    pairs = {tuple((x or "").strip() for x in pair) for pair in links}
    return {(a, b) for a, b in pairs if a and b and a != b}


def authors_of(papers):
    return {p[0]: {a for a in p[4] or [] if a is not None} for p in papers}


def test_h_index(made_up):
    papers, links, *tables = made_up
    cited, own = Counter(b for _, b in clean_links(links)), defaultdict(list)
    for paper, authors in authors_of(papers).items():
        for author in authors:
            own[author].append(cited[paper])
    want = {a: (len(c), sum(c), max(h for h in range(len(c) + 1) if sum(x >= h for x in c) >= h)) for a, c in own.items()}
    assert {r[0]: tuple(r[1:]) for r in pc.author_h_index(*tables).collect()} == want and " a" in want


def test_cited_together(made_up):
    papers, links, *tables = made_up
    lists, shared = defaultdict(set), defaultdict(Counter)
    for a, b in clean_links(links):
        if b in authors_of(papers):
            lists[a].add(b)
    for cited in lists.values():
        for a, b in combinations(cited, 2):
            shared[a][b] += 1
            shared[b][a] += 1
    want = {(a, at + 1, b, n) for a, own in shared.items() for at, (b, n) in enumerate(sorted(own.items(), key=lambda x: (-x[1], x[0]))[:4])}
    assert set(map(tuple, pc.papers_cited_together(*tables, k=4).collect())) == want and want


def test_citation_rank(made_up):
    papers, links, *tables = made_up
    authors = authors_of(papers)
    cites = {(b, a) for citing, cited in clean_links(links) for b in authors.get(citing, ()) for a in authors.get(cited, ()) if a != b}
    out, rank = Counter(b for b, _ in cites), dict.fromkeys(set().union(*authors.values()), 1.0)
    for _ in range(300):
        rank = {a: 0.15 + 0.85 * sum(rank[b] / out[b] for b, x in cites if x == a) for a in rank}
    found = {r.author: (r.cited_by, r.rank) for r in pc.author_citation_rank(*tables).collect()}
    assert {a: n for a, (n, _) in found.items()} == {a: sum(x == a for _, x in cites) for a in rank}
    assert {a: r for a, (_, r) in found.items()} == pytest.approx(rank, abs=1e-7)


@pytest.mark.parametrize("query", ["rare GRAPH graph", "off", "unknown", "", None])
def test_relevance(made_up, query):
    papers, _, table, _ = made_up
    if query is None:
        query = max((p[3] + "#" + p[0], p[1]) for p in papers if p[1])[1]
        assert pq.newest_title(table) == query
    texts = {p[0]: f"{p[1]} {p[2] or ''}".lower().split() for p in papers}
    mean, want = sum(map(len, texts.values())) / len(texts), {}
    for term in set(query.lower().split()):
        n = sum(term in t for t in texts.values())
        for paper, text in texts.items():
            if f := text.count(term):
                matched, score = want.get(paper, (0, 0.0))
                part = math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(text) / mean))
                want[paper] = matched + 1, score + part
    found = pq.relevance_search(table, query).collect()
    assert {r.arxiv_id: r.matched_terms for r in found} == {p: n for p, (n, _) in want.items()}
    assert {r.arxiv_id: r.score for r in found} == pytest.approx({p: s for p, (_, s) in want.items()})
    assert [r.score for r in found] == sorted((r.score for r in found), reverse=True)
