"""Paper jobs against brute-force Python over the loaded paper table."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from quarry.jobs import papers as jp
from quarry.plans import paper_queries as pq
from quarry.plans.paper_tables import loaded_papers

from table_folders import data_folders


@pytest.fixture(scope="module", params=data_folders())
def loaded(request, spark, data_dir):
    root = os.path.join(data_dir, request.param)
    papers = loaded_papers(spark, root).papers
    return root, papers, papers.collect()


def test_paper_ids_unique(loaded):
    _, _, rows = loaded
    ids = [r.arxiv_id for r in rows]
    assert len(ids) == len(set(ids)) and None not in ids


def test_coauthor_pairs_brute_force(loaded):
    _, papers, rows = loaded
    want = Counter()
    for r in rows:
        names = sorted({a for a in (r.authors or []) if a is not None})
        want.update(itertools.combinations(names, 2))
    got = {(x.author_a, x.author_b): x.papers for x in pq.coauthor_pairs(papers).collect()}
    assert got == dict(want)


def test_collaboration_growth_brute_force(loaded):
    _, papers, rows = loaded
    known, want = defaultdict(set), {}
    dated = [r for r in rows if re.match("[0-9]{4}-[0-9]{2}-[0-9]{2}", r.published or "")]
    for r in sorted(dated, key=lambda r: f"{r.published}#{r.arxiv_id}".encode()):
        names = {a for a in r.authors or [] if a is not None}
        for name in names:
            new = names - {name} - known[name]
            known[name] |= new
            want[name, r.published[:7]] = (want.get((name, r.published[:7]), (0, 0))[0] + len(new), len(known[name]))
    got = {(x.author, x.month): (x.new_coauthors, x.total_coauthors) for x in pq.author_collaboration_growth(papers).collect()}
    assert got == want


def test_keyword_cooccurrence_brute_force(loaded):
    _, papers, rows = loaded
    want = Counter()
    for r in rows:
        want.update(itertools.combinations(sorted(set(r.keywords or [])), 2))
    got = {(x.keyword_a, x.keyword_b): x.papers for x in pq.keyword_cooccurrence(papers, 2).collect()}
    assert got == {k: v for k, v in want.items() if v >= 2}


def test_author_paper_counts_brute_force(loaded):
    _, papers, rows = loaded
    want = Counter()
    for r in rows:
        want.update({a for a in (r.authors or []) if a is not None})
    got = {x.author: x.papers for x in pq.author_paper_counts(papers).collect()}
    assert got == dict(want)


def _jaccard(a, b):
    return len(a & b) / len(a | b)


def test_near_duplicates_brute_force(loaded):
    _, papers, rows = loaded
    sets = {r.arxiv_id: set(re.findall("[a-z]{3,}", (r.abstract or "").lower())) for r in rows}
    sets = {k: v for k, v in sets.items() if len(v) >= 5}
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = _jaccard(sets[a], sets[b])
        if j >= 0.9 - 1e-12:
            want[(a, b)] = round(j, 9)
    got = {(x.arxiv_a, x.arxiv_b): round(x.similarity, 9) for x in pq.near_duplicate_abstracts(papers).collect()}
    assert got == want


def test_near_duplicates_lower_threshold(spark):
    # made-up abstracts: two copies, one near copy and an unrelated text
    rows = [("p1", "alpha beta gamma delta epsilon zeta"), ("p2", "alpha beta gamma delta epsilon zeta"),
            ("p3", "alpha beta gamma delta epsilon theta"), ("p4", "one two three four five six"),
            ("p5", None), ("p6", "alpha beta")]
    papers = spark.createDataFrame(rows, "arxiv_id string, abstract string")
    got = {(x.arxiv_a, x.arxiv_b): round(x.similarity, 6) for x in pq.near_duplicate_abstracts(papers, 0.7).collect()}
    assert got == {("p1", "p2"): 1.0, ("p1", "p3"): round(5 / 7, 6), ("p2", "p3"): round(5 / 7, 6)}


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9, 1.0])
def test_near_duplicates_of_common_words(spark, threshold):
    """Made-up abstracts of a few common words, with edited copies."""
    rng = random.Random(5)
    words = ["".join(w) for w in itertools.product("abcd", repeat=3)]
    texts = [rng.sample(words, rng.randint(5, 40)) for _ in range(80)]
    texts += [[rng.choice(words) if rng.random() < 0.05 else w for w in text] for text in texts for _ in range(2)]
    papers = spark.createDataFrame([(f"p{i:03}", " ".join(t)) for i, t in enumerate(texts)], "arxiv_id string, abstract string")
    pairs = itertools.combinations(enumerate(map(set, texts)), 2)
    want = {(f"p{i:03}", f"p{j:03}"): _jaccard(a, b) for (i, a), (j, b) in pairs if min(len(a), len(b)) >= 5 and _jaccard(a, b) >= threshold}
    got = {(x.arxiv_a, x.arxiv_b): x.similarity for x in pq.near_duplicate_abstracts(papers, threshold).collect()}
    assert got == pytest.approx(want) and want


def test_near_duplicates_do_not_meet_on_single_words(spark):
    """30,000 made-up abstracts of 60 out of 200 words: all share words, none is like another."""
    words = "transform(sequence(1, 200), w -> translate(cast(1000 + w as string), '0123456789', 'abcdefghij'))"
    few = f"slice(array_sort({words}, (a, b) -> if(hash(a, id) < hash(b, id), -1, 1)), 1, 60)"
    papers = spark.range(30_000).selectExpr("cast(id as string) arxiv_id", f"array_join({few}, ' ') abstract")
    compared = pq._with_signatures(papers.selectExpr("cast(arxiv_id as long) rep", "split(abstract, ' ') toks"), 0.9)
    met = compared.groupBy("signature").count().selectExpr("sum(count * (count - 1) / 2)").first()[0]
    assert met < 30_000 * 30_000 / 2 / 1_000  # of all pairs
    assert pq.near_duplicate_abstracts(papers).count() == 0


def test_similar_papers_brute_force(loaded):
    _, papers, rows = loaded
    if not rows:
        pytest.skip("no papers")
    target = min(r.arxiv_id for r in rows)
    kw = {r.arxiv_id: set(r.keywords or []) for r in rows}
    scores = []
    for other, s in kw.items():
        if other != target and kw[target] and s:
            j = _jaccard(kw[target], s)
            if j > 0:
                scores.append((-j, other))
    want = [(other, round(-nj, 9)) for nj, other in sorted(scores)[:10]]
    got = [(x.arxiv_id, round(x.similarity, 9)) for x in pq.similar_papers(papers, target, 10).collect()]
    assert got == want


def test_get_paper_by_id_miss_is_empty(loaded):
    _, papers, _ = loaded
    assert pq.get_paper_by_id(papers, "no-such-paper").count() == 0


def test_papers_in_date_range_inclusive(loaded):
    _, papers, rows = loaded
    cats = Counter(c for r in rows for c in set(r.categories or []))
    if not cats:
        pytest.skip("no categories")
    cat = cats.most_common(1)[0][0]
    dated = sorted(r.published[:10] for r in rows if cat in (r.categories or []) and r.published)
    start, end = dated[0], dated[len(dated) // 2]
    want = sorted(r.arxiv_id for r in rows if cat in (r.categories or []) and r.published
                  and start <= r.published[:10] <= end)
    got = sorted(x.arxiv_id for x in pq.papers_in_date_range(papers, cat, start, end).collect())
    assert got == want


def test_full_text_search_counts_tokens(loaded):
    _, papers, rows = loaded
    toks = Counter(w for r in rows for w in re.findall("[a-z]{3,}", (r.abstract or "").lower()))
    if not toks:
        pytest.skip("no text")
    word = sorted(toks, key=lambda w: (toks[w], w))[len(toks) // 2]
    want = {}
    for r in rows:
        n = sum(1 for t in re.findall("[a-z]{3,}", ((r.title or "") + " ").lower() + " " + (r.abstract or "").lower())
                if t == word)
        if n:
            want[r.arxiv_id] = n
    got = {x.arxiv_id: x.occurrences for x in pq.full_text_search(papers, word).collect()}
    assert got == want


def test_author_components_brute_force(spark, loaded):
    root, _, rows = loaded
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        names = sorted({a for a in (r.authors or []) if a is not None})
        for n in names:
            find(n)
        for a, b in zip(names, names[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = Counter(find(a) for a in parent)
    want = {a: (find(a), groups[find(a)]) for a in parent}
    got = {x.author: (x.component, x.component_size) for x in jp.author_components(spark, root).collect()}
    assert got == want
