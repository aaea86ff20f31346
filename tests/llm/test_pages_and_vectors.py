"""URL rules and neighbour search against brute force."""

import numpy as np
import pytest

from review_mart.llm.neighbours import nearest_neighbours
from review_mart.llm.url_rules import judge_urls

RULES = [("org", "/", "allow"), ("a.org", "/x/", "block"), ("a.org", "/x/1", "allow"), ("com", "/x/", "block"), ("b.a.org", "/", "block"), ("a.org", "/both", "allow"), ("a.org", "/both", "block")]
HOSTS = ["a.org", "www.A.org", "b.a.org", "c.b.a.org", "aa.org", "org", "x.com", "com.x", "a.org.", "", "org.evil.net"]
PATHS = ["", "/", "/x/", "/x/12", "/x", "/both/1", "/y?/x/", "/x/#1"]


def judged(host, path):
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (max(fits)[3], max(fits)[2]) if fits else (None, "allow")


def test_longest_rule_wins(spark):
    urls = [f"https://{h}{p}" for h in HOSTS for p in PATHS] + [None, "", "no scheme/x/", "http://a.org/x/1://b"]
    pages = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(urls * 2)], "page_id long, url string, key string")
    rows = judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()
    assert sorted(r.page_id for r in rows) == list(range(len(urls) * 2))
    for r in rows:
        url = urls[r.page_id % len(urls)] or ""
        rest = url.split("://", 1)[1] if "://" in url else ""
        full = rest.split("?")[0].split("#")[0]
        host, slash, path = full.partition("/")
        assert (r.host, r.path) == (host.lower(), slash + path)
        assert (r.rule, r.verdict) == judged(r.host, r.path), url


def test_no_pages_or_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert judge_urls(pages.limit(0), rules).collect() == []
    assert [r.verdict for r in judge_urls(pages, rules.limit(0), otherwise="block").collect()] == ["block"]


def exact(vectors, query, k):
    score = vectors.astype(np.float64) @ vectors[query].astype(np.float64)
    return [int(i) for i in np.lexsort((np.arange(len(vectors)), -score)) if i != query][:k]


def test_neighbours_found_by_the_graph(spark):
    random = np.random.default_rng(4)
    vectors = random.normal(size=(3_000, 24)).astype(np.float32) + random.normal(size=(30, 24)).astype(np.float32).repeat(100, 0)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist(), "extra") for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] + [1.0] * 23, []]
    rows += [(10_000 + 20 * i, v, "extra") for i, v in enumerate(odd)] + rows[:50]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, shard string")
    found = {}
    for r in nearest_neighbours(frame, frame.vec_id % 20 == 0, k=20).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r.score == pytest.approx(float(vectors[r.query_id].astype(float) @ vectors[r.vec_id].astype(float)), rel=1e-12)
    assert sorted(found) == list(range(0, 3_000, 20)) and all(len(v) == 20 == len(set(v)) for v in found.values())
    recall = np.mean([len(set(v) & set(exact(vectors, q, 20))) / 20 for q, v in found.items()])
    assert recall > 0.9


def test_vectors_without_clusters_in_several_shards(spark, monkeypatch):
    """Independent components are the hardest case: nothing leads a search to the neighbours."""
    monkeypatch.setattr("review_mart.llm.neighbours.SHARD", 1_500)
    vectors = np.random.default_rng(8).normal(size=(4_000, 48)).astype(np.float32)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_neighbours(frame, frame.vec_id % 20 == 0, k=20).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    assert len(found) == 200
    assert np.mean([len(v & set(exact(vectors, q, 20))) / 20 for q, v in found.items()]) > 0.95


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 0.0])], "vec_id long, embedding array<float>")
    rows = nearest_neighbours(frame, frame.vec_id == 0).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id, r.score) for r in rows] == [(1, 1, 1.0), (2, 2, 1.0)]
    assert nearest_neighbours(frame.limit(0), frame.vec_id == 0).collect() == []
