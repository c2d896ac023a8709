"""Nearest vectors against brute force, graph components, and page decisions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.llm import neighbours, url_filter
from tillsight.llm.components import components


def test_nearest_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(600, 8)).astype(np.float32)
    vectors[100:140] = vectors[0]  # one common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [1.0] * 3), (None, [1.0] * 8)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = neighbours.nearest(frame, F.col("vec_id") % 50 == 0).toPandas()
    hits = 0
    for q in range(0, 600, 50):
        distance = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(600), distance)) if i != q][:10]
        own = got[got["query_id"] == q].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11))
        np.testing.assert_allclose(own["score"], distance[own["vec_id"]], rtol=1e-12)
        hits += len(set(order) & set(own["vec_id"]))
    assert hits >= 0.9 * 120


@pytest.mark.parametrize("noise", [0.05, 0.08])
def test_vectors_outside_of_tight_groups_find_their_neighbours(spark, noise):
    rng = np.random.default_rng(7)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    vectors = unit(rng.normal(size=(6000, 64)))
    for group in (0, 1):  # two tight groups of a third each
        vectors[group::3] = unit(vectors[group] + noise * rng.normal(size=(2000, 64)))
    vectors = vectors.astype(np.float32)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    got = neighbours.nearest(frame, F.col("vec_id") % 100 == 2).toPandas()
    hits = {True: [], False: []}
    for q, own in got.groupby("query_id"):
        distance = ((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(axis=1)
        hits[q % 3 == 2].append(len(set(np.argsort(distance)[1:11]) & set(own["vec_id"])) / 10)
    assert len(hits[True]) + len(hits[False]) == 60
    assert np.mean(hits[True]) >= 0.9 and np.mean(hits[False]) >= 0.9


def test_equal_distances_go_to_the_smaller_keys(spark):
    # The query, 32 vectors at one distance in shuffled order, and farther ones.
    ring = [[5.0 * (i == k) for k in range(32)] for i in range(32)]
    keys = np.random.default_rng(8).permutation(32) + 1
    rows = [(0, [0.001] * 32)] + [(int(i), v) for i, v in zip(keys, ring)] + [(100 + i, [9.0 + i] * 32) for i in range(20)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    got = neighbours.nearest(frame, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r["vec_id"] for r in got] == list(range(1, 11))


def test_the_usual_length_of_vectors_counts(spark):
    # A malformed vector whose hash comes before those of the normal ones.
    odd = spark.range(1000).select(F.array(F.col("id").cast("float"), F.lit(1).cast("float"), F.lit(2).cast("float")).alias("v")).orderBy(F.xxhash64("v")).first()["v"]
    rows = [(i, [float(i + 1), 1.0]) for i in range(4)] + [(9, odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert neighbours.nearest(frame, F.col("vec_id") == 0).count() == 3


def test_few_vectors_are_all_returned(spark):
    frame = spark.createDataFrame([(i, [float(i + 1), 100.0 * (i % 3)]) for i in range(6)], "vec_id long, embedding array<float>")
    assert neighbours.nearest(frame, F.col("vec_id") == 0).count() == 5


def test_components(spark):
    chain = [(i, i + 1) for i in range(20)]
    edges = spark.createDataFrame([*chain, (50, 49), (51, 50), (7, 7), (None, 3)], "a long, b long")
    got = {r["node"]: r["component"] for r in components(edges).collect()}
    assert got == {**{i: 0 for i in range(21)}, 49: 49, 50: 49, 51: 49}


def test_pages_take_the_decision_of_their_aliases(spark):
    # Invented pages: canonical links and a refresh join addresses.
    link = '<link href="{}" rel="canonical">'
    pages = [
        (1, "http://A.Bad.net/x#part", ""),
        (2, "https://mirror.example.com/p", link.format("http://a.bad.net/x")),
        (3, "https://other.example.com/p", '<meta http-equiv="refresh" content="0; url=https://mirror.example.com/p">'),
        (4, "http://good.bad.net/en/1", ""),
        (5, "http://free.example.com/", ""),
        (6, None, None),
        (7, "no address", link.format("/x")),
    ]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    rules = [("net/", "block"), ("good.bad.net/en/", "allow")]
    out = {r["page_id"]: r for r in url_filter.judge_pages(frame, rules, url_filter.page_links(frame)).collect()}
    assert {i: r["verdict"] for i, r in out.items()} == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow", 7: "allow"}
    assert (out[1]["host"], out[1]["path"], out[1]["rule"]) == ("a.bad.net", "/x", "net/")
    assert out[2]["rule"] is None and (out[6]["host"], out[6]["path"]) == ("", "")


def test_pages_without_an_address_or_with_another_query_stay_apart(spark):
    # Invented pages: two have no address, two differ in their query only.
    link = '<link rel="canonical" href="http://bad.net/x">'
    pages = [(1, "no address", link), (2, "none here", ""), (3, None, link), (4, None, ""), (5, "http://c.com/1?id=1", link), (6, "http://c.com/1?id=2", ""), (7, "https://c.com/1?id=1#top", ""), (8, "http:///x", link), (9, "http:///x", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    out = url_filter.judge_pages(frame, [("net/", "block")], url_filter.page_links(frame)).collect()
    assert {r["page_id"] for r in out if r["verdict"] == "block"} == {5, 7}


def test_relative_links_start_at_the_folder_of_the_page(spark):
    # Invented pages.
    page = "http://a.example.com/en/news/1.html?q=/x/y"
    expected = {
        "de/page.html": "/en/news/de/page.html",
        "../x": "/en/x",
        "../../../x/./y": "/x/y",
        "..": "/en/",
        "./": "/en/news/",
        "/de/../fr/1": "/fr/1",
        "2.html?to=http://b.example.com/": "/en/news/2.html",
        "?page=2": "/en/news/1.html",
    }
    rows = [(page, f'<link rel="canonical" href="{target}">') for target in [*expected, "mailto:someone", ""]]
    rows.append(("http://a.example.com", '<meta http-equiv="refresh" content="0; url=de/1">'))
    links = url_filter.page_links(spark.createDataFrame(rows, "url string, html string"))
    found = links.select("source", url_filter.host_of(F.col("target")).alias("host"), url_filter.path_of(F.col("target")).alias("path")).collect()
    assert {r["host"] for r in found} == {"a.example.com"}
    assert sorted(r["path"] for r in found) == sorted([*expected.values(), "/de/1"])
    frame = spark.createDataFrame([(1, "http://a.example.com/en/1", '<link rel="canonical" href="../de/1">')], "page_id long, url string, html string")
    assert url_filter.judge_pages(frame, [("example.com/de/", "block")], url_filter.page_links(frame)).first()["verdict"] == "block"
