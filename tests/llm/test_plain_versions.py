"""Operators against plain versions of the same rules, on small invented rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tillsight.llm import bpe, fingerprints, importance, licenses, neighbours, toxicity, url_filter


def test_judged_pages_equal_a_plain_version(spark):
    # Invented pages: random addresses, some with a canonical link to another one.
    rng = random.Random(7)
    hosts = ["net", "a.net", "b.a.net", "anet", "x.org", "y.x.org", "c.com", "d.com", "e.com"]
    address = lambda: f"http://{rng.choice(hosts)}/{rng.choice(['', 'en/', 'en/1', 'de/'])}{rng.choice(['', '', '?q=1'])}"
    pages = [(i, address(), f'<link rel="canonical" href="{address()}">' if rng.random() < 0.3 else "") for i in range(60)]
    rules = [("net/", "block"), ("a.net/en/", "allow"), ("x.org/", "block"), ("y.x.org/de/", "allow")]

    def ruled(url):
        host, slash, rest = url[7:].partition("/")
        path = slash + rest.partition("?")[0]
        fits = [r for r in rules if (host == r[0].split("/")[0] or host.endswith("." + r[0].split("/")[0])) and path.startswith(r[0][r[0].index("/") :])]
        return max(fits, key=lambda r: len(r[0]), default=(None, None))

    group = {}
    for _, url, html in pages:
        ends = [url, *re.findall(r'href="([^"]*)"', html)]
        joined = set().union(*(group.get(e, {e}) for e in ends))
        group |= {e: joined for e in joined}

    def verdict(url):
        known = {ruled(e)[1] for e in group[url]} - {None}
        return ruled(url)[1] or ("block" if known == {"block"} else "allow")

    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    judged = url_filter.judge_pages(frame, rules, url_filter.page_links(frame))
    found = sorted((r["page_id"], r["rule"], r["verdict"]) for r in judged.collect())
    assert found == [(i, ruled(url)[0], verdict(url)) for i, url, _ in pages]
    assert any(ruled(url)[0] is None and verdict(url) == "block" for _, url, _ in pages)


def test_licences_are_found_where_a_run_of_words_reaches_the_threshold(spark):
    # An invented notice with more and more of its words replaced, between other words.
    rng = random.Random(8)
    notice = "You may copy and share this fine work with all your friends if you keep this line in every copy".split(" ")
    pairs = lambda words: {(a.lower(), b.lower()) for a, b in zip(words, words[1:])}
    dice = lambda a, b: 2 * len(a & b) / (len(a) + len(b))
    rows, best = [], {}
    for i in range(40):
        changed = [f"x{rng.randrange(99)}" if rng.random() < i / 200 else w for w in notice]
        words = ["before", "it", *changed, "after", "it"]
        rows.append((i, " ".join(words)))
        best[i] = max(dice(pairs(words[a:b]), pairs(notice)) for a in range(len(words)) for b in range(a + 2, len(words) + 1))
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), templates={"Own": [" ".join(notice)]}).collect()
    assert {r["doc_id"] for r in found} == {i for i, d in best.items() if d >= 0.8}
    assert 0 < len(found) < len(rows)
    for r in found:
        assert abs(r["similarity"] - dice(pairs(r["passage"].split(" ")), pairs(notice))) < 1e-9
        assert r["similarity"] <= best[r["doc_id"]] + 1e-9


def test_gradients_equal_differences_of_the_loss():
    batch = toxicity._read(pa.array(["some words and more words", "others follow here", "one"]))
    signs = lambda codes: np.linspace(-1, 1, len(codes))
    words, grams = np.unique(batch.words), np.unique(batch.grams)
    net = toxicity.Network(words, grams, signs(words), signs(grams))
    starts, texts = toxicity._windows(batch.first)
    entries, at = net.entries(batch), net.places(batch, starts, texts)
    factor = np.linspace(0.5, 1.5, len(starts))
    loss = lambda: float((net.forward(net.project(net.inputs(batch, entries)), at) * factor).sum())
    gradients = net.gradients(batch, entries, at, lambda logits: factor)
    rng = np.random.default_rng(1)
    assert gradients.keys() == net.weights.keys()
    for name, gradient in gradients.items():
        kept = net.weights[name]
        # The direction of the gradient itself, and some noise.
        way = gradient / np.linalg.norm(gradient) + rng.normal(0, 0.1 / np.sqrt(gradient.size), gradient.shape)
        if name in ("word", "gram"):
            way[0] = 0  # unknown ones have no vector
        sides = []
        for step in (0.01, -0.01):
            net.weights[name] = (kept + step * way).astype(np.float32)
            sides.append(loss())
        net.weights[name] = kept
        assert np.isclose((sides[0] - sides[1]) / 0.02, (gradient * way).sum(), rtol=0.02, atol=1e-3), name


def test_empty_tables_and_columns_with_the_names_of_results(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(1, "some words", "x", "x"), (2, None, None, None), (2, "", "x", "x"), (None, "some words", "x", "x")]
    for data in ([], rows):
        named = lambda *names: spark.createDataFrame(data, f"doc_id long, text string, {names[0]} string, {names[1]} string")
        assert fingerprints.add_fingerprints(named("fingerprint", "size"), {"fingerprint": "text"}).count() == len(data)
        assert bpe.encode_text(named("ids", "decoded"), vocabulary).count() == len(data)
        scored = toxicity.add_toxicity(named("toxicity", "score"), None)
        assert scored.columns.count("toxicity") == 1 and scored.count() == len(data)
        labels = spark.createDataFrame([(1, 1)] if data else [], "doc_id long, quality int")
        assert importance.select_good(named("quality", "label"), labels).count() == len(data)
        pages = named("host", "verdict").withColumnRenamed("text", "url")
        judged = url_filter.judge_pages(pages, [("net/", "block")], spark.createDataFrame([], "source string, target string"))
        assert judged.columns.count("host") == 1 and judged.count() == len(data)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(vectors, F.col("vec_id") % 100 == 0).count() == 0
