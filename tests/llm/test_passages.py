"""Benchmark passages against brute force, on small invented texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tillsight.llm import passages

SCHEMA = "doc_id long, text string, items int, n_hit string"


def words(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def plain(docs, items, length):
    """Hit words and items of each document, by looking at every run of words."""
    runs = {}
    for key, text in items:
        own = words(text)
        for p in range(max(1, len(own) - length + 1) if own else 0):
            runs.setdefault(tuple(own[p : p + length]), set()).add(key)
    out = []
    for key, text in docs:
        own, hit, found = words(text), set(), set()
        for n in {len(r) for r in runs}:
            for p in range(len(own) - n + 1):
                if names := runs.get(tuple(own[p : p + n])):
                    hit |= set(range(p, p + n))
                    found |= names
        out.append((key, len(own), sorted(hit), sorted(found - {None})))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    # Few words, so that phrases overlap, repeat and begin alike.
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(["a", "B", "c", "é", "Da"]) for _ in range(n))
    common = text(40)
    docs = [(i, text(rng.randrange(0, 200))) for i in range(60)] + [(100 + i, f"{text(9)}; {common}. {text(5)}") for i in range(40)]
    docs += [(200, None), (201, ""), (202, " .,- "), (None, common), (5, common), (5, common), (203, "A-Ab " * 20000 + common)]
    items = [(i, text(rng.randrange(7, 30))) for i in range(40)] + [(50, common), (50, common), (51, common[:30]), (52, None), (53, "?!"), (None, text(12)), (54, "zz zz")]
    return docs, items


@pytest.mark.parametrize("length, block", [(6, 8 << 20), (6, 300), (40, 8 << 20)])
def test_passages_equal_brute_force(spark, texts, monkeypatch, length, block):
    docs, items = texts
    monkeypatch.setattr(passages, "BENCHMARK_BYTES", block)
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], SCHEMA).repartition(3)
    out = passages.find_passages(frame, spark.createDataFrame(items, "item_id long, text string"), length=length)
    assert out.columns == ["doc_id", "text", "passages", "n_words", "items", "n_hit"]
    flat = lambda runs: [p for r in runs for p in range(r["start"], r["start"] + r["length"])]
    got = [(r["doc_id"], r["n_words"], flat(r["passages"]), r["items"]) for r in out.collect()]
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    expected = plain(docs, items, length)
    assert sorted(got, key=key) == sorted(expected, key=key)
    assert sum(bool(hit) for _, _, hit, _ in expected) >= 40


def test_passages_are_cut_out(spark):
    docs = spark.createDataFrame([(1, "Keep this. One two, THREE four! And this"), (2, None), (3, "one two three four")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "One two three four")], "item_id string, text string")
    out = {r["doc_id"]: (r["text"], r["items"]) for r in passages.find_passages(docs, items, length=4, remove=True).collect()}
    assert out == {1: ("Keep this. And this", ["q"]), 2: (None, []), 3: ("", ["q"])}


def test_suffixes_are_sorted():
    rng = np.random.default_rng(4)
    runs = [rng.integers(0, 3, n) + 50 for n in rng.integers(1, 60, 20)] * 2
    symbols = np.concatenate([np.append(r, k) for k, r in enumerate(runs)])
    assert passages.sort_suffixes(symbols).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:].tolist())


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert passages.find_passages(docs, items).first()["n_hit"] == 0
    assert passages.find_passages(docs.limit(0), items).count() == 0
