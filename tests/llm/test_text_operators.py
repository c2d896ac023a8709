"""Text operators against brute force, round trips and odd rows, on small invented texts."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillsight.llm import bpe, fingerprints, importance, licenses, ngram_join, pack, substrings, toxicity

SCHEMA = "doc_id long, text string, part int, row string"


def words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with shared passages, copies, repeated and null keys, and columns named like internal ones."""
    rng = random.Random(1)
    passage = words(rng, 60)
    texts = [words(rng, rng.randrange(5, 120)) for _ in range(40)]
    texts += [f"{words(rng, 9)}\n{passage}  {words(rng, 8)}" for _ in range(12)]
    base = words(rng, 150).split(" ")
    for k in range(8):  # near copies
        copy = base.copy()
        copy[10 * k] = f"edit{k}"
        texts.append(" ".join(copy))
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    rows += [(100, None, None, None), (101, "", 2, "y"), (102, " \n\t ", 2, "y"), (None, texts[3], 3, "z"), (5, texts[41], 3, "z"), (5, texts[41], 3, "z"), (103, texts[0], 0, ""), (104, "one", 0, "")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3), rows


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_equals_the_tokenizers_library(name):
    tokenizers = pytest.importorskip("tokenizers")
    known, own = tokenizers.Tokenizer.from_file(path(name)), bpe.Vocabulary(path(name))
    rng = random.Random(2)
    letters = list("aabst'' \n\t.,!1２é́Σ😀 rvelmd漢<|")
    texts = ["", "  ", "a<|endoftext|> 's", "a" * 3000, "ΑΣ İstanbul"] + ["".join(rng.choices(letters, k=rng.randrange(50))) for _ in range(3000)]
    ids, offsets = own.encode(texts)
    encoded = [e.ids for e in known.encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == encoded
    if name.startswith("word"):
        assert own.decode(ids, offsets).to_pylist() == [known.decode(e, skip_special_tokens=False) for e in encoded]


def test_packing_holds_every_id_once(docs):
    frame, rows = docs
    pieces = pack.pack(frame.dropDuplicates(["doc_id"]), path("byte_bpe_50k.json"), capacity=64).toPandas()
    used = pieces.groupby("sequence_id")["length"].sum()
    assert used.max() <= 64
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all()
    vocabulary = bpe.Vocabulary(path("byte_bpe_50k.json"))
    texts = {i: t or "" for i, t, *_ in rows}
    for key, own in pieces.dropna(subset=["doc_id"]).sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4")
        assert ids.tolist() == [*vocabulary.encode([texts[key]])[0], 1]


def test_differencing_balances():
    sizes = np.random.default_rng(0).integers(1, 500, 300)
    window = pack.difference(sizes, 20)
    loads = np.bincount(window, weights=sizes)
    assert len(loads) == 20 and loads.max() - loads.min() <= 20


def test_repeats_equal_brute_force(docs):
    frame, rows = docs
    last = 1 << 62
    split = [(last if i is None else i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows]
    least = {}
    for i, w in split:
        for p in range(len(w) - 12):
            g = tuple(w[p : p + 13])
            least[g] = min(least.get(g, last + 1), i)
    expected = []
    for i, w in split:
        gone = {q for p in range(len(w) - 12) if least[tuple(w[p : p + 13])] < i for q in range(p, p + 13)}
        expected.append((i, len(gone), [x for q, x in enumerate(w) if q not in gone]))
    out = substrings.remove_repeats(frame)
    assert out.columns == [*frame.columns, "n_words", "n_removed", "repeats"]
    got = [(last if r["doc_id"] is None else r["doc_id"], r["n_removed"], (r["text"] or "").split()) for r in out.collect()]
    assert sorted(got) == sorted(expected)
    assert any(n for _, n, _ in expected)


def test_similar_texts_equal_brute_force(docs):
    frame, rows = docs
    grams = lambda t: frozenset(zip(*[t.split()[k:] for k in range(5)])) or frozenset([tuple(t.split())])
    texts = {t or "" for _, t, *_ in rows}
    near = {t: {u for u in texts if u == t or t.split() and u.split() and len(grams(t) & grams(u)) >= 0.8 * len(grams(t) | grams(u))} for t in texts}
    keys = {t: min([i for i, u, *_ in rows if (u or "") == t and i is not None], default=None) for t in texts}
    least = {}
    for t in texts:  # the smallest key among all texts within reach
        reach, new = set(), {t}
        while new:
            reach |= new
            new = set().union(*(near[u] for u in new)) - reach
        least[t] = min((keys[u] for u in reach if keys[u] is not None), default=None)
    got = ngram_join.similar_texts(frame).collect()
    order = lambda r: (r[0] is None, r[0] or 0, str(r[1:]))
    copies = lambda t: sum((u or "") == t for _, u, *_ in rows)
    assert sorted(((r["doc_id"], r["class_id"], r["n_copies"], r["n_links"]) for r in got), key=order) == sorted(((i, least[t or ""], copies(t or ""), len(near[t or ""]) - 1) for i, t, *_ in rows), key=order)
    assert {r["class_id"] for r in got if r["doc_id"] in range(52, 60)} == {52}
    assert ngram_join.keep_one(frame).filter("doc_id BETWEEN 52 AND 59").count() == 1


def test_links_grow_with_a_group_of_near_copies_not_its_square(spark):
    rng = random.Random(6)
    base = words(rng, 300, 4000).split(" ")
    copies = []
    for k in range(1500):
        copy = base.copy()
        copy[rng.randrange(300)] = f"edit{k}"
        copies.append((k, " ".join(copy)))
    # Texts that share candidates with the group but not its class, and two of them that only each other resemble.
    half = " ".join(base[:200]) + " " + words(rng, 70)
    copies += [(2000, half), (2001, half + " end")]
    out = ngram_join.similar_texts(spark.createDataFrame(copies, "doc_id long, text string")).toPandas()
    assert out.groupby("class_id").size().to_dict() == {0: 1500, 2000: 2}
    # Every pair of near copies is a link, also where the blocks of a group meet.
    assert out.set_index("doc_id")["n_links"].to_dict() == {k: 1499 if k < 2000 else 1 for k, _ in copies}


def test_pairs_that_join_nothing_new_are_left_out():
    left, right = np.array([1, 1, 2, 4, 3, 5]), np.array([2, 3, 3, 5, 4, 1])
    assert ngram_join.joining(left, right).tolist() == [0, 1, 3, 4]


def test_fingerprints_estimate_weighted_jaccard(docs):
    frame, rows = docs
    a, b = "a b c d e f g h i j " * 20, "a b c d e f g h x y " * 20
    terms, weights, offsets = fingerprints.weighted_terms(pa.array([a, b, None]))
    first, second = (dict(zip(terms[x:y], weights[x:y])) for x, y in zip(offsets, offsets[1:3]))
    both = first.keys() | second.keys()
    true = sum(min(first.get(t, 0), second.get(t, 0)) for t in both) / sum(max(first.get(t, 0), second.get(t, 0)) for t in both)
    prints = fingerprints.sample(terms, weights, offsets)
    assert abs((prints[0] == prints[1]).mean() - true) < 0.15
    assert not prints[2].any()
    out = fingerprints.add_fingerprints(frame, {"print": "text"}).collect()
    assert len({bytes(r["print"]) for r in out if r["doc_id"] in (0, 103)}) == 1


def test_licences_are_found_in_lines_and_paragraphs(spark):
    notice = licenses.TEMPLATES["MIT"][1]
    wrapped = notice[:200].rsplit(" ", 1)[0] + "\n" + notice[len(notice[:200].rsplit(" ", 1)[0]) + 1 :]
    rows = [(1, f"Some text.\n{licenses.TEMPLATES['Apache-2.0'][0]}"), (2, f"Title\n\n{wrapped}\n\nEnd"), (3, "No notice at all in this text."), (4, None), (5, "")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {(1, "Apache-2.0"), (2, "MIT")}


def test_each_licence_notice_gets_its_own_name(spark):
    notices = [(name, notice) for name, all_of in licenses.TEMPLATES.items() for notice in all_of]
    frame = spark.createDataFrame([(i, f"Some words before. {notice} And some after.") for i, (_, notice) in enumerate(notices)], "doc_id long, text string")
    found = sorted((r["doc_id"], r["license"]) for r in licenses.find_licenses(frame).collect())
    assert found == [(i, name) for i, (name, _) in enumerate(notices)]
    assert {"GPL-2.0", "LGPL-3.0", "AGPL-3.0", "CC-BY-SA-4.0", "CC-BY-ND-4.0", "CC-BY-NC-SA-4.0", "BSD-2-Clause", "ISC"} <= licenses.TEMPLATES.keys()


def test_licences_are_found_in_comments_and_within_lines(spark):
    # Invented source files and sentences.
    mit = licenses.TEMPLATES["MIT"][1].split(" ")
    lines = [" ".join(mit[i : i + 10]) for i in range(0, len(mit), 10)]
    header = ["Copyright (c) 2020 Some Body", "", *lines, "", "The above copyright notice shall be included in all copies."]
    rows = [(1, "/*\n" + "\n".join(f" * {line}".rstrip() for line in header) + "\n */\nint x;"), (2, "\n".join(f"# {line}" for line in header)), (3, "A small tool for trees. Released under the MIT License. Have fun!"), (4, "Copyright 2020 Some Body. All rights reserved. Contact us.")]
    found = {r["doc_id"]: r for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r["license"] for i, r in found.items()} == {1: "MIT", 2: "MIT", 3: "MIT", 4: "LicenseRef-All-Rights-Reserved"}
    assert found[3]["passage"] == "Released under the MIT License."


def test_importance_sampling_tells_good_text(spark):
    rng = random.Random(3)
    rows = [(i, words(rng, 80) if i % 4 else words(rng, 80).replace(" ", " ### ")) for i in range(200)] + [(None, None), (500, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(100)] + [(1, None)], "doc_id long, quality int")
    out = importance.select_good(frame, labels).collect()
    assert len(out) == len(rows)
    wrong = sum(r["chosen"] != (r["doc_id"] % 4 > 0) for r in out if r["text"])
    assert wrong <= 4


def test_good_texts_without_a_label_are_kept(spark):
    # Invented texts of many rare words, so that each labelled one brings its own words into the model.
    rng = random.Random(5)
    text = lambda kind: " ".join(f"{kind}{rng.randrange(40)}" if rng.random() < 0.15 else f"w{rng.randrange(20000)}" for _ in range(120))
    frame = spark.createDataFrame([(i, text("good" if i % 2 else "bad")) for i in range(600)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    chosen = {r["doc_id"] for r in importance.select_good(frame, labels).filter("chosen").collect()}
    assert sum(i in chosen for i in range(301, 600, 2)) >= 135
    assert sum(i in chosen for i in range(300, 600, 2)) <= 15


def test_kth_largest_is_exact(spark):
    values = spark.range(20000).select((F.col("id") * 7919 % 20011).cast("double").alias("v"))
    exact = sorted((r["v"] for r in values.collect()), reverse=True)
    assert [importance.kth_largest(values, "v", k) for k in (1, 9000, 20000)] == [exact[0], exact[8999], exact[-1]]


def test_toxicity_is_learned_from_labelled_texts(spark):
    # Invented insults in invented text.
    rng = random.Random(4)
    bad = ["grumblefool", "snotwaffle", "dunderclod"]
    rows = []
    for i in range(600):
        w = words(rng, 100).split(" ")
        if i % 5 == 0:
            w[rng.randrange(100)] = rng.choice(bad)
        rows.append((i, " ".join(w)))
    frame = spark.createDataFrame([*rows, (None, None), (900, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    out = toxicity.add_toxicity(frame, toxicity.fit(frame, labels)).collect()
    held = [r for r in out if r["doc_id"] is not None and 400 <= r["doc_id"] < 600]
    assert sum((r["toxicity"] >= 0.5) == (r["doc_id"] % 5 == 0) for r in held) >= 190
    assert all(0 <= r["toxicity"] < 0.5 for r in out if not r["text"])
    assert toxicity.fit(frame, labels.filter("toxic = 0")) is None


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert substrings.remove_repeats(empty).count() == 0
    assert ngram_join.similar_texts(empty).count() == 0
    assert pack.pack(empty, path("byte_bpe_50k.json")).count() == 0
    assert licenses.find_licenses(empty).count() == 0
    assert importance.select_good(empty, spark.createDataFrame([], "doc_id long, quality int")).count() == 0
