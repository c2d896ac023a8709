"""Vector codes against a plain version in Python integers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tillsight.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, code string, label int"


def plain(rows, parts, size, rounds, scale):
    """Codes and errors by key, and the codebooks, by comparing every part with every entry."""
    whole = {i: [math.floor(scale * float(np.float32(x))) for x in v] for i, v in rows}
    width = len(next(iter(whole.values()))) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(whole[i], p) for i in sorted(whole)[:size]] for p in range(parts)]

    def near(part, book):
        gaps = [sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in book]
        return gaps.index(min(gaps)), min(gaps)

    for _ in range(rounds):
        for p in range(parts):
            held = [[] for _ in books[p]]
            for v in whole.values():
                held[near(cut(v, p), books[p])[0]].append(cut(v, p))
            books[p] = [[sum(x) // len(own) for x in zip(*own)] if own else entry for own, entry in zip(held, books[p])]
    found = {i: [near(cut(v, p), books[p]) for p in range(parts)] for i, v in whole.items()}
    return {i: ("".join(f"{e:02x}" for e, _ in f), sum(g for _, g in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("width", [3, 8])
def test_codes_equal_a_plain_version(spark, width):
    rng = random.Random(1)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, rng.gauss(0, 0.2)]) for _ in range(4 * width)]) for i in range(300)]
    rows += [(400 + i, rows[7][1]) for i in range(100)]  # one common vector
    odd = [(900, None), (901, [None] * 4 * width), (902, [float("nan")] * 4 * width), (903, [float("inf")] * 4 * width), (904, [1.0]), (905, [])]
    frame = spark.createDataFrame([(i, v, "x", None) for i, v in rows + odd], SCHEMA).repartition(3)
    books = vector_codes.fit_codebooks(frame, parts=4, size=5, rounds=3, scale=100)
    expected, entries = plain(rows, 4, 5, 3, 100)
    assert books.entries.tolist() == entries
    assert books.text() == ",".join(str(x) for book in entries for entry in book for x in entry)
    out = vector_codes.add_codes(frame, books)
    assert out.columns == ["vec_id", "embedding", "label", "code", "error"]
    got = {r["vec_id"]: (r["code"], r["error"]) for r in out.collect()}
    assert got == expected | {i: (None, None) for i, _ in odd}


def test_transform_keeps_scaled_distances():
    rng = np.random.default_rng(2)
    a, b = rng.integers(-1000, 1000, (2, 50, 6))
    assert (((vector_codes.transform(a) - vector_codes.transform(b)) ** 2).sum(axis=1) == 8 * ((a - b) ** 2).sum(axis=1)).all()


def test_ties_go_to_the_first_entry():
    entries = np.array([[5, 0], [0, 5], [5, 0]])
    assert [x.tolist() for x in vector_codes.assign(np.array([[0, 0], [5, 0], [4, 4]]), entries)] == [[0, 0, 0], [25, 0, 17]]


def test_few_and_no_vectors(spark):
    empty = spark.createDataFrame([(1, None, None, 1)], SCHEMA)
    assert vector_codes.fit_codebooks(empty) is None
    assert vector_codes.add_codes(empty, None).first()["code"] is None
    two = spark.createDataFrame([(None, [1.0] * 8, None, 1), (3, [-1.0] * 8, None, 1)], SCHEMA)
    books = vector_codes.fit_codebooks(two)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in vector_codes.add_codes(two, books).collect()} == {3: ("00" * 8, 0), None: ("01" * 8, 0)}


def test_components_too_large_for_exact_distances_are_refused():
    with pytest.raises(ValueError, match="exact"):
        vector_codes._whole(vector_codes.pa.array([[1e30] * 8]), 4096, 8)
