"""Exact quantiles against ``percentile`` and numpy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.operators import quantiles
from tillsight.operators.metrics import sales_kpis

PROBS = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]


@pytest.mark.parametrize("sorted_values", [100_000, 20])
def test_quantiles_equal_percentile_for_every_group(spark, monkeypatch, sorted_values):
    monkeypatch.setattr(quantiles, "SORTED_VALUES", sorted_values)  # with few, ranges are narrowed repeatedly
    rng = np.random.default_rng(1)
    groups = {
        "many": rng.normal(size=5000).tolist(),
        "few": rng.choice([1.5, 3.0, 4.5], 2000).tolist(),
        "one": [7.25],
        "equal": [2.0] * 50,
        "wide": [*(10.0 ** rng.integers(-12, 12, 300)).tolist(), -1.7e308, 1.7e308],
        "missing": [None, None],
    }
    rows = [(g, v) for g, values in groups.items() for v in values] + [("few", None)]
    frame = spark.createDataFrame(rows, "g string, v double").repartition(5)
    expected = {r["g"]: r["q"] for r in frame.where("v IS NOT NULL").groupBy("g").agg(F.percentile("v", PROBS).alias("q")).collect()}
    got = {r["g"]: r["quantiles"] for r in quantiles.exact_quantiles(quantiles.value_counts(frame, "v", ["g"]), PROBS, ["g"]).collect()}
    assert got.keys() == expected.keys() == groups.keys() - {"missing"}
    for g, q in got.items():
        np.testing.assert_allclose(q, expected[g], rtol=1e-12)


def test_groups_are_described_from_one_pass(spark):
    frame = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 6.0), ("a", None), ("b", 4.0), ("c", None)], "g string, v double")
    out = {r["g"]: (r["count"], r["total"], r["mean"], r["std"], r["min"], r["quantiles"], r["max"]) for r in quantiles.describe_groups(frame, "v", ["g"]).collect()}
    assert out["b"] == (1, 4.0, 4.0, None, 4.0, [4.0], 4.0)
    assert out["c"] == (0, None, None, None, None, None, None)
    assert out["a"][:3] == (3, 9.0, 3.0) and math.isclose(out["a"][3], math.sqrt(7)) and out["a"][4:] == (1.0, [2.0], 6.0)


def test_median_of_a_million_distinct_amounts(spark):
    rows = spark.range(1_000_001).select(((F.col("id") * 7919 % 1_000_001) / 8).alias("total_amount"))
    assert sales_kpis(rows).first()["median_amount"] == 500_000 / 8


def test_no_rows(spark):
    row = sales_kpis(spark.createDataFrame([], "total_amount double")).collect()
    assert [tuple(r) for r in row] == [(None,) * 6]
