"""Properties that must hold for any input: histogram counts add up and match
NumPy, group totals add up to the whole, results do not depend on
partitioning, and the small helpers agree with brute force."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillsight.operators import distribution as D
from tillsight.operators import metrics as M

values = st.lists(st.floats(min_value=-1e3, max_value=1e3, allow_nan=False, allow_infinity=False), min_size=1, max_size=60)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(values, st.integers(min_value=1, max_value=12))
def test_histogram_matches_numpy(spark, xs, bins):
    df = spark.createDataFrame([(x,) for x in xs], "x DOUBLE")
    rows = D.histogram(df, "x", bins).orderBy("bin").collect()
    lo, hi = min(xs), max(xs)
    rng = (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)
    expected, _ = np.histogram(xs, bins=bins, range=rng)
    assert [r["count"] for r in rows] == expected.tolist()


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 5), st.floats(0, 100, allow_nan=False)), min_size=1, max_size=40))
def test_group_totals_add_up_and_ignore_partitioning(spark, rows):
    df = spark.createDataFrame(rows, "store_location STRING, transaction_id INT, total_amount DOUBLE")
    one = M.store_performance(df.repartition(1)).collect()
    many = M.store_performance(df.repartition(5)).collect()
    assert sorted((r.store_location, r.transactions, r.rank) for r in one) == sorted((r.store_location, r.transactions, r.rank) for r in many)
    named = sum(r[2] for r in rows if r[0] is not None)
    assert abs(sum(r.total_revenue for r in one) - named) <= 1e-6 * max(1.0, abs(named))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(-5, 5)), min_size=1, max_size=30))
def test_arg_extreme_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k INT, m INT").withColumn("m", F.col("m").cast("double"))
    best = M.arg_extreme(df, "k", "m").first()
    top = max(m for _, m in rows)
    assert best.m == top and best.k == min(k for k, m in rows if m == top)
    low = M.arg_extreme(df, "k", "m", largest=False).first()
    bottom = min(m for _, m in rows)
    assert low.m == bottom and low.k == min(k for k, m in rows if m == bottom)


def feasible(vals, p, band=0.01):
    n = len(vals)
    return any((p - band) * n <= sum(1 for w in vals if w <= v) <= (p + band) * n for v in set(vals))


@SETTINGS
@given(st.lists(st.integers(0, 6), min_size=20, max_size=300))
def test_quantiles_stay_in_band_when_possible(spark, xs):
    # Few distinct values, so tie blocks are large.
    df = spark.createDataFrame([("s", float(x)) for x in xs], "g STRING, v DOUBLE")
    row = D.approx_quantiles_per_group(df, "g", "v").first()
    vals = [float(x) for x in xs]
    for p, q in zip([0.25, 0.5, 0.75, 0.9], [row.q25, row.q50, row.q75, row.q90]):
        if feasible(vals, p):
            below = sum(1 for w in vals if w <= q)
            assert (p - 0.01) * len(vals) <= below <= (p + 0.01) * len(vals), (p, q)
