"""Significance tests and correlations against hand-checked values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.fixtures import tiny_sales
from tillsight.functions.stats import chi2_upper_tail, f_upper_tail, t_two_sided
from tillsight.operators import inference as I
from tillsight.operators import metrics as M


def approx(x, rel=1e-5):
    return pytest.approx(x, rel=rel, abs=1e-6)


def test_tail_probabilities(spark):
    row = spark.range(1).select(
        t_two_sided(F.lit(1.0), F.lit(1)).alias("t"),
        f_upper_tail(F.lit(3.0), F.lit(2), F.lit(6)).alias("f"),
        chi2_upper_tail(F.lit(5.4), F.lit(1)).alias("c"),
        chi2_upper_tail(F.lit(0.0), F.lit(0)).alias("c0"),
        t_two_sided(F.lit(None).cast("double"), F.lit(3)).alias("tn"),
    ).first()
    assert row.t == approx(0.5)
    assert row.f == approx(0.125)
    assert row.c == approx(0.020137)
    assert row.c0 == 1.0
    assert row.tn is None


def test_anova_tiny(spark):
    r = I.anova(I.group_moments(tiny_sales(spark), "store_location")).first()
    assert (r.groups, r.df_between, r.df_within) == (3, 2, 9)
    assert r.f_statistic == approx(1.210163)
    assert r.p_value == approx(0.342403)
    assert r.significant is False


def test_ttest_against_named_baseline(spark):
    m = I.group_moments(tiny_sales(spark), "store_location")
    got = {r.other_store: r for r in I.ttest_vs_baseline(m, "store_location", baseline="North").collect()}
    assert got["King's Row"].t_statistic == approx(0.998973)
    assert got["King's Row"].p_value == approx(0.356376)
    assert got["South"].t_statistic == approx(-0.486294)
    assert got["South"].p_value == approx(0.644009)
    assert {r.verdict for r in got.values()} == {"not significant"}


def test_ttest_default_baseline_is_top_revenue(spark):
    m = I.group_moments(tiny_sales(spark), "store_location")
    rows = I.ttest_vs_baseline(m, "store_location").collect()
    assert {r.baseline_store for r in rows} == {"South"}
    assert sorted(r.other_store for r in rows) == ["King's Row", "North"]


def test_chi_square_tiny(spark):
    cells = M.contingency_table(tiny_sales(spark), "store_location", "product_category")
    rows = I.chi_square(cells, "store_location", "product_category").collect()
    assert len(rows) == 9
    assert {r.dof for r in rows} == {4}
    assert rows[0].statistic == approx(1.5)
    assert rows[0].p_value == approx(0.826641)


def test_chi_square_yates_for_one_dof(spark):
    cells = spark.createDataFrame([("a", "x", 10), ("a", "y", 20), ("b", "x", 20), ("b", "y", 10)], "r STRING, c STRING, lines BIGINT")
    r = I.chi_square(cells, "r", "c").first()
    assert r.dof == 1
    assert r.statistic == approx(5.4)
    assert r.p_value == approx(0.020137)


def test_chi_square_zero_dof(spark):
    cells = spark.createDataFrame([("a", "x", 10), ("a", "y", 20)], "r STRING, c STRING, lines BIGINT")
    r = I.chi_square(cells, "r", "c").first()
    assert (r.dof, r.statistic, r.p_value) == (0, 0.0, 1.0)


def test_peak_vs_offpeak_tiny(spark):
    got = {r.store_location: r for r in I.peak_vs_offpeak(tiny_sales(spark)).collect()}
    assert got["King's Row"].t_statistic == approx(0.6)
    assert got["King's Row"].p_value == approx(0.609433)
    assert got["North"].t_statistic == approx(-0.673114)
    assert got["North"].p_value == approx(0.570233)
    assert got["South"].t_statistic == approx(2.667892)
    assert got["South"].p_value == approx(0.116459)


def test_weekday_vs_weekend_tiny(spark):
    r = I.weekday_vs_weekend(tiny_sales(spark)).first()
    assert r.t_statistic == approx(-0.485971)
    assert r.p_value == approx(0.637461)
    assert r.direction == "weekend higher"
    assert r.significant is False


def test_correlation_tiny(spark):
    rows = I.correlation_matrix(tiny_sales(spark), ["transaction_qty", "unit_price", "total_amount", "hour"]).collect()
    got = {(r.x, r.y): r.correlation for r in rows}
    assert len(got) == 16
    assert got[("transaction_qty", "total_amount")] == approx(0.937583)
    assert got[("total_amount", "transaction_qty")] == got[("transaction_qty", "total_amount")]
    assert got[("hour", "hour")] == 1.0


def test_degenerate_inputs_give_nulls(spark):
    one = spark.createDataFrame([("a", 1.0, 5.0)], "g STRING, v DOUBLE, k DOUBLE")
    r = I.anova(I.group_moments(one, "g", "v")).first()
    assert r.f_statistic is None and r.p_value is None and r.significant is False
    c = {(x.x, x.y): x.correlation for x in I.correlation_matrix(one, ["v", "k"]).collect()}
    assert set(c.values()) == {None}
    empty = one.where(F.lit(False))
    assert I.weekday_vs_weekend(empty.withColumn("transaction_date", F.current_date()).withColumn("total_amount", F.col("v"))).first().t_statistic is None


def test_merged_moments_equal_direct_moments(spark):
    s = tiny_sales(spark).withColumn("half", F.col("transaction_id") % 2)
    cells = I.group_moments(s, ["store_location", "half"])
    merged = {r.store_location: r for r in I.merge_moments(cells, "store_location").collect()}
    direct = {r.store_location: r for r in I.group_moments(s, "store_location").collect()}
    for k, d in direct.items():
        assert merged[k].n == d.n
        assert merged[k].mean == approx(d.mean)
        assert merged[k].m2 == approx(d.m2)


def test_f_equals_t_squared_for_two_groups(spark):
    s = tiny_sales(spark).where(F.col("store_location").isin("North", "South"))
    m = I.group_moments(s, "store_location")
    f = I.anova(m).first().f_statistic
    t = I.ttest_vs_baseline(m, "store_location").first().t_statistic
    assert f == approx(t * t)


@pytest.mark.parametrize("cells", [[(0, 0, 7), (0, 1, 3), (1, 1, 9)], [(0, 0, 5), (1, 1, 4)], [(0, 0, 5), (0, 1, 2), (2, 1, 9), (3, 0, 4), (3, 2, 8)], [(0, 0, 3), (0, 1, 2)]])
def test_chi_square_needs_only_the_pairs_that_occur(spark, cells):
    rows, columns = sorted({c[0] for c in cells}), sorted({c[1] for c in cells})
    seen = {(r, c): n for r, c, n in cells}
    total = sum(seen.values())
    dof = (len(rows) - 1) * (len(columns) - 1)
    statistic = 0.0
    for r in rows:
        for c in columns:
            expected = sum(n for (a, _), n in seen.items() if a == r) * sum(n for (_, b), n in seen.items() if b == c) / total
            away = abs(seen.get((r, c), 0) - expected)
            statistic += (max(away - 0.5, 0) if dof == 1 else away) ** 2 / expected
    frame = spark.createDataFrame(cells, "r int, c int, lines long")
    got = I.chi_square_test(frame, "r", "c").first()
    assert (got.dof, got.statistic) == (dof, approx(statistic if dof else 0.0))
    full = spark.createDataFrame([(r, c, seen.get((r, c), 0)) for r in rows for c in columns], frame.schema)
    table = I.chi_square(full, "r", "c").collect()
    assert len(table) == len(rows) * len(columns) and {t.statistic for t in table} == {got.statistic}


def test_stores_without_a_defined_test_keep_their_row(spark):
    from tillsight.operators import inference as I

    cells = spark.createDataFrame(
        [("a", 2, 10.0, 5.0, 2.0), ("a", 2, 14.0, 7.0, 2.0), ("b", 2, 0.2, 0.1, 0.0), ("b", 1, 0.1, 0.1, 0.0), ("c", 0, None, None, None)],
        "store string, n long, total double, mean double, m2 double",
    )
    merged = {r["store"]: r for r in I.merge_moments(cells, "store").collect()}
    assert merged["b"]["m2"] == 0.0
    assert merged["c"]["n"] == 0
    tests = {r["other_store"]: r for r in I.ttest_vs_baseline(I.merge_moments(cells, "store"), "store").collect()}
    assert set(tests) == {"b", "c"}
    assert tests["c"]["t_statistic"] is None and tests["c"]["verdict"] == "not significant"


def test_every_store_is_a_baseline(spark):
    m = I.group_moments(tiny_sales(spark), "store_location")
    pairs = {tuple(r) for r in I.pairwise_ttests(m).collect()}
    names = ["North", "King's Row", "South"]
    single = {tuple(r) for name in names for r in I.ttest_vs_baseline(m, baseline=name).collect()}
    assert len(pairs) == 6 and pairs == single
