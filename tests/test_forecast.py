"""Moving averages, splits, trends, the revenue model and forecasts."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.fixtures import daily_181, tiny_sales
from tillsight.operators import forecast as FC
from tillsight.operators import metrics as M
from tillsight.operators import timeseries as TS
from tillsight.plans.reports import forecast_summary_rows


def approx(x, rel=1e-6):
    return pytest.approx(x, rel=rel, abs=1e-6)


def inputs(daily, by=()):
    return TS.chronological_split(TS.calendar_features(daily, by=by), 0.2, by=by)


def test_moving_averages_first_values(spark):
    d = daily_181(spark)
    ma7 = TS.moving_average(d, 7).orderBy("date").collect()
    ma14 = TS.moving_average(d, 14).orderBy("date").collect()
    assert [r.ma_7 for r in ma7[:3]] == [None] * 3 and [r.ma_7 for r in ma7[-3:]] == [None] * 3
    assert ma7[3].ma_7 == approx(2085.285714)
    assert [r.ma_14 for r in ma14[:7]] == [None] * 7 and [r.ma_14 for r in ma14[-6:]] == [None] * 6
    assert ma14[7].ma_14 == approx(2162.142857)


def test_split_sizes(spark):
    s = TS.chronological_split(daily_181(spark)).groupBy("split").count().collect()
    assert {r.split: r["count"] for r in s} == {"train": 144, "test": 37}
    rows = TS.chronological_split(daily_181(spark)).orderBy("date").collect()
    assert all(r.split == "train" for r in rows[:144]) and all(r.split == "test" for r in rows[144:])


def test_linear_trend(spark):
    r = TS.linear_trend(daily_181(spark)).first()
    assert r.slope == approx(20.026424)
    assert r.intercept == approx(2034.400826)
    t = TS.trend_summary(daily_181(spark)).first()
    assert t.slope == approx(20.026424)
    assert t.intercept == approx(2034.400826)
    assert t.direction == "growing"


def test_trend_on_tiny_sales(spark):
    r = TS.trend_stats(M.daily_sales(tiny_sales(spark))).first()
    assert r.slope == approx(0.646907)
    assert r.intercept == approx(11.329897)


def test_day_numbers_count_calendar_days(spark):
    f = TS.calendar_features(M.daily_sales(tiny_sales(spark))).orderBy("date").collect()
    assert [r.day_number for r in f] == [0, 1, 2, 6, 7]


def test_flat_or_short_series_has_no_slope(spark):
    one = spark.createDataFrame([(datetime.date(2024, 1, 1), 5.0)], "date DATE, revenue DOUBLE")
    t = TS.trend_summary(one).first()
    assert t.slope is None and t.direction is None
    flat = spark.createDataFrame([(datetime.date(2024, 1, d), 5.0) for d in (1, 2, 3)], "date DATE, revenue DOUBLE")
    assert TS.trend_summary(flat).first().direction == "declining"


def test_model_coefficients(spark):
    model = FC.fit_linear_model(inputs(daily_181(spark)).where(F.col("split") == "train"))
    got = {r.feature: r.coefficient for r in FC.coefficients_long(model).collect()}
    assert got["day_number"] == approx(20.132117)
    assert got["day_of_week"] == approx(5.374651)
    assert got["is_weekend"] == approx(-102.159339)
    assert got["week_number"] == approx(-0.970911)
    assert got["intercept"] == approx(2050.398799)


def test_model_matches_numpy_least_squares(spark):
    pdf = inputs(daily_181(spark)).where(F.col("split") == "train").toPandas()
    X = np.column_stack([np.ones(len(pdf))] + [pdf[f].to_numpy(float) for f in FC.FEATURES])
    beta, *_ = np.linalg.lstsq(X, pdf["revenue"].to_numpy(float), rcond=None)
    model = FC.fit_linear_model(inputs(daily_181(spark)).where(F.col("split") == "train")).first()
    assert model.intercept == approx(beta[0])
    for i, f in enumerate(FC.FEATURES):
        assert model[f"b_{f}"] == approx(beta[i + 1])


def test_collinear_features_give_minimum_norm_solution(spark):
    d = daily_181(spark)
    feats = TS.calendar_features(d).where((F.col("day_number") >= 1) & (F.col("day_number") <= 143))
    # Days 1..143 lie in one ISO year, so day_number = 7 week + dow + c.
    model = FC.fit_linear_model(feats.withColumn("day_number", F.col("day_number"))).first()
    assert model.b_day_number == approx(19.709492, 1e-5)
    assert model.b_day_of_week == approx(5.797275, 1e-5)
    assert model.b_is_weekend == approx(-102.159339, 1e-5)
    assert model.b_week_number == approx(1.987460, 1e-5)


def test_backtest_metrics(spark):
    i = inputs(daily_181(spark))
    model = FC.fit_linear_model(i.where(F.col("split") == "train"))
    m = {r.split: r for r in FC.regression_metrics(FC.backtest(i, model)).collect()}
    assert (m["train"].rows, m["test"].rows) == (144, 37)
    assert m["train"].mae == approx(24.979627)
    assert m["train"].r2 == approx(0.998792)
    assert m["test"].mae == approx(25.418191)
    assert m["test"].r2 == approx(0.982516)


def test_forecast_total(spark):
    d = daily_181(spark)
    model = FC.fit_linear_model(inputs(d).where(F.col("split") == "train"))
    fc = FC.forecast(d, model, 7).orderBy("date").collect()
    assert [r.date for r in fc] == [datetime.date(2023, 7, 1) + datetime.timedelta(days=k) for k in range(7)]
    assert fc[0].day_name == "Saturday"
    s = FC.forecast_summary(FC.forecast(d, model, 7)).first()
    assert s.days == 7
    assert s.forecast_total == approx(40009.946670)


def test_many_series_fit_like_single_series(spark):
    d = daily_181(spark)
    two = d.withColumn("store", F.lit("a")).unionByName(d.withColumn("store", F.lit("b")).withColumn("revenue", F.col("revenue") * 2))
    model = {r.store: r for r in FC.fit_linear_model(inputs(two, ["store"]).where(F.col("split") == "train"), by=["store"]).collect()}
    single = FC.fit_linear_model(inputs(d).where(F.col("split") == "train")).first()
    assert model["a"].b_day_number == approx(single.b_day_number)
    assert model["b"].b_day_number == approx(2 * single.b_day_number)
    fc = FC.forecast(two, FC.fit_linear_model(inputs(two, ["store"]).where(F.col("split") == "train"), by=["store"]), 7, by=["store"])
    assert fc.count() == 14


def test_store_naive_forecast(spark):
    got = {r.store_location: r.forecast_7d for r in FC.naive_forecast(M.store_daily_revenue(tiny_sales(spark))).collect()}
    assert got["South"] == approx(101.5)
    assert got["North"] == approx(82.25)
    assert got["King's Row"] == approx(33.833333)


def test_feature_importance_order(spark):
    model = FC.fit_linear_model(inputs(daily_181(spark)).where(F.col("split") == "train"))
    ranked = FC.feature_importance(FC.coefficients_long(model)).orderBy("rank").collect()
    assert [r.feature for r in ranked] == ["is_weekend", "day_number", "day_of_week", "week_number"]


def test_store_category_forecast_equals_single_series(spark, tables_root):
    import os

    from tillsight.operators import metrics as Mx
    from tillsight.plans import forecasting
    from tillsight.plans.base import sales

    root = os.path.join(tables_root, "sf0.01")
    many = forecasting.store_category_forecast(spark, root)
    pair = many.select("store_location", "product_category").orderBy("store_location", "product_category").first()
    daily = Mx.daily_sales(
        sales(spark, root).where((F.col("store_location") == pair[0]) & (F.col("product_category") == pair[1]))
    ).select("date", "revenue")
    model = FC.fit_linear_model(inputs(daily).where(F.col("split") == "train"))
    single = {r.date: r.predicted_revenue for r in FC.forecast(daily, model, 7).collect()}
    got = {r.date: r.predicted_revenue for r in many.where((F.col("store_location") == pair[0]) & (F.col("product_category") == pair[1])).collect()}
    assert got.keys() == single.keys() and len(got) == 7
    assert all(got[d] == approx(single[d]) for d in got)


def test_forecasts_are_replayed_week_by_week(spark):
    daily = daily_181(spark).withColumn("store_location", F.lit("Alder"))
    # A second store with a single day has nothing to learn from.
    lone = daily.limit(1).withColumn("store_location", F.lit("Elm"))
    got = {r.method: r for r in FC.compare_methods(daily.union(lone)).collect()}

    rows = sorted(daily_181(spark).collect())
    x = np.array([[i, d.weekday(), d.weekday() >= 5, d.isocalendar()[1]] for i, (d, _) in enumerate(rows)], float)
    y = np.array([r.revenue for r in rows])
    n_train, errors = len(rows) - int(np.ceil(0.2 * len(rows))), {"calendar_model": [], "store_mean": []}
    for end in range(n_train, len(rows), 7):
        ahead = slice(end, end + 7)
        mx, my = x[:end].mean(axis=0), y[:end].mean()
        beta = np.linalg.lstsq(x[:end] - mx, y[:end] - my, rcond=1e-9)[0]
        errors["calendar_model"].extend(my + (x[ahead] - mx) @ beta - y[ahead])
        errors["store_mean"].extend(my - y[ahead])
    assert set(got) == set(errors)
    for method, e in errors.items():
        assert got[method].days == len(e) == 37
        assert (got[method].mae, got[method].bias) == pytest.approx((np.abs(e).mean(), np.mean(e)), rel=1e-6)


def test_report_rows_per_store(spark):
    daily = daily_181(spark)
    stores = daily.withColumn("store_location", F.lit("Alder")).union(daily.limit(1).withColumn("store_location", F.lit("Elm")))
    rows = {r.store_location: tuple(r)[1:] for r in forecast_summary_rows(stores, by=["store_location"]).collect()}
    chain = forecast_summary_rows(daily).first()
    assert [v if isinstance(v, str) else pytest.approx(v) for v in chain] == list(rows["Alder"])
    assert rows["Elm"] == (None,) * 10
