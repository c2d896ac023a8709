"""Reports agree with the standalone jobs they summarise, and every named
job runs on the smallest tables."""

from __future__ import annotations

import os

import pytest

from tests.fixtures import tiny_sales
from tillsight.jobs import JOBS
from tillsight.plans import analysis, forecasting, reports


def approx(x):
    return pytest.approx(x, rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_significance_report_matches_tests(spark, tables_root, folder):
    root = os.path.join(tables_root, folder)
    rep = {(r.test, r.subject): r for r in reports.significance_report(spark, root).collect()}
    a = analysis.anova_by_store(spark, root).first()
    assert rep[("anova", "all stores")].statistic == approx(a.f_statistic)
    assert rep[("anova", "all stores")].p_value == approx(a.p_value)
    for t in analysis.ttest_vs_baseline_store(spark, root).collect():
        assert rep[("t_test", t.other_store)].statistic == approx(t.t_statistic)
    chi = analysis.chi_square_store_category(spark, root).first()
    assert rep[("chi_square", "store x category")].statistic == approx(chi.statistic)
    for pk in analysis.peak_vs_offpeak(spark, root).collect():
        assert rep[("peak_vs_offpeak", pk.store_location)].statistic == approx(pk.t_statistic)
        assert rep[("peak_vs_offpeak", pk.store_location)].significant == pk.significant
    w = analysis.weekday_vs_weekend(spark, root).first()
    assert rep[("weekday_vs_weekend", "all")].statistic == approx(w.t_statistic)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_report_matches_parts(spark, tables_root, folder):
    root = os.path.join(tables_root, folder)
    r = reports.forecast_report(spark, root).first()
    t = forecasting.trend_summary(spark, root).first()
    m = {x.split: x for x in forecasting.regression_metrics(spark, root).collect()}
    f = forecasting.forecast_summary(spark, root).first()
    assert (r.slope, r.slope_pct, r.change_30d, r.direction) == (approx(t.slope), approx(t.slope_pct), approx(t.change_30d), t.direction)
    assert r.test_mae == approx(m["test"].mae) and r.test_r2 == approx(m["test"].r2)
    assert r.forecast_total == approx(f.forecast_total) and r.forecast_min == approx(f.forecast_min)


def test_every_job_runs_on_small_tables(spark, tables_root):
    root = os.path.join(tables_root, "sf0.001")
    for name, job in JOBS.items():
        df = job(spark, root)
        assert df.count() > 0, name


def test_headlines(spark):
    text = {r["figure"]: r["text"] for r in reports.headlines(tiny_sales(spark)).collect()}
    assert text["Total revenue"] == "$67.00" and text["Best store"] == "South: $29.00" and text["Busiest hour"] == "10:00"
    assert text["Best day"] == "2023-01-07: $24.00" and text["Weakest day"] == "2023-01-03: $7.50"
    assert len(text) == 12
