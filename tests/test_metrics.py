"""Breakdowns, distributions and the star builders on small made-up rows."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.fixtures import tiny_raw, tiny_sales
from tillsight.functions.calendar import hour_of_day
from tillsight.functions.stats import round_measure
from tillsight.operators import distribution as D
from tillsight.operators import metrics as M
from tillsight.operators.star import product_dimension


def approx(x, rel=1e-6):
    return pytest.approx(x, rel=rel, abs=1e-6)


def test_mean_price_and_rebuilt_revenue(spark):
    products = {r.product_id: r.unit_price for r in product_dimension(tiny_raw(spark), ("transaction_id",)).collect()}
    assert products[10] == approx(3.0)
    assert M.sales_kpis(tiny_sales(spark)).first().total_revenue == approx(67.0)


def test_describe_amount(spark):
    r = D.describe_columns(tiny_sales(spark), ["total_amount"]).first()
    assert r["count"] == 12
    assert (r.mean, r.std, r.min, r.q25, r.median, r.q75, r.max) == (
        approx(5.583333), approx(3.390048), 2.5, approx(3.0), approx(4.5), approx(6.5), 12.0)


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x DOUBLE")
    r = D.describe_columns(df, ["x"]).first()
    assert (r.q25, r.median, r.q75) == (1.75, 2.5, 4.75)


def test_store_and_category_breakdowns(spark):
    s = tiny_sales(spark)
    stores = {r.store_location: (r.total_revenue, r.transactions, r.rank) for r in M.store_performance(s).collect()}
    assert stores == {"South": (29.0, 4, 1), "North": (23.5, 4, 2), "King's Row": (14.5, 4, 3)}
    cats = {r.product_category: r.total_revenue for r in M.category_performance(s).collect()}
    assert cats == {"Bakery": 28.0, "Coffee": 24.0, "Tea": 15.0}


def test_daily_and_weekday(spark):
    s = tiny_sales(spark)
    daily = {r.date.day: r.revenue for r in M.daily_sales(s).collect()}
    assert daily == {1: 9.0, 2: 17.5, 3: 7.5, 7: 24.0, 8: 9.0}
    wk = {r.day_name: r.total_revenue for r in M.weekday_revenue(s).collect()}
    assert wk == {"Monday": 17.5, "Tuesday": 7.5, "Wednesday": None, "Thursday": None, "Friday": None, "Saturday": 24.0, "Sunday": 18.0}


def test_peak_hour(spark):
    peak = [r for r in M.hourly_traffic(tiny_sales(spark)).collect() if r.is_peak_hour]
    assert [(r.hour, r.transactions) for r in peak] == [(10, 3)]


def test_ties_go_to_lower_hour_and_earliest_day(spark):
    df = spark.createDataFrame(
        [(1, "09:00:00", datetime.date(2024, 1, 2), 1.0), (2, "08:00:00", datetime.date(2024, 1, 1), 1.0)],
        "transaction_id BIGINT, transaction_time STRING, date DATE, revenue DOUBLE",
    ).withColumn("hour", hour_of_day("transaction_time"))
    assert [r.hour for r in M.hourly_traffic(df).collect() if r.is_peak_hour] == [8]
    assert M.daily_extremes(df).first().best_date == datetime.date(2024, 1, 1)


def test_hour_parsing(spark):
    times = ["07:05:12", "7:05:12", "23:59:59", "24:00:00", "25:10:00", "7.45", "n/a", "", " 08:15:00", "08:15:00 ", "08:5:00", None, "08:15:00\n"]
    df = spark.createDataFrame([(t,) for t in times], "t STRING")
    got = [r.h for r in df.select(hour_of_day("t").alias("h")).collect()]
    assert got == [7, 7, 23, None, None, None, None, None, None, None, None, None, None]


def test_histogram_matches_numpy(spark):
    values = [round(0.1 * i, 10) for i in range(31)] + [2.05, 0.3, 0.7]
    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    rows = D.histogram(df, "x", 30).orderBy("bin").collect()
    counts, edges = np.histogram(values, bins=30)
    assert [r["count"] for r in rows] == counts.tolist()
    assert sum(r["count"] for r in rows) == len(values)


def test_histogram_of_a_constant(spark):
    df = spark.createDataFrame([(1.0,), (1.0,)], "x DOUBLE")
    rows = D.histogram(df, "x", 30).orderBy("bin").collect()
    assert rows[0].lower == 0.5 and rows[-1].upper == pytest.approx(1.5)
    assert [r.bin for r in rows if r["count"]] == [15]


def test_grouped_histogram_counts_add_up(spark):
    s = tiny_sales(spark)
    h = D.grouped_histogram(s, "store_location", "total_amount", 30)
    per_store = {r.store_location: r.n for r in h.groupBy("store_location").agg(F.sum("lines").alias("n")).collect()}
    assert per_store == {"North": 4, "King's Row": 4, "South": 4}
    assert h.count() == 90


def test_contingency_fills_zero_cells(spark):
    rows = M.contingency_table(tiny_sales(spark)).collect()
    assert len(rows) == 9 and sum(r.lines for r in rows) == 12


def test_revenue_shares_add_up(spark):
    rows = M.revenue_share(tiny_sales(spark)).collect()
    by_store = {}
    for r in rows:
        by_store[r.store_location] = by_store.get(r.store_location, 0.0) + r.share
    assert all(v == approx(1.0) for v in by_store.values())
    assert None in by_store


def test_first_label_ignores_partitioning(spark):
    rows = [(1, "f1", 1, None), (1, "f1", 2, "b"), (1, "f2", 1, "a")]
    df = spark.createDataFrame(rows, "product_id BIGINT, source_file STRING, source_row BIGINT, product_detail STRING")
    df = df.withColumns({"product_category": F.lit("c"), "product_type": F.lit("t"), "unit_price": F.lit(1.0)})
    for n in (1, 3):
        got = product_dimension(df.repartition(n)).first()
        assert got.product_detail == "b"


def test_rounding_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(v,) for v in [0.125, 2.675, 1.005, 1.015, 0.285]], "x DOUBLE")
    got = [r.r for r in df.select(round_measure("x", 2).alias("r")).collect()]
    assert got == [0.12, 2.68, 1.0, 1.01, 0.28]


def test_results_do_not_depend_on_partitioning(spark):
    s = tiny_sales(spark)
    a = {r.store_location: r.total_revenue for r in M.store_performance(s.repartition(1)).collect()}
    b = {r.store_location: r.total_revenue for r in M.store_performance(s.repartition(7)).collect()}
    assert a == b


def test_filter_group_and_distinct_values(spark):
    s = tiny_sales(spark)
    assert M.filter_group(s, "store_location", "North").count() == 4
    assert M.filter_group(s, "store_location", "North", negate=True).count() == 8
    assert sorted(r.store_location for r in M.distinct_values(s, "store_location").collect()) == ["King's Row", "North", "South"]


def test_preview_is_ordered(spark):
    rows = M.preview(tiny_sales(spark), ["transaction_id"], 5).collect()
    assert [r.transaction_id for r in rows] == [1, 2, 3, 4, 5]


def test_report_formats(spark):
    from tillsight.functions.stats import format_measure, significance_label

    row = spark.range(1).select(
        format_measure(F.lit(1234.5), "currency").alias("c"),
        format_measure(F.lit(12.345), "percent").alias("p"),
        format_measure(F.to_date(F.lit("2024-01-02")), "date").alias("d"),
        significance_label(F.lit(0.01), F.lit(-2.0)).alias("lo"),
        significance_label(F.lit(None).cast("double")).alias("none"),
    ).first()
    assert (row.c, row.p, row.d, row.lo, row.none) == ("$1,234.50", "12.35%", "2024-01-02", "lower", "not significant")


def test_hourly_store_pivot_adds_up(spark):
    s = tiny_sales(spark)
    pivot = M.hourly_store_pivot(s)
    stores = [c for c in pivot.columns if c != "hour"]
    assert sorted(stores) == ["King's Row", "North", "South"]
    per_hour = {r.hour: sum(r[c] or 0 for c in stores) for r in pivot.collect()}
    traffic = {r.hour: r.transactions for r in M.hourly_traffic(s).collect()}
    assert per_hour == traffic
    cell = {r.hour: r["South"] for r in pivot.collect()}
    assert cell[6] is None and cell[10] == 2


def test_distributed_rank_matches_single_window(spark):
    df = spark.range(500).select((F.col("id") % 37).cast("double").alias("v"), F.col("id").cast("string").alias("k"))
    order = [F.col("v").desc(), F.col("k").asc()]
    one = {r.k: r["rank"] for r in M.rank_by(df, order).collect()}
    many = {r.k: r["rank"] for r in M.rank_by(df.repartition(7), order, fits_one_task=False).collect()}
    assert one == many and sorted(many.values()) == list(range(1, 501))


def test_store_ranks_without_one_task(spark):
    s = tiny_sales(spark)
    a = {r.store_location: r["rank"] for r in M.store_performance(s).collect()}
    b = {r.store_location: r["rank"] for r in M.store_performance(s, fits_one_task=False).collect()}
    assert a == b == {"South": 1, "North": 2, "King's Row": 3}


def test_ranks_tell_large_totals_apart_and_tie_equal_rows(spark):
    amounts = [0.1, 0.2, 0.3, 1e8 / 3]
    rows = [("A", 100_000_000_000.0), ("B", 100_000_000_004.0)]
    rows += [("Old name", a) for a in amounts] + [("New name", a) for a in reversed(amounts)]
    sales = spark.createDataFrame([(i, *r, r[0], r[0]) for i, r in enumerate(rows)], "transaction_id BIGINT, store_location STRING, total_amount DOUBLE, product_category STRING, product_detail STRING")
    expected = ["B", "A", "New name", "Old name"]
    for ranked in (M.store_performance(sales), M.category_performance(sales), M.top_products(sales)):
        assert [r[c] for r in ranked.orderBy("rank").collect() for c in ranked.columns if isinstance(r[c], str)] == expected
    gap = M.store_revenue_gap(sales).first()
    assert (gap.best_store, gap.worst_store) == ("B", "Old name")


def test_stores_that_differ_in_case_only_get_columns_of_their_own(spark, scratch):
    rows = [(1, 8, "Alder"), (2, 8, "alder"), (3, 9, "alder"), (4, 9, "Birch")]
    pivot = M.hourly_store_pivot(spark.createDataFrame(rows, "transaction_id long, hour int, store_location string"))
    pivot.write.parquet(f"{scratch}/pivot")
    back = spark.read.parquet(f"{scratch}/pivot").orderBy("hour")
    assert back.columns == ["hour", "Alder", "Birch", "alder (2)"]
    assert [tuple(r) for r in back.collect()] == [(8, 1, None, 1), (9, None, 1, 1)]
