"""Approximate queries stay within their stated error on the test tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from tillsight.plans import analysis


def duck(root, sql):
    con = duckdb.connect()
    for t in ["shop_products", "shop_stores", "shop_transactions"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def test_distinct_products_within_five_percent(spark, tables_root):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(tables_root, folder)
        exact = dict(duck(root, "SELECT store_id, count(DISTINCT product_id) FROM shop_transactions WHERE store_id IS NOT NULL GROUP BY 1"))
        got = {r.store_id: r.products_estimate for r in analysis.approx_distinct_products_by_store(spark, root).collect()}
        assert set(got) == set(exact)
        for k, v in exact.items():
            assert abs(got[k] - v) <= 0.05 * v


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_quantiles_within_rank_error(spark, tables_root, folder):
    root = os.path.join(tables_root, folder)
    sales = analysis.enriched_sales(spark, root).select("store_location", "total_amount").toPandas()
    for r in analysis.approx_amount_quantiles_by_store(spark, root).collect():
        v = sales.loc[sales.store_location == r.store_location, "total_amount"].dropna().to_numpy()
        assert r.n == len(v)
        qs = [r.q25, r.q50, r.q75, r.q90]
        assert qs == sorted(qs) and v.min() <= qs[0] and qs[-1] <= v.max()
        for p, q in zip([0.25, 0.5, 0.75, 0.9], qs):
            below = (v <= q).sum()
            assert (p - 0.01) * len(v) <= below <= (p + 0.01) * len(v)


def test_heavy_products(spark, tables_root):
    root = os.path.join(tables_root, "sf0.01")
    n = duck(root, "SELECT count(*) FROM shop_transactions")[0][0]
    exact = dict(duck(root, "SELECT product_id, count(*) FROM shop_transactions WHERE product_id IS NOT NULL GROUP BY 1"))
    got = {r.product_id: r.lines_estimate for r in analysis.approx_heavy_products(spark, root).collect()}
    for k, c in exact.items():
        if c >= 0.011 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    for k, v in got.items():
        assert abs(v - exact[k]) <= 0.001 * n
