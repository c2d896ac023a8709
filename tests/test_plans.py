"""Plan shape: dimensions broadcast behind a size check (salted shuffle join
beyond it), filters and column pruning reach the scan, and no Python runs on
sales rows."""

from __future__ import annotations

import os
import re

from tests.frames import assert_same_rows
from tillsight.operators import metrics as M
from tillsight.operators.joins import join_dimension
from tillsight.operators.star import enrich_sales
from tillsight.plans import analysis
from tillsight.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_dimensions_are_broadcast(spark, tables_root):
    df = analysis.store_performance(spark, os.path.join(tables_root, "sf0.01"))
    text = plan_text(df)
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_scan_is_pruned_and_filtered(spark, tables_root):
    root = os.path.join(tables_root, "sf0.01")
    df = analysis.store_performance(spark, root)
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(store_id), IsNotNull(product_id)]" in text
    read = [s for s in re.findall(r"ReadSchema: struct<([^>]*)", text) if "transaction_id" in s]
    assert read and not any("transaction_time" in s or "transaction_date" in s for s in read)


def test_large_dimension_falls_back_to_salted_join(spark, tables_root):
    root = os.path.join(tables_root, "odd")
    fact, stores, products = (read_table(spark, root, n) for n in ("shop_transactions", "shop_stores", "shop_products"))
    salted = enrich_sales(fact, stores, products, max_broadcast_rows=1, salt_buckets=4)
    text = plan_text(salted)
    assert "BroadcastHashJoin" not in text or "__salt" in salted._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(salted.toPandas(), enrich_sales(fact, stores, products).toPandas())


def test_salted_anti_join_matches(spark, tables_root):
    root = os.path.join(tables_root, "odd")
    fact = read_table(spark, root, "shop_transactions")
    keys = read_table(spark, root, "shop_stores").select("store_id").distinct()
    a = join_dimension(fact, keys, "store_id", how="left_anti", max_broadcast_rows=1, salt_buckets=3)
    b = join_dimension(fact, keys, "store_id", how="left_anti")
    assert_same_rows(a.toPandas(), b.toPandas())


def test_no_python_on_sales_rows(spark, tables_root):
    root = os.path.join(tables_root, "sf0.01")
    for job in (analysis.enriched_sales, analysis.store_performance, analysis.correlation_matrix, analysis.store_amount_histogram):
        text = plan_text(job(spark, root))
        assert "EvalPython" not in text and "MapInPandas" not in text


def test_partial_aggregation_before_shuffle(spark, tables_root):
    s = analysis.sales(spark, os.path.join(tables_root, "sf0.01"))
    text = M.store_performance(s)._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in text and "partial_count" in text
