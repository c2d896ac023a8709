"""Merging till batches into the fact: newest line per id wins, other rows
stay, and merging the same batch twice changes nothing."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from tillsight.operators import merge
from tillsight.operators.merge import latest_lines, new_store_pairs, split_lines, upsert_lines
from tests.frames import assert_same_rows
from tillsight.plans.warehouse import daily_category_sales, daily_units, merge_batch, product_prices, refresh_dashboard, restated_days
from tillsight.sources.sinks import read_current, read_member, replace_table, replace_tables
from tillsight.sources.tables import POS_LINES_SCHEMA, PRODUCTS_SCHEMA, STORES_SCHEMA, TRANSACTIONS_SCHEMA, read_table

D = datetime.date(2024, 7, 1)
T = datetime.datetime


def fact(spark):
    # Made-up warehouse lines; id 2 appears twice.
    rows = [(1, D, "08:00:00", 1, 10, 100), (2, D, "09:00:00", 1, 10, 100), (2, D, "09:30:00", 2, 10, 100), (3, D, "10:00:00", 1, 11, 100)]
    return spark.createDataFrame(rows, TRANSACTIONS_SCHEMA)


def batch(spark):
    # Made-up till lines: a correction of id 2 exported later, an exact copy,
    # a new id 4 and a line with a null quantity.
    def line(i, qty, f, r, at, store=10, name="Alder"):
        return (i, D, "11:00:00", qty, store, name, 100, 2.0, "c", "t", "d", f, r, at)

    rows = [
        line(2, 5, "exports/10/a.xlsx", 1, T(2024, 7, 2, 1)),
        line(2, 7, "exports/10/b.xlsx", 3, T(2024, 7, 3, 1)),
        line(2, 7, "exports/10/b.xlsx", 3, T(2024, 7, 3, 1)),
        line(4, None, "exports/12/a.xlsx", 1, T(2024, 7, 2, 1), store=12, name=None),
    ]
    return spark.createDataFrame(rows, POS_LINES_SCHEMA)


def test_newest_line_wins(spark):
    w = {r.transaction_id: r for r in latest_lines(batch(spark)).collect()}
    assert w[2].transaction_qty == 7 and w[4].transaction_qty is None


def test_upsert_rows_and_idempotence(spark):
    merged = upsert_lines(fact(spark), batch(spark))
    rows = sorted((r.transaction_id, r.transaction_qty) for r in merged.collect())
    assert rows == [(1, 1), (2, 7), (3, 1), (4, None)]
    again = sorted((r.transaction_id, r.transaction_qty) for r in upsert_lines(merged, batch(spark)).collect())
    assert again == rows


def test_large_batches_do_not_shuffle_whole_lines(spark, monkeypatch):
    monkeypatch.setattr(merge, "dimension_fits_broadcast", lambda ids: False)
    kept, replaced, winners = split_lines(fact(spark), batch(spark))
    assert sorted(r.transaction_id for r in kept.collect()) == [1, 3]
    assert sorted(r.transaction_id for r in replaced.collect()) == [2, 2]
    assert sorted(r.transaction_id for r in winners.collect()) == [2, 4]
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_new_store_pairs_compare_nulls_equal(spark):
    stores = spark.createDataFrame([(10, "Alder"), (12, None)], STORES_SCHEMA)
    assert new_store_pairs(stores, batch(spark)).count() == 0
    stores = spark.createDataFrame([(10, "Alder")], STORES_SCHEMA)
    assert [tuple(r) for r in new_store_pairs(stores, batch(spark)).collect()] == [(12, None)]


def test_merge_batch_publishes_new_versions(spark, scratch):
    ft, st = os.path.join(scratch, "fact"), os.path.join(scratch, "stores")
    replace_table(fact(spark), ft)
    replace_table(spark.createDataFrame([(10, "Alder")], STORES_SCHEMA), st)
    out = merge_batch(batch(spark), ft, st)
    assert out.count() == 4
    assert read_current(spark, st).count() == 2


def test_dashboard_refresh(spark, scratch):
    replace_tables({"transactions": fact(spark)}, scratch)
    products = spark.createDataFrame([(100, None, None, None, 3.0)], PRODUCTS_SCHEMA)
    for _ in range(2):  # refreshing again changes nothing
        out = refresh_dashboard(batch(spark), products, scratch).collect()
        assert sorted(tuple(r)[1:] for r in out) == [(10, "c", 2, 8, 24.0), (11, "c", 1, 1, 3.0), (12, "c", 1, 0, 0.0)]
    assert read_member(spark, scratch, "transactions").count() == 4


def test_refresh_from_changes_equals_a_rebuild(spark, tables_root, scratch):
    root = os.path.join(tables_root, "odd")
    lines, products = read_table(spark, root, "pos_lines"), read_table(spark, root, "shop_products")
    replace_tables({"transactions": read_table(spark, root, "shop_transactions")}, scratch)
    for part in (0, 1):  # the second refresh starts from saved units
        out = refresh_dashboard(lines.where(F.pmod("source_row", F.lit(2)) == part), products, scratch)
    merged = read_member(spark, scratch, "transactions")
    rebuilt = daily_units(merged)
    assert_same_rows(read_member(spark, scratch, "daily_units").toPandas(), rebuilt.toPandas())
    prices = product_prices(products, lines.where(F.pmod("source_row", F.lit(2)) == 1))
    assert_same_rows(out.toPandas(), daily_category_sales(rebuilt, prices).toPandas())


def test_a_failed_refresh_leaves_all_tables_as_they_were(spark, scratch):
    replace_tables({"transactions": fact(spark)}, scratch)
    products = spark.createDataFrame([(100, "c", None, None, 3.0)], PRODUCTS_SCHEMA)
    broken = products.withColumn("unit_price", F.raise_error(F.lit("no prices")).cast("double"))
    with pytest.raises(Exception, match="no prices"):
        refresh_dashboard(batch(spark), broken, scratch)
    assert sorted(r.transaction_id for r in read_member(spark, scratch, "transactions").collect()) == [1, 2, 2, 3]
    assert read_member(spark, scratch, "daily_category_sales") is None


def test_restated_days(spark):
    # Made-up lines: id 1 is unchanged, id 2 moves to another store and day, id 3 is sold later than reported.
    day = lambda n: datetime.date(2024, 7, n)
    old = spark.createDataFrame([(1, day(1), "08:00:00", 1, 10, 100), (2, day(1), "09:00:00", 2, 10, 100), (9, day(1), "09:00:00", 4, 10, 100), (5, day(3), "09:00:00", 1, 10, 200)], TRANSACTIONS_SCHEMA)
    new = [(1, day(1), "08:00:00", 1, 10), (2, day(2), "09:00:00", 3, 11), (3, day(4), "09:00:00", 3, 11)]
    rows = [(i, d, t, q, s, "x", 100, 9.0, "c", "t", "d", "f", i, T(2024, 7, 5)) for i, d, t, q, s in new]
    lines = spark.createDataFrame(rows, POS_LINES_SCHEMA)
    products = spark.createDataFrame([(100, "c", None, None, 2.0)], PRODUCTS_SCHEMA)
    assert sorted(tuple(r) for r in restated_days(old, lines, products).collect()) == [(10, day(1), 1, 0, 14.0, 10.0, -4.0), (11, day(2), 0, 1, 0.0, 6.0, 6.0)]
    assert restated_days(upsert_lines(old, lines), lines, products).count() == 0
