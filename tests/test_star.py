"""Star schema edge cases on small made-up rows."""

from __future__ import annotations

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.fixtures import RAW_SCHEMA
from tillsight.operators import metrics as M
from tillsight.operators import quality as Q
from tillsight.operators.merge import upsert_lines
from tillsight.operators.star import enrich_sales, product_dimension, store_dimension, transaction_fact
from tillsight.sources.tables import FACT_COLUMNS, POS_LINES_SCHEMA, TRANSACTIONS_SCHEMA

D = datetime.date(2024, 1, 2)


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_rows_differing_only_in_price(spark):
    # Made-up till lines: the same sale exported twice with two prices.
    r = raw(spark, [(1, D, "08:00:00", 2, 1, "North", 10, 2.0, "Coffee", "Drip", "House"),
                    (1, D, "08:00:00", 2, 1, "North", 10, 4.0, "Coffee", "Drip", "House")])
    assert transaction_fact(r).count() == 1
    assert product_dimension(r, ("transaction_id",)).first().unit_price == 3.0


def test_store_with_two_names_doubles_its_sales(spark):
    r = raw(spark, [(1, D, "08:00:00", 1, 1, "North", 10, 2.0, "Coffee", "Drip", "House")])
    stores = spark.createDataFrame([(1, "North"), (1, "North Street")], "store_id BIGINT, store_location STRING")
    sales = enrich_sales(transaction_fact(r), stores, product_dimension(r, ("transaction_id",)))
    assert sales.count() == 2
    assert Q.duplicate_keys(sales).first().duplicate_rows == 1
    assert Q.duplicate_keys(stores, "store_id").first().duplicate_rows == 1


def test_unknown_product_is_dropped_and_reported(spark):
    fact = spark.createDataFrame([(1, D, "08:00:00", 1, 1, 10), (2, D, "09:00:00", 1, 1, 99), (3, D, "09:00:00", 1, None, 10)], TRANSACTIONS_SCHEMA)
    stores = spark.createDataFrame([(1, "North")], "store_id BIGINT, store_location STRING")
    products = spark.createDataFrame([(10, "Coffee", "Drip", "House", 2.0)], "product_id BIGINT, product_category STRING, product_type STRING, product_detail STRING, unit_price DOUBLE")
    assert sorted(r.transaction_id for r in enrich_sales(fact, stores, products).collect()) == [1]
    orphans = Q.orphan_keys(fact, {"store": (stores, "store_id"), "product": (products, "product_id")}).collect()
    assert sorted((r.transaction_id, r.missing_key, r.key_value) for r in orphans) == [(2, "product", 99), (3, "store", None)]


def test_null_location_and_null_time(spark):
    r = raw(spark, [(1, D, None, 1, 1, None, 10, 2.0, "Coffee", "Drip", "House"),
                    (2, D, "08:00:00", 1, 2, "South", 10, 2.0, "Coffee", "Drip", "House")])
    sales = enrich_sales(transaction_fact(r), store_dimension(r), product_dimension(r, ("transaction_id",)))
    assert [x.store_location for x in M.store_performance(sales).collect()] == ["South"]
    share = M.peak_hour_share(sales.withColumn("store_location", F.lit("All"))).first()
    assert (share.lines, share.peak_lines) == (2, 1)


lines = st.lists(
    st.tuples(st.integers(1, 6), st.integers(0, 3), st.sampled_from(["a.xlsx", "b.xlsx"]), st.integers(1, 3), st.integers(1, 4)),
    min_size=1, max_size=12,
    # A file row is one line: (file, row) never repeats with other values.
    unique_by=lambda t: (t[2], t[3]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines)
def test_merge_laws(spark, batch_rows):
    current = spark.createDataFrame([(i, D, "07:00:00", 1, 1, 10) for i in (1, 2, 2, 3)], TRANSACTIONS_SCHEMA)
    rows = [(i, D, "08:00:00", q, 1, "North", 10, 2.0, "c", "t", "d", f, r, datetime.datetime(2024, 1, day)) for i, q, f, r, day in batch_rows]
    batch = spark.createDataFrame(rows, POS_LINES_SCHEMA)
    once = upsert_lines(current, batch)
    batch_ids = {r[0] for r in batch_rows}
    kept = [r for r in [1, 2, 2, 3] if r not in batch_ids]
    assert sorted(r.transaction_id for r in once.collect()) == sorted(kept + list(batch_ids))
    winners = {}
    for i, q, f, r, day in batch_rows:
        key = (day, f, r)
        if i not in winners or key > winners[i][0]:
            winners[i] = (key, q)
    got = {r.transaction_id: r.transaction_qty for r in once.collect() if r.transaction_id in batch_ids}
    assert got == {i: w[1] for i, w in winners.items()}
    twice = upsert_lines(once, batch)
    assert sorted(tuple(r) for r in twice.select(*FACT_COLUMNS).collect()) == sorted(tuple(r) for r in once.select(*FACT_COLUMNS).collect())
