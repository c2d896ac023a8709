"""Cleaned till lines and what drives a store's revenue, worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from tillsight.operators.cleaning import clean_lines, current_lines, revenue_change_drivers
from tillsight.sources.tables import POS_LINES_SCHEMA


def lines(spark, *rows):
    """Made-up till lines: each row names only what differs from the defaults."""
    usual = {
        "transaction_date": datetime.date(2024, 7, 1), "transaction_time": "9:05:00", "transaction_qty": 1, "store_id": 1,
        "store_location": "Alder", "product_id": 10, "unit_price": 2.5, "product_category": "Tea", "source_file": "a",
        "exported_at": datetime.datetime(2024, 7, 2),
    }
    full = [usual | {"transaction_id": i, "source_row": i} | r for i, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(c) for c in POS_LINES_SCHEMA.names) for r in full], POS_LINES_SCHEMA)


def test_last_valid_line_stays(spark):
    later = datetime.datetime(2024, 7, 3)
    raw = lines(
        spark,
        {"transaction_id": 1, "transaction_qty": 1},
        {"transaction_id": 1, "transaction_qty": 2, "exported_at": later},
        {"transaction_id": 1, "transaction_qty": -1, "exported_at": later, "source_file": "b"},
        {"transaction_id": 2, "transaction_time": "25:00:00"},
    )
    (row,) = clean_lines(raw.union(raw)).collect()
    assert (row.transaction_id, row.transaction_qty, row.transaction_time, row.total_amount) == (1, 2, "09:05:00", 5.0)


def test_one_spelling_per_label(spark):
    raw = lines(
        spark,
        {"store_location": " ŌKAWA "},
        {"store_location": "Ōkawa"},
        {"store_location": "Ōkawa"},
        {"store_location": "  "},
        {"store_location": "elm", "store_id": 2},
        {"store_location": "Elm", "store_id": 2},
        {"store_location": None, "store_id": 3, "product_category": None},
        {"product_category": None, "product_id": 11},
    )
    got = {r.transaction_id: r for r in clean_lines(raw).collect()}
    names = [got[i].store_location for i in range(8)]
    assert names == ["Ōkawa"] * 4 + ["Elm", "Elm", None, "Alder"]
    assert got[6].product_category == "Tea" and got[7].product_category is None
    assert all(r.product_type is None for r in got.values())


def test_revenue_change_drivers(spark):
    june, july, september = (datetime.date(2024, m, 5) for m in (6, 7, 9))
    sold = lambda day, product, qty, price: {"transaction_date": day, "product_id": product, "transaction_qty": qty, "unit_price": price}
    raw = lines(spark, sold(june, 1, 10, 2.0), sold(june, 2, 10, 4.0), sold(july, 1, 20, 3.0), sold(july, 3, 5, 1.0), sold(september, 1, 1, 3.0))
    (row,) = revenue_change_drivers(current_lines(raw)).collect()
    assert row.month == datetime.date(2024, 7, 1)
    # 5 more units at 3.0; product 1 is dearer by 1.0 on 20 units; the rest is mix.
    assert tuple(row)[2:] == pytest.approx((60.0, 65.0, 15.0, 20.0, -30.0))
