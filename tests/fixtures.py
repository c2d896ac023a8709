"""Small hand-checked inputs with known answers.

All rows are made up for the tests."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators.star import enrich_sales, product_dimension, store_dimension, transaction_fact
from tillsight.sources.tables import FACT_COLUMNS

RAW_SCHEMA = (
    "transaction_id BIGINT, transaction_date DATE, transaction_time STRING, transaction_qty BIGINT, "
    "store_id BIGINT, store_location STRING, product_id BIGINT, unit_price DOUBLE, "
    "product_category STRING, product_type STRING, product_detail STRING"
)

# Twelve made-up till lines: a varying price, both peak-hour boundaries, a
# quote in a name, date gaps and tied days.
TINY_SALES = [
    (1, "2023-01-01", "06:59:59", 1, 1, "North", 10, 2.0, "Coffee", "Drip", "House"),
    (2, "2023-01-01", "07:00:00", 2, 1, "North", 10, 4.0, "Coffee", "Drip", "House"),
    (3, "2023-01-02", "11:59:59", 1, 1, "North", 20, 2.5, "Tea", "Chai", "Spiced"),
    (4, "2023-01-02", "12:00:00", 3, 1, "North", 30, 4.0, "Bakery", "Scone", "Oat"),
    (5, "2023-01-02", "08:00:00", 1, 2, "King's Row", 10, 3.0, "Coffee", "Drip", "House"),
    (6, "2023-01-03", "10:00:00", 2, 2, "King's Row", 20, 2.5, "Tea", "Chai", "Spiced"),
    (7, "2023-01-03", "15:00:00", 1, 2, "King's Row", 20, 2.5, "Tea", "Chai", "Spiced"),
    (8, "2023-01-07", "18:00:00", 1, 2, "King's Row", 30, 4.0, "Bakery", "Scone", "Oat"),
    (9, "2023-01-07", "10:15:00", 4, 3, "South", 10, 3.0, "Coffee", "Drip", "House"),
    (10, "2023-01-07", "10:30:00", 2, 3, "South", 30, 4.0, "Bakery", "Scone", "Oat"),
    (11, "2023-01-08", "13:00:00", 1, 3, "South", 30, 4.0, "Bakery", "Scone", "Oat"),
    (12, "2023-01-08", "19:00:00", 2, 3, "South", 20, 2.5, "Tea", "Chai", "Spiced"),
]


def tiny_raw(spark: SparkSession) -> DataFrame:
    rows = [(r[0], datetime.date.fromisoformat(r[1])) + r[2:] for r in TINY_SALES]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def tiny_sales(spark: SparkSession) -> DataFrame:
    raw = tiny_raw(spark)
    products = product_dimension(raw, order_by=("transaction_id",))
    return enrich_sales(transaction_fact(raw).select(*FACT_COLUMNS), store_dimension(raw), products)


def daily_181(spark: SparkSession) -> DataFrame:
    """181 made-up days from 2023-01-01 with a trend, a weekly pattern and noise."""
    start = datetime.date(2023, 1, 1)
    rows = []
    for n in range(181):
        d = start + datetime.timedelta(days=n)
        dow = d.weekday()
        rows.append((d, 2000.0 + 20 * n + 5 * dow - 100 * (1 if dow >= 5 else 0) + (37 * n % 101)))
    return spark.createDataFrame(rows, "date DATE, revenue DOUBLE")
