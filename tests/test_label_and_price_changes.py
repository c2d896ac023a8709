"""Label history, price changes and the trading week, on made-up till lines."""

from __future__ import annotations

import datetime
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillsight.operators import cleaning
from tillsight.operators.cleaning import label_history
from tillsight.operators.inference import price_change_impact
from tillsight.operators.metrics import trading_week
from tillsight.sources.tables import POS_LINES_SCHEMA


def day(n, month=7):
    return datetime.date(2024, month, n)


def test_label_history(spark):
    # (day, name of store 10) per line; a name comes back, gaps and a null don't break a run.
    names = [(1, "Alder"), (1, " ALDER "), (1, "Alder"), (2, None), (4, "Alder"), (5, "Birch"), (5, "Birch"), (5, "Alder"), (6, "Birch"), (6, "Alder"), (9, "birch"), (9, "Birch")]
    rows = [(i, day(d), "08:00:00", 1, 10, name, 7, 1.0, "Tea", "", None, "f", i, datetime.datetime(2024, 8, 1)) for i, (d, name) in enumerate(names)]
    frame = spark.createDataFrame([*rows, rows[0]], POS_LINES_SCHEMA)
    got = sorted(tuple(r) for r in label_history(frame).collect())
    assert got == [
        ("product_category", 7, "Tea", day(1), None),
        ("store_location", 10, "Alder", day(1), day(4)),
        ("store_location", 10, "Alder", day(6), day(8)),
        ("store_location", 10, "Birch", day(5), day(5)),
        ("store_location", 10, "Birch", day(9), None),
    ]


def test_label_history_cleans_counts_not_lines(spark, monkeypatch):
    """Spellings are weighed by lines, not by days; made-up lines with blank names, a corrected and an invalid one."""
    cleaned, clean = [], cleaning.clean_labels
    monkeypatch.setattr(cleaning, "clean_labels", lambda df, *args, **options: cleaned.append(df) or clean(df, *args, **options))
    names = [(1, "ALDER")] * 40 + [(2, "Alder"), (3, "Alder"), (4, " "), (5, None), (6, "Birch"), (6, "Birch")]
    rows = [(i, day(d), "08:00:00", 1, 10, name, 7, 1.0, None, None, None, "f", i, datetime.datetime(2024, 8, 1)) for i, (d, name) in enumerate(names)]
    corrected = (45, day(6), "08:00:00", 1, 10, "ALDER", 7, 1.0, None, None, None, "g", 1, datetime.datetime(2024, 8, 2))
    invalid = (99, day(7), "08:00:00", 1, None, "Cedar", 7, 1.0, None, None, None, "g", 2, datetime.datetime(2024, 8, 2))
    frame = spark.createDataFrame([*rows, *rows[:9], corrected, invalid], POS_LINES_SCHEMA)
    # On the sixth, one line each is left for both names: the smaller one holds.
    assert [tuple(r) for r in label_history(frame).collect()] == [("store_location", 10, "ALDER", day(1), None)]
    assert cleaned[0].count() < len(rows)


def test_price_change_impact_equals_a_plain_version(spark):
    rng = random.Random(1)
    prices = {1: (2.0, 2.0), 2: (3.0, 3.0), 3: (4.0, 4.4), 4: (5.0, 4.0), 5: (1.0, None)}
    rows = []
    for product, both in prices.items():
        for after, price in enumerate(both):
            for _ in range(rng.randrange(20, 60) if price else 0):
                paid = price if rng.random() < 0.7 else price / 2
                rows.append((product, day(5, 7 + after), paid, paid * rng.randrange(1, 4)))
    frame = spark.createDataFrame(rows, "product_id long, transaction_date date, unit_price double, total_amount double")
    count = Counter((p, d.month == 8) for p, d, *_ in rows)
    before, after = (sum(count[p, f] for p in (1, 2)) for f in (False, True))
    got = {r["product_id"]: r for r in price_change_impact(frame, "2024-08-01").collect()}
    assert got.keys() == {3, 4}
    for p, r in got.items():
        table = [[count[p, False], count[p, True]], [before, after]]
        total, growth = sum(map(sum, table)), after / before
        expected = [[sum(row) * (table[0][k] + table[1][k]) / total for k in range(2)] for row in table]
        statistic = sum(max(abs(table[i][k] - expected[i][k]) - 0.5, 0) ** 2 / expected[i][k] for i in range(2) for k in range(2))
        revenue = [sum(a for q, d, _, a in rows if q == p and (d.month == 8) == f) for f in (False, True)]
        assert (r["old_price"], r["new_price"], r["lines_before"], r["lines_after"]) == (*prices[p], *table[0])
        assert r["expected_lines"] == pytest.approx(table[0][0] * growth)
        assert r["revenue_effect"] == pytest.approx(revenue[1] - revenue[0] * growth)
        assert r["p_value"] == pytest.approx(math.erfc(math.sqrt(statistic / 2)))
    alone = price_change_impact(frame.where(F.col("product_id") > 2), "2024-08-01").first()
    assert alone["expected_lines"] is None and alone["p_value"] is None and alone["significant"] is False


def test_trading_week(spark):
    start = day(1, 9)
    at = lambda n: start + datetime.timedelta(n)
    lines = [(1, at(0), 2, 3.0), (1, at(6), 1, 4.0), (1, at(7), 9, 9.0), (1, at(-1), 1, 5.0), (1, at(-7), None, 5.0), (1, at(-364), 4, 2.0), (2, at(-358), 1, 8.0), (3, at(-357), 1, 8.0), (None, at(0), 1, 1.0), (1, None, 1, 1.0)]
    frame = spark.createDataFrame(lines, "store_id long, transaction_date date, transaction_qty long, unit_price double")
    rejected = spark.createDataFrame([(2,), (4,), (4,), (None,)], "store_id long")
    got = {r[0]: tuple(r)[1:] for r in trading_week(frame, rejected, "2024-09-01").collect()}
    assert got == {1: (3, 10.0, 5.0, 8.0, 100.0, 25.0, 0), 2: (0, 0.0, 0.0, 8.0, None, -100.0, 1), 4: (0, 0.0, 0.0, 0.0, None, None, 2)}
