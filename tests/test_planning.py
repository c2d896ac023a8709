"""Alerts and staffing plans against plain numpy versions, on made-up series."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from tillsight.operators.forecast import hourly_plan, unusual_days

START = datetime.date(2024, 1, 10)


def features(day, first):
    return [(day - first).days, day.weekday(), day.weekday() > 4, day.isocalendar().week, 1]


def fit(days, values, first):
    """Predictions by least squares of minimum norm around the mean."""
    x, y = np.array([features(d, first)[:4] for d in days], float), np.array(values, float)
    slope = np.linalg.pinv(x - x.mean(axis=0), rcond=1e-9) @ (y - y.mean())
    return lambda d: float((np.array(features(d, first)[:4], float) - x.mean(axis=0)) @ slope + y.mean())


def test_unusual_days_equal_a_plain_version(spark):
    rng = np.random.default_rng(1)
    series = {}
    for store in (1, 2, 3):
        for n in range(0 if store < 3 else 60, 110):
            day = START + datetime.timedelta(n)
            if n != 70 and not (store == 2 and n in (50, 80, 81)):  # day 70: all closed
                series[store, day] = 100 + n + 5 * day.weekday() + rng.normal() * 3 + 200 * (n % 37 == 36)
    expected = {}
    dates = {d for _, d in series}
    for store in (1, 2, 3):
        own = sorted(d for s, d in series if s == store)
        for month in (2, 3, 4):
            before = [d for d in own if d < datetime.date(2024, month, 1)]
            if len(before) >= 28:
                guess = fit(before, [series[store, d] for d in before], own[0])
                typical = np.mean([abs(series[store, d] - guess(d)) for d in before])
                for d in (d for d in dates if d.month == month):
                    revenue = series.get((store, d))
                    if revenue is None or abs(revenue - guess(d)) > 3 * typical:
                        expected[store, d] = (revenue or 0.0, guess(d), typical, revenue is None)
    frame = spark.createDataFrame([(s, d, v) for (s, d), v in series.items()], "store_id long, date date, revenue double")
    got = {(r["store_id"], r["date"]): tuple(r)[2:] for r in unusual_days(frame).collect()}
    assert got.keys() == expected.keys()
    assert {k for k, v in got.items() if v[3]} == {(2, START + datetime.timedelta(n)) for n in (80, 81)}
    for k, v in got.items():
        assert v == pytest.approx(expected[k], rel=1e-6)


def test_hourly_plan_equals_a_plain_version(spark):
    rng = np.random.default_rng(2)
    lines = []
    for store, days in ((1, 40), (2, 35), (3, 1)):
        for n in range(days):
            day = START + datetime.timedelta(n)
            if not (store == 2 and day.weekday() == 6):  # closed on Sundays
                lines += [(store, day, int(h)) for h in rng.choice([8, 9, 12], 5 + n % 7 + 3 * day.weekday())] + [(store, day, None)]
    last = max(d for _, d, _ in lines)
    expected = {}
    for store in (1, 2):
        days = sorted({d for s, d, _ in lines if s == store})
        train = days[: len(days) - int(np.ceil(0.2 * len(days)))]
        guess = fit(train, [sum((s, d) == (store, t) for s, d, _ in lines) for t in train], days[0])
        hours = [(d.weekday(), h) for s, d, h in lines if s == store and h]
        for k in range(1, 8):
            day = last + datetime.timedelta(k)
            same = [h for w, h in hours if w == day.weekday()] or [h for _, h in hours]
            for h in {h for _, h in hours}:
                expected[store, day, h] = max(guess(day), 0) * same.count(h) / len(same)
    got = hourly_plan(spark.createDataFrame(lines, "store_id long, date date, hour int")).collect()
    assert {(r["store_id"], r["date"], r["hour"]): r["expected_lines"] for r in got} == pytest.approx(expected, rel=1e-6)
    for store in (1, 2):
        assert sum(r["staff_share"] for r in got if r["store_id"] == store) == pytest.approx(1)
