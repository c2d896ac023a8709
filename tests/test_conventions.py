"""Source conventions that keep jobs safe on a cluster."""

from __future__ import annotations

import os
import re

LIB = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "tillsight")


def sources():
    for folder, _, files in os.walk(LIB):
        for f in files:
            if f.endswith(".py"):
                path = os.path.join(folder, f)
                with open(path, encoding="utf-8") as fh:
                    yield path, fh.read()


def test_no_local_checkpoints_or_cross_joins():
    for path, text in sources():
        assert "localCheckpoint" not in text, path
        assert "crossJoin" not in text, path


def test_no_row_at_a_time_python_udfs():
    for path, text in sources():
        assert not re.search(r"@(F\.)?udf\b|F\.udf\(|functions\.udf\(", text), path


def test_no_collect_of_data():
    # Only fixed-size aggregates (k means, a histogram's range) are fetched to
    # the driver, with first(); nothing calls collect() or toPandas().
    for path, text in sources():
        assert ".collect()" not in text and "toPandas()" not in text, path
