"""The command line lists jobs and runs one, writing Parquet."""

from __future__ import annotations

import os

from tillsight.__main__ import main
from tillsight.jobs import JOBS


def test_list(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in JOBS)


def test_run_and_write(spark, tables_root, scratch):
    out = os.path.join(scratch, "result")
    assert main(["store_revenue_gap", os.path.join(tables_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["best_store", "best_revenue", "worst_store", "worst_revenue", "gap_pct"]
