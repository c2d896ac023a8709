"""The shared folder comes from the session; each run gets its own folder."""

from __future__ import annotations

import os

from tillsight.session import materialize, run_dir, shared_dir


def test_shared_dir_follows_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    d = shared_dir(spark)
    if configured:
        assert d == configured
    else:
        assert os.path.dirname(spark.sparkContext.getCheckpointDir()) == d


def test_run_dirs_are_unique(spark):
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and os.path.dirname(a) == shared_dir(spark)


def test_materialize_cuts_lineage(spark):
    df = spark.range(10).selectExpr("id % 3 AS k").groupBy("k").count()
    m = materialize(df, single_partition=True)
    assert m.rdd.getNumPartitions() == 1
    assert sorted(tuple(r) for r in m.collect()) == sorted(tuple(r) for r in df.collect())
    assert "Exchange" not in m._jdf.queryExecution().executedPlan().toString()
