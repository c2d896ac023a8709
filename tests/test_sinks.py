"""Whole-table replacement: readers see the old or the new version, never a mix."""

from __future__ import annotations

import os

import pytest

from tillsight.sources.sinks import current_version, read_current, replace_table


def test_replace_publishes_new_version(spark, scratch):
    table = os.path.join(scratch, "t")
    replace_table(spark.range(3), table)
    replace_table(spark.range(5), table)
    assert current_version(spark, table) == "v00000002"
    assert read_current(spark, table).count() == 5


def test_failed_write_leaves_old_version(spark, scratch):
    table = os.path.join(scratch, "t")
    replace_table(spark.range(3), table)
    bad = spark.range(3).selectExpr("id", "assert_true(id < 1) AS boom")
    with pytest.raises(Exception):
        replace_table(bad, table)
    assert read_current(spark, table).count() == 3


def test_table_can_be_rebuilt_from_itself(spark, scratch):
    table = os.path.join(scratch, "t")
    replace_table(spark.range(3), table)
    replace_table(read_current(spark, table).union(spark.range(10, 12)), table)
    assert read_current(spark, table).count() == 5


def test_a_version_that_was_never_published_is_not_written_over(spark, scratch):
    from tillsight.sources.sinks import read_current, replace_table

    table = f"{scratch}/t"
    assert replace_table(spark.range(3), table) == "v00000001"
    spark.range(9).write.parquet(f"{table}/v00000002")  # a run that failed before publishing
    assert read_current(spark, table).count() == 3
    assert replace_table(spark.range(4), table) == "v00000003"
    assert read_current(spark, table).count() == 4
