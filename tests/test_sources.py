"""Reading and writing through Spark data sources: declared schemas on read,
round trips through file formats and catalog tables."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from tillsight.sources.sinks import table_counts, write_table
from tillsight.sources.tables import TRANSACTIONS_SCHEMA, read_source, read_table


def test_declared_schema_on_read(spark, tables_root):
    df = read_table(spark, os.path.join(tables_root, "sf0.001"), "shop_transactions")
    assert df.schema == TRANSACTIONS_SCHEMA


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json"])
def test_file_round_trip(spark, scratch, fmt):
    # Made-up sale lines, including a null quantity.
    rows = [(1, datetime.date(2024, 1, 2), "07:00:00", 2, 10, 100), (2, datetime.date(2024, 1, 3), "7:5:00", None, 11, 101)]
    df = spark.createDataFrame(rows, TRANSACTIONS_SCHEMA)
    path = os.path.join(scratch, fmt)
    write_table(df, path, fmt=fmt, partition_by=["store_id"] if fmt == "parquet" else None)
    back = read_source(spark, path, fmt=fmt, schema=TRANSACTIONS_SCHEMA if fmt != "parquet" else None)
    assert_same_rows(back.select(*TRANSACTIONS_SCHEMA.fieldNames()).toPandas(), df.toPandas())
    write_table(df.limit(1), path, fmt=fmt)
    assert read_source(spark, path, fmt=fmt, schema=TRANSACTIONS_SCHEMA).count() == 1


def test_catalog_table_round_trip(spark):
    df = spark.range(4).withColumn("g", F.col("id") % 2)
    write_table(df, "tillsight_tmp_counts", fmt="table")
    assert read_source(spark, "tillsight_tmp_counts", fmt="table").count() == 4
    spark.sql("DROP TABLE tillsight_tmp_counts")


def test_table_counts(spark):
    out = {r.table_name: r.row_count for r in table_counts({"a": spark.range(3), "b": spark.range(0)}).collect()}
    assert out == {"a": 3, "b": 0}
