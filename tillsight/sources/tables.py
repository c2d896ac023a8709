"""Declared schemas of the sales tables and readers for them.

Tables are read with an explicit schema, never inferred, so a drifted or
mistyped file fails at the edge instead of deep inside a job.  Parquet is the
default; any Spark data source (a catalog table, ORC, JDBC, ...) can be read
through :func:`read_source`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Product catalogue: one row per product, with its mean price.
PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("product_detail", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
    ]
)

# Store dimension: (id, name) pairs; ids are not guaranteed unique.
STORES_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("store_location", T.StringType()),
    ]
)

# Sale-line fact: six columns, no price.
TRANSACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("transaction_time", T.StringType()),
        T.StructField("transaction_qty", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
    ]
)

# Raw till export lines, as decoded from the per-store export files.
POS_LINES_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("transaction_time", T.StringType()),
        T.StructField("transaction_qty", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("store_location", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("product_detail", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("source_row", T.LongType()),
        T.StructField("exported_at", T.TimestampNTZType()),
    ]
)

FACT_COLUMNS = [f.name for f in TRANSACTIONS_SCHEMA.fields]

# Table name -> declared schema, for the tables this package reads.
SCHEMAS = {
    "shop_products": PRODUCTS_SCHEMA,
    "shop_stores": STORES_SCHEMA,
    "shop_transactions": TRANSACTIONS_SCHEMA,
    "pos_lines": POS_LINES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads table ``name`` from the Parquet folder ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def read_source(spark: SparkSession, source: str, fmt: str = "parquet", schema=None, **options) -> DataFrame:
    """Reads any Spark data source.

    ``fmt`` may be a file format ("parquet", "orc", "csv", ...), "table" for a
    catalog table, or "jdbc" (pass ``url`` and ``dbtable``, and for parallel
    reads ``partitionColumn``, ``lowerBound``, ``upperBound`` and
    ``numPartitions``).
    """
    if fmt == "table":
        return spark.read.table(source)
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "jdbc":
        return reader.option("dbtable", options.get("dbtable", source)).load()
    return reader.load(source)
