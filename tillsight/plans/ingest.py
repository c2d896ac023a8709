"""Named ingest and data-quality jobs.

The ingest loads raw till export lines into a three-table star (stores,
products, sale lines), each table replaced as a whole so readers never see a
half-written load, and records a one-row ingestion report.  The quality jobs
profile the raw exports and the warehouse without changing them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.operators import quality as Q
from tillsight.operators.cleaning import clean_lines
from tillsight.operators.cleaning import label_history as history_of_labels
from tillsight.operators.star import line_amount, product_dimension, store_dimension, transaction_fact
from tillsight.plans.base import pos_lines, sales
from tillsight.operators.joins import join_dimension
from tillsight.session import materialize, run_dir, shared_dir
from tillsight.sources.sinks import read_current, replace_table, table_counts
from tillsight.sources.tables import POS_LINES_SCHEMA, read_table, table_path
from tillsight.sources.workbooks import decode_workbooks

STAR_TABLES = ["stores", "products", "transactions"]


def build_star(lines: DataFrame) -> dict:
    """The three star tables built from raw lines (lazy DataFrames)."""
    return {
        "stores": store_dimension(lines),
        "products": product_dimension(lines),
        "transactions": transaction_fact(lines),
    }


def ingestion_report(lines: DataFrame, stores: DataFrame, products: DataFrame, transactions: DataFrame) -> DataFrame:
    """One-row record of a load: rows read, table sizes, date range and the
    number of null cells over all input columns.  The table sizes come from
    the given tables, so after a load they are the sizes actually written."""

    def size(df: DataFrame):
        return df.agg(F.count(F.lit(1))).scalar()

    profile = lines.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        Q.total_missing(lines).alias("missing_values"),
    )
    return profile.select(
        "rows_read",
        size(stores).alias("stores"),
        size(products).alias("products"),
        size(transactions).alias("transactions"),
        "first_date",
        "last_date",
        F.col("missing_values").cast("long").alias("missing_values"),
    )


def load_star(lines: DataFrame, warehouse: str) -> DataFrame:
    """Loads raw lines into the star under folder ``warehouse``.

    Replaces each table as a whole (see :func:`replace_table`) and reads back
    every table's row count.  Beside them it writes ``ingestion_report``, one row
    with the number of lines and columns, the date range, the distinct store
    names and products, the table sizes and the missing values, and
    ``missing_values`` per column.  The lines are profiled while the sale lines
    are written, so that takes no scan of its own.  Returns (table_name,
    row_count) as read back after writing."""
    spark = lines.sparkSession
    table = lambda name: os.path.join(warehouse, name)
    seen = Observation()
    missing = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"missing_{i}") for i, c in enumerate(lines.columns)]
    dates = [F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date")]
    star = build_star(lines) | {"transactions": transaction_fact(lines.observe(seen, F.count(F.lit(1)).alias("rows_read"), *dates, *missing))}
    for name, df in star.items():
        replace_table(df, table(name))
    written = {name: read_current(spark, table(name)) for name in STAR_TABLES}

    profile = seen.get
    per_column = [(c, profile[f"missing_{i}"]) for i, c in enumerate(lines.columns)]
    replace_table(spark.createDataFrame(per_column, "column_name string, missing long").coalesce(1), table("missing_values"))
    total = (profile["rows_read"], len(lines.columns), profile["first_date"], profile["last_date"], sum(n for _, n in per_column))
    report = spark.createDataFrame([total], "rows_read long, columns int, first_date date, last_date date, missing_values long")
    # Every store and product of the lines is in the dimensions, which are far smaller.
    report = report.withColumn("distinct_stores", written["stores"].agg(F.count_distinct("store_location")).scalar())
    sizes = {name: df.agg(F.count(F.lit(1))).scalar() for name, df in written.items()}
    replace_table(report.withColumn("distinct_products", sizes["products"]).withColumns(sizes).coalesce(1), table("ingestion_report"))
    return table_counts(written)


def ingest_pos_exports(spark: SparkSession, root: str) -> DataFrame:
    """Loads the till exports of folder ``root`` into the warehouse under the
    shared folder, in place of the last load, and returns the loaded row counts."""
    return load_star(read_table(spark, root, "pos_lines"), os.path.join(shared_dir(spark), "export-warehouse"))


def decoded_workbooks(workbooks: DataFrame) -> DataFrame:
    """The sale lines of spreadsheets, named by ``workbook_id``; rejected ones have a single row with the ``reason``."""
    schema = T.StructType(POS_LINES_SCHEMA.fields[:11])
    # Files are named by their id here, as only that is unique.
    files = workbooks.select(F.col("workbook_id").cast("string").alias("path"), "content")
    return decode_workbooks(files, schema, times=["transaction_time"]).withColumn("workbook_id", F.col("source_file").cast("long"))


def load_workbooks(workbooks: DataFrame, warehouse: str) -> DataFrame:
    """Loads spreadsheets (``workbook_id``, ``source_file``, ``content``) into the
    star under folder ``warehouse`` and returns one row of figures per spreadsheet.

    The decoded lines are landed first, so files are decoded once.  Beside the
    star tables, which are replaced, it writes ``row_counts`` (as read back),
    ``missing_values`` (per column) and ``rejected_files`` (with the reason)."""
    spark = workbooks.sparkSession
    table = lambda name: os.path.join(warehouse, name)
    schema = T.StructType(POS_LINES_SCHEMA.fields[:11])
    replace_table(decoded_workbooks(workbooks), table("decoded_lines"))
    landed = read_current(spark, table("decoded_lines"))
    lines = landed.where("reason IS NULL")
    for name, df in build_star(lines).items():
        replace_table(df, table(name))
    replace_table(table_counts({name: read_current(spark, table(name)) for name in STAR_TABLES}), table("row_counts"))
    replace_table(Q.missing_counts(lines.select(schema.names), only_missing=False), table("missing_values"))

    names = workbooks.select("workbook_id", "source_file")
    rejected = landed.where("reason IS NOT NULL").select("workbook_id", "reason")
    replace_table(names.join(rejected, "workbook_id"), table("rejected_files"))
    figures = lines.groupBy("workbook_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.min("transaction_time").alias("first_time"),
        F.max("transaction_time").alias("last_time"),
        F.sum("transaction_qty").alias("items_sold"),
        F.sum(line_amount()).alias("revenue"),
        F.count_distinct("store_location").alias("stores"),
        F.count_distinct("product_id").alias("products"),
        Q.total_missing(lines.select(schema.names)).alias("missing_values"),
    )
    loaded = F.col("reason").isNull()
    sums = ["lines", "items_sold", "revenue", "stores", "products", "missing_values"]
    report = names.join(rejected, "workbook_id", "left").join(figures, "workbook_id", "left")
    report = report.withColumns({c: F.when(loaded, F.coalesce(c, F.lit(0))) for c in sums})
    return report.select("workbook_id", "source_file", F.when(loaded, "loaded").otherwise("rejected").alias("status"), *figures.columns[1:])


def ingest_pos_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Loads the till spreadsheets of folder ``root`` into a warehouse under the
    shared folder and reports what each file held."""
    return load_workbooks(read_table(spark, root, "pos_workbooks"), os.path.join(shared_dir(spark), "workbook-warehouse"))


def ingestion_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Builds, writes and returns the ingestion report of the till exports."""
    lines = pos_lines(spark, root)
    star = build_star(lines)
    report = ingestion_report(lines, star["stores"], star["products"], star["transactions"])
    table = run_dir(spark, "ingestion-report")
    replace_table(report, table)
    return read_current(spark, table)


def quarantine_pos_lines(spark: SparkSession, root: str) -> DataFrame:
    """Till lines that fail validation, with the first broken rule, written to
    their own table under the shared folder."""
    bad = Q.quarantine_lines(pos_lines(spark, root))
    table = run_dir(spark, "quarantine")
    replace_table(bad, table)
    return read_current(spark, table)


def clean_pos_lines(spark: SparkSession, root: str) -> DataFrame:
    """The till exports as cleaned sale lines.  Writes them and, with the reason,
    the lines set aside as two tables in a new folder under the shared one."""
    lines = pos_lines(spark, root)
    folder = run_dir(spark, "clean-lines")
    replace_table(Q.quarantine_lines(lines), os.path.join(folder, "set_aside"))
    replace_table(clean_lines(lines), os.path.join(folder, "lines"))
    return read_current(spark, os.path.join(folder, "lines"))


def label_history(spark: SparkSession, root: str) -> DataFrame:
    """The dated labels of stores and products in the till exports, written as a
    table under the shared folder."""
    table = run_dir(spark, "label-history")
    replace_table(history_of_labels(pos_lines(spark, root)), table)
    return read_current(spark, table)


def store_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    """Store dimension built from the till exports."""
    return store_dimension(pos_lines(spark, root))


def product_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension built from the till exports."""
    return product_dimension(pos_lines(spark, root)).select(
        "product_id", "product_category", "product_type", "product_detail", "unit_price"
    )


def transaction_fact_job(spark: SparkSession, root: str) -> DataFrame:
    """Sale-line fact built from the till exports."""
    return transaction_fact(pos_lines(spark, root))


def table_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the three warehouse tables."""
    return table_counts(
        {
            "stores": read_table(spark, root, "shop_stores"),
            "products": read_table(spark, root, "shop_products"),
            "transactions": read_table(spark, root, "shop_transactions"),
        }
    )


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of each input table."""
    names = ["shop_products", "shop_stores", "shop_transactions", "pos_lines"]
    # With the files' own columns, not the declared ones.
    return Q.table_shape({n: spark.read.parquet(table_path(root, n)) for n in names})


def date_range(spark: SparkSession, root: str) -> DataFrame:
    """First and last warehouse sale date and the days between them."""
    return Q.date_range(read_table(spark, root, "shop_transactions"))


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct store names and products in the till exports."""
    return Q.distinct_counts(pos_lines(spark, root), {"stores": "store_location", "products": "product_id"})


def missing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column that the till exports hold (columns with any)."""
    return Q.missing_counts(spark.read.parquet(table_path(root, "pos_lines")))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Sales rows beyond the first per line id, after the star join."""
    return Q.duplicate_keys(sales(spark, root), "transaction_id")


def negative_counts(spark: SparkSession, root: str) -> DataFrame:
    """Negative quantities, prices and amounts in the joined sales rows."""
    return Q.negative_counts(
        sales(spark, root),
        {"negative_qty": "transaction_qty", "negative_price": "unit_price", "negative_amount": "total_amount"},
    )


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse sale lines whose store or product is missing from its dimension."""
    fact = read_table(spark, root, "shop_transactions")
    dims = {
        "store": (read_table(spark, root, "shop_stores"), "store_id"),
        "product": (read_table(spark, root, "shop_products"), "product_id"),
    }
    return Q.orphan_keys(fact, dims)


def dimension_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Store ids with several names and product ids with several menu names."""
    lines = pos_lines(spark, root)
    stores = Q.label_conflicts(lines, "store", "store_id", "store_location")
    products = Q.label_conflicts(lines, "product", "product_id", "product_detail")
    return stores.unionByName(products)


def late_pos_lines(spark: SparkSession, root: str) -> DataFrame:
    """Till lines exported more than two days after the sale."""
    return Q.late_lines(pos_lines(spark, root), 2)


def charged_vs_mean_price_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per product: revenue at the charged prices against revenue rebuilt from
    the product's mean price, as the star schema computes it."""
    lines = pos_lines(spark, root)
    charged = (
        lines.distinct()
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.coalesce(F.sum(line_amount()), F.lit(0.0)).alias("charged_revenue"))
    )
    mean_price = materialize(
        lines.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.avg("unit_price").alias("unit_price"))
    )
    facts = transaction_fact(lines).where(F.col("product_id").isNotNull())
    rebuilt = (
        join_dimension(facts, mean_price, "product_id")
        .groupBy("product_id")
        .agg(F.coalesce(F.sum(line_amount()), F.lit(0.0)).alias("rebuilt_revenue"))
    )
    out = charged.join(rebuilt, "product_id", "full")
    c = F.coalesce(F.col("charged_revenue"), F.lit(0.0))
    r = F.coalesce(F.col("rebuilt_revenue"), F.lit(0.0))
    return out.select("product_id", c.alias("charged_revenue"), r.alias("rebuilt_revenue"), (r - c).alias("difference"))

