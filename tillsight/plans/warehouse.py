"""Merging a batch of till lines into a warehouse kept as versioned tables.

The warehouse fact and store tables live in folders written by
:func:`tillsight.sources.sinks.replace_table`.  A merge writes a complete new
version of the fact and publishes it only when the write has succeeded, so a
failed run leaves the previous version readable and unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.joins import join_dimension
from tillsight.operators.merge import line_changes, new_store_pairs, split_lines, upsert_lines
from tillsight.operators.metrics import units_sum
from tillsight.operators.star import line_amount
from tillsight.session import materialize, run_dir
from tillsight.sources.sinks import publish, read_current, read_member, replace_table, replace_tables, write_version
from tillsight.sources.tables import STORES_SCHEMA, TRANSACTIONS_SCHEMA, read_table


def merge_batch(batch: DataFrame, fact_table: str, store_table: str | None = None) -> DataFrame:
    """Upserts ``batch`` into the fact at ``fact_table`` (newest line per id
    wins; other rows untouched) and adds the batch's new (store_id,
    store_location) pairs to ``store_table``.  Returns the merged fact as
    published."""
    spark = batch.sparkSession
    current = read_current(spark, fact_table, TRANSACTIONS_SCHEMA)
    merged = write_version(upsert_lines(current, batch), fact_table)
    if store_table is not None:
        stores = read_current(spark, store_table, STORES_SCHEMA)
        replace_table(stores.unionByName(new_store_pairs(stores, batch)), store_table)
    # Last, so that no published sale line lacks its store.
    publish(spark, fact_table, merged)
    return read_current(spark, fact_table, TRANSACTIONS_SCHEMA)


def product_prices(products: DataFrame, batch: DataFrame) -> DataFrame:
    """Category and price of every product of the catalogue or the batch.  The
    catalogue comes first; the batch gives its most frequent category and mean price."""
    key = "product_id"
    sold = batch.where(F.col(key).isNotNull())
    counts = sold.groupBy(key, "product_category").agg(F.count(F.lit(1)).alias("n"), F.sum("unit_price").alias("total"), F.count("unit_price").alias("prices"))
    category = F.col("product_category")
    from_batch = counts.groupBy(key).agg(
        F.min_by(category, F.when(category.isNotNull(), F.struct(-F.col("n"), category))).alias("usual_category"),
        F.try_divide(F.sum("total"), F.sum("prices")).alias("mean_price"),
    )
    listed = products.select(key, "product_category", "unit_price", F.lit(True).alias("listed"))
    return listed.join(from_batch, key, "full").select(
        key,
        F.coalesce("product_category", "usual_category").alias("product_category"),
        F.when(F.col("listed"), F.col("unit_price")).otherwise(F.col("mean_price")).alias("unit_price"),
    )


# What daily figures are kept by; prices and categories are joined to these when read.
UNIT_KEYS = ["transaction_date", "store_id", "product_id"]


def daily_units(lines: DataFrame) -> DataFrame:
    """Lines and units per sale date, store and product: whole numbers, so changes add up exactly."""
    return lines.groupBy(*UNIT_KEYS).agg(F.count(F.lit(1)).alias("lines"), units_sum().alias("items_sold"))


def changed_units(units: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """:func:`daily_units` after some lines were taken out and others put in."""
    sold = F.coalesce("transaction_qty", F.lit(0))
    change = lambda lines, sign: lines.select(*UNIT_KEYS, F.lit(sign).cast("long").alias("lines"), (sold * sign).alias("items_sold"))
    both = units.unionByName(change(removed, -1)).unionByName(change(added, 1))
    return both.groupBy(*UNIT_KEYS).agg(F.sum("lines").alias("lines"), F.sum("items_sold").alias("items_sold")).where("lines > 0")


def daily_category_sales(units: DataFrame, prices: DataFrame) -> DataFrame:
    """Lines, units and revenue per sale date, store and product category."""
    dated = units.where(F.col("transaction_date").isNotNull() & F.col("store_id").isNotNull())
    return (
        join_dimension(dated, prices, "product_id")
        .groupBy("transaction_date", "store_id", "product_category")
        .agg(F.sum("lines").alias("lines"), F.sum("items_sold").alias("items_sold"), F.coalesce(F.sum(line_amount("items_sold")), F.lit(0.0)).alias("revenue"))
    )


def refresh_dashboard(batch: DataFrame, products: DataFrame, warehouse: str) -> DataFrame:
    """Merges ``batch`` into the sale lines of ``warehouse`` and brings the daily
    figures by store and category up to date; returns the figures as published.

    The warehouse is a folder written by :func:`replace_tables` with the table
    ``transactions``.  Beside it lie ``daily_units`` and ``daily_category_sales``.
    The units of replaced lines are taken off and those of new lines added, so
    all lines are summed up on the first refresh only.  Revenue is made from
    units and prices, as a batch can change the mean price of a product and
    thereby any day.  All tables are published in one step."""
    spark = batch.sparkSession
    fact = read_member(spark, warehouse, "transactions")
    kept, replaced, winners = split_lines(fact, batch)
    units = read_member(spark, warehouse, "daily_units")
    units = daily_units(kept.unionByName(winners)) if units is None else changed_units(units, replaced, winners)
    prices = materialize(product_prices(products, batch))
    figures = lambda written: daily_category_sales(written["daily_units"], prices)
    replace_tables({"transactions": kept.unionByName(winners), "daily_units": units, "daily_category_sales": figures}, warehouse)
    return read_member(spark, warehouse, "daily_category_sales")


def restated_days(fact: DataFrame, batch: DataFrame, products: DataFrame) -> DataFrame:
    """Days already reported whose sale lines a batch changes, with revenue before and after.

    Reported are all days up to the last one of ``fact``.  One row per store and
    such day with a line removed or added; a line that moves to another day or
    store shows in both places."""
    day = ["store_id", "transaction_date"]
    removed, added = line_changes(fact, batch)
    flagged = removed.withColumn("_new", F.lit(False)).unionByName(added.withColumn("_new", F.lit(True)))
    last = fact.agg(F.max("transaction_date")).scalar()
    reported = flagged.where(F.col("store_id").isNotNull() & (F.col("transaction_date") <= last))
    changes = materialize(reported.groupBy(*day).agg(F.count_if(~F.col("_new")).alias("lines_removed"), F.count_if("_new").alias("lines_added")))
    before = materialize(daily_units(join_dimension(fact, changes.select(*day), day, "left_semi")))
    after = changed_units(before, removed, added)
    units = before.withColumn("_new", F.lit(False)).unionByName(after.withColumn("_new", F.lit(True)))
    priced = join_dimension(units, materialize(product_prices(products, batch)).select("product_id", "unit_price"), "product_id")
    total = lambda new: F.coalesce(F.sum(F.when(F.col("_new") == new, line_amount("items_sold"))), F.lit(0.0))
    revenue = priced.groupBy(*day).agg(total(False).alias("old_revenue"), total(True).alias("new_revenue"))
    out = changes.join(revenue, day, "left").fillna(0.0, ["old_revenue", "new_revenue"])
    return out.withColumn("revenue_change", F.col("new_revenue") - F.col("old_revenue"))


def restated_days_report(spark: SparkSession, root: str) -> DataFrame:
    """Reported store days that the till exports change, written as a table under the shared folder."""
    fact, batch, products = (read_table(spark, root, name) for name in ("shop_transactions", "pos_lines", "shop_products"))
    table = run_dir(spark, "restated-days")
    replace_table(restated_days(fact, batch, products), table)
    return read_current(spark, table)
