"""Shared inputs of the named jobs: the enriched sales rows of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators.joins import dimension_fits_broadcast
from tillsight.operators.star import enrich_sales
from tillsight.sources.tables import read_table


def sales(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse sale lines of folder ``root`` joined to stores and products."""
    return enrich_sales(
        read_table(spark, root, "shop_transactions"),
        read_table(spark, root, "shop_stores"),
        read_table(spark, root, "shop_products"),
    )


def stores_fit_one_task(spark: SparkSession, root: str) -> bool:
    """Whether the store dimension is small enough for one-task work per
    store (the same remembered check that decides its broadcast)."""
    return dimension_fits_broadcast(read_table(spark, root, "shop_stores").select("store_id", "store_location"))


def pos_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw till export lines of folder ``root``."""
    return read_table(spark, root, "pos_lines")
