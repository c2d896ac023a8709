"""Building the sales star schema and the enriched sales rows.

Raw till lines carry everything; the star keeps a store dimension, a product
dimension and a price-less sale-line fact.  Revenue is then rebuilt from the
product's mean price, which is what every downstream analysis reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.calendar import day_name, hour_of_day
from tillsight.functions.util import as_col
from tillsight.operators.joins import join_dimension
from tillsight.sources.tables import FACT_COLUMNS

LABEL_COLUMNS = ["product_category", "product_type", "product_detail"]

# Column order of the enriched sales rows.
SALES_COLUMNS = [
    "transaction_id",
    "transaction_date",
    "transaction_time",
    "transaction_qty",
    "store_id",
    "store_location",
    "product_id",
    "product_category",
    "product_type",
    "product_detail",
    "unit_price",
    "total_amount",
    "hour",
    "day_name",
]


def store_dimension(raw: DataFrame) -> DataFrame:
    """Distinct (store_id, store_location) pairs, compared exactly.

    Nulls are values; an id with two names gives two rows.  ``distinct`` is
    planned as a partial aggregation, so a store with many lines is reduced
    on the map side before the shuffle.
    """
    return raw.select("store_id", "store_location").distinct()


def first_non_null(column: str, order_by) -> F.Column:
    """The value of ``column`` on the first row, in ``order_by`` order, where it
    is not null.  Rows with a null value get a null ordering key, which
    ``min_by`` skips, so the result does not depend on partitioning."""
    c = F.col(column)
    return F.min_by(c, F.when(c.isNotNull(), F.struct(*[F.col(o) for o in order_by])))


def product_dimension(raw: DataFrame, order_by=("source_file", "source_row")) -> DataFrame:
    """One row per non-null product_id: the first non-null value of each label
    column in file order, and the unweighted mean of the charged prices over
    all the product's rows (repeated rows included)."""
    order_by = list(order_by)
    return (
        raw.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            *[first_non_null(c, order_by).alias(c) for c in LABEL_COLUMNS],
            F.avg("unit_price").alias("unit_price"),
        )
    )


def transaction_fact(raw: DataFrame) -> DataFrame:
    """The six fact columns, one row per distinct combination (nulls equal).

    Lines that share only an id (corrections) stay separate rows.
    """
    return raw.select(*FACT_COLUMNS).distinct()


def line_amount(qty="transaction_qty", price="unit_price") -> F.Column:
    """Quantity times price as a double; null when either is null."""
    return as_col(qty).cast("double") * as_col(price)


def enrich_sales(fact: DataFrame, stores: DataFrame, products: DataFrame, **join_options) -> DataFrame:
    """Sale lines joined to their store and product, with the line amount,
    hour of day and weekday name.

    Inner joins: lines with an unknown or null key drop out, and a store id
    with two rows yields two sales rows.  Dimensions are broadcast behind a
    size check (see :func:`join_dimension`).
    """
    stores = stores.select("store_id", "store_location")
    products = products.select("product_id", *LABEL_COLUMNS, "unit_price")
    joined = join_dimension(join_dimension(fact, stores, "store_id", **join_options), products, "product_id", **join_options)
    return joined.select(
        "transaction_id",
        "transaction_date",
        "transaction_time",
        "transaction_qty",
        "store_id",
        "store_location",
        "product_id",
        *LABEL_COLUMNS,
        "unit_price",
        line_amount().alias("total_amount"),
        hour_of_day("transaction_time").alias("hour"),
        day_name("transaction_date").alias("day_name"),
    )
