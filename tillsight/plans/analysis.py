"""Named analyses of warehouse sales.

Each job reads the warehouse tables of a folder (``shop_transactions``,
``shop_stores``, ``shop_products``), joins them into enriched sales rows and
returns one result DataFrame.  Nothing is collected: callers decide whether
to write, show or count the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.calendar import (
    day_name,
    hour_of_day,
    is_peak_hour,
    is_weekend,
    iso_week,
    month_name,
    weekday_index,
    weekday_number,
)
from tillsight.operators import distribution as D
from tillsight.operators import inference as I
from tillsight.operators import metrics as M
from tillsight.operators.cleaning import current_lines
from tillsight.operators.cleaning import revenue_change_drivers as revenue_drivers
from tillsight.operators.joins import join_dimension
from tillsight.operators.star import SALES_COLUMNS, line_amount
from tillsight.plans.base import sales, stores_fit_one_task
from tillsight.session import materialize
from tillsight.sources.tables import read_table

# Variables of the correlation matrix, in output order.
CORRELATION_VARIABLES = ["transaction_qty", "unit_price", "total_amount", "hour", "month", "day"]


def enriched_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines joined to store and product, with amount, hour and weekday name."""
    return sales(spark, root).select(*SALES_COLUMNS)


def store_performance(spark: SparkSession, root: str) -> DataFrame:
    """Lines, revenue and mean line amount per store name, ranked by revenue."""
    small = stores_fit_one_task(spark, root)
    return M.store_performance(sales(spark, root), fits_one_task=small).select(
        "store_location", "transactions", "total_revenue", "avg_transaction", "rank"
    )


def category_performance(spark: SparkSession, root: str) -> DataFrame:
    """Lines and revenue per product category, ranked by revenue."""
    return M.category_performance(sales(spark, root)).select("product_category", "transactions", "total_revenue", "rank")


def sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Total, mean, median, spread and range of the line amount."""
    return M.sales_kpis(sales(spark, root))


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Chain-wide lines, revenue and units per observed sale date."""
    return M.daily_sales(sales(spark, root)).select("date", "num_transactions", "revenue", "items_sold")


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of quantity, price, amount and daily revenue."""
    s = sales(spark, root)
    return D.describe_numeric(s, M.daily_sales(s))


def daily_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily revenue and the best and worst sale dates."""
    return M.daily_extremes(M.daily_sales(sales(spark, root)))


def hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Lines per hour of day with the busiest hour flagged."""
    return M.hourly_traffic(sales(spark, root)).select("hour", "transactions", "is_peak_hour")


def weekday_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, mean amount and lines per weekday, Monday to Sunday."""
    return M.weekday_revenue(sales(spark, root))


def store_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, median, std, min and max of the line amount per store."""
    return M.group_distribution(sales(spark, root), "store_location", "total_amount")


def price_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Thirty equal-width unit-price bins over all sales rows."""
    return D.histogram(sales(spark, root), "unit_price", 30)


def store_amount_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Thirty equal-width line-amount bins per store, over its own range."""
    h = D.grouped_histogram(sales(spark, root), "store_location", "total_amount", 30)
    return h.withColumnRenamed("group_mean", "store_mean")


def store_category_contingency(spark: SparkSession, root: str) -> DataFrame:
    """Line counts for every store and category pair, absent pairs 0."""
    return M.contingency_table(sales(spark, root), "store_location", "product_category")


def hourly_store_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Hour-by-store line counts, one column per store name."""
    return M.hourly_store_pivot(sales(spark, root))


def store_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of each store on each day it traded."""
    return M.store_daily_revenue(sales(spark, root))


def store_daily_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily revenue of each store over its trading days, ranked."""
    small = stores_fit_one_task(spark, root)
    return M.store_daily_average(M.store_daily_revenue(sales(spark, root)), fits_one_task=small)


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten menu items with the highest revenue."""
    return M.top_products(sales(spark, root), 10)


def revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Category shares of revenue, chain-wide and per store."""
    return M.revenue_share(sales(spark, root))


def store_revenue_gap(spark: SparkSession, root: str) -> DataFrame:
    """Relative revenue gap between the best and worst store."""
    return M.store_revenue_gap(sales(spark, root))


def store_peak_hour(spark: SparkSession, root: str) -> DataFrame:
    """The busiest hour of each store."""
    return M.store_peak_hour(sales(spark, root))


def peak_hour_share_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Share of each store's lines and revenue in the morning peak."""
    return M.peak_hour_share(sales(spark, root))


def product_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Lines, units and revenue per product and day (stores not joined)."""
    fact = read_table(spark, root, "shop_transactions")
    products = read_table(spark, root, "shop_products").select("product_id", "unit_price")
    priced = join_dimension(fact, products, "product_id").withColumn("total_amount", line_amount())
    return M.product_daily_sales(priced)


def monthly_store_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue and units per store and category with month-over-month change."""
    return M.monthly_group_revenue(sales(spark, root), ("store_location", "product_category"))


def store_weekly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Weekly revenue, lines and units per store with week-over-week change."""
    return M.weekly_group_revenue(sales(spark, root), "store_location")


def product_price_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per product and month from the till exports: the list price and the
    lines sold at it, at 10%, 15% and 50% off, and at other prices."""
    return M.price_mix(read_table(spark, root, "pos_lines"))


def weekday_hour_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Lines and revenue per weekday and hour, and lines per day of that weekday."""
    return M.weekday_hour_traffic(sales(spark, root))


def calendar_columns(spark: SparkSession, root: str) -> DataFrame:
    """Calendar and time-of-day fields of every warehouse sale line."""
    fact = read_table(spark, root, "shop_transactions")
    d = F.col("transaction_date")
    hour = hour_of_day("transaction_time")
    return fact.select(
        "transaction_id",
        "transaction_date",
        "transaction_time",
        hour.alias("hour"),
        day_name(d).alias("day_name"),
        month_name(d).alias("month_name"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"),
        weekday_index(d).alias("weekday_index"),
        weekday_number(d).alias("weekday_number"),
        iso_week(d).alias("iso_week"),
        is_weekend(d).alias("is_weekend"),
        is_peak_hour(hour).alias("is_peak"),
    )


def approx_distinct_products_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct products sold per store id (HyperLogLog++, 1% rsd)."""
    fact = read_table(spark, root, "shop_transactions")
    est = D.approx_distinct_per_group(fact, "store_id", "product_id", rsd=0.01)
    return est.select("store_id", F.col("estimate").cast("long").alias("products_estimate"))


def approx_amount_quantiles_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of the line amount per store."""
    return D.approx_quantiles_per_group(sales(spark, root), "store_location", "total_amount", (0.25, 0.5, 0.75, 0.9))


def approx_heavy_products(spark: SparkSession, root: str) -> DataFrame:
    """Products holding at least 1% of all sale lines, with their line counts."""
    fact = read_table(spark, root, "shop_transactions")
    return D.heavy_hitters(fact, "product_id", 0.01).select("product_id", F.col("lines").alias("lines_estimate"))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations of quantity, price, amount, hour, month and day."""
    s = sales(spark, root).withColumns({"month": F.month("transaction_date"), "day": F.dayofmonth("transaction_date")})
    return I.correlation_matrix(s, CORRELATION_VARIABLES)


def anova_by_store(spark: SparkSession, root: str) -> DataFrame:
    """One-way ANOVA of the line amount across stores."""
    return I.anova(materialize(I.group_moments(sales(spark, root), "store_location")))


def ttest_vs_baseline_store(spark: SparkSession, root: str) -> DataFrame:
    """Pooled t-tests of the top-revenue store against every other store."""
    return I.ttest_vs_baseline(materialize(I.group_moments(sales(spark, root), "store_location")), "store_location")


def chi_square_store_category(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square test of independence of store and product category."""
    return I.chi_square(materialize(M.contingency_table(sales(spark, root))), "store_location", "product_category")


def peak_vs_offpeak(spark: SparkSession, root: str) -> DataFrame:
    """Per store: peak against off-peak mean amount, with a pooled t-test."""
    return I.peak_vs_offpeak(sales(spark, root), "store_location")


def weekday_vs_weekend(spark: SparkSession, root: str) -> DataFrame:
    """Weekday against weekend mean amount, with a pooled t-test."""
    return I.weekday_vs_weekend(sales(spark, root))


def store_pairwise_ttests(spark: SparkSession, root: str) -> DataFrame:
    """Pooled t-tests of the mean line amount for every ordered pair of stores."""
    return I.pairwise_ttests(materialize(I.group_moments(sales(spark, root), "store_location")), "store_location")


def revenue_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Each store's month-over-month revenue change, split into volume, price and product mix."""
    return revenue_drivers(current_lines(read_table(spark, root, "pos_lines")))


def price_change_impact(spark: SparkSession, root: str) -> DataFrame:
    """What the list price changes of 1 August 2024 did to demand and revenue."""
    lines = current_lines(read_table(spark, root, "pos_lines"))
    return I.price_change_impact(lines.withColumn("total_amount", line_amount()), "2024-08-01")
