"""Revenue and traffic breakdowns of the enriched sales rows.

Each function is one ``groupBy`` over sales rows (partial aggregation on the
map side, then a small shuffle of per-group partials), optionally followed by
work on the aggregate.  A hot store or product therefore never gathers its
rows in one task: only its partial sums travel.

Ranks and "best"/"worst" picks are taken over aggregates whose size is bounded
by a dimension (stores, categories, menu items, hours, weekdays), not over
sales rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.calendar import WEEKDAY_NAMES, is_peak_hour, weekday_index
from tillsight.functions.stats import exact_total, tie_key
from tillsight.operators.joins import every_pair
from tillsight.operators.quantiles import describe_groups
from tillsight.operators.star import line_amount
from tillsight.session import materialize


def revenue_sum(col: str = "total_amount") -> F.Column:
    """Order-independent money total, 0 when nothing is summed."""
    return F.coalesce(F.sum(col), F.lit(0.0))


def exact_revenue(col: str = "total_amount") -> F.Column:
    """Ranking key of a money total (see :func:`exact_total`), 0 when nothing is summed."""
    return F.coalesce(exact_total(col), F.lit(0))


def units_sum(col: str = "transaction_qty") -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0).cast("long"))


def rank_by(df: DataFrame, order, name: str = "rank", fits_one_task: bool = True) -> DataFrame:
    """Adds a 1-based rank column following ``order`` (a list of Columns that
    is a total order, e.g. ending with the group key).

    ``df`` is an aggregate with one row per group.  When the number of groups
    is known to be small (``fits_one_task``, e.g. bounded by a dimension that
    passed the broadcast size check) one window numbers the rows.  Otherwise
    the ranking is distributed: rows are range-partitioned by ``order`` (kept
    in the checkpoint folder so the ranges are stable), numbered within each
    range, and shifted by the row counts of the ranges before it."""
    if fits_one_task:
        return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(parts, *order)).withColumn("_range", F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range: at most spark.sql.shuffle.partitions rows.
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select("_range", before.alias("_offset"))
    ranked = local.join(F.broadcast(offsets), "_range")
    return ranked.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")).drop("_range", "_local", "_offset")


def sales_kpis(sales: DataFrame, value: str = "total_amount") -> DataFrame:
    """Total, mean, median, sample standard deviation, min and max of the line amount."""
    found = describe_groups(sales, value)
    return found.select(
        F.col("total").alias("total_revenue"),
        F.col("mean").alias("avg_amount"),
        F.col("quantiles")[0].alias("median_amount"),
        F.col("std").alias("std_amount"),
        F.col("min").alias("min_amount"),
        F.col("max").alias("max_amount"),
    )


def store_performance(sales: DataFrame, by: str = "store_location", fits_one_task: bool = True) -> DataFrame:
    """Lines, revenue and mean line amount for each store name, ranked by revenue.
    ``fits_one_task`` says the number of stores is small (see :func:`rank_by`)."""
    agg = (
        sales.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(
            F.count("transaction_id").alias("transactions"),
            revenue_sum().alias("total_revenue"),
            F.avg("total_amount").alias("avg_transaction"),
            exact_revenue().alias("_exact"),
        )
    )
    return rank_by(agg, [F.desc("_exact"), F.col(by).asc()], fits_one_task=fits_one_task).drop("_exact")


def category_performance(sales: DataFrame, by: str = "product_category") -> DataFrame:
    """Lines and revenue for each product category, ranked by revenue."""
    agg = sales.where(F.col(by).isNotNull()).groupBy(by).agg(
        F.count("transaction_id").alias("transactions"),
        revenue_sum().alias("total_revenue"),
        exact_revenue().alias("_exact"),
    )
    return rank_by(agg, [F.desc("_exact"), F.col(by).asc()]).drop("_exact")


def daily_sales(sales: DataFrame, by=()) -> DataFrame:
    """Lines, revenue and units sold per observed sale date (per series in ``by``).

    Dates without sales are absent, not zero.
    """
    by = list(by)
    keep = F.col("transaction_date").isNotNull()
    for b in by:
        keep = keep & F.col(b).isNotNull()
    return (
        sales.where(keep)
        .groupBy(*by, F.col("transaction_date").alias("date"))
        .agg(
            F.count("transaction_id").alias("num_transactions"),
            revenue_sum().alias("revenue"),
            units_sum().alias("items_sold"),
        )
    )


def store_daily_revenue(sales: DataFrame, store: str = "store_location") -> DataFrame:
    """Revenue of each store on each day it traded."""
    return daily_sales(sales, by=[store]).select(store, "date", "revenue")


def store_daily_average(store_daily: DataFrame, store: str = "store_location", fits_one_task: bool = True) -> DataFrame:
    """Trading days and mean daily revenue of each store, ranked by the mean.
    ``fits_one_task`` says the number of stores is small (see :func:`rank_by`)."""
    agg = store_daily.groupBy(store).agg(
        F.count(F.lit(1)).alias("trading_days"),
        F.avg("revenue").alias("avg_daily_revenue"),
    )
    return rank_by(agg, [tie_key("avg_daily_revenue").desc(), F.col(store).asc()], fits_one_task=fits_one_task)


def daily_extremes(daily: DataFrame) -> DataFrame:
    """Mean daily revenue and the best and worst dates (ties to the earliest)."""
    r, d = F.col("revenue"), F.col("date")
    valid = daily.where(r.isNotNull())
    return valid.agg(
        F.avg(r).alias("avg_daily_revenue"),
        F.min_by(d, F.struct(-tie_key(r), d)).alias("best_date"),
        F.max(r).alias("best_revenue"),
        F.min_by(d, F.struct(tie_key(r), d)).alias("worst_date"),
        F.min(r).alias("worst_revenue"),
    )


def hourly_traffic(sales: DataFrame) -> DataFrame:
    """Lines per hour of day, flagging the busiest hour (ties to the lower hour)."""
    agg = sales.where(F.col("hour").isNotNull()).groupBy("hour").agg(F.count("transaction_id").alias("transactions"))
    first = F.row_number().over(Window.orderBy(F.col("transactions").desc(), F.col("hour").asc()))
    return agg.withColumn("is_peak_hour", first == 1)


def weekday_frame(spark) -> DataFrame:
    """Seven rows: day_index 0-6 and day_name Monday-Sunday."""
    return spark.createDataFrame(list(enumerate(WEEKDAY_NAMES)), "day_index INT, day_name STRING")


def weekday_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, mean line amount and lines for each weekday, always seven rows;
    a weekday without sales gets nulls."""
    agg = (
        sales.where(F.col("transaction_date").isNotNull())
        .groupBy(weekday_index("transaction_date").alias("day_index"))
        .agg(
            F.sum("total_amount").alias("total_revenue"),
            F.avg("total_amount").alias("avg_amount"),
            F.count(F.lit(1)).alias("transactions"),
        )
    )
    days = weekday_frame(sales.sparkSession)
    # Seven rows on the left; the aggregate holds at most seven.
    return days.join(F.broadcast(agg), "day_index", "left").select(
        "day_index", "day_name", "total_revenue", "avg_amount", "transactions"
    )


def group_distribution(sales: DataFrame, by: str = "store_location", value: str = "total_amount") -> DataFrame:
    """Count, mean, median, sample std, min and max of ``value`` per group."""
    found = describe_groups(sales.where(F.col(by).isNotNull()), value, [by])
    return found.select(by, "count", "mean", F.col("quantiles")[0].alias("median"), "std", "min", "max")


def top_products(sales: DataFrame, k: int = 10, by: str = "product_detail") -> DataFrame:
    """The ``k`` menu items with the highest revenue, grouped by menu name."""
    agg = sales.where(F.col(by).isNotNull()).groupBy(by).agg(F.sum("total_amount").alias("revenue"), exact_total("total_amount").alias("_exact"))
    order = [F.desc_nulls_last("_exact"), F.col(by).asc()]
    # orderBy + limit is a distributed top-k: each task keeps its own k best.
    top = agg.orderBy(*order).limit(k)
    return rank_by(top, order).select("rank", by, "revenue")


def revenue_share(sales: DataFrame, key: str = "product_category", by: str = "store_location") -> DataFrame:
    """Each ``key`` value's share of revenue, chain-wide (``by`` null) and
    within each ``by`` group.  One pass over sales; the rest works on the
    (by, key) aggregate."""
    cells = (
        sales.where(F.col(key).isNotNull())
        .groupBy(by, key)
        .agg(revenue_sum().alias("revenue"))
    )
    chain = cells.groupBy(key).agg(F.sum("revenue").alias("revenue")).select(F.lit(None).cast("string").alias(by), key, "revenue")
    per_group = cells.where(F.col(by).isNotNull())
    both = chain.unionByName(per_group)
    total = F.sum("revenue").over(Window.partitionBy(by))
    return both.select(by, key, "revenue", F.try_divide(F.col("revenue"), F.when(total != 0, total)).alias("share"))


def store_revenue_gap(sales: DataFrame, by: str = "store_location") -> DataFrame:
    """Best and worst store by revenue and the relative gap between them."""
    per_store = sales.where(F.col(by).isNotNull()).groupBy(by).agg(revenue_sum().alias("revenue"), exact_revenue().alias("_exact"))
    s, r, exact = F.col(by), F.col("revenue"), F.col("_exact")
    out = per_store.agg(
        F.min_by(F.struct(s.alias("name"), r.alias("revenue")), F.struct(-exact, s)).alias("best"),
        F.max_by(F.struct(s.alias("name"), r.alias("revenue")), F.struct(-exact, s)).alias("worst"),
    )
    out = out.select(
        F.col("best.name").alias("best_store"),
        F.col("best.revenue").alias("best_revenue"),
        F.col("worst.name").alias("worst_store"),
        F.col("worst.revenue").alias("worst_revenue"),
    )
    gap = F.try_divide(F.col("best_revenue") - F.col("worst_revenue"), F.when(F.col("worst_revenue") != 0, F.col("worst_revenue"))) * 100.0
    return out.withColumn("gap_pct", gap)


def store_peak_hour(sales: DataFrame, by: str = "store_location") -> DataFrame:
    """Busiest hour of each store by line count (ties to the lower hour)."""
    cells = sales.where(F.col("hour").isNotNull() & F.col(by).isNotNull()).groupBy(by, "hour").agg(F.count(F.lit(1)).alias("lines"))
    h, n = F.col("hour"), F.col("lines")
    return cells.groupBy(by).agg(F.min_by(h, F.struct(-n, h)).alias("peak_hour"), F.max(n).alias("lines"))


def peak_hour_share(sales: DataFrame, by: str = "store_location", start: int = 7, end: int = 11) -> DataFrame:
    """Share of each store's lines and revenue in the peak hours [start, end]."""
    peak = is_peak_hour("hour", start, end)
    out = sales.where(F.col(by).isNotNull()).groupBy(by).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(peak).alias("peak_lines"),
        F.coalesce(F.sum(F.when(peak, F.col("total_amount"))), F.lit(0.0)).alias("peak_revenue"),
        revenue_sum().alias("_revenue"),
    )
    return out.select(
        by,
        "lines",
        "peak_lines",
        F.try_divide(F.col("peak_lines").cast("double"), F.col("lines")).alias("line_share"),
        "peak_revenue",
        F.try_divide(F.col("peak_revenue"), F.when(F.col("_revenue") != 0, F.col("_revenue"))).alias("revenue_share"),
    )


def contingency_table(sales: DataFrame, row: str = "store_location", column: str = "product_category") -> DataFrame:
    """Line counts for every (row, column) pair of the observed margins, absent pairs 0."""
    valid = sales.where(F.col(row).isNotNull() & F.col(column).isNotNull())
    counts = materialize(valid.groupBy(row, column).agg(F.count(F.lit(1)).alias("lines")))
    grid = every_pair(counts.select(row).distinct(), counts.select(column).distinct())
    return grid.join(counts, [row, column], "left").select(row, column, F.coalesce(F.col("lines"), F.lit(0)).alias("lines"))


def hourly_store_pivot(sales: DataFrame, by: str = "store_location") -> DataFrame:
    """Hours as rows, one column of line counts per store name; absent cells null.

    Column names must differ in more than case to be written, so of names that
    don't, all but the first by code point get a number: ``alder (2)``."""
    valid = sales.where(F.col("hour").isNotNull() & F.col(by).isNotNull())
    counts = materialize(valid.groupBy("hour", by).agg(F.count("transaction_id").alias("lines")))
    place = F.row_number().over(Window.partitionBy(F.lower(by)).orderBy(by))
    names = counts.select(by).distinct().withColumn("_place", place)
    label = F.when(F.col("_place") == 1, F.col(by)).otherwise(F.concat(by, F.lit(" ("), "_place", F.lit(")")))
    return counts.join(names, by).withColumn("_label", label).groupBy("hour").pivot("_label").agg(F.sum("lines")).orderBy("hour")


def product_daily_sales(fact_with_price: DataFrame) -> DataFrame:
    """Lines, units and revenue of every product on every day it sold."""
    return (
        fact_with_price.where(F.col("product_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("product_id", F.col("transaction_date").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            units_sum().alias("items_sold"),
            revenue_sum().alias("revenue"),
        )
    )


def monthly_group_revenue(sales: DataFrame, by=("store_location", "product_category")) -> DataFrame:
    """Revenue and units per calendar month and group, with the previous
    calendar month's revenue of the same group and the change in percent."""
    by = list(by)
    keep = F.col("transaction_date").isNotNull()
    for b in by:
        keep = keep & F.col(b).isNotNull()
    monthly = (
        sales.where(keep)
        .groupBy(F.trunc("transaction_date", "month").alias("month"), *by)
        .agg(revenue_sum().alias("revenue"), units_sum().alias("items_sold"))
    )
    w = Window.partitionBy(*by).orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_rev = F.lag("revenue").over(w)
    out = monthly.withColumn("prev_revenue", F.when(prev_month == F.add_months(F.col("month"), -1), prev_rev))
    change = F.try_divide(F.col("revenue") - F.col("prev_revenue"), F.when(F.col("prev_revenue") != 0, F.col("prev_revenue"))) * 100.0
    return out.withColumn("change_pct", change).select("month", *by, "revenue", "items_sold", "prev_revenue", "change_pct")


def weekday_hour_traffic(sales: DataFrame) -> DataFrame:
    """Lines and revenue per (weekday, hour), and lines per day of that weekday."""
    dated = sales.where(F.col("transaction_date").isNotNull())
    cells = (
        dated.where(F.col("hour").isNotNull())
        .groupBy(weekday_index("transaction_date").alias("weekday_index"), "hour")
        .agg(F.count(F.lit(1)).alias("lines"), revenue_sum().alias("revenue"))
    )
    days = (
        dated.select("transaction_date").distinct()
        .groupBy(weekday_index("transaction_date").alias("weekday_index"))
        .agg(F.count(F.lit(1)).alias("_days"))
    )
    # At most seven rows: one per weekday.
    return cells.join(F.broadcast(days), "weekday_index").select(
        "weekday_index", "hour", "lines", "revenue", (F.col("lines") / F.col("_days")).alias("avg_lines_per_day")
    )


def filter_group(df: DataFrame, column: str, value, negate: bool = False) -> DataFrame:
    """Rows of one group (``column == value``), or of all other non-null
    groups when ``negate``.  A plain filter that reaches the scan."""
    cond = F.col(column) == F.lit(value)
    return df.where(~cond if negate else cond)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct non-null values of a column (a partial aggregation)."""
    return df.where(F.col(column).isNotNull()).select(column).distinct()


def preview(df: DataFrame, order_by, n: int = 5) -> DataFrame:
    """The first ``n`` rows in a stated order (a distributed top-n)."""
    cols = [order_by] if isinstance(order_by, str) else list(order_by)
    return df.orderBy(*cols).limit(n)


def arg_extreme(df: DataFrame, key: str, measure: str, largest: bool = True) -> DataFrame:
    """One row: the ``key`` with the largest (or smallest) ``measure`` and
    that measure.  Null measures never win; ties go to the smallest key."""
    m, k = F.col(measure), F.col(key)
    order = F.struct(-tie_key(m) if largest else tie_key(m), k)
    valid = df.where(m.isNotNull())
    return valid.agg(F.min_by(F.struct(k.alias(key), m.alias(measure)), order).alias("_x")).select("_x.*")


def weekly_group_revenue(sales: DataFrame, by: str = "store_location") -> DataFrame:
    """Revenue, lines and units per group and ISO week (identified by its
    Monday), with the previous calendar week's revenue of the same group and
    the change in percent (null when that week has no sales or 0 revenue)."""
    d = F.col("transaction_date")
    week = F.date_sub(d, weekday_index(d))
    weekly = (
        sales.where(d.isNotNull() & F.col(by).isNotNull())
        .groupBy(by, week.alias("week_start"))
        .agg(revenue_sum().alias("revenue"), F.count(F.lit(1)).alias("lines"), units_sum().alias("items_sold"))
    )
    w = Window.partitionBy(by).orderBy("week_start")
    prev = F.when(F.lag("week_start").over(w) == F.date_sub(F.col("week_start"), 7), F.lag("revenue").over(w))
    out = weekly.withColumn("prev_revenue", prev)
    change = F.try_divide(F.col("revenue") - F.col("prev_revenue"), F.when(F.col("prev_revenue") != 0, F.col("prev_revenue"))) * 100.0
    return out.withColumn("change_pct", change).select(by, "week_start", "lines", "items_sold", "revenue", "prev_revenue", "change_pct")


def trading_week(lines: DataFrame, rejected: DataFrame, week_start: str, by: str = "store_id") -> DataFrame:
    """A week's units and revenue per group, against the week before and the same week a year ago.

    ``lines`` are priced sale lines; lines count by their date of sale.  A year
    ago is 364 days, so that weekdays match.  ``rejected`` has a row of ``by``
    for every file that could not be read: groups with such files are listed
    too, as their figures may be too low."""
    day = F.datediff("transaction_date", F.lit(week_start).cast("date"))
    weeks = {"revenue": 0, "prev_revenue": -7, "year_ago_revenue": -364}
    within = lambda first: day.between(first, first + 6)
    lines = lines.where(F.col(by).isNotNull() & (within(0) | within(-7) | within(-364)))
    sums = lines.groupBy(by).agg(
        F.sum(F.when(within(0), F.col("transaction_qty"))).alias("items_sold"), *[F.sum(F.when(within(first), line_amount())).alias(name) for name, first in weeks.items()]
    )
    files = rejected.where(F.col(by).isNotNull()).groupBy(by).agg(F.count(F.lit(1)).alias("rejected_files"))
    out = sums.join(files, by, "full").fillna(0, ["items_sold", *weeks, "rejected_files"])
    change = lambda past: F.try_divide(F.col("revenue") - F.col(past), F.when(F.col(past) != 0, F.col(past))) * 100.0
    return out.select(by, "items_sold", *weeks, change("prev_revenue").alias("change_pct"), change("year_ago_revenue").alias("year_change_pct"), "rejected_files")


# Promotion tiers recognised in charged prices, as fractions off the list price.
PROMOTION_TIERS = [0.10, 0.15, 0.50]


def price_mix(lines: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Per product and month: the list price (the most frequent charged
    price, ties to the higher price) and how many distinct file rows sold at
    it, at each promotion tier (10%, 15%, 50% off, within ``tolerance``) or
    at another price.  Two aggregations over (product, month, price) counts;
    no row-level shuffle by product."""
    keep = F.col("product_id").isNotNull() & F.col("transaction_date").isNotNull() & F.col("unit_price").isNotNull()
    rows = lines.where(keep).dropDuplicates(["source_file", "source_row"])
    month = F.trunc("transaction_date", "month").alias("month")
    per_price = rows.groupBy("product_id", month, "unit_price").agg(F.count(F.lit(1)).alias("n"))
    list_price = per_price.groupBy("product_id", "month").agg(
        F.max_by("unit_price", F.struct("n", "unit_price")).alias("list_price")
    )
    tagged = per_price.join(list_price, ["product_id", "month"])
    off = 1.0 - F.try_divide("unit_price", "list_price")
    tier = F.when(F.col("unit_price") == F.col("list_price"), F.lit("full"))
    for t in PROMOTION_TIERS:
        tier = tier.when(F.abs(off - t) < tolerance, F.lit(f"promo_{int(round(t * 100))}"))
    tagged = tagged.withColumn("tier", tier.otherwise(F.lit("other")))
    names = ["full"] + [f"promo_{int(round(t * 100))}" for t in PROMOTION_TIERS] + ["other"]
    return tagged.groupBy("product_id", "month").agg(
        F.first("list_price").alias("list_price"),
        *[F.coalesce(F.sum(F.when(F.col("tier") == n, F.col("n"))), F.lit(0)).cast("long").alias(f"{n}_lines") for n in names],
    )
