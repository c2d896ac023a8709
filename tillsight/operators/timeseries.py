"""Daily revenue series: moving averages, chronological splits, straight-line
trends and calendar features.

Every function takes ``by`` keys so that many series (one per store, say) are
handled in one job; ``by=()`` treats the input as a single series.  Windows
are partitioned by the series keys and ordered by date, and a series holds one
row per observed day, so each window partition is bounded by the calendar,
not by the number of sale lines.  Rows are positions, not days: gaps are not
filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.calendar import is_weekend, iso_week, weekday_index


def _series(by) -> Window:
    return Window.partitionBy(*list(by))


def moving_average(daily: DataFrame, k: int, by=(), value: str = "revenue", order: str = "date", name: str | None = None) -> DataFrame:
    """Mean of ``value`` over ``k`` rows centred on each row: from k // 2 rows
    before to (k - 1) // 2 rows after (so 7 is symmetric and 14 leans back).
    Null where the series has fewer than ``k`` such rows."""
    name = name or f"ma_{k}"
    w = _series(by).orderBy(order).rowsBetween(-(k // 2), (k - 1) // 2)
    return daily.withColumn(name, F.when(F.count(F.lit(1)).over(w) == k, F.avg(value).over(w)))


def chronological_split(daily: DataFrame, test_fraction: float = 0.2, by=(), order: str = "date") -> DataFrame:
    """Labels the last ceil(test_fraction × n) rows of each series 'test' and
    the earlier rows 'train'; no shuffling."""
    series = _series(by)
    n = F.count(F.lit(1)).over(series)
    pos = F.row_number().over(series.orderBy(order))
    n_test = F.ceil(F.lit(float(test_fraction)) * n)
    return daily.withColumn("split", F.when(pos > n - n_test, F.lit("test")).otherwise(F.lit("train")))


def calendar_features(daily: DataFrame, by=(), date: str = "date", origin: str | None = None) -> DataFrame:
    """Numeric features of each day: day_number (days since the series' first
    date, or since the ``origin`` column when given), day_of_week (Monday 0),
    is_weekend (0/1), ISO week_number and month."""
    d = F.col(date)
    first = F.col(origin) if origin else F.min(d).over(_series(by))
    return daily.withColumns(
        {
            "day_number": F.datediff(d, first).cast("int"),
            "day_of_week": weekday_index(d).cast("int"),
            "is_weekend": is_weekend(d).cast("int"),
            "week_number": iso_week(d).cast("int"),
            "month": F.month(d).cast("int"),
        }
    )


def linear_trend(daily: DataFrame, by=(), value: str = "revenue", date: str = "date") -> DataFrame:
    """Least-squares line of ``value`` on day_number (calendar days since the
    series' first date) over all rows, with the fitted value of each row.
    Slope, intercept and fit are null with fewer than two distinct days."""
    series = _series(by)
    with_x = daily.withColumn("day_number", F.datediff(F.col(date), F.min(date).over(series)).cast("int"))
    x, y = F.col("day_number").cast("double"), F.col(value)
    var_x = F.var_pop(x).over(series)
    slope = F.when(var_x > 0, F.try_divide(F.covar_pop(y, x).over(series), var_x))
    with_fit = with_x.withColumn("slope", slope).withColumn(
        "intercept", F.avg(y).over(series) - F.col("slope") * F.avg(x).over(series)
    )
    return with_fit.withColumn("fitted", F.col("intercept") + F.col("slope") * F.col("day_number"))


def trend_stats(daily: DataFrame, by=(), value: str = "revenue", date: str = "date") -> DataFrame:
    """Per series: rows, slope and intercept of the least-squares line against
    days since the series' first date, and mean value.  One aggregation; the
    slope does not depend on the origin, so days are counted from the epoch
    and the intercept is moved to the first date afterwards."""
    by = list(by)
    x = F.unix_date(F.col(date)).cast("double")
    y = F.col(value)
    aggs = [
        F.count(F.lit(1)).alias("days"),
        F.covar_pop(y, x).alias("_cxy"),
        F.var_pop(x).alias("_vx"),
        F.avg(x).alias("_mx"),
        F.min(x).alias("_x0"),
        F.avg(y).alias("mean_daily_revenue"),
    ]
    agg = daily.groupBy(*by).agg(*aggs) if by else daily.agg(*aggs)
    slope = F.when(F.col("_vx") > 0, F.try_divide(F.col("_cxy"), F.col("_vx")))
    agg = agg.withColumn("slope", slope)
    agg = agg.withColumn("intercept", F.col("mean_daily_revenue") - F.col("slope") * (F.col("_mx") - F.col("_x0")))
    return agg.drop("_cxy", "_vx", "_mx", "_x0")


def trend_summary(daily: DataFrame, by=(), value: str = "revenue") -> DataFrame:
    """Slope, slope as percent of the mean per day, change over 30 and 180
    days, and direction ('growing' when the slope is above 0, else
    'declining'; null without a slope)."""
    s = trend_stats(daily, by, value)
    mean = F.col("mean_daily_revenue")
    return s.select(
        *list(by),
        "days",
        "slope",
        "intercept",
        "mean_daily_revenue",
        (F.try_divide(F.col("slope"), F.when(mean != 0, mean)) * 100.0).alias("slope_pct"),
        (F.col("slope") * 30.0).alias("change_30d"),
        (F.col("slope") * 180.0).alias("change_180d"),
        F.when(F.col("slope") > 0, F.lit("growing")).when(F.col("slope").isNotNull(), F.lit("declining")).alias("direction"),
    )
