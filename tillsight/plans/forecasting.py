"""Named trend, model and forecast jobs over daily revenue series.

The chain-wide jobs work on one series (revenue per observed sale date); the
``store_*`` jobs run the same operators with the store name as the series key,
so every store is fitted and forecast in the same Spark job.  Sales rows are
reduced to one row per series and day by a single aggregation before any
window or model work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import forecast as FC
from tillsight.operators import metrics as M
from tillsight.operators import timeseries as TS
from tillsight.plans.base import sales
from tillsight.session import materialize

STORE = "store_location"


def chain_daily(spark: SparkSession, root: str) -> DataFrame:
    """Chain revenue per observed date: (date, revenue)."""
    return M.daily_sales(sales(spark, root)).select("date", "revenue")


def store_daily(spark: SparkSession, root: str) -> DataFrame:
    """Store revenue per observed (store, date): (store_location, date, revenue)."""
    return M.store_daily_revenue(sales(spark, root), STORE)


def model_inputs(daily: DataFrame, by=()) -> DataFrame:
    """Daily rows with calendar features and the train/test label."""
    return TS.chronological_split(TS.calendar_features(daily, by=by), 0.2, by=by)


def fitted_model(inputs: DataFrame, by=()) -> DataFrame:
    """The calendar-feature model fitted on each series' training rows."""
    return FC.fit_linear_model(inputs.where(F.col("split") == "train"), FC.FEATURES, "revenue", by)


def moving_average_7(spark: SparkSession, root: str) -> DataFrame:
    """Centred seven-row moving average of chain daily revenue."""
    return TS.moving_average(chain_daily(spark, root), 7).select("date", "revenue", "ma_7")


def moving_average_14(spark: SparkSession, root: str) -> DataFrame:
    """Fourteen-row moving average (7 rows back, 6 ahead) of chain daily revenue."""
    return TS.moving_average(chain_daily(spark, root), 14).select("date", "revenue", "ma_14")


def store_moving_average_7(spark: SparkSession, root: str) -> DataFrame:
    """Centred seven-row moving average of each store's daily revenue."""
    return TS.moving_average(store_daily(spark, root), 7, by=[STORE]).select(STORE, "date", "revenue", "ma_7")


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    """Chain daily revenue labelled train or test, the last fifth held out."""
    return TS.chronological_split(chain_daily(spark, root), 0.2).select("date", "revenue", "split")


def linear_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of chain daily revenue with the fitted value per day."""
    return TS.linear_trend(chain_daily(spark, root)).select("date", "day_number", "revenue", "fitted", "slope", "intercept")


def trend_summary(spark: SparkSession, root: str) -> DataFrame:
    """Chain revenue trend: slope, percent of mean, 30- and 180-day change, direction."""
    return TS.trend_summary(chain_daily(spark, root)).select(
        "slope", "mean_daily_revenue", "slope_pct", "change_30d", "change_180d", "direction"
    )


def store_linear_trend(spark: SparkSession, root: str) -> DataFrame:
    """Revenue trend of every store separately."""
    return TS.trend_summary(store_daily(spark, root), by=[STORE]).select(
        STORE, "days", "slope", "intercept", "mean_daily_revenue", "slope_pct", "change_30d", "direction"
    )


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Numeric calendar features of each day of the chain revenue series."""
    return TS.calendar_features(chain_daily(spark, root)).select(
        "date", "revenue", "day_number", "day_of_week", "is_weekend", "week_number", "month"
    )


def fit_revenue_model(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the chain revenue model fitted on the training days."""
    model = fitted_model(model_inputs(chain_daily(spark, root)))
    return FC.coefficients_long(model)


def store_revenue_model(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of each store's own revenue model."""
    model = fitted_model(model_inputs(store_daily(spark, root), [STORE]), [STORE])
    return FC.coefficients_long(model, by=[STORE])


def backtest(spark: SparkSession, root: str) -> DataFrame:
    """Actual against predicted chain revenue on training and test days."""
    inputs = model_inputs(chain_daily(spark, root))
    return FC.backtest(inputs, fitted_model(inputs))


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MAE and R² of the chain model on training and test days."""
    inputs = model_inputs(chain_daily(spark, root))
    return FC.regression_metrics(FC.backtest(inputs, fitted_model(inputs)))


def store_backtest_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MAE and R² of each store's own model on its training and test days."""
    by = [STORE]
    inputs = model_inputs(store_daily(spark, root), by)
    return FC.regression_metrics(FC.backtest(inputs, fitted_model(inputs, by), by=by), by=by)


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """The chain model's feature coefficients ranked by absolute size."""
    coefs = fit_revenue_model(spark, root)
    return FC.feature_importance(coefs).select("feature", "coefficient", "abs_coefficient", "rank")


def forecast_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Chain revenue predicted for the seven days after the last observed date."""
    daily = chain_daily(spark, root)
    return FC.forecast(daily, fitted_model(model_inputs(daily)), 7)


def forecast_summary(spark: SparkSession, root: str) -> DataFrame:
    """Total, mean, lowest and highest of the seven-day chain forecast."""
    return FC.forecast_summary(forecast_revenue(spark, root))


def store_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day revenue forecast of every store from its own model."""
    by = [STORE]
    daily = materialize(store_daily(spark, root))
    return FC.forecast(daily, fitted_model(model_inputs(daily, by), by), 7, by=by)


def store_category_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day revenue forecast for every store and product category, each
    pair fitted as its own daily series (for stocking)."""
    by = [STORE, "product_category"]
    daily = materialize(M.daily_sales(sales(spark, root), by=by).select(*by, "date", "revenue"))
    return FC.forecast(daily, fitted_model(model_inputs(daily, by), by), 7, by=by)


def store_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Naive seven-day forecast per store: mean daily revenue times seven."""
    return FC.naive_forecast(store_daily(spark, root), STORE, 7)


def forecast_method_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How well weekly forecasts by the calendar model and by the plain store
    mean would have done over each store's hold-out period."""
    return FC.compare_methods(materialize(store_daily(spark, root)), [STORE])
