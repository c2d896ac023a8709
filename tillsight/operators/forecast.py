"""Linear revenue model on calendar features, per series.

Fitting is split in two: Spark aggregates the sufficient statistics of each
series (feature means and population covariances, numerically stable
one-pass aggregates) in a single ``groupBy``; then a 4 × 4 least-squares solve
runs per series in ``mapInPandas``, on a table with one row per series.  No
sales row or daily row ever reaches Python.

The solve is the minimum-norm solution of the centred problem,
β = pinv(Cxx) · Cxy with singular values below 1e-12 of the largest dropped,
and intercept = ȳ − β · x̄.  It equals ordinary least squares when the
features are of full rank and stays defined when they are collinear (within
one ISO year, day_number is a linear function of week_number and
day_of_week).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.calendar import day_name, future_dates
from tillsight.operators.timeseries import calendar_features, chronological_split
from tillsight.session import materialize

FEATURES = ["day_number", "day_of_week", "is_weekend", "week_number"]
# Singular values of the feature covariance below this share of the largest
# are treated as zero.
RCOND = 1e-12


def _coef(f: str) -> str:
    return f"b_{f}"


def stat_expressions(features=FEATURES, label: str = "revenue") -> dict:
    """Aggregates that a fit needs, by name: row count, means and population
    covariances of the features and the label."""
    features = list(features)
    xs = {f: F.col(f).cast("double") for f in features}
    y = F.col(label).cast("double")
    aggs = {"n": F.count(F.lit(1)), "mean_y": F.avg(y)} | {f"mean_{f}": F.avg(xs[f]) for f in features}
    for i, a in enumerate(features):
        aggs |= {f"cov_{a}__{b}": F.covar_pop(xs[a], xs[b]) for b in features[i:]}
        aggs[f"cov_{a}__y"] = F.covar_pop(xs[a], y)
    return aggs


def fit_stats(train: DataFrame, features=FEATURES, label: str = "revenue", by=()) -> DataFrame:
    """Per series: row count, means and population covariances of the
    features and the label."""
    by = list(by)
    aggs = [c.alias(name) for name, c in stat_expressions(features, label).items()]
    agg = train.groupBy(*by).agg(*aggs) if by else train.agg(*aggs)
    return agg.where(F.col("n") > 0)


def _solver(features, by, rcond):
    """Builds the per-partition solve for ``mapInPandas``.

    The returned function refers only to its arguments, NumPy and pandas, so
    it is shipped to executors by value and needs no copy of this package
    there."""
    k = len(features)
    coef_names = [f"b_{f}" for f in features]

    def solve(batches):
        import numpy as np
        import pandas as pd

        for pdf in batches:
            m = len(pdf)
            # Stack every series' covariance matrix and solve them together.
            cxx = np.zeros((m, k, k))
            cxy = np.zeros((m, k))
            for i, a in enumerate(features):
                cxy[:, i] = pdf[f"cov_{a}__y"].to_numpy(dtype=float)
                for j in range(i, k):
                    v = pdf[f"cov_{a}__{features[j]}"].to_numpy(dtype=float)
                    cxx[:, i, j] = v
                    cxx[:, j, i] = v
            u, sv, vt = np.linalg.svd(cxx)
            top = sv.max(axis=1, keepdims=True) if k else np.zeros((m, 1))
            keep = sv > rcond * top
            inv = np.where(keep, 1.0 / np.where(keep, sv, 1.0), 0.0)
            proj = np.einsum("nji,nj->ni", u, cxy) * inv
            beta = np.einsum("nij,ni->nj", vt, proj)
            means = np.column_stack([pdf[f"mean_{a}"].to_numpy(dtype=float) for a in features])
            out = pd.DataFrame({b: pdf[b] for b in by})
            out["n"] = pdf["n"].astype("int64")
            out["intercept"] = pdf["mean_y"].to_numpy(dtype=float) - np.einsum("ni,ni->n", beta, means)
            for i, name in enumerate(coef_names):
                out[name] = beta[:, i]
            yield out

    return solve


def fit_linear_model(train: DataFrame, features=FEATURES, label: str = "revenue", by=(), rcond: float = RCOND) -> DataFrame:
    """Least-squares coefficients per series, one wide row per series:
    the ``by`` keys, n (training rows), intercept and b_<feature>."""
    return solve_model(fit_stats(train, features, label, by), features, by, rcond)


def solve_model(stats: DataFrame, features=FEATURES, by=(), rcond: float = RCOND) -> DataFrame:
    """Coefficients from the statistics of :func:`stat_expressions`, one row each."""
    by, features = list(by), list(features)
    fields = [stats.schema[b] for b in by]
    fields += [T.StructField("n", T.LongType()), T.StructField("intercept", T.DoubleType())]
    fields += [T.StructField(_coef(f), T.DoubleType()) for f in features]
    return stats.mapInPandas(_solver(features, by, rcond), T.StructType(fields))


def coefficients_long(model: DataFrame, features=FEATURES, by=()) -> DataFrame:
    """(by..., feature, coefficient) rows: the features in order, then 'intercept'."""
    features = list(features)
    items = [F.struct(F.lit(f).alias("feature"), F.col(_coef(f)).alias("coefficient")) for f in features]
    items.append(F.struct(F.lit("intercept").alias("feature"), F.col("intercept").alias("coefficient")))
    return model.select(*list(by), F.inline(F.array(*items)))


def attach_series(df: DataFrame, per_series: DataFrame, by=(), how: str = "inner") -> DataFrame:
    """Adds the columns of a one-row-per-series table to every row of its
    series: a join on ``by`` (adaptive execution broadcasts the per-series
    table once it has measured it), or a scalar subquery for a single series.
    With ``how="left"`` rows of series that the table lacks stay, with nulls."""
    by = list(by)
    if by:
        return df.join(per_series, by, how)
    one = per_series.select(F.struct(*per_series.columns).alias("s")).scalar()
    return df.withColumns({c: one[c] for c in per_series.columns})


def predict(df: DataFrame, model: DataFrame, features=FEATURES, by=(), name: str = "predicted") -> DataFrame:
    """intercept + Σ coefficient × feature for every row, with its series' model."""
    features = list(features)
    cols = ["intercept"] + [_coef(f) for f in features]
    scored = attach_series(df, model.select(*list(by), *cols), by)
    pred = F.col("intercept")
    for f in features:
        pred = pred + F.col(_coef(f)) * F.col(f).cast("double")
    return scored.withColumn(name, pred).drop(*cols)


def feature_importance(coefficients: DataFrame, by=()) -> DataFrame:
    """Feature coefficients (intercept excluded) ranked by absolute size,
    ties by name."""
    c = coefficients.where(F.col("feature") != "intercept").withColumn("abs_coefficient", F.abs("coefficient"))
    w = Window.partitionBy(*list(by)).orderBy(F.col("abs_coefficient").desc(), F.col("feature").asc())
    return c.withColumn("rank", F.row_number().over(w))


def backtest(split_features: DataFrame, model: DataFrame, by=(), label: str = "revenue") -> DataFrame:
    """Actual and predicted values for every row of a split series."""
    scored = predict(split_features, model, by=by)
    return scored.select(
        *list(by),
        "date",
        "split",
        F.col(label).alias("actual"),
        "predicted",
        (F.col(label) - F.col("predicted")).alias("error"),
    )


def regression_metrics(scored: DataFrame, by=()) -> DataFrame:
    """Rows, mean absolute error and R² per split (R² against the split's own
    mean; null when the split's actual values are all equal)."""
    e = F.col("actual") - F.col("predicted")
    var_y = F.var_pop("actual")
    r2 = F.when(var_y > 0, 1.0 - F.try_divide(F.avg(e * e), var_y))
    return scored.groupBy(*list(by), "split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(e)).alias("mae"),
        r2.alias("r2"),
    )


def forecast(daily: DataFrame, model: DataFrame, horizon: int = 7, by=(), date: str = "date", last_date: F.Column | None = None) -> DataFrame:
    """Predictions for the ``horizon`` dates after each series' last observed
    date, or after ``last_date``, with day_number counted from the series'
    first observed date.  No refit and no clipping."""
    by = list(by)
    ends = [F.min(date).alias("first_date"), F.max(date).alias("last_date")]
    span = daily.groupBy(*by).agg(*ends) if by else daily.agg(*ends)
    span = span.withColumn("last_date", last_date) if last_date is not None else span
    days = span.select(*by, "first_date", F.explode(future_dates(F.col("last_date"), horizon)).alias("date"))
    feats = calendar_features(days, by=by, origin="first_date")
    pred = predict(feats, model, by=by, name="predicted_revenue")
    return pred.select(*by, "date", day_name("date").alias("day_name"), "predicted_revenue")


def forecast_summary(fc: DataFrame, by=()) -> DataFrame:
    """Days, total, mean, lowest and highest forecast per series."""
    p = F.col("predicted_revenue")
    aggs = [
        F.count(F.lit(1)).alias("days"),
        F.sum(p).alias("forecast_total"),
        F.avg(p).alias("forecast_mean"),
        F.min(p).alias("forecast_min"),
        F.max(p).alias("forecast_max"),
    ]
    return fc.groupBy(*list(by)).agg(*aggs) if by else fc.agg(*aggs)


def compare_methods(daily: DataFrame, by=("store_location",), horizon: int = 7, test_fraction: float = 0.2) -> DataFrame:
    """Replays forecasts over each series' hold-out period, as they would have been made.

    The first forecast is made on the last training date, and a new one every
    ``horizon`` days.  Each learns from all rows up to its day and predicts the
    observed dates of the next ``horizon`` days.  Returns ``method``
    (calendar_model or store_mean), ``days`` predicted, ``mae`` and ``bias`` per
    series.  Series without training rows are absent.

    Rows are numbered by the forecast that predicts them, and one running
    window per series gathers what each forecast may know.  ``daily`` is read
    twice, so pass a materialized table if it is costly to compute."""
    by = list(by)
    series = Window.partitionBy(*by)
    rows = chronological_split(calendar_features(daily, by=by), test_fraction, by=by)
    start = F.max(F.when(F.col("split") == "train", F.col("date"))).over(series)
    period = F.greatest(F.ceil(F.datediff("date", "start") / horizon), F.lit(0)).cast("int")
    rows = rows.withColumn("start", start).where(F.col("start").isNotNull()).withColumn("period", period)
    known = series.orderBy("period").rangeBetween(Window.unboundedPreceding, -1)
    stats = stat_expressions()
    test = rows.withColumns({name: c.over(known) for name, c in stats.items()}).where(F.col("split") == "test")
    keys = [*by, "period"]
    models = solve_model(test.select(*keys, *stats).dropDuplicates(keys), by=keys)
    scored = predict(test.select(*keys, "revenue", "mean_y", *FEATURES), models, by=keys)
    methods = {"calendar_model": "predicted", "store_mean": "mean_y"}
    each = F.inline(F.array(*[F.struct(F.lit(m).alias("method"), (F.col(c) - F.col("revenue")).alias("error")) for m, c in methods.items()]))
    return scored.select(*by, each).groupBy(*by, "method").agg(
        F.count(F.lit(1)).alias("days"), F.avg(F.abs("error")).alias("mae"), F.avg("error").alias("bias")
    )


def unusual_days(daily: DataFrame, by: str = "store_id", least_days: int = 28, factor: float = 3.0) -> DataFrame:
    """Days on which a series is missing or far from what was expected of it.

    For each calendar month, the model is fitted to all the days of a series
    before it, if there are ``least_days`` of them, and predicts every date of
    the month on which any series has a row.  ``typical_error`` is the mean
    absolute error on the fitted days.  Returned are days without a row
    (``missing``, with a revenue of 0) and those with an error above ``factor``
    times that.  So no prediction knows its own month, and days on which all
    series are closed are not expected.

    ``daily`` (``by``, date, revenue) is read several times; pass a materialized table."""
    keys = [by, "month"]
    dates = daily.select("date", F.trunc("date", "month").alias("month")).distinct()
    months = dates.agg(F.collect_set("month")).scalar()  # bounded by the calendar
    rows = calendar_features(daily, by=[by]).drop("month").withColumn("_months", months)
    # Each day teaches the models of all later months.
    known = rows.withColumn("month", F.explode(F.filter("_months", lambda m: m > F.col("date")))).drop("_months")
    stats = fit_stats(known, by=keys)
    model = solve_model(stats.where(F.col("n") >= least_days), by=keys).drop("n")
    fitted = predict(known, model, by=keys)
    typical = fitted.groupBy(*keys).agg(F.avg(F.abs(F.col("revenue") - F.col("predicted"))).alias("typical_error"))
    first = daily.groupBy(by).agg(F.min("date").alias("first_date"))
    days = typical.join(first, by).join(dates, "month").join(daily.select(by, "date", "revenue"), [by, "date"], "left")
    days = days.withColumns({"missing": F.col("revenue").isNull(), "revenue": F.coalesce("revenue", F.lit(0.0)), "_month": F.col("month")})
    scored = predict(calendar_features(days, by=[by], origin="first_date").withColumn("month", F.col("_month")), model, by=keys, name="predicted_revenue")
    far = F.abs(F.col("revenue") - F.col("predicted_revenue")) > factor * F.col("typical_error")
    return scored.where(F.col("missing") | far).select(by, "date", "revenue", "predicted_revenue", "typical_error", "missing")


def hourly_plan(lines: DataFrame, by: str = "store_id", horizon: int = 7, test_fraction: float = 0.2) -> DataFrame:
    """Sale lines to expect per hour after the last date of all lines, and each hour's share of the whole plan.

    ``lines`` holds ``by``, ``date`` and ``hour``.  Each series' daily number of
    lines is forecast by its own calendar model (below 0 becomes 0) and split by
    the hours of its past lines on the same weekday, or on all weekdays if
    there are none.  Lines without an hour count for the day only.  Series
    without training days are absent."""
    cells = materialize(lines.groupBy(by, "date", "hour").agg(F.count(F.lit(1)).alias("n")))
    daily = materialize(cells.groupBy(by, "date").agg(F.sum("n").cast("double").alias("revenue")))
    inputs = chronological_split(calendar_features(daily, by=[by]), test_fraction, by=[by])
    model = fit_linear_model(inputs.where(F.col("split") == "train"), by=[by])
    ahead = forecast(daily, model, horizon, by=[by], last_date=daily.agg(F.max("date")).scalar())
    ahead = ahead.select(by, "date", F.weekday("date").alias("weekday"), F.greatest("predicted_revenue", F.lit(0.0)).alias("lines"))

    hours = cells.where("hour IS NOT NULL").groupBy(by, "hour", F.weekday("date").alias("weekday")).agg(F.sum("n").alias("n"))
    hours = hours.groupBy(by, "hour").agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("weekday", "n"))).alias("on"))
    planned = ahead.join(hours, by).withColumn("n", F.coalesce(F.col("on")[F.col("weekday")], F.lit(0)))
    day = Window.partitionBy(by, "date")
    share = F.when(F.sum("n").over(day) > 0, F.try_divide("n", F.sum("n").over(day))).otherwise(F.try_divide("total", F.sum("total").over(day)))
    planned = planned.withColumn("expected_lines", F.col("lines") * share)
    whole = F.sum("expected_lines").over(Window.partitionBy(by))
    return planned.select(by, "date", "hour", "expected_lines", F.try_divide("expected_lines", F.when(whole != 0, whole)).alias("staff_share"))


def naive_forecast(daily: DataFrame, by: str = "store_location", horizon: int = 7) -> DataFrame:
    """Mean daily revenue of each series over the days it traded, times the horizon."""
    return daily.groupBy(by).agg(F.avg("revenue").alias("avg_daily_revenue")).withColumn(
        f"forecast_{horizon}d", F.col("avg_daily_revenue") * float(horizon)
    )
