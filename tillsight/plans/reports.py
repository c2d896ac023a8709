"""Report jobs: one-row (or one-row-per-test) summaries written as tables.

Each report reads sales rows once:

* the sales insights come from a single grouping-sets aggregation (store,
  category, menu item, hour, weekday, date and the grand total in one pass);
* the significance tests all derive from moments per (store, category, peak,
  weekend) cell;
* the forecast report reduces sales to the daily series, cuts the lineage
  there with a reliable checkpoint, and fits, tests and forecasts from it.

Figures are combined with scalar subqueries over those small aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.calendar import WEEKDAY_NAMES, hour_of_day, is_peak_hour, is_weekend, weekday_index
from tillsight.functions.stats import format_measure, significant
from tillsight.operators import forecast as FC
from tillsight.operators import inference as I
from tillsight.operators import metrics as M
from tillsight.operators import timeseries as TS
from tillsight.operators.joins import join_dimension
from tillsight.operators.merge import latest_lines
from tillsight.operators.quantiles import exact_quantiles
from tillsight.operators.star import line_amount
from tillsight.plans.base import sales
from tillsight.plans.ingest import decoded_workbooks
from tillsight.session import materialize, run_dir
from tillsight.sources.sinks import read_current, read_member, replace_table, replace_tables
from tillsight.sources.tables import read_table

REPORT_COLUMNS = ["test", "subject", "statistic", "p_value", "significant"]


def _one(df: DataFrame, expr) -> F.Column:
    """Scalar subquery of a one-row aggregate expression over ``df``."""
    return df.agg(expr).scalar()


def _materialize(df: DataFrame) -> DataFrame:
    """Keeps a small report intermediate in the checkpoint folder, in one
    partition, so later steps neither rescan sales rows nor shuffle."""
    return materialize(df, single_partition=True)


INSIGHT_LEVELS = {
    "store": "store_location",
    "category": "product_category",
    "product": "product_detail",
    "hour": "hour",
    "weekday": "_weekday",
    "date": "transaction_date",
    "amount": "total_amount",
}


def insight_cells(sales_rows: DataFrame) -> DataFrame:
    """One grouping-sets pass over sales rows: revenue and lines by store,
    category, menu item, hour, weekday, date and amount, plus the grand
    total.  Small: one row per value of each key."""
    cols = list(INSIGHT_LEVELS.values())
    rows = sales_rows.withColumn("_weekday", weekday_index("transaction_date"))
    sets = [[c] for c in cols] + [[]]
    return rows.groupingSets(sets, *cols).agg(
        F.grouping_id().alias("_gid"),
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("revenue"),
        M.exact_revenue().alias("_exact"),
        F.sum("total_amount").alias("_sum"),
        F.count("total_amount").alias("_n"),
        F.count(F.lit(1)).alias("lines"),
    )


def sales_insights(sales_rows: DataFrame, top_k: int = 3) -> DataFrame:
    """One row of headline figures for the chain, from one pass over sales."""
    cols = list(INSIGHT_LEVELS.values())
    n = len(cols)
    cells = materialize(insight_cells(sales_rows))

    def at(level: str):
        c = INSIGHT_LEVELS[level]
        gid = (2**n - 1) - 2 ** (n - 1 - cols.index(c))
        return (F.col("_gid") == gid) & F.col(c).isNotNull()

    total = F.col("_gid") == 2**n - 1
    r, exact, lines = F.col("revenue"), F.col("_exact"), F.col("lines")

    def pick(level: str, value, order):
        """The ``value`` struct of the level's row that comes first in ``order``."""
        cond = at(level)
        return F.min_by(F.when(cond, value), F.when(cond, order))

    s, c, h, w = (F.col(INSIGHT_LEVELS[k]) for k in ["store", "category", "hour", "weekday"])
    p = F.col(INSIGHT_LEVELS["product"])
    amount = F.col(INSIGHT_LEVELS["amount"])

    def named(k, v):
        return F.struct(k.alias("name"), v.alias("value"))

    amounts = cells.where(at("amount")).select(amount.alias("value"), lines.alias("n"))
    median = exact_quantiles(amounts, [0.5]).select(F.col("quantiles")[0]).scalar()
    figures = cells.agg(
        F.max(F.when(total, F.col("_sum"))).alias("total_revenue"),
        F.max(F.when(total, F.try_divide(F.col("_sum"), F.col("_n")))).alias("avg_amount"),
        pick("store", named(s, r), F.struct(-exact, s)).alias("best"),
        F.max_by(F.when(at("store"), named(s, r)), F.when(at("store"), F.struct(-exact, s))).alias("worst"),
        pick("category", named(c, r), F.struct(-exact, c)).alias("cat"),
        pick("hour", named(h, lines), F.struct(-lines, h)).alias("peak"),
        pick("weekday", named(w, r), F.struct(-exact, w)).alias("day"),
        F.avg(F.when(at("date"), r)).alias("avg_daily_revenue"),
    )
    # A distributed top-k over the menu-item rows, then the k names in order.
    top = cells.where(at("product")).orderBy(exact.desc(), p.asc()).limit(top_k)
    ranked = F.sort_array(F.collect_list(F.struct(F.struct(-exact, p).alias("k"), p.alias("name"))))
    top_names = _one(top, F.transform(ranked, lambda e: e.getField("name")))
    names = F.array(*[F.lit(d) for d in WEEKDAY_NAMES])
    return figures.select(
        "total_revenue",
        "avg_amount",
        median.alias("median_amount"),
        F.col("best.name").alias("best_store"),
        F.col("best.value").alias("best_store_revenue"),
        F.col("worst.name").alias("worst_store"),
        F.col("worst.value").alias("worst_store_revenue"),
        F.col("cat.name").alias("top_category"),
        F.col("cat.value").alias("top_category_revenue"),
        top_names.alias("top_products"),
        F.col("peak.name").alias("peak_hour"),
        F.col("peak.value").alias("peak_hour_lines"),
        F.element_at(names, F.col("day.name") + 1).alias("busiest_weekday"),
        F.col("day.value").alias("busiest_weekday_revenue"),
        "avg_daily_revenue",
    )


def headlines(sales_rows: DataFrame) -> DataFrame:
    """The chain's headline figures as text for people: ``place``, ``figure`` and ``text``."""
    daily = materialize(M.daily_sales(sales_rows).select("date", "revenue"))
    days = {name: M.arg_extreme(daily, "date", "revenue", largest).select(F.struct("date", "revenue")).scalar() for name, largest in (("_top", True), ("_low", False))}
    found = sales_insights(sales_rows).withColumns(days)
    money = lambda c: format_measure(c, "currency")
    dated = lambda c: F.concat(format_measure(f"{c}.date", "date"), F.lit(": "), money(f"{c}.revenue"))
    named = lambda name, amount: F.concat(name, F.lit(": "), money(amount))
    texts = {
        "Total revenue": money("total_revenue"),
        "Mean sale": money("avg_amount"),
        "Median sale": money("median_amount"),
        "Best store": named("best_store", "best_store_revenue"),
        "Weakest store": named("worst_store", "worst_store_revenue"),
        "Top category": named("top_category", "top_category_revenue"),
        "Top products": F.concat_ws(", ", "top_products"),
        "Busiest hour": F.concat(F.lpad(F.col("peak_hour").cast("string"), 2, "0"), F.lit(":00")),
        "Busiest weekday": named("busiest_weekday", "busiest_weekday_revenue"),
        "Mean day": money("avg_daily_revenue"),
        "Best day": dated("_top"),
        "Weakest day": dated("_low"),
    }
    rows = [F.struct(F.lit(i).alias("place"), F.lit(name).alias("figure"), text.alias("text")) for i, (name, text) in enumerate(texts.items(), 1)]
    return found.select(F.inline(F.array(*rows)))


def significance_tests(sales_rows: DataFrame) -> DataFrame:
    """Every significance test of the analysis as (test, subject, statistic,
    p_value, significant) rows, from one aggregation of sales rows."""
    store, cat = "store_location", "product_category"
    flagged = sales_rows.withColumns({"_peak": is_peak_hour("hour"), "_weekend": is_weekend("transaction_date")})
    cells = materialize(
        flagged.groupBy(store, cat, "_peak", "_weekend").agg(*I.moment_columns("total_amount"), F.count(F.lit(1)).alias("lines"))
    )
    named = cells.where(F.col(store).isNotNull())
    by_store = materialize(I.merge_moments(named, store))

    a = I.anova(by_store).select(
        F.lit("anova").alias("test"), F.lit("all stores").alias("subject"), F.col("f_statistic").alias("statistic"), "p_value"
    )
    t = I.ttest_vs_baseline(by_store, store).select(
        F.lit("t_test").alias("test"), F.col("other_store").alias("subject"), F.col("t_statistic").alias("statistic"), "p_value"
    )
    pairs = materialize(named.where(F.col(cat).isNotNull()).groupBy(store, cat).agg(F.sum("lines").alias("lines")))
    chi = I.chi_square_test(pairs, store, cat)
    chi = chi.select(F.lit("chi_square").alias("test"), F.lit("store x category").alias("subject"), "statistic", "p_value")

    def side(df: DataFrame, flag: str, by) -> DataFrame:
        m = I.merge_moments(df, by + [flag])
        pick = {True: "a_", False: "b_"}
        aggs = [F.max(F.when(F.col(flag) == v, F.col(k))).alias(f"{pre}{k}") for v, pre in pick.items() for k in I.MOMENTS]
        return m.groupBy(*by).agg(*aggs) if by else m.agg(*aggs)

    peak = I.two_group_test(side(named, "_peak", [store]), "a_", "b_").select(
        F.lit("peak_vs_offpeak").alias("test"), F.col(store).alias("subject"), F.col("t_statistic").alias("statistic"), "p_value"
    )
    # Weekday first: the "a_" side is the weekday (flag false) moments.
    week = I.merge_moments(cells, ["_weekend"])
    wk = week.agg(
        *[F.max(F.when(~F.col("_weekend"), F.col(k))).alias(f"a_{k}") for k in I.MOMENTS],
        *[F.max(F.when(F.col("_weekend"), F.col(k))).alias(f"b_{k}") for k in I.MOMENTS],
    )
    week_row = I.two_group_test(wk, "a_", "b_").select(
        F.lit("weekday_vs_weekend").alias("test"), F.lit("all").alias("subject"), F.col("t_statistic").alias("statistic"), "p_value"
    )
    out = a.unionByName(t).unionByName(chi).unionByName(peak).unionByName(week_row)
    return out.withColumn("significant", significant(F.col("p_value"))).select(*REPORT_COLUMNS)


def forecast_summary_rows(daily: DataFrame, horizon: int = 7, test_fraction: float = 0.2, by=()) -> DataFrame:
    """One row per series: trend, hold-out accuracy of its training-day model
    and the summary of its forecast.  A series without training rows has nulls
    in the last two."""
    by = list(by)
    trend = TS.trend_summary(daily, by=by).select(*by, "slope", "slope_pct", "change_30d", "direction")
    inputs = TS.chronological_split(TS.calendar_features(daily, by=by), test_fraction, by=by)
    model = FC.fit_linear_model(inputs.where(F.col("split") == "train"), by=by)
    metrics = FC.regression_metrics(FC.backtest(inputs, model, by=by), by=by).where(F.col("split") == "test")
    test = metrics.select(*by, F.col("mae").alias("test_mae"), F.col("r2").alias("test_r2"))
    future = FC.forecast_summary(FC.forecast(daily, model, horizon, by=by), by=by).drop("days")
    return FC.attach_series(FC.attach_series(trend, test, by, "left"), future, by, "left")


def _write_report(df: DataFrame, label: str) -> DataFrame:
    table = run_dir(df.sparkSession, label)
    replace_table(df.repartition(1), table)
    return read_current(df.sparkSession, table)


def sales_insights_report(spark: SparkSession, root: str) -> DataFrame:
    """Chain sales summary, written as a table under the shared folder."""
    return _write_report(sales_insights(sales(spark, root)), "sales-insights")


def sales_headlines(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures of all sales, formatted for a printed or mailed summary."""
    return headlines(sales(spark, root))


def significance_report(spark: SparkSession, root: str) -> DataFrame:
    """All significance tests, written as a table under the shared folder."""
    return _write_report(significance_tests(sales(spark, root)), "significance-report")


def forecast_report(spark: SparkSession, root: str) -> DataFrame:
    """Trend, hold-out accuracy and 7-day forecast of chain revenue, written as
    a table under the shared folder.  The daily series is checkpointed so the
    model steps read it, not the sales rows."""
    daily = _materialize(M.daily_sales(sales(spark, root)).select("date", "revenue"))
    return _write_report(forecast_summary_rows(daily), "forecast-report")


def store_forecast_report(spark: SparkSession, root: str) -> DataFrame:
    """Planning report: each store's trend, its model's hold-out accuracy and its
    7-day forecast in one row, written as a table under the shared folder."""
    daily = materialize(M.store_daily_revenue(sales(spark, root)))
    return _write_report(forecast_summary_rows(daily, by=["store_location"]), "store-forecast-report")


def revenue_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Store days that are missing or far from the revenue that a model of the
    months before predicts, written as a table under the shared folder."""
    known = read_table(spark, root, "shop_stores").select("store_id").distinct()
    lines = join_dimension(read_table(spark, root, "shop_transactions"), known, "store_id", "left_semi")
    priced = join_dimension(lines, read_table(spark, root, "shop_products").select("product_id", "unit_price"), "product_id")
    daily = M.daily_sales(priced.withColumn("total_amount", line_amount()), by=["store_id"]).select("store_id", "date", "revenue")
    return _write_report(FC.unusual_days(materialize(daily)), "revenue-alerts")


def staffing_plan(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines that each store should expect per hour of the coming seven
    days, written as a table under the shared folder."""
    known = read_table(spark, root, "shop_stores").select("store_id").distinct()
    lines = join_dimension(read_table(spark, root, "shop_transactions").where("transaction_date IS NOT NULL"), known, "store_id", "left_semi")
    return _write_report(FC.hourly_plan(lines.select("store_id", F.col("transaction_date").alias("date"), hour_of_day("transaction_time").alias("hour"))), "staffing-plan")


def weekly_trading_report(spark: SparkSession, root: str, week_start: str = "2024-09-01") -> DataFrame:
    """Each store's week from the till spreadsheets against earlier weeks.

    Writes the report and, with the reason, the rejected files as two tables in
    a new folder under the shared one."""
    columns = ["transaction_id", "transaction_date", "transaction_qty", "store_id", "unit_price"]
    workbooks, fact, batch, products = (read_table(spark, root, name) for name in ("pos_workbooks", "shop_transactions", "pos_lines", "shop_products"))
    decoded = materialize(decoded_workbooks(workbooks))
    charged = materialize(latest_lines(batch, columns=columns))
    kept = join_dimension(fact, charged.select("transaction_id"), "transaction_id", "left_anti", salt_buckets=1)
    kept = join_dimension(kept, products.select("product_id", "unit_price"), "product_id", "left")
    lines = kept.select(*columns).unionByName(charged).unionByName(decoded.where("reason IS NULL").select(*columns))

    rejected = workbooks.select("workbook_id", "source_file").join(decoded.where("reason IS NOT NULL").select("workbook_id", "reason"), "workbook_id")
    # The folder of a file names its store.
    rejected = rejected.withColumn("store_id", F.split("source_file", "/")[1].try_cast("long"))
    folder = run_dir(spark, "weekly-trading")
    replace_tables({"report": M.trading_week(lines, rejected, week_start).repartition(1), "rejected_files": rejected}, folder)
    return read_member(spark, folder, "report")
