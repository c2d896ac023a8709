"""Significance tests and correlations as distributed aggregations.

Every test first reduces sales rows to *moments* per group — count ``n``,
``total``, ``mean`` and ``m2`` (the sum of squared deviations from the group
mean) — in one ``groupBy``.  Moments of sub-groups merge exactly (the parallel
variance formula), so several tests can share one pass over the data: the
significance report aggregates once into (store, category, peak, weekend)
cells and derives every test from those cells.  Statistics and p-values are
then column arithmetic on a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.calendar import is_peak_hour, is_weekend
from tillsight.functions.stats import (
    chi2_upper_tail,
    f_upper_tail,
    pooled_t,
    significance_label,
    significant,
    t_two_sided,
    tie_key,
)
from tillsight.operators.joins import every_pair, join_dimension
from tillsight.session import materialize

MOMENTS = ["n", "total", "mean", "m2"]


def moment_columns(value, prefix: str = "", where=None):
    """Aggregate expressions for the moments of ``value`` (nulls skipped),
    optionally only over rows where ``where`` holds."""
    v = F.col(value).cast("double") if isinstance(value, str) else value.cast("double")
    if where is not None:
        v = F.when(where, v)
    n = F.count(v)
    return [
        n.alias(f"{prefix}n"),
        F.sum(v).alias(f"{prefix}total"),
        F.avg(v).alias(f"{prefix}mean"),
        (F.var_pop(v) * n).alias(f"{prefix}m2"),
    ]


def group_moments(df: DataFrame, by, value: str = "total_amount", drop_null_groups: bool = True) -> DataFrame:
    """Moments of ``value`` per group of ``by``."""
    by = [by] if isinstance(by, str) else list(by)
    if drop_null_groups:
        for b in by:
            df = df.where(F.col(b).isNotNull())
    return df.groupBy(*by).agg(*moment_columns(value))


def merge_moments(cells: DataFrame, by) -> DataFrame:
    """Merges moment rows into coarser groups ``by`` exactly:
    m2 = Σ m2ᵢ + Σ nᵢ (meanᵢ − mean)².  Groups without values stay, with
    n = 0; an m2 within rounding error of 0 is 0, as for equal values."""
    by = [by] if isinstance(by, str) else list(by)
    w = Window.partitionBy(*by)
    mean = F.try_divide(F.sum(F.col("total")).over(w), F.sum(F.col("n")).over(w))
    merged = cells.withColumn("_gmean", mean).groupBy(*by).agg(
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.first("_gmean").alias("mean"),
        F.sum(F.col("m2") + F.col("n") * F.pow(F.col("mean") - F.col("_gmean"), 2)).alias("m2"),
    )
    noise = 1e-24 * F.col("n") * F.col("mean") * F.col("mean")
    return merged.withColumn("m2", F.when(F.col("m2") <= noise, F.lit(0.0)).otherwise(F.col("m2")))


def anova(moments: DataFrame) -> DataFrame:
    """One-way ANOVA from group moments: groups, degrees of freedom, F, p and
    significance.  F is null when it is undefined (fewer than two groups, no
    within-group degrees of freedom or no within-group variance).

    The grand mean is one aggregate, read as a scalar.  The table is read
    twice, so pass a materialized one when it is costly to compute."""
    live = moments.where(F.col("n") > 0)
    grand = live.agg(F.try_divide(F.sum("total"), F.sum("n").cast("double")).alias("m")).scalar()
    parts = live.select("n", "m2", (F.col("n") * F.pow(F.col("mean") - grand, 2)).alias("between"))
    agg = parts.agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("n").alias("_N"),
        F.sum("between").alias("_ssb"),
        F.sum("m2").alias("_ssw"),
    )
    k, N = F.col("groups"), F.col("_N")
    df_between = (k - 1).cast("long")
    df_within = (N - k).cast("long")
    defined = (k >= 2) & (N > k) & (F.col("_ssw") > 0)
    f = F.when(defined, (F.col("_ssb") / (k - 1)) / (F.col("_ssw") / (N - k)))
    return agg.select(
        F.col("groups").cast("long").alias("groups"),
        F.when(k > 0, df_between).alias("df_between"),
        F.when(k > 0, df_within).alias("df_within"),
        f.alias("f_statistic"),
    ).withColumn("p_value", f_upper_tail(F.col("f_statistic"), F.col("df_between"), F.col("df_within"))).withColumn(
        "significant", significant(F.col("p_value"))
    )


def with_baseline(moments: DataFrame, by: str, name: str | None = None) -> DataFrame:
    """Adds the baseline group's moments (b_name, b_n, b_mean, b_m2) to every
    group row: the group called ``name`` when given, else the one with the
    highest total (ties to the smaller name).  The baseline is one aggregate
    row, read as a scalar and projected into columns once.  The table is read
    more than once, so pass a materialized one when it is costly to compute."""
    s, tot = F.col(by), F.col("total")
    value = F.struct(s.alias("name"), "n", "mean", "m2")
    if name is None:
        pick = F.min_by(value, F.when(F.col("n") > 0, F.struct(-tie_key(tot), s)))
    else:
        pick = F.max(F.when(s == F.lit(name), value))
    b = moments.agg(pick).scalar()
    return moments.withColumns({f"b_{f}": b[f] for f in ("name", "n", "mean", "m2")})


def ttest_vs_baseline(moments: DataFrame, by: str = "store_location", baseline: str | None = None) -> DataFrame:
    """Pooled two-sided t-test of the baseline group (``baseline``, or the
    group with the highest total) against every other group, baseline first,
    with a higher/lower verdict."""
    return _baseline_tests(with_baseline(moments, by, baseline), by)


def _baseline_tests(pairs: DataFrame, by: str) -> DataFrame:
    """Tests each row's group against the baseline in its ``b_`` columns."""
    others = pairs.where(F.col(by) != F.col("b_name"))
    t = pooled_t(F.col("b_n"), F.col("b_mean"), F.col("b_m2"), F.col("n"), F.col("mean"), F.col("m2"))
    out = others.select(
        F.col("b_name").alias("baseline_store"),
        F.col(by).alias("other_store"),
        F.col("b_mean").alias("baseline_mean"),
        F.col("mean").alias("other_mean"),
        t.alias("t_statistic"),
        (F.col("b_n") + F.col("n") - 2).alias("_dof"),
    )
    out = out.withColumn("p_value", t_two_sided(F.col("t_statistic"), F.col("_dof"))).drop("_dof")
    return out.withColumn("verdict", significance_label(F.col("p_value"), F.col("t_statistic")))


def pairwise_ttests(moments: DataFrame, by: str = "store_location") -> DataFrame:
    """Pooled two-sided t-tests for every ordered pair of different groups, so
    that each group is the named baseline once against every other.

    ``moments`` holds one row per group, materialized if it is costly to compute."""
    baselines = moments.select(*[F.col(c).alias(f"b_{c}") for c in (by, "n", "mean", "m2")])
    return _baseline_tests(every_pair(baselines, moments).withColumnRenamed(f"b_{by}", "b_name"), by)


def _margins(cells: DataFrame, row: str, column: str, count: str) -> tuple[DataFrame, DataFrame]:
    """Row totals and column totals above 0, materialized."""
    total = lambda key, name: cells.groupBy(key).agg(F.sum(count).cast("double").alias(name)).where(F.col(name) > 0)
    return materialize(total(row, "_rt")), materialize(total(column, "_ct"))


def _tested(cells: DataFrame, rows: DataFrame, columns: DataFrame, row: str, column: str, count: str) -> DataFrame:
    known = join_dimension(join_dimension(cells.where(F.col(count) > 0), rows, row), columns, column)
    # How many rows and columns there are, and the sums of their totals' inverses.
    side = lambda df, total: df.agg(F.struct(F.count(total).alias("many"), F.sum(1 / F.col(total)).alias("inverse"), F.sum(total).alias("all"))).scalar()
    known = known.withColumns({"_r": side(rows, "_rt"), "_c": side(columns, "_ct")})
    expected = F.col("_rt") * F.col("_ct") / F.col("_r.all")
    away = F.abs(F.col(count) - expected)
    sums = known.groupBy("_r", "_c").agg(F.sum(away * away / expected).alias("present"), F.sum(expected).alias("expected"), F.max(away).alias("away"))
    plain = F.col("present") + F.col("_r.all") - F.col("expected")
    corrected = F.pow(F.greatest(F.col("away") - 0.5, F.lit(0.0)), 2) * F.col("_r.all") * F.col("_r.inverse") * F.col("_c.inverse")
    dof = (F.col("_r.many") - 1) * (F.col("_c.many") - 1)
    out = sums.select(F.when(dof == 0, 0.0).when(dof == 1, corrected).otherwise(plain).alias("statistic"), dof.alias("dof"))
    return out.withColumn("p_value", chi2_upper_tail(F.col("statistic"), F.col("dof"))).withColumn("significant", significant(F.col("p_value")))


def chi_square_test(cells: DataFrame, row: str, column: str, count: str = "lines") -> DataFrame:
    """Pearson chi-square test of independence in one row: ``statistic``, ``dof``,
    ``p_value`` and ``significant``; no row if nothing was counted.

    ``cells`` needs a row only for pairs that occur.  A pair that doesn't adds
    its expected count, and all expected counts add up to the number of
    observations.  With dof = 1, Yates' correction takes half an observation
    off the difference, which is the same in all four cells.  With dof = 0 the
    statistic is 0 and p is 1.  ``cells`` is read several times, so pass a
    materialized table."""
    return _tested(cells, *_margins(cells, row, column, count), row, column, count)


def chi_square(cells: DataFrame, row: str, column: str, count: str = "lines") -> DataFrame:
    """The table behind :func:`chi_square_test`: one row per cell of a complete
    contingency table, with its expected count and the repeated test result."""
    rows, columns = _margins(cells, row, column, count)
    test = _tested(cells, rows, columns, row, column, count)
    total = rows.agg(F.sum("_rt")).scalar()
    out = join_dimension(join_dimension(cells, rows, row), columns, column)
    out = out.withColumns({"_t": test.select(F.struct(*test.columns)).scalar(), "expected": F.col("_rt") * F.col("_ct") / total})
    return out.select(row, column, F.col(count).cast("long").alias("observed"), "expected", "_t.statistic", "_t.dof", "_t.p_value", "_t.significant")


def price_change_impact(lines: DataFrame, change_date: str) -> DataFrame:
    """Demand for products whose list price changed, against those whose price stayed.

    ``lines`` are split into those before ``change_date`` and all others.  A
    product's list price in a period is its most frequent price, ties to the
    higher.  Of the products sold in both periods, those with one list price
    are the controls; the others are returned.  ``expected_lines`` is what they
    would have sold had they grown like all controls together, and
    ``revenue_effect`` the revenue beyond that growth.  The p-value is that of
    a chi-square test with Yates' correction on the lines of the product and of
    the controls, before and after.  Without controls these columns are null."""
    after = F.coalesce(F.col("transaction_date") >= F.lit(change_date).cast("date"), F.lit(True))
    prices = lines.groupBy("product_id", after.alias("after"), "unit_price").agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("revenue"))
    periods = prices.groupBy("product_id", "after").agg(F.max_by("unit_price", F.struct("n", "unit_price")).alias("price"), F.sum("n").alias("lines"), F.sum("revenue").alias("revenue"))
    side = lambda name, flag: F.max(F.when(F.col("after") == flag, F.struct("price", "lines", "revenue"))).alias(name)
    products = materialize(periods.groupBy("product_id").agg(side("old", False), side("new", True)).where("old IS NOT NULL AND new IS NOT NULL"))
    same = F.col("old.price") == F.col("new.price")
    controls = products.where(same).agg(F.struct(F.sum("old.lines").alias("before"), F.sum("new.lines").alias("after"))).scalar()
    found = products.where(~same).withColumn("_c", controls)

    before, now, c0, c1 = (F.col(c).cast("double") for c in ("old.lines", "new.lines", "_c.before", "_c.after"))
    growth, total = c1 / c0, before + now + c0 + c1
    # In a 2 x 2 table all four counts are equally far from what is expected.
    away = F.greatest(F.abs(before * c1 - now * c0) / total - 0.5, F.lit(0.0))
    statistic = F.when(c0.isNotNull(), away * away * F.pow(total, 3) / ((before + now) * (c0 + c1) * (before + c0) * (now + c1)))
    out = found.select(
        "product_id",
        F.col("old.price").alias("old_price"),
        F.col("new.price").alias("new_price"),
        F.col("old.lines").alias("lines_before"),
        F.col("new.lines").alias("lines_after"),
        (before * growth).alias("expected_lines"),
        ((now / (before * growth) - 1) * 100).alias("demand_change_pct"),
        (F.col("new.revenue") - F.col("old.revenue") * growth).alias("revenue_effect"),
        chi2_upper_tail(statistic, F.lit(1)).alias("p_value"),
    )
    return out.withColumn("significant", significant(F.col("p_value")))


def correlation_matrix(df: DataFrame, columns) -> DataFrame:
    """Pearson correlation for every ordered pair of ``columns`` over the rows
    where both are non-null.  Null when fewer than two such rows or either
    side is constant on them.

    Two passes over the rows.  The first takes each column's mean as a shift
    (k numbers, read back as literals).  The second groups rows by which
    columns are non-null (at most 2^k patterns) and sums the shifted values
    and their cross-products, plus min and max for an exact constancy test;
    these are single-field sums, so the scan stays in generated code however
    many columns there are (min and max of the shifted values decide
    constancy just as well).  Each pair then adds up the patterns where both of
    its columns are present; the shift keeps the sums free of cancellation.
    The generated expressions are passed as SQL text, one call each."""
    columns = list(columns)
    k = len(columns)
    q = {c: f"CAST(`{c}` AS DOUBLE)" for c in columns}
    means = df.selectExpr(*[f"avg({q[c]}) AS m{i}" for i, c in enumerate(columns)]).first()
    shifted = [f"{q[c]} - {float(means[i]) if means[i] is not None else 0.0!r} AS u{i}" for i, c in enumerate(columns)]
    mask = " + ".join(f"IF(u{i} IS NULL, 0, {1 << i})" for i in range(k))
    aggs = ["count(1) AS n"]
    for i in range(k):
        aggs += [f"sum(u{i}) AS s{i}", f"min(u{i}) AS lo{i}", f"max(u{i}) AS hi{i}"]
        aggs += [f"sum(u{i} * u{j}) AS p{i}_{j}" for j in range(i, k)]
    values = df.selectExpr(*shifted)
    cells = values.selectExpr(f"{mask} AS mask", *[f"u{i}" for i in range(k)]).groupBy("mask").agg(*[F.expr(a) for a in aggs])
    items = []
    for i in range(k):
        for j in range(i, k):
            bits = (1 << i) | (1 << j)
            fields = (
                f"'i', {i}, 'j', {j}, 'n', n, 'sx', s{i}, 'sy', s{j}, 'sxy', p{i}_{j}, 'sxx', p{i}_{i}, 'syy', p{j}_{j}, "
                f"'xlo', lo{i}, 'xhi', hi{i}, 'ylo', lo{j}, 'yhi', hi{j}"
            )
            items.append(f"IF((mask & {bits}) = {bits}, named_struct({fields}), NULL)")
    per_pattern = cells.selectExpr(f"explode(array({', '.join(items)})) AS q").where("q IS NOT NULL").select("q.*")
    stats = per_pattern.groupBy("i", "j").agg(
        *[F.expr(e) for e in (
            "sum(n) AS n", "sum(sx) AS sx", "sum(sy) AS sy", "sum(sxy) AS sxy", "sum(sxx) AS sxx", "sum(syy) AS syy",
            "min(xlo) AS xlo", "max(xhi) AS xhi", "min(ylo) AS ylo", "max(yhi) AS yhi",
        )]
    )
    corr = stats.selectExpr(
        "i", "j",
        "CASE WHEN n < 2 OR NOT (xlo < xhi) OR NOT (ylo < yhi) THEN NULL "
        "WHEN i = j THEN 1.0D "
        "ELSE least(greatest(try_divide(sxy / n - (sx / n) * (sy / n), "
        "sqrt(greatest((sxx / n - (sx / n) * (sx / n)) * (syy / n - (sy / n) * (sy / n)), 0.0D))), -1.0D), 1.0D) END AS correlation",
    )
    both_ways = corr.unionByName(corr.where("i <> j").selectExpr("j AS i", "i AS j", "correlation"))
    names = ", ".join(f"'{c}'" for c in columns)
    full = both_ways.selectExpr(f"element_at(array({names}), i + 1) AS x", f"element_at(array({names}), j + 1) AS y", "correlation")
    # Pairs with no complete row at all still get a (null) row.
    grid = df.sparkSession.createDataFrame([(x, y) for x in columns for y in columns], "x STRING, y STRING")
    return grid.join(full, ["x", "y"], "left")


def two_group_test(agg: DataFrame, first: str, second: str) -> DataFrame:
    """Adds the pooled t statistic and p-value comparing the moments prefixed
    ``first`` with those prefixed ``second``."""
    t = pooled_t(
        F.col(f"{first}n"), F.col(f"{first}mean"), F.col(f"{first}m2"),
        F.col(f"{second}n"), F.col(f"{second}mean"), F.col(f"{second}m2"),
    )
    dof = F.col(f"{first}n") + F.col(f"{second}n") - 2
    return agg.withColumn("t_statistic", t).withColumn("p_value", t_two_sided(F.col("t_statistic"), dof))


def split_moments(df: DataFrame, by, flag: F.Column, value: str = "total_amount") -> DataFrame:
    """Moments of ``value`` where ``flag`` is true (prefix ``a_``) and where it
    is not (prefix ``b_``), per group ``by`` (or overall when empty)."""
    by = [by] if isinstance(by, str) else list(by)
    cols = moment_columns(value, "a_", flag) + moment_columns(value, "b_", ~flag)
    return df.groupBy(*by).agg(*cols) if by else df.agg(*cols)


def peak_vs_offpeak(sales: DataFrame, by: str = "store_location", peak: F.Column | None = None) -> DataFrame:
    """Per group: mean amount in the peak hours against the rest of the day,
    with the pooled t-test (peak first)."""
    peak = is_peak_hour("hour") if peak is None else peak
    m = split_moments(sales.where(F.col(by).isNotNull()), by, peak)
    tested = two_group_test(m, "a_", "b_")
    return tested.select(
        by,
        F.col("a_mean").alias("peak_mean"),
        F.col("b_mean").alias("offpeak_mean"),
        (F.col("a_mean") - F.col("b_mean")).alias("difference"),
        "t_statistic",
        "p_value",
        significant(F.col("p_value")).alias("significant"),
    )


def weekday_vs_weekend(sales: DataFrame) -> DataFrame:
    """Mean amount on weekdays against weekends, with the pooled t-test
    (weekday first).  A null date counts as a weekday."""
    m = split_moments(sales, [], ~is_weekend("transaction_date"))
    tested = two_group_test(m, "a_", "b_")
    return tested.select(
        F.col("a_mean").alias("weekday_mean"),
        F.col("b_mean").alias("weekend_mean"),
        "t_statistic",
        "p_value",
        significant(F.col("p_value")).alias("significant"),
        F.when(F.col("a_mean") > F.col("b_mean"), F.lit("weekday higher")).otherwise(F.lit("weekend higher")).alias("direction"),
    )
