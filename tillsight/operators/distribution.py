"""Distributions of a measure: summary statistics, equal-width histograms and
approximate sketches.

Exact quartiles come from :mod:`tillsight.operators.quantiles`, which handles any
number of distinct values.  The ``approx_*`` functions take fewer passes; their
state is a fixed-size sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.joins import join_dimension
from tillsight.operators.quantiles import describe_groups
from tillsight.session import materialize


def _measures(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row per row and column: ``measure`` and its value ``v``; ``columns`` maps measure to column."""
    return df.select(F.inline(F.array(*[F.struct(F.lit(n).alias("measure"), F.col(c).cast("double").alias("v")) for n, c in columns.items()])))


def _describe(measures: DataFrame, names) -> DataFrame:
    # Measures without any row are described too.
    every = measures.sparkSession.createDataFrame([(n,) for n in names], "measure string")
    found = describe_groups(measures, "v", ["measure"], [0.25, 0.5, 0.75])
    q = F.col("quantiles")
    return every.join(F.broadcast(found), "measure", "left").select(
        "measure", F.coalesce("count", F.lit(0).cast("long")).alias("count"), "mean", "std", "min", q[0].alias("q25"), q[1].alias("median"), q[2].alias("q75"), "max"
    )


def describe_columns(df: DataFrame, columns, names=None) -> DataFrame:
    """One row per column: count, mean, sample std, min, linearly interpolated
    quartiles and max, skipping nulls, from a single pass over the rows."""
    names = list(names or columns)
    return _describe(_measures(df, dict(zip(names, columns))), names)


def describe_numeric(sales: DataFrame, daily: DataFrame) -> DataFrame:
    """Summary rows for quantity, price and line amount over sales rows, and
    for daily revenue over the daily series."""
    lines = {c: c for c in ("transaction_qty", "unit_price", "total_amount")}
    measures = _measures(sales, lines).unionByName(_measures(daily, {"daily_revenue": "revenue"}))
    return _describe(measures, [*lines, "daily_revenue"])


def _bin_index(x: F.Column, lo: F.Column, width: F.Column, bins: int) -> F.Column:
    """Bin of ``x`` for bins [lo + i*width, lo + (i+1)*width), the last bin
    closed.  The first guess from division is corrected against the bin edges
    exactly as they are computed, so values on an edge land where the edges
    say."""
    guess = F.least(F.greatest(F.floor((x - lo) / width), F.lit(0)), F.lit(bins - 1)).cast("int")
    down = F.when(x < lo + guess * width, guess - 1).otherwise(guess)
    up = F.when((down < bins - 1) & (x >= lo + (down + 1) * width), down + 1).otherwise(down)
    return F.least(F.greatest(up, F.lit(0)), F.lit(bins - 1))


def _widened_bounds(lo: F.Column, hi: F.Column):
    same = lo == hi
    lo2 = F.when(same, lo - 0.5).otherwise(lo)
    hi2 = F.when(same, hi + 0.5).otherwise(hi)
    return lo2, hi2


def histogram(df: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of the non-null values: always ``bins`` rows of
    (bin, lower, upper, count), empty bins counted 0.  A constant column gets
    the range value ± 0.5."""
    x = F.col(value).cast("double")
    vals = df.where(x.isNotNull()).select(x.alias("x"))
    lo, hi = _widened_bounds(F.min("x"), F.max("x"))
    # The range is two numbers: fetch them once and bin with literals.
    bounds = vals.agg(lo.alias("lo"), hi.alias("hi")).first()
    grid = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    if bounds["lo"] is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"), F.lit(0).cast("long").alias("count"))
    lo_v, width_v = F.lit(bounds["lo"]), F.lit((bounds["hi"] - bounds["lo"]) / bins)
    counts = vals.groupBy(_bin_index(F.col("x"), lo_v, width_v, bins).alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    # The bin grid has exactly ``bins`` rows and so has the aggregate.
    out = grid.join(F.broadcast(counts), "bin", "left")
    return out.select(
        "bin",
        (lo_v + F.col("bin") * width_v).alias("lower"),
        (lo_v + (F.col("bin") + 1) * width_v).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def grouped_histogram(df: DataFrame, by: str, value: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of ``value`` within each group over the group's
    own range: ``bins`` rows per group with at least one value, with the
    group's mean.  Bounds are one row per group: they are computed first,
    kept in the checkpoint folder and joined back behind the broadcast size
    check, so the values are never shuffled by group (a hot group stays
    spread out)."""
    x = F.col(value).cast("double")
    vals = df.where(F.col(by).isNotNull() & x.isNotNull()).select(by, x.alias("x"))
    lo, hi = _widened_bounds(F.min("x"), F.max("x"))
    bounds = vals.groupBy(by).agg(lo.alias("lo"), hi.alias("hi"), F.avg("x").alias("group_mean"))
    bounds = materialize(bounds.select(by, "lo", ((F.col("hi") - F.col("lo")) / bins).alias("width"), "group_mean"))
    binned = join_dimension(vals, bounds, by).select(by, _bin_index(F.col("x"), F.col("lo"), F.col("width"), bins).alias("bin"))
    counts = binned.groupBy(by, "bin").agg(F.count(F.lit(1)).alias("lines"))
    grid = bounds.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    out = grid.join(counts, [by, "bin"], "left")
    return out.select(
        by,
        "bin",
        (F.col("lo") + F.col("bin") * F.col("width")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("upper"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
        F.col("group_mean"),
    )


def approx_distinct_per_group(df: DataFrame, by: str, value: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ``value`` per non-null group;
    ``rsd`` is the relative standard deviation of the estimate."""
    return df.where(F.col(by).isNotNull()).groupBy(by).agg(F.approx_count_distinct(value, rsd).alias("estimate"))


def approx_quantiles_per_group(
    df: DataFrame, by: str, value: str, probs=(0.25, 0.5, 0.75, 0.9), accuracy: int = 10_000, band: float = 0.01
) -> DataFrame:
    """Quantiles per group whose rank is within ``band`` of the target.

    A Greenwald-Khanna sketch (rank error about 1/accuracy) proposes a value
    per quantile.  When one value repeats on many rows, the sketch's value can
    cover ranks well past the target, so a second pass counts, per group,
    the rows below and at each proposed value together with the next smaller
    value.  A proposal whose count at-or-below overshoots the band is
    replaced by that smaller value when its count lands in the band.  Both
    passes are aggregations with fixed-size state per group."""
    v = F.col(value).cast("double")
    probs = list(probs)
    names = [f"q{int(round(p * 100))}" for p in probs]
    rows = df.where(F.col(by).isNotNull() & v.isNotNull()).select(by, v.alias("_v"))
    sketch = rows.groupBy(by).agg(F.percentile_approx("_v", probs, accuracy).alias("_q"))
    cand = materialize(sketch.select(by, *[F.col("_q").getItem(i).alias(f"_c{i}") for i in range(len(probs))]))
    # One row per group, measured before it is broadcast to the rows.
    joined = join_dimension(rows, cand, by)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(len(probs)):
        c = F.col(f"_c{i}")
        aggs += [
            F.first(c).alias(f"_c{i}"),
            F.count_if(F.col("_v") <= c).alias(f"_le{i}"),
            F.count_if(F.col("_v") < c).alias(f"_lt{i}"),
            F.max(F.when(F.col("_v") < c, F.col("_v"))).alias(f"_prev{i}"),
        ]
    counts = joined.groupBy(by).agg(*aggs)
    picks = []
    for i, p in enumerate(probs):
        n = F.col("n")
        lo, hi = F.lit(p - band) * n, F.lit(p + band) * n
        le, lt = F.col(f"_le{i}"), F.col(f"_lt{i}")
        step_back = (le > hi) & (lt >= lo) & F.col(f"_prev{i}").isNotNull()
        picks.append(F.when(step_back, F.col(f"_prev{i}")).otherwise(F.col(f"_c{i}")).alias(names[i]))
    return counts.select(by, "n", *picks)


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their line counts.

    Counts are exact: per-key partial counts are combined on the map side, so
    the shuffle carries one row per key and task, and the threshold comes from
    the total row count as a scalar subquery."""
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("lines"))
    return counts.where(F.col("lines") >= F.lit(min_share) * total)
