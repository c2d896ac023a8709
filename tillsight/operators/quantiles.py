"""Exact quantiles of any measure, for many groups at once.

Rows are first reduced to a count per group and value.  That is small for sale
amounts, and spread over the cluster for measures with any number of distinct
values.  Where a group has many values, the range that holds a quantile is cut
into bins, values are counted per bin, and the bin that the wanted rank falls into
is the next range.  So a task sorts SORTED_VALUES values of a group at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, join_dimension
from tillsight.session import materialize

# Bins that a range is cut into at each step.
BINS = 4096
# Values that one task sorts; ranges with more are narrowed.
SORTED_VALUES = 100_000


def value_counts(df: DataFrame, value: str, by=()) -> DataFrame:
    """How many rows each group has of each ``value`` (null and NaN together): ``by``, ``value``, ``n``."""
    v = F.col(value).cast("double")
    return df.groupBy(*by, F.when(~F.isnan(v), v).alias("value")).agg(F.count(F.lit(1)).alias("n"))


def _attach(counts: DataFrame, per_group: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """Joins a materialized table of a known number of rows to the counts."""
    if rows <= DEFAULT_MAX_BROADCAST_ROWS:
        return counts.join(F.broadcast(per_group), keys)
    return join_dimension(counts, per_group, keys, max_broadcast_rows=0)


def _totals(counts: DataFrame, by: list[str]) -> DataFrame:
    """One row per group; without keys there is one row even if there are no values."""
    v, n = F.col("value"), F.when(F.col("value").isNotNull(), F.col("n"))
    sums = counts.groupBy(*by).agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("count"), F.sum(v * n).alias("total"), F.min(v).alias("min"), F.max(v).alias("max"), F.count(v).alias("values")
    )
    return materialize(sums.withColumns({"mean": F.try_divide("total", "count"), "_all": F.lit(0)}))


def _quantiles(counts: DataFrame, totals: DataFrame, probs: list[float], by: list[str]) -> DataFrame:
    """Quantiles of each group with values, given its row of :func:`_totals`: ``by``, ``_all``, ``quantiles``."""
    keys, last = [*by, "_all"], F.col("count") - 1
    # Each quantile lies between two neighbouring ranks.
    ranks = F.array_distinct(F.flatten(F.array(*[F.array(F.floor(last * p), F.ceil(last * p)) for p in probs])))
    ranges = totals.where("count > 0").select(*keys, "count", "values", F.col("min").alias("low"), F.col("max").alias("high"), F.explode(ranks).alias("rank"))
    ranges = ranges.withColumn("rest", F.col("rank"))

    def within(ranges: DataFrame, rows: int) -> DataFrame:
        return _attach(counts.where("value IS NOT NULL"), ranges, keys, rows).where(F.col("value").between(F.col("low"), F.col("high")))

    def holding(steps: DataFrame, order: str) -> DataFrame:
        """The step (bin or value) that the wanted rank falls into, with the rows before it taken off."""
        upto = F.sum("n").over(Window.partitionBy(*keys, "rank").orderBy(order))
        steps = steps.withColumn("upto", upto).where((F.col("rest") < F.col("upto")) & (F.col("rest") >= F.col("upto") - F.col("n")))
        return steps.withColumn("rest", F.col("rest") - F.col("upto") + F.col("n"))

    while True:
        rows, most = ranges.agg(F.count(F.lit(1)), F.max(F.when(F.col("low") < F.col("high"), F.col("values")))).first()
        if (most or 0) <= SORTED_VALUES:
            break
        # Halves, as the difference of two large values may be out of range.
        width = F.when(F.col("low") < F.col("high"), F.col("high") / 2 - F.col("low") / 2).otherwise(1.0)
        place = (F.col("value") / 2 - F.col("low") / 2) / width
        bins = within(ranges, rows).groupBy(*keys, "count", "rank", "rest", F.floor(place * BINS).alias("bin"))
        bins = bins.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("values"), F.min("value").alias("low"), F.max("value").alias("high"))
        ranges = materialize(holding(bins, "bin").select(*ranges.columns))

    found = holding(within(ranges, rows), "value").groupBy(*keys, "count").agg(F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("at"))

    def quantile(p: float) -> F.Column:
        place = last * p
        low, high = F.col("at")[F.floor(place)], F.col("at")[F.ceil(place)]
        share = place - F.floor(place)
        return F.when(low == high, low).otherwise(low * (1 - share) + high * share)

    return found.select(*keys, F.array(*[quantile(p) for p in probs]).alias("quantiles"))


def exact_quantiles(counts: DataFrame, probs, by=()) -> DataFrame:
    """Linearly interpolated quantiles from :func:`value_counts`, as ``percentile`` gives them.

    One row per group with at least one value: ``by`` and the array ``quantiles``,
    in the order of ``probs``.  Group keys are not null.  ``counts`` is read
    repeatedly, so pass a materialized table."""
    by = list(by)
    counts = counts.withColumn("_all", F.lit(0))
    return _quantiles(counts, _totals(counts, by), [float(p) for p in probs], by).drop("_all")


def describe_groups(df: DataFrame, value: str, by=(), probs=(0.5,)) -> DataFrame:
    """Count, total, mean, sample standard deviation, least and greatest value and
    quantiles of ``value`` per group, from one pass over the rows.

    Groups without values have a count of 0 and nulls.  Group keys are not null."""
    by = list(by)
    keys = [*by, "_all"]
    counts = materialize(value_counts(df, value, by)).withColumn("_all", F.lit(0))
    totals = _totals(counts, by)
    groups = totals.count()
    quantiles = _quantiles(counts, totals, [float(p) for p in probs], by)
    away = F.col("n") * F.pow(F.col("value") - F.col("mean"), 2)
    spread = _attach(counts, totals.select(*keys, "mean"), keys, groups).groupBy(*keys).agg(F.sum(away).alias("_m2"))
    out = totals.join(spread, keys, "left").join(quantiles, keys, "left")
    std = F.when(F.col("count") > 1, F.sqrt(F.col("_m2") / (F.col("count") - 1)))
    return out.select(*by, "count", "total", "mean", std.alias("std"), "min", "quantiles", "max")
