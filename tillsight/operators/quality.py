"""Data-quality checks: shapes, ranges, cardinalities, missing values,
duplicates, negative values, orphan keys, conflicting labels, late lines and
rule-based quarantine.

Checks count and report; none of them removes rows from the data it checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.calendar import is_valid_time
from tillsight.operators.joins import join_dimension


def table_shape(tables: dict) -> DataFrame:
    """(table_name, row_count, column_count) for each named DataFrame."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        out = part if out is None else out.unionByName(part)
    return out


def date_range(df: DataFrame, date: str = "transaction_date") -> DataFrame:
    """First and last non-null date and the days between them (exclusive span)."""
    return df.agg(F.min(date).alias("first_date"), F.max(date).alias("last_date")).withColumn(
        "span_days", F.datediff("last_date", "first_date")
    )


def distinct_counts(df: DataFrame, columns: dict) -> DataFrame:
    """Exact distinct non-null counts; ``columns`` maps output name to column."""
    return df.agg(*[F.count_distinct(c).alias(name) for name, c in columns.items()])


def missing_counts(df: DataFrame, only_missing: bool = True) -> DataFrame:
    """Null (or NaN, for floating columns) cells per column, in one pass.

    Empty strings are values, not missing."""
    exprs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        miss = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            miss = miss | F.isnan(c)
        exprs.append(F.struct(F.lit(f.name).alias("column_name"), F.count_if(miss).alias("missing")))
    out = df.agg(F.array(*exprs).alias("m")).select(F.inline("m"))
    return out.where(F.col("missing") > 0) if only_missing else out


def total_missing(df: DataFrame) -> F.Column:
    """Aggregate expression: null cells over all columns and rows."""
    terms = []
    for f in df.schema.fields:
        terms.append(F.count_if(F.col(f.name).isNull()))
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def duplicate_keys(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Rows beyond the first for each key value (null is one key)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))


def negative_counts(df: DataFrame, columns: dict) -> DataFrame:
    """Counts of values strictly below 0; ``columns`` maps output name to column."""
    return df.agg(*[F.count_if(F.col(c) < 0).alias(name) for name, c in columns.items()])


def orphan_keys(fact: DataFrame, dimensions: dict, id_column: str = "transaction_id") -> DataFrame:
    """Fact rows whose key has no row in its dimension.

    ``dimensions`` maps a label to (dimension DataFrame, key column).  A null
    key never matches.  Each unmatched (row, dimension) gives one output row
    (id, missing_key, key_value).  The dimension side is reduced to its
    distinct keys and joined behind a size check.
    """
    out = None
    for label, (dim, key) in dimensions.items():
        keys = dim.select(key).where(F.col(key).isNotNull()).distinct()
        missing = join_dimension(fact.select(id_column, key), keys, key, how="left_anti")
        part = missing.select(id_column, F.lit(label).alias("missing_key"), F.col(key).cast("long").alias("key_value"))
        out = part if out is None else out.unionByName(part)
    return out


def label_conflicts(df: DataFrame, kind: str, key: str, label: str) -> DataFrame:
    """Keys with more than one distinct non-null label, compared exactly."""
    pairs = df.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(key, label).distinct()
    per_key = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("variants"))
    return per_key.where(F.col("variants") > 1).select(F.lit(kind).alias("kind"), F.col(key).alias("id"), "variants")


def late_lines(lines: DataFrame, max_days: int = 2) -> DataFrame:
    """File rows exported more than ``max_days`` days after the sale, one per
    (source_file, source_row)."""
    days_late = F.datediff(F.to_date("exported_at"), F.col("transaction_date"))
    late = lines.where(F.col("transaction_date").isNotNull() & (days_late > max_days))
    return late.select(
        "source_file", "source_row", "store_id", "transaction_date", days_late.cast("int").alias("days_late")
    ).dropDuplicates(["source_file", "source_row"])


def quarantine_reason(price: str = "unit_price") -> F.Column:
    """The first validation rule a till line breaks, or null when it passes.

    Rules in order: null_date, bad_time, null_store, null_product, bad_qty
    (null or negative), bad_price (null or negative).  Label case and spacing
    are never a reason."""
    return (
        F.when(F.col("transaction_date").isNull(), F.lit("null_date"))
        .when(~is_valid_time("transaction_time"), F.lit("bad_time"))
        .when(F.col("store_id").isNull(), F.lit("null_store"))
        .when(F.col("product_id").isNull(), F.lit("null_product"))
        .when(F.col("transaction_qty").isNull() | (F.col("transaction_qty") < 0), F.lit("bad_qty"))
        .when(F.col(price).isNull() | (F.col(price) < 0), F.lit("bad_price"))
    )


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines breaking a rule, one per (source_file, source_row), with the reason."""
    flagged = lines.select("source_file", "source_row", "transaction_id", quarantine_reason().alias("reason"))
    return flagged.where(F.col("reason").isNotNull()).dropDuplicates(["source_file", "source_row"])
