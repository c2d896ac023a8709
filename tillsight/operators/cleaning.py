"""Cleaned sale lines from raw till exports.

Exports repeat and correct lines, and tills spell the same label in several
ways.  :func:`current_lines` keeps the valid line of each sale that arrived
last; :func:`clean_labels` gives every label one spelling and fills gaps from
the other lines of the same store or product.  Spellings are counted per label
and owner, so lines themselves are only joined to small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.joins import join_dimension
from tillsight.operators.merge import ARRIVAL_ORDER
from tillsight.operators.quality import quarantine_reason
from tillsight.operators.star import LABEL_COLUMNS, line_amount
from tillsight.session import materialize

# Each label column and the key whose other lines fill its gaps.
LABEL_OWNERS = {"store_location": "store_id"} | {c: "product_id" for c in LABEL_COLUMNS}

CLEAN_COLUMNS = [
    "transaction_id",
    "transaction_date",
    "transaction_time",
    "transaction_qty",
    "store_id",
    "store_location",
    "product_id",
    "unit_price",
    *LABEL_COLUMNS,
    "total_amount",
]


def current_lines(lines: DataFrame, columns=CLEAN_COLUMNS) -> DataFrame:
    """The last valid line of each transaction_id, in order of arrival, with the given columns."""
    kept = [c for c in columns if c not in ("transaction_id", "total_amount")]
    valid = lines.where(quarantine_reason().isNull())
    last = F.max_by(F.struct(*kept), F.struct(*ARRIVAL_ORDER))
    return valid.groupBy("transaction_id").agg(last.alias("line")).select("transaction_id", "line.*")


def _most_frequent(label: str, count: str) -> F.Column:
    """The label with the highest count, ties to the smaller label."""
    return F.min_by(label, F.struct(-F.col(count), F.col(label)))


def _clean_label(lines: DataFrame, label: str, owner: str, fill: bool, number: str | None) -> DataFrame:
    """Gives one label column a single spelling per text and, with ``fill``, a value where it is null."""
    text = F.trim(label)
    lines = lines.withColumn(label, F.when(text != "", text))
    # Upper case first: some letters share a capital but not a small letter.
    lines = lines.withColumn("_folded", F.lower(F.upper(label)))
    total = F.sum(number) if number else F.count(F.lit(1))
    counts = materialize(lines.where(F.col(label).isNotNull()).groupBy(owner, "_folded", label).agg(total.alias("_n")))
    per_text = counts.groupBy("_folded", label).agg(F.sum("_n").alias("_n"))
    spelling = materialize(per_text.groupBy("_folded").agg(_most_frequent(label, "_n").alias("_spelling")))
    if not fill:
        return join_dimension(lines, spelling, "_folded", "left").withColumn(label, F.col("_spelling")).drop("_folded", "_spelling")
    per_owner = counts.groupBy(owner, "_folded").agg(F.sum("_n").alias("_n")).join(spelling, "_folded")
    usual = materialize(per_owner.groupBy(owner).agg(_most_frequent("_spelling", "_n").alias("_usual")))
    joined = join_dimension(join_dimension(lines, spelling, "_folded", "left"), usual, owner, "left")
    return joined.withColumn(label, F.coalesce("_spelling", "_usual")).drop("_folded", "_spelling", "_usual")


def clean_labels(lines: DataFrame, owners: dict = LABEL_OWNERS, fill: bool = True, number: str | None = None) -> DataFrame:
    """Cleans each label column of ``owners`` (label column -> key column).

    Outer spaces go and empty text becomes null.  Texts that differ only in
    case take their most frequent spelling.  A null label then takes the most
    frequent label of its key, and stays null if the key has none; without
    ``fill`` it stays null anyway.  ``number`` names a column with the number of
    lines that each row stands for, if not one."""
    for label, owner in owners.items():
        lines = _clean_label(lines, label, owner, fill, number)
    return lines


def clean_lines(lines: DataFrame) -> DataFrame:
    """One row per sale line that passes validation, with clean labels, the
    time as HH:MM:SS and the line amount."""
    cleaned = clean_labels(materialize(current_lines(lines)))
    return cleaned.withColumns({"transaction_time": F.lpad("transaction_time", 8, "0"), "total_amount": line_amount()}).select(*CLEAN_COLUMNS)


def label_history(lines: DataFrame, owners: dict = LABEL_OWNERS) -> DataFrame:
    """Which label each store and product had on which dates, from raw till lines.

    The label of a day is the most frequent one among the day's lines, cleaned
    but not filled.  One row per unbroken run of an id's observed dates with the
    same label: ``attribute`` (the label column), ``id``, ``label``,
    ``valid_from`` and ``valid_to``, the day before the id's next run or null.
    So from its first ``valid_from`` on, an id has one label for every date."""
    # Labels are counted per day first, so the lines themselves aren't joined.  They are kept
    # before, or else one task would hold both the lines that it sorts and its counts.
    current = materialize(current_lines(lines, ["transaction_date", *dict.fromkeys(owners.values()), *owners]))
    spellings = current.groupingSets([["transaction_date", owner, label] for label, owner in owners.items()], *current.columns[1:])
    cleaned = clean_labels(materialize(spellings.agg(F.count(F.lit(1)).alias("_lines"))), owners, fill=False, number="_lines")
    labels = F.array(*[F.struct(F.lit(label).alias("attribute"), F.col(owner).alias("id"), F.col(label).alias("label")) for label, owner in owners.items()])
    seen = cleaned.select(F.col("transaction_date").alias("date"), "_lines", F.inline(labels)).where("label IS NOT NULL")
    counts = seen.groupBy("attribute", "id", "date", "label").agg(F.sum("_lines").alias("_n"))
    days = counts.groupBy("attribute", "id", "date").agg(_most_frequent("label", "_n").alias("label"))
    # One row per id and day: bounded by the calendar.
    upwards = Window.partitionBy("attribute", "id").orderBy("date")
    starts = days.withColumn("_before", F.lag("label").over(upwards)).where(~F.col("label").eqNullSafe(F.col("_before")))
    return starts.select("attribute", "id", "label", F.col("date").alias("valid_from"), F.date_sub(F.lead("date").over(upwards), 1).alias("valid_to"))


def revenue_change_drivers(lines: DataFrame, by: str = "store_id") -> DataFrame:
    """Splits each group's month-over-month revenue change into three effects.

    ``volume_effect`` is the change in units at the earlier month's revenue per
    unit.  ``price_effect`` is the change of each product's mean price, at the
    units now sold, over products sold in both months.  ``mix_effect`` is the
    rest: dearer or cheaper products sell more, come or go.  One row per group
    and month that, like the calendar month before, had more than 0 units."""
    month = F.trunc("transaction_date", "month").alias("month")
    cells = lines.groupBy(by, "product_id", month).agg(F.sum("transaction_qty").alias("units"), F.sum(line_amount()).alias("revenue"))

    def with_previous(df: DataFrame, keys) -> DataFrame:
        """Adds units and revenue of the calendar month before, if it has units."""
        past = F.lag(F.struct("month", "units", "revenue")).over(Window.partitionBy(*keys).orderBy("month"))
        follows = (past["month"] == F.add_months("month", -1)) & (past["units"] > 0)
        return df.withColumn("past", F.when(follows & (F.col("units") > 0), past))

    price_change = F.try_divide("revenue", "units") - F.try_divide("past.revenue", "past.units")
    months = with_previous(cells, [by, "product_id"]).groupBy(by, "month").agg(
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.coalesce(F.sum(price_change * F.col("units")), F.lit(0.0)).alias("price_effect"),
    )
    found = with_previous(months, [by]).where(F.col("past").isNotNull())
    volume = (F.col("units") - F.col("past.units")) * F.col("past.revenue") / F.col("past.units")
    out = found.select(by, "month", F.col("past.revenue").alias("prev_revenue"), "revenue", volume.alias("volume_effect"), "price_effect")
    return out.withColumn("mix_effect", F.col("revenue") - F.col("prev_revenue") - F.col("volume_effect") - F.col("price_effect"))
