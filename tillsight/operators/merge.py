"""Merging a batch of till lines into the sale-line fact.

For each line id in the batch the newest line wins (greatest exported_at,
then source_file, then source_row).  Warehouse rows whose id appears in the
batch are replaced by that winner; all other warehouse rows are kept as they
are.  The batch is reduced to its winners by one shuffle keyed by transaction_id
(a partial ``max_by`` per id).  Small batches are broadcast to the warehouse rows.
For large ones, the ids that both sides hold are found first, from ids alone, so
that whole warehouse rows are shuffled only if a batch replaces very many of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.joins import dimension_fits_broadcast, join_dimension
from tillsight.session import materialize
from tillsight.sources.tables import FACT_COLUMNS

ARRIVAL_ORDER = ["exported_at", "source_file", "source_row"]
# Replaced ids up to this many are broadcast; an id takes a few bytes only.
MAX_BROADCAST_IDS = 1_000_000


def latest_lines(batch: DataFrame, key: str = "transaction_id", order=ARRIVAL_ORDER, columns=FACT_COLUMNS) -> DataFrame:
    """The winning line of each id: the one that comes last in ``order``.

    ``max_by`` is computed as a partial aggregate, so an id with many
    corrections is reduced on the map side."""
    fields = [c for c in columns if c != key]
    ordering = F.struct(*[F.col(c) for c in order])
    win = batch.where(F.col(key).isNotNull()).groupBy(key).agg(F.max_by(F.struct(*fields), ordering).alias("w"))
    return win.select(key, *[F.col(f"w.{c}").alias(c) for c in fields]).select(*columns)


def split_lines(current: DataFrame, batch: DataFrame, key: str = "transaction_id") -> tuple[DataFrame, DataFrame, DataFrame]:
    """The rows of ``current`` that stay, those that the batch replaces, and one winning line per batch id.

    The winners are computed once and kept in the checkpoint folder."""
    winners = materialize(latest_lines(batch, key))
    ids = winners.select(key)
    if not dimension_fits_broadcast(ids):
        ids = materialize(current.select(key).join(ids, key, "left_semi").distinct())
    current = current.select(*FACT_COLUMNS)
    kept, replaced = (join_dimension(current, ids, key, how, MAX_BROADCAST_IDS, salt_buckets=1) for how in ("left_anti", "left_semi"))
    return kept, replaced, winners


def upsert_lines(current: DataFrame, batch: DataFrame, key: str = "transaction_id") -> DataFrame:
    """The merged fact: untouched warehouse rows plus one winning line per batch id."""
    kept, _, winners = split_lines(current, batch, key)
    return kept.unionByName(winners)


def line_changes(current: DataFrame, batch: DataFrame, key: str = "transaction_id") -> tuple[DataFrame, DataFrame]:
    """The lines that a batch takes out of the fact, and those it puts in (both materialized).

    A line that stays as it was is in neither.  So ``current`` without the first
    and with the second is what :func:`upsert_lines` returns."""
    _, replaced, winners = split_lines(current, batch, key)
    replaced = materialize(replaced)
    return materialize(replaced.exceptAll(winners)), materialize(winners.exceptAll(replaced))


def new_store_pairs(stores: DataFrame, batch: DataFrame) -> DataFrame:
    """(store_id, store_location) pairs of the batch that the store table lacks.

    Pairs compare exactly, nulls equal (``eqNullSafe``)."""
    pairs = batch.select("store_id", "store_location").distinct()
    cond = pairs["store_id"].eqNullSafe(stores["store_id"]) & pairs["store_location"].eqNullSafe(stores["store_location"])
    return pairs.join(stores, cond, "left_anti")
