"""Compressing vectors to short codes, in whole numbers only.

A vector is cut into parts, and each part is named by the nearest entry of a
codebook for its position.  The codebooks are fitted by turns: parts are assigned
to entries, and entries move to the mean of their parts.

Distances are taken after an integer Walsh-Hadamard transform.  It gathers most
of a difference in few coefficients, so the squared differences are added up in
order of sequency (sign changes), and entries that already lie farther away than
a known one are dropped early.  The transform scales all squared distances by its
length exactly, so codes and errors are the same on every machine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Vectors handled at a time within a task.
BLOCK_ROWS = 4096


@dataclass(frozen=True)
class Codebooks:
    """Entries by part and place (a 3-d array of whole numbers), and the scale of the components."""

    entries: np.ndarray
    scale: int
    length: int

    def text(self) -> str:
        """All components by part, entry and position, joined by commas."""
        return ",".join(map(str, self.entries.ravel().tolist()))


def transform(parts: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of the last axis, zero-padded to a power of two, in order of sequency."""
    width = 1 << max(parts.shape[-1] - 1, 0).bit_length()
    out = np.zeros((*parts.shape[:-1], width), np.int64)
    out[..., : parts.shape[-1]] = parts
    signs = np.ones((1, 1), np.int64)
    while len(signs) < width:
        half = out.reshape(*parts.shape[:-1], -1, 2, len(signs))
        out = np.stack([half[..., 0, :] + half[..., 1, :], half[..., 0, :] - half[..., 1, :]], axis=-2).reshape(out.shape)
        signs = np.block([[signs, signs], [signs, -signs]])
    return out[..., np.argsort((signs[:, 1:] != signs[:, :-1]).sum(axis=1))]


def assign(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part (of equals the first) and its squared distance."""
    left, right = transform(parts), transform(entries)
    width = left.shape[1]
    head = max(width // 4, 1)
    known = ((left[:, None, :head] - right[None, :, :head]) ** 2).sum(axis=2)
    # The whole distance of the entry that leads so far bounds all others.
    leader = known.argmin(axis=1)
    bound = ((left - right[leader]) ** 2).sum(axis=1)
    row, entry = np.nonzero(known <= bound[:, None])
    total = known[row, entry]
    for k in range(head, width):
        total += (left[row, k] - right[entry, k]) ** 2
        near = total <= bound[row]
        row, entry, total = row[near], entry[near], total[near]
    order = np.lexsort((entry, total, row))
    first = order[np.searchsorted(row[order], np.arange(len(parts)))]
    return entry[first], total[first] // width


def _whole(column: pa.Array, scale: int, parts: int) -> np.ndarray:
    """Vectors as scaled whole numbers, rounded down: an array of vectors, parts and positions."""
    flat = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale).reshape(len(column), -1 if len(column) else parts)
    flat = np.pad(flat, ((0, 0), (0, -flat.shape[1] % parts)))
    # Scaled squared distances must fit 64 bits.
    largest = (1 << 29) // (flat.shape[1] // parts)
    if len(flat) and np.abs(flat).max() > largest:
        raise ValueError(f"components must lie within {largest / scale:g} for exact distances")
    return flat.astype(np.int64).reshape(len(column), parts, -1)


def usable(vector: str) -> Column:
    """Whether a vector is not null and holds neither null nor non-finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def fit_codebooks(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 8, size: int = 16, rounds: int = 6, scale: int = 4096) -> Codebooks | None:
    """Fits one codebook of ``size`` entries for each of ``parts`` equal parts of the vectors.

    Entries begin as the vectors of the smallest keys (repeated keys count each
    time, null keys come last) and move ``rounds`` times to the mean of their
    parts, rounded down; entries without parts stay.  Every pass covers all
    vectors, but tasks return sums only.  Vectors that :func:`usable` rejects or
    that are of another length than most take no part.  Without any vector the result is None.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector")).filter(usable("vector") & (F.size("vector") > 0))
    usual = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    if not usual:
        return None
    length = usual["size"]
    rows = rows.filter(F.size("vector") == length)
    first = rows.orderBy(F.asc_nulls_last("key"), "vector").limit(size).agg(F.sort_array(F.collect_list(F.struct(F.col("key").isNull().alias("last"), "key", "vector")))).first()[0]
    entries = _whole(pa.array([r["vector"] for r in first]), scale, parts).transpose(1, 0, 2)

    def sums(entries: np.ndarray):
        width = entries.shape[2]

        def run(batches):
            total = np.zeros((parts, len(first), width + 1), np.int64)
            for batch in batches:
                for a in range(0, batch.num_rows, BLOCK_ROWS):
                    whole = _whole(batch.column("vector").slice(a, BLOCK_ROWS), scale, parts)
                    for p in range(parts):
                        nearest, _ = assign(whole[:, p], entries[p])
                        np.add.at(total[p], nearest, np.pad(whole[:, p], ((0, 0), (0, 1)), constant_values=1))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "total"])

        return run

    for _ in range(rounds):
        summed = rows.select("vector").mapInArrow(sums(entries), "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
        summed = summed.agg(F.sort_array(F.collect_list(F.struct("place", "total")))["total"]).first()[0]
        summed = np.array(summed, np.int64).reshape(parts, len(first), -1)
        count = summed[:, :, -1:]
        entries = np.where(count > 0, summed[:, :, :-1] // np.maximum(count, 1), entries)
    return Codebooks(entries, scale, length)


def add_codes(vectors: DataFrame, books: Codebooks | None, vector: str = "embedding") -> DataFrame:
    """Adds ``code``, two hex digits for each part, and ``error``, the squared distance to the coded vector.

    Both are null for vectors that the codebooks do not fit: those that
    :func:`usable` rejects or that are of another length.  Columns of these names are replaced.
    """
    vectors = vectors.drop("code", "error")
    if books is None:
        return vectors.withColumns({"code": F.lit(None).cast("string"), "error": F.lit(None).cast("long")})
    parts, length, scale = len(books.entries), books.length, books.scale

    schema = vectors.select("*", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error")).schema
    digits = np.array([f"{i:02x}" for i in range(256)])

    def run(batches):
        for batch in batches:
            for a in range(0, batch.num_rows, BLOCK_ROWS):
                rows = batch.slice(a, BLOCK_ROWS)
                fits = rows.column("__fits").to_numpy(zero_copy_only=False)
                whole = _whole(rows.column(vector).filter(pa.array(fits)), scale, parts)
                code, error = np.full(rows.num_rows, None, object), np.zeros(rows.num_rows, np.int64)
                names = np.full(len(whole), "", f"U{2 * parts}")
                for p in range(parts):
                    nearest, distance = assign(whole[:, p], books.entries[p])
                    names = np.char.add(names, digits[nearest])
                    error[fits] += distance
                code[fits] = names
                kept = [c for n, c in zip(rows.schema.names, rows.columns) if n != "__fits"]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(code, pa.string()), pa.array(error, mask=~fits)], names=schema.names)

    fits = usable(vector) & (F.size(vector) == length)
    return vectors.withColumn("__fits", F.coalesce(fits, F.lit(False))).mapInArrow(run, schema)
