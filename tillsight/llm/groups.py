"""Exchanging large sets of hashes between groups of documents and hash buckets.

Operators that look for text shared by documents deal the documents into groups
of a bounded size, and hashes into buckets of a bounded size.  A group sends a
bucket one sorted array; the bucket answers with one bit for each entry.  So
neither hashes nor documents meet in one task, however often a passage occurs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of text in a group of documents.
GROUP_BYTES = 4 << 20


def count_groups(docs: DataFrame, text: str, size: int = GROUP_BYTES) -> int:
    """How many groups of about ``size`` bytes the texts make."""
    total = docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    return 1 + int(total) // size


def column(table: pa.Table, name: str) -> np.ndarray:
    """A column without nulls as a numpy array."""
    return table.column(name).to_numpy()


def pack_bits(values: np.ndarray) -> bytes:
    return np.packbits(values).tobytes()


def unpack_bits(answers: pa.Table, sizes: dict[int, int]) -> np.ndarray:
    """Joins the answers of all buckets, in bucket order; ``sizes`` tells how many bits each one has."""
    bits = dict(zip(answers.column("bucket").to_pylist(), answers.column("data").to_pylist()))
    parts = [np.unpackbits(np.frombuffer(bits[b], np.uint8), count=n) for b, n in sorted(sizes.items()) if n]
    return np.concatenate(parts).astype(bool) if parts else np.zeros(0, bool)
