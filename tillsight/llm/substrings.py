"""Removing passages that also stand in earlier documents.

A passage of at least ``length`` words is a repeat if it also stands in a
document with a smaller key.  The search works with fixed-block anchors:

1. The blocks of ``length // 2 + 1`` words that begin at every multiple of that
   number are indexed, and every run of so many words is looked up among them.
   Any shared passage of ``length`` words holds an indexed block of each of its
   documents, so a document's runs that hit no block of the index are done with.
2. Hits are extended to windows of ``length`` words around them, and the
   smallest key of each such window decides exactly.  Windows that overlap join
   to maximal repeats.

Documents are dealt into groups that exchange hashes with buckets, as
:mod:`tillsight.llm.groups` says.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.flat import SPACES, ranges, span_hashes, text_buffer, text_column, window_hashes, word_spans
from tillsight.llm.groups import column, count_groups, pack_bits, unpack_bits

_LAST = np.iinfo(np.int64).max
_REQUEST = "bucket int, part int, data binary"
_ANSWER = "part int, step int, bucket int, data binary"


class _Words:
    """The words of a group of documents and the runs of words within one document."""

    def __init__(self, docs: pa.Table, length: int):
        self.length, self.block = length, length // 2 + 1
        self.keys = np.frombuffer(docs.column("__key").combine_chunks().fill_null(_LAST).cast(pa.int64()).to_numpy(zero_copy_only=False), np.int64) if docs.num_rows else np.zeros(0, np.int64)
        self.data, self.offsets = text_buffer(docs.column("__text"))
        self.starts, self.ends, self.first = word_spans(self.data, self.offsets)
        self.sizes = np.diff(self.first)
        self.doc = np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)
        self.hashes = span_hashes(self.data, self.starts, self.ends)

    def runs(self, n: int) -> np.ndarray:
        """First words of all runs of ``n`` words, in documents that can hold a repeat."""
        return ranges(self.first[:-1], np.where(self.sizes >= self.length, self.sizes - n + 1, 0))


def _spread(values: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash, rising with it."""
    return ((values >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _anchors(words: _Words, buckets: int):
    """Distinct runs of block length as sorted 32-bit entries of buckets, and the entry of each run.

    The lowest bit tells that the run is an indexed block of some document, the
    next one that it occurs twice.  The 30 bits that are left may collide, which
    only costs a look at a window more.
    """
    at = words.runs(words.block)
    hashed = window_hashes(words.hashes, words.block)[at]
    key = _spread(hashed, buckets) << 30 | (hashed & np.uint64((1 << 30) - 1)).astype(np.int64)
    distinct, entry, count = np.unique(key, return_inverse=True, return_counts=True)
    indexed = np.zeros(len(distinct), bool)
    indexed[entry[(at - words.first[words.doc[at]]) % words.block == 0]] = True
    data = ((distinct & ((1 << 30) - 1)) << 2 | (count > 1) << 1 | indexed).astype(np.uint32)
    return at, entry, distinct >> 30, data


def _match_anchors(part: np.ndarray, blobs: list[bytes]) -> list[np.ndarray]:
    """For each group's entries: does the run occur twice, once as an indexed block?"""
    sizes = [len(b) // 4 for b in blobs]
    data = np.frombuffer(b"".join(blobs), np.uint32)
    distinct, entry = np.unique(data >> 2, return_inverse=True)
    times = np.bincount(entry, weights=1 + (data >> 1 & 1), minlength=len(distinct))
    indexed = np.bincount(entry, weights=data & 1, minlength=len(distinct))
    return np.split(((times > 1) & (indexed > 0))[entry], np.cumsum(sizes)[:-1])


def _windows(words: _Words, hits: np.ndarray, buckets: int):
    """Windows around hits: first words, the entry of each, entries' buckets, hashes and smallest keys."""
    total = len(words.hashes)
    near = np.zeros(total + 1, np.int32)
    np.add.at(near, np.maximum(hits - (words.length - words.block), 0), 1)
    np.add.at(near, hits + 1, -1)
    at = words.runs(words.length)
    at = at[np.cumsum(near)[at] > 0]
    hashed = window_hashes(words.hashes, words.length)[at]
    distinct, entry = np.unique(hashed, return_inverse=True)
    least = np.full(len(distinct), _LAST)
    np.minimum.at(least, entry, words.keys[words.doc[at]])
    return at, entry, _spread(distinct, buckets), distinct, least


def _match_windows(part: np.ndarray, blobs: list[bytes]) -> list[np.ndarray]:
    """For each group's entries: does a document of another group with a smaller key hold the window?"""
    sizes = np.array([len(b) // 16 for b in blobs])
    # Hashes and keys lie in one plane per byte, so that the many zero bytes compress.
    both = [np.frombuffer(b, np.uint8).reshape(16, -1).T.copy().view(np.int64) for b in blobs]
    hashed, keys = np.concatenate([b[:, 0] for b in both]), np.concatenate([b[:, 1] for b in both])
    distinct, entry = np.unique(hashed, return_inverse=True)
    least = np.full(len(distinct), _LAST)
    np.minimum.at(least, entry, keys)
    return np.split(least[entry] < keys, np.cumsum(sizes)[:-1])


def _requests(part: int, bucket: np.ndarray, encode) -> pa.Table:
    """One row per bucket with the slice of entries that belongs to it."""
    named, starts = np.unique(bucket, return_index=True)
    ends = np.append(starts[1:], len(bucket))
    return pa.table({"bucket": pa.array(named, pa.int32()), "part": pa.array([part] * len(named), pa.int32()), "data": pa.array([encode(a, b) for a, b in zip(starts, ends)], pa.binary())})


def _sizes(bucket: np.ndarray) -> dict[int, int]:
    return dict(zip(*(x.tolist() for x in np.unique(bucket, return_counts=True))))


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = 13) -> DataFrame:
    """Cuts words out of texts that earlier documents hold in the same surroundings.

    A word goes if some ``length`` consecutive words around it also stand, in
    this order, in a document with a smaller ``key`` (an integer).  Words are
    runs without ASCII white space.  Returns all columns of ``docs``; ``text``
    has lost the removed words with the white space after them, and these are added:

    * ``n_words``, ``n_removed``: words before, and how many of them went;
    * ``repeats``: array of (start, length), the maximal repeats in words.

    Null texts stay null, with no words.  Documents without a key count as the
    last ones, and documents with equal keys don't repeat each other.
    """
    spark = docs.sparkSession
    parts = count_groups(docs, text)
    others = [c for c in docs.columns if c not in (text, "n_words", "n_removed", "repeats")]
    body = F.struct(*[F.col(f"`{c}`") for c in others]).alias("__row")
    grouped = docs.select(
        F.pmod(F.xxhash64(key, text), F.lit(parts)).cast("int").alias("part"), F.col(key).cast("long").alias("__key"), F.col(text).alias("__text"), body
    ).repartition("part")

    def ask_anchors(group, table):
        words = _Words(table, length)
        _, _, bucket, data = _anchors(words, parts)
        return _requests(group[0].as_py(), bucket, lambda a, b: data[a:b].tobytes())

    def answer(step, match):
        def run(group, table):
            table = table.sort_by("part")
            blobs = table.column("data").to_pylist()
            bits = [pack_bits(b) for b in match(None, blobs)]
            n = len(blobs)
            return pa.table({"part": table.column("part"), "step": pa.array([step] * n, pa.int32()), "bucket": pa.array([group[0].as_py()] * n, pa.int32()), "data": pa.array(bits, pa.binary())})

        return run

    def hits(words, answers):
        at, entry, bucket, _ = _anchors(words, parts)
        return at[unpack_bits(answers.filter(pa.compute.equal(answers.column("step"), 0)), _sizes(bucket))[entry]]

    def ask_windows(group, table, answers):
        words = _Words(table, length)
        _, _, bucket, hashed, least = _windows(words, hits(words, answers), parts)
        both = np.stack([hashed.view(np.int64), least], axis=1)
        return _requests(group[0].as_py() if group[0].is_valid else 0, bucket, lambda a, b: both[a:b].view(np.uint8).T.tobytes())

    def cut(group, table, answers):
        words = _Words(table, length)
        at, entry, bucket, _, least = _windows(words, hits(words, answers), parts)
        earlier = unpack_bits(answers.filter(pa.compute.equal(answers.column("step"), 1)), _sizes(bucket))
        at = at[earlier[entry] | (least[entry] < words.keys[words.doc[at]])]
        cover = np.zeros(len(words.hashes) + 1, np.int32)
        cover[at] += 1
        cover[at + length] -= 1
        gone = np.cumsum(cover)[:-1] > 0
        # Maximal repeats: windows that overlap or touch, within one document.
        starts = np.flatnonzero(gone & np.append(True, ~gone[:-1] | (words.doc[1:] != words.doc[:-1]))) if len(gone) else np.zeros(0, np.int64)
        runs = np.diff(np.append(np.searchsorted(np.flatnonzero(gone), starts), gone.sum()))
        owner = words.doc[starts]
        spans = pa.StructArray.from_arrays([pa.array(starts - words.first[owner]), pa.array(runs.astype(np.int64))], names=["start", "length"])
        spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(table.num_rows + 1)).astype(np.int32)), spans)
        # Take away each removed word up to the next word of its document.
        last = np.zeros(len(gone), bool)
        last[words.first[1:][words.sizes > 0] - 1] = True
        until = np.where(last, words.offsets[words.doc + 1], np.append(words.starts[1:], len(words.data)))
        edge = np.zeros(len(words.data) + 1, np.int32)
        np.add.at(edge, words.starts[gone], 1)
        np.add.at(edge, until[gone], -1)
        stays = np.cumsum(edge)[:-1] == 0
        new_offsets = np.append(0, np.cumsum(stays))[words.offsets]
        new = text_column(words.data[stays], new_offsets)
        new = pa.compute.if_else(table.column("__text").combine_chunks().is_null(), pa.scalar(None, pa.string()), new)
        removed = np.bincount(words.doc[gone], minlength=table.num_rows)
        return pa.table({"__row": table.column("__row"), "__text": new, "n_words": pa.array(words.sizes.astype(np.int64)), "n_removed": pa.array(removed.astype(np.int64)), "repeats": spans})

    answers = grouped.groupBy("part").applyInArrow(ask_anchors, _REQUEST).groupBy("bucket").applyInArrow(answer(0, _match_anchors), _ANSWER)
    seen = grouped.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(ask_windows, _REQUEST)
    seen = seen.groupBy("bucket").applyInArrow(answer(1, _match_windows), _ANSWER)
    schema = f"__row {grouped.schema['__row'].dataType.simpleString()}, __text string, n_words long, n_removed long, repeats array<struct<start:long,length:long>>"
    out = grouped.groupBy("part").cogroup(answers.unionByName(seen).groupBy("part")).applyInArrow(cut, schema)
    columns = [F.col("__text").alias(text) if c == text else F.col(f"__row.`{c}`") for c in docs.columns if c in (text, *others)]
    return out.select(*columns, "n_words", "n_removed", "repeats")
