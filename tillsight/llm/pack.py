"""Packing documents into training sequences of a fixed length.

A document's token ids, with an end mark, are cut into full sequences and a
rest.  The rests are packed group by group with multiway differencing
(Karmarkar and Karp): every piece starts as a partition of its own, and the two
partitions of the widest imbalance are merged again and again, the fullest
windows of one with the emptiest of the other.  That gives windows of nearly
equal length; if one exceeds the capacity, the number of windows rises.

Each task packs the documents that it reads, so no text or id is shuffled.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillsight.llm.bpe import vocabulary
from tillsight.llm.flat import chunks, ranges

# Rests packed together.  More rests leave less padding and take longer.
GROUP_PIECES = 2048
# A rest is cut into a half, a quarter and a quarter: small pieces even out the windows.
HALVINGS = 2

PIECES = "start long, length int, doc_tokens long, sequence_id long, offset int, ids binary"


def difference(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Deals pieces to so many windows with nearly equal sums: the window of each piece."""
    n = len(sizes)
    if windows == 1:
        return np.zeros(n, np.int64)
    # A partition is a row of sums, fullest window first, and the node that holds
    # each window's pieces: -1 for none, below n a piece, from n on a union of two.
    heap, partitions = [], {}
    for i in range(n):
        sums, nodes = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[0], nodes[0] = sizes[i], i
        partitions[i] = sums, nodes
        heap.append((-int(sizes[i]), i))
    heapq.heapify(heap)
    unions, made = [], n
    for step in range(n, 2 * n - 1):
        a, b = (partitions.pop(heapq.heappop(heap)[1]) for _ in range(2))
        sums, left, right = a[0] + b[0][::-1], a[1], b[1][::-1]
        both = np.flatnonzero((left >= 0) & (right >= 0))
        nodes = np.maximum(left, right)
        if len(both):
            unions.append((made, left[both], right[both]))
            nodes[both] = made + np.arange(len(both))
            made += len(both)
        order = np.argsort(-sums)
        sums, nodes = sums[order], nodes[order]
        partitions[step] = sums, nodes
        heapq.heappush(heap, (-int(sums[0] - sums[-1]), step))
    window = np.full(made, -1)
    nodes = partitions.popitem()[1][1]
    window[nodes[nodes >= 0]] = np.flatnonzero(nodes >= 0)
    for first, left, right in reversed(unions):
        window[left] = window[right] = window[first : first + len(left)]
    return window[:n]


def fill_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each piece, none above the capacity, in as few windows as differencing finds."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = difference(sizes, windows)
        if np.bincount(window, weights=sizes).max() <= capacity:
            return window
        windows += 1


def pack(docs: DataFrame, path: str, text: str = "text", key: str = "doc_id", capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Packs all documents into sequences of at most ``capacity`` tokens.

    One row per piece of a document: ``key``, ``start`` (the document's ids
    before it), ``length``, ``doc_tokens`` (with the end mark), ``sequence_id``
    and ``offset`` (its place), and ``ids`` (unsigned 32-bit, little-endian).
    Every id, ``end_id`` after each document included, lies in exactly one
    piece.  A null or empty text is its end mark alone.  ``path`` names the
    vocabulary file.  Other columns are left out; keys may be null or repeated.
    """
    docs = docs.select(key, text)
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, {PIECES}"
    names = [key, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def run(batches):
        v = vocabulary(path)
        next_id = TaskContext.get().partitionId() << 32
        waiting, count = [], 0

        def rows(keys, start, length, tokens, sequence, offset, begin, ids):
            data = ids.astype("<u4")[ranges(begin, length)]
            ends = np.append(0, np.cumsum(length * 4)).astype(np.int32)
            blobs = pa.BinaryArray.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(data)])
            columns = [keys, pa.array(start), pa.array(length.astype(np.int32)), pa.array(tokens), pa.array(sequence), pa.array(offset.astype(np.int32)), blobs]
            return pa.RecordBatch.from_arrays(columns, names=names)

        def flush():
            nonlocal next_id, waiting, count
            keys = pa.concat_arrays([w[0] for w in waiting])
            start, length, tokens, begin = (np.concatenate([w[k] for w in waiting]) for k in range(1, 5))
            shift = np.repeat(np.append(0, np.cumsum([len(w[5]) for w in waiting])[:-1]), [len(w[1]) for w in waiting])
            ids = np.concatenate([w[5] for w in waiting])
            window = fill_windows(length, capacity)
            order = np.argsort(window, kind="stable")
            before = np.cumsum(length[order]) - length[order]
            first = np.searchsorted(window[order], window[order])
            out = rows(keys.take(pa.array(order)), start[order], length[order], tokens[order], next_id + window[order], before - before[first], (begin + shift)[order], ids)
            next_id += int(window.max()) + 1
            waiting, count = [], 0
            return out

        for batch in chunks(batches, text):
            ids, offsets = v.encode(batch.column(text).fill_null("").to_pylist())
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            tokens = np.diff(offsets)
            full = tokens // capacity
            if full.any():
                doc = np.repeat(np.arange(len(tokens)), full)
                start = ranges(np.zeros(len(full), np.int64), full) * capacity
                yield rows(batch.column(key).take(pa.array(doc)), start, np.full(len(doc), capacity), tokens[doc], next_id + np.arange(len(doc)), np.zeros(len(doc), np.int64), offsets[doc] + start, ids)
                next_id += len(doc)
            rest = tokens % capacity
            cuts = np.stack([rest - (rest >> k) for k in range(HALVINGS + 1)] + [rest])
            size = np.diff(cuts, axis=0).T
            doc, part = np.nonzero(size)
            start, length = full[doc] * capacity + cuts[part, doc], size[doc, part]
            own = ids[ranges(offsets[doc] + start, length)]
            for a in range(0, len(doc), GROUP_PIECES):
                piece = slice(a, a + GROUP_PIECES)
                before = np.cumsum(length) - length
                took = own[before[a] : before[piece][-1] + length[piece][-1]]
                waiting.append((batch.column(key).take(pa.array(doc[piece])), start[piece], length[piece], tokens[doc[piece]], before[piece] - before[a], took))
                count += len(doc[piece])
                if count >= GROUP_PIECES:
                    yield flush()
        if count:
            yield flush()

    return docs.mapInArrow(run, schema)
