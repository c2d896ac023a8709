"""Document fingerprints by consistent weighted sampling.

A text is a set of weighted terms: pairs of neighbouring words with the number
of times they occur.  Each sample draws, for every term, two gamma values and a
uniform one that depend on the term alone, and keeps the term and weight step
that come first.  Two texts keep the same with a probability equal to their
generalised Jaccard similarity: the sum of the smaller weights over the sum of
the larger ones.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillsight.llm.flat import chunks, mix, ranges, span_hashes, text_buffer, window_hashes, word_spans

# Samples in a fingerprint, one byte each.
SAMPLES = 128
# The draws of (term, sample) come from a pool of so many triples.
_POOL_BITS = 16

_rng = np.random.default_rng(1)
_RATE = _rng.gamma(2, 1, 1 << _POOL_BITS)
_LOG_C = np.log(_rng.gamma(2, 1, 1 << _POOL_BITS))
_SHIFT = _rng.uniform(0, 1, 1 << _POOL_BITS)
_ODD = _rng.integers(0, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _sortable(x: np.ndarray) -> np.ndarray:
    """Floats as unsigned numbers of the same order, in the upper half of 64 bits."""
    bits = x.astype(np.float32).view(np.uint32)
    return np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31)).astype(np.uint64) << np.uint64(32)


# A term that occurs once takes weight step 0 in every sample.
_ONCE = _sortable(_LOG_C + _RATE * _SHIFT - _RATE)


def weighted_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct terms of each text, how often each occurs, and the texts' offsets in them.

    Words are lower-cased and end at white space.  A text of one word has that word as its term.
    """
    data, offsets = text_buffer(pc.utf8_lower(texts))
    starts, ends, first = word_spans(data, offsets)
    hashes, sizes = span_hashes(data, starts, ends), np.diff(first)
    pairs = np.maximum(sizes - 1, 0)
    terms = window_hashes(hashes, 2)[ranges(first[:-1], pairs)]
    doc = np.repeat(np.arange(len(sizes)), pairs)
    single = np.flatnonzero(sizes == 1)
    terms, doc = np.append(terms, hashes[first[single]]), np.append(doc, single)
    order = np.lexsort((terms, doc))
    terms, doc = terms[order], doc[order]
    fresh = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (doc[1:] != doc[:-1]))[: len(terms)])
    return terms[fresh], np.diff(np.append(fresh, len(terms))), np.searchsorted(doc[fresh], np.arange(len(sizes) + 1))


def sample(terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of SAMPLES bytes for each set of weighted terms; an empty set gives zeros."""
    out = np.zeros((len(offsets) - 1, SAMPLES), np.uint8)
    some = np.flatnonzero(np.diff(offsets))
    if not len(some):
        return out
    heads = offsets[some]
    name = mix(terms) >> np.uint64(32)
    often = np.flatnonzero(weights > 1)
    log_weight = np.log(weights[often])
    for k, odd in enumerate(_ODD):
        draw = (terms * odd >> np.uint64(64 - _POOL_BITS)).astype(np.int64)
        value = _ONCE[draw] | name
        if len(often):
            rate, shift = _RATE[draw[often]], _SHIFT[draw[often]]
            step = np.floor(log_weight / rate + shift)
            place = _sortable(_LOG_C[draw[often]] - rate * (step - shift) - rate)
            value[often] = place | mix(name[often] + (step.astype(np.uint64) << np.uint64(32))) >> np.uint64(32)
            value[often[step == 0]] = (place | name[often])[step == 0]
        least = np.minimum.reduceat(value, heads)
        out[some, k] = mix(least & np.uint64(0xFFFFFFFF)) >> np.uint64(56)
    return out


def add_fingerprints(docs: DataFrame, texts: Mapping[str, str]) -> DataFrame:
    """Adds a fingerprint of a text column for each entry {new column: text column} and drops the text columns.

    Fingerprints are SAMPLES bytes; null texts count as empty, and texts
    without words have a fingerprint of zeros.  Equal texts have equal fingerprints.
    """
    kept = [c for c in docs.columns if c not in {*texts, *texts.values()}]
    schema = docs.select(*kept, *[F.lit(None).cast("binary").alias(c) for c in texts]).schema

    def run(batches):
        for batch in chunks(batches, next(iter(texts.values()))):
            prints = []
            for column in texts.values():
                flat = sample(*weighted_terms(batch.column(column)))
                prints.append(pa.FixedSizeBinaryArray.from_buffers(pa.binary(SAMPLES), len(flat), [None, pa.py_buffer(flat)]).cast(pa.binary()))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], *prints], names=schema.names)

    return docs.mapInArrow(run, schema)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Estimates the generalised Jaccard similarity of two texts (0 to 1) from their fingerprints.

    Bytes that agree by chance, one in 256, are taken off.
    """
    left, right = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, SAMPLES) for x in (a, b))
    return pd.Series((((left == right).mean(axis=1) - 1 / 256) / (1 - 1 / 256)).clip(0, 1))
