"""Choosing documents that resemble good text, by importance resampling.

Two generative models of hashed word n-grams, one of target text and one of all
raw text, give each document the log of a likelihood ratio.  Documents are then
sampled without replacement in proportion to these ratios: a Gumbel variable is
added to the logarithm, and the largest sums are taken.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.flat import SPACES, chunks, mix, span_hashes, text_buffer, window_hashes
from tillsight.session import materialize

# Hash buckets for single tokens and again for pairs.
BUCKETS = 1 << 16
# Labelled documents that the target model and the dividing ratio are fitted on; their keys are broadcast.
LABELLED_ROWS = 20_000

# Tokens are runs of letters and digits (with all bytes above 127) or of punctuation.
_KIND = np.full(256, 2, np.uint8)
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KIND[SPACES] = 0


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all tokens and pairs of neighbouring tokens, and the text of each."""
    data, offsets = text_buffer(pc.utf8_lower(texts))
    kind = _KIND[data]
    begins = np.ones(len(data), bool)
    begins[1:] = kind[1:] != kind[:-1]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    token = kind[starts] > 0
    starts, ends = starts[token], ends[token]
    doc = np.searchsorted(offsets, starts, "right") - 1
    hashes = span_hashes(data, starts, ends)
    same = doc[1:] == doc[:-1]
    pairs = window_hashes(hashes, 2)[same[: max(len(hashes) - 1, 0)]]
    bucket = lambda h: (mix(h) % np.uint64(BUCKETS)).astype(np.int64)
    return np.append(bucket(hashes), bucket(pairs) + BUCKETS), np.append(doc, doc[1:][same])


def _counts(docs: DataFrame, text: str) -> np.ndarray:
    """How often each bucket occurs in all texts: 2 BUCKETS numbers."""

    def run(batches):
        total = np.zeros(2 * BUCKETS, np.int64)
        for batch in chunks(batches, text):
            total += np.bincount(features(batch.column(text))[0], minlength=2 * BUCKETS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    out = np.zeros(2 * BUCKETS)
    counted = docs.select(text).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = counted.agg(F.map_from_entries(F.collect_list(F.struct("bucket", "n")))).first()[0]
    out[list(counts)] = list(counts.values())
    return out


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of the ratio of both models' probabilities for each bucket, from the counts of whole texts."""
    parts = []
    for a, b in zip(*(np.split(counts + 1, 2) for counts in (target, raw))):
        parts.append(np.log(a / a.sum()) - np.log(b / b.sum()))
    return np.concatenate(parts)


def score_unseen(labelled: DataFrame, target: np.ndarray, raw: np.ndarray, text: str = "text") -> DataFrame:
    """The ``log_ratio`` and ``good`` of labelled texts, as if no good text were part of the target model.

    The n-grams of a text that the model has counted make it look better than
    an equally good text without a label.  So its own counts are taken out.
    """
    ratios = log_ratios(target, raw)
    counted = target + 1
    sums = counted.reshape(2, -1).sum(axis=1)

    def run(batches):
        for batch in chunks(batches, text):
            bucket, doc = features(batch.column(text))
            good = batch.column("good").to_numpy(zero_copy_only=False) == 1
            total = np.bincount(doc, weights=ratios[bucket], minlength=batch.num_rows)
            own, n = np.unique(doc * (2 * BUCKETS) + bucket, return_counts=True)
            doc, bucket = np.divmod(own, 2 * BUCKETS)
            known = good[doc]
            doc, bucket, n = doc[known], bucket[known], n[known]
            total += np.bincount(doc, weights=n * np.log1p(-n / counted[bucket]), minlength=batch.num_rows)
            for half in (0, 1):
                size = np.bincount(doc, weights=n * (bucket // BUCKETS == half), minlength=batch.num_rows)
                total -= size * np.log1p(-size / sums[half])
            yield pa.RecordBatch.from_arrays([pa.array(total, pa.float64()), pa.array(good.astype(np.int32))], names=["log_ratio", "good"])

    return labelled.select(text, F.col("good").cast("int").alias("good")).mapInArrow(run, "log_ratio double, good int")


def score(docs: DataFrame, ratios: np.ndarray, text: str = "text") -> DataFrame:
    """Adds ``log_ratio``, the text's log likelihood ratio, and ``draw``, that with Gumbel noise.

    The noise depends on the text alone, so equal texts are drawn alike and a
    repeated task gives the same result.  Null and empty texts have a ratio of 0.
    """
    docs = docs.drop("log_ratio", "draw")
    schema = docs.select("*", F.lit(0.0).alias("log_ratio")).schema

    def run(batches):
        for batch in chunks(batches, text):
            bucket, doc = features(batch.column(text))
            total = np.bincount(doc, weights=ratios[bucket], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(total, pa.float64())], names=schema.names)

    chance = (F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return docs.mapInArrow(run, schema).withColumn("draw", F.col("log_ratio") - F.log(-F.log(chance)))


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a column, found by counting in ever finer bins."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    while True:
        inside = values.filter(F.col(column).between(low, high))
        if high <= low or inside.count() <= 4096:
            return inside.orderBy(F.desc(column)).limit(min(k, 4096)).agg(F.min(column)).first()[0]
        width = (high - low) / 1024
        bins = inside.groupBy(F.floor((F.col(column) - low) / width).alias("bin")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for b in bins.agg(F.sort_array(F.collect_list(F.struct("bin", "n", "low", "high")), asc=False)).first()[0]:
            if k <= b.n:
                low, high = b.low, b.high
                break
            k -= b.n


def best_cut(labelled: DataFrame) -> float:
    """The ratio that best tells labelled good text (``good`` = 1) from other text, by equal weight of both.

    Where no value does, it is minus infinity.
    """
    known = labelled.select("log_ratio", "good").orderBy(F.xxhash64("log_ratio", "good")).limit(LABELLED_ROWS)
    good = F.col("good") == 1
    ratios = known.groupBy("log_ratio").agg(F.count_if(good).alias("good"), F.count_if(~good).alias("other"))
    upwards = Window.orderBy("log_ratio")
    everything = upwards.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # The share of each kind at or below a ratio.
    share = lambda kind: F.try_divide(F.sum(kind).over(upwards), F.sum(kind).over(everything))
    cuts = ratios.select("log_ratio", F.lead("log_ratio").over(upwards).alias("next"), (share("other") - share("good")).alias("gain"))
    best = cuts.filter("gain > 0").orderBy(F.desc("gain"), "log_ratio").first()
    return (best["log_ratio"] + best["next"]) / 2 if best else float("-inf")


def select_good(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality") -> DataFrame:
    """Adds ``log_ratio``, ``draw`` and ``chosen`` to documents.

    ``labels`` (``key``, ``label``) marks some documents as good (1) or not (0).
    The good ones are the target text (of LABELLED_ROWS labels, those of the
    smallest hashes, if there are more) and all documents the raw text.  As many
    documents are sampled as have a ratio above the value that separates the
    labels best; ties with the last one are taken too.  That value is fitted on
    ratios that good documents would have without their label, so that good
    documents nobody labelled pass it too.  Without labels of both kinds every
    document is chosen.
    """
    known = labels.select(F.col(key), F.col(label).alias("good")).dropna().dropDuplicates([key])
    picked = materialize(known.join(docs.select(key), key, "left_semi").orderBy(F.xxhash64(key), key).limit(LABELLED_ROWS))
    labelled = docs.select(key, text).join(F.broadcast(picked), key)
    target = _counts(labelled.filter("good = 1"), text)
    raw = _counts(docs, text)
    scored = score(docs, log_ratios(target, raw), text)
    slim = materialize(scored.select(key, "log_ratio", "draw"))
    cut = best_cut(materialize(score_unseen(labelled, target, raw, text)))
    size = slim.filter(F.col("log_ratio") > cut).count()
    last = kth_largest(slim, "draw", size) if size else float("inf")
    return scored.withColumn("chosen", F.col("draw") >= last)
