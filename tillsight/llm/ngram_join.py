"""Joining texts whose word n-grams have a Jaccard similarity above a threshold.

1. MinHash values of each text's n-grams, cut into bands, find candidates: texts
   that agree in a band.
2. Pairs of candidates are pruned the Bayesian way: their MinHash values are
   compared a few at a time, and a pair is dropped once the posterior probability
   that it reaches the threshold falls below a tolerance.  The pairs that are
   left are verified on their whole sets of n-grams.

Equal texts are compared once.  To find classes, all candidates of a band are first
compared with one of them.  Only those that this leaves in another class are compared
with the others, so a large group of near copies costs little more than its size.
To count links, all pairs of candidates are compared, in blocks: time grows with the
square of a group, but only one number per text and block is kept.
"""

from __future__ import annotations

import string
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.components import components
from tillsight.llm.flat import SPACES, chunks, mix, ranges, span_hashes, text_buffer, window_hashes, word_spans
from tillsight.llm.groups import GROUP_BYTES, count_groups
from tillsight.operators.joins import join_dimension
from tillsight.session import materialize

# Candidates agree in all values of a band.  At a similarity of 0.8, all 24 bands
# of 4 values differ for 3 pairs in a million, and for fewer above.
BANDS, BAND_VALUES = 24, 4
# Values compared before the posterior probability is looked at again.
STEP = 16
TOLERANCE = 1e-6
# Texts of a group compared with as many others in one task.
BLOCK_TEXTS = 512

_BREAKS = SPACES.copy()
_BREAKS[[ord(c) for c in string.punctuation]] = True
_ODD = np.random.default_rng(9).integers(0, 1 << 31, BANDS * BAND_VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct word n-grams of each text, and the offsets of the texts in them.

    Words are lower-cased and end at white space and ASCII punctuation.  A text
    of fewer words than ``n`` has one n-gram, all its words; one without words has none.
    """
    data, offsets = text_buffer(pc.utf8_lower(texts))
    starts, ends, first = word_spans(data, offsets, _BREAKS)
    hashes = span_hashes(data, starts, ends)
    sizes = np.diff(first)
    grams = window_hashes(hashes, n)[ranges(first[:-1], np.maximum(sizes - n + 1, 0))]
    doc = np.repeat(np.arange(len(sizes)), np.maximum(sizes - n + 1, 0))
    short = np.flatnonzero((sizes > 0) & (sizes < n))
    if len(short):
        sums = np.append(np.uint64(0), np.cumsum(hashes * (ranges(np.zeros(len(sizes), np.int64), sizes).astype(np.uint64) * np.uint64(2) + np.uint64(1))))
        grams = np.append(grams, mix(sums[first[short + 1]] - sums[first[short]]))
        doc = np.append(doc, short)
    order = np.lexsort((grams, doc))
    grams, doc = grams[order], doc[order]
    fresh = np.append(True, (grams[1:] != grams[:-1]) | (doc[1:] != doc[:-1]))[: len(grams)]
    return grams[fresh], np.searchsorted(doc[fresh], np.arange(len(sizes) + 1))


def minhash(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of MinHash values for each text; all texts must have n-grams."""
    out = np.empty((len(offsets) - 1, len(_ODD)), np.uint32)
    low, high = grams.astype(np.uint32), (grams >> np.uint64(32)).astype(np.uint32)
    for k, odd in enumerate(_ODD):
        out[:, k] = np.minimum.reduceat(low * odd ^ high, offsets[:-1])
    return out


def least_matches(threshold: float, tolerance: float = TOLERANCE) -> list[int]:
    """How many of the first STEP, 2 STEP, ... values must agree for a pair to stay.

    With an even prior and m of n values equal, the similarity exceeds t with the
    probability that n + 1 trials of chance t succeed at most m times.
    """
    out = []
    for n in range(STEP, len(_ODD) + 1, STEP):
        chances = np.cumsum([comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m) for m in range(n + 1)])
        out.append(int(np.argmax(chances >= tolerance)))
    return out


def _common(items: np.ndarray, offsets: np.ndarray, used: np.ndarray) -> np.ndarray:
    """How many items each two of the ``used`` sets share; a set holds no item twice."""
    # Sets as rows of 0 and 1, a slice of the items at a time.
    sizes = np.diff(offsets)[used]
    _, item, times = np.unique(items[ranges(offsets[used], sizes)], return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(used)), sizes)
    shared = times[item] > 1
    item, row = item[shared], row[shared]
    order = np.argsort(item, kind="stable")
    item, row = item[order], row[order]
    number = np.cumsum(np.append(0, item[1:] != item[:-1]))[: len(item)]
    common = np.zeros((len(used), len(used)), np.float32)
    width = 4096
    for a in range(0, int(number[-1]) + 1 if len(number) else 0, width):
        part = slice(*np.searchsorted(number, [a, a + width]))
        rows = np.zeros((len(used), min(width, int(number[-1]) + 1 - a)), np.float32)
        rows[row[part], number[part] - a] = 1
        common += rows @ rows.T
    return common


def _similar(grams, offsets, left, right, threshold, least) -> tuple[np.ndarray, np.ndarray]:
    """The pairs (i of left, j of right, i before j) of texts that reach the threshold."""
    values = minhash(grams, offsets)
    agree = np.zeros((len(left), len(right)), np.uint8)
    for k in range(STEP):
        agree += values[left, k][:, None] == values[right, k][None, :]
    i, j = np.nonzero((agree >= least[0]) & (left[:, None] < right[None, :]))
    count, i, j = agree[i, j].astype(np.int32), left[i], right[j]
    for step, needed in enumerate(least[1:], 1):
        part = slice(step * STEP, (step + 1) * STEP)
        count += (values[i, part] == values[j, part]).sum(axis=1)
        stays = count >= needed
        count, i, j = count[stays], i[stays], j[stays]
    if not len(i):
        return i, j
    sizes = np.diff(offsets)
    used = np.unique(np.append(i, j))
    common = _common(grams, offsets, used)
    both = common[np.searchsorted(used, i), np.searchsorted(used, j)].astype(np.int64)
    stays = both >= threshold * (sizes[i] + sizes[j] - both) - 1e-9
    return i[stays], j[stays]


def joining(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The places of those pairs (left, right) that join two sets not joined by pairs before them."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while (y := above.get(x, x)) != x:
            above[x] = above.get(y, y)
            x = y
        return x

    out = []
    for k, (a, b) in enumerate(zip(left.tolist(), right.tolist())):
        a, b = top(a), top(b)
        if a != b:
            above[max(a, b)] = min(a, b)
            out.append(k)
    return np.array(out, np.int64)


def _compare(threshold: float, n: int):
    least = least_matches(threshold)

    def run(table: pa.Table) -> pa.Table:
        """Similar pairs of each task's left and right texts, but for those whose classes other pairs join."""
        table = table.sort_by([("task", "ascending"), ("side", "ascending")])
        task, side, node, known = (table.column(c).to_numpy() for c in ("task", "side", "node", "class"))
        grams, offsets = shingles(table.column("text").combine_chunks(), n)
        heads = np.searchsorted(task, np.unique(task))
        pairs = []
        for a, b in zip(heads, np.append(heads[1:], len(task))):
            middle = a + int((side[a:b] == 0).sum())
            if middle in (a, b):
                continue
            i, j = _similar(grams[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], np.arange(middle - a), np.arange(middle - a, b - a), threshold, least)
            new = joining(known[a:b][i], known[a:b][j])
            pairs.append((node[a:b][i[new]], node[a:b][j[new]]))
        left, right = (np.concatenate(x) for x in zip(*pairs)) if pairs else np.zeros((2, 0), np.int64)
        return pa.table({"node": left, "other": right})

    return run


def _similar_pairs(left: DataFrame, right: DataFrame, texts: DataFrame, parts: int, threshold: float, n: int) -> DataFrame:
    """Compares the left with the right texts of every group (columns ``low``, ``node`` and ``class``).

    Both sides of a group are dealt into blocks, and each pair of blocks is a
    task.  So a text is copied once for every block of the other side.
    """
    size = lambda df, name: df.groupBy("low").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias(name))
    blocks = materialize(size(left, "lefts").join(size(right, "rights"), "low"))
    own = lambda count: F.pmod(F.xxhash64("node"), count).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    left = join_dimension(left, blocks, "low").select("low", "node", "class", F.lit(0).alias("side"), own("lefts").alias("first"), every("rights").alias("second"))
    right = join_dimension(right, blocks, "low").select("low", "node", "class", F.lit(1).alias("side"), every("lefts").alias("first"), own("rights").alias("second"))
    tasks = left.union(right).select("node", "class", "side", F.xxhash64("low", "first", "second").alias("task"))
    tasks = tasks.join(texts, "node").withColumn("part", F.pmod("task", F.lit(parts)).cast("int"))
    return tasks.groupBy("part").applyInArrow(_compare(threshold, n), "node long, other long")


def _count_links(threshold: float, n: int):
    least = least_matches(threshold)

    def run(table: pa.Table) -> pa.Table:
        """How many similar texts each text has in the other block of its task, or in its own (side -1)."""
        table = table.sort_by([("task", "ascending"), ("side", "ascending")])
        task, side, node = (table.column(c).to_numpy() for c in ("task", "side", "node"))
        grams, offsets = shingles(table.column("text").combine_chunks(), n)
        before = table.column("before").combine_chunks()
        groups, ends = before.flatten().to_numpy(), np.append(0, np.cumsum(before.value_lengths().to_numpy()))
        counts = np.zeros(len(task), np.int64)
        heads = np.searchsorted(task, np.unique(task))
        for a, b in zip(heads, np.append(heads[1:], len(task))):
            every, middle = np.arange(b - a), int((side[a:b] == 0).sum())
            left, right = (every, every) if side[a] < 0 else (every[:middle], every[middle:])
            i, j = _similar(grams[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], left, right, threshold, least)
            if not len(i):
                continue
            # Texts that share an earlier group are counted there.
            used = np.unique(np.append(i, j))
            first = _common(groups[ends[a] : ends[b]], ends[a : b + 1] - ends[a], used)[np.searchsorted(used, i), np.searchsorted(used, j)] == 0
            counts[a:b] += np.bincount(i[first], minlength=b - a) + np.bincount(j[first], minlength=b - a)
        return pa.table({"node": node[counts > 0], "n_links": counts[counts > 0]})

    return run


def _link_counts(near: DataFrame, texts: DataFrame, threshold: float, n: int) -> DataFrame:
    """The number of similar texts (``n_links``) of each text in ``near`` that has any.

    The texts of each group are dealt into blocks, and each pair of blocks is a task."""
    blocks = materialize(near.groupBy("low").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks")))
    groups = near.groupBy("node").agg(F.collect_set("low").alias("groups"))
    members = join_dimension(near, blocks, "low").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    task = F.xxhash64("low", F.least("own", "other"), F.greatest("own", "other"))
    side = F.when(F.col("own") == F.col("other"), -1).otherwise((F.col("own") > F.col("other")).cast("int"))
    members = members.select("low", "node", task.alias("task"), side.alias("side"))
    # Large groups copy their texts more often, so the copies are what is dealt into parts.
    sizes = texts.select("node", F.octet_length("text").alias("size"))
    parts = 1 + (members.join(sizes, "node").agg(F.sum("size")).first()[0] or 0) // GROUP_BYTES
    members = members.join(groups, "node").select("node", "task", "side", F.filter("groups", lambda g: g < F.col("low")).alias("before"))
    tasks = members.join(texts, "node").withColumn("part", F.pmod("task", F.lit(parts)).cast("int"))
    found = tasks.groupBy("part").applyInArrow(_count_links(threshold, n), "node long, n_links long")
    return found.groupBy("node").agg(F.sum("n_links").alias("n_links"))


def _text_classes(docs: DataFrame, text: str, key: str, n: int, threshold: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The class of every document, with its text's hash (``node``) and number of copies;
    the groups of candidates; and their texts."""
    source = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("node", F.xxhash64("text"))
    texts = materialize(source.groupBy("node").agg(F.min("key").alias("key"), F.count("*").alias("n_copies")))

    def bands(batches):
        for batch in chunks(batches, "text"):
            grams, offsets = shingles(batch.column("text"), n)
            some = np.flatnonzero(np.diff(offsets))
            if not len(some):
                continue
            values = minhash(grams, np.append(offsets[some], len(grams))).reshape(len(some), BANDS, BAND_VALUES).astype(np.uint64)
            band = values[:, :, 0] + (np.arange(BANDS, dtype=np.uint64) << np.uint64(33))
            for k in range(1, BAND_VALUES):
                band = mix(band) + values[:, :, k]
            flat = pa.array(mix(band).view(np.int64).ravel())
            ends = pa.array((np.arange(len(some) + 1) * BANDS).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("node").take(pa.array(some)), pa.ListArray.from_arrays(ends, flat)], names=["node", "bands"])

    found = source.select("node", "text").mapInArrow(bands, "node long, bands array<long>")
    found = found.select("node", F.explode("bands").alias("band"))
    shared = found.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high")
    # Texts that agree in a band form a group, named by its smallest text; bands of one such text are one group.
    near = materialize(found.join(shared.select("band", "low"), "band").select("low", "node").distinct())

    parts = count_groups(docs, text)
    first = near.select("node").distinct().join(texts.select("node", "key"), "node").toDF("text_node", "text_key")
    whole = source.join(first, (F.col("node") == F.col("text_node")) & F.col("key").eqNullSafe(F.col("text_key")))
    whole = materialize(whole.dropDuplicates(["node"]).select("node", "text"))

    # First compare each group's texts with its smallest one.
    own = near.withColumn("class", F.col("node"))
    links = materialize(_similar_pairs(own.filter("node = low"), own.filter("node <> low"), whole, parts, threshold, n))
    classes = components(links, "node", "other")
    # Then compare those that are not in its class by now with all texts of the group.
    named = near.join(classes, "node", "left").select("low", "node", F.coalesce("component", "node").alias("class"))
    named = join_dimension(named, classes.select(F.col("node").alias("low"), F.col("component").alias("main")), "low", "left")
    named = materialize(named.withColumn("apart", F.col("class") != F.coalesce("main", "low")))
    apart = named.filter("apart").select("low", "node", "class")
    if not apart.isEmpty():
        groups = apart.select("low").distinct()
        members = named.select("low", "node", "class").join(groups, "low", "left_semi")
        links = materialize(links.union(_similar_pairs(apart, members, whole, parts, threshold, n)))
        classes = components(links, "node", "other")

    classed = classes.join(texts.select("node", "key"), "node")
    lowest = classed.groupBy("component").agg(F.min("key").alias("class_id"))
    classed = join_dimension(classed.select("node", "component"), lowest, "component")
    texts = texts.join(classed, "node", "left").select("node", F.when(F.col("component").isNull(), F.col("key")).otherwise(F.col("class_id")).alias("class_id"), "n_copies")
    return source.select("key", "node").join(texts, "node"), near, whole


def similar_texts(docs: DataFrame, text: str = "text", key: str = "doc_id", n: int = 5, threshold: float = 0.8) -> DataFrame:
    """Groups documents whose word n-grams reach a Jaccard similarity.

    Returns one row per document: ``key``; ``class_id``, the smallest key of all
    documents that it is similar to, directly or through others, itself included;
    ``n_links``, how many different texts are similar to its text; and
    ``n_copies``, how many documents have its very text (by a 64-bit hash).

    Documents with null or empty texts count as copies of one text.  Null keys
    come last.  ``threshold`` should be 0.7 or more; see BANDS for what is found.
    """
    classed, near, whole = _text_classes(docs, text, key, n, threshold)
    counts = _link_counts(near, whole, threshold, n)
    return classed.join(counts, "node", "left").select(F.col("key").alias(key), "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies")


def keep_one(docs: DataFrame, text: str = "text", key: str = "doc_id", n: int = 5, threshold: float = 0.8) -> DataFrame:
    """One document of each class of :func:`similar_texts`, that of the smallest key, with all columns.

    Repeated rows of it are dropped too.  Documents without a key stay, but for copies of each other.
    """
    classed, _, _ = _text_classes(docs, text, key, n, threshold)
    first = classed.filter(F.col("key").eqNullSafe(F.col("class_id"))).select(F.col("key").alias("__first")).distinct()
    kept = docs.join(first, F.col(key).eqNullSafe(F.col("__first")), "left_semi").withColumn("__text", F.xxhash64(text))
    return kept.dropDuplicates([key, "__text"]).drop("__text")
