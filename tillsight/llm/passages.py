"""Finding and removing benchmark passages in documents, with an index of each shard.

Every shard of documents gets an FM-index over its words:

1. The words' suffixes are sorted.  The word before each suffix, in that order, is
   kept in a wavelet tree, which tells how often a word occurs before any place.
2. All phrases of the benchmark are looked up at once, from their last word to
   their first; each step narrows the range of suffixes that begin with the phrase.
3. Only every SAMPLED-th position is kept.  Other suffixes are followed word by
   word to the left until one with a known position comes.

The phrases found cover words; covered words that touch are one passage.

A shard is what a task reads at a time, so documents are not shuffled, and one
very common passage costs no more than its occurrences.  Words that the benchmark
lacks can't be part of a phrase: they end a run of words, and runs shorter than
every phrase are not indexed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillsight.llm.flat import chunks, ranges, span_hashes, text_buffer, text_column, word_spans

# Bytes of benchmark text that tasks hold at a time; larger benchmarks take several passes.
BENCHMARK_BYTES = 8 << 20
# Distance of the known positions in an index.
SAMPLED = 8

# A-Z in lower case; what is neither a letter, a digit nor beyond ASCII ends a word.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAKS = np.ones(256, bool)
_BREAKS[[*range(48, 58), *range(97, 123), *range(128, 256)]] = False


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """The start of each suffix in sorted order, by doubling the length that is compared.

    The last symbol of every run of words must be unique.  Only suffixes that
    are still tied are sorted again.
    """
    order = np.argsort(symbols, kind="stable")
    place = np.arange(len(order))

    def heads(*keys):
        new = np.ones(len(keys[0]), bool)
        new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
        return new

    new = heads(symbols[order])
    rank = np.empty(len(order), np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, place, 0))
    tied, length = order[~(new & np.append(new[1:], True))], 1
    while len(tied):
        first, second = rank[tied], rank[tied + length]
        by = np.argsort(first * len(order) + second, kind="stable")
        tied, first, second = tied[by], first[by], second[by]
        slot = first + np.arange(len(tied)) - np.searchsorted(first, first)
        order[slot] = tied
        new = heads(first, second)
        rank[tied] = np.maximum.accumulate(np.where(new, slot, 0))
        tied, length = tied[~(new & np.append(new[1:], True))], 2 * length
    return order


class WaveletTree:
    """A sequence of symbols below ``size`` that counts any symbol before any place."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        for bit in reversed(range(max(size - 1, 1).bit_length())):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, np.append(0, np.cumsum(ones)).astype(np.int32), int(len(ones) - ones.sum())))
            symbols = np.append(symbols[~ones], symbols[ones])
        self.before = self._down(np.arange(size), np.zeros(size, np.int64))

    def _down(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            right = ones[place]
            place = np.where(symbol >> bit & 1, zeros + right, place - right)
        return place

    def count(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place."""
        return self._down(symbol, place) - self.before[symbol]


class Index:
    """The FM-index of runs of words: symbols above 0, and a 0 behind each run."""

    def __init__(self, symbols: np.ndarray, size: int):
        ends = np.flatnonzero(symbols == 0)
        unique = symbols + len(ends)
        unique[ends] = np.arange(len(ends))
        order = sort_suffixes(unique)
        self.last = symbols[order - 1]
        self.tree = WaveletTree(self.last, size)
        self.starts = np.append(0, np.cumsum(np.bincount(symbols, minlength=size)))
        # Positions are known at the start of each run and every few words from there.
        begins = np.append(0, ends + 1)[:-1]
        known = (np.arange(len(symbols)) - np.repeat(begins, ends - begins + 1)) % SAMPLED == 0
        self.known = known[order]
        self.number = np.cumsum(self.known) - 1
        self.positions = order[self.known]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase; phrases are rows, filled up with zeros."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for k in reversed(range(phrases.shape[1])):
            live = np.flatnonzero((k < lengths) & (low < high))
            symbol = phrases[live, k]
            low[live] = self.starts[symbol] + self.tree.count(symbol, low[live])
            high[live] = self.starts[symbol] + self.tree.count(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """The position of each suffix."""
        suffixes, steps = suffixes.copy(), np.zeros(len(suffixes), np.int64)
        while len(away := np.flatnonzero(~self.known[suffixes])):
            symbol = self.last[suffixes[away]]
            suffixes[away] = self.starts[symbol] + self.tree.count(symbol, suffixes[away])
            steps[away] += 1
        return self.positions[self.number[suffixes]] + steps


def _words(texts: pa.Array) -> tuple:
    """Bytes, offsets, starts and ends of words, the first word of each text, and a hash of each word."""
    data, offsets = text_buffer(texts)
    low = _LOWER[data]
    starts, ends, first = word_spans(low, offsets, _BREAKS)
    return data, offsets, starts, ends, first, span_hashes(low, starts, ends)


@dataclass
class Phrases:
    """Distinct runs of words of a benchmark, as rows of word numbers, and the items of each."""

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    item: np.ndarray
    first_item: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, length: int) -> Phrases:
        """All runs of ``length`` words; a text of fewer words is one phrase."""
        *_, first, hashes = _words(texts)
        vocabulary, number = np.unique(hashes, return_inverse=True)
        sizes = np.diff(first)
        many = np.where(sizes > 0, np.maximum(sizes - length + 1, 1), 0)
        item, start = np.repeat(np.arange(len(sizes)), many), ranges(first[:-1], many)
        lengths = np.minimum(sizes[item], length)
        at = start[:, None] + np.arange(length)
        rows = np.where(np.arange(length) < lengths[:, None], np.append(number + 1, 0)[np.minimum(at, len(number))], 0)
        rows, phrase = np.unique(rows, axis=0, return_inverse=True)
        order = np.argsort(phrase.ravel(), kind="stable")
        return cls(vocabulary, rows, (rows > 0).sum(axis=1), item[order], np.searchsorted(phrase.ravel()[order], np.arange(len(rows) + 1)))

    def items(self, doc: np.ndarray, phrase: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs of a text and an item, from texts and their phrases."""
        if not len(phrase):
            return phrase, phrase
        doc, phrase = np.divmod(np.unique(doc * len(self.words) + phrase), len(self.words))
        many = np.diff(self.first_item)[phrase]
        pairs = np.repeat(doc, many) * (self.item.max() + 1) + self.item[ranges(self.first_item[phrase], many)]
        return np.divmod(np.unique(pairs), self.item.max() + 1)

    def find(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences in texts, given their words' hashes: first word and phrase."""
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.words) or not len(hashes):
            return nothing
        number = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[number] == hashes
        # Runs of known words within one text.
        begins = known.copy()
        begins[1:] &= ~known[:-1]
        heads = first[:-1][np.diff(first) > 0]
        begins[heads] = known[heads]
        begins = np.flatnonzero(begins)
        stops = np.sort(np.append(np.flatnonzero(~known), heads))
        ends = np.append(stops, len(hashes))[np.searchsorted(stops, begins, "right")]
        long = ends - begins >= self.lengths.min()
        begins, sizes = begins[long], (ends - begins)[long]
        if not len(begins):
            return nothing
        # Each run and a 0 behind it.
        at = ranges(begins, sizes + 1)
        symbols = number[np.minimum(at, len(hashes) - 1)] + 1
        symbols[np.cumsum(sizes + 1) - 1] = 0
        index = Index(symbols, len(self.vocabulary) + 1)
        low, high = index.search(self.words, self.lengths)
        return at[index.locate(ranges(low, high - low))], np.repeat(np.arange(len(low)), high - low)


def _cover(batch: pa.RecordBatch, first: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which words lie in the phrases found or in the passages that the batch holds already."""
    old, offsets = batch.column("passages").flatten(), np.diff(batch.column("passages").offsets.to_numpy())
    start, length = (old.field(k).to_numpy(zero_copy_only=False) for k in range(2))
    at, sizes = np.append(at, start + np.repeat(first[:-1], offsets)), np.append(sizes, length)
    change = np.bincount(at, minlength=first[-1] + 1) - np.bincount(at + sizes, minlength=first[-1] + 1)
    return np.cumsum(change)[:-1] > 0


def _runs(hit: np.ndarray, first: np.ndarray) -> pa.Array:
    """Runs of hit words in each text: lists of (start, length)."""
    head = np.zeros(len(hit) + 1, bool)
    head[first[:-1]] = True
    starts = np.flatnonzero(hit & np.append(True, ~hit[:-1])[: len(hit)] | hit & head[:-1])
    lengths = np.diff(np.append(np.searchsorted(np.flatnonzero(hit), starts), hit.sum()))
    offsets = np.searchsorted(starts, first)
    starts = starts - np.repeat(first[:-1], np.diff(offsets))
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.StructArray.from_arrays([pa.array(starts), pa.array(lengths)], names=["start", "length"]))


def _without(column: pa.Array, hit: np.ndarray, data, offsets, starts, first) -> pa.Array:
    """Texts without the hit words and what follows each up to the next word."""
    until = np.append(starts[1:], len(data))[: len(starts)]
    some = np.diff(first) > 0
    until[first[1:][some] - 1] = offsets[1:][some]
    gone = np.bincount(starts[hit], minlength=len(data) + 1) - np.bincount(until[hit], minlength=len(data) + 1)
    stays = np.cumsum(gone)[:-1] == 0
    new = text_column(data[stays], np.append(0, np.cumsum(stays))[offsets])
    return pc.if_else(column.is_null(), pa.scalar(None, pa.string()), new)


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", length: int = 10, remove: bool = False) -> DataFrame:
    """Finds every run of ``length`` words of a benchmark in documents.

    Words are runs of letters, digits and characters beyond ASCII; A-Z count as
    a-z.  An item of fewer words is looked for as a whole, and one without words
    not at all.  Adds to the columns of ``docs``:

    * ``n_words``, ``n_hit``: words of the text, and how many of them lie in a phrase found;
    * ``passages``: array of (start, length), the runs of such words;
    * ``items``: the distinct keys of the items whose phrases were found.

    With ``remove``, ``text`` loses these passages.  Null texts have no words.
    Items without a key are looked for too, but not listed.  New columns replace
    columns of the same names.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item).alias("item"), F.col(item_text).alias("text")).filter("text IS NOT NULL").distinct()
    blocks = 1 + int(items.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // BENCHMARK_BYTES
    listed = f"array<{items.schema['item'].dataType.simpleString()}>"
    nothing = F.array().cast("array<struct<start:long,length:long>>")
    docs = docs.drop("n_words", "n_hit", "passages", "items").withColumns({"passages": nothing, "n_words": F.lit(0).cast("long"), "items": F.array().cast(listed)})

    def look_up(block: int, schema):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).agg(F.collect_list(F.struct(F.struct("item").alias("key"), "text"))).first()[0]
        names = pa.array([r["key"]["item"] for r in rows], to_arrow_schema(schema).field("found").type.value_type)
        held = spark.sparkContext.broadcast((Phrases.of(pa.array([r["text"] for r in rows], pa.string()), length), names))

        def run(batches):
            phrases, names = held.value
            for batch in chunks(batches, text):
                data, offsets, starts, _, first, hashes = _words(batch.column(text))
                at, phrase = phrases.find(hashes, first)
                hit = _cover(batch, first, at, phrases.lengths[phrase])
                doc, own = phrases.items(np.searchsorted(first, at, "right") - 1, phrase)
                found = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(batch.num_rows + 1)).astype(np.int32)), names.take(pa.array(own)))
                new = {"passages": _runs(hit, first), "n_words": pa.array(np.diff(first)), "found": found}
                if remove and block == blocks - 1:
                    new[text] = _without(batch.column(text), hit, data, offsets, starts, first)
                yield pa.RecordBatch.from_arrays([new[n] if n in new else batch.column(n) for n in schema.names], names=schema.names)

        return run

    for block in range(blocks):
        schema = docs.withColumn("found", F.col("items")).schema
        docs = docs.mapInArrow(look_up(block, schema), schema).withColumn("items", F.concat("items", "found")).drop("found")
    hits = F.aggregate("passages", F.lit(0).cast("long"), lambda total, p: total + p["length"])
    return docs.withColumns({"n_hit": hits, "items": F.array_sort(F.array_distinct(F.array_compact("items")))})
