"""Byte-pair encoding and decoding of whole columns with numpy.

A vocabulary is read from a ``tokenizers`` JSON file with byte-level symbols.
Texts are cut into words by character class for a whole batch at once.  Each
distinct word is encoded once: the symbols of all words lie in one flat array,
and every round merges, in each word, the pair of the lowest rank, which a
binary search over the sorted pair keys finds.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.flat import chunks, ranges, span_hashes

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_NO_RANK = np.int32(2**31 - 1)
# Words kept with their ids between chunks, at some 40 bytes each.
_CACHE_WORDS = 2_000_000


@lru_cache(1)
def _classes() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    points = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, points):
            table[ord(m[0][0]) : ord(m[0][-1]) + 1] = kind
    table[0xD800:0xE000] = _OTHER
    return table


def _byte_symbols() -> dict[int, str]:
    """Byte-level vocabularies write printable bytes as themselves, the others as code points from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


class Vocabulary:
    """Token ids, merges and text rules of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, vocab = spec["model"], spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        steps = spec.get("normalizer") or {}
        steps = {s["type"] for s in steps.get("normalizers", [steps]) if s}
        self.compose, self.lower = "NFC" in steps, "Lowercase" in steps
        # A pattern of its own drops white space and cuts numbers into digits.
        self.keep_spaces = spec["pre_tokenizer"]["type"] == "ByteLevel"
        suffix = model.get("end_of_word_suffix") or ""
        symbols = _byte_symbols()
        self.inner = np.array([vocab[symbols[b]] for b in range(256)], np.int32)
        self.last = np.array([vocab[symbols[b] + suffix] for b in range(256)], np.int32)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([(vocab[a], vocab[b]) for a, b in merges], np.int64)
        made = np.array([vocab[a + b] for a, b in merges], np.int32)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int32), made
        # If no merge uses a token before the merge that makes it, all places of a
        # word's lowest pair can be merged in one round with the same result.
        born = np.full(max(max(vocab.values()), *self.special.values(), 0) + 1, -1)
        np.maximum.at(born, made, np.arange(len(made)))
        self.together = bool((born[pairs].max(axis=1) < np.arange(len(pairs))).all())
        names = {i: t for t, i in (vocab | self.special).items()}
        self.tokens = pa.array([names.get(i, "") for i in range(len(born))])
        self.splitter = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        # Ranks of the pairs that words begin with: a byte, then a byte within (0-255) or at the end (256-511).
        both = np.concatenate([self.inner, self.last])
        self.first_ranks = self._rank(np.repeat(self.inner, 512), np.tile(both, 256)).reshape(256, 512)
        # Words met so far: sorted hashes, and where their ids begin and how many there are.
        self.known = (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32))
        self.known_ids = np.zeros(0, np.int32)

    # Words

    def _parts(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Normalised stretches of text, the row of each, and the id of those that are special tokens (else -1)."""
        rows, special = np.arange(len(texts)), np.full(len(texts), -1)
        if self.splitter and any(t in x for t in self.special for x in texts):
            cut = [(i, s) for i, x in enumerate(texts) for s in self.splitter.split(x)]
            rows = np.array([i for i, _ in cut])
            special = np.array([self.special.get(s, -1) for _, s in cut])
            texts = [s for _, s in cut]
        if self.compose:
            texts = [x if x.isascii() else unicodedata.normalize("NFC", x) for x in texts]
        if self.lower:
            # Lower-case each character by itself, without the rule for a final sigma.
            texts = [x.replace("Σ", "σ").lower() if s < 0 else x for x, s in zip(texts, special)]
        return texts, rows, special

    def _words(self, points: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First code point and end of every word; no word crosses one of the bounds."""
        n = len(points)
        kind = _classes()[points]
        begins = np.ones(n, bool)
        begins[1:] = kind[1:] != kind[:-1]
        hard = np.zeros(n + 1, bool)
        hard[bounds] = True
        begins |= hard[:n]
        spaces = kind == _SPACE
        after = np.zeros(n, bool)  # the next code point goes on in the same text and is no space
        after[:-1] = ~spaces[1:] & ~hard[1:n]
        joined = np.zeros(n, bool)  # words that begin with the space before them
        if self.keep_spaces:
            ending = np.flatnonzero(spaces & after)
            begins[ending] = True
            joined[ending[points[ending] == 32] + 1] = True
        else:
            begins |= kind == _NUMBER
        # Contractions: an apostrophe by itself, and s, t, m, d, re, ve or ll after it.
        quote = np.flatnonzero((points == 39) & begins & ~joined & after)
        quote = quote[kind[quote + 1] == _LETTER]
        if len(quote):
            first = points[quote + 1]
            second = np.where((quote + 2 < n) & ~hard[np.minimum(quote + 2, n)], points[np.minimum(quote + 2, n - 1)], 0)
            two = ((first == 114) | (first == 118)) & (second == 101) | (first == 108) & (second == 108)
            one = np.isin(first, [115, 116, 109, 100])
            took, size = quote[one | two], np.where(one, 1, 2)[one | two]
            begins[took + 1] = False
            rest = took + 1 + size
            rest = rest[rest < n]
            begins[rest] = True
        begins[joined] = False
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], n)
        if not self.keep_spaces:
            words = ~spaces[starts]
            starts, ends = starts[words], ends[words]
        return starts, ends

    # Merges

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _NO_RANK)

    def merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encodes words (spans of bytes, none empty): the offsets of their ids, and the ids."""
        lengths = ends - starts
        codes = data[ranges(starts, lengths)].astype(np.int32)
        tails = np.cumsum(lengths) - 1
        symbols = self.inner[codes]
        symbols[tails] = self.last[codes[tails]]
        word = np.repeat(np.arange(len(starts), dtype=np.int32), lengths)
        done_words, done_symbols = [], []

        def ranks(at: np.ndarray) -> np.ndarray:
            """Of the pairs that begin there."""
            out = np.full(len(at), _NO_RANK)
            inner = at[at < len(word) - 1]
            same = np.zeros(len(at), bool)
            same[: len(inner)] = word[inner] == word[inner + 1]
            out[same] = self._rank(symbols[at[same]], symbols[at[same] + 1])
            return out

        following = codes.copy()
        following[tails] += 256
        rank = np.full(len(word), _NO_RANK)
        rank[:-1] = self.first_ranks[codes[:-1], following[1:]]
        rank[tails] = _NO_RANK
        while len(word):
            heads = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(heads, len(word)))
            least = np.repeat(np.minimum.reduceat(rank, heads), sizes)
            over = least == _NO_RANK
            if over.any():
                done_words.append(word[over])
                done_symbols.append(symbols[over])
                word, symbols, rank, least = word[~over], symbols[~over], rank[~over], least[~over]
                if not len(word):
                    break
            hits = np.flatnonzero(rank == least)
            # Of pairs that overlap, as in a run of one letter, take every other one.
            fresh = np.append(True, (np.diff(hits) > 1) | (word[hits[1:]] != word[hits[:-1]]))
            first = np.flatnonzero(fresh)
            hits = hits[(np.arange(len(hits)) - np.repeat(first, np.diff(np.append(first, len(hits))))) % 2 == 0]
            if not self.together:
                hits = hits[np.append(True, word[hits[1:]] != word[hits[:-1]])]
            symbols[hits] = self.made[rank[hits]]
            kept = np.ones(len(word), bool)
            kept[hits + 1] = False
            moved = np.cumsum(kept) - 1
            word, symbols, rank = word[kept], symbols[kept], rank[kept]
            at = moved[hits]
            rank[at] = ranks(at)
            before = at[at > 0] - 1
            rank[before] = ranks(before)
        word, symbols = (np.concatenate(x) if x else np.zeros(0, np.int32) for x in (done_words, done_symbols))
        symbols = symbols[np.argsort(word, kind="stable")]
        return np.append(0, np.cumsum(np.bincount(word, minlength=len(starts)))), symbols

    def _encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The entry of each word among the distinct ones; where their ids begin, how many they are, and the ids."""
        codes, distinct = pd.factorize(span_hashes(data, starts, ends))
        example = np.zeros(len(distinct), np.int64)
        example[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
        hashes, begins, sizes = self.known
        at = np.searchsorted(hashes, distinct)
        found = np.append(hashes, np.uint64(0))[at] == distinct
        new = np.flatnonzero(~found)
        new = new[np.argsort(distinct[new])]
        offsets, new_ids = self.merge(data, starts[example[new]], ends[example[new]])
        begin, counts = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int32)
        begin[new], counts[new] = offsets[:-1] + len(self.known_ids), np.diff(offsets)
        begin[found], counts[found] = begins[at[found]], sizes[at[found]]
        ids = np.concatenate([self.known_ids, new_ids])
        if len(hashes) + len(new) <= _CACHE_WORDS:
            self.known = tuple(np.insert(old, at[new], x) for old, x in zip(self.known, (distinct[new], begin[new], counts[new])))
            self.known_ids = ids
        return codes, begin, counts, ids

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the n + 1 offsets of the texts in them."""
        parts, rows, special = self._parts(texts)
        joined = "".join(parts)
        if not joined:
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        bounds = np.append(0, np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts))))
        starts, ends = self._words(points, bounds)
        data = np.frombuffer(joined.encode(), np.uint8)
        if len(data) > len(points):
            firsts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
            codes, begin, counts, ids = self._encode_words(data, firsts[starts], firsts[ends])
        else:
            codes, begin, counts, ids = self._encode_words(data, starts, ends)
        begin, counts = begin[codes], counts[codes]
        part = np.searchsorted(bounds, starts, "right") - 1
        if (special >= 0).any():
            # A special token is one word with one id.
            plain = special[part] < 0
            own = np.flatnonzero(special >= 0)
            order = np.argsort(np.concatenate([part[plain], own]), kind="stable")
            begin = np.concatenate([begin[plain], len(ids) + np.arange(len(own))])[order]
            counts = np.concatenate([counts[plain], np.ones(len(own), np.int64)])[order]
            part = np.concatenate([part[plain], own])[order]
            ids = np.concatenate([ids, special[own].astype(np.int32)])
        per_text = np.bincount(rows[part], weights=counts, minlength=len(texts)).astype(np.int64)
        return ids[ranges(begin, counts)], np.append(0, np.cumsum(per_text))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The token strings of each text, joined by single spaces."""
        tokens = self.tokens.take(pa.array(ids))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), tokens), " ")


@lru_cache(4)
def vocabulary(path: str) -> Vocabulary:
    """Reads a vocabulary file once per Python process."""
    return Vocabulary(path)


def encode_text(docs: DataFrame, path: str, text: str = "text", ids: str = "ids", decoded: str | None = "decoded") -> DataFrame:
    """Adds the token ids of a text column and, unless ``decoded`` is None, the tokens joined by spaces.

    ``path`` names a vocabulary file that every executor can read.  Special
    tokens written in a text get their ids, no others are added.  A null or
    empty text has no ids and decodes to an empty text.  New columns replace
    columns of the same names.
    """
    kept = [c for c in docs.columns if c not in (ids, decoded)]
    schema = docs.select(*kept, F.lit(None).cast("array<int>").alias(ids), *([F.lit(None).cast("string").alias(decoded)] if decoded else [])).schema

    def run(batches):
        v = vocabulary(path)
        for batch in chunks(batches, text):
            flat, offsets = v.encode(batch.column(text).fill_null("").to_pylist())
            columns = [batch.column(c) for c in kept]
            columns.append(pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(flat)))
            if decoded:
                columns.append(v.decode(flat, offsets))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(run, schema)
