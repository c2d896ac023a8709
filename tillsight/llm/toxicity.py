"""Toxicity scores from a small bidirectional gated recurrent network.

Texts are cut into overlapping windows of words.  Each word enters as a learned
vector of its own plus the mean of the vectors of its character n-grams, so
variants of a known word are recognised.  Two gated recurrent layers read the
window in both directions, attention weighs their states, and a text scores as
high as its worst window.

The network is trained with numpy in one task, on a bounded sample of labelled
texts, and only the network comes back to the driver.  Only
whole texts are labelled, so training picks the worst windows of each text by
the network's own judgement, again in every epoch.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.flat import chunks, ranges, span_hashes, text_buffer, window_hashes, word_spans
from tillsight.llm.ngram_join import _BREAKS

WINDOW, STRIDE = 24, 16
# Labelled texts of each kind that the network is trained on.
TRAIN_ROWS = 2000
_GRAM = 5  # bytes
_WIDTH, _HIDDEN = 6, 8
# Training goes on for at least so many epochs and steps.
_TOGETHER = 2048  # windows read at a time
_EPOCHS, _STEPS, _BATCH, _RATE = 4, 160, 128, 0.01
# A word or n-gram has a vector if it occurs in so many training texts.
_LEAST_TEXTS = 3


@dataclass
class _Batch:
    """The distinct words of some texts, and where they stand."""

    words: np.ndarray  # hash of each distinct word
    grams: np.ndarray  # hashes of their n-grams, a word's grams in a row
    gram_word: np.ndarray
    place: np.ndarray  # the distinct word at each place
    first: np.ndarray  # first place of each text, and the end


def _read(texts: pa.Array) -> _Batch:
    data, offsets = text_buffer(pc.utf8_lower(texts))
    starts, ends, first = word_spans(data, offsets, _BREAKS)
    place, words = pd.factorize(span_hashes(data, starts, ends))
    example = np.zeros(len(words), np.int64)
    example[place[::-1]] = np.arange(len(place) - 1, -1, -1)
    starts, sizes = starts[example], ends[example] - starts[example]
    # Words between marks, so that beginnings and ends have n-grams of their own.
    marked = np.full(int((sizes + 2).sum()), 32, np.uint8)
    heads = np.cumsum(sizes + 2) - sizes - 2
    marked[ranges(heads + 1, sizes)] = data[ranges(starts, sizes)]
    single = span_hashes(marked, np.arange(len(marked)), np.arange(1, len(marked) + 1))
    count = np.maximum(sizes + 3 - _GRAM, 0)
    return _Batch(words, window_hashes(single, _GRAM)[ranges(heads, count)], np.repeat(np.arange(len(words)), count), place, first)


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and text of every window; a text of few words is one window."""
    sizes = np.diff(first)
    count = np.where(sizes > 0, 1 + np.maximum(-(-(sizes - WINDOW) // STRIDE), 0), 0)
    text = np.repeat(np.arange(len(sizes)), count)
    return first[text] + ranges(np.zeros(len(count), np.int64), count) * STRIDE, text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _squash(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|), which bends like tanh and takes a fraction of the time."""
    return x / (1 + np.abs(x))


def _slope(y: np.ndarray) -> np.ndarray:
    """The derivative of :func:`_squash` where it has the value y."""
    return (1 - np.abs(y)) ** 2


class Network:
    """Known words and n-grams, and the weights.  Entry 0 of the tables stands for unknown ones."""

    def __init__(self, words: np.ndarray, grams: np.ndarray, word_signs: np.ndarray, gram_signs: np.ndarray):
        rng = np.random.default_rng(4)
        small = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.words, self.grams = words, grams
        # One component begins as the log odds of toxic texts among those with the word.
        tables = [rng.normal(0, 0.05, (len(x) + 1, _WIDTH)).astype(np.float32) for x in (words, grams)]
        tables[0][1:, 0], tables[1][1:, 0] = word_signs, gram_signs
        for t in tables:
            t[0] = 0
        self.weights = {"word": tables[0], "gram": tables[1], "v": small(2 * _HIDDEN), "out": small(2 * _HIDDEN), "bias": np.zeros(1, np.float32)}
        for way in "fb":
            self.weights |= {f"w{way}": small(2 * _WIDTH, 3 * _HIDDEN), f"u{way}": small(_HIDDEN, 3 * _HIDDEN), f"b{way}": np.zeros(3 * _HIDDEN, np.float32)}
        self.scale, self.shift = 1.0, 0.0

    def entries(self, batch: _Batch) -> tuple[np.ndarray, np.ndarray]:
        """Table entries of the batch's words and n-grams."""

        def find(known, asked):
            at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
            return np.where(known[at] == asked, at + 1, 0) if len(known) else np.zeros(len(asked), np.int64)

        return find(self.words, batch.words), find(self.grams, batch.grams)

    def inputs(self, batch: _Batch, entries) -> np.ndarray:
        """The vector of each distinct word, and zeros for places outside a text at the end."""
        word, gram = entries
        known = gram > 0
        total = np.zeros((len(word), _WIDTH), np.float32)
        count = np.bincount(batch.gram_word[known], minlength=len(word))
        for k in range(_WIDTH):
            total[:, k] = np.bincount(batch.gram_word[known], weights=self.weights["gram"][gram[known], k], minlength=len(word))
        x = np.concatenate([self.weights["word"][word], total / np.maximum(count, 1)[:, None]], axis=1)
        return np.append(x, np.zeros((1, 2 * _WIDTH), np.float32), axis=0)

    def project(self, x: np.ndarray) -> dict[str, np.ndarray]:
        """What each input adds to the gates, in both directions."""
        return {way: x @ self.weights[f"w{way}"] + self.weights[f"b{way}"] for way in "fb"}

    def forward(self, projected: dict[str, np.ndarray], at: np.ndarray, keep: bool = False):
        """Logits of windows; ``at`` (step, window) names the input of each place."""
        p, steps, n = self.weights, len(at), at.shape[1]
        states, trace = np.empty((steps, n, 2 * _HIDDEN), np.float32), {}
        for way, side in (("f", slice(0, _HIDDEN)), ("b", slice(_HIDDEN, None))):
            h = np.zeros((n, _HIDDEN), np.float32)
            for t in range(steps) if way == "f" else range(steps - 1, -1, -1):
                a, b = projected[way].take(at[t], axis=0), h @ p[f"u{way}"]
                gates = 0.5 + 0.5 * _squash(a[:, : 2 * _HIDDEN] + b[:, : 2 * _HIDDEN])
                z, r = gates[:, :_HIDDEN], gates[:, _HIDDEN:]
                new = _squash(a[:, 2 * _HIDDEN :] + r * b[:, 2 * _HIDDEN :])
                if keep:
                    trace[way, t] = h, z, r, new, b[:, 2 * _HIDDEN :]
                h = new + z * (h - new)
                states[t, :, side] = h
        weight = np.exp(np.clip(states @ p["v"], -30, 30))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnk->nk", weight, states)
        logits = pooled @ p["out"] + p["bias"]
        return (logits, states, weight, pooled, trace) if keep else logits

    def gradients(self, batch: _Batch, entries, at: np.ndarray, wrong) -> dict[str, np.ndarray]:
        """Gradients of a loss, given ``wrong``: its derivative by the logits, from the logits."""
        p, x = self.weights, self.inputs(batch, entries)
        logits, states, weight, pooled, trace = self.forward(self.project(x), at, keep=True)
        d = wrong(logits).astype(np.float32)
        g = {"out": pooled.T @ d, "bias": d.sum(keepdims=True)}
        d_pooled = d[:, None] * p["out"]
        inner = (states * d_pooled).sum(axis=2)
        d_focus = weight * (inner - (weight * inner).sum(axis=0))
        g["v"] = np.einsum("tn,tnk->k", d_focus, states)
        d_states = weight[:, :, None] * d_pooled + d_focus[:, :, None] * p["v"]
        d_x = np.zeros_like(x)
        for way, side in (("f", slice(0, _HIDDEN)), ("b", slice(_HIDDEN, None))):
            w, u = p[f"w{way}"], p[f"u{way}"]
            g[f"u{way}"], d_projected = np.zeros_like(u), np.zeros((len(x), 3 * _HIDDEN), np.float32)
            d_h = np.zeros((at.shape[1], _HIDDEN), np.float32)
            for t in range(len(at) - 1, -1, -1) if way == "f" else range(len(at)):
                h, z, r, new, part = trace[way, t]
                d_h += d_states[t, :, side]
                d_new = d_h * (1 - z) * _slope(new)
                d_z, d_r = d_h * (h - new) * 0.5 * _slope(2 * z - 1), d_new * part * 0.5 * _slope(2 * r - 1)
                d_u = np.concatenate([d_z, d_r, d_new * r], axis=1)
                g[f"u{way}"] += h.T @ d_u
                np.add.at(d_projected, at[t], np.concatenate([d_z, d_r, d_new], axis=1))
                d_h = d_h * z + d_u @ u.T
            g[f"w{way}"], g[f"b{way}"] = x.T @ d_projected, d_projected.sum(axis=0)
            d_x += d_projected @ w.T
        word, gram = entries
        g["word"], g["gram"] = np.zeros_like(p["word"]), np.zeros_like(p["gram"])
        np.add.at(g["word"], word, d_x[:-1, :_WIDTH])
        known = gram > 0
        count = np.maximum(np.bincount(batch.gram_word[known], minlength=len(word)), 1)
        np.add.at(g["gram"], gram[known], (d_x[:-1, _WIDTH:] / count[:, None])[batch.gram_word[known]])
        g["word"][0] = g["gram"][0] = 0
        return g

    def places(self, batch: _Batch, starts: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """The input of each step of each window; past a text's end, the one of zeros."""
        at = starts + np.arange(WINDOW)[:, None]
        inside = at < batch.first[texts + 1]
        return np.where(inside, batch.place[np.minimum(at, len(batch.place) - 1)], len(batch.words))

    def window_logits(self, batch: _Batch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First place, text and logit of every window."""
        starts, texts = _windows(batch.first)
        projected = self.project(self.inputs(batch, self.entries(batch)))
        parts = [self.forward(projected, self.places(batch, starts[a : a + _TOGETHER], texts[a : a + _TOGETHER])) for a in range(0, len(starts), _TOGETHER)]
        return starts, texts, np.concatenate(parts) if parts else np.zeros(0, np.float32)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The toxicity of each text, from 0 to 1."""
        batch = _read(texts)
        _, text, logits = self.window_logits(batch)
        worst = np.full(len(texts), -20.0)
        np.maximum.at(worst, text, logits)
        return _sigmoid(self.scale * worst + self.shift)


def _log_odds(names: np.ndarray, codes, first: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes (``names``) found in enough texts, sorted, and the log odds that their texts are toxic.

    ``codes`` gives, for places of words, the numbers of the hashes there and how many each place has.
    """
    bad, total = np.zeros(len(names)), np.zeros(len(names))
    for a in range(0, len(toxic), 100):
        texts = np.arange(a, min(a + 100, len(toxic)))
        code, count = codes(slice(first[a], first[texts[-1] + 1]))
        text = np.repeat(np.repeat(texts - a, np.diff(first[a : texts[-1] + 2])), count)
        once = np.unique(code * 100 + text)  # each hash counts once in a text
        total += np.bincount(once // 100, minlength=len(names))
        bad += np.bincount(once // 100, weights=toxic[once % 100 + a], minlength=len(names))
    kept = np.flatnonzero(total >= _LEAST_TEXTS)
    kept = kept[np.argsort(names[kept])]
    bad, total, floor = bad[kept], total[kept], 2 / max(len(toxic), 1)
    odds = np.log((bad / max(toxic.sum(), 1) + floor) / ((total - bad) / max((~toxic).sum(), 1) + floor))
    # Odds from few texts are mostly chance, so they count for less.
    return names[kept], (odds * total / (total + 5)).astype(np.float32)


def train(texts: pa.Array, toxic: np.ndarray, share: float) -> Network:
    """Trains a network on labelled texts; ``share`` is that of toxic texts among all."""
    batch = _read(texts)
    words, word_signs = _log_odds(batch.words, lambda part: (batch.place[part], 1), batch.first, toxic)
    per_word = np.bincount(batch.gram_word, minlength=len(batch.words))
    heads = np.cumsum(per_word) - per_word
    gram, names = pd.factorize(batch.grams)

    def gram_codes(part):
        word = batch.place[part]
        return gram[ranges(heads[word], per_word[word])], per_word[word]

    grams, gram_signs = _log_odds(names, gram_codes, batch.first, toxic)
    net = Network(words, grams, word_signs, gram_signs)
    entries = net.entries(batch)
    starts, owner = _windows(batch.first)
    # At first, the worst window is the one with the word of the highest log odds.
    signs = np.append(net.weights["word"][entries[0], 0] + net.inputs(batch, entries)[:-1, _WIDTH], 0)
    logits = np.concatenate([signs[net.places(batch, starts[a : a + _TOGETHER], owner[a : a + _TOGETHER])].max(axis=0) for a in range(0, len(starts), _TOGETHER)] or [np.zeros(0)])
    rng = np.random.default_rng(5)
    moments, step = {k: [np.zeros_like(w), np.zeros_like(w)] for k, w in net.weights.items()}, 0
    epoch = 0
    while epoch < _EPOCHS or step < _STEPS:
        epoch += 1
        order = np.lexsort((-logits, owner))
        rank = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
        # Of toxic texts the worst window, of others the two worst and one more.
        chosen = order[(rank == 0) | ~toxic[owner[order]] & ((rank < 2) | (rank == rng.integers(2, 12)))]
        rng.shuffle(chosen)
        for a in range(0, len(chosen), _BATCH):
            part = chosen[a : a + _BATCH]
            at, step = net.places(batch, starts[part], owner[part]), step + 1
            # Only the words of these windows.
            used, local = np.unique(at, return_inverse=True)
            real = used[used < len(batch.words)]
            own = ranges(heads[real], per_word[real])
            small = _Batch(batch.words[real], batch.grams[own], np.repeat(np.arange(len(real)), per_word[real]), real, real)
            mark = toxic[owner[part]]
            gradients = net.gradients(small, (entries[0][real], entries[1][own]), local.reshape(at.shape), lambda x: (_sigmoid(x) - mark) / len(mark))
            for name, g in gradients.items():
                m, v = moments[name]
                m += 0.1 * (g - m)
                v += 0.01 * (g**2 - v)
                net.weights[name] -= _RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
        logits = net.window_logits(batch)[2]
    # Turn the worst window's logit into a probability, with toxic texts at their true share.
    worst = np.full(len(toxic), -20.0)
    np.maximum.at(worst, owner, logits)
    weight = np.where(toxic, share / max(toxic.mean(), 1e-9), (1 - share) / max(1 - toxic.mean(), 1e-9))
    for _ in range(300):
        wrong = weight * (_sigmoid(net.scale * worst + net.shift) - toxic)
        net.scale = min(max(net.scale - 0.02 * (wrong * worst).mean(), 0.2), 5.0)
        net.shift -= 0.2 * wrong.mean()
    return net


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic", rows: int = TRAIN_ROWS) -> Network | None:
    """Trains on at most ``rows`` labelled texts of each kind, the first by a hash of their keys.

    Without labels of both kinds there is nothing to learn, and the result is None.
    """
    known = labels.select(F.col(key), (F.col(label) == 1).alias("bad")).dropna().dropDuplicates([key])
    n_bad, n_good = known.agg(F.count_if("bad"), F.count_if(~F.col("bad"))).first()
    if not n_bad or not n_good:
        return None
    picked = [known.filter(F.col("bad") == bad).orderBy(F.xxhash64(key)).limit(rows) for bad in (True, False)]
    sample = docs.select(key, text).join(F.broadcast(picked[0].union(picked[1])), key).select(F.xxhash64(key).alias("place"), F.coalesce(text, F.lit("")).alias("text"), "bad")

    def run(rows: pa.Table) -> pa.Table:
        # In a fixed order, so that a repeated task trains the same network.
        rows = rows.sort_by([("place", "ascending"), ("text", "ascending")])
        toxic = rows.column("bad").to_numpy()
        mixed = toxic.any() and not toxic.all()
        network = train(rows.column("text").combine_chunks(), toxic, n_bad / (n_bad + n_good)) if mixed else None
        return pa.table({"network": pa.array([pickle.dumps(network)], pa.binary())})

    made = sample.groupBy().applyInArrow(run, "network binary").first()
    return pickle.loads(made["network"]) if made else None


def add_toxicity(docs: DataFrame, network: Network | None, text: str = "text", score: str = "toxicity") -> DataFrame:
    """Adds the toxicity of whole texts, from 0 to 1; texts without words, and all texts without a network, score low."""
    docs = docs.drop(score)
    schema = docs.select("*", F.lit(0.0).alias(score)).schema
    if network is None:
        return docs.withColumn(score, F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches):
        for batch in chunks(batches, text):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.scores(batch.column(text)).astype(np.float64))], names=schema.names)

    return docs.mapInArrow(run, schema)
