"""Toxicity scores from a bidirectional gated recurrent network with attention pooling."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import materialize, slices
from tidewater.sources.tables import load

# Labelled texts that the model learns from, at most about this many of each label.
TRAINING_ROWS = 1_200
# One document in this many is held out from learning.
FOLDS = 5

# Words of a window, and words from the start of one to the next.
WINDOW = 48
STRIDE = 32

HIDDEN = 8
EPOCHS = 14
_INPUTS = 4
_GRAMS = range(4, 8)
_PRIOR = 2.0
_SMALLEST_WEIGHT = 0.5
_GRAMS_AT_ONCE = 10_000
_BATCH_WINDOWS = 4096
# Every task scores in a process of its own, which keeps the memory it once took.
# These are the words held, the windows run at once and the bytes of text split at once.
_MAX_WORDS = 100_000
_SCORED_WINDOWS = 1024
_SLICE_BYTES = 2_000_000
_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _grams(word: str) -> list[str]:
    """Character sequences of a word, with marks for its start and end."""
    marked = f"<{word}>"
    return [marked[i : i + n] for n in _GRAMS for i in range(len(marked) - n + 1)]


def _weights(toxic: Counter, clean: Counter) -> dict[str, float]:
    """How much more often each key occurs in toxic texts, as smoothed log odds; near zero is left out."""
    share = min(max(toxic.total() / max(1, toxic.total() + clean.total()), 1e-6), 1 - 1e-6)
    base = np.log(share / (1 - share))
    weights = {}
    for key in toxic.keys() | clean.keys():
        weight = np.log((toxic[key] + _PRIOR * share) / (clean[key] + _PRIOR * (1 - share))) - base
        if abs(weight) >= _SMALLEST_WEIGHT:
            weights[key] = float(weight)
    return weights


class WordInputs:
    """Word and character inputs of the network, made once for each distinct word."""

    def __init__(self, word_weights: dict[str, float], gram_weights: dict[str, float]):
        self.word_weights, self.gram_weights = word_weights, gram_weights

    @classmethod
    def learn(cls, texts: list[list[str]], labels: np.ndarray) -> WordInputs:
        words = Counter(), Counter()
        for text, label in zip(texts, labels, strict=True):
            words[int(label)].update(set(text))
        grams = Counter(), Counter()
        for counts, into in zip(words, grams, strict=True):
            for word, n in counts.items():
                for gram in set(_grams(word)):
                    into[gram] += n
        return cls(_weights(words[1], words[0]), _weights(grams[1], grams[0]))

    def __call__(self, word: str) -> tuple[float, float, float, float]:
        marked, weight, found, total = f"<{word}>", self.gram_weights.get, [], 0
        for n in _GRAMS:
            count = max(len(marked) - n + 1, 0)
            total += count
            for at in range(0, count, _GRAMS_AT_ONCE):
                found += filter(None, map(weight, [marked[i : i + n] for i in range(at, min(count, at + _GRAMS_AT_ONCE))]))
        if len(found) < max(total, 1):
            found.append(0.0)  # for all without a weight
        return self.word_weights.get(word, 0.0) / 2, max(found) / 2, min(found) / 2, sum(found) / max(total, 1) / 2


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """Two gated recurrent layers, one per direction, pooled by attention into one logit."""

    def __init__(self, seed: int = 1):
        random = np.random.default_rng(seed)
        self.p = {}
        for way in ("f", "b"):
            self.p[f"W{way}"] = random.normal(0, 0.5, (_INPUTS, 3 * HIDDEN))
            self.p[f"U{way}"] = random.normal(0, 0.3, (HIDDEN, 3 * HIDDEN))
            self.p[f"c{way}"] = np.zeros(3 * HIDDEN)
        self.p["a"] = random.normal(0, 0.3, 2 * HIDDEN)
        self.p["w"] = random.normal(0, 0.3, 2 * HIDDEN)
        self.p["c"] = np.zeros(1)
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _run(self, x: np.ndarray, here: np.ndarray, way: str, trace: list | None) -> np.ndarray:
        """States of one direction; ``x`` and ``here`` have time first."""
        h = np.zeros((x.shape[1], HIDDEN), np.float32)
        states = np.empty((*x.shape[:2], HIDDEN), np.float32)
        gates = x @ self.p[f"W{way}"] + self.p[f"c{way}"]
        whole = bool(here.all())
        for t in range(len(x)) if way == "f" else reversed(range(len(x))):
            back = h @ self.p[f"U{way}"]
            zr = _sigmoid(gates[t, :, : 2 * HIDDEN] + back[:, : 2 * HIDDEN])
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            n = np.tanh(gates[t, :, 2 * HIDDEN :] + r * back[:, 2 * HIDDEN :])
            if trace is not None:
                trace.append((t, h, z, r, n, back[:, 2 * HIDDEN :]))
            new = n + z * (h - n)
            h = new if whole else np.where(here[t][:, None], new, h)
            states[t] = h
        return states

    def _pool(self, states: np.ndarray, here: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scores = np.where(here, states @ self.p["a"], -1e9)
        share = np.exp(scores - scores.max(axis=0))
        share /= share.sum(axis=0)
        return share, np.einsum("tn,tnh->nh", share, states)

    def logits(self, x: np.ndarray, here: np.ndarray) -> np.ndarray:
        states = np.concatenate([self._run(x, here, way, None) for way in ("f", "b")], axis=2)
        return self._pool(states, here)[1] @ self.p["w"] + self.p["c"]

    def gradients(self, x: np.ndarray, here: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted cross entropy."""
        traces: dict[str, list] = {"f": [], "b": []}
        states = np.concatenate([self._run(x, here, way, traces[way]) for way in ("f", "b")], axis=2)
        share, pooled = self._pool(states, here)
        error = (_sigmoid(pooled @ self.p["w"] + self.p["c"]) - labels) * weights / weights.sum()
        grads = {"w": pooled.T @ error, "c": error.sum(keepdims=True)}
        to_pooled = error[:, None] * self.p["w"]
        to_share = np.einsum("tnh,nh->tn", states, to_pooled)
        to_scores = share * (to_share - (share * to_share).sum(axis=0))
        grads["a"] = np.einsum("tn,tnh->h", to_scores, states)
        to_states = share[:, :, None] * to_pooled + to_scores[:, :, None] * self.p["a"]
        for way, part in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
            U = self.p[f"U{way}"]
            dW, dU, dc = np.zeros_like(self.p[f"W{way}"]), np.zeros_like(U), np.zeros_like(self.p[f"c{way}"])
            carry = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t, h, z, r, n, back in reversed(traces[way]):
                step = to_states[t][:, part] + carry
                new = np.where(here[t][:, None], step, 0)
                dn = new * (1 - z) * (1 - n * n)
                dz = new * (h - n) * z * (1 - z)
                dr = dn * back * r * (1 - r)
                into = np.concatenate([dz, dr, dn], axis=1)
                through = np.concatenate([dz, dr, dn * r], axis=1)
                dW += x[t].T @ into
                dc += into.sum(axis=0)
                dU += h.T @ through
                carry = (step - new) + new * z + through @ U.T
            grads |= {f"W{way}": dW, f"U{way}": dU, f"c{way}": dc}
        return grads


def _windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over texts laid end to end: their starts, ends, and the first of each text.

    The last window of a text ends with it, so only short texts leave room.
    """
    ends = np.cumsum(lengths)
    counts = np.maximum(1, -(-(lengths - WINDOW) // STRIDE) + 1)
    first = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(lengths)), counts)
    offset = (np.arange(len(owner)) - first[owner]) * STRIDE
    offset = np.minimum(offset, np.maximum(0, lengths[owner] - WINDOW))
    return (ends - lengths)[owner] + offset, ends[owner], first


def _gather(inputs: np.ndarray, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.arange(WINDOW)[:, None] + starts
    here = at < ends
    return inputs[ids[np.minimum(at, len(ids) - 1)]], here


@dataclass
class ToxicityModel:
    """A trained network with the inputs of every word seen so far."""

    inputs: WordInputs
    network: Network

    def __post_init__(self) -> None:
        self._ids: dict[str, int] = {}
        self._rows = np.zeros((0, _INPUTS), np.float32)

    def __getstate__(self) -> dict:
        return {"inputs": self.inputs, "network": self.network}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def forget(self) -> None:
        """Give back the memory of the words seen so far."""
        self.__post_init__()

    def _look_up(self, texts: list[list[str]]) -> np.ndarray:
        if len(self._ids) > _MAX_WORDS:
            self.forget()
        new = list(set().union(*texts) - self._ids.keys())
        if new:
            self._ids.update(zip(new, range(len(self._ids), len(self._ids) + len(new)), strict=True))
            self._rows = np.concatenate([self._rows, np.array([self.inputs(w) for w in new], np.float32)])
        return np.fromiter(map(self._ids.__getitem__, chain.from_iterable(texts)), np.int64, sum(map(len, texts)))

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Per text the score of its most toxic window, from 0 to 1; texts without words score 0."""
        split = [words_of(t) for t in texts]
        filled = np.array([bool(s) for s in split], bool)
        scores = np.zeros(len(texts))
        split = [s for s in split if s]
        if split:
            ids = self._look_up(split)
            starts, ends, first = _windows(np.array([len(s) for s in split]))
            logits = np.empty(len(starts), np.float32)
            order = np.argsort(ends - starts < WINDOW, kind="stable")  # windows with room run apart from full ones
            for i in range(0, len(order), _SCORED_WINDOWS):
                some = order[i : i + _SCORED_WINDOWS]
                logits[some] = self.network.logits(*_gather(self._rows, ids, starts[some], ends[some]))
            scores[filled] = _sigmoid(np.maximum.reduceat(logits, first).astype(np.float64))
        return scores


def _logits(network: Network, x: np.ndarray, here: np.ndarray) -> np.ndarray:
    cuts = range(0, x.shape[1], _BATCH_WINDOWS)
    return np.concatenate([network.logits(x[:, i : i + _BATCH_WINDOWS], here[:, i : i + _BATCH_WINDOWS]) for i in cuts])


def train(texts: list[str | None], labels: list[int], toxic_share: float | None = None, seed: int = 1) -> ToxicityModel | None:
    """Learn from labelled texts; None unless both labels occur.

    Word weights for one half of the texts come from the other half, so the
    network learns how far to trust weights of unseen texts.  A label belongs to
    a whole text, so training uses the window that scores highest: at first by
    its strongest word weights, later by the network itself.  ``toxic_share`` is
    the share of toxic texts to expect where it differs from that of ``labels``.
    """
    split = [words_of(t) for t in texts]
    kept = [i for i, s in enumerate(split) if s]
    split, y = [split[i] for i in kept], np.array([labels[i] for i in kept], np.float32)
    if not 0 < y.sum() < len(y):
        return None
    half = np.zeros(len(y), int)
    for label in (0, 1):
        half[y == label] = np.arange((y == label).sum()) % 2
    parts = []
    for side in (0, 1):
        other = WordInputs.learn([split[i] for i in np.flatnonzero(half != side)], y[half != side])
        own = np.flatnonzero(half == side)
        if not len(own):
            continue
        helper = ToxicityModel(other, Network(seed))
        ids = helper._look_up([split[i] for i in own])
        starts, ends, first = _windows(np.array([len(split[i]) for i in own]))
        x, here = _gather(helper._rows, ids, starts, ends)
        parts.append((x, here, np.diff(np.append(first, len(starts))), y[own]))
    inputs = WordInputs.learn(split, y)
    x, here = (np.concatenate([p[k] for p in parts], axis=1) for k in (0, 1))
    counts, y = (np.concatenate([p[k] for p in parts]) for k in (2, 3))
    first = np.cumsum(counts) - counts

    random, network = np.random.default_rng(seed), Network(seed)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.p.items()}
    step = 0
    for epoch in range(EPOCHS):
        if epoch in (0, 6, 10):
            rank = _logits(network, x, here) if epoch else (np.where(here[..., None], x[..., :2], 0) ** 3).sum(axis=(0, 2))
        chosen = np.array([a + int(np.argmax(rank[a : a + n])) for a, n in zip(first, counts, strict=True)])
        size = max(16, min(64, len(y) // 16))
        for _ in range(max(1, 30 * size // len(y))):
            order = random.permutation(len(y))
            for i in range(0, len(order), size):
                some = order[i : i + size]
                grads = network.gradients(x[:, chosen[some]], here[:, chosen[some]], y[some], np.ones(len(some), np.float32))
                step += 1
                for k, g in grads.items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    network.p[k] -= (0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    if toxic_share:
        network.p["c"] += np.float32(np.log(toxic_share / (1 - toxic_share)) - np.log(y.mean() / (1 - y.mean())))
    return ToxicityModel(inputs, network)


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False))


def fit(documents: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Train on labelled documents that are not held out, ``TRAINING_ROWS`` of each label at most."""
    known = labels.where(F.col("toxic").isin(0, 1) & ~_held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = materialize(known, "known-labels")
    counts = dict(known.groupBy("toxic").count().collect())  # two rows
    if len(counts) < 2:
        return None
    order = F.xxhash64("doc_id")
    some = [known.where(F.col("toxic") == label).orderBy(order, "doc_id").limit(TRAINING_ROWS) for label in (0, 1)]
    chosen = F.broadcast(some[0].union(some[1]))  # at most twice TRAINING_ROWS ids
    rows = documents.select("doc_id", "text").join(chosen, "doc_id").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text or ""))
    return train([r.text for r in rows], [r.toxic for r in rows], counts[1] / (counts[0] + counts[1]))


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score each whole text of ``documents`` for toxicity, as ``labels.toxic`` marks it.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``toxic``; other columns are ignored.  Returns ``doc_id``, ``held_out``
    (whether the row is kept from learning, one in five by a checksum of its
    id), ``score`` from 0 to 1, and ``predicted``, 1 from a score of 0.5.

    The network reads overlapping windows over the whole text, and the highest
    window counts.  Null texts and texts without words score 0, as do all texts
    if the labels do not hold both kinds.  Repeated rows are each scored.
    """
    model = documents.sparkSession.sparkContext.broadcast(fit(documents, labels))  # bounded by the training rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            scores = model.value.scores(batch.column("text").to_pylist()) if model.value else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])
        if model.value:
            model.value.forget()

    scored = documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def remove_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose text is not toxic, with their columns."""
    model = documents.sparkSession.sparkContext.broadcast(fit(documents, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            clean = model.value.scores(batch.column("text").to_pylist()) < 0.5 if model.value else np.ones(batch.num_rows, bool)
            yield batch.filter(pa.array(clean))
        if model.value:
            model.value.forget()

    return documents.mapInArrow(run, documents.schema)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learned from ``labels``."""
    return score_toxicity(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))
