"""Toxicity of documents by a small recurrent network that reads all overlapping windows of their words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adshard.llm import words as W
from adshard.llm.labels import held_out, training_sample
from adshard.session import ship_package
from adshard.sources.tables import read_table

_WORD_SLOTS, _CHAR_SLOTS = 1 << 20, 1 << 16
_WINDOW, _STRIDE = 48, 24
_INPUTS = 3


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Vocabulary:
    """The distinct words of some texts and the character trigrams of each."""

    def __init__(self, w: W.Words):
        key, where, self.word = np.unique(w.hash, return_index=True, return_inverse=True)
        self.slot = (key % np.uint64(_WORD_SLOTS)).astype(np.int64)
        start, size = w.start[where], w.end[where] - w.start[where]
        self.first = np.concatenate([[0], np.cumsum(size)])
        at = np.arange(self.first[-1]) + np.repeat(start - self.first[:-1], size)
        middle = (w.data[at] | 0x20).astype(np.int64)  # one case for ASCII letters
        before, after = np.roll(middle, 1), np.roll(middle, -1)
        before[self.first[:-1]] = after[self.first[1:] - 1] = 0  # the ends of a word are marked
        self.trigram = (before * 7919 + middle * 263 + after) * 40503 % _CHAR_SLOTS


class Evidence:
    """How much more often each word and character trigram occurs in toxic documents (log-odds, shrunk if rare)."""

    def __init__(self, texts: list[tuple[np.ndarray, np.ndarray]], label: np.ndarray):
        def table(which: int, slots: int) -> np.ndarray:
            seen = np.zeros((2, slots))
            for text, y in zip(texts, label):
                seen[y][text[which]] += 1
            total = np.bincount(label, minlength=2)[:, None] + 1
            odds = np.log((seen[1] + 0.5) / total[1]) - np.log((seen[0] + 0.5) / total[0])
            count = seen.sum(axis=0)
            return (odds * count / (count + 3)).astype(np.float32)

        self.word, self.char = table(0, _WORD_SLOTS), table(1, _CHAR_SLOTS)

    def inputs(self, v: Vocabulary) -> np.ndarray:
        """The network's inputs for each distinct word, and for the padding after a text's end."""
        x = np.zeros((len(v.slot) + 1, _INPUTS), np.float32)
        if len(v.slot):
            chars = self.char[v.trigram]
            x[:-1, 0] = self.word[v.slot]
            x[:-1, 1] = np.add.reduceat(chars, v.first[:-1]) / np.diff(v.first)
            x[:-1, 2] = np.maximum.reduceat(chars, v.first[:-1])
        return x


def windows(w: W.Words, v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The distinct-word numbers of all overlapping windows, and where each text's windows begin."""
    counts = w.counts()
    number = np.maximum(1, -(-(counts - _WINDOW) // _STRIDE) + 1)
    first = np.concatenate([[0], np.cumsum(number)])
    text = np.repeat(np.arange(len(counts)), number)
    begin = w.first[:-1][text] + (np.arange(len(text)) - first[text]) * _STRIDE
    at = begin[:, None] + np.arange(_WINDOW)
    inside = at < w.first[1:][text][:, None]
    word = np.append(v.word, len(v.slot))
    return word[np.where(inside, at, len(v.word))], first


class GatedNetwork:
    """Two gated recurrent layers, one for each reading direction, pooled by attention to one logit."""

    def __init__(self, hidden: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        shapes = {"inputs": (2, _INPUTS, 3 * hidden), "state": (2, hidden, 3 * hidden), "bias": (2, 3 * hidden),
                  "attention": (2, hidden), "output": (2, hidden), "level": (1,)}
        self.p = {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()}
        self.p["bias"][:] = self.p["level"][:] = 0

    def _step(self, gates: np.ndarray, h: np.ndarray, recurrent: np.ndarray):
        k = self.hidden
        both = _sigmoid(gates[:, :2 * k] + recurrent[:, :2 * k])
        update, reset = both[:, :k], both[:, k:]
        new = np.tanh(gates[:, 2 * k:] + reset * recurrent[:, 2 * k:3 * k])
        return h + update * (new - h), update, reset, new

    def logits(self, table: np.ndarray, window: np.ndarray, block: int = 4096) -> np.ndarray:
        """One logit per window; ``table`` has the inputs of each distinct word."""
        out = np.empty(len(window), np.float32)
        gates = [table @ self.p["inputs"][d] + self.p["bias"][d] for d in (0, 1)]
        ends = [np.column_stack([self.p["state"][d], self.p["attention"][d], self.p["output"][d]]) for d in (0, 1)]
        for low in range(0, len(window), block):
            own = np.ascontiguousarray(window[low:low + block].T)
            marks = np.zeros((2, _WINDOW, own.shape[1]), np.float32)
            for d, order in ((0, range(_WINDOW)), (1, range(_WINDOW - 1, -1, -1))):
                h = np.zeros((own.shape[1], self.hidden), np.float32)
                recurrent = h @ ends[d]
                for t in order:
                    h = self._step(gates[d][own[t]], h, recurrent)[0]
                    recurrent = h @ ends[d]
                    marks[0, t] += recurrent[:, -2]
                    marks[1, t] += recurrent[:, -1]
            weight = np.exp(marks[0] - marks[0].max(axis=0))
            out[low:low + block] = (weight * marks[1]).sum(axis=0) / weight.sum(axis=0) + self.p["level"][0]
        return out

    def gradients(self, x: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean logistic loss on windows ``x`` (window, word, input)."""
        n, steps, k = len(x), x.shape[1], self.hidden
        p, states, past = self.p, np.zeros((2, steps, n, self.hidden), np.float32), {}
        for d in (0, 1):
            h = np.zeros((n, k), np.float32)
            for t in range(steps) if d == 0 else range(steps - 1, -1, -1):
                recurrent = h @ p["state"][d]
                after, *parts = self._step(x[:, t] @ p["inputs"][d] + p["bias"][d], h, recurrent)
                past[d, t] = (h, recurrent, *parts)
                states[d, t] = h = after
        mark = np.einsum("dtnk,dk->tn", states, p["attention"])
        weight = np.exp(mark - mark.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,dtnk->ndk", weight, states)
        error = (_sigmoid(np.einsum("ndk,dk->n", pooled, p["output"]) + p["level"][0]) - label) / n
        g = {name: np.zeros_like(v) for name, v in p.items()}
        g["level"][0] = error.sum()
        g["output"] = np.einsum("n,ndk->dk", error, pooled)
        value = np.einsum("dtnk,dk->tn", states, p["output"]) * error
        pull = weight * (value - (weight * value).sum(axis=0))
        g["attention"] = np.einsum("tn,dtnk->dk", pull, states)
        outer = np.einsum("tn,dk->dtnk", weight * error, p["output"]) + np.einsum("tn,dk->dtnk", pull, p["attention"])
        for d in (0, 1):
            back = np.zeros((n, k), np.float32)
            for t in range(steps - 1, -1, -1) if d == 0 else range(steps):
                h, recurrent, update, reset, new = past[d, t]
                back = back + outer[d, t]
                d_new = back * update * (1 - new * new)
                d_update = back * (new - h) * update * (1 - update)
                d_reset = d_new * recurrent[:, 2 * k:] * reset * (1 - reset)
                gate = np.concatenate([d_update, d_reset, d_new], axis=1)
                into = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
                g["inputs"][d] += x[:, t].T @ gate
                g["bias"][d] += gate.sum(axis=0)
                g["state"][d] += h.T @ into
                back = back * (1 - update) + into @ p["state"][d].T
        return g


def train(sample: DataFrame, epochs: int = 12, batch: int = 128, folds: int = 4, windows_kept: int = 4,
          rate: float = 0.02) -> tuple[Evidence, GatedNetwork]:
    """Fit on the rows of ``training_sample``.

    A document counts as its most toxic window, chosen anew in each epoch among those
    with the strongest evidence. The evidence that a document is trained on comes from
    the other folds, so the network learns how far to trust it.
    """
    rows = sample.select("doc_id", "label", "text").toArrow().sort_by("doc_id")
    label = rows.column("label").to_numpy().astype(np.int64)
    network = GatedNetwork()
    texts, parts = [], []
    for text in rows.column("text").to_pylist():
        w = W.words(pa.array([text], pa.string()))
        v = Vocabulary(w)
        texts.append((np.unique(v.slot), np.unique(v.trigram)))
        parts.append((v, windows(w, v)[0]))
    evidence = Evidence(texts, label)
    if len(set(label.tolist())) < 2:
        return evidence, network
    fold = np.arange(len(label)) % folds
    x = np.zeros((len(label), windows_kept, _WINDOW, _INPUTS), np.float32)
    for f in range(folds):
        other = np.flatnonzero(fold != f)
        known = Evidence([texts[i] for i in other], label[other])
        for i in np.flatnonzero(fold == f):
            inputs = known.inputs(parts[i][0])[parts[i][1]]
            best = np.argsort(-inputs[:, :, 0].max(axis=1), kind="stable")[:windows_kept]
            x[i, :len(best)] = inputs[best]
            x[i, len(best):] = inputs[best[0]]
    rng = np.random.default_rng(13)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.p.items()}
    step = 0
    for _ in range(max(epochs, 250 // -(-len(label) // batch))):
        flat = x.reshape(-1, _INPUTS)
        number = np.arange(len(flat)).reshape(-1, _WINDOW)
        worst = network.logits(flat, number).reshape(-1, windows_kept).argmax(axis=1)
        chosen = x[np.arange(len(x)), worst]
        order = rng.permutation(len(label))
        for low in range(0, len(order), batch):
            own = order[low:low + batch]
            step += 1
            for name, g in network.gradients(chosen[own], label[own].astype(np.float32)).items():
                m, v = moments[name]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                network.p[name] -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
    return evidence, network


def score_toxicity(docs: DataFrame, labels: DataFrame, max_training_rows: int = 3000) -> DataFrame:
    """The chance that each document is toxic: that of its most toxic window, over its whole text.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); other
    columns are ignored. The network is fitted on at most ``max_training_rows`` labelled
    documents, none of them held out. Every input row gives one row with ``doc_id``,
    ``held_out``, ``score`` and ``predicted`` (1 from 0.5 on). A null text counts as empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(train(training_sample(docs, labels, "toxic", max_training_rows)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        evidence, network = shared.value
        for batch in W.slices(batches):
            w = W.words(batch.column("text"))
            v = Vocabulary(w)
            window, first = windows(w, v)
            logit = np.maximum.reduceat(network.logits(evidence.inputs(v), window), first[:-1])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_sigmoid(logit.astype(np.float64)))],
                                             names=["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of all documents."""
    return score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
