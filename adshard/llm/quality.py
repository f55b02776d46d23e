"""Document quality by a factorisation machine on words, text structure and size."""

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

_WORD_SLOTS = 1 << 16
_BINS = 16


def _share(hit: np.ndarray, first: np.ndarray, of: np.ndarray) -> np.ndarray:
    """The number of hits in each text divided by ``of``."""
    sums = np.concatenate([[0], np.cumsum(hit)])
    return np.diff(sums[first]) / np.maximum(of, 1)


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word slots with their weights, where each text's begin, and a row of structure statistics per text."""
    w = W.words(column)
    counts = w.counts()
    text = np.repeat(np.arange(len(counts)), counts)
    pair, times = np.unique(text << 16 | (w.hash % np.uint64(_WORD_SLOTS)).astype(np.int64), return_counts=True)
    first = np.searchsorted(pair >> 16, np.arange(len(counts) + 1))
    weight = np.log1p(times).astype(np.float32)
    norm = np.sqrt(W.per_text(np.add, weight * weight, first))
    weight /= np.repeat(np.maximum(norm, 1e-6), np.diff(first))

    data, at = w.data, w.text_start
    size = np.diff(at)
    upper = (data >= ord("A")) & (data <= ord("Z"))
    lower = (data >= ord("a")) & (data <= ord("z"))
    digit = (data >= ord("0")) & (data <= ord("9"))
    space = data <= ord(" ")
    mark = ~(upper | lower | digit | space) & (data < 0x80)
    stop = (data == ord(".")) | (data == ord(","))
    letters = np.diff(np.concatenate([[0], np.cumsum(upper | lower)])[at])
    again = np.zeros(len(w.hash), bool)
    again[1:] = w.hash[1:] == w.hash[:-1]
    statistics = np.stack([
        np.log1p(size), np.log1p(counts), _share(w.end - w.start, w.first, counts),
        _share(upper, at, letters), _share(digit, at, size), _share(mark & ~stop, at, size), _share(stop, at, size),
        _share(data == ord("\n"), at, size), np.diff(first) / np.maximum(counts, 1), _share(again, w.first, counts),
        W.per_text(np.maximum, times, first) / np.maximum(counts, 1),
    ], axis=1)
    return pair & (_WORD_SLOTS - 1), weight, first, statistics


class FactorizationMachine:
    """A linear model with low-rank weights for every pair of features.

    The sum over pairs is half the squared sum minus the sum of squares of the
    features' factors, so scoring is linear in the number of features present.
    """

    def __init__(self, cuts: np.ndarray, rank: int = 8, seed: int = 3):
        self.cuts = cuts  # per statistic, the bounds of its bins
        size = _WORD_SLOTS + cuts.shape[0] * _BINS
        self.bias = np.zeros(1, np.float32)
        self.weight = np.zeros(size, np.float32)
        self.factor = np.random.default_rng(seed).normal(0, 0.02, (size, rank)).astype(np.float32)

    def rows(self, slots, weight, first, statistics):
        """The features of each text: its words, then the bin of each statistic."""
        n, k = statistics.shape
        bins = np.stack([np.searchsorted(self.cuts[i], statistics[:, i]) for i in range(k)], axis=1)
        bins += _WORD_SLOTS + np.arange(k) * _BINS
        index = np.insert(slots, np.repeat(first[1:], k), bins.ravel())
        value = np.insert(weight, np.repeat(first[1:], k), np.float32(0.5))
        return index, value, first + np.arange(n + 1) * k

    def scores(self, index, value, first):
        """Logits, and each text's summed factors."""
        scaled = self.factor[index] * value[:, None]
        total = np.add.reduceat(scaled, first[:-1], axis=0)
        squares = np.add.reduceat((scaled * scaled).sum(axis=1), first[:-1])
        linear = np.add.reduceat(self.weight[index] * value, first[:-1])
        return self.bias[0] + linear + 0.5 * ((total * total).sum(axis=1) - squares), total

    def fit(self, index, value, first, label, epochs: int = 12, batch: int = 128, rate: float = 0.01, decay: float = 2e-4):
        """Minimise the logistic loss by Adam on shuffled batches; small samples get more epochs."""
        epochs = max(epochs, 600 // -(-len(label) // batch))
        rng = np.random.default_rng(11)
        parameters = [self.bias, self.weight, self.factor]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(label))
            for low in range(0, len(order), batch):
                own = order[low:low + batch]
                size = first[own + 1] - first[own]
                starts = np.concatenate([[0], np.cumsum(size)])
                take = np.arange(starts[-1]) + np.repeat(first[own] - starts[:-1], size)
                i, x = index[take], value[take]
                logit, total = self.scores(i, x, starts)
                error = ((1 / (1 + np.exp(-logit)) - label[own]) / len(own)).astype(np.float32)
                per = np.repeat(error, size) * x
                slope = per[:, None] * (np.repeat(total, size, axis=0) - self.factor[i] * x[:, None])
                length = len(self.weight)
                gradients = [np.array([error.sum()], np.float32),
                             np.bincount(i, per, length) + decay * self.weight,
                             np.stack([np.bincount(i, s, length) for s in slope.T], axis=1) + decay * self.factor]
                step += 1
                for p, g, (m, v) in zip(parameters, gradients, moments):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)


def train(sample: DataFrame) -> FactorizationMachine:
    """Fit on the rows of ``training_sample``; the executors work out the features."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            slots, weight, first, statistics = features(batch.column("text"))
            ends = pa.array(first.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.ListArray.from_arrays(ends, pa.array(slots.astype(np.int32))),
                 pa.ListArray.from_arrays(ends, pa.array(weight)), pa.array(list(statistics), pa.list_(pa.float64()))],
                names=["doc_id", "label", "slots", "weight", "statistics"])

    rows = sample.select("doc_id", "label", "text").mapInArrow(
        describe, "doc_id long, label int, slots array<int>, weight array<float>, statistics array<double>") \
        .toArrow().sort_by("doc_id")
    if not rows.num_rows:
        return FactorizationMachine(np.zeros((11, _BINS - 1)))
    statistics = np.array(rows.column("statistics").to_pylist())
    cuts = np.quantile(statistics, np.arange(1, _BINS) / _BINS, axis=0).T
    model = FactorizationMachine(cuts)
    lengths = np.array([len(s) for s in rows.column("slots")])
    first = np.concatenate([[0], np.cumsum(lengths)])
    slots, weight = (rows.column(c).combine_chunks().flatten().to_numpy() for c in ("slots", "weight"))
    model.fit(*model.rows(slots.astype(np.int64), weight, first, statistics), rows.column("label").to_numpy())
    return model


def score_quality(docs: DataFrame, labels: DataFrame, max_training_rows: int = 6000, keep_from: float = 0.3) -> DataFrame:
    """The chance that each document is of good quality, from its whole text alone.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (0 or 1);
    other columns are ignored. The model is fitted on at most ``max_training_rows``
    labelled documents, none of them held out. Every input row gives one row with
    ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``keep_from`` on). A null text
    counts as empty; without any label all scores are 0.5.
    """
    spark = docs.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(train(training_sample(docs, labels, "quality", max_training_rows)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            logit, _ = model.value.scores(*model.value.rows(*features(batch.column("text"))))
            chance = 1 / (1 + np.exp(-logit.astype(np.float64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chance)], names=["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= keep_from).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents."""
    return score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the quality model does not reject; rows with a null id stay."""
    rejected = score_quality(docs, read_table(spark, root, "labels")).filter("predicted = 0").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti")
