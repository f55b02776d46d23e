"""Documents drawn so that their words are distributed as in a target corpus.

Features are words and, if wanted, pairs of neighbouring words, hashed into buckets by CRC-32.
A document weighs as much as its features are likelier in the target than in the corpus. A
random term (Gumbel noise from a hash of the id) turns the highest scores into a sample
without replacement, drawn in proportion to these weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adshard.llm import words as W
from adshard.llm.checksums import crc32_spans
from adshard.operators.numbering import number_rows
from adshard.session import checkpoint_root, ship_package, work_dir
from adshard.sources.tables import read_table

_RARE = 20_000  # a block of text names a feature that makes up at least one in so many


def _pair_starts(first: np.ndarray) -> np.ndarray:
    """The words that another word of the same text follows."""
    follows = np.ones(first[-1], bool)
    follows[first[1:][np.diff(first) > 0] - 1] = False
    return np.flatnonzero(follows)


class Head:
    """The most frequent words with their checksums, and the buckets of the most frequent pairs."""

    def __init__(self, words: list[str], pairs: list[tuple[str, str]], buckets: int):
        self.buckets = buckets
        self.words = pa.array(words, pa.large_string())
        self.state = self._crc(self.words)
        place = {w: i for i, w in enumerate(words)}
        codes = [(place[a] * len(words) + place[b], f"{a} {b}") for a, b in pairs if a in place and b in place]
        codes.sort()
        self.pair = np.array([c for c, _ in codes], np.int64)
        self.pair_bucket = self._crc(pa.array([p for _, p in codes], pa.large_string())) % np.uint32(buckets)

    @staticmethod
    def _crc(words: pa.Array, before: np.ndarray | int = 0) -> np.ndarray:
        data, at = W.utf8(words)
        return crc32_spans(data, at[:-1], at[1:], before)

    def features(self, words: pa.Array, first: np.ndarray, pairs: bool) -> tuple[np.ndarray, np.ndarray]:
        """The bucket of every feature, and where each text's begin.

        Frequent words and pairs are looked up; all others are summed byte by byte, a pair
        from the checksum of its first word on.
        """
        known = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy(zero_copy_only=False)
        state = np.empty(len(words), np.uint32)
        state[known >= 0] = self.state[known[known >= 0]]
        tail = np.flatnonzero(known < 0)
        state[tail] = self._crc(words.take(pa.array(tail)))
        bucket = (state % np.uint32(self.buckets)).astype(np.uint16)
        if not pairs:
            return bucket, first
        a = _pair_starts(first)
        code = np.where((known[a] < 0) | (known[a + 1] < 0), -1, known[a].astype(np.int64) * len(self.words) + known[a + 1])
        at = np.searchsorted(self.pair, code)
        held = np.zeros(len(a), bool)
        held[at < len(self.pair)] = self.pair[at[at < len(self.pair)]] == code[at < len(self.pair)]
        pair_bucket = np.empty(len(a), np.uint16)
        pair_bucket[held] = self.pair_bucket[at[held]]
        rest = a[~held]
        blank = crc32_spans(np.full(1, ord(" "), np.uint8), np.zeros(len(rest), np.int64), np.ones(len(rest), np.int64), state[rest])
        pair_bucket[~held] = self._crc(words.take(pa.array(rest + 1)), blank) % np.uint32(self.buckets)
        place = np.argsort(np.concatenate([np.arange(len(words)) * 2, a * 2 + 1]), kind="stable")
        return np.concatenate([bucket, pair_bucket])[place], first + np.searchsorted(a, first)


def _frequent(pairs: bool):
    """The features that are frequent in a block of text, with their numbers there."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            words, first = W.word_strings(batch.column("text"))
            found = [words]
            if pairs:
                a = _pair_starts(first)
                blank = pa.scalar(" ", pa.large_string())
                found.append(pc.binary_join_element_wise(words.take(pa.array(a)), words.take(pa.array(a + 1)), blank))
            for kind in found:
                counts = pc.value_counts(kind)
                counts = counts.filter(pc.greater_equal(counts.field("counts"), max(1, len(words) // _RARE)))
                yield pa.RecordBatch.from_arrays([counts.field("values").cast(pa.string()), counts.field("counts")], names=["feature", "n"])

    return count


def frequent_features(texts: DataFrame, pairs: bool, size: int) -> tuple[list[str], list[tuple[str, str]]]:
    """At most ``size`` frequent words and as many pairs. They speed up the hashing and change no result."""
    counts = texts.mapInArrow(_frequent(pairs), "feature string, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    is_pair = F.col("feature").contains(" ")
    found = []
    for kind in [~is_pair, is_pair][:2 if pairs else 1]:
        found.append([r.feature for r in counts.filter(kind).orderBy(F.desc("n"), "feature").limit(size).collect()])
    return found[0], [tuple(p.split(" ")) for p in found[1]] if pairs else []


def _hashed(head: Head, pairs: bool):
    """Each text's number of words and the buckets of its features, two bytes each."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            words, first = W.word_strings(batch.column("text"))
            bucket, begin = head.features(words, first, pairs)
            data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows,
                                                    [None, pa.py_buffer(begin.astype(np.int64) * 2), pa.py_buffer(bucket)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(first)), data.cast(pa.binary())],
                                             names=["doc_id", "n_words", "features"])

    return hash_texts


def _bucket_numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, at = W.utf8(column.cast(pa.large_binary()).view(pa.large_string()))
    return data.view(np.uint16), at // 2


def bucket_totals(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket; a task sends one row per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(_bucket_numbers(batch.column("features"))[0], minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for r in hashed.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier a bucket is in the target, one feature added to each bucket."""
    s_all, t_all, n = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
                     for s, t in zip(corpus.astype(float).tolist(), target.astype(float).tolist())], np.int64)


def _weighed(gains: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket, first = _bucket_numbers(batch.column("features"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_words"), pa.array(np.diff(first)),
                                              pa.array(W.per_text(np.add, gains[bucket], first))],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    return weigh


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, pairs: bool = False,
             buckets: int = 10_000, seed: int = 2024, head_size: int = 50_000) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, those like ``target`` preferred.

    ``docs`` has ``doc_id`` (long) and ``text``, ``target`` has ``text``; other columns are ignored. Returns
    per row ``doc_id``, ``n_features``, ``weight`` (the sum of its features' gains), ``score`` (weight and noise)
    and ``rank`` among the drawn (1 is the highest score; ties to the smaller id), null if not drawn.

    Null and empty texts have no features and weigh 0. Rows with a null id have no score and are
    not drawn; rows that repeat an id are scored and drawn one by one. An empty target is even.

    The ``head_size`` most frequent words, and pairs with ``pairs``, are broadcast with their checksums.
    Texts are read twice; what follows works on their bucket numbers, stored in the shared work folder.
    """
    if not 0 < buckets <= 1 << 16:
        raise ValueError("buckets must be from 1 to 65536")
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    head = Head(*frequent_features(texts.select("text"), pairs, head_size), buckets)
    wanted = target.select(F.lit(None).cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema, folder = "doc_id long, n_words long, features binary", work_dir(spark, "features")
    shared = spark.sparkContext.broadcast(head)

    def hashed(rows: DataFrame, name: str) -> DataFrame:
        rows.mapInArrow(lambda batches: _hashed(shared.value, pairs)(batches), schema).write.parquet(f"{folder}/{name}")
        return spark.read.schema(schema).parquet(f"{folder}/{name}")

    own = hashed(texts, "corpus")
    gains = bucket_gains(bucket_totals(own, buckets), bucket_totals(hashed(wanted, "target"), buckets))
    noise = f"(conv(left(sha2(concat('{int(seed)}:', doc_id), 256), 8), 16, 10) + 0.5D) / 4294967296D"
    scored = own.mapInArrow(_weighed(gains), "doc_id long, n_words long, n_features long, weight long") \
        .withColumn("score", F.expr(f"weight + floor(-1000 * ln(-ln({noise})))"))
    fit = (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()
    ranked = number_rows(scored.filter(fit), [F.desc("score"), "doc_id"], name="rank")
    drawn = percent * scored.filter(fit).count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")) \
        .unionByName(scored.filter(~fit).select(*columns, F.lit(None).cast("long").alias("rank")))


def target_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts."""
    return resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
