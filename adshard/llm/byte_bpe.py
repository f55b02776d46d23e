"""Byte-level BPE in two tiers: whole pre-tokens by a minimal perfect hash, the rest by merging bytes."""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adshard.llm import words as W
from adshard.llm.pretokens import PretokenEncoder
from adshard.session import ship_package
from adshard.sources.tables import read_table


def _hash(tokens: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


class PerfectHash:
    """Maps n known keys to 0 .. n - 1 without gaps or collisions; any other key to some slot too.

    Keys fall into buckets; each bucket stores the displacement that sends its keys to
    free slots. The fullest buckets choose first, and buckets of one key take what is left.
    """

    def __init__(self, hashes: np.ndarray, per_bucket: int = 4):
        self.size = len(hashes)
        self._shift = np.zeros(max(1, self.size // per_bucket), np.int64)
        bucket = (hashes % np.uint64(len(self._shift))).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        first = np.searchsorted(bucket[order], np.arange(len(self._shift) + 1))
        free = np.ones(self.size, bool)
        counts = np.diff(first)
        for b in np.argsort(-counts, kind="stable"):
            own = hashes[order[first[b]:first[b + 1]]]
            if len(own) < 2:
                break
            low = 0
            while True:
                tries = np.arange(low, low + 256, dtype=np.uint64)
                slots = np.sort(self._slot(own[None, :], tries[:, None]), axis=1)
                good = free[slots].all(axis=1) & (slots[:, 1:] != slots[:, :-1]).all(axis=1)
                if good.any():
                    at = int(np.argmax(good))
                    self._shift[b] = low + at
                    free[slots[at]] = False
                    break
                low += 256
        single = np.flatnonzero(counts == 1)
        self._shift[single] = -1 - np.flatnonzero(free)[:len(single)]

    def _slot(self, hashes: np.ndarray, shift: np.ndarray) -> np.ndarray:
        return (W.mix(hashes + (shift + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(self.size)).astype(np.int64)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        shift = self._shift[(hashes % np.uint64(len(self._shift))).astype(np.int64)]
        return np.where(shift < 0, -1 - shift, self._slot(hashes, np.maximum(shift, 0).astype(np.uint64)))


class ByteBpe:
    """Encodes pre-tokens by a table of merge ranks and decodes ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        tokens = list(ranks)
        self._slot_of = PerfectHash(_hash(tokens))
        self._token: list[bytes] = [b""] * len(tokens)
        for slot, token in zip(self._slot_of(_hash(tokens)).tolist(), tokens):
            self._token[slot] = token
        self._bytes = {rank: token for token, rank in ranks.items()}

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        """Read a rank file: one base64 token and its rank per line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    @functools.cached_property
    def encoder(self) -> PretokenEncoder:
        """An encoder of whole texts that a Python worker keeps for all its tasks."""
        return PretokenEncoder(self.encode)

    def encode(self, pretokens: Sequence[str]) -> list[list[int]]:
        """The ids of each pre-token: one if the vocabulary holds it whole, else those of its merged bytes."""
        raw = [p.encode("utf-8") for p in pretokens]
        if not raw:
            return []
        slots = self._slot_of(_hash(raw)).tolist()
        token, ranks = self._token, self._ranks
        return [[ranks[r]] if token[slot] == r else self.merge(r) for r, slot in zip(raw, slots)]

    def merge(self, raw: bytes) -> list[int]:
        """Join the neighbouring parts of lowest rank, leftmost first, until no two join.

        Parts are linked by where they end and where the part before begins; a heap
        holds the possible joins, and joins whose parts have changed are skipped.
        """
        rank, n = self._ranks.get, len(raw)
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(raw[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, stop = heappop(heap)
            middle = end[i]
            if middle < 0 or middle >= stop or end[middle] != stop:
                continue
            end[i], end[middle] = stop, -1
            if stop < n:
                before[stop] = i
                if (r := rank(raw[i:end[stop]])) is not None:
                    heappush(heap, (r, i, end[stop]))
            if (left := before[i]) >= 0 and (r := rank(raw[left:stop])) is not None:
                heappush(heap, (r, left, stop))
        ids, i = [], 0
        while i < n:
            ids.append(self._ranks[raw[i:end[i]]])
            i = end[i]
        return ids

    def decode(self, ids: Sequence[int]) -> bytes:
        return b"".join(map(self._bytes.__getitem__, ids))


def encode_documents(docs: DataFrame, ranks_path: str, keep_ids: bool = False) -> DataFrame:
    """Encode every text and decode the ids again.

    ``docs`` has ``doc_id`` and ``text`` (null: empty); every row gives one row with
    ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned 32-bit
    integers), ``decoded_sha256`` and, with ``keep_ids``, the ``ids``. Other columns are
    ignored, and rows that repeat an id are encoded each. The vocabulary is read once, on
    the driver, and sent to the executors.
    """
    spark = docs.sparkSession
    ship_package(spark)
    bpe = spark.sparkContext.broadcast(ByteBpe.from_file(ranks_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = bpe.value.encoder
        for batch in W.slices(batches, max_bytes=1 << 21):
            ids, first = encoder.encode(batch.column("text"))
            parts = [ids[a:b] for a, b in zip(first[:-1], first[1:])]
            columns = [batch.column("doc_id"), pa.array(np.diff(first)),
                       pa.array([hashlib.sha256(p).hexdigest() for p in parts], pa.string()),
                       pa.array([hashlib.sha256(bpe.value.decode(p.tolist())).hexdigest() for p in parts], pa.string())]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if keep_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids.astype(np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, schema)


def encoded_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of all documents under the many-language vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_documents(read_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
