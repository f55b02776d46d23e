"""Packing tokenised documents into sequences of a fixed length, exact fits first."""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adshard.llm import words as W
from adshard.llm.pretokens import PretokenEncoder
from adshard.operators.numbering import sorted_with_numbers
from adshard.session import checkpoint_root, ship_package
from adshard.sources.tables import read_table


class JsonTokenizer:
    """A tokenizer's definition, from which each Python worker makes one encoder for all its tasks."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as source:
            self._definition = source.read()

    @functools.cached_property
    def encoder(self) -> PretokenEncoder:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.id_type = np.uint16 if tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        return PretokenEncoder(lambda new: [e.ids for e in tokenizer.encode_batch_fast(new, add_special_tokens=False)])


def tokenize_and_cut(docs: DataFrame, tokenizer_json: str, limit: int = 2048, end_id: int = 0,
                     keep_ids: bool = False) -> DataFrame:
    """The token ids of every text and ``end_id``, in pieces of at most ``limit`` tokens.

    Only documents longer than ``limit`` are cut; all their pieces are full but the
    first, which takes what is left over. Returns ``doc_id``, ``piece`` (from 0),
    ``start`` (tokens of the document before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers) and, with ``keep_ids``, the ``ids`` as bytes: little-endian
    unsigned integers of 16 bits, or of 32 if the vocabulary needs them. A null text is empty
    and gives ``end_id`` alone; every input row is tokenised.
    """
    ship_package(docs.sparkSession)
    tokenizer = docs.sparkSession.sparkContext.broadcast(JsonTokenizer(tokenizer_json))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.value.encoder
        for batch in W.slices(batches, max_bytes=1 << 21):
            ids, first = encoder.encode(batch.column("text"))
            n = len(first) - 1
            ids = np.insert(ids, first[1:], end_id)
            first = first + np.arange(n + 1)
            total = np.diff(first)
            pieces = -(-total // limit)
            doc = np.repeat(np.arange(n), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = np.maximum(0, total[doc] - (pieces[doc] - piece) * limit)
            length = total[doc] - (pieces[doc] - piece - 1) * limit - start
            at = first[doc] + start
            crc = [zlib.crc32(ids[a:a + k]) for a, k in zip(at.tolist(), length.tolist())]
            columns = [batch.column("doc_id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start),
                       pa.array(length), pa.array(crc, pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:  # the pieces follow one another without gaps
                packed = ids.astype(tokenizer.value.id_type)
                ends = pa.py_buffer((np.append(at, len(ids)) * packed.itemsize).astype(np.int32))
                columns.append(pa.BinaryArray.from_buffers(pa.binary(), len(at), [None, ends, pa.py_buffer(packed)]))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(tokenize, schema)


def _complement(gap: int, left: np.ndarray) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to ``gap``, fewest and largest first."""
    if left[gap]:
        return (gap,)
    have = left[:gap + 1] > 0
    # Pairs: a length and what it lacks to the gap, if both are there (twice the same needs two).
    low = np.arange(1, gap // 2 + 1)
    good = have[low] & have[gap - low]
    if gap % 2 == 0 and len(low):
        good[-1] &= left[gap // 2] > 1
    if good.any():
        a = int(low[np.argmax(good)])
        return (gap - a, a)
    # Triples: the largest length with which some pair adds up to the gap.
    lengths = np.flatnonzero(have)
    for c in lengths[::-1].tolist():
        rest = gap - c
        if rest > 2 * c:
            break
        pair = lengths[(lengths <= rest // 2) & (lengths >= rest - c)]
        for a in pair[have[rest - pair]].tolist():
            chosen = (c, rest - a, a)
            if all(left[x] >= chosen.count(x) for x in chosen):
                return chosen
    return None


def plan_sequences(counts: np.ndarray, limit: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how many sequences each fills; ``counts[x]`` pieces have length x.

    The longest piece left opens a sequence. If one, two or three available lengths fill
    the gap exactly, that combination is used as often as the counts allow; else the
    longest piece that fits goes in and the smaller gap is tried again. Every step uses up
    a length, so the plan's size depends on ``limit``, not on the number of pieces.
    """
    left, plan = counts.copy(), []
    while left.any():
        chosen = [int(np.flatnonzero(left)[-1])]
        left[chosen[0]] -= 1
        gap = limit - chosen[0]
        while gap:
            if exact := _complement(gap, left):
                chosen += exact
                left[list(set(exact))] -= [exact.count(x) for x in set(exact)]
                break
            fits = np.flatnonzero(left[:gap + 1])
            if not len(fits):
                break
            chosen.append(int(fits[-1]))
            left[chosen[-1]] -= 1
            gap -= chosen[-1]
        again = min(int(left[x]) // chosen.count(x) for x in set(chosen))
        for x in set(chosen):
            left[x] -= again * chosen.count(x)
        plan.append((tuple(chosen), again + 1))
    return plan


def pack(pieces: DataFrame, limit: int = 2048) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there, filling few sequences of ``limit`` tokens.

    ``pieces`` has ``length`` (1 to ``limit``) and any other columns, among them ``doc_id``
    and ``piece``. The driver sees only how many pieces have each length, at most
    ``limit`` numbers, and plans on them. Pieces of a length are interchangeable: they are
    numbered, a frequent length by several tasks, and take the places of the plan by number.
    """
    spark = pieces.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    pieces = pieces.checkpoint()
    counts = np.zeros(limit + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n

    places: list[tuple[int, int, int, int]] = []  # length, first number, first sequence, offset
    given, sequence = np.zeros(limit + 1, np.int64), 0
    for lengths, times in plan_sequences(counts, limit):
        offset = 0
        for x in lengths:
            places.append((x, int(given[x]), sequence, offset))
            given[x] += times
            offset += x
        sequence += times
    table = np.array(sorted(places), np.int64).reshape(-1, 4)
    shared = spark.sparkContext.broadcast((table[:, 0] << 44 | table[:, 1], table))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, table = shared.value
        for batch in number_pieces(batches):
            length, number = batch.column("length").to_numpy(), batch.column("_number").to_numpy() - 1
            row = table[np.searchsorted(key, length << 44 | number, side="right") - 1]
            rest = batch.drop_columns(["_number"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(row[:, 2] + number - row[:, 1]), pa.array(row[:, 3])],
                                             names=[*rest.schema.names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    placed, number_pieces = sorted_with_numbers(pieces, ["doc_id", "piece"], ["length"], "_number")
    return placed.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def _english_tokenizer(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document goes when all are packed into sequences of 2,048 tokens."""
    return pack(tokenize_and_cut(read_table(spark, root, "documents"), _english_tokenizer(tokenizer_dir)))


def training_sequences(spark: SparkSession, docs: DataFrame, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The packed pieces of ``docs`` with their token ids."""
    return pack(tokenize_and_cut(docs, _english_tokenizer(tokenizer_dir), keep_ids=True))
