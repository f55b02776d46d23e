"""Similarity join of documents on their word n-gram sets: MinHash banding, then exact checks."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adshard.llm import words as W
from adshard.operators.graph import connected_components
from adshard.session import checkpoint_root, ship_package
from adshard.sources.tables import read_table


def choose_bands(threshold: float, recall: float, max_hashes: int = 160) -> tuple[int, int]:
    """Numbers of bands and of rows per band that find a pair at ``threshold`` with chance ``recall``.

    More rows per band mean fewer false candidates, so the largest affordable number is taken.
    """
    best = None
    for rows in range(1, max_hashes + 1):
        hit = threshold ** rows
        if hit < 1e-9:
            break
        bands = 1 if hit >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - hit))
        if bands * rows <= max_hashes:
            best = (bands, rows)
    if best is None:
        raise ValueError(f"{max_hashes} hashes cannot reach recall {recall} at similarity {threshold}")
    return best


def _fingerprint(grams: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """128 bits that are equal for equal n-gram sets."""
    return W.per_text(np.add, grams, first).view(np.int64), W.per_text(np.bitwise_xor, grams, first).view(np.int64)


def _signatures(n: int, bands: int, rows: int):
    """Each document's set fingerprint, set size and band keys."""
    rng = np.random.default_rng(5)
    factor = rng.integers(0, 1 << 31, bands * rows, np.uint32) * np.uint32(2) + np.uint32(1)
    shift = rng.integers(0, 1 << 32, bands * rows, np.uint32)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            grams, first = W.distinct(*W.grams(W.words(batch.column("text")), n))
            set_a, set_b = _fingerprint(grams, first)
            size = np.diff(first)
            full = size > 0
            short = (grams >> np.uint64(32)).astype(np.uint32)
            keys = np.empty((int(full.sum()), bands), np.int64)
            for band in range(bands if full.any() else 0):
                key = np.full(len(keys), band + 1, np.uint64)
                for row in range(band * rows, band * rows + rows):
                    least = np.minimum.reduceat(short * factor[row] + shift[row], first[:-1][full])
                    key = W.mix(key * np.uint64(31) + least)
                keys[:, band] = key.view(np.int64)
            ends = np.concatenate([[0], np.cumsum(full * bands)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(set_a), pa.array(set_b), pa.array(size),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel()))],
                names=["doc_id", "set_a", "set_b", "n_grams", "bands"])

    return sign


def _overlaps(grams: np.ndarray, owner: np.ndarray, members: int) -> np.ndarray:
    """How many n-grams each two members share, as a matrix."""
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = grams[1:] != grams[:-1]
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], np.cumsum(new[shared]) - 1
    common = np.zeros((members, members))
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        seen = np.zeros((members, width), np.float32)
        seen[owner[a:b], column[a:b] - low] = 1
        common += seen @ seen.T
    return common


def _local_roots(linked: np.ndarray) -> np.ndarray:
    """For each member the smallest member that links lead to."""
    root = np.arange(len(linked))
    while True:
        lower = np.minimum(root, np.where(linked, root, len(root)).min(axis=1))
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _verify(n: int, threshold: float):
    """Links and local groups in each block pair, from the full n-gram sets of its members."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in W.runs(batches, ["component", "low", "high"]):
            text = group.column("text").combine_chunks()
            text = text if isinstance(text, pa.Array) else pa.concat_arrays(text.chunks)
            grams, first = W.distinct(*W.grams(W.words(text), n))
            doc, block, copies = (group.column(c).to_numpy() for c in ("node", "block", "copies"))
            # Of rows that repeat an id, the one that the class was made from counts.
            right = np.flatnonzero(_fingerprint(grams, first)[0] == group.column("set_a").to_numpy())
            right = right[np.unique(doc[right], return_index=True)[1]]
            if len(right) < 2:
                continue
            owner = np.full(len(doc), -1)
            owner[right] = np.arange(len(right))
            owner_of = np.repeat(owner, np.diff(first))
            common = _overlaps(grams[owner_of >= 0], owner_of[owner_of >= 0], len(right))
            size, block = np.diff(first)[right], block[right]
            linked = common * (1 + threshold) >= threshold * (size[:, None] + size[None, :]) - 1e-6
            np.fill_diagonal(linked, False)
            if group.column("low")[0].as_py() != group.column("high")[0].as_py():
                linked &= block[:, None] != block[None, :]
            hit = linked.any(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[right][hit]), pa.array((linked @ copies[right])[hit].astype(np.int64)),
                 pa.array(doc[right][_local_roots(linked)][hit])], names=["node", "links", "root"])

    return check


def ngram_jaccard_join(docs: DataFrame, threshold: float = 0.8, n: int = 5, recall: float = 0.999,
                       block_docs: int = 512, block_grams: int = 1 << 18) -> DataFrame:
    """All links between documents whose word n-gram sets have Jaccard similarity >= ``threshold``.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. Returns per
    ``doc_id``: ``class_id`` (the smallest id that links lead to, its own without any),
    ``n_links`` (number of other documents it is linked to) and ``n_grams``.

    Documents with equal n-gram sets form one class and are compared once. MinHash bands
    propose candidates; classes joined by candidates are split into blocks of bounded
    size, and each pair of blocks is checked in one task on the full n-gram sets, so
    neither a band key nor a group of copies gathers in one task and no pairs are listed.

    Texts without words (null, empty) have equal, empty sets and link to each other.
    Rows with a null id are left out; of rows that repeat an id one counts.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    bands, rows = choose_bands(threshold, recall)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .filter("doc_id IS NOT NULL")
    signed = texts.mapInArrow(_signatures(n, bands, rows),
                              "doc_id long, set_a long, set_b long, n_grams long, bands array<long>")
    signed = signed.groupBy("doc_id").agg(F.min(F.struct("set_a", "set_b", "n_grams", "bands")).alias("s")) \
        .select("doc_id", "s.*").checkpoint()

    sets = ["set_a", "set_b", "n_grams"]
    classes = signed.groupBy(*sets).agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies"),
                                        F.first("bands").alias("bands")).checkpoint()
    keyed = classes.select("node", F.explode("bands").alias("key"))
    heads = keyed.groupBy("key").agg(F.min("node").alias("head"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    candidates = keyed.join(heads.select("key", "head"), "key").filter("node <> head").select("node", "head")
    near = connected_components(candidates, "node", "head")

    near = near.join(classes.select("node", "copies", "set_a", "n_grams"), "node")
    parts = near.groupBy("component").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / block_docs), F.ceil(F.sum("n_grams") / block_grams)).cast("int").alias("parts"))
    members = near.join(parts, "component").withColumn("block", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    tasks = members.join(texts.withColumnRenamed("doc_id", "node"), "node") \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))) \
        .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "node", "block", "copies", "set_a", "text")
    keys = ["component", "low", "high"]
    found = tasks.repartition(*keys).sortWithinPartitions(*keys) \
        .mapInArrow(_verify(n, threshold), "node long, links long, root long").checkpoint()

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "node", "root")
    linked = classes.select(*sets, "node", "copies").join(links, "node", "left").join(groups, "node", "left") \
        .select(*sets, F.coalesce("component", "node").alias("class_id"),
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return signed.drop("bands").join(linked, sets).select("doc_id", "class_id", "n_links", "n_grams")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies (five-word shingles, similarity 0.8 or more) each document belongs to."""
    return ngram_jaccard_join(read_table(spark, root, "documents"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents without near copies of documents with smaller ids; rows with a null id stay."""
    copies = ngram_jaccard_join(docs).filter("class_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")
