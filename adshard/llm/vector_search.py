"""Exact top-k search by inner product over an impact-ordered index of integer vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adshard.llm.words import runs
from adshard.session import ship_package
from adshard.sources.tables import read_table


class ImpactIndex:
    """For each dimension, the vectors in segments of equal quantised value.

    A query measures each product from the least that its dimension has, so impacts are
    never negative. Segments are taken in order of falling impact, whatever their dimension,
    and add to their vectors' scores. A vector can still gain at most the impact of the next
    segment of every dimension: once few vectors could reach the k-th best score so far,
    exactly these are scored in full.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, levels: int = 8):
        self.ids, self.vectors = ids, vectors
        order = np.argsort(vectors, axis=0, kind="stable")
        self.members = [np.ascontiguousarray(o) for o in order.T]
        self.values = [vectors[o, d] for d, o in enumerate(self.members)]
        self.segments = []  # dimension, first and last place in its order
        for d, v in enumerate(self.values):
            level = (v - v[0]) * levels // (v[-1] - v[0] + 1)
            cuts = np.flatnonzero(np.diff(level, prepend=-1, append=levels))
            self.segments += [(d, a, b) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
        self._dim = np.array([s[0] for s in self.segments])
        self._ends = np.array([(self.values[d][a], self.values[d][b - 1]) for d, a, b in self.segments])
        self._range = np.array([(v[0], v[-1]) for v in self.values])

    def search(self, query: np.ndarray, own_id: int, k: int, every: int = 32) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors other than ``own_id``, best first, ties to the smaller id."""
        least = (self._range * query[:, None]).min(axis=1)
        impact = (self._ends * query[self._dim, None]).max(axis=1) - least[self._dim]
        turn = np.argsort(-impact, kind="stable")
        # What a dimension may still add once a segment is taken is the impact of its next one.
        by_dim = np.lexsort((-impact, self._dim))
        following = np.where(np.diff(self._dim[by_dim], append=-1) == 0, np.append(impact[by_dim][1:], 0), 0)
        drop = np.empty_like(impact)
        drop[by_dim] = impact[by_dim] - following
        rest = int(drop.sum()) - np.cumsum(drop[turn])
        score = np.zeros(len(self.ids), np.int64)
        possible = np.arange(len(self.ids))
        for step, s in enumerate(turn.tolist(), 1):
            d, a, b = self.segments[s]
            score[self.members[d][a:b]] += self.values[d][a:b] * query[d] - least[d]
            if step % every == 0 and len(score) > k + 1:
                # One more than k, as the query's own vector doesn't count.
                sure = np.partition(score, len(score) - k - 1)[len(score) - k - 1]
                possible = np.flatnonzero(score + rest[step - 1] >= sure)
                if len(possible) <= 8 * k:
                    break
        possible = possible[self.ids[possible] != own_id]
        exact = self.vectors[possible] @ query
        best = np.lexsort((self.ids[possible], -exact))[:k]
        return self.ids[possible[best]], exact[best]


def _search_blocks(k: int):
    """The best k of each block of vectors for each query that is sent there."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["dims", "block", "query_block"]):
            ids, query = group.column("vec_id").to_numpy(), group.column("is_query").to_numpy()
            vectors = group.column("v").combine_chunks()
            vectors = pa.concat_arrays(vectors.chunks) if isinstance(vectors, pa.ChunkedArray) else vectors
            vectors = vectors.flatten().to_numpy().reshape(len(ids), -1)
            if query.all() or not query.any():
                continue
            index = ImpactIndex(ids[~query], vectors[~query])
            found = [(q, *index.search(v, q, k)) for q, v in zip(ids[query].tolist(), vectors[query])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]), pa.int64()),
                 pa.array(np.concatenate([f[1] for f in found])), pa.array(np.concatenate([f[2] for f in found]))],
                names=["query_id", "vec_id", "score"])

    return search


def top_k_inner_product(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
                        block_rows: int = 8192, block_queries: int = 1024) -> DataFrame:
    """For each query row the ``k`` rows of highest integer inner product.

    ``vectors`` has ``vec_id`` (long) and ``embedding``; other columns are ignored, but
    ``is_query`` may use them. Each component x counts as floor(``scale`` * x). Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller ``vec_id``,
    and a query's own row is no result. Fewer rows than ``k`` give fewer results.

    Left out are null ids, vectors that are null, empty or hold a null or non-finite
    component; vectors of different lengths are not compared; of rows that repeat an id the
    least vector counts. All rows are indexed, in blocks, and each block of queries meets each
    block of rows in a task of its own, so no side is held whole anywhere.
    """
    ship_package(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.withColumn("is_query", F.coalesce(is_query, F.lit(False))).filter(F.col("vec_id").isNotNull()) \
        .filter(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).filter(finite) \
        .select(F.col("vec_id").cast("long").alias("vec_id"), "is_query",
                F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v")) \
        .groupBy("vec_id").agg(F.min("v").alias("v"), F.max("is_query").alias("is_query")) \
        .withColumn("dims", F.size("v"))
    total, queries = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    blocks, query_blocks = -(-total // block_rows) or 1, -(-queries // block_queries) or 1
    place = F.xxhash64("vec_id")
    indexed = rows.select("dims", F.pmod(place, F.lit(blocks)).cast("int").alias("block"),
                          F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"),
                          F.lit(False).alias("is_query"), "vec_id", "v")
    asked = rows.filter("is_query").select(
        "dims", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.pmod(place, F.lit(query_blocks)).cast("int").alias("query_block"), F.lit(True).alias("is_query"), "vec_id", "v")
    keys = ["dims", "block", "query_block"]
    found = indexed.unionByName(asked).repartition(*keys).sortWithinPartitions(*keys) \
        .mapInArrow(_search_blocks(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth of them."""
    return top_k_inner_product(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
