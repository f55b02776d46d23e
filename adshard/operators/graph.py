"""Connected components of large graphs by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adshard.session import checkpoint_root


def _signature(edges: DataFrame) -> tuple[int, int]:
    """Row count and order-free checksum of an edge list."""
    mixed = F.pmod(F.xxhash64("u", "v"), F.lit(1 << 40))
    row = edges.agg(F.count(F.lit(1)), F.coalesce(F.sum(mixed), F.lit(0))).first()
    return row[0], row[1]


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node`` and ``component`` (its smallest member) for every node on an edge.

    Each round links every node's larger neighbours to its smallest neighbour, then
    its smaller neighbours likewise, until only stars around the smallest members
    are left; long chains shrink in logarithmically many rounds. Edges with a NULL
    end are ignored; an edge from a node to itself makes it a component of its own.
    Every round is written to the shared checkpoint folder.
    """
    checkpoint_root(edges.sparkSession)
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter("a IS NOT NULL AND b IS NOT NULL")
    loops = ends.filter("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    # Edges point from the larger end u to the smaller end v.
    links = ends.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    links = links.distinct().checkpoint()
    before = _signature(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        outer = both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = outer.groupBy("u").agg(F.min("v").alias("m"))
        inner = outer.join(lowest, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = inner.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        after = _signature(links)
        if after == before:
            break
        before = after
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(roots).unionByName(loops).groupBy("node").agg(F.min("component").alias("component"))
