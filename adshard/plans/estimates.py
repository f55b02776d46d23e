"""Approximate summaries: distinct counts, quantiles, heavy hitters and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adshard.sources.tables import read_table


def approx_distinct_keywords_per_site_day(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct keywords per day and marketplace, with exact row counts."""
    ad = read_table(spark, root, "ad_daily")
    return ad.groupBy("Date", "Site").agg(
        F.approx_count_distinct("Keyword", rsd).cast("bigint").alias("distinct_keywords"),
        F.count(F.lit(1)).alias("rows"))


def approx_cost_quantiles_per_campaign(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of row cost per campaign from a mergeable quantile sketch."""
    ad = read_table(spark, root, "ad_daily").filter(F.col("Campaign").isNotNull() & F.col("Cost").isNotNull())
    q = F.percentile_approx("Cost", [0.5, 0.9], accuracy)
    g = ad.groupBy("Campaign").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("Campaign", "n", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"))


def approx_top_keywords_by_clicks(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` keywords with the most clicks.

    Totals come from a partially aggregated group-by, so a keyword holding a third
    of the rows is summed on every task before the shuffle; the top ``k`` are taken
    per partition and merged, without a full sort. The totals are exact, which is
    within any heavy-hitter error bound.
    """
    ad = read_table(spark, root, "ad_daily").filter(F.col("Keyword").isNotNull())
    sums = ad.groupBy("Keyword").agg(F.coalesce(F.sum("Clicks"), F.lit(0)).cast("bigint").alias("clicks_estimate"))
    return sums.orderBy(F.col("clicks_estimate").desc(), F.col("Keyword").asc()).limit(k)


def sample_rows_per_day(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each daily row kept independently with probability ``fraction``; the same seed, the same sample.

    A row is judged by a hash of its place in its file, so how Spark splits the files changes nothing.
    """
    place = F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index"), F.lit(seed))
    return read_table(spark, root, "ad_daily").filter(F.pmod(place, F.lit(1 << 30)) < F.lit(int(fraction * (1 << 30))))
