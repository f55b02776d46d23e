"""Suggestions for campaign managers: keywords that a product could bid on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adshard.functions import total
from adshard.operators.numbering import number_rows
from adshard.plans.maintenance import unique_brand_mapping
from adshard.plans.quality import DEDUPE_FACT_LATEST_LOAD_SQL, latest_loads
from adshard.session import checkpoint_root
from adshard.sources.tables import read_table


def missing_keywords(daily: DataFrame, brand_mapping: DataFrame, k: int = 10) -> DataFrame:
    """For each product the ``k`` keywords with the most conversions of its brand that it has no row with.

    Only the latest load of each line counts, and only products that the mapping gives one brand, on the
    same marketplace. ``products``, ``clicks``, ``cost`` and ``conversions`` are the brand's with the keyword.

    A product with m of its brand's ranked keywords finds its suggestions among the first m + k, so it is
    joined with those alone; the work grows with the rows, not with products times keywords.
    """
    checkpoint_root(daily.sparkSession)
    brands = unique_brand_mapping(brand_mapping).filter(F.trim("Brand_Name") != "").select("Site", "Product_Id", "Brand_Name")
    product, brand = ["Site", "Product_Id", "Brand_Name"], ["Site", "Brand_Name"]
    used = latest_loads(daily).drop("Brand_Name").join(brands, ["Site", "Product_Id"]).groupBy(*product, "Keyword").agg(
        *[total(c).alias(c.lower()) for c in ("Clicks", "Cost", "Conversions")]).checkpoint()  # used three times; the daily rows are shuffled once
    of_brand = used.filter(F.col("Keyword").isNotNull()).groupBy(*brand, "Keyword").agg(
        F.count(F.lit(1)).alias("products"), *[F.sum(c).alias(c) for c in ("clicks", "cost", "conversions")])
    ranked = number_rows(of_brand.filter("conversions > 0"), [F.desc("conversions"), "Keyword"], brand, "place").checkpoint()
    own = used.join(ranked.select(*brand, "Keyword", "place"), [*brand, "Keyword"], "left")
    reach = own.groupBy(*product).agg((F.count("place") + k).alias("_reach"))
    places = reach.select(*product, F.explode(F.sequence(F.lit(1).cast("long"), "_reach")).alias("place"))
    open_places = places.join(own.select("Site", "Product_Id", "place"), ["Site", "Product_Id", "place"], "left_anti")
    found = open_places.join(ranked, [*brand, "place"])
    best = Window.partitionBy("Site", "Product_Id").orderBy("place")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "Site", "Product_Id", F.col("rank").cast("long").alias("rank"), "Brand_Name", "Keyword", "products", "clicks", "cost", "conversions")


def keywords_to_add_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Up to ten keywords per product that bring its brand conversions on the marketplace but that it doesn't bid on."""
    return missing_keywords(read_table(spark, root, "ad_daily"), read_table(spark, root, "brand_mapping"))


KEYWORDS_TO_ADD_PER_PRODUCT_SQL = f"""
WITH m AS (SELECT Product_Id, Site, any_value(Brand_Name) AS Brand_Name
           FROM (SELECT DISTINCT Product_Id, Site, Brand_Name, Product_Name FROM brand_mapping)
           GROUP BY Product_Id, Site HAVING count(*) = 1 AND trim(any_value(Brand_Name)) <> ''),
r AS (SELECT d.Site, d.Product_Id, m.Brand_Name, Keyword, Clicks, Cost, Conversions
      FROM ({DEDUPE_FACT_LATEST_LOAD_SQL}) d JOIN m ON d.Product_Id = m.Product_Id AND d.Site = m.Site),
k AS (SELECT Site, Brand_Name, Keyword, count(DISTINCT Product_Id) AS products, coalesce(sum(Clicks), 0) AS clicks,
             coalesce(sum(Cost), 0) AS cost, sum(Conversions) AS conversions
      FROM r WHERE Keyword IS NOT NULL GROUP BY Site, Brand_Name, Keyword HAVING sum(Conversions) > 0),
p AS (SELECT DISTINCT Site, Product_Id, Brand_Name FROM r)
SELECT p.Site, p.Product_Id, row_number() OVER (PARTITION BY p.Site, p.Product_Id ORDER BY conversions DESC, Keyword) AS rank,
       p.Brand_Name, Keyword, products, clicks, cost, conversions
FROM p JOIN k ON p.Site = k.Site AND p.Brand_Name = k.Brand_Name
WHERE NOT EXISTS (FROM r WHERE r.Site = p.Site AND r.Product_Id = p.Product_Id AND r.Keyword = k.Keyword)
QUALIFY rank <= 10
"""
