"""Performance reports over the daily ad table.

Each report is one declarative plan: partial aggregation runs before every
shuffle, so a marketplace, keyword or product holding a third of the rows costs
one pre-aggregated row per task, not a third of the table in one task. Windows
run only over already aggregated (campaign, day) or (site, week) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adshard.functions import day_label, join_strings, month_start, total, week_start
from adshard.operators.relational import top_k_per_group
from adshard.sources.tables import read_table


def _ad(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ad_daily")


def _ratio(num: str, den: str):
    return F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den))


def site_day_totals(ad: DataFrame) -> DataFrame:
    """Sums of the five metrics and the row count per (Date, Site)."""
    return ad.groupBy("Date", "Site").agg(
        total("Impressions").alias("impressions"), total("Clicks").alias("clicks"),
        total("Cost").alias("cost"), total("Conversions").alias("conversions"),
        total("Revenue").alias("revenue"), F.count(F.lit(1)).alias("rows"))


def daily_site_totals(spark: SparkSession, root: str) -> DataFrame:
    """Impressions, clicks, cost, conversions, revenue and rows per day and marketplace."""
    return site_day_totals(_ad(spark, root))


def campaign_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """CTR, CPC, conversion rate and ROAS per campaign, marketplace and day."""
    sums = (_ad(spark, root).filter(F.col("Campaign").isNotNull())
            .groupBy("Campaign", "Site", "Date").agg(
                total("Impressions").alias("impressions"), total("Clicks").alias("clicks"),
                total("Cost").alias("cost"), total("Conversions").alias("conversions"),
                total("Revenue").alias("revenue")))
    return sums.select("*", _ratio("clicks", "impressions").alias("ctr"), _ratio("cost", "clicks").alias("cpc"),
                       _ratio("conversions", "clicks").alias("cvr"), _ratio("revenue", "cost").alias("roas"))


def _share_within(df: DataFrame, part: list[str], group: list[str]) -> DataFrame:
    sums = df.groupBy(*part, *group).agg(total("Cost").alias("cost"))
    w = Window.partitionBy(*part)
    denom = F.sum("cost").over(w)
    return sums.withColumn("share", F.when(denom != 0, F.col("cost") / denom))


def brand_spend_share_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Each brand's share of a marketplace's monthly spend."""
    ad = _ad(spark, root).withColumn("month", month_start("Date"))
    return _share_within(ad, ["month", "Site"], ["Brand_Name"]).select("month", "Site", "Brand_Name", "cost", "share")


def ad_type_mix_by_site_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of a marketplace's monthly spend per ad type."""
    ad = _ad(spark, root).withColumn("month", month_start("Date"))
    return _share_within(ad, ["month", "Site"], ["Ad_Type"]).select("month", "Site", "Ad_Type", "cost", "share")


def keyword_performance_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Metrics and active days per keyword within its stored category path."""
    return _ad(spark, root).groupBy("K_Type_D1", "K_Type_D2", "K_Type_D3", "Keyword").agg(
        total("Impressions").alias("impressions"), total("Clicks").alias("clicks"),
        total("Cost").alias("cost"), total("Conversions").alias("conversions"),
        F.countDistinct("Date").alias("days"))


def top_keywords_by_spend_per_category(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-spend keywords per top-level category, ties by keyword."""
    spend = (_ad(spark, root).filter(F.col("Keyword").isNotNull())
             .groupBy("K_Type_D1", "Keyword").agg(total("Cost").alias("cost")))
    ranked = top_k_per_group(spend, ["K_Type_D1"], [F.col("cost").desc(), F.col("Keyword").asc()], k,
                             spread_col="Keyword")
    return ranked.select("K_Type_D1", F.col("rank").cast("int"), "Keyword", "cost")


def late_arrivals_by_day(spark: SparkSession, root: str, late_days: int = 2) -> DataFrame:
    """Rows loaded ``late_days`` or more days after their report day, per day and marketplace."""
    ad = _ad(spark, root).withColumn("lag", F.datediff(F.to_date("Loaded_At"), F.col("Date")))
    late = F.col("lag") >= late_days
    return ad.groupBy("Date", "Site").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"),
        F.max("lag").cast("int").alias("max_lag_days"), total(F.when(late, F.col("Cost"))).alias("late_cost"))


def backfill_coverage_by_site_day(spark: SparkSession, root: str) -> DataFrame:
    """How many rows per day and marketplace have brand, ad type and category filled in."""
    sums = _ad(spark, root).groupBy("Date", "Site").agg(
        F.count(F.lit(1)).alias("rows"), F.count("Brand_Name").alias("brand_filled"),
        F.count("Ad_Type").alias("ad_type_filled"), F.count("K_Type_D1").alias("category_filled"))
    return sums.select("*", *[(F.col(f"{c}_filled") / F.col("rows")).alias(f"{c}_rate")
                              for c in ("brand", "ad_type", "category")])


def campaign_lifetime(spark: SparkSession, root: str) -> DataFrame:
    """First and last day, active days, marketplaces and totals per campaign."""
    return (_ad(spark, root).filter(F.col("Campaign").isNotNull()).groupBy("Campaign").agg(
        F.min("Date").alias("first_day"), F.max("Date").alias("last_day"),
        F.countDistinct("Date").alias("active_days"), F.array_sort(F.collect_set("Site")).alias("sites"),
        total("Clicks").alias("clicks"), total("Cost").alias("cost"), total("Revenue").alias("revenue")))


def weekly_spend_change(spark: SparkSession, root: str) -> DataFrame:
    """Spend per marketplace and Monday-starting week against the week before."""
    weekly = (_ad(spark, root).withColumn("week", week_start("Date"))
              .groupBy("Site", "week").agg(total("Cost").alias("cost")))
    w = Window.partitionBy("Site").orderBy("week")
    prev_week, prev_cost = F.lag("week").over(w), F.lag("cost").over(w)
    out = weekly.withColumn("prev_cost", F.when(F.date_add(prev_week, 7) == F.col("week"), prev_cost)
                            .otherwise(F.lit(0)).cast("bigint"))
    return out.select("Site", "week", "cost", "prev_cost", (F.col("cost") - F.col("prev_cost")).alias("change"),
                      F.when(F.col("prev_cost") != 0,
                             (F.col("cost") - F.col("prev_cost")) / F.col("prev_cost")).alias("change_rate"))


def _campaign_days(spark: SparkSession, root: str) -> DataFrame:
    return (_ad(spark, root).filter(F.col("Campaign").isNotNull()).groupBy("Campaign", "Date").agg(
        total("Clicks").alias("clicks"), total("Impressions").alias("impressions"), total("Cost").alias("cost"),
        F.count(F.lit(1)).alias("rows")).withColumn("dn", F.unix_date("Date")))


def rolling_7day_ctr_per_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Click-through rate over each campaign day and the six calendar days before it."""
    days = _campaign_days(spark, root)
    w = Window.partitionBy("Campaign").orderBy("dn").rangeBetween(-6, 0)
    out = days.select("Campaign", "Date", F.sum("clicks").over(w).alias("clicks_7d"),
                      F.sum("impressions").over(w).alias("impressions_7d"))
    return out.withColumn("ctr_7d", _ratio("clicks_7d", "impressions_7d"))


def spend_anomalies_per_campaign(spark: SparkSession, root: str, z_limit: float = 3.0,
                                 baseline_days: int = 28, min_active: int = 7) -> DataFrame:
    """Campaign days whose spend is more than ``z_limit`` deviations from the prior four weeks.

    The baseline covers the ``baseline_days`` calendar days before the day, days
    without rows counting as 0, and is used when at least ``min_active`` of them have rows.
    """
    days = _campaign_days(spark, root)
    w = Window.partitionBy("Campaign").orderBy("dn").rangeBetween(-baseline_days, -1)
    whole = F.col("cost").cast("decimal(18,0)")
    stats = days.select(
        "Campaign", "Date", "cost",
        F.count(F.lit(1)).over(w).alias("active"),
        F.coalesce(F.sum(whole).over(w), F.lit(0)).alias("s1"), F.coalesce(F.sum(whole * whole).over(w), F.lit(0)).alias("s2"))
    # Whole numbers up to the root: equal costs have a deviation of exactly 0.
    spread = F.col("s2") * baseline_days - F.col("s1") * F.col("s1")
    stats = stats.withColumn("mean", F.col("s1").cast("double") / baseline_days).withColumn(
        "std", F.sqrt(spread.cast("double")) / baseline_days)
    stats = stats.withColumn("z", (F.col("cost") - F.col("mean")) / F.col("std"))
    return stats.filter((F.col("active") >= min_active) & (F.col("std") > 0) & (F.abs("z") > z_limit)) \
        .select("Campaign", "Date", "cost", "mean", "std", "z")


def brand_site_month_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Spend, revenue and rows by marketplace, month and brand with subtotals and a grand total."""
    ad = _ad(spark, root).withColumn("month", month_start("Date"))
    r = ad.rollup("Site", "month", "Brand_Name").agg(
        total("Cost").alias("cost"), total("Revenue").alias("revenue"), F.count(F.lit(1)).alias("rows"),
        F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, "site_brand_month").when(F.col("_g") == 1, "site_month")
             .when(F.col("_g") == 3, "site").otherwise("total"))
    return r.select(level.alias("level"), "Site", "Brand_Name", "month", "cost", "revenue", "rows")


def new_products_first_seen(spark: SparkSession, root: str, window_days: int = 7) -> DataFrame:
    """First day of each product on each marketplace and its spend in the first week."""
    daily = (_ad(spark, root).filter(F.col("Product_Id").isNotNull() & F.col("Site").isNotNull())
             .groupBy("Product_Id", "Site", "Date").agg(total("Cost").alias("cost"), F.count(F.lit(1)).alias("rows")))
    w = Window.partitionBy("Product_Id", "Site")
    daily = daily.withColumn("first_day", F.min("Date").over(w))
    first_week = daily.filter(F.col("Date") < F.date_add("first_day", window_days))
    return first_week.groupBy("Product_Id", "Site", "first_day").agg(
        F.sum("cost").cast("bigint").alias("first_week_cost"), F.sum("rows").cast("bigint").alias("first_week_rows"))


def campaign_site_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Campaigns on two or more marketplaces, with rows, spend and days per marketplace."""
    per_site = (_ad(spark, root).filter(F.col("Campaign").isNotNull() & F.col("Site").isNotNull())
                .groupBy("Campaign", "Site").agg(F.count(F.lit(1)).alias("rows"), total("Cost").alias("cost"),
                                                 F.min("Date").alias("first_day"), F.max("Date").alias("last_day")))
    n_sites = F.count(F.lit(1)).over(Window.partitionBy("Campaign"))
    return per_site.withColumn("_n", n_sites).filter(F.col("_n") >= 2).drop("_n")


def missing_days_per_site(spark: SparkSession, root: str) -> DataFrame:
    """Calendar days without rows for each marketplace between its first and last day, with the gap's bounds."""
    present = _ad(spark, root).filter(F.col("Site").isNotNull()).select("Site", "Date").distinct()
    spans = present.groupBy("Site").agg(F.min("Date").alias("lo"), F.max("Date").alias("hi"))
    calendar = spans.select("Site", F.explode(F.sequence("lo", "hi")).alias("day"))
    missing = calendar.join(present.withColumnRenamed("Date", "day"), ["Site", "day"], "left_anti")
    w = Window.partitionBy("Site").orderBy("day")
    grp = F.date_sub(F.col("day"), F.row_number().over(w).cast("int"))
    missing = missing.withColumn("_g", grp)
    wg = Window.partitionBy("Site", "_g")
    return missing.select("Site", "day", F.min("day").over(wg).alias("gap_start"),
                          F.max("day").over(wg).alias("gap_end"))


def campaign_list_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct campaign names per marketplace and day, sorted and joined with ','."""
    ad = _ad(spark, root)
    names = ad.select("Site", "Date", "Campaign").distinct()
    grouped = names.groupBy("Site", "Date").agg(F.array_sort(F.collect_list("Campaign")).alias("_c"))
    return grouped.select("Site", "Date", join_strings("_c").alias("campaigns"),
                          F.size("_c").cast("bigint").alias("n_campaigns"))


def day_shard_labels(spark: SparkSession, root: str, prefix: str = "ad_total_", pattern: str = "yyyyMMdd",
                     offset_days: int = 0) -> DataFrame:
    """Shard label of every day in the table: prefix plus the shifted, formatted day."""
    days = _ad(spark, root).select("Date").distinct()
    return days.select("Date", day_label("Date", prefix, pattern, offset_days).alias("label"))


# ---------------------------------------------------------------- expected results as SQL (DuckDB dialect)
# Each constant states in plain SQL what the report of the same name returns; the
# tests run it over the same tables and compare.

DAILY_SITE_TOTALS_SQL = """
SELECT Date, Site, coalesce(sum(Impressions), 0) AS impressions, coalesce(sum(Clicks), 0) AS clicks,
       coalesce(sum(Cost), 0) AS cost, coalesce(sum(Conversions), 0) AS conversions,
       coalesce(sum(Revenue), 0) AS revenue, count(*) AS rows
FROM ad_daily GROUP BY Date, Site
"""

CAMPAIGN_DAILY_KPIS_SQL = """
WITH s AS (
  SELECT Campaign, Site, Date, coalesce(sum(Impressions), 0) AS impressions, coalesce(sum(Clicks), 0) AS clicks,
         coalesce(sum(Cost), 0) AS cost, coalesce(sum(Conversions), 0) AS conversions,
         coalesce(sum(Revenue), 0) AS revenue
  FROM ad_daily WHERE Campaign IS NOT NULL GROUP BY Campaign, Site, Date)
SELECT *, CASE WHEN impressions <> 0 THEN clicks::DOUBLE / impressions END AS ctr,
       CASE WHEN clicks <> 0 THEN cost::DOUBLE / clicks END AS cpc,
       CASE WHEN clicks <> 0 THEN conversions::DOUBLE / clicks END AS cvr,
       CASE WHEN cost <> 0 THEN revenue::DOUBLE / cost END AS roas
FROM s
"""

BRAND_SPEND_SHARE_MONTHLY_SQL = """
WITH s AS (SELECT date_trunc('month', Date)::DATE AS month, Site, Brand_Name, coalesce(sum(Cost), 0) AS cost
           FROM ad_daily GROUP BY ALL)
SELECT month, Site, Brand_Name, cost,
       CASE WHEN sum(cost) OVER (PARTITION BY month, Site) <> 0
            THEN cost::DOUBLE / sum(cost) OVER (PARTITION BY month, Site) END AS share
FROM s
"""

AD_TYPE_MIX_BY_SITE_MONTH_SQL = """
WITH s AS (SELECT date_trunc('month', Date)::DATE AS month, Site, Ad_Type, coalesce(sum(Cost), 0) AS cost
           FROM ad_daily GROUP BY ALL)
SELECT month, Site, Ad_Type, cost,
       CASE WHEN sum(cost) OVER (PARTITION BY month, Site) <> 0
            THEN cost::DOUBLE / sum(cost) OVER (PARTITION BY month, Site) END AS share
FROM s
"""

KEYWORD_PERFORMANCE_BY_CATEGORY_SQL = """
SELECT K_Type_D1, K_Type_D2, K_Type_D3, Keyword, coalesce(sum(Impressions), 0) AS impressions,
       coalesce(sum(Clicks), 0) AS clicks, coalesce(sum(Cost), 0) AS cost,
       coalesce(sum(Conversions), 0) AS conversions, count(DISTINCT Date) AS days
FROM ad_daily GROUP BY K_Type_D1, K_Type_D2, K_Type_D3, Keyword
"""

TOP_KEYWORDS_BY_SPEND_PER_CATEGORY_SQL = """
WITH s AS (SELECT K_Type_D1, Keyword, coalesce(sum(Cost), 0) AS cost FROM ad_daily
           WHERE Keyword IS NOT NULL GROUP BY K_Type_D1, Keyword),
r AS (SELECT *, row_number() OVER (PARTITION BY K_Type_D1 ORDER BY cost DESC, Keyword ASC) AS rank FROM s)
SELECT K_Type_D1, rank::INTEGER AS rank, Keyword, cost FROM r WHERE rank <= 10
"""

LATE_ARRIVALS_BY_DAY_SQL = """
SELECT Date, Site, count(*) AS rows,
       count(*) FILTER (WHERE (Loaded_At::DATE - Date) >= 2) AS late_rows,
       max(Loaded_At::DATE - Date)::INTEGER AS max_lag_days,
       coalesce(sum(Cost) FILTER (WHERE (Loaded_At::DATE - Date) >= 2), 0) AS late_cost
FROM ad_daily GROUP BY Date, Site
"""

BACKFILL_COVERAGE_BY_SITE_DAY_SQL = """
SELECT Date, Site, count(*) AS rows, count(Brand_Name) AS brand_filled, count(Ad_Type) AS ad_type_filled,
       count(K_Type_D1) AS category_filled, count(Brand_Name)::DOUBLE / count(*) AS brand_rate,
       count(Ad_Type)::DOUBLE / count(*) AS ad_type_rate, count(K_Type_D1)::DOUBLE / count(*) AS category_rate
FROM ad_daily GROUP BY Date, Site
"""

CAMPAIGN_LIFETIME_SQL = """
SELECT Campaign, min(Date) AS first_day, max(Date) AS last_day, count(DISTINCT Date) AS active_days,
       coalesce(list_sort(list_distinct(list(Site) FILTER (WHERE Site IS NOT NULL))), []) AS sites,
       coalesce(sum(Clicks), 0) AS clicks, coalesce(sum(Cost), 0) AS cost, coalesce(sum(Revenue), 0) AS revenue
FROM ad_daily WHERE Campaign IS NOT NULL GROUP BY Campaign
"""

WEEKLY_SPEND_CHANGE_SQL = """
WITH w AS (SELECT Site, date_trunc('week', Date)::DATE AS week, coalesce(sum(Cost), 0) AS cost
           FROM ad_daily GROUP BY ALL)
SELECT a.Site, a.week, a.cost, coalesce(b.cost, 0) AS prev_cost, a.cost - coalesce(b.cost, 0) AS change,
       CASE WHEN coalesce(b.cost, 0) <> 0 THEN (a.cost - b.cost)::DOUBLE / b.cost END AS change_rate
FROM w a LEFT JOIN w b ON a.Site IS NOT DISTINCT FROM b.Site AND b.week = a.week - INTERVAL 7 DAY
"""

ROLLING_7DAY_CTR_PER_CAMPAIGN_SQL = """
WITH d AS (SELECT Campaign, Date, coalesce(sum(Clicks), 0) AS clicks, coalesce(sum(Impressions), 0) AS imps
           FROM ad_daily WHERE Campaign IS NOT NULL GROUP BY Campaign, Date)
SELECT a.Campaign, a.Date, sum(b.clicks) AS clicks_7d, sum(b.imps) AS impressions_7d,
       CASE WHEN sum(b.imps) <> 0 THEN sum(b.clicks)::DOUBLE / sum(b.imps) END AS ctr_7d
FROM d a JOIN d b ON a.Campaign = b.Campaign AND b.Date BETWEEN a.Date - 6 AND a.Date
GROUP BY a.Campaign, a.Date
"""

SPEND_ANOMALIES_PER_CAMPAIGN_SQL = """
WITH d AS (SELECT Campaign, Date, coalesce(sum(Cost), 0) AS cost FROM ad_daily
           WHERE Campaign IS NOT NULL GROUP BY Campaign, Date),
b AS (SELECT a.Campaign, a.Date, a.cost, count(p.Date) AS active,
             coalesce(sum(p.cost), 0)::HUGEINT AS s1, coalesce(sum(p.cost::HUGEINT * p.cost), 0)::HUGEINT AS s2
      FROM d a LEFT JOIN d p ON p.Campaign = a.Campaign AND p.Date BETWEEN a.Date - 28 AND a.Date - 1
      GROUP BY a.Campaign, a.Date, a.cost),
s AS (SELECT *, s1 / 28 AS mean, sqrt((28 * s2 - s1 * s1)::DOUBLE) / 28 AS std FROM b)
SELECT Campaign, Date, cost, mean, std, (cost - mean) / std AS z
FROM s WHERE active >= 7 AND std > 0 AND abs((cost - mean) / std) > 3
"""

BRAND_SITE_MONTH_ROLLUP_SQL = """
WITH a AS (SELECT Site, Brand_Name, date_trunc('month', Date)::DATE AS month, Cost, Revenue FROM ad_daily)
SELECT 'site_brand_month' AS level, Site, Brand_Name, month, coalesce(sum(Cost), 0) AS cost,
       coalesce(sum(Revenue), 0) AS revenue, count(*) AS rows FROM a GROUP BY Site, Brand_Name, month
UNION ALL
SELECT 'site_month', Site, NULL, month, coalesce(sum(Cost), 0), coalesce(sum(Revenue), 0), count(*)
FROM a GROUP BY Site, month
UNION ALL
SELECT 'site', Site, NULL, NULL, coalesce(sum(Cost), 0), coalesce(sum(Revenue), 0), count(*) FROM a GROUP BY Site
UNION ALL
SELECT 'total', NULL, NULL, NULL, coalesce(sum(Cost), 0), coalesce(sum(Revenue), 0), count(*) FROM a
"""

NEW_PRODUCTS_FIRST_SEEN_SQL = """
WITH f AS (SELECT Product_Id, Site, min(Date) AS first_day FROM ad_daily
           WHERE Product_Id IS NOT NULL AND Site IS NOT NULL GROUP BY ALL)
SELECT f.Product_Id, f.Site, f.first_day, coalesce(sum(a.Cost), 0) AS first_week_cost, count(*) AS first_week_rows
FROM f JOIN ad_daily a ON a.Product_Id = f.Product_Id AND a.Site = f.Site
 AND a.Date >= f.first_day AND a.Date < f.first_day + 7
GROUP BY f.Product_Id, f.Site, f.first_day
"""

CAMPAIGN_SITE_OVERLAP_SQL = """
WITH s AS (SELECT Campaign, Site, count(*) AS rows, coalesce(sum(Cost), 0) AS cost, min(Date) AS first_day,
                  max(Date) AS last_day
           FROM ad_daily WHERE Campaign IS NOT NULL AND Site IS NOT NULL GROUP BY Campaign, Site)
SELECT * FROM s WHERE Campaign IN (SELECT Campaign FROM s GROUP BY Campaign HAVING count(*) >= 2)
"""

MISSING_DAYS_PER_SITE_SQL = """
WITH p AS (SELECT DISTINCT Site, Date FROM ad_daily WHERE Site IS NOT NULL),
span AS (SELECT Site, min(Date) AS lo, max(Date) AS hi FROM p GROUP BY Site),
cal AS (SELECT Site, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day FROM span),
m AS (SELECT c.Site, c.day FROM cal c ANTI JOIN p ON p.Site = c.Site AND p.Date = c.day),
g AS (SELECT *, day - (row_number() OVER (PARTITION BY Site ORDER BY day))::INTEGER AS grp FROM m)
SELECT Site, day, min(day) OVER (PARTITION BY Site, grp) AS gap_start, max(day) OVER (PARTITION BY Site, grp) AS gap_end
FROM g
"""

CAMPAIGN_LIST_PER_DAY_SQL = """
SELECT Site, Date,
       coalesce(array_to_string(list_sort(list_distinct(list(Campaign) FILTER (WHERE Campaign IS NOT NULL))), ','), '')
         AS campaigns,
       count(DISTINCT Campaign) AS n_campaigns
FROM ad_daily GROUP BY Site, Date
"""

DAY_SHARD_LABELS_SQL = """
SELECT DISTINCT Date, 'ad_total_' || strftime(Date, '%Y%m%d') AS label FROM ad_daily
"""


def competing_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Products for which several campaigns bid on one keyword on the same day and marketplace, with the spend."""
    key = ["Site", "Keyword", "Product_Id"]
    rows = read_table(spark, root, "ad_daily").dropna(subset=[*key, "Campaign"])
    per_campaign = rows.groupBy(*key, "Date", "Campaign").agg(total("Clicks").alias("clicks"), total("Cost").alias("cost"))
    clashes = per_campaign.groupBy(*key, "Date").agg(
        F.collect_list("Campaign").alias("campaigns"), F.sum("clicks").alias("clicks"), F.sum("cost").alias("cost")) \
        .filter(F.size("campaigns") > 1)
    return clashes.groupBy(*key).agg(
        F.count(F.lit(1)).alias("clash_days"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("campaigns")))).alias("campaigns"),
        F.sum("clicks").alias("clicks"), F.sum("cost").alias("cost"))


COMPETING_CAMPAIGNS_SQL = """
WITH r AS (SELECT * FROM ad_daily WHERE Site IS NOT NULL AND Keyword IS NOT NULL AND Product_Id IS NOT NULL
                                    AND Campaign IS NOT NULL),
d AS (SELECT Site, Keyword, Product_Id, Date FROM r GROUP BY ALL HAVING count(DISTINCT Campaign) > 1)
SELECT Site, Keyword, Product_Id, count(DISTINCT Date) AS clash_days, list_sort(list(DISTINCT Campaign)) AS campaigns,
       coalesce(sum(Clicks), 0) AS clicks, coalesce(sum(Cost), 0) AS cost
FROM r JOIN d USING (Site, Keyword, Product_Id, Date)
GROUP BY Site, Keyword, Product_Id
"""
