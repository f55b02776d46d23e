"""Data-quality checks, lookups and selections that prepare or audit the table jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adshard.functions import clean_product_no, normalize_text, parse_count, parse_report_day, total
from adshard.operators.relational import days_for_keys, lookup_scalar, match_keys, scan_date_range
from adshard.operators.rewrite import read_partitioned
from adshard.plans.maintenance import delete_list, reduce_keyword_mapping
from adshard.schema import AD_DAILY_COLUMNS, AD_DAILY_SCHEMA, COUPANG, DELETE_SHEET
from adshard.session import ship_package, work_dir
from adshard.sources.tables import read_table

IDENTITY_COLUMNS = ["Date", "Account_Id", "Site", "Campaign", "Ad_Group", "Product_Id", "Keyword", "Ad_Type"]


def _ad(spark, root):
    return read_table(spark, root, "ad_daily")


def ad_rows_in_date_range(spark: SparkSession, root: str, start=_dt.date(2022, 3, 10),
                          end=_dt.date(2022, 4, 1)) -> DataFrame:
    """Daily rows with ``start <= Date < end``, unchanged."""
    return scan_date_range(_ad(spark, root), start, end)


def keyword_category_max(spark: SparkSession, root: str) -> DataFrame:
    """One row per KeyWord (NULL included) with each level's maximum taken separately."""
    km = read_table(spark, root, "keyword_mapping")
    return km.groupBy("KeyWord").agg(*[F.max(c).alias(c) for c in ("Depth_1", "Depth_2", "Depth_3")])


def listed_campaign_days(spark: SparkSession, root: str) -> DataFrame:
    """For each campaign on the delete sheet, the days it has rows on, on any marketplace."""
    keys = delete_list(read_table(spark, root, "delete_requests"))
    return days_for_keys(_ad(spark, root), keys, {"Campaign": "Campaign"})


def campaign_rows_in_list(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows whose campaign is on the delete sheet, each row once."""
    keys = delete_list(read_table(spark, root, "delete_requests"))
    return match_keys(_ad(spark, root), keys, {"Campaign": "Campaign"})


def brand_lookup_per_row(spark: SparkSession, root: str) -> DataFrame:
    """For every NULL-brand row, how many mapping rows its key has and the single match's values."""
    rows = _ad(spark, root).filter(F.col("Brand_Name").isNull()).select("Date", "Site", "Product_Id")
    looked = lookup_scalar(rows, read_table(spark, root, "brand_mapping"), ["Product_Id", "Site"],
                           ["Brand_Name", "Product_Name"])
    return looked.select("Date", "Site", "Product_Id", F.col("_lk_n").alias("match_count"),
                         F.col("_lk_Brand_Name").alias("mapped_brand"), F.col("_lk_Product_Name").alias("mapped_name"))


def unmapped_products(spark: SparkSession, root: str) -> DataFrame:
    """Products per marketplace seen in daily rows with no brand mapping row."""
    per_key = (_ad(spark, root).filter(F.col("Product_Id").isNotNull() & F.col("Site").isNotNull())
               .groupBy("Product_Id", "Site").agg(F.count(F.lit(1)).alias("rows"), total("Cost").alias("cost"),
                                                  F.min("Date").alias("first_day"), F.max("Date").alias("last_day")))
    keys = read_table(spark, root, "brand_mapping").select("Product_Id", "Site").distinct()
    return per_key.join(keys, ["Product_Id", "Site"], "left_anti")


def brand_mapping_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Mapping keys with several rows: row count, distinct values, conflict flag and brands."""
    bm = read_table(spark, root, "brand_mapping")
    g = bm.groupBy("Product_Id", "Site").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.struct("Brand_Name", "Product_Name")).alias("distinct_rows"),
        F.array_sort(F.collect_set("Brand_Name")).alias("brands"))
    return g.filter(F.col("rows") >= 2).select("Product_Id", "Site", "rows", "distinct_rows",
                                               (F.col("distinct_rows") > 1).alias("conflict"), "brands")


def keyword_mapping_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Keywords with several distinct category triples, their per-level maxima and whether that triple exists."""
    km = read_table(spark, root, "keyword_mapping").filter(F.col("KeyWord").isNotNull())
    triples = km.select("KeyWord", "Depth_1", "Depth_2", "Depth_3").distinct()
    agg = triples.groupBy("KeyWord").agg(
        F.count(F.lit(1)).alias("variants"), F.max("Depth_1").alias("max_d1"),
        F.max("Depth_2").alias("max_d2"), F.max("Depth_3").alias("max_d3")).filter(F.col("variants") >= 2)
    t = triples.withColumnsRenamed({"KeyWord": "_k", "Depth_1": "_d1", "Depth_2": "_d2", "Depth_3": "_d3"})
    found = agg.join(t, (F.col("KeyWord") == F.col("_k")) & F.col("max_d1").eqNullSafe(F.col("_d1"))
                     & F.col("max_d2").eqNullSafe(F.col("_d2")) & F.col("max_d3").eqNullSafe(F.col("_d3")),
                     "left")
    return found.select("KeyWord", "variants", "max_d1", "max_d2", "max_d3",
                        F.col("_k").isNotNull().alias("triple_exists"))


def unmapped_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Keywords in daily rows with no exact keyword mapping row, with their rows, spend and clicks."""
    per_kw = (_ad(spark, root).filter(F.col("Keyword").isNotNull()).groupBy("Keyword").agg(
        F.count(F.lit(1)).alias("rows"), total("Cost").alias("cost"), total("Clicks").alias("clicks"),
        F.min("Date").alias("first_day")))
    mapped = read_table(spark, root, "keyword_mapping").filter(F.col("KeyWord").isNotNull()) \
        .select(F.col("KeyWord").alias("_k")).distinct()
    return per_kw.join(mapped, F.col("Keyword") == F.col("_k"), "left_anti")


def duplicate_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows occurring more than once with every column equal, and their number of copies.

    Most rows have no copy, so counting before the shuffle would only hold all rows of a large input split in memory.
    """
    return (_ad(spark, root).repartition(*AD_DAILY_COLUMNS).groupBy(*AD_DAILY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def latest_loads(ad: DataFrame) -> DataFrame:
    """One row per report-line identity: the latest load, then most clicks, then most cost.

    Remaining ties go to the smallest values of the other columns in table order,
    NULL first; identical repeats collapse to one.
    """
    rest = [c for c in AD_DAILY_COLUMNS if c not in IDENTITY_COLUMNS + ["Loaded_At", "Clicks", "Cost"]]
    order = [F.col("Loaded_At").desc_nulls_last(), F.col("Clicks").desc_nulls_last(),
             F.col("Cost").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in rest]
    w = Window.partitionBy(*IDENTITY_COLUMNS).orderBy(*order)
    return ad.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select(*AD_DAILY_COLUMNS)


def dedupe_fact_latest_load(spark: SparkSession, root: str) -> DataFrame:
    """The daily table without repeats and superseded reloads, written partitioned by Date.

    Rows are placed by ranges of the identity columns, day first. That keeps all loads of a line together and
    gives each task few days to write, so one shuffle serves both.
    """
    path = work_dir(spark, "dedupe_fact_latest_load")
    placed = _ad(spark, root).repartitionByRange(*IDENTITY_COLUMNS)
    latest_loads(placed).write.partitionBy("Date").parquet(path)
    return read_partitioned(spark, path, AD_DAILY_SCHEMA)


def report_line_days(lines: DataFrame) -> DataFrame:
    """Report lines with their parsed ``day`` (NULL when unreadable)."""
    return lines.withColumn("day", parse_report_day("report_day"))


def report_table_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Clicks and cost per account and day, delivered report against daily table."""
    lines = read_table(spark, root, "report_lines").distinct()
    rep = (report_line_days(lines).filter(F.col("day").isNotNull())
           .groupBy(F.col("account_id").alias("account"), "day")
           .agg(total(parse_count("clicks")).alias("report_clicks"), total(parse_count("cost")).alias("report_cost")))
    tab = (_ad(spark, root).groupBy(F.col("Account_Id").alias("account"), F.col("Date").alias("day"))
           .agg(total("Clicks").alias("table_clicks"), total("Cost").alias("table_cost")))
    both = rep.join(tab, ["account", "day"], "full_outer")
    z = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in
         ("report_clicks", "report_cost", "table_clicks", "table_cost")}
    both = both.withColumns(z)
    return both.select("account", "day", *z.keys(),
                       ((F.col("report_clicks") == F.col("table_clicks"))
                        & (F.col("report_cost") == F.col("table_cost"))).alias("match"))


def delete_impact_preview(spark: SparkSession, root: str, site: str = COUPANG) -> DataFrame:
    """Per listed campaign and day: rows and spend the delete would remove, and rows that stay."""
    keys = delete_list(read_table(spark, root, "delete_requests"))
    rows = match_keys(_ad(spark, root), keys, {"Campaign": "Campaign"})
    hit = F.coalesce(F.col("Site") == site, F.lit(False))
    return rows.groupBy("Campaign", "Date").agg(
        F.count_if(hit).alias("deleted_rows"), total(F.when(hit, F.col("Cost"))).alias("deleted_cost"),
        F.count_if(~hit).alias("kept_rows"))


def delete_list_audit(spark: SparkSession, root: str, site: str = COUPANG) -> DataFrame:
    """Each distinct delete-sheet entry checked against the daily table before deleting."""
    req = read_table(spark, root, "delete_requests").filter(F.col("sheet_name") == DELETE_SHEET)
    entries = req.groupBy("Campaign").agg(F.count(F.lit(1)).alias("entries"))
    ad = _ad(spark, root)
    hit = F.coalesce(F.col("Site") == site, F.lit(False))
    per_campaign = ad.filter(F.col("Campaign").isNotNull()).groupBy("Campaign").agg(
        F.count_if(hit).alias("coupang_rows"), F.count_if(~hit).alias("other_rows"))
    out = entries.join(per_campaign, "Campaign", "left")
    names = ad.select(F.col("Campaign").alias("_t")).filter(F.col("_t").isNotNull()).distinct()
    trimmed = F.trim("Campaign")
    out = out.join(names, (trimmed == F.col("_t")) & (trimmed != F.col("Campaign")), "left")
    out = out.withColumns({"coupang_rows": F.coalesce("coupang_rows", F.lit(0)).cast("bigint"),
                           "other_rows": F.coalesce("other_rows", F.lit(0)).cast("bigint")})
    status = (F.when(F.col("Campaign").isNull(), "null")
              .when(F.col("coupang_rows") + F.col("other_rows") == 0, "absent")
              .when(F.col("coupang_rows") == 0, "other_site_only").otherwise("found"))
    return out.select("Campaign", "entries", "coupang_rows", "other_rows",
                      F.coalesce(F.col("_t").isNotNull(), F.lit(False)).alias("trimmed_match"), status.alias("status"))


def keyword_normalized_matches(spark: SparkSession, root: str) -> DataFrame:
    """Keywords that miss the mapping exactly but match it after case, spacing and Unicode normalization."""
    ship_package(spark)
    km = read_table(spark, root, "keyword_mapping").filter(F.col("KeyWord").isNotNull()).select("KeyWord").distinct()
    per_kw = (_ad(spark, root).filter(F.col("Keyword").isNotNull()).groupBy("Keyword")
              .agg(F.count(F.lit(1)).alias("rows")))
    km = km.select(F.col("KeyWord").alias("_k"))
    unmapped = per_kw.join(km, F.col("Keyword") == F.col("_k"), "left_anti")
    unmapped = unmapped.withColumn("_norm", normalize_text("Keyword"))
    mapped = km.withColumn("_norm", normalize_text("_k"))
    joined = unmapped.join(mapped, "_norm")
    return joined.groupBy("Keyword", "rows").agg(F.array_sort(F.collect_set("_k")).alias("candidates")) \
        .select("Keyword", "candidates", "rows")


def keyword_category_tree_counts(spark: SparkSession, root: str) -> DataFrame:
    """Keywords and spend per category path of the reduced keyword mapping."""
    reduced = reduce_keyword_mapping(read_table(spark, root, "keyword_mapping"))
    spend = (_ad(spark, root).filter(F.col("Keyword").isNotNull()).groupBy(F.col("Keyword").alias("_kw"))
             .agg(F.sum("Cost").alias("_cost")))
    joined = reduced.join(spend, F.col("KeyWord") == F.col("_kw"), "left")
    return joined.groupBy("Depth_1", "Depth_2", "Depth_3").agg(
        F.count(F.lit(1)).alias("keywords"), total("_cost").alias("cost"))


def overlapping_report_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Account days delivered in two or more report files."""
    lines = report_line_days(read_table(spark, root, "report_lines")).filter(F.col("day").isNotNull())
    g = lines.groupBy("account_id", "day").agg(F.array_sort(F.collect_set("file_id")).alias("files"),
                                              F.count(F.lit(1)).alias("lines"))
    return g.filter(F.size("files") >= 2)


def report_distinct_days(spark: SparkSession, root: str) -> DataFrame:
    """Distinct report-day texts with their parsed day and line counts."""
    g = read_table(spark, root, "report_lines").groupBy("report_day").agg(F.count(F.lit(1)).alias("lines"))
    return g.select("report_day", parse_report_day("report_day").alias("day"), "lines")


def parse_report_days(spark: SparkSession, root: str) -> DataFrame:
    """Every report line's day cell with its parsed date, NULL when unreadable."""
    lines = read_table(spark, root, "report_lines")
    return lines.select("file_id", "line_no", "report_day", parse_report_day("report_day").alias("day"))


def product_sheet_problems(rows: DataFrame) -> DataFrame:
    """Every product-sheet row with its cleaned ``product_id`` and first ``problem`` (NULL when valid)."""
    w = Window.partitionBy(*[F.col(c) for c in ("product_no", "product_name", "brand", "site")]) \
        .orderBy("sheet_row_id")
    pid = clean_product_no("product_no")
    problem = (F.when(F.col("product_no").isNull() | (F.trim("product_no") == ""), "missing_id")
               .when(~pid.rlike(r"^[0-9]+\z"), "bad_id")
               .when(F.col("brand").isNull() | (F.trim("brand") == ""), "missing_brand")
               .when(F.row_number().over(w) > 1, "repeat"))
    return rows.select("*", pid.alias("product_id"), problem.alias("problem"))


def validate_product_sheet(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Flag each product-sheet row's first problem; invalid rows are written to a quarantine table."""
    checked = product_sheet_problems(read_table(spark, root, "product_sheet_rows"))
    target = quarantine or work_dir(spark, "product_sheet_quarantine")
    checked.filter(F.col("problem").isNotNull()).write.mode("append").parquet(target)
    return checked.select("sheet_row_id", "product_id", "problem", F.col("problem").isNull().alias("valid"))


# ---------------------------------------------------------------- expected results as SQL (DuckDB dialect)

AD_ROWS_IN_DATE_RANGE_SQL = """
SELECT * FROM ad_daily WHERE Date >= DATE '2022-03-10' AND Date < DATE '2022-04-01'
"""

KEYWORD_CATEGORY_MAX_SQL = """
SELECT KeyWord, max(Depth_1) AS Depth_1, max(Depth_2) AS Depth_2, max(Depth_3) AS Depth_3
FROM keyword_mapping GROUP BY KeyWord
"""

LISTED_CAMPAIGN_DAYS_SQL = """
SELECT DISTINCT a.Campaign, a.Date FROM ad_daily a
WHERE a.Campaign IN (SELECT Campaign FROM delete_requests WHERE sheet_name = '삭제 대상' AND Campaign IS NOT NULL)
"""

CAMPAIGN_ROWS_IN_LIST_SQL = """
SELECT * FROM ad_daily
WHERE Campaign IN (SELECT Campaign FROM delete_requests WHERE sheet_name = '삭제 대상' AND Campaign IS NOT NULL)
"""

BRAND_LOOKUP_PER_ROW_SQL = """
WITH m AS (SELECT Product_Id, Site, count(*) AS n, any_value(Brand_Name) AS b, any_value(Product_Name) AS p
           FROM brand_mapping WHERE Product_Id IS NOT NULL GROUP BY Product_Id, Site)
SELECT a.Date, a.Site, a.Product_Id, coalesce(m.n, 0) AS match_count,
       CASE WHEN m.n = 1 THEN m.b END AS mapped_brand, CASE WHEN m.n = 1 THEN m.p END AS mapped_name
FROM ad_daily a LEFT JOIN m ON a.Product_Id = m.Product_Id AND a.Site = m.Site
WHERE a.Brand_Name IS NULL
"""

UNMAPPED_PRODUCTS_SQL = """
SELECT Product_Id, Site, count(*) AS rows, coalesce(sum(Cost), 0) AS cost, min(Date) AS first_day,
       max(Date) AS last_day
FROM ad_daily a
WHERE Product_Id IS NOT NULL AND Site IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM brand_mapping m WHERE m.Product_Id = a.Product_Id AND m.Site = a.Site)
GROUP BY Product_Id, Site
"""

BRAND_MAPPING_CONFLICTS_SQL = """
SELECT Product_Id, Site, count(*) AS rows,
       count(DISTINCT (coalesce(Brand_Name, chr(0)) || chr(1) || coalesce(Product_Name, chr(0)))
             || CASE WHEN Brand_Name IS NULL THEN 'n' ELSE 'v' END
             || CASE WHEN Product_Name IS NULL THEN 'n' ELSE 'v' END) AS distinct_rows,
       count(DISTINCT (coalesce(Brand_Name, chr(0)) || chr(1) || coalesce(Product_Name, chr(0)))
             || CASE WHEN Brand_Name IS NULL THEN 'n' ELSE 'v' END
             || CASE WHEN Product_Name IS NULL THEN 'n' ELSE 'v' END) > 1 AS conflict,
       coalesce(list_sort(list_distinct(list(Brand_Name) FILTER (WHERE Brand_Name IS NOT NULL))), []) AS brands
FROM brand_mapping GROUP BY Product_Id, Site HAVING count(*) >= 2
"""

KEYWORD_MAPPING_CONFLICTS_SQL = """
WITH t AS (SELECT DISTINCT KeyWord, Depth_1, Depth_2, Depth_3 FROM keyword_mapping WHERE KeyWord IS NOT NULL),
g AS (SELECT KeyWord, count(*) AS variants, max(Depth_1) AS max_d1, max(Depth_2) AS max_d2, max(Depth_3) AS max_d3
      FROM t GROUP BY KeyWord HAVING count(*) >= 2)
SELECT g.*, EXISTS (SELECT 1 FROM t WHERE t.KeyWord = g.KeyWord AND t.Depth_1 IS NOT DISTINCT FROM g.max_d1
                    AND t.Depth_2 IS NOT DISTINCT FROM g.max_d2 AND t.Depth_3 IS NOT DISTINCT FROM g.max_d3)
       AS triple_exists
FROM g
"""

UNMAPPED_KEYWORDS_SQL = """
SELECT Keyword, count(*) AS rows, coalesce(sum(Cost), 0) AS cost, coalesce(sum(Clicks), 0) AS clicks,
       min(Date) AS first_day
FROM ad_daily a
WHERE Keyword IS NOT NULL AND NOT EXISTS (SELECT 1 FROM keyword_mapping k WHERE k.KeyWord = a.Keyword)
GROUP BY Keyword
"""

DUPLICATE_FACT_ROWS_SQL = """
SELECT *, count(*) AS copies FROM ad_daily GROUP BY ALL HAVING count(*) >= 2
"""

DEDUPE_FACT_LATEST_LOAD_SQL = """
SELECT Date, Account_Id, Site, Campaign, Ad_Group, Product_Id, Brand_Name, Product_Name, Keyword, Ad_Type,
       K_Type_D1, K_Type_D2, K_Type_D3, Impressions, Clicks, Cost, Conversions, Revenue, Loaded_At
FROM (SELECT *, row_number() OVER (
        PARTITION BY Date, Account_Id, Site, Campaign, Ad_Group, Product_Id, Keyword, Ad_Type
        ORDER BY Loaded_At DESC NULLS LAST, Clicks DESC NULLS LAST, Cost DESC NULLS LAST,
                 Brand_Name ASC NULLS FIRST, Product_Name ASC NULLS FIRST, K_Type_D1 ASC NULLS FIRST,
                 K_Type_D2 ASC NULLS FIRST, K_Type_D3 ASC NULLS FIRST, Impressions ASC NULLS FIRST,
                 Conversions ASC NULLS FIRST, Revenue ASC NULLS FIRST) AS r
      FROM ad_daily)
WHERE r = 1
"""

# Report-day parsing in SQL: the same formats as the library's parse_report_day.
_DAY = """CASE
  WHEN regexp_full_match(trim(report_day), '[0-9]{8}') THEN try_strptime(trim(report_day), '%Y%m%d')::DATE
  WHEN regexp_full_match(trim(report_day), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    THEN try_strptime(trim(report_day), '%Y-%m-%d')::DATE
  WHEN regexp_full_match(trim(report_day), '[0-9]{4}[.][0-9]{2}[.][0-9]{2}')
    THEN try_strptime(trim(report_day), '%Y.%m.%d')::DATE
  WHEN regexp_full_match(trim(report_day), '[0-9]{1,7}') AND trim(report_day)::INTEGER BETWEEN 1 AND 2958465
    THEN DATE '1899-12-30' + trim(report_day)::INTEGER
END"""

REPORT_TABLE_RECONCILIATION_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM report_lines),
d AS (SELECT account_id AS account, {_DAY} AS day, clicks, cost FROM l),
r AS (SELECT account, day,
             coalesce(sum(TRY_CAST(replace(clicks, ',', '') AS BIGINT)), 0) AS report_clicks,
             coalesce(sum(TRY_CAST(replace(cost, ',', '') AS BIGINT)), 0) AS report_cost
      FROM d WHERE day IS NOT NULL GROUP BY account, day),
t AS (SELECT Account_Id AS account, Date AS day, coalesce(sum(Clicks), 0) AS table_clicks,
             coalesce(sum(Cost), 0) AS table_cost FROM ad_daily GROUP BY ALL)
SELECT coalesce(r.account, t.account) AS account, coalesce(r.day, t.day) AS day,
       coalesce(report_clicks, 0) AS report_clicks, coalesce(report_cost, 0) AS report_cost,
       coalesce(table_clicks, 0) AS table_clicks, coalesce(table_cost, 0) AS table_cost,
       coalesce(report_clicks, 0) = coalesce(table_clicks, 0) AND coalesce(report_cost, 0) = coalesce(table_cost, 0)
         AS match
FROM r FULL OUTER JOIN t ON r.account = t.account AND r.day = t.day
"""

DELETE_IMPACT_PREVIEW_SQL = """
SELECT Campaign, Date, count(*) FILTER (WHERE Site = '쿠팡') AS deleted_rows,
       coalesce(sum(Cost) FILTER (WHERE Site = '쿠팡'), 0) AS deleted_cost,
       count(*) FILTER (WHERE Site IS NULL OR Site <> '쿠팡') AS kept_rows
FROM ad_daily
WHERE Campaign IN (SELECT Campaign FROM delete_requests WHERE sheet_name = '삭제 대상' AND Campaign IS NOT NULL)
GROUP BY Campaign, Date
"""

DELETE_LIST_AUDIT_SQL = """
WITH e AS (SELECT Campaign, count(*) AS entries FROM delete_requests WHERE sheet_name = '삭제 대상' GROUP BY Campaign),
c AS (SELECT e.Campaign, e.entries,
             (SELECT count(*) FROM ad_daily a WHERE a.Campaign = e.Campaign AND a.Site = '쿠팡') AS coupang_rows,
             (SELECT count(*) FROM ad_daily a WHERE a.Campaign = e.Campaign AND (a.Site IS NULL OR a.Site <> '쿠팡'))
               AS other_rows,
             coalesce(e.Campaign <> trim(e.Campaign)
                      AND EXISTS (SELECT 1 FROM ad_daily a WHERE a.Campaign = trim(e.Campaign)), false) AS trimmed_match
      FROM e)
SELECT *, CASE WHEN Campaign IS NULL THEN 'null' WHEN coupang_rows + other_rows = 0 THEN 'absent'
               WHEN coupang_rows = 0 THEN 'other_site_only' ELSE 'found' END AS status
FROM c
"""

KEYWORD_CATEGORY_TREE_COUNTS_SQL = """
WITH k AS (SELECT KeyWord, max(Depth_1) AS Depth_1, max(Depth_2) AS Depth_2, max(Depth_3) AS Depth_3
           FROM keyword_mapping WHERE KeyWord IS NOT NULL GROUP BY KeyWord),
s AS (SELECT Keyword, sum(Cost) AS cost FROM ad_daily WHERE Keyword IS NOT NULL GROUP BY Keyword)
SELECT Depth_1, Depth_2, Depth_3, count(*) AS keywords, coalesce(sum(s.cost), 0) AS cost
FROM k LEFT JOIN s ON s.Keyword = k.KeyWord GROUP BY Depth_1, Depth_2, Depth_3
"""

OVERLAPPING_REPORT_DELIVERIES_SQL = f"""
WITH l AS (SELECT account_id, {_DAY} AS day, file_id FROM report_lines)
SELECT account_id, day, list_sort(list_distinct(list(file_id))) AS files, count(*) AS lines
FROM l WHERE day IS NOT NULL GROUP BY account_id, day HAVING count(DISTINCT file_id) >= 2
"""

REPORT_DISTINCT_DAYS_SQL = f"""
SELECT report_day, {_DAY} AS day, count(*) AS lines FROM report_lines GROUP BY report_day
"""

PARSE_REPORT_DAYS_SQL = f"""
SELECT file_id, line_no, report_day, {_DAY} AS day FROM report_lines
"""

VALIDATE_PRODUCT_SHEET_SQL = """
WITH p AS (SELECT *, regexp_replace(trim(product_no), '^([0-9]+)\\.0$', '\\1') AS product_id,
                  row_number() OVER (PARTITION BY product_no, product_name, brand, site ORDER BY sheet_row_id) AS k
           FROM product_sheet_rows),
q AS (SELECT sheet_row_id, product_id,
             CASE WHEN product_no IS NULL OR trim(product_no) = '' THEN 'missing_id'
                  WHEN NOT regexp_full_match(product_id, '[0-9]+') THEN 'bad_id'
                  WHEN brand IS NULL OR trim(brand) = '' THEN 'missing_brand'
                  WHEN k > 1 THEN 'repeat' END AS problem
      FROM p)
SELECT sheet_row_id, product_id, problem, problem IS NULL AS valid FROM q
"""
