"""The table maintenance jobs: backfills, deletes and mapping inserts.

Each job is declared once as a mutation (what it selects and what it sets) and
persisted with :func:`adshard.operators.rewrite.rewrite_days`, which rewrites only
the days holding selected rows and reports the selected rows per day. A job over
a date range reads only the partitions in range.

The functions taking ``(spark, root)`` run a job end to end on the tables stored
as ``<root>/<name>.parquet``: they load the daily table into a day-partitioned work
table under the session's checkpoint folder, run the job there and return the
resulting table.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adshard.functions import sheet_product_id, total
from adshard.operators.mutations import (
    Mutation, apply, join_update, keys_delete, lookup_update, where_delete, where_update,
)
from adshard.operators.relational import in_date_range, max_per_key
from adshard.operators.rewrite import (
    RewriteResult, copy_partitioned, count_hits, finish_open_swaps, read_partitioned, rewrite_days, store_partitioned,
)
from adshard.schema import (
    AD_DAILY_SCHEMA, BRAND_MAPPING_COLUMNS, BRAND_MAPPING_SCHEMA, COUPANG, DELETE_SHEET, ELEVENST,
    MANUAL_KEYWORD, WEMAKEPRICE,
)
from adshard.session import hadoop_fs, work_dir
from adshard.sources.tables import read_table

log = logging.getLogger(__name__)

# Default scopes of the five table jobs (end days excluded).
BRAND_RANGE = (_dt.date(2022, 3, 10), _dt.date(2022, 4, 1))
WMP_RANGE = (_dt.date(2021, 1, 1), _dt.date(2022, 3, 1))
KEYWORD_RANGE = (_dt.date(2021, 3, 10), _dt.date(2022, 4, 1))
SITE_DELETE_RANGE = (_dt.date(2022, 2, 5), _dt.date(2022, 4, 1))

DUPLICATE_KEY_MESSAGE = "mapping key has several rows"


class DuplicateMappingKey(RuntimeError):
    """A row selected for a brand backfill has several brand mapping rows."""


# ---------------------------------------------------------------- mapping preparation

def reduce_keyword_mapping(keyword_mapping: DataFrame) -> DataFrame:
    """One row per non-NULL KeyWord with the maximum of each level taken separately."""
    return max_per_key(keyword_mapping.filter(F.col("KeyWord").isNotNull()), ["KeyWord"],
                       ["Depth_1", "Depth_2", "Depth_3"])


def unique_brand_mapping(brand_mapping: DataFrame) -> DataFrame:
    """The brand mapping without exact repeats and without keys that still have several rows."""
    distinct = brand_mapping.select(*BRAND_MAPPING_COLUMNS).distinct()
    counts = distinct.groupBy("Product_Id", "Site").agg(F.count(F.lit(1)).alias("_n"))
    return (distinct.join(counts.filter(F.col("_n") == 1).drop("_n"),
                          ["Product_Id", "Site"], "left_semi")
            .select(*BRAND_MAPPING_COLUMNS))


def delete_list(requests: DataFrame, sheet: str = DELETE_SHEET) -> DataFrame:
    """Distinct non-NULL campaign names listed on ``sheet`` of the delete workbook."""
    return (requests.filter((F.col("sheet_name") == sheet) & F.col("Campaign").isNotNull())
            .select("Campaign").distinct())


# ---------------------------------------------------------------- the five jobs

def wmp_ad_type_job(site: str = WEMAKEPRICE, value: str = MANUAL_KEYWORD,
                    start: Any = WMP_RANGE[0], end: Any = WMP_RANGE[1]) -> Mutation:
    """Set ``Ad_Type = value`` on ``site`` rows in range that have a keyword but no ad type."""
    where = (in_date_range(start, end) & (F.col("Site") == site) & F.col("Ad_Type").isNull()
             & F.col("Keyword").isNotNull())
    return where_update("backfill_wmp_ad_type", {"Ad_Type": F.lit(value)}, where)


def brand_names_job(brand_mapping: DataFrame, start: Any = BRAND_RANGE[0], end: Any = BRAND_RANGE[1],
                    fail_on_duplicates: bool = True, skip_days: Sequence[_dt.date] = ()) -> Mutation:
    """Fill Brand_Name and Product_Name of NULL-brand rows in range from the brand mapping.

    Both columns take the single mapping row of ``(Product_Id, Site)``, or NULL
    without one (erasing an old product name). A selected row whose key has several
    mapping rows fails the job when ``fail_on_duplicates`` is set. ``skip_days`` stay as they are.
    """
    where = in_date_range(start, end) & F.col("Brand_Name").isNull() & ~F.col("Date").isin(list(skip_days))
    return lookup_update("backfill_brand_names", brand_mapping, ["Product_Id", "Site"],
                         {"Brand_Name": "Brand_Name", "Product_Name": "Product_Name"}, where,
                         fail_on_duplicates)


def keyword_categories_job(keyword_mapping: DataFrame, start: Any = KEYWORD_RANGE[0],
                           end: Any = KEYWORD_RANGE[1]) -> Mutation:
    """Fill the three category levels of rows in range with no level 1 and a mapped keyword.

    The mapping is reduced per keyword first; matched rows take all three levels,
    NULL included; unmatched rows keep theirs.
    """
    where = in_date_range(start, end) & F.col("K_Type_D1").isNull()
    return join_update("backfill_keyword_categories", reduce_keyword_mapping(keyword_mapping),
                       {"Keyword": "KeyWord"},
                       {"K_Type_D1": "Depth_1", "K_Type_D2": "Depth_2", "K_Type_D3": "Depth_3"}, where)


def site_days_delete_job(site: str = COUPANG, start: Any = SITE_DELETE_RANGE[0],
                         end: Any = SITE_DELETE_RANGE[1]) -> Mutation:
    """Delete every row of ``site`` in range; NULL and padded sites stay."""
    return where_delete("delete_site_days", in_date_range(start, end) & (F.col("Site") == site))


def listed_campaigns_delete_job(requests: DataFrame, site: str = COUPANG, sheet: str = DELETE_SHEET) -> Mutation:
    """Delete ``site`` rows, on any day, whose campaign is listed on ``sheet``."""
    return keys_delete("delete_listed_campaigns", delete_list(requests, sheet), {"Campaign": "Campaign"},
                       F.col("Site") == site)


# ---------------------------------------------------------------- running jobs on a stored table

def run_job(spark: SparkSession, table_path: str, mutations: list[Mutation],
            start: Any = None, end: Any = None, **options: Any) -> RewriteResult:
    """Persist ``mutations`` on the day-partitioned daily table at ``table_path``.

    ``options`` are those of :func:`adshard.operators.rewrite.rewrite_days`. Raises
    :class:`DuplicateMappingKey` when a brand backfill meets a used duplicate key; nothing is written then.
    """
    try:
        result = rewrite_days(spark, table_path, AD_DAILY_SCHEMA, mutations, start, end, **options)
    except Exception as exc:
        if DUPLICATE_KEY_MESSAGE in str(exc):
            raise DuplicateMappingKey(str(exc).splitlines()[0]) from exc
        raise
    for job, day, n in result.affected:
        log.info("%s %s affected %d rows", job, day, n)
    return result


def fill_brand_names(spark: SparkSession, table_path: str, brand_mapping: DataFrame, start: Any = BRAND_RANGE[0],
                     end: Any = BRAND_RANGE[1]) -> RewriteResult:
    """Run the brand backfill on the stored table; each day succeeds or fails by itself.

    A day fails if a selected row's key has several mapping rows, identical ones
    included. It stays as it is and is reported with a count of None.
    """
    finish_open_swaps(spark, table_path)
    repeated = brand_mapping.groupBy("Product_Id", "Site").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    selected = read_partitioned(spark, table_path, AD_DAILY_SCHEMA).filter(
        in_date_range(start, end) & F.col("Brand_Name").isNull())
    failed = sorted(r.Date for r in selected.join(repeated, ["Product_Id", "Site"], "left_semi")
                    .select("Date").distinct().collect())
    job = brand_names_job(brand_mapping, start, end, skip_days=failed)
    result = run_job(spark, table_path, [job], start, end)
    for day in failed:
        log.warning("%s %s failed: %s", job.name, day, DUPLICATE_KEY_MESSAGE)
    result.affected.extend((job.name, day, None) for day in failed)
    return result


def stage_daily_table(spark: SparkSession, root: str, name: str, staged: str | None = None) -> str:
    """Load ``ad_daily`` into a new day-partitioned work table and return its path.

    With ``staged``, the path of a table that holds the same rows by day, that one is copied, which takes no shuffle.
    """
    path = work_dir(spark, name)
    if staged is not None:
        copy_partitioned(spark, staged, path, AD_DAILY_SCHEMA)
    else:
        store_partitioned(read_table(spark, root, "ad_daily"), path)
    return path


def _job_on_copy(spark: SparkSession, root: str, name: str, mutations: list[Mutation],
                 start: Any = None, end: Any = None, staged: str | None = None) -> DataFrame:
    path = stage_daily_table(spark, root, name, staged)
    run_job(spark, path, mutations, start, end)
    return read_partitioned(spark, path, AD_DAILY_SCHEMA)


def backfill_brand_names(spark: SparkSession, root: str) -> DataFrame:
    """Brand backfill over 2022-03-10..2022-03-31, day by day; the whole daily table afterwards."""
    path = stage_daily_table(spark, root, "backfill_brand_names")
    fill_brand_names(spark, path, read_table(spark, root, "brand_mapping"))
    return read_partitioned(spark, path, AD_DAILY_SCHEMA)


def backfill_wmp_ad_type(spark: SparkSession, root: str) -> DataFrame:
    """Manual-keyword ad type on 위메프 rows over 2021-01-01..2022-02-28; the whole table afterwards."""
    return _job_on_copy(spark, root, "backfill_wmp_ad_type", [wmp_ad_type_job()], *WMP_RANGE)


def backfill_keyword_categories(spark: SparkSession, root: str) -> DataFrame:
    """Keyword categories over 2021-03-10..2022-03-31; the whole table afterwards."""
    job = keyword_categories_job(read_table(spark, root, "keyword_mapping"))
    return _job_on_copy(spark, root, "backfill_keyword_categories", [job], *KEYWORD_RANGE)


def delete_site_days(spark: SparkSession, root: str) -> DataFrame:
    """Delete 쿠팡 rows over 2022-02-05..2022-03-31; the whole table afterwards."""
    return _job_on_copy(spark, root, "delete_site_days", [site_days_delete_job()], *SITE_DELETE_RANGE)


def delete_listed_campaigns(spark: SparkSession, root: str, staged: str | None = None) -> DataFrame:
    """Delete 쿠팡 rows of campaigns on the delete sheet, any day; the whole table afterwards.

    ``staged`` is that of :func:`stage_daily_table`; the table there stays as it is.
    """
    job = listed_campaigns_delete_job(read_table(spark, root, "delete_requests"))
    return _job_on_copy(spark, root, "delete_listed_campaigns", [job], staged=staged)


def maintenance_jobs(brand_mapping: DataFrame, keyword_mapping: DataFrame, requests: DataFrame) -> list[Mutation]:
    """The five table jobs in their run order, with default parameters.

    The brand backfill uses the mapping without repeats or multi-row keys, so it
    cannot fail; rows of dropped keys count as unmatched.
    """
    return [
        wmp_ad_type_job(),
        brand_names_job(unique_brand_mapping(brand_mapping)),
        keyword_categories_job(keyword_mapping),
        site_days_delete_job(),
        listed_campaigns_delete_job(requests),
    ]


def run_all(spark: SparkSession, table_path: str, brand_mapping: DataFrame, keyword_mapping: DataFrame,
            requests: DataFrame, run_id: str | None = None) -> RewriteResult:
    """Run the five jobs as one chain and persist the changed days once.

    Counts come per job and day, also from a run that stopped halfway and was started again. With
    ``run_id``, starting a finished run again only returns its counts.
    """
    return run_job(spark, table_path, maintenance_jobs(brand_mapping, keyword_mapping, requests), run_id=run_id)


def maintenance_run_all(spark: SparkSession, root: str) -> DataFrame:
    """All five table jobs in order on a work copy of the daily table; the final table."""
    path = stage_daily_table(spark, root, "maintenance_run_all")
    run_all(spark, path, read_table(spark, root, "brand_mapping"), read_table(spark, root, "keyword_mapping"),
            read_table(spark, root, "delete_requests"), run_id="default")
    return read_partitioned(spark, path, AD_DAILY_SCHEMA)


def mutation_affected_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per job and day, the rows each of the five jobs would select on the table as it is.

    One scan of the daily table evaluates all five selections; nothing is written
    and the brand job's duplicate-key failure is not raised.
    """
    ad = read_table(spark, root, "ad_daily")
    jobs = [
        brand_names_job(read_table(spark, root, "brand_mapping"), fail_on_duplicates=False),
        wmp_ad_type_job(),
        keyword_categories_job(read_table(spark, root, "keyword_mapping")),
        site_days_delete_job(),
        listed_campaigns_delete_job(read_table(spark, root, "delete_requests")),
    ]
    return count_hits(ad, jobs)


def spend_by_site_category_after_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Spend per marketplace and top-level category after the keyword backfill, days in range."""
    ad = read_table(spark, root, "ad_daily").filter(in_date_range(*KEYWORD_RANGE))
    filled = apply(ad, [keyword_categories_job(read_table(spark, root, "keyword_mapping"))])
    return filled.groupBy("Site", "K_Type_D1").agg(
        total("Cost").alias("cost"), total("Clicks").alias("clicks"), F.count(F.lit(1)).alias("rows"))


def spend_by_brand_after_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Spend per marketplace and brand after the brand backfill from a de-duplicated mapping."""
    ad = read_table(spark, root, "ad_daily").filter(in_date_range(*BRAND_RANGE))
    mapping = unique_brand_mapping(read_table(spark, root, "brand_mapping"))
    filled = apply(ad, [brand_names_job(mapping)])
    return filled.groupBy("Site", "Brand_Name").agg(total("Cost").alias("cost"), F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- brand mapping inserts

def sheet_mapping_rows(sheet_rows: DataFrame, default_site: str = ELEVENST) -> DataFrame:
    """Brand mapping rows from product-sheet rows, one per sheet row, repeats included."""
    return sheet_rows.select(
        sheet_product_id("product_no").alias("Product_Id"),
        F.col("brand").alias("Brand_Name"),
        F.coalesce(F.col("site"), F.lit(default_site)).alias("Site"),
        F.col("product_name").alias("Product_Name"),
    )


def append_mappings(spark: SparkSession, mapping_path: str, sheet_rows: DataFrame,
                    default_site: str = ELEVENST) -> int:
    """Append one mapping row per sheet row to the stored mapping; no de-duplication.

    Only the new rows are written. Returns the number appended.
    """
    rows = sheet_mapping_rows(sheet_rows, default_site)
    n = rows.count()
    rows.write.mode("append").parquet(mapping_path)
    return n


def append_product_mappings(spark: SparkSession, root: str) -> DataFrame:
    """Product-sheet rows appended to a work copy of the brand mapping; the whole mapping."""
    path = work_dir(spark, "append_product_mappings")
    read_table(spark, root, "brand_mapping").select(*BRAND_MAPPING_COLUMNS).write.parquet(path)
    append_mappings(spark, path, read_table(spark, root, "product_sheet_rows"))
    return spark.read.schema(BRAND_MAPPING_SCHEMA).parquet(path)


def upserted_mapping(brand_mapping: DataFrame, sheet_rows: DataFrame, default_site: str = ELEVENST) -> DataFrame:
    """One row per ``(Product_Id, Site)``: the latest sheet row if any, else the best stored row.

    Sheet ids are trimmed and lose a float's '.0'; blank ids are ignored. Among
    stored rows the largest ``(Brand_Name, Product_Name)`` wins, NULL lowest.
    Stored rows with a NULL product id are dropped.
    """
    sheet = sheet_rows.select(
        F.nullif(F.regexp_replace(F.trim("product_no"), r"^([0-9]+)\.0$", "$1"), F.lit("")).alias("Product_Id"),
        F.coalesce(F.col("site"), F.lit(default_site)).alias("Site"),
        F.lit(1).alias("_prio"), F.col("sheet_row_id").alias("_order"),
        F.col("brand").alias("Brand_Name"), F.col("product_name").alias("Product_Name"),
    ).filter(F.col("Product_Id").isNotNull())
    stored = brand_mapping.filter(F.col("Product_Id").isNotNull()).select(
        "Product_Id", "Site", F.lit(0).alias("_prio"), F.lit(None).cast("bigint").alias("_order"),
        "Brand_Name", "Product_Name")
    both = sheet.unionByName(stored)
    best = both.groupBy("Product_Id", "Site").agg(
        F.max_by(F.struct("Brand_Name", "Product_Name"),
                 F.struct("_prio", "_order", "Brand_Name", "Product_Name")).alias("v"))
    return best.select("Product_Id", "v.Brand_Name", "Site", "v.Product_Name")


def publish_mapping(spark: SparkSession, table_root: str, df: DataFrame) -> str:
    """Write ``df`` as a new version under ``table_root`` and switch readers to it atomically.

    The version folder is complete before a one-line pointer file is replaced by a
    rename, so readers see the old or the new mapping, never a mix.
    """
    version = f"{table_root.rstrip('/')}/v-{_dt.datetime.now().strftime('%Y%m%d%H%M%S%f')}"
    df.write.parquet(version)
    pointer = f"{table_root.rstrip('/')}/_current"
    staging = f"{pointer}.{_dt.datetime.now().strftime('%f')}.tmp"
    fs, jstage = hadoop_fs(spark, staging)
    out = fs.create(jstage, True)
    out.write(version.encode("utf-8"))
    out.close()
    _, jpointer = hadoop_fs(spark, pointer)
    jvm = spark.sparkContext._jvm
    ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        jpointer.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    ctx.rename(jstage, jpointer, opts)
    return version


def read_published(spark: SparkSession, table_root: str) -> DataFrame:
    """The current version of a table written by :func:`publish_mapping`."""
    fs, jp = hadoop_fs(spark, f"{table_root.rstrip('/')}/_current")
    stream = fs.open(jp)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    version = reader.readLine()
    reader.close()
    return spark.read.schema(BRAND_MAPPING_SCHEMA).parquet(version).select(*BRAND_MAPPING_COLUMNS)


def brand_mapping_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Product-sheet rows merged into the brand mapping, one current row per key, published atomically."""
    table_root = work_dir(spark, "brand_mapping_upsert")
    merged = upserted_mapping(read_table(spark, root, "brand_mapping"), read_table(spark, root, "product_sheet_rows"))
    publish_mapping(spark, table_root, merged)
    return read_published(spark, table_root)


# ---------------------------------------------------------------- expected results as SQL (DuckDB dialect)
# The table after each job, written as one SELECT over the original tables.

_AD_HEAD = "Date, Account_Id, Site, Campaign, Ad_Group, Product_Id"
_AD_TAIL = "Impressions, Clicks, Cost, Conversions, Revenue, Loaded_At"

BACKFILL_WMP_AD_TYPE_SQL = f"""
SELECT {_AD_HEAD}, Brand_Name, Product_Name, Keyword,
       CASE WHEN Date >= DATE '2021-01-01' AND Date < DATE '2022-03-01' AND Site = '위메프' AND Ad_Type IS NULL
                 AND Keyword IS NOT NULL THEN '수동 키워드' ELSE Ad_Type END AS Ad_Type,
       K_Type_D1, K_Type_D2, K_Type_D3, {_AD_TAIL}
FROM ad_daily
"""

BACKFILL_KEYWORD_CATEGORIES_SQL = f"""
WITH k AS (SELECT KeyWord, max(Depth_1) AS d1, max(Depth_2) AS d2, max(Depth_3) AS d3
           FROM keyword_mapping WHERE KeyWord IS NOT NULL GROUP BY KeyWord),
j AS (SELECT a.*, k.d1, k.d2, k.d3,
             (a.Date >= DATE '2021-03-10' AND a.Date < DATE '2022-04-01' AND a.K_Type_D1 IS NULL
              AND k.KeyWord IS NOT NULL) AS sel
      FROM ad_daily a LEFT JOIN k ON a.Keyword = k.KeyWord)
SELECT {_AD_HEAD}, Brand_Name, Product_Name, Keyword, Ad_Type,
       CASE WHEN sel THEN d1 ELSE K_Type_D1 END AS K_Type_D1, CASE WHEN sel THEN d2 ELSE K_Type_D2 END AS K_Type_D2,
       CASE WHEN sel THEN d3 ELSE K_Type_D3 END AS K_Type_D3, {_AD_TAIL}
FROM j
"""

BACKFILL_BRAND_NAMES_SQL = f"""
WITH m AS (SELECT Product_Id, Site, count(*) AS n, any_value(Brand_Name) AS b, any_value(Product_Name) AS p
           FROM brand_mapping WHERE Product_Id IS NOT NULL GROUP BY Product_Id, Site),
j AS (SELECT a.*, m.n, m.b, m.p,
             (a.Date >= DATE '2022-03-10' AND a.Date < DATE '2022-04-01' AND a.Brand_Name IS NULL) AS sel
      FROM ad_daily a LEFT JOIN m ON a.Product_Id = m.Product_Id AND a.Site = m.Site),
f AS (SELECT *, sel AND count(*) FILTER (WHERE sel AND n > 1) OVER (PARTITION BY Date) = 0 AS fill FROM j)
SELECT {_AD_HEAD},
       CASE WHEN fill THEN CASE WHEN n = 1 THEN b END ELSE Brand_Name END AS Brand_Name,
       CASE WHEN fill THEN CASE WHEN n = 1 THEN p END ELSE Product_Name END AS Product_Name,
       Keyword, Ad_Type, K_Type_D1, K_Type_D2, K_Type_D3, {_AD_TAIL}
FROM f
"""

DELETE_SITE_DAYS_SQL = """
SELECT * FROM ad_daily
WHERE (Date >= DATE '2022-02-05' AND Date < DATE '2022-04-01' AND Site = '쿠팡') IS NOT TRUE
"""

DELETE_LISTED_CAMPAIGNS_SQL = """
SELECT * FROM ad_daily a
WHERE (a.Site = '쿠팡' AND a.Campaign IN (
  SELECT Campaign FROM delete_requests WHERE sheet_name = '삭제 대상' AND Campaign IS NOT NULL)) IS NOT TRUE
"""

APPEND_PRODUCT_MAPPINGS_SQL = """
SELECT Product_Id, Brand_Name, Site, Product_Name FROM brand_mapping
UNION ALL
SELECT CASE WHEN product_no = '' THEN NULL ELSE regexp_replace(product_no, '^([0-9]+)\\.0$', '\\1') END,
       brand, coalesce(site, '11번가'), product_name
FROM product_sheet_rows
"""

BRAND_MAPPING_UPSERT_SQL = """
WITH s AS (SELECT nullif(regexp_replace(trim(product_no), '^([0-9]+)\\.0$', '\\1'), '') AS Product_Id,
                  coalesce(site, '11번가') AS Site, brand AS Brand_Name, product_name AS Product_Name, sheet_row_id
           FROM product_sheet_rows),
latest AS (SELECT * FROM s WHERE Product_Id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY Product_Id, Site ORDER BY sheet_row_id DESC) = 1),
old AS (SELECT * FROM brand_mapping m WHERE Product_Id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM latest l WHERE l.Product_Id = m.Product_Id AND l.Site = m.Site)
        QUALIFY row_number() OVER (PARTITION BY Product_Id, Site
                                   ORDER BY Brand_Name DESC NULLS LAST, Product_Name DESC NULLS LAST) = 1)
SELECT Product_Id, Brand_Name, Site, Product_Name FROM latest
UNION ALL
SELECT Product_Id, Brand_Name, Site, Product_Name FROM old
"""

SPEND_BY_SITE_CATEGORY_AFTER_BACKFILL_SQL = """
WITH k AS (SELECT KeyWord, max(Depth_1) AS d1 FROM keyword_mapping WHERE KeyWord IS NOT NULL GROUP BY KeyWord),
a AS (SELECT ad.Site, CASE WHEN ad.K_Type_D1 IS NULL AND k.KeyWord IS NOT NULL THEN k.d1 ELSE ad.K_Type_D1 END
               AS K_Type_D1, ad.Cost, ad.Clicks
      FROM ad_daily ad LEFT JOIN k ON ad.Keyword = k.KeyWord
      WHERE ad.Date >= DATE '2021-03-10' AND ad.Date < DATE '2022-04-01')
SELECT Site, K_Type_D1, coalesce(sum(Cost), 0) AS cost, coalesce(sum(Clicks), 0) AS clicks, count(*) AS rows
FROM a GROUP BY Site, K_Type_D1
"""

SPEND_BY_BRAND_AFTER_BACKFILL_SQL = """
WITH d AS (SELECT DISTINCT Product_Id, Brand_Name, Site, Product_Name FROM brand_mapping),
m AS (SELECT Product_Id, Site, any_value(Brand_Name) AS b FROM d GROUP BY Product_Id, Site HAVING count(*) = 1),
a AS (SELECT ad.Site, CASE WHEN ad.Brand_Name IS NULL THEN m.b ELSE ad.Brand_Name END AS Brand_Name, ad.Cost
      FROM ad_daily ad LEFT JOIN m ON ad.Product_Id = m.Product_Id AND ad.Site = m.Site
      WHERE ad.Date >= DATE '2022-03-10' AND ad.Date < DATE '2022-04-01')
SELECT Site, Brand_Name, coalesce(sum(Cost), 0) AS cost, count(*) AS rows FROM a GROUP BY Site, Brand_Name
"""

MUTATION_AFFECTED_COUNTS_SQL = """
WITH m AS (SELECT Product_Id, Site FROM brand_mapping GROUP BY ALL),
k AS (SELECT DISTINCT KeyWord FROM keyword_mapping WHERE KeyWord IS NOT NULL),
l AS (SELECT DISTINCT Campaign FROM delete_requests WHERE sheet_name = '삭제 대상' AND Campaign IS NOT NULL)
SELECT 'backfill_brand_names' AS job, Date, count(*) AS affected FROM ad_daily
 WHERE Date >= DATE '2022-03-10' AND Date < DATE '2022-04-01' AND Brand_Name IS NULL GROUP BY Date
UNION ALL
SELECT 'backfill_wmp_ad_type', Date, count(*) FROM ad_daily
 WHERE Date >= DATE '2021-01-01' AND Date < DATE '2022-03-01' AND Site = '위메프' AND Ad_Type IS NULL
   AND Keyword IS NOT NULL GROUP BY Date
UNION ALL
SELECT 'backfill_keyword_categories', Date, count(*) FROM ad_daily
 WHERE Date >= DATE '2021-03-10' AND Date < DATE '2022-04-01' AND K_Type_D1 IS NULL
   AND Keyword IN (SELECT KeyWord FROM k) GROUP BY Date
UNION ALL
SELECT 'delete_site_days', Date, count(*) FROM ad_daily
 WHERE Date >= DATE '2022-02-05' AND Date < DATE '2022-04-01' AND Site = '쿠팡' GROUP BY Date
UNION ALL
SELECT 'delete_listed_campaigns', Date, count(*) FROM ad_daily
 WHERE Site = '쿠팡' AND Campaign IN (SELECT Campaign FROM l) GROUP BY Date
"""

MAINTENANCE_RUN_ALL_SQL = f"""
WITH s1 AS (
  SELECT {_AD_HEAD}, Brand_Name, Product_Name, Keyword,
         CASE WHEN Date >= DATE '2021-01-01' AND Date < DATE '2022-03-01' AND Site = '위메프' AND Ad_Type IS NULL
                   AND Keyword IS NOT NULL THEN '수동 키워드' ELSE Ad_Type END AS Ad_Type,
         K_Type_D1, K_Type_D2, K_Type_D3, {_AD_TAIL}
  FROM ad_daily),
d AS (SELECT DISTINCT Product_Id, Brand_Name, Site, Product_Name FROM brand_mapping WHERE Product_Id IS NOT NULL),
m AS (SELECT Product_Id, Site, any_value(Brand_Name) AS b, any_value(Product_Name) AS p
      FROM d GROUP BY Product_Id, Site HAVING count(*) = 1),
s2 AS (
  SELECT s1.Date, s1.Account_Id, s1.Site, s1.Campaign, s1.Ad_Group, s1.Product_Id,
         CASE WHEN sel THEN m.b ELSE s1.Brand_Name END AS Brand_Name,
         CASE WHEN sel THEN m.p ELSE s1.Product_Name END AS Product_Name,
         s1.Keyword, s1.Ad_Type, s1.K_Type_D1, s1.K_Type_D2, s1.K_Type_D3,
         s1.Impressions, s1.Clicks, s1.Cost, s1.Conversions, s1.Revenue, s1.Loaded_At
  FROM (SELECT *, (Date >= DATE '2022-03-10' AND Date < DATE '2022-04-01' AND Brand_Name IS NULL) AS sel FROM s1) s1
  LEFT JOIN m ON s1.Product_Id = m.Product_Id AND s1.Site = m.Site),
k AS (SELECT KeyWord, max(Depth_1) AS d1, max(Depth_2) AS d2, max(Depth_3) AS d3
      FROM keyword_mapping WHERE KeyWord IS NOT NULL GROUP BY KeyWord),
s3 AS (
  SELECT s2.* REPLACE (
           CASE WHEN sel THEN d1 ELSE s2.K_Type_D1 END AS K_Type_D1,
           CASE WHEN sel THEN d2 ELSE s2.K_Type_D2 END AS K_Type_D2,
           CASE WHEN sel THEN d3 ELSE s2.K_Type_D3 END AS K_Type_D3)
  FROM (SELECT s2.*, k.d1, k.d2, k.d3,
               (s2.Date >= DATE '2021-03-10' AND s2.Date < DATE '2022-04-01' AND s2.K_Type_D1 IS NULL
                AND k.KeyWord IS NOT NULL) AS sel
        FROM s2 LEFT JOIN k ON s2.Keyword = k.KeyWord) s2)
SELECT {_AD_HEAD}, Brand_Name, Product_Name, Keyword, Ad_Type, K_Type_D1, K_Type_D2, K_Type_D3, {_AD_TAIL}
FROM s3
WHERE (Date >= DATE '2022-02-05' AND Date < DATE '2022-04-01' AND Site = '쿠팡') IS NOT TRUE
  AND (Site = '쿠팡' AND Campaign IN (
    SELECT Campaign FROM delete_requests WHERE sheet_name = '삭제 대상' AND Campaign IS NOT NULL)) IS NOT TRUE
"""
