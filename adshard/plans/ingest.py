"""Report ingestion: raw TSV files and report lines into daily files and typed daily rows."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adshard.functions import parse_count, parse_report_day
from adshard.functions.text import is_count_cell
from adshard.schema import (
    COUPANG, REPORT_LINE_COLUMNS, REPORT_TSV_FIELDS, REPORT_TSV_HEADER,
)
from adshard.session import hadoop_fs, work_dir
from adshard.sinks.csv import export_csv, read_csv_export, split_daily_csv
from adshard.sinks.xlsx import split_daily_xlsx
from adshard.sources.sql import sql_select
from adshard.sources.tables import read_table
from adshard.sources.tsv import parse_report_text

log = logging.getLogger(__name__)

METRICS = ["impressions", "clicks", "cost", "conversions", "revenue"]
LOADED_COLUMNS = ["file_id", "line_no", "Date", "Account_Id", "Site", "Campaign", "Ad_Group", "Keyword",
                  "Product_Id", "Ad_Type", "Impressions", "Clicks", "Cost", "Conversions", "Revenue"]


def daily_file_name(account: Column, day: Column, extension: str, both_days: bool = True) -> Column:
    """``<account>_pa_daily_keyword_<yyyyMMdd>[_<yyyyMMdd>].<ext>``, or ``..._unknown.<ext>`` without a day."""
    d = F.date_format(day, "yyyyMMdd")
    stamp = F.concat(d, F.lit("_"), d) if both_days else d
    return F.concat(account, F.lit("_pa_daily_keyword_"), F.coalesce(stamp, F.lit("unknown")), F.lit(extension))


# ---------------------------------------------------------------- raw TSV reports

def parse_report_contents(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw report texts (``file_id``, ``content``) into text cells, plus rejected lines."""
    return parse_report_text(files, REPORT_TSV_HEADER, REPORT_TSV_FIELDS, ["file_id"])


def parse_report_files(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Accepted lines of the raw TSV reports as text cells; rejected lines go to a quarantine table."""
    files = read_table(spark, root, "report_files")
    accepted, rejected = parse_report_contents(files)
    rejected.write.mode("append").parquet(quarantine or work_dir(spark, "report_files_quarantine"))
    return accepted


def split_tsv_reports_daily(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Raw TSV reports split into one CSV per account and day (header with the original names); the manifest."""
    files = read_table(spark, root, "report_files")
    cells, rejected = parse_report_text(files, REPORT_TSV_HEADER, REPORT_TSV_FIELDS, ["file_id", "account_id"])
    out = out_dir or work_dir(spark, "split_tsv_reports_daily")
    rejected.write.mode("append").parquet(f"{out}/_rejected")
    day = parse_report_day("report_day")
    body = cells.select("account_id", day.alias("_day"),
                        *[F.col(f).alias(h) for f, h in zip(REPORT_TSV_FIELDS, REPORT_TSV_HEADER)])
    manifest = split_daily_csv(spark, body, [F.col("account_id"), F.col("_day")], ["account_id", "day"],
                               daily_file_name(F.col("account_id"), F.col("_day"), ".csv"), out,
                               drop=["account_id", "_day"])
    return manifest


# ---------------------------------------------------------------- report lines

def split_report_daily_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Report lines split into one CSV per account and day, all report columns kept; the manifest."""
    lines = read_table(spark, root, "report_lines")
    out = out_dir or work_dir(spark, "split_report_daily_csv")
    day = parse_report_day("report_day")
    return split_daily_csv(spark, lines.select(*REPORT_LINE_COLUMNS), [F.col("account_id"), day],
                           ["account_id", "day"], daily_file_name(F.col("account_id"), day, ".csv"), out)


def split_report_daily_xlsx(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Report lines split into one workbook per account and day, all columns as text; the manifest."""
    lines = read_table(spark, root, "report_lines").select(*REPORT_LINE_COLUMNS)
    out = out_dir or work_dir(spark, "split_report_daily_xlsx")
    return split_daily_xlsx(spark, lines, F.col("account_id"), parse_report_day("report_day"),
                            ["file_id", "line_no"], out)


def typed_report_lines(lines: DataFrame, site: str = COUPANG) -> tuple[DataFrame, DataFrame]:
    """Report lines typed into daily rows, one per ``(file_id, line_no)``, and the rejected lines.

    A line is accepted when its day parses and every metric is NULL, '-' or a
    number with optional thousands separators. Copies of one line collapse to the
    one smallest in column order, NULL first.
    """
    rest = [c for c in REPORT_LINE_COLUMNS if c not in ("file_id", "line_no")]
    one = lines.groupBy("file_id", "line_no").agg(F.min(F.struct(*rest)).alias("_v")).select(
        "file_id", "line_no", "_v.*")
    day = parse_report_day("report_day")
    bad_metric = [F.when(~is_count_cell(m), F.lit(m)) for m in METRICS]
    reason = F.when(day.isNull(), F.lit("bad_day")).otherwise(
        F.concat_ws(",", *bad_metric))
    checked = one.withColumn("_reason", F.nullif(reason, F.lit("")))
    accepted = checked.filter(F.col("_reason").isNull()).select(
        "file_id", "line_no", day.alias("Date"), F.col("account_id").alias("Account_Id"),
        F.lit(site).alias("Site"), F.col("campaign_name").alias("Campaign"), F.col("ad_group").alias("Ad_Group"),
        F.col("keyword").alias("Keyword"), F.col("product_id").alias("Product_Id"),
        F.nullif(F.col("ad_type"), F.lit("")).alias("Ad_Type"),
        *[parse_count(m).alias(m.capitalize()) for m in METRICS])
    rejected = checked.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return accepted, rejected


def load_report_lines(spark: SparkSession, lines: DataFrame, table_path: str, quarantine_path: str,
                      site: str = COUPANG) -> None:
    """Append typed report lines not yet in the day-partitioned table at ``table_path``.

    Lines already loaded (by ``file_id``, ``line_no``) are skipped, so a rerun or a
    restart after a failed run loads no line twice. Rejected lines are kept in
    ``quarantine_path`` with their reason, also once each.
    """
    accepted, rejected = typed_report_lines(lines, site)
    fs, jp = hadoop_fs(spark, table_path)
    if fs.exists(jp):
        done = spark.read.parquet(table_path).select("file_id", "line_no")
        accepted = accepted.join(done, ["file_id", "line_no"], "left_anti")
    accepted.hint("rebalance", F.col("Date")).write.mode("append").partitionBy("Date").parquet(table_path)
    quarantine(rejected, quarantine_path)


def quarantine(rejected: DataFrame, path: str) -> None:
    """Keep rejected report lines with their reason, each (``file_id``, ``line_no``) once however often it is delivered."""
    fs, target = hadoop_fs(rejected.sparkSession, path)
    if fs.exists(target):
        known = rejected.sparkSession.read.schema(rejected.schema).parquet(path).select("file_id", "line_no")
        rejected = rejected.join(known, ["file_id", "line_no"], "left_anti").select(*rejected.columns)
    rejected.write.mode("append").parquet(path)


def load_report_lines_to_daily(spark: SparkSession, root: str) -> DataFrame:
    """Report lines typed and loaded once each into a day-partitioned table; that table."""
    base = work_dir(spark, "load_report_lines_to_daily")
    table = f"{base}/daily"
    lines = read_table(spark, root, "report_lines")
    load_report_lines(spark, lines, table, f"{base}/quarantine")
    return spark.read.parquet(table).select(*LOADED_COLUMNS)


# ---------------------------------------------------------------- exports and SQL

def export_table_csv(spark: SparkSession, root: str, prefix: str = "export", name: str = "ad_daily") -> DataFrame:
    """Export the daily table as CSV under a run-stamped folder and read it back with its schema."""
    ad = read_table(spark, root, name)
    path = export_csv(ad, work_dir(spark, "export_table_csv"), prefix, name)
    log.info("exported %s to %s", name, path)
    return read_csv_export(spark, path, ad.schema)


# A caller's query over the daily table and both mappings: spend per marketplace and
# mapped brand, with how many keyword categories the spend touched.
MAPPED_BRAND_SPEND_SQL = """
SELECT a.Site, m.Brand_Name, count(*) AS rows, coalesce(sum(a.Cost), 0) AS cost,
       count(DISTINCT k.Depth_1) AS categories
FROM ad_daily a
JOIN (SELECT Product_Id, Site, max(Brand_Name) AS Brand_Name FROM brand_mapping GROUP BY Product_Id, Site) m
  ON a.Product_Id = m.Product_Id AND a.Site = m.Site
LEFT JOIN (SELECT KeyWord, max(Depth_1) AS Depth_1 FROM keyword_mapping GROUP BY KeyWord) k
  ON a.Keyword = k.KeyWord
WHERE a.Date >= :start
GROUP BY a.Site, m.Brand_Name
"""


def run_select_query(spark: SparkSession, root: str, query: str = MAPPED_BRAND_SPEND_SQL,
                     args: dict | None = None) -> DataFrame:
    """Run a SELECT over ``ad_daily``, ``brand_mapping`` and ``keyword_mapping``; a distributed result."""
    import datetime as _dt
    tables = {n: read_table(spark, root, n) for n in ("ad_daily", "brand_mapping", "keyword_mapping")}
    return sql_select(spark, query, tables, args if args is not None else {"start": _dt.date(2021, 1, 1)})
