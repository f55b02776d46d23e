"""Jobs on what is delivered: folders of reports split by day, and reports reloaded into the daily table."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adshard.functions import parse_report_day
from adshard.operators.mutations import apply, join_update, keys_delete, lookup_update
from adshard.operators.relational import project_columns
from adshard.operators.rewrite import RewriteResult, applied_apart, finish_open_swaps, on_days, read_partitioned, replace_days
from adshard.plans import maintenance
from adshard.plans.ingest import quarantine, typed_report_lines
from adshard.schema import (
    AD_DAILY_COLUMNS, AD_DAILY_SCHEMA, BRAND_MAPPING_SCHEMA, COUPANG, DELETE_SHEET, REPORT_LINE_COLUMNS, REPORT_TSV_FIELDS,
    REPORT_TSV_HEADER,
)
from adshard.session import checkpoint_root, work_dir
from adshard.sinks.csv import CSV_READ_OPTIONS, write_csv_parts
from adshard.sinks.xlsx import SHEET_ROWS, write_workbooks
from adshard.sources.tables import read_table
from adshard.sources.tsv import scan_tsv
from adshard.sources.xlsx import read_workbooks, scan_xlsx

# Cells of a report, whatever file it came in.
REPORT_CELLS = REPORT_LINE_COLUMNS[REPORT_LINE_COLUMNS.index("report_day"):]


# ---------------------------------------------------------------- a delivery folder, split by day

def _daily_name(stamp: Column) -> Column:
    """The report's file name without its extension, and the stamp of its day or 'unknown'."""
    return F.concat(F.regexp_replace("file_name", r"\.[^.]*$", ""), F.lit("_"), F.coalesce(stamp, F.lit("unknown")))


def split_delivery(spark: SparkSession, folder: str, out_dir: str, lines_per_part: int = 5_000_000,
                   rows_per_sheet: int = SHEET_ROWS - 1) -> DataFrame:
    """Split all reports in ``folder`` into one file per report and day in ``out_dir``.

    Tab-separated reports (.tsv) give ``<report>_<yyyyMMdd>_<yyyyMMdd>.csv``, workbooks (.xlsx) ``<report>_<yyyyMMdd>.xlsx``;
    lines whose day can't be read go to ``<report>_unknown``. Workbooks are read by the header of their first
    sheet. A day too long for one file goes on in ``..._2`` and so on. Lines of text reports that don't fit the
    format are written to ``<out_dir>/_rejected`` with their file, number and reason. Returns ``file_name`` and ``rows``.
    """
    checkpoint_root(spark)
    out, day = out_dir.rstrip("/"), F.date_format(parse_report_day("report_day"), "yyyyMMdd")
    cells, rejected = scan_tsv(spark, folder, REPORT_TSV_HEADER, REPORT_TSV_FIELDS)
    rejected.write.parquet(f"{out}/_rejected")
    text = cells.select(_daily_name(F.concat(day, F.lit("_"), day)).alias("file"), F.col("line_no").alias("_line_no"),
                        *[F.col(f).alias(h) for f, h in zip(REPORT_TSV_FIELDS, REPORT_TSV_HEADER)])
    files = write_csv_parts(text, "file", ["_line_no"], out, lines_per_part)
    # Numbering the rows samples them first, which would decode every workbook a second time.
    sheets = scan_xlsx(spark, folder, REPORT_CELLS, sheet=0).checkpoint().withColumns({"file": _daily_name(day), "sheet": F.lit("Sheet1")})
    books = write_workbooks(sheets, REPORT_CELLS, f"{out}/workbooks", ["row_no"], "file", "sheet", rows_per_sheet=rows_per_sheet,
                            one_sheet_each=True)
    return files.select("file_name", "rows").unionByName(books.select("file_name", "rows"))


def read_daily_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all files that :func:`split_delivery` wrote to ``folder``: ``file_name`` and the report's cells as text."""
    schema = ", ".join(f"`{f}` string" for f in REPORT_TSV_FIELDS)
    options = CSV_READ_OPTIONS | {"header": "false", "pathGlobFilter": "*.csv"}
    lines = spark.read.options(**options).schema(schema).csv(folder)
    # Only the first part of a long day has a header, so headers are known by what they say.
    is_header = reduce(Column.__and__, [F.col(f).eqNullSafe(h) for f, h in zip(REPORT_TSV_FIELDS[1:], REPORT_TSV_HEADER[1:])])
    text = lines.select(F.regexp_extract("_metadata.file_path", r"([^/]+)$", 1).alias("file_name"), *REPORT_TSV_FIELDS).filter(~is_header)
    books = scan_xlsx(spark, f"{folder.rstrip('/')}/workbooks", REPORT_CELLS, sheet=0).select("file_name", *REPORT_CELLS)
    return books.unionByName(text, allowMissingColumns=True)


# ---------------------------------------------------------------- delivered account days

def reload_reports(spark: SparkSession, table_path: str, lines: DataFrame, brand_mapping: DataFrame, keyword_mapping: DataFrame,
                   quarantine_path: str, site: str = COUPANG, now: _dt.datetime | None = None) -> DataFrame:
    """Put delivered report lines in place of what the stored daily table has for the same account, day and ``site``.

    If several files deliver an account's day, the one with the largest ``file_id`` counts. New rows get brand and
    product name from the brand mapping's single row for their product, keyword categories as the
    backfill sets them, and ``now`` as their load time. Only delivered days are rewritten; their other rows stay.
    Lines that can't be typed go to ``quarantine_path``. Loading the same reports again changes only the load time.
    Returns the reloaded ``Account_Id`` and ``Date`` with their ``rows``.
    """
    checkpoint_root(spark)
    finish_open_swaps(spark, table_path)
    accepted, rejected = typed_report_lines(lines, site)
    quarantine(rejected, quarantine_path)
    key = ["Account_Id", "Date"]
    latest = accepted.groupBy(*key).agg(F.max("file_id").alias("file_id"))
    rows = accepted.join(latest, [*key, "file_id"], "left_semi").drop("file_id", "line_no")
    names = {"Brand_Name": "Brand_Name", "Product_Name": "Product_Name"}
    levels = {"K_Type_D1": "Depth_1", "K_Type_D2": "Depth_2", "K_Type_D3": "Depth_3"}
    rows = rows.withColumns({c: F.lit(None).cast("string") for c in [*names, *levels]} | {"Loaded_At": F.lit(now or _dt.datetime.now()).cast("timestamp_ntz")})
    rows = apply(rows, [
        lookup_update("brands", maintenance.unique_brand_mapping(brand_mapping), ["Product_Id", "Site"], names, F.lit(True)),
        join_update("categories", maintenance.reduce_keyword_mapping(keyword_mapping), {"Keyword": "KeyWord"}, levels, F.lit(True)),
    ]).select(*AD_DAILY_COLUMNS).hint("rebalance", F.col("Date")).checkpoint()

    # Stored, so that the join below is planned by the size this list has, not by a guess from all that led to it.
    counted, listed = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")), work_dir(spark, "reloaded_account_days")
    counted.write.parquet(listed)
    loaded = spark.read.schema(counted.schema).parquet(listed)
    days = [r.Date for r in loaded.select("Date").distinct().collect()]
    if days:
        stored = read_partitioned(spark, table_path, AD_DAILY_SCHEMA).filter(on_days(days))
        kept, *joined = applied_apart(stored, [keys_delete("replaced", loaded, {k: k for k in key}, F.col("Site") == site)])
        replace_days(spark, table_path, kept.unionByName(rows), in_place=True, more=joined)
    return loaded


def reload_delivered_reports(spark: SparkSession, root: str) -> DataFrame:
    """All report lines reloaded into a work copy of the daily table; the whole table afterwards."""
    path = maintenance.stage_daily_table(spark, root, "reload_delivered_reports")
    lines, brands, keywords = (read_table(spark, root, t) for t in ("report_lines", "brand_mapping", "keyword_mapping"))
    reload_reports(spark, path, lines, brands, keywords, work_dir(spark, "reload_quarantine"))
    return read_partitioned(spark, path, AD_DAILY_SCHEMA)


# ---------------------------------------------------------------- control workbooks

def maintain_from_workbooks(spark: SparkSession, folder: str, table_path: str, mapping_path: str,
                            delete_book: str = "delete_requests.xlsx", delete_sheet: str = DELETE_SHEET) -> RewriteResult:
    """Take new product mappings and the campaigns to delete from workbooks, and apply both to the stored tables.

    All workbooks in ``folder`` but ``delete_book`` are product sheets: number, name, brand and marketplace by position.
    The first column of ``delete_sheet`` lists campaigns. An empty text is an empty cell. Product rows are
    appended to the brand mapping, brands filled in from the longer mapping, and the listed campaigns deleted.

    Every sheet is read before anything is changed, so a missing delete sheet or a sheet with too many columns changes
    nothing. A second run appends the mapping rows again and leaves the daily table as it is.
    """
    checkpoint_root(spark)

    def cells(path: str, sheet: str | None, names: list[str], width: int) -> DataFrame:
        rows = read_workbooks(spark, path, sheet, width=width)
        first = rows.columns.index("c1")
        picked = project_columns(rows.filter(F.col("file_name") != delete_book) if sheet is None else rows,
                                 [("sheet_name", "sheet_name"), *((first + i, n) for i, n in enumerate(names))])
        return picked.select("sheet_name", *[F.nullif(n, F.lit("")).alias(n) for n in names]).checkpoint()

    listed = cells(f"{folder.rstrip('/')}/{delete_book}", delete_sheet, ["Campaign"], 1)
    products = cells(folder, None, ["product_no", "product_name", "brand", "site"], 4)
    maintenance.append_mappings(spark, mapping_path, products)
    mapping = maintenance.unique_brand_mapping(spark.read.schema(BRAND_MAPPING_SCHEMA).parquet(mapping_path))
    return maintenance.run_job(spark, table_path, [maintenance.brand_names_job(mapping), maintenance.listed_campaigns_delete_job(listed, sheet=delete_sheet)])
