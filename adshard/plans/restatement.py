"""Restating and checking the stored daily table: brand corrections, job reports, the dashboard summary, copies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adshard.functions import month_start, total
from adshard.operators.mutations import Mutation, apply, hit_col, join_update, mark
from adshard.operators.relational import distinct_days, filter_rows
from adshard.operators.rewrite import (AFFECTED_SCHEMA, RewriteResult, earlier_run, finish_open_swaps, on_days, read_partitioned,
                                       replace_days)
from adshard.plans import maintenance
from adshard.plans.quality import DEDUPE_FACT_LATEST_LOAD_SQL, latest_loads
from adshard.schema import AD_DAILY_SCHEMA, METRIC_COLUMNS
from adshard.session import checkpoint_root, work_dir
from adshard.sources.tables import read_table

# ---------------------------------------------------------------- brand corrections

def brand_restatement_job(brand_mapping: DataFrame) -> Mutation:
    """Replace filled-in brands that differ from the mapping's, with the mapping's product name.

    Keys with several different mapping rows and blank mapped brands correct nothing.
    """
    known = maintenance.unique_brand_mapping(brand_mapping).filter(F.trim("Brand_Name") != "")
    return join_update("restate_brand_names", known, {"Product_Id": "Product_Id", "Site": "Site"},
                       {"Brand_Name": "Brand_Name", "Product_Name": "Product_Name"},
                       F.col("Brand_Name").isNotNull(), changing="Brand_Name")


def restate_brands(spark: SparkSession, table_path: str, brand_mapping: DataFrame) -> DataFrame:
    """Correct the stored table's brands; the rows and spend that moved, per month, marketplace and pair of brands.

    The report is stored with the run's journal before the table changes, so a run that stopped and
    is started again returns it whole. Only days with corrected rows are rewritten.
    """
    job = brand_restatement_job(brand_mapping)

    def moved(table: DataFrame) -> DataFrame:
        return mark(table.withColumn("old_brand", F.col("Brand_Name")), [job]).filter(hit_col(0)).groupBy(
            month_start("Date").alias("month"), "Site", "old_brand", F.col("Brand_Name").alias("new_brand")) \
            .agg(F.count(F.lit(1)).alias("rows"), total("Cost").alias("cost"))

    result = maintenance.run_job(spark, table_path, [job], report=moved)
    return spark.read.schema("month date, Site string, old_brand string, new_brand string, rows long, cost long").parquet(result.report_path)


def restate_brand_names(spark: SparkSession, root: str) -> DataFrame:
    """Brands corrected from the mapping in a work copy of the daily table; the spend that moves between brands."""
    path = maintenance.stage_daily_table(spark, root, "restate_brand_names")
    return restate_brands(spark, path, read_table(spark, root, "brand_mapping"))


# ---------------------------------------------------------------- what the backfills report

def backfill_job_affected_counts(spark: SparkSession, root: str) -> DataFrame:
    """The three backfills run on one work copy; the selected rows each reports per day, NULL for a failed day."""
    path = maintenance.stage_daily_table(spark, root, "backfill_job_affected_counts")
    categories = maintenance.keyword_categories_job(read_table(spark, root, "keyword_mapping"))
    results = [
        maintenance.fill_brand_names(spark, path, read_table(spark, root, "brand_mapping")),
        maintenance.run_job(spark, path, [maintenance.wmp_ad_type_job()], *maintenance.WMP_RANGE),
        maintenance.run_job(spark, path, [categories], *maintenance.KEYWORD_RANGE),
    ]
    return spark.createDataFrame([row for result in results for row in result.affected], AFFECTED_SCHEMA)


# ---------------------------------------------------------------- reports of whole runs

RUN_REPORT_SCHEMA = "job string, Date date, affected long, rows_left long"


def run_report(spark: SparkSession, result: RewriteResult) -> DataFrame:
    """One row per job and day with selected rows: how many, and the day's rows right after the job."""
    return spark.createDataFrame([(job, day, n, result.rows_left.get((job, day))) for job, day, n in result.affected], RUN_REPORT_SCHEMA)


# ---------------------------------------------------------------- dashboard

DASHBOARD_KEYS = ["Date", "Site", "Brand_Name", "Ad_Type", "K_Type_D1"]


DASHBOARD_VALUES = ["rows", *(c.lower() for c in METRIC_COLUMNS)]


def dashboard_summary(daily: DataFrame, jobs: list[Mutation]) -> DataFrame:
    """Daily sums per marketplace, brand, ad type and category of the cleaned rows.

    Repeats and superseded loads go first, then ``jobs`` apply. Each day's sums depend on that day's rows only.
    """
    return apply(latest_loads(daily), jobs).groupBy(*DASHBOARD_KEYS).agg(
        F.count(F.lit(1)).alias("rows"), *[total(c).alias(c.lower()) for c in METRIC_COLUMNS])


def store_dashboard(daily: DataFrame, jobs: list[Mutation], path: str) -> DataFrame:
    """Write the summary of ``daily`` to ``path``, partitioned by Date, and read it back."""
    summary = dashboard_summary(daily, jobs)
    summary.hint("rebalance", F.col("Date")).write.partitionBy("Date").parquet(path)
    return read_partitioned(daily.sparkSession, path, summary.schema)


def build_dashboard_table(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's summary of the daily table with the five maintenance jobs applied; the stored table stays as it is."""
    jobs = maintenance.maintenance_jobs(*(read_table(spark, root, t) for t in ("brand_mapping", "keyword_mapping", "delete_requests")))
    return store_dashboard(read_table(spark, root, "ad_daily"), jobs, work_dir(spark, "dashboard"))


REFRESH_SCHEMA = ("Date date, groups_added long, groups_removed long, groups_changed long, "
                  "clicks_before long, clicks_after long, cost_before long, cost_after long")


def summary_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per day on which two dashboard summaries differ: groups added, removed and changed, clicks and cost in each.

    Also ``groups_left``, the day's groups in ``after``. NULL keys equal NULL.
    """
    sides = before.withColumn("_new", F.lit(0)).unionByName(after.withColumn("_new", F.lit(1)))
    side = lambda c, new: F.sum(F.when(F.col("_new") == new, F.col(c)).otherwise(0))
    values = F.struct(*DASHBOARD_VALUES)
    groups = sides.groupBy(*DASHBOARD_KEYS).agg(
        F.count_if(F.col("_new") == 0).alias("_old"), F.sum("_new").alias("_now"), (F.min(values) != F.max(values)).alias("_differs"),
        *[side(c, new).alias(f"{c}_{when}") for c in ("clicks", "cost") for new, when in enumerate(("before", "after"))])
    days = groups.groupBy("Date").agg(
        F.count_if(F.col("_old") == 0).alias("groups_added"), F.count_if(F.col("_now") == 0).alias("groups_removed"),
        F.count_if("_differs").alias("groups_changed"),
        *[F.sum(c).alias(c) for c in ("clicks_before", "clicks_after", "cost_before", "cost_after")],
        F.sum("_now").alias("groups_left"))
    return days.filter("groups_added + groups_removed + groups_changed > 0")


def refresh_dashboard(spark: SparkSession, path: str, daily: DataFrame, jobs: list[Mutation], loaded_since: datetime) -> DataFrame:
    """Bring the stored summary at ``path`` up to date with the rows loaded since then; the days whose figures changed.

    Only days with newly loaded rows (or rows of unknown load time) are summed up again, and only those that
    differ are replaced. The report is stored before the first day is swapped, so a refresh that stopped and is
    started again returns it whole. Refreshing again finds no day. ``jobs`` must be those the summary was built with.
    """
    checkpoint_root(spark)
    finish_open_swaps(spark, path)
    call = {"jobs": ["refresh_dashboard"], "start": str(loaded_since), "end": None, "run": None}
    stopped = earlier_run(spark, path, call)
    if stopped is not None:
        return spark.read.schema(REFRESH_SCHEMA).parquet(stopped.report_path)
    arrived = F.coalesce(F.col("Loaded_At") >= F.lit(loaded_since).cast("timestamp_ntz"), F.lit(True))
    days = on_days([r.Date for r in distinct_days(filter_rows(daily, arrived), "Date").collect()])
    after = dashboard_summary(daily.filter(days), jobs).checkpoint()
    changes = summary_changes(read_partitioned(spark, path, after.schema).filter(days), after).checkpoint()
    changed = changes.select("Date", "groups_left").collect()
    report = changes.drop("groups_left")
    if not changed:
        return report
    left, emptied = [r.Date for r in changed if r.groups_left], [r.Date for r in changed if not r.groups_left]
    journal = RewriteResult([], left, emptied).journal(call)
    return spark.read.schema(REFRESH_SCHEMA).parquet(
        replace_days(spark, path, after.filter(on_days(left)), emptied, journal, report=report))


# ---------------------------------------------------------------- comparing copies

def compare_copies(first: DataFrame, second: DataFrame, differences_path: str) -> DataFrame:
    """How two copies of the daily table differ, per day and marketplace.

    Rows are equal if all columns are, NULL equal to NULL, and repeats count. Rows found in one
    copy only are written to ``differences_path`` with ``copy`` ('first' or 'second') and ``copies``,
    how many more of them it has. The result reads them and, once more, the days and marketplaces of ``first``.
    """
    columns = first.columns
    counted = first.withColumn("_first", F.lit(1)).unionByName(second.withColumn("_first", F.lit(0))).groupBy(*columns) \
        .agg(F.sum(2 * F.col("_first") - 1).alias("_more"))
    differences = counted.filter("_more <> 0").select(
        *columns, F.when(F.col("_more") > 0, "first").otherwise("second").alias("copy"), F.abs("_more").alias("copies"))
    differences.write.parquet(differences_path)
    found = first.sparkSession.read.schema(differences.schema).parquet(differences_path)
    only = lambda copy: F.when(F.col("copy") == copy, F.col("copies")).otherwise(0)
    # What is not found in the first copy only is common, and common rows don't change the difference of costs.
    sides = found.select("Date", "Site", F.lit(0).alias("_rows"), only("first").alias("_a"), only("second").alias("_b"), "Cost") \
        .unionByName(first.select("Date", "Site", F.lit(1).alias("_rows")), allowMissingColumns=True)
    return sides.groupBy("Date", "Site").agg(
        (F.sum("_rows") - total("_a")).alias("common_rows"), total("_a").alias("first_only"), total("_b").alias("second_only"),
        total((F.col("_a") - F.col("_b")) * F.col("Cost")).alias("cost_difference"))


# ---------------------------------------------------------------- expected results as SQL (DuckDB dialect)

RESTATE_BRAND_NAMES_SQL = """
WITH m AS (SELECT Product_Id, Site, any_value(Brand_Name) AS b
           FROM (SELECT DISTINCT Product_Id, Site, Brand_Name, Product_Name FROM brand_mapping)
           GROUP BY Product_Id, Site HAVING count(*) = 1)
SELECT date_trunc('month', a.Date)::DATE AS month, a.Site, a.Brand_Name AS old_brand, m.b AS new_brand,
       count(*) AS rows, coalesce(sum(a.Cost), 0) AS cost
FROM ad_daily a JOIN m ON a.Product_Id = m.Product_Id AND a.Site = m.Site
WHERE a.Brand_Name <> m.b AND trim(m.b) <> ''
GROUP BY ALL
"""

BUILD_DASHBOARD_TABLE_SQL = f"""
WITH cleaned AS ({DEDUPE_FACT_LATEST_LOAD_SQL})
SELECT Date, Site, Brand_Name, Ad_Type, K_Type_D1, count(*) AS rows, coalesce(sum(Impressions), 0) AS impressions,
       coalesce(sum(Clicks), 0) AS clicks, coalesce(sum(Cost), 0) AS cost, coalesce(sum(Conversions), 0) AS conversions,
       coalesce(sum(Revenue), 0) AS revenue
FROM ({maintenance.MAINTENANCE_RUN_ALL_SQL.replace("ad_daily", "cleaned")})
GROUP BY Date, Site, Brand_Name, Ad_Type, K_Type_D1
"""
