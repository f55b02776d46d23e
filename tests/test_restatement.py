"""Brand backfills by day, brand corrections and the comparison of table copies, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import os

from adshard.operators.rewrite import read_partitioned, store_partitioned
from adshard.plans import maintenance, restatement
from adshard.schema import AD_DAILY_COLUMNS, AD_DAILY_SCHEMA, BRAND_MAPPING_SCHEMA
from adshard.session import checkpoint_root, work_dir

D1, D2, D3 = (dt.date(2022, 3, day) for day in (10, 11, 12))


def daily(spark, rows):
    """Daily rows of the given (Date, Product_Id, Brand_Name, Cost); the marketplace is 'S'."""
    blank = dict.fromkeys(AD_DAILY_COLUMNS)
    full = [{**blank, "Date": d, "Site": "S", "Product_Id": p, "Brand_Name": b, "Cost": c} for d, p, b, c in rows]
    return spark.createDataFrame([tuple(r[c] for c in AD_DAILY_COLUMNS) for r in full], AD_DAILY_SCHEMA)


def stored(spark, rows):
    path = work_dir(spark, "restatement-test")
    store_partitioned(daily(spark, rows), path)
    return path


def brands(spark, path):
    return sorted((r.Date, r.Product_Id, r.Brand_Name) for r in read_partitioned(spark, path, AD_DAILY_SCHEMA).collect())


def test_each_day_of_a_brand_backfill_fails_alone(spark):
    path = stored(spark, [(D1, "1", None, 1), (D2, "1", None, 1), (D2, "2", None, 1), (D3, "2", "kept", 1)])
    mapping = spark.createDataFrame([("1", "A", "S", "a"), ("2", "B", "S", "b"), ("2", "B", "S", "b")], BRAND_MAPPING_SCHEMA)
    result = maintenance.fill_brand_names(spark, path, mapping)
    assert result.affected == [("backfill_brand_names", D1, 1), ("backfill_brand_names", D2, None)]
    assert brands(spark, path) == [(D1, "1", "A"), (D2, "1", None), (D2, "2", None), (D3, "2", "kept")]


def test_restated_brands_report_moved_spend_once(spark):
    path = stored(spark, [(D1, "1", "old", 5), (D1, "1", "old", 5), (D1, "1", "A", 7), (D2, "1", None, 1), (D2, "2", "x", 1), (D3, "1", "", None)])
    mapping = spark.createDataFrame([("1", "A", "S", None), ("2", " ", "S", "b")], BRAND_MAPPING_SCHEMA)
    month = dt.date(2022, 3, 1)
    report = restatement.restate_brands(spark, path, mapping)
    assert sorted(map(tuple, report.collect())) == [(month, "S", "", "A", 1, 0), (month, "S", "old", "A", 2, 10)]
    assert [b for _, _, b in brands(spark, path) if b not in ("A", "x")] == [None]
    assert restatement.restate_brands(spark, path, mapping).count() == 0


def test_copies_are_compared_with_repeats(spark):
    first = daily(spark, [(D1, "1", None, 5), (D1, "1", None, 5), (D1, "2", "b", None), (D2, "3", "c", 2)])
    second = daily(spark, [(D1, "1", None, 5), (D1, "2", "B", 4), (D2, "3", "c", 2)])
    out = work_dir(spark, "differences-test")
    assert sorted(map(tuple, restatement.compare_copies(first, second, out).collect())) == [(D1, "S", 1, 2, 1, 1), (D2, "S", 1, 0, 0, 0)]
    assert sorted((r.copy, r.Product_Id, r.copies) for r in spark.read.parquet(out).collect()) == [
        ("first", "1", 1), ("first", "2", 1), ("second", "2", 1)]


def test_comparing_copies_stores_only_the_differences(spark):
    first, second = daily(spark, [(D1, "1", None, 5), (D2, "2", "b", 1)]), daily(spark, [(D1, "1", None, 5), (D3, "2", "b", 1)])
    stored_rows = lambda: glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/rdd-*")
    before = stored_rows()
    result = restatement.compare_copies(first, second, work_dir(spark, "differences-test"))
    assert sorted(map(tuple, result.collect())) == [(D1, "S", 1, 0, 0, 0), (D2, "S", 0, 1, 0, 1), (D3, "S", 0, 0, 1, -1)]
    assert stored_rows() == before


def test_a_staged_table_is_copied_and_stays_as_it_is(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    staged = maintenance.stage_daily_table(spark, root, "staged-test")
    rows = lambda df: sorted(map(repr, df.collect()))
    before = rows(read_partitioned(spark, staged, AD_DAILY_SCHEMA))
    assert rows(maintenance.delete_listed_campaigns(spark, root, staged=staged)) == rows(maintenance.delete_listed_campaigns(spark, root))
    assert rows(read_partitioned(spark, staged, AD_DAILY_SCHEMA)) == before


def test_backfill_reports_agree_with_the_preview(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    preview = {(r.job, r.Date): r.affected for r in maintenance.mutation_affected_counts(spark, root).collect()
               if r.job.startswith("backfill")}
    report = {(r.job, r.Date): r.affected for r in restatement.backfill_job_affected_counts(spark, root).collect()}
    assert report.keys() == preview.keys()
    assert all(n in (None, preview[k]) for k, n in report.items())
