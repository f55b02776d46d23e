"""UPDATE/DELETE semantics and the persisted day rewrite, on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adshard.operators import mutations as M
from adshard.operators.relational import scan_date_range
from adshard.operators.rewrite import read_partitioned, rewrite_days, store_partitioned
from adshard.plans import maintenance
from adshard.schema import AD_DAILY_COLUMNS, AD_DAILY_SCHEMA
from adshard.session import work_dir

D1, D2, D3 = dt.date(2022, 3, 10), dt.date(2022, 3, 11), dt.date(2022, 3, 12)


def ad_rows(spark, rows):
    """Daily rows from dicts; missing columns are NULL."""
    full = [tuple(r.get(c) for c in AD_DAILY_COLUMNS) for r in rows]
    return spark.createDataFrame(full, AD_DAILY_SCHEMA)


def mapping(spark, rows):
    return spark.createDataFrame(rows, "Product_Id string, Brand_Name string, Site string, Product_Name string")


def kmap(spark, rows):
    return spark.createDataFrame(rows, "KeyWord string, Depth_1 string, Depth_2 string, Depth_3 string")


def test_brand_backfill_overwrites_and_erases_names(spark):
    df = ad_rows(spark, [{"Date": D1, "Site": "쿠팡", "Product_Id": "7", "Product_Name": "old", "Account_Id": "a"}])
    job = maintenance.brand_names_job(mapping(spark, [("7", "B", "쿠팡", "new")]), D1, D2)
    assert M.apply(df, [job]).select("Brand_Name", "Product_Name").first() == ("B", "new")
    job = maintenance.brand_names_job(mapping(spark, [("8", "B", "쿠팡", "new")]), D1, D2)
    assert M.apply(df, [job]).select("Brand_Name", "Product_Name").first() == (None, None)


def test_brand_backfill_fails_on_used_duplicate_only(spark):
    dup = mapping(spark, [("7", "B", "쿠팡", "n"), ("7", "B", "쿠팡", "n"), ("9", "C", "쿠팡", "m")])
    used = ad_rows(spark, [{"Date": D1, "Site": "쿠팡", "Product_Id": "7", "Account_Id": "a"}])
    with pytest.raises(Exception, match="several rows"):
        M.apply(used, [maintenance.brand_names_job(dup, D1, D2)]).collect()
    unused = ad_rows(spark, [{"Date": D1, "Site": "쿠팡", "Product_Id": "9", "Account_Id": "a"},
                             {"Date": D1, "Site": "쿠팡", "Product_Id": "7", "Brand_Name": "kept", "Account_Id": "a"}])
    out = M.apply(unused, [maintenance.brand_names_job(dup, D1, D2)]).collect()
    assert sorted(r.Brand_Name for r in out) == ["C", "kept"]


def test_keyword_backfill_takes_per_level_maxima_and_keeps_unmatched(spark):
    km = kmap(spark, [("kw", "a", "z", None), ("kw", "b", "y", None), ("other", "a", None, "c")])
    df = ad_rows(spark, [
        {"Date": D1, "Keyword": "kw", "K_Type_D2": "x", "K_Type_D3": "y", "Account_Id": "a"},
        {"Date": D1, "Keyword": "other", "K_Type_D2": "x", "K_Type_D3": "y", "Account_Id": "a"},
        {"Date": D1, "Keyword": "none", "K_Type_D2": "x", "K_Type_D3": "y", "Account_Id": "a"},
        {"Date": D1, "Keyword": "KW", "Account_Id": "a"},
    ])
    out = {r.Keyword: (r.K_Type_D1, r.K_Type_D2, r.K_Type_D3)
           for r in M.apply(df, [maintenance.keyword_categories_job(km, D1, D2)]).collect()}
    assert out == {"kw": ("b", "z", None), "other": ("a", None, "c"), "none": (None, "x", "y"),
                   "KW": (None, None, None)}


def test_assignments_read_the_old_row(spark):
    df = ad_rows(spark, [{"Date": D1, "Site": "쿠팡", "Product_Id": "7", "Account_Id": "a"}])
    job = M.where_update("t", {"Brand_Name": F.lit("x"), "Product_Name": F.col("Brand_Name")},
                         F.col("Brand_Name").isNull())
    assert M.apply(df, [job]).select("Brand_Name", "Product_Name").first() == ("x", None)


def test_null_site_survives_and_empty_brand_is_not_null(spark):
    df = ad_rows(spark, [
        {"Date": D1, "Site": None, "Account_Id": "a"}, {"Date": D1, "Site": "쿠팡", "Account_Id": "a"},
        {"Date": D1, "Site": " 쿠팡", "Account_Id": "a"}, {"Date": D1, "Site": "쿠팡", "Brand_Name": "",
                                                          "Product_Id": "7", "Account_Id": "a"}])
    out = M.apply(df, [maintenance.site_days_delete_job("쿠팡", D1, D2)]).collect()
    assert sorted(str(r.Site) for r in out) == [" 쿠팡", "None"]
    job = maintenance.brand_names_job(mapping(spark, [("7", "B", "쿠팡", "n")]), D1, D2)
    assert [r.Brand_Name for r in M.apply(df, [job]).filter("Brand_Name = ''").collect()] == [""]


def test_half_open_range(spark):
    df = ad_rows(spark, [{"Date": D1, "Account_Id": "a"}, {"Date": D2, "Account_Id": "a"}])
    assert [r.Date for r in scan_date_range(df, D1, D2).collect()] == [D1]
    assert scan_date_range(df, D1, D1).count() == 0
    assert scan_date_range(df, D2, D1).count() == 0


def test_listed_campaign_delete_is_site_specific(spark):
    df = ad_rows(spark, [{"Date": D1, "Site": "쿠팡", "Campaign": "men's", "Account_Id": "a"},
                         {"Date": D2, "Site": "위메프", "Campaign": "men's", "Account_Id": "a"},
                         {"Date": D2, "Site": "쿠팡", "Campaign": None, "Account_Id": "a"}])
    req = spark.createDataFrame([(1, "삭제 대상", "men's", dt.datetime(2022, 1, 1)),
                                 (2, "삭제 대상", "men's", dt.datetime(2022, 1, 1)),
                                 (3, "삭제 대상", None, dt.datetime(2022, 1, 1)),
                                 (4, "보류", "x", dt.datetime(2022, 1, 1))],
                                "request_id long, sheet_name string, Campaign string, requested_at timestamp_ntz")
    out = M.apply(df, [maintenance.listed_campaigns_delete_job(req)]).collect()
    assert sorted((str(r.Site), str(r.Campaign)) for r in out) == [("위메프", "men's"), ("쿠팡", "None")]


def test_insert_twice_duplicates(spark):
    sheet = spark.createDataFrame([(1, "7.0", "cream", "B", None)],
                                  "sheet_row_id long, product_no string, product_name string, brand string, site string")
    rows = maintenance.sheet_mapping_rows(sheet)
    target = mapping(spark, [])
    out = M.insert_rows(M.insert_rows(target, rows), rows).collect()
    assert [tuple(r) for r in out] == [("7", "B", "11번가", "cream")] * 2


def test_rewrite_counts_persists_and_drops_emptied_days(spark):
    df = ad_rows(spark, [
        {"Date": D1, "Site": "쿠팡", "Product_Id": "1", "Account_Id": "a"},
        {"Date": D2, "Site": "쿠팡", "Product_Id": "2", "Account_Id": "a"},
        {"Date": D2, "Site": "위메프", "Product_Id": "2", "Brand_Name": "x", "Account_Id": "a"},
        {"Date": D3, "Site": "위메프", "Product_Id": "3", "Brand_Name": "y", "Account_Id": "a"},
    ])
    path = work_dir(spark, "rewrite-test")
    store_partitioned(df, path)
    local = path.replace("file:", "")
    d3_files = sorted(os.listdir(f"{local}/Date={D3}"))
    d3_stamp = {f: os.path.getmtime(f"{local}/Date={D3}/{f}") for f in d3_files}
    res = rewrite_days(spark, path, AD_DAILY_SCHEMA, [maintenance.site_days_delete_job("쿠팡", D1, D3)], D1, D3)
    assert sorted((d, n) for _, d, n in res.affected) == [(D1, 1), (D2, 1)]
    assert res.emptied_days == [D1]
    after = read_partitioned(spark, path, AD_DAILY_SCHEMA)
    assert sorted((r.Date, r.Site) for r in after.collect()) == [(D2, "위메프"), (D3, "위메프")]
    assert {f: os.path.getmtime(f"{local}/Date={D3}/{f}") for f in d3_files} == d3_stamp
    # Brand backfill counts unmatched rows; keyword backfill counts matched rows only.
    res = rewrite_days(spark, path, AD_DAILY_SCHEMA,
                       [maintenance.brand_names_job(mapping(spark, []), D1, D3)], D1, D3)
    assert res.affected == []
    store2 = work_dir(spark, "rewrite-test2")
    store_partitioned(ad_rows(spark, [{"Date": D1, "Keyword": "k", "Account_Id": "a"}]), store2)
    res = rewrite_days(spark, store2, AD_DAILY_SCHEMA, [maintenance.brand_names_job(mapping(spark, []), D1, D2)])
    assert [(d, n) for _, d, n in res.affected] == [(D1, 1)]
    res = rewrite_days(spark, store2, AD_DAILY_SCHEMA,
                       [maintenance.keyword_categories_job(kmap(spark, [("x", "a", "b", "c")]), D1, D2)])
    assert res.affected == []


def test_failed_rewrite_leaves_table_unchanged(spark):
    df = ad_rows(spark, [{"Date": D1, "Site": "쿠팡", "Product_Id": "7", "Product_Name": "old", "Account_Id": "a"}])
    path = work_dir(spark, "rewrite-fail")
    store_partitioned(df, path)
    dup = mapping(spark, [("7", "B", "쿠팡", "n"), ("7", "C", "쿠팡", "n")])
    with pytest.raises(maintenance.DuplicateMappingKey):
        maintenance.run_job(spark, path, [maintenance.brand_names_job(dup, D1, D2)], D1, D2)
    assert read_partitioned(spark, path, AD_DAILY_SCHEMA).select("Product_Name").first()[0] == "old"


def test_run_all_is_idempotent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    path = maintenance.stage_daily_table(spark, root, "run-all-test")
    args = [spark.read.parquet(f"{root}/{t}.parquet") for t in ("brand_mapping", "keyword_mapping", "delete_requests")]
    maintenance.run_all(spark, path, *args)
    first = sorted(map(tuple, read_partitioned(spark, path, AD_DAILY_SCHEMA).collect()), key=repr)
    maintenance.run_all(spark, path, *args)
    second = sorted(map(tuple, read_partitioned(spark, path, AD_DAILY_SCHEMA).collect()), key=repr)
    assert first == second


def test_rows_out_of_reach_of_a_large_join_do_not_go_through_it(spark):
    rows = [{"Date": d, "Account_Id": "a", "Site": s, "Product_Id": p, "Brand_Name": b, "Campaign": c, "Product_Name": "old"}
            for d in (D1, D2, D3) for s, p, b, c in [
                ("쿠팡", "7", None, "x"), ("쿠팡", "7", "kept", "gone"), ("쿠팡", "7", "blank", None), ("위메프", "8", None, None), ("쿠팡", None, None, "gone")]]
    gone = spark.createDataFrame([("gone",)], "Campaign string")
    jobs = [M.where_update("unset", {"Brand_Name": None}, F.col("Brand_Name") == "blank"),
            M.where_delete("drop", (F.col("Site") == "위메프") & (F.col("Date") == D2)),
            maintenance.brand_names_job(mapping(spark, [("7", "B", "쿠팡", "new")]), D1, D3),
            M.keys_delete("listed", gone, {"Campaign": "Campaign"})]
    df = ad_rows(spark, rows)
    apart, joined = M.mark_apart(df, jobs, [2])
    listed = lambda frame: sorted(map(repr, frame.collect()))
    assert listed(apart.unionByName(joined)) == listed(M.mark(df, jobs))
    assert (apart.count(), joined.count()) == (8, 7)
    assert "_m2_" not in apart._jdf.queryExecution().optimizedPlan().toString()

    def rewritten():
        path = work_dir(spark, "large-join-test")
        store_partitioned(df, path)
        result = rewrite_days(spark, path, AD_DAILY_SCHEMA, jobs)
        return result.affected, result.rows_left, listed(read_partitioned(spark, path, AD_DAILY_SCHEMA))

    small = rewritten()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert rewritten() == small
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
