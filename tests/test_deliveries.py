"""Delivered reports: folders split by day, account days reloaded, control workbooks. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adshard.operators.rewrite import read_partitioned, replace_days, store_partitioned
from adshard.plans import deliveries
from adshard.schema import (
    AD_DAILY_SCHEMA, BRAND_MAPPING_SCHEMA, COUPANG, REPORT_LINES_SCHEMA,
)
from adshard.sources.tsv import numbered_lines

DAY = dt.date(2022, 3, 10)


def frame(spark, schema, rows):
    """Rows given as dicts; columns left out are NULL."""
    return spark.createDataFrame([tuple(r.get(n) for n in schema.fieldNames()) for r in rows], schema)


@pytest.fixture
def small_splits(spark):
    """Files are read in pieces of a few hundred bytes."""
    keys = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_a_file_read_by_several_tasks_keeps_its_line_numbers(spark, tmp_path, small_splits):
    texts = {"a.tsv": [f"line {i} " + "x" * (i % 50) for i in range(200)], "b.tsv": ["only", "", "three"]}
    for name, lines in texts.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 3
    found = numbered_lines(spark, str(tmp_path)).collect()
    assert sorted((r.file_name, r.line_no, r.line, r["head"]) for r in found) == sorted(
        (name, i, line, lines[0]) for name, lines in texts.items() for i, line in enumerate(lines, 1))


def test_reload_replaces_delivered_account_days(spark, tmp_path):
    path, bad = f"{tmp_path}/daily", f"{tmp_path}/bad"
    old = {"Date": DAY, "Account_Id": "A", "Site": COUPANG, "Campaign": "old"}
    stay = [old | {"Account_Id": "B"}, old | {"Account_Id": "B"}, old | {"Site": None}, old | {"Date": DAY + dt.timedelta(9)}]
    store_partitioned(frame(spark, AD_DAILY_SCHEMA, [r | {"Loaded_At": dt.datetime(2022, 3, 12)} for r in [old, *stay]]), path)
    line = {"file_id": 2, "account_id": "A", "report_day": "20220310", "product_id": "p", "keyword": "k", "clicks": "1,234"}
    lines = frame(spark, REPORT_LINES_SCHEMA, [
        line | {"line_no": 2}, line | {"line_no": 3, "product_id": "q"}, line | {"file_id": 1, "line_no": 2}, line | {"line_no": 4, "cost": "?"},
        line | {"line_no": 5, "report_day": "20220312"}])
    brands = frame(spark, BRAND_MAPPING_SCHEMA, [{"Product_Id": p, "Site": COUPANG, "Brand_Name": b} for p, b in ("pB", "pB", "qX", "qY")])
    keywords = spark.createDataFrame([("k", "a", None, "c"), ("k", "b", None, None)], "KeyWord string, Depth_1 string, Depth_2 string, Depth_3 string")
    for now in (dt.datetime(2022, 4, 1), dt.datetime(2022, 4, 2)):
        assert sum(r.rows for r in deliveries.reload_reports(spark, path, lines, brands, keywords, bad, now=now).collect()) == 3
        rows = read_partitioned(spark, path, AD_DAILY_SCHEMA).collect()
        new = [r for r in rows if r.Loaded_At == now]
        assert sorted((r.Date.day, r.Product_Id, r.Brand_Name or "", r.K_Type_D1, r.K_Type_D3, r.Clicks) for r in new) == [
            (10, "p", "B", "b", "c", 1234), (10, "q", "", "b", "c", 1234), (12, "p", "B", "b", "c", 1234)]
        assert len(rows) == 3 + len(stay) and sum(r.Campaign == "old" and r.Account_Id == "A" for r in rows) == 2
        assert spark.read.parquet(bad).count() == 1  # kept once however often it is delivered


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_reload_joins_only_rows_it_can_replace(spark, tmp_path, monkeypatch, limit):
    """A short list of account days moves no stored row; one too large to be broadcast moves those of its marketplace."""
    path, name, written = f"{tmp_path}/daily", "spark.sql.autoBroadcastJoinThreshold", []
    gone = {"Date": DAY, "Account_Id": "A", "Site": COUPANG, "Campaign": "gone"}
    stay = [gone | {"Campaign": "stay"} | other for other in ({"Account_Id": "B"}, {"Account_Id": "B"}, {"Site": None}, {"Site": f"{COUPANG} "})]
    store_partitioned(frame(spark, AD_DAILY_SCHEMA, [gone, gone, *stay]), path)
    lines = frame(spark, REPORT_LINES_SCHEMA, [{"file_id": 1, "line_no": 2, "account_id": "A", "report_day": "20220310", "campaign_name": "new"}])
    keywords = spark.createDataFrame([], "KeyWord string, Depth_1 string, Depth_2 string, Depth_3 string")

    def replace(session, table, fresh, **options):
        written.append((fresh._jdf.queryExecution().executedPlan().toString(), len(options.get("more", ()))))
        return replace_days(session, table, fresh, **options)

    monkeypatch.setattr(deliveries, "replace_days", replace)
    before = spark.conf.get(name)
    spark.conf.set(name, limit)
    try:
        deliveries.reload_reports(spark, path, lines, frame(spark, BRAND_MAPPING_SCHEMA, []), keywords, f"{tmp_path}/bad")
    finally:
        spark.conf.set(name, before)
    [(plan, more)] = written
    assert "SortMergeJoin" not in plan and more == (limit == "-1")
    got = read_partitioned(spark, path, AD_DAILY_SCHEMA).collect()
    assert sorted((r.Campaign, r.Account_Id, r.Site or "") for r in got) == sorted(
        [("new", "A", COUPANG), *((r["Campaign"], r["Account_Id"], r["Site"] or "") for r in stay)])
