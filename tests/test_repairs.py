"""Small hand-written cases for jobs whose results depend on whole histories, whole files or safe commits."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adshard.operators import mutations as m
from adshard.operators import rewrite
from adshard.operators.graph import connected_components
from adshard.plans import estimates, learning, reports
from adshard.schema import AD_DAILY_SCHEMA

DAY = dt.date(2022, 1, 1)


def ad_table(spark, folder, rows):
    """Write daily rows given as dicts; columns left out are NULL."""
    names = AD_DAILY_SCHEMA.fieldNames()
    data = [tuple(r.get(n) for n in names) for r in rows]
    spark.createDataFrame(data, AD_DAILY_SCHEMA).write.parquet(f"{folder}/ad_daily.parquet")
    return str(folder)


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 500), (None, 3)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(201)} | {500: 500}


def test_label_reaches_a_keyword_ten_hops_away(spark, tmp_path):
    root = ad_table(spark, tmp_path, [{"Keyword": f"k{i:02}", "Campaign": f"c{c}", "Date": DAY} for i in range(11) for c in (i, i + 1)])
    spark.createDataFrame([("k00", "care", None, None)], "KeyWord string, Depth_1 string, Depth_2 string, Depth_3 string") \
        .write.parquet(f"{root}/keyword_mapping.parquet")
    got = {r.Keyword: (r.K_Type_D1, r["round"]) for r in learning.keyword_label_propagation(spark, root).collect()}
    assert got["k10"] == ("care", 10) and len(got) == 11


def test_forecast_of_one_week_is_its_level(spark, tmp_path):
    root = ad_table(spark, tmp_path, [{"Campaign": "c", "Date": DAY + dt.timedelta(i), "Clicks": 100} for i in range(7)]
                    + [{"Campaign": "one day", "Date": DAY, "Clicks": 5}])
    got = learning.clicks_forecast_per_campaign(spark, root).collect()
    assert [r.clicks_forecast for r in got if r.Campaign == "c"] == [100.0] * 7
    assert [r.clicks_forecast for r in got if r.Campaign == "one day"] == [5.0] * 7


def test_equal_large_costs_are_no_anomaly(spark, tmp_path):
    rows = [{"Campaign": "c", "Date": DAY + dt.timedelta(i), "Cost": 123_456_789} for i in range(28)]
    rows.append({"Campaign": "c", "Date": DAY + dt.timedelta(28), "Cost": 123_456_999})
    assert reports.spend_anomalies_per_campaign(spark, ad_table(spark, tmp_path, rows)).collect() == []


def test_sample_does_not_depend_on_file_splits(spark, data_dir):
    root, key = os.path.join(data_dir, "sf0.001"), "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    first = estimates.sample_rows_per_day(spark, root, 0.1).collect()
    try:
        spark.conf.set(key, "20k")
        assert sorted(map(repr, estimates.sample_rows_per_day(spark, root, 0.1).collect())) == sorted(map(repr, first))
    finally:
        spark.conf.set(key, before)
    assert len(first) > 0


def test_duplicate_key_of_a_deleted_row_is_harmless(spark):
    table = spark.createDataFrame([("p", "gone"), ("q", None)], "id string, brand string")
    mapping = spark.createDataFrame([("p", "A"), ("p", "B"), ("q", "C")], "id string, brand string")
    steps = [m.where_delete("drop", F.col("brand") == "gone"),
             m.lookup_update("fill", mapping, ["id"], {"brand": "brand"}, F.lit(True))]
    assert [tuple(r) for r in m.apply(table, steps).collect()] == [("q", "C")]


def stop_after(monkeypatch, moves):
    """Let the given number of folder moves succeed and fail the next one; returns a function that lifts this."""
    move, calls = rewrite._move, []

    def stops(fs, source, target):
        calls.append(1)
        if len(calls) > moves:
            raise OSError("stopped")
        move(fs, source, target)

    monkeypatch.setattr(rewrite, "_move", stops)
    return lambda: monkeypatch.setattr(rewrite, "_move", move)


def test_rewrite_survives_a_stop_between_swaps(spark, tmp_path, monkeypatch):
    rows = [(DAY + dt.timedelta(i), site, 1) for i in range(4) for site in (("x", "y") if i else ("x",))] + [(None, "x", 1), (None, "y", 1)]
    frame = spark.createDataFrame(rows, "Date date, Site string, n int")
    drop = [m.where_delete("drop", F.col("Site") == "x")]
    sites = lambda table: table.groupBy("Site").count()
    # 3 moves: the second day's old folder is away, its new one isn't there yet. 10: all swapped, not yet returned.
    for moves in (3, 10):
        path = f"{tmp_path}/t{moves}"
        rewrite.store_partitioned(frame, path)
        lift = stop_after(monkeypatch, moves)
        with pytest.raises(OSError):
            rewrite.rewrite_days(spark, path, frame.schema, drop, report=sites)
        lift()
        other = rewrite.rewrite_days(spark, path, frame.schema, [m.where_delete("other", F.lit(False))])
        assert not other.resumed and not other.affected
        again = rewrite.rewrite_days(spark, path, frame.schema, drop, report=sites)
        assert again.resumed and again.affected == [("drop", None, 1), *(("drop", DAY + dt.timedelta(i), 1) for i in range(4))]
        assert again.rows_left["drop", DAY] == 0 and again.rows_left["drop", None] == 1 and again.emptied_days == [DAY]
        assert {tuple(r) for r in spark.read.parquet(again.report_path).collect()} == {("x", 5), ("y", 4)}
        got = rewrite.read_partitioned(spark, path, frame.schema).collect()
        assert sorted(map(tuple, got), key=str) == sorted((r for r in rows if r[1] == "y"), key=str)
        assert f"Date={DAY}" not in os.listdir(path)  # the day that lost all its rows is gone
        third = rewrite.rewrite_days(spark, path, frame.schema, drop)
        assert not third.resumed and not third.affected


def test_a_run_with_an_id_is_done_once(spark, tmp_path):
    path = f"{tmp_path}/t"
    frame = spark.createDataFrame([(DAY, 1)], "Date date, n int")
    rewrite.store_partitioned(frame, path)
    add = [m.where_update("add", {"n": F.col("n") + 1}, F.lit(True))]
    results = [rewrite.rewrite_days(spark, path, frame.schema, add, run_id=run) for run in ("a", "a", "b")]
    assert [r.resumed for r in results] == [False, True, False] and results[0].affected == results[1].affected
    assert [r.n for r in rewrite.read_partitioned(spark, path, frame.schema).collect()] == [3]


@pytest.mark.parametrize("threshold, files", [("10m", 2), ("-1", 1)])
def test_rewrite_shuffles_a_day_only_after_a_join_did(spark, tmp_path, threshold, files):
    path = str(tmp_path / "daily")
    for keyword in ("a", "b"):  # a day in two files, which two tasks read
        row = {"Date": DAY, "Keyword": keyword}
        spark.createDataFrame([tuple(row.get(n) for n in AD_DAILY_SCHEMA.fieldNames())], AD_DAILY_SCHEMA) \
            .coalesce(1).write.mode("append").partitionBy("Date").parquet(path)
    job = m.join_update("types", spark.sql("SELECT * FROM VALUES ('a', 'x'), ('b', 'y') AS t(k, v)"), {"Keyword": "k"}, {"Ad_Type": "v"}, F.lit(True))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        result = rewrite.rewrite_days(spark, path, AD_DAILY_SCHEMA, [job])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert result.affected == [("types", DAY, 2)]
    stored = rewrite.read_partitioned(spark, path, AD_DAILY_SCHEMA)
    assert sorted((r.Keyword, r.Ad_Type) for r in stored.collect()) == [("a", "x"), ("b", "y")]
    assert len([f for f in os.listdir(f"{path}/Date={DAY}") if f.endswith(".parquet")]) == files
