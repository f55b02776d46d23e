"""Queries over small tables made up for the tests, with expected rows written by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adshard.operators.relational import distinct_days, filter_rows
from adshard.plans import ingest, learning, quality, suggestions
from adshard.schema import AD_DAILY_SCHEMA, BRAND_MAPPING_SCHEMA, REPORT_LINES_SCHEMA, REPORT_TSV_HEADER
from adshard.session import work_dir
from adshard.sources.sql import sql_select

D1, D2 = dt.date(2022, 3, 10), dt.date(2022, 3, 11)


def rows(schema, *known):
    return [tuple(r.get(c) for c in schema.fieldNames()) for r in known]


def folder(spark, **tables):
    """A folder of tables given as (rows, schema)."""
    root = work_dir(spark, "small-tables")
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def ad(**values):
    return {"Date": D1, "Site": "S", **values}


def keywords(*names):
    return rows(AD_DAILY_SCHEMA, *(ad(Keyword=k) for k in names)), AD_DAILY_SCHEMA


MAPPING = "KeyWord string, Depth_1 string, Depth_2 string, Depth_3 string"


def test_keywords_match_after_normalization(spark):
    root = folder(spark, ad_daily=keywords("Red  Shoe", "Red  Shoe", "ＲＥＤ shoe", "red shoe", "blue", None),
                  keyword_mapping=([("red shoe", "a", None, None), ("RED SHOE", "b", None, None), (None, "c", None, None)], MAPPING))
    assert sorted(map(tuple, quality.keyword_normalized_matches(spark, root).collect())) == [
        ("Red  Shoe", ["RED SHOE", "red shoe"], 2), ("ＲＥＤ shoe", ["RED SHOE", "red shoe"], 1)]


def test_category_of_unmapped_keywords_is_learned_from_their_letters(spark):
    mapping = [(f"{colour} {thing}", kind, None, None) for colour in ("red", "blue", "old", "new")
               for thing, kind in (("shoes", "wear"), ("shoe", "wear"), ("apple", "food"), ("apples", "food"))]
    root = folder(spark, ad_daily=keywords("my shoes", "my shoes", "my apples", "red shoe", None), keyword_mapping=(mapping, MAPPING))
    got = {r.Keyword: (r.predicted_d1, r.rows) for r in learning.keyword_category_classifier(spark, root).collect()}
    assert got == {"my shoes": ("wear", 2), "my apples": ("food", 1)}


def test_report_lines_load_once_and_typed(spark):
    line = {"file_id": 1, "file_name": "f", "account_id": "a", "ad_type": ""}
    lines = rows(REPORT_LINES_SCHEMA, line | {"line_no": 2, "report_day": "20220310", "clicks": "1,234", "cost": "-"},
                 line | {"line_no": 3, "report_day": "44631", "keyword": "b"}, line | {"line_no": 3, "report_day": "44631", "keyword": "a"},
                 line | {"line_no": 4, "report_day": "2022.03.10", "clicks": "many"}, line | {"line_no": 5})
    root, base = folder(spark, report_lines=(lines, REPORT_LINES_SCHEMA)), work_dir(spark, "load-test")
    want = [(2, D1, None, None, 1234, None), (3, D2, "a", None, None, None)]
    columns = ["line_no", "Date", "Keyword", "Ad_Type", "Clicks", "Cost"]
    assert sorted(map(tuple, ingest.load_report_lines_to_daily(spark, root).select(*columns).collect())) == want
    for _ in range(2):
        ingest.load_report_lines(spark, spark.read.parquet(f"{root}/report_lines.parquet"), f"{base}/daily", f"{base}/bad")
        assert sorted(map(tuple, spark.read.parquet(f"{base}/daily").select(*columns).collect())) == want
        assert sorted((r.line_no, r.reason) for r in spark.read.parquet(f"{base}/bad").collect()) == [(4, "clicks"), (5, "bad_day")]


def test_text_reports_split_by_account_and_day(spark):
    def report(*days):
        return "\n".join("\t".join(cells) for cells in [REPORT_TSV_HEADER, *([d, "c", "g", "k", "1", "1", "1", "1", "1", "1"] for d in days)])

    files = [(1, "x.tsv", "a", report("20220310", "2022-03-10", "20220311")), (2, "y.tsv", "a", report("20220310", "?")), (3, "z.tsv", "b", report())]
    root = folder(spark, report_files=(files, "file_id long, file_name string, account_id string, content string"))
    out = work_dir(spark, "split-test")
    manifest = ingest.split_tsv_reports_daily(spark, root, out).collect()
    assert {(r.account_id, r.day): r.rows for r in manifest} == {("a", D1): 3, ("a", D2): 1, ("a", None): 1}


def test_select_over_named_tables_leaves_views_alone(spark):
    spark.createDataFrame([(7,)], "n int").createOrReplaceTempView("ad_daily")
    brands = rows(BRAND_MAPPING_SCHEMA, {"Product_Id": "1", "Site": "S", "Brand_Name": "A"})
    sales = rows(AD_DAILY_SCHEMA, ad(Product_Id="1", Cost=5, Keyword="k"), ad(Product_Id="1", Cost=None), ad(Product_Id="2", Cost=9))
    root = folder(spark, ad_daily=(sales, AD_DAILY_SCHEMA), brand_mapping=(brands, BRAND_MAPPING_SCHEMA), keyword_mapping=([("k", "c", None, None)], MAPPING))
    assert list(map(tuple, ingest.run_select_query(spark, root).collect())) == [("S", "A", 2, 5, 1)]
    assert spark.table("ad_daily").columns == ["n"] and not spark.catalog.tableExists("keyword_mapping")
    quoted = sql_select(spark, "SELECT count(*) AS n FROM t WHERE Brand_Name = :b", {"t": spark.createDataFrame(brands, BRAND_MAPPING_SCHEMA)}, {"b": "' OR 1 = 1 --"})
    assert quoted.first().n == 0
    spark.catalog.dropTempView("ad_daily")


@pytest.mark.parametrize("k", [1, 3])
def test_suggested_keywords_skip_those_in_use(spark, k):
    brands = rows(BRAND_MAPPING_SCHEMA, *({"Product_Id": p, "Site": "S", "Brand_Name": b} for p, b in (("1", "A"), ("2", "A"), ("3", "A"), ("4", " "))))
    sales = [("1", "best", 9), ("1", "good", 5), ("1", "tie", 2), ("2", "best", 1), ("2", "also", 2), ("2", "none", 0), ("3", None, 4), ("4", "other", 8), ("5", "far", 8)]
    daily = spark.createDataFrame(rows(AD_DAILY_SCHEMA, *(ad(Product_Id=p, Keyword=w, Conversions=n) for p, w, n in sales)), AD_DAILY_SCHEMA)
    got = suggestions.missing_keywords(daily, spark.createDataFrame(brands, BRAND_MAPPING_SCHEMA), k).collect()
    want = {"1": ["also"], "2": ["good", "tie"], "3": ["best", "good", "also"]}
    assert sorted((r.Product_Id, r["rank"], r.Keyword) for r in got) == sorted((p, i, w) for p, words in want.items() for i, w in enumerate(words[:k], 1))


def test_filtered_rows_drop_unknown_conditions(spark):
    df = spark.createDataFrame([(1, D1), (2, D1), (None, D2), (3, None)], "n int, Date date")
    assert sorted(r.n for r in filter_rows(df, F.col("n") > 1).collect()) == [2, 3]
    assert {r.Date for r in distinct_days(df, "Date").collect()} == {D1, D2, None}


def test_suggestions_shuffle_the_daily_rows_once(spark):
    daily, brands = spark.createDataFrame(*keywords("k")), spark.createDataFrame([("1", "B", "S", "p")], BRAND_MAPPING_SCHEMA)
    found = suggestions.missing_keywords(daily, brands)
    assert "Loaded_At" not in found._jdf.queryExecution().toString()  # the result builds on sums that are stored already


def test_duplicates_are_counted_after_the_shuffle(spark):
    found = quality.duplicate_fact_rows(spark, folder(spark, ad_daily=keywords("a", "a", "b")))
    assert "Aggregate" not in found._jdf.queryExecution().executedPlan().toString().split("Exchange", 1)[1]
    assert [(r.Keyword, r.copies) for r in found.collect()] == [("a", 2)]
