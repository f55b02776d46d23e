"""Readers and writers: report text, day parsing, CSV splits and exports, workbooks."""

from __future__ import annotations

import datetime as dt
import glob
import io
import os
import time
import zipfile

import pytest
from pyspark.sql import functions as F

from adshard.functions import parse_report_day
from adshard.plans.ingest import daily_file_name, parse_report_contents
from adshard.schema import REPORT_TSV_HEADER
from adshard.session import local_path, work_dir
from adshard.sinks.csv import CSV_READ_OPTIONS, export_csv, read_csv_export, split_daily_csv


def test_parse_report_day(spark):
    cases = {"20220203": dt.date(2022, 2, 3), " 2022-02-03 ": dt.date(2022, 2, 3), "2022.02.03": dt.date(2022, 2, 3),
             "44595": dt.date(2022, 2, 3), "2022-13-45": None, "20221345": None, "": None, "합계": None,
             "-": None, "0": None, "2958466": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r.d: r.day for r in df.select("d", parse_report_day("d").alias("day")).collect()}
    assert got == cases


def test_parse_report_text_rules(spark):
    header = "\t".join(REPORT_TSV_HEADER)
    # Made-up report text for the test: BOM, CRLF, a trailing tab, NA, leading zeros, a blank line,
    # a short line and a quote character.
    good = ("﻿" + header + "\r\n20220201\tc\tg\t\"k\t0071234\t1\t2\t3\tNA\t5\t\r\n\r\n"
            "20220202\tc\tg\tk\t1\t1\t2\t3\t4\t5\nshort\tline\n")
    bad = "날짜\t캠페인\n20220201\tx\n"
    files = spark.createDataFrame([(1, good), (2, bad)], "file_id long, content string")
    accepted, rejected = parse_report_contents(files)
    rows = {(r.file_id, r.line_no): r for r in accepted.collect()}
    assert set(rows) == {(1, 2), (1, 4)}
    assert rows[(1, 2)].keyword == '"k' and rows[(1, 2)].product_id == "0071234" and rows[(1, 2)].conversions == "NA"
    rej = {(r.file_id, r.line_no): r.reason for r in rejected.collect()}
    assert rej == {(1, 5): "cell_count_2", (2, 2): "bad_header"}


def test_long_report_text_is_read_in_time(spark):
    # A made-up report of 8,000 lines: the time must follow its length, not its square.
    line = "\n20220201\t캠페인 이름\t광고그룹\t키워드\t1000000001\t1\t2\t3\t4\t5"
    files = spark.createDataFrame([(1, "\t".join(REPORT_TSV_HEADER) + line * 8000)], "file_id long, content string")
    accepted, _ = parse_report_contents(files)
    start = time.monotonic()
    assert accepted.agg(F.count("cost"), F.max("line_no")).first() == (8000, 8001)
    assert time.monotonic() - start < 30


def test_split_daily_csv_round_trip(spark):
    # Made-up report lines with commas, quotes, newlines and outer spaces.
    rows = [(1, "AC1", "20220201", ' a,"b"\nc '), (2, "AC1", "2022-02-01", ""), (3, "AC1", "x", None),
            (4, "AC2", "44593", "한글")]
    df = spark.createDataFrame(rows, "line_no long, account_id string, report_day string, keyword string")
    out = work_dir(spark, "csv-split")
    day = parse_report_day("report_day")
    manifest = split_daily_csv(spark, df, [F.col("account_id"), day], ["account_id", "day"],
                               daily_file_name(F.col("account_id"), day, ".csv"), out)
    got = {r.file_name: r.rows for r in manifest.collect()}
    assert got == {"AC1_pa_daily_keyword_20220201_20220201.csv": 2, "AC1_pa_daily_keyword_unknown.csv": 1,
                   "AC2_pa_daily_keyword_20220201_20220201.csv": 1}
    folder = local_path(out)
    for name in got:
        with open(f"{folder}/{name}", "rb") as f:
            assert f.read(3) == b"\xef\xbb\xbf"
    back = spark.read.options(**CSV_READ_OPTIONS).schema(df.schema).csv([f"{out}/{n}" for n in got])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_export_csv_round_trip(spark):
    rows = [(dt.date(2022, 1, 1), ' a,"b"\nc ', dt.datetime(2022, 1, 2, 3, 4, 5, 123456), 7),
            (dt.date(2022, 1, 1), "", None, None), (dt.date(2022, 1, 1), None, None, 1)]
    df = spark.createDataFrame(rows, "Date date, t string, ts timestamp_ntz, n bigint")
    path = export_csv(df, work_dir(spark, "export"), "export", "t", dt.datetime(2024, 5, 6, 7, 8, 9))
    assert path.endswith("/export_t_20240506070809")
    back = read_csv_export(spark, path, df.schema).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)


def test_export_csv_limits_rows_per_file(spark):
    out = export_csv(spark.range(10, numPartitions=1), work_dir(spark, "export"), "export", "t", rows_per_file=4)
    assert len(glob.glob(f"{local_path(out)}/part-*")) == 3
    assert sorted(r.id for r in read_csv_export(spark, out, "id long").collect()) == list(range(10))


def _hand_written_workbook() -> bytes:
    # A made-up workbook written as raw XML: shared, inline and rich strings, a skipped
    # cell, a boolean, a formula's cached value, a date-styled number and a second sheet.
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rns}><sheets><sheet name="첫" sheetId="1" r:id="rId1"/>'
                                      f'<sheet name="삭제 대상" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="x" Target="worksheets/a.xml"/>'
                   '<Relationship Id="rId2" Type="x" Target="/xl/worksheets/b.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}><si><t>head</t></si><si><r><t>ri</t></r><r><t>ch</t></r>'
                                           f'</si><si><t>plain</t></si></sst>')
        z.writestr("xl/styles.xml", f'<styleSheet {ns}><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/>'
                                    f'</cellXfs></styleSheet>')
        z.writestr("xl/worksheets/a.xml", f'<worksheet {ns}><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
                   '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="C2" t="inlineStr"><is><t>in</t></is></c>'
                   '<c r="D2" t="b"><v>1</v></c></row>'
                   '<row r="4"><c r="B4"><f>1+1</f><v>2</v></c><c r="C4" s="1"><v>44593</v></c></row>'
                   '</sheetData></worksheet>')
        z.writestr("xl/worksheets/b.xml", f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="s"><v>0</v></c></row>'
                   '<row r="2"><c r="A2" t="s"><v>2</v></c></row></sheetData></worksheet>')
    return buf.getvalue()
