"""Readers: Parquet tables, tab-separated reports, workbooks, day shards and caller SQL."""

from adshard.sources.tables import read_table
from adshard.sources.tsv import parse_report_text, scan_tsv
from adshard.sources.shards import union_shards
from adshard.sources.sql import sql_select

__all__ = ["read_table", "parse_report_text", "scan_tsv", "union_shards", "sql_select"]
