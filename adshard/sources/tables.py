"""Reading the project's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    Column pruning and filter pushdown reach the Parquet scan, so callers select
    and filter on the returned frame freely.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
