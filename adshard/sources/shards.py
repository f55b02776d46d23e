"""Day-sharded tables: one table per day named ``<prefix><yyyyMMdd>``, read as one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def union_shards(spark: SparkSession, root: str, prefix: str, day_col: str = "shard_day") -> DataFrame:
    """Read every table under ``root`` whose folder name is ``prefix`` plus eight digits.

    Shards are merged by column name (``mergeSchema``); a column a shard lacks
    reads as NULL. Repeats are kept. ``day_col`` holds the day parsed from the
    shard's folder name, taken from each row's source file.
    """
    pattern = f"{root.rstrip('/')}/{prefix}[0-9][0-9][0-9][0-9][0-9][0-9][0-9][0-9]"
    df = spark.read.option("mergeSchema", True).parquet(pattern)
    name_re = "/" + _regex_quote(prefix) + r"([0-9]{8})/"
    day = F.try_to_date(F.regexp_extract(F.col("_metadata.file_path"), name_re, 1), "yyyyMMdd")
    return df.withColumn(day_col, day)


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != "_" else ch for ch in text)
