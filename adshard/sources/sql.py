"""Running a caller's SELECT over named tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def sql_select(spark: SparkSession, query: str, tables: Mapping[str, DataFrame],
               args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run ``query`` in Spark SQL over ``tables``, each known by its name.

    Values go in through named parameters (``:name`` markers and ``args``), never
    pasted into the text, so quotes in data cannot change the statement. The result
    stays a distributed DataFrame. Temporary views of the same names are back in place afterwards.
    """
    views = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    replaced = {name: spark.table(name) for name in tables if name.lower() in views}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    try:
        return spark.sql(query, args=dict(args) if args else None)
    finally:
        for name in tables:
            if name in replaced:
                replaced[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)
