"""Relational building blocks used by the jobs and reports."""

from __future__ import annotations

import datetime as _dt
import functools
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def as_date(value: Any) -> _dt.date:
    """A date from a ``datetime.date`` or an ISO ``yyyy-MM-dd`` string."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def in_date_range(start: Any, end: Any, date_col: str = "Date") -> Column:
    """``start <= date < end``; an empty range (``start >= end``) selects nothing."""
    return (F.col(date_col) >= F.lit(as_date(start))) & (F.col(date_col) < F.lit(as_date(end)))


def scan_date_range(df: DataFrame, start: Any, end: Any, date_col: str = "Date") -> DataFrame:
    """Rows whose day lies in the half-open range ``[start, end)``.

    On a table partitioned by ``date_col`` the bounds become partition filters, so
    only the days in range are listed and read.
    """
    return df.filter(in_date_range(start, end, date_col))


def filter_rows(df: DataFrame, where: Column) -> DataFrame:
    """Rows where ``where`` is TRUE; FALSE and NULL both drop the row."""
    return df.filter(where)  # left bare, so that the condition can reach the Parquet scan


def project_columns(df: DataFrame, mapping: Sequence[tuple[int | str, str]],
                    constants: Mapping[str, Any] | None = None,
                    order: Sequence[str] | None = None) -> DataFrame:
    """Pick columns by position (0-based) or name, rename them, cast to text, add constants.

    ``order`` lists the output columns; by default the mapped columns come first,
    then the constants.
    """
    cols = {}
    for src, alias in mapping:
        name = df.columns[src] if isinstance(src, int) else src
        cols[alias] = F.col(name).cast("string").alias(alias)
    for alias, value in (constants or {}).items():
        cols[alias] = F.lit(value).cast("string").alias(alias)
    names = list(order) if order else list(cols)
    return df.select(*[cols[n] for n in names])


def distinct_days(df: DataFrame, date_col: str) -> DataFrame:
    """The distinct values of ``date_col``."""
    return df.select(date_col).distinct()


def max_per_key(mapping: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key with the maximum of each column taken separately (NULLs ignored).

    The maxima are independent, so the resulting tuple may appear in no input row.
    """
    return mapping.groupBy(*keys).agg(*[F.max(c).alias(c) for c in columns])


def match_keys(df: DataFrame, keys: DataFrame, on: Mapping[str, str]) -> DataFrame:
    """Rows of ``df`` whose ``on`` columns equal a row of ``keys`` (a semi join).

    ``on`` maps columns of ``df`` to columns of ``keys``; each row of ``df`` is kept at
    most once however often its key is listed. NULL never matches.
    """
    k = keys.select(*[F.col(kc).alias(f"_k_{dc}") for dc, kc in on.items()]).distinct()
    cond = [F.col(dc) == F.col(f"_k_{dc}") for dc in on]
    return df.join(k, cond, "left_semi")


def days_for_keys(df: DataFrame, keys: DataFrame, on: Mapping[str, str], date_col: str = "Date") -> DataFrame:
    """For each listed key, the distinct days it has rows on, ordered by key then day."""
    found = match_keys(df, keys, on).select(*on.keys(), date_col).distinct()
    return found.orderBy(*on.keys(), date_col)


def all_not_null(cols: Sequence[str]) -> Column:
    """TRUE when every named column is non-NULL."""
    return functools.reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def lookup_scalar(df: DataFrame, mapping: DataFrame, on: Sequence[str], columns: Sequence[str],
                  prefix: str = "_lk_") -> DataFrame:
    """Attach, per row, the mapping row with the same ``on`` key.

    Adds ``<prefix>n`` (number of mapping rows for the key, 0 when none) and
    ``<prefix><column>`` for each value column, NULL unless exactly one row matches.
    The mapping is first reduced to one row per key, so fact rows never multiply.
    """
    reduced = mapping.filter(all_not_null(on)).groupBy(*on).agg(
        F.count(F.lit(1)).alias(f"{prefix}n"),
        *[F.any_value(c).alias(f"{prefix}{c}") for c in columns],
    ).withColumnsRenamed({k: f"{prefix}key_{k}" for k in on})
    cond = [F.col(k) == F.col(f"{prefix}key_{k}") for k in on]
    out = df.join(reduced, cond, "left").drop(*[f"{prefix}key_{k}" for k in on])
    n = F.coalesce(F.col(f"{prefix}n"), F.lit(0)).cast("bigint")
    return out.withColumns(
        {f"{prefix}n": n, **{f"{prefix}{c}": F.when(n == 1, F.col(f"{prefix}{c}")) for c in columns}}
    )


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", spread_col: str | None = None, buckets: int = 64) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order), gaps-free.

    With ``spread_col``, ranking runs in two rounds: first within ``(group, bucket)``
    where the bucket is a hash of ``spread_col``, keeping k per bucket, then within the
    group over the survivors. A group as large as a third of the table is then sorted
    by many tasks instead of one, and the result is the same.
    """
    if spread_col is not None:
        bucket = F.pmod(F.xxhash64(F.col(spread_col)), F.lit(buckets))
        w1 = Window.partitionBy(*group_cols, bucket).orderBy(*order)
        df = df.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= k).drop("_r1")
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
