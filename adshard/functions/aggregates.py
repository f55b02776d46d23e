"""Aggregate helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(c: Column | str) -> Column:
    """Sum that ignores NULL and is 0 when every value is NULL (or there are none)."""
    return F.coalesce(F.sum(F.col(c) if isinstance(c, str) else c), F.lit(0)).cast("bigint")
