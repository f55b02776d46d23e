"""Consecutive row numbers for tables and groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from adshard.session import checkpoint_root, ship_package


def _changes(column: pa.Array) -> np.ndarray:
    """For each row but the first whether its value differs from the one before; nulls are equal."""
    a, b = column.slice(1), column.slice(0, len(column) - 1)
    differs = pc.fill_null(pc.not_equal(a, b), False).to_numpy(zero_copy_only=False)
    return differs | (a.is_null().to_numpy(zero_copy_only=False) != b.is_null().to_numpy(zero_copy_only=False))


Batches = Iterator[pa.RecordBatch]


def sorted_with_numbers(rows: DataFrame, order: Sequence[str | Column], within: Sequence[str] = (),
                        name: str = "row_no") -> tuple[DataFrame, Callable[[Batches], Batches]]:
    """``rows`` sorted as :func:`number_rows` does, and what adds the numbers to the batches of one partition.

    For callers that work on the sorted batches in Python themselves: both steps then share a worker.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    keys = list(within)
    # Partitions must be the same when counted and when numbered, so they are written down.
    placed = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order).checkpoint()
    sizes = placed.groupBy(*keys, F.spark_partition_id().alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    split = sizes.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("_part", "_n"))).alias("_parts")) \
        .filter(F.size("_parts") > 1).select("_parts")
    before: dict[int, int] = {}
    for r in split.toLocalIterator():
        total = 0
        for part, n in r["_parts"]:
            if total:
                before[part] = total
            total += n
    offsets = spark.sparkContext.broadcast(before)

    def number(batches: Batches) -> Batches:
        done, last = offsets.value.get(TaskContext.get().partitionId(), 0), None
        for batch in batches:
            if not batch.num_rows:
                continue
            new = np.zeros(batch.num_rows, bool)
            for k in keys:
                new[1:] |= _changes(batch.column(k))
            first = [batch.column(k)[0].as_py() for k in keys]
            if last is not None and first != last:
                new[0] = True
            at = np.arange(batch.num_rows)
            start = np.maximum.accumulate(np.where(new, at, -done))
            number = at - start + 1
            done, last = int(number[-1]), [batch.column(k)[-1].as_py() for k in keys]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(number)], names=[*batch.schema.names, name])

    return placed, number


def number_rows(rows: DataFrame, order: Sequence[str | Column], within: Sequence[str] = (), name: str = "row_no") -> DataFrame:
    """``rows`` with their place in ``order``, from 1, among the rows with equal ``within`` (or among all).

    Rows are sorted by ranges of ``within`` and ``order``, so that several tasks share a large
    group. At most one group goes on from an earlier partition to the next; the driver adds
    up where, which is one number per partition. Nulls in ``within`` form a group. Rows
    that ``order`` doesn't tell apart are numbered in any order. The result keeps the sort order.
    """
    placed, number = sorted_with_numbers(rows, order, within, name)
    return placed.mapInArrow(number, StructType([*placed.schema.fields, StructField(name, LongType())]))
