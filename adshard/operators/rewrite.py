"""Persisting mutations to a Parquet table partitioned by day.

Parquet has no UPDATE or DELETE, so ``rewrite_days`` does it the Spark way:

1. One aggregation over the days in scope counts, per day, the rows each
   mutation selects and the rows that survive. Only these counts reach the driver.
   If a mutation fails (such as a duplicate mapping key), it fails here.
2. One job writes all changed days in full to a side folder inside the table's folder,
   where readers don't look. The counts are stored beside them, as the run's journal.
3. Each changed day's folder is swapped by renames: the old one moves to the side
   folder, the new one takes its place. A day without rows left only moves away.

A run that stops during step 3 leaves a side folder marked ready; whatever job comes next
first finishes its swaps. When the stopped job is called again, it finds its journal and returns
those counts, as if it had never stopped. A run that stops earlier has changed nothing. The replaced
days stay in the side folder until someone removes it. One writer at a time may use a table.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adshard.operators.mutations import DELETED, Mutation, hit_col, mark, mark_apart
from adshard.operators.relational import in_date_range
from adshard.session import hadoop_fs

AFFECTED_SCHEMA = T.StructType([
    T.StructField("job", T.StringType()), T.StructField("Date", T.DateType()),
    T.StructField("affected", T.LongType()),
])


@dataclass
class RewriteResult:
    """Per-day counts of a rewrite: ``affected`` rows as ``(job, Date, affected)`` tuples.

    ``rows_left`` has the day's rows right after the job under ``(job, Date)``. ``resumed`` tells that
    the counts are those of an earlier run that had stopped. ``report_path`` is where its report lies.
    """

    affected: list[tuple[str, Any, int]]
    rewritten_days: list[Any]
    emptied_days: list[Any]
    rows_left: dict[tuple[str, Any], int] = field(default_factory=dict)
    resumed: bool = False
    report_path: str | None = None

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.affected, AFFECTED_SCHEMA)

    def journal(self, call: dict[str, Any]) -> str:
        """The counts as JSON, with what tells this call from others."""
        day = lambda d: d and d.isoformat()
        return json.dumps(call | {
            "counts": [[job, day(d), n, self.rows_left.get((job, d))] for job, d, n in self.affected],
            "rewritten": [day(d) for d in self.rewritten_days], "emptied": [day(d) for d in self.emptied_days]})

    @classmethod
    def from_journal(cls, record: dict[str, Any], report_path: str | None) -> RewriteResult:
        day = lambda d: d and _dt.date.fromisoformat(d)
        counts = [(job, day(d), n, left) for job, d, n, left in record["counts"]]
        return cls([c[:3] for c in counts], [day(d) for d in record["rewritten"]], [day(d) for d in record["emptied"]],
                   {c[:2]: c[3] for c in counts}, True, report_path)


def store_partitioned(df: DataFrame, path: str, date_col: str = "Date", mode: str = "errorifexists") -> None:
    """Write ``df`` as a Parquet table partitioned by ``date_col``.

    Rows are range-partitioned on the day and two more columns first, so each day
    lands in few files and a very large day is still spread over several tasks.
    """
    extra = [c for c in ("Account_Id", "Campaign") if c in df.columns]
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, date_col, *extra)
       .write.mode(mode).partitionBy(date_col).parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a day-partitioned table with a fixed schema, columns in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def copy_partitioned(spark: SparkSession, source: str, path: str, schema: T.StructType, date_col: str = "Date") -> None:
    """Copy the day-partitioned table at ``source``. Its rows lie by day already, so they are written without a shuffle."""
    finish_open_swaps(spark, source)
    with _small_splits(spark):
        read_partitioned(spark, source, schema).write.partitionBy(date_col).parquet(path)


def rewrite_days(spark: SparkSession, path: str, schema: T.StructType, mutations: Sequence[Mutation],
                 start: Any = None, end: Any = None, date_col: str = "Date", run_id: str | None = None,
                 report: Callable[[DataFrame], DataFrame] | None = None) -> RewriteResult:
    """Apply ``mutations`` (in order) to the stored table and persist the changed days.

    ``start``/``end`` bound the days that can change (half-open), so only their
    partitions are scanned; leave them out when any day may change. Returns the
    selected-row count per mutation and day, for days with at least one.

    If a call with the same job names and bounds stopped between swaps and has not been repeated
    since, this call finishes it, returns its counts and does nothing else (``resumed``). With a ``run_id`` that
    holds for finished runs of that id too, so a run is done once however often it is started.

    ``report`` summarises the rows in scope as they are before the change. The summary is stored with the journal,
    so it too survives a stop.
    """
    finish_open_swaps(spark, path)
    call = {"jobs": [m.name for m in mutations], "start": start and str(start), "end": end and str(end), "run": run_id}
    earlier = earlier_run(spark, path, call)
    if earlier is not None:
        return earlier
    table = read_partitioned(spark, path, schema)
    scope = table
    if start is not None and end is not None:
        scope = table.filter(in_date_range(start, end, date_col))
    # Only rows that a join with a large table can select go through it.
    joins = [i for i, m in enumerate(mutations) if m.reach is not None and _moves_rows(mark(scope, [m]))]
    parts = lambda df: mark_apart(df, mutations, joins) if joins else (mark(df, mutations),)
    flags = [part.select(date_col, *[hit_col(i) for i in range(len(mutations))]) for part in parts(scope)]
    stats = reduce(DataFrame.unionByName, flags).groupBy(date_col).agg(
        *[F.count_if(F.col(hit_col(i))).alias(f"h{i}") for i in range(len(mutations))],
        F.count(F.lit(1)).alias("total"))
    rows = stats.filter(" OR ".join(f"h{i} > 0" for i in range(len(mutations)))).collect()

    result = RewriteResult([], [], [])
    for r in sorted(rows, key=lambda r: (r[date_col] is not None, r[date_col])):
        day, left = r[date_col], r["total"]
        for i, m in enumerate(mutations):
            left -= r[f"h{i}"] if m.is_delete else 0
            if r[f"h{i}"] > 0:
                result.affected.append((m.name, day, int(r[f"h{i}"])))
                result.rows_left[m.name, day] = int(left)
        (result.rewritten_days if left else result.emptied_days).append(day)

    if rows or run_id or report:
        fresh, *joined = [part.filter(~F.col(DELETED)).select(*schema.fieldNames())
                          for part in parts(table.filter(on_days(result.rewritten_days, date_col)))]
        result.report_path = replace_days(spark, path, fresh, result.emptied_days, result.journal(call), date_col,
                                          report and report(scope), in_place=True, more=joined)
    return result


def applied_apart(df: DataFrame, mutations: Sequence[Mutation]) -> tuple[DataFrame, ...]:
    """The rows of ``df`` after ``mutations``, as ``fresh`` and perhaps ``more`` for :func:`replace_days`.

    If a join is too large to be broadcast, only the rows it can select go through it. They are the second frame.
    """
    joins = [i for i, m in enumerate(mutations) if m.reach is not None and _moves_rows(mark(df, [m]))]
    parts = mark_apart(df, mutations, joins) if joins else (mark(df, mutations),)
    return tuple(part.filter(~F.col(DELETED)).select(*df.columns) for part in parts)


def on_days(days: Sequence[Any], date_col: str = "Date") -> Column:
    """Whether a row lies on one of the days, of which one may be None."""
    known = F.col(date_col).isin([d for d in days if d is not None])
    return known | F.col(date_col).isNull() if None in days else known


def replace_days(spark: SparkSession, path: str, fresh: DataFrame, emptied: Sequence[Any] = (), journal: str = "{}",
                 date_col: str = "Date", report: DataFrame | None = None, in_place: bool = False,
                 more: Sequence[DataFrame] = ()) -> str | None:
    """Put the days of ``fresh`` in place of the stored ones and take the ``emptied`` days away.

    ``fresh`` holds the days in full and may read the table. Everything is written before the first
    day is swapped. Returns the folder of the stored ``report``.

    With ``in_place``, ``fresh`` comes from the table itself or is grouped by day already. Unless a join moves its rows,
    they are then written by the tasks that read them, without a shuffle, and a day keeps about as many files as it had.
    ``more`` are further rows of the same days, which are brought together by day first.
    """
    side = f"{path.rstrip('/')}/_replaced-{uuid.uuid4().hex[:12]}"
    fs, root = hadoop_fs(spark, side)
    if report is not None:
        report.write.parquet(f"{side}/{REPORT}")
    if in_place and not _moves_rows(fresh):
        with _small_splits(spark):
            fresh.write.partitionBy(date_col).parquet(f"{side}/new")
    else:
        more = [fresh, *more]
    for rows in more:  # large days are split over several files, small ones are one file each
        rows.hint("rebalance", F.col(date_col)).write.mode("append").partitionBy(date_col).parquet(f"{side}/new")
    for day in emptied:
        name = day.isoformat() if day is not None else "__HIVE_DEFAULT_PARTITION__"
        fs.mkdirs(_child(spark, root, f"gone/{date_col}={name}"))
    fs.mkdirs(_child(spark, root, "old"))
    write_text(spark, f"{side}/{JOURNAL}", journal)
    fs.mkdirs(_child(spark, root, READY))
    _swap_days(spark, path, side)
    _move(fs, _child(spark, root, DONE), _child(spark, root, RETURNED))
    return f"{side}/{REPORT}" if report is not None else None


def _moves_rows(df: DataFrame) -> bool:
    """Whether a join of ``df`` shuffles both sides, as it does when neither is small enough to be broadcast."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(join in plan for join in ("SortMergeJoin", "ShuffledHashJoin"))


@contextmanager
def _small_splits(spark: SparkSession, size: str = "32m") -> Iterator[None]:
    """Let scans read less at a time, so that a task can sort its rows by day in memory."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


# A side folder is ready once complete, done once its days are swapped, returned once its caller has the counts.
READY, DONE, RETURNED = "_ready", "_done", "_returned"
JOURNAL, REPORT = "_journal.json", "report"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Store a short text as a file; an existing file is left alone and fails the call."""
    fs, target = hadoop_fs(spark, path)
    out = fs.create(target, False)
    out.write(text.encode("utf-8"))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, source = hadoop_fs(spark, path)
    stream = fs.open(source)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def _child(spark: SparkSession, parent: Any, name: str) -> Any:
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(parent, name)


def _move(fs: Any, source: Any, target: Any) -> None:
    if not fs.rename(source, target):
        raise OSError(f"cannot move {source} to {target}")


def _swap_days(spark: SparkSession, path: str, side: str) -> None:
    """Put the new days of a side folder in place of the old ones; may be called again after a stop."""
    fs, table = hadoop_fs(spark, path)
    _, root = hadoop_fs(spark, side)
    for kind in ("new", "gone"):
        folder = _child(spark, root, kind)
        for day in sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else ():
            if "=" not in day:
                continue
            current, old = _child(spark, table, day), _child(spark, root, f"old/{day}")
            if fs.exists(current) and not fs.exists(old):
                _move(fs, current, old)
            if kind == "new":
                _move(fs, _child(spark, folder, day), current)
    _move(fs, _child(spark, root, READY), _child(spark, root, DONE))


def _side_folders(spark: SparkSession, path: str) -> list[str]:
    fs, table = hadoop_fs(spark, path)
    found = [s.getPath() for s in fs.listStatus(table)]
    return [p.toString() for p in found if p.getName().startswith("_replaced-")]


def finish_open_swaps(spark: SparkSession, path: str) -> None:
    """Complete the swaps of a run that stopped between them."""
    for side in _side_folders(spark, path):
        fs, root = hadoop_fs(spark, side)
        if fs.exists(_child(spark, root, READY)):
            _swap_days(spark, path, side)


def earlier_run(spark: SparkSession, path: str, call: dict[str, Any]) -> RewriteResult | None:
    """The counts of an equal call whose caller never got them, or of a finished one with the same run id."""
    for side in _side_folders(spark, path):
        fs, root = hadoop_fs(spark, side)
        open_end = fs.exists(_child(spark, root, DONE))
        if not fs.exists(_child(spark, root, JOURNAL)) or not (open_end or call["run"] and fs.exists(_child(spark, root, RETURNED))):
            continue
        record = json.loads(read_text(spark, f"{side}/{JOURNAL}"))
        if any(record.get(k) != v for k, v in call.items()):
            continue
        if open_end:
            _move(fs, _child(spark, root, DONE), _child(spark, root, RETURNED))
        report = f"{side}/{REPORT}"
        return RewriteResult.from_journal(record, report if fs.exists(_child(spark, root, REPORT)) else None)
    return None


def count_hits(df: DataFrame, mutations: Sequence[Mutation], date_col: str = "Date",
               chained: bool = False) -> DataFrame:
    """Per mutation and day, the rows each would select, without writing anything.

    By default each mutation is judged on the table as it is; with ``chained`` each
    sees the previous ones' result. One scan serves all mutations.
    Output: ``job``, ``Date``, ``affected`` for days with at least one selected row.
    """
    marked = mark(df, mutations, chained=chained)
    stats = marked.groupBy(date_col).agg(
        *[F.count_if(F.col(hit_col(i))).alias(f"h{i}") for i in range(len(mutations))])
    stack = ", ".join(f"'{m.name}', h{i}" for i, m in enumerate(mutations))
    return (stats.selectExpr(date_col, f"stack({len(mutations)}, {stack}) AS (job, affected)")
            .filter(F.col("affected") > 0).select("job", date_col, F.col("affected").cast("bigint")))
