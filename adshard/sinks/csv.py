"""Comma-separated outputs: per-day report files and whole-table exports."""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adshard.operators.numbering import number_rows
from adshard.session import hadoop_fs

BOM = "\ufeff"

# Writer options that keep text exactly: RFC 4180 quote doubling, no trimming,
# '' written as "" (so it reads back as '', distinct from NULL), full timestamps.
CSV_WRITE_OPTIONS = {
    "header": "true", "escape": '"', "quote": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}
# Reading back: an unquoted empty field is NULL and a quoted "" is ''. The parser hands an
# unquoted empty field over as the null marker below, which then reads as NULL.
CSV_READ_OPTIONS = {
    "header": "true", "escape": '"', "quote": '"', "multiLine": "true",
    "nullValue": "\u0001", "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "enforceSchema": "false",
}


def _with_bom_header(df: DataFrame) -> DataFrame:
    first = df.columns[0]
    if any(ch in first for ch in ',"\r\n'):
        raise ValueError(f"first column name {first!r} would need quoting; a byte-order mark cannot lead it")
    return df.withColumnRenamed(first, BOM + first)


def split_daily_csv(spark: SparkSession, df: DataFrame, keys: list[Column], names: list[str], file_name: Column,
                    out_dir: str, drop: list[str] = ()) -> DataFrame:
    """Write one CSV file per distinct ``keys`` value, named by ``file_name``, and return a manifest.

    Each file is UTF-8 with a byte-order mark and a header, and holds all columns of
    ``df``. Rows are shuffled once by key so each file is written by one task; the
    part files are then renamed to their final names. The manifest has the key
    columns (as ``names``), ``file_name`` and ``rows``. Columns in ``drop`` serve the
    keys only and are left out of the files.
    """
    staged = f"{out_dir.rstrip('/')}/_staging"
    part_cols = [f"_p{i}" for i in range(len(keys))]
    tagged = df.withColumns({**{p: k for p, k in zip(part_cols, keys)}, "_file": file_name})
    manifest = tagged.groupBy(*part_cols, "_file").agg(F.count(F.lit(1)).alias("rows"))
    body = tagged.drop(*part_cols, *drop).repartition("_file")
    _with_bom_header(body).write.options(**CSV_WRITE_OPTIONS, maxRecordsPerFile=0).partitionBy("_file").csv(staged)
    _move_parts(spark, staged, out_dir)
    return manifest.select(*[F.col(p).alias(n) for p, n in zip(part_cols, names)],
                           F.col("_file").alias("file_name"), "rows")


def _move_parts(spark: SparkSession, staged: str, out_dir: str) -> None:
    """Rename ``staged/_file=<name>/part-*`` to ``out_dir/<name>``."""
    fs, jstaged = hadoop_fs(spark, staged)
    jvm = spark.sparkContext._jvm
    it = fs.listFiles(jstaged, True)
    unescape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    while it.hasNext():
        st = it.next()
        p = st.getPath()
        if not p.getName().startswith("part-"):
            continue
        folder = p.getParent().getName()
        if not folder.startswith("_file="):
            continue
        name = unescape(folder[len("_file="):])
        if not fs.rename(p, jvm.org.apache.hadoop.fs.Path(f"{out_dir.rstrip('/')}/{name}")):
            raise OSError(f"cannot move {p} to {out_dir}/{name}")


def write_lines(lines: DataFrame, out_dir: str, extension: str, lines_per_part: int) -> DataFrame:
    """Write text files named by column ``file`` with the lines in column ``line``, in order of ``line_no`` (from 1, without gaps).

    A file of more than ``lines_per_part`` lines is written by several tasks, as ``<file><extension>``,
    ``<file>_2<extension>`` and so on; joined in this order they are the one file. Returns ``file``,
    ``file_name``, ``first_line`` and ``lines`` of every part.
    """
    spark, staged = lines.sparkSession, f"{out_dir.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    part = F.floor((F.col("line_no") - 1) / lines_per_part) + 1
    name = F.concat("file", F.when(part > 1, F.concat(F.lit("_"), part.cast("string"))).otherwise(""), F.lit(extension))
    # A partition column that can be null would be sorted anew, without regard to line_no.
    named = lines.select("file", "line_no", "line", F.coalesce(name, F.lit(extension)).alias("_file"))
    named.repartition("_file").sortWithinPartitions("_file", "line_no").select("line", "_file").write.partitionBy("_file").text(staged)
    _move_parts(spark, staged, out_dir)
    return named.groupBy("file", F.col("_file").alias("file_name")).agg(F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("lines"))


def write_csv_parts(df: DataFrame, file: str, order: Sequence[str], out_dir: str, lines_per_part: int = 5_000_000) -> DataFrame:
    """Write one CSV file per value of column ``file``, its rows in ``order``; long ones in numbered parts.

    The format is that of :func:`split_daily_csv`; the byte-order mark and the header stand in the first part only. Column
    ``file`` and the columns whose names begin with an underscore are not written. Returns ``file``, ``file_name`` and ``rows`` of every part.
    """
    columns = [c for c in df.columns if c != file and not c.startswith("_")]
    options = {k: v for k, v in CSV_WRITE_OPTIONS.items() if k not in ("header", "encoding")}
    numbered = number_rows(df.withColumnRenamed(file, "_file"), order, ["_file"], "_row")
    body = numbered.select(F.col("_file").alias("file"), (F.col("_row") + 1).alias("line_no"), F.to_csv(F.struct(*columns), options).alias("line"))
    titles = F.to_csv(F.struct(*[F.lit(c).alias(f"c{i}") for i, c in enumerate(columns)]), options)
    heads = numbered.filter("_row = 1").select(F.col("_file").alias("file"), F.lit(1).cast("long").alias("line_no"), F.concat(F.lit(BOM), titles).alias("line"))
    return write_lines(body.unionByName(heads), out_dir, ".csv", lines_per_part).select(
        "file", "file_name", (F.col("lines") - (F.col("first_line") == 1).cast("long")).alias("rows"))


def export_csv(df: DataFrame, out_root: str, prefix: str, name: str, now: _dt.datetime | None = None,
               rows_per_file: int = 500_000) -> str:
    """Export ``df`` with a header to ``<out_root>/<prefix>_<name>_<yyyyMMddHHmmss>`` and return that folder.

    The run time is taken once per call. Text survives exactly: quotes are doubled,
    values with commas or newlines are quoted, outer spaces kept, NULL written as an
    empty field and '' as "". Quoted newlines keep readers from splitting a file, so files
    have at most ``rows_per_file`` rows.
    """
    stamp = (now or _dt.datetime.now()).strftime("%Y%m%d%H%M%S")
    path = f"{out_root.rstrip('/')}/{prefix}_{name}_{stamp}"
    df.write.options(**CSV_WRITE_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)
    return path


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read files written by this module back with ``schema``."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
