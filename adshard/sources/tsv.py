"""Tab-separated report files.

The report rules are exact: a byte-order mark, mixed line ends, no quoting, a tolerated
trailing tab. ``scan_tsv`` reads files of any size, each split over several tasks;
``parse_report_text`` takes whole reports that are stored as text in a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BOM = "\ufeff"


def numbered_lines(spark: SparkSession, path: str, pattern: str = "*.tsv") -> DataFrame:
    """The lines of all text files under ``path``: ``file_name``, ``line_no`` (from 1), ``line`` and ``head``, the file's first line.

    Large files are read by several tasks. A first pass counts the lines of each split, so that
    every line gets its number without passing a whole file through one task.
    """
    lines = spark.read.option("lineSep", "\n").option("pathGlobFilter", pattern).option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"), F.regexp_replace("value", "\r$", "").alias("line"))
    earlier = Window.partitionBy("file").orderBy("split")
    splits = lines.groupBy("file", "split").agg(F.min("at").alias("start"), F.count(F.lit(1)).alias("n"), F.min_by("line", "at").alias("first")) \
        .select("file", "split", "start", F.first("first").over(earlier).alias("head"),
                F.coalesce(F.sum("n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return lines.join(splits, ["file", "split"]).select(
        F.regexp_extract("file", r"([^/]+)$", 1).alias("file_name"), (F.col("before") + F.col("at") - F.col("start") + 1).alias("line_no"),
        "line", "head")


def parse_lines(lines: DataFrame, header: list[str], names: list[str], id_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split numbered lines into cells, kept as text.

    ``lines`` has the ``id_cols``, ``line_no`` (the header is line 1), ``line`` and ``head``, the file's first
    line. Empty lines are skipped and cells split at tabs with no quoting. One trailing empty cell after the last
    column is ignored; any other cell count rejects the line, and a header that differs from
    ``header`` rejects every line of its file. Empty cells become NULL.

    Returns ``(accepted, rejected)``: accepted has ``id_cols``, ``line_no`` and ``names``; rejected has
    ``id_cols``, ``line_no``, ``line`` and ``reason``.
    """
    n = len(header)
    head = F.split(F.regexp_replace(F.col("head"), f"^{BOM}|\r$", ""), "\t", -1)
    body = lines.filter("line_no > 1 AND line <> ''").withColumn("cells", F.split("line", "\t", -1))
    ncell = F.size("cells")
    shape_ok = (ncell == n) | ((ncell == n + 1) & (F.element_at("cells", -1) == ""))
    reason = (
        F.when(~F.coalesce(_header_matches(head, header), F.lit(False)), F.lit("bad_header"))
        .when(~shape_ok, F.concat(F.lit("cell_count_"), ncell.cast("string")))
    )
    body = body.withColumn("reason", reason)
    accepted = body.filter(F.col("reason").isNull()).select(
        *id_cols, "line_no", *[F.nullif(F.col("cells")[i], F.lit("")).alias(name) for i, name in enumerate(names)])
    rejected = body.filter(F.col("reason").isNotNull()).select(*id_cols, "line_no", "line", "reason")
    return accepted, rejected


def scan_tsv(spark: SparkSession, path: str, header: list[str], names: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The rows of all .tsv files under ``path`` as text columns ``names`` (by default those of the ``header``).

    Returns accepted and rejected lines as :func:`parse_lines` does, with ``file_name`` and ``line_no``.
    """
    return parse_lines(numbered_lines(spark, path), header, names or header, ["file_name"])


def parse_report_text(files: DataFrame, header: list[str], names: list[str],
                      id_cols: list[str] = ("file_id",)) -> tuple[DataFrame, DataFrame]:
    """Split whole report texts, in a column ``content`` beside the ``id_cols``, into cells as :func:`parse_lines` does.

    A leading byte-order mark is dropped and lines end at ``\\n`` or ``\\r\\n``.
    """
    # The first line is taken before posexplode; beside it, it would be cut from the whole text again for every line.
    # Reports are small in storage, so one task would read them all; they are dealt out first.
    files = files.repartition(*id_cols).select(*id_cols, "content", F.substring_index("content", "\n", 1).alias("head"))
    lines = files.select(*id_cols, "head", F.posexplode(F.split("content", "\r?\n", -1)).alias("pos", "line"))
    lines = lines.select(*id_cols, (F.col("pos") + 1).cast("bigint").alias("line_no"), F.regexp_replace("line", "\r$", "").alias("line"), "head")
    return parse_lines(lines, header, names, list(id_cols))


def _header_matches(cells: Column, header: list[str]) -> Column:
    n = len(header)
    expected = F.array(*[F.lit(h) for h in header])
    trimmed = F.when(
        (F.size(cells) == n + 1) & (F.element_at(cells, -1) == ""), F.slice(cells, 1, n)
    ).otherwise(cells)
    return trimmed == expected
