"""Exact copies of texts, found with a stored index of digests that new documents are checked against.

The index is a Parquet table with one row per known text: its SHA-256 and the document that
stays. It is bucketed and sorted by digest, so a check shuffles the new digests only.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adshard.session import checkpoint_root, work_dir
from adshard.sources.tables import read_table

_HOT_SHARE = 1000  # a text with more than one in so many rows is joined by broadcast


def open_index(spark: SparkSession, path: str, buckets: int) -> str:
    """Register the index stored in ``path``, or a new one, and return its table name."""
    name = f"text_digests_{hashlib.sha256(f'{path}|{buckets}'.encode()).hexdigest()[:16]}"
    location = f"{path.rstrip('/')}/buckets-{buckets}".replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    return name


def index_documents(docs: DataFrame, index_path: str, buckets: int = 256) -> DataFrame:
    """Check documents against the index in ``index_path`` and add the texts that it lacks.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. Texts are equal if they are
    identical; null counts as empty. Of equal texts in ``docs`` the row with the largest id
    stays, unless the index knows the text: then the document that brought it stays. Returns
    per row ``doc_id``, ``keep_id`` (the document that stays), ``group_size`` (rows of ``docs`` with
    this text), ``kept`` and ``text_sha256``.

    Adding the same documents again changes nothing, so a run that failed can be repeated. Rows
    that repeat the id that stays are all kept, as are texts that only rows without an id have.
    An index keeps its number of ``buckets``, has one writer at a time and is made on first use.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    index = open_index(spark, index_path, buckets)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest")).checkpoint()
    batch = rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).checkpoint()

    new = batch.join(spark.table(index).hint("merge"), "digest", "left_anti").select("digest", "keep_id")
    new.repartition(buckets, "digest").write.insertInto(index)
    spark.catalog.refreshTable(index)

    groups = batch.drop("keep_id").join(spark.table(index).hint("merge"), "digest")
    # Fewer than _HOT_SHARE texts can have that many rows, so their list is short at any size.
    hot = F.broadcast(groups.filter(F.col("group_size") > F.lit(rows.count() / _HOT_SHARE)))
    common = rows.join(hot, "digest")
    others = rows.join(hot.select("digest"), "digest", "left_anti").join(groups, "digest")
    return common.unionByName(others).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def new_documents(docs: DataFrame, index_path: str, buckets: int = 256) -> DataFrame:
    """The rows of ``docs`` that stay after a check against the index, which learns their texts."""
    kept = index_documents(docs, index_path, buckets).filter("kept").select("doc_id").distinct()
    return docs.alias("own").join(kept.alias("kept"), F.expr("own.doc_id <=> kept.doc_id"), "left_semi")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For each document the one that stays of all with the same text, by an index made for this run."""
    return index_documents(read_table(spark, root, "documents"), work_dir(spark, "digests"))
