"""URL allow and block rules applied by a sorted sweep over reversed host names."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adshard.session import ship_package
from adshard.sources.tables import read_table

# Verdict, host and path of the standard rules.
STANDARD_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
_ASCII_UPPER, _ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str) -> Column:
    """The text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.col(url), r"^(?s).*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _ASCII_UPPER, _ASCII_LOWER), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(F.col(url), r"^(?s).*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels from the right, each ended by a dot, so that a host's key begins those of all its subdomains."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def _sweep(default: str):
    """Judge the URLs of each block in key order with a stack of the rules whose interval is open."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, stack = None, []  # of (key, rules with that key as (path, name, verdict))
        for batch in batches:
            rules, verdicts = [], []
            columns = [batch.column(c).to_pylist() for c in ("block", "key", "path", "rule", "rule_verdict")]
            for b, key, path, name, verdict in zip(*columns):
                if b != block:
                    block, stack = b, []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if name is not None:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, []))
                    stack[-1][1].append((path, name, verdict))
                    continue
                fits = [(len(r[1]), r[1], r[2]) for _, own in stack for r in own if path.startswith(r[0])]
                best = max(fits, default=(0, None, default))
                rules.append(best[1])
                verdicts.append(best[2])
            kept = batch.filter(pc.is_null(batch.column("rule")))
            yield pa.RecordBatch.from_arrays(
                [kept.column("url_id"), kept.column("host"), kept.column("path"), pa.array(rules, pa.string()),
                 pa.array(verdicts, pa.string())], names=["url_id", "host", "path", "rule", "verdict"])

    return judge


def judge_urls(urls: DataFrame, rules: DataFrame, id_column: str = "page_id", default: str = "allow",
               rows_per_block: int = 20_000) -> DataFrame:
    """The rule that decides each URL, and its verdict.

    ``urls`` has ``id_column`` and ``url``; ``rules`` has ``verdict``, ``host`` and ``path``. A rule fits
    its host and all subdomains if the URL's path starts with the rule's. Of the rules that
    fit, the one written longest wins (then the greater text, then block); without any the verdict is
    ``default`` and ``rule`` null. Every input row gives one row with the id, ``host``, ``path``,
    ``rule`` and ``verdict``. A null URL or one without ``://`` has an empty host and path. Rules
    with a null are ignored.

    A rule's host covers the interval of keys that begin with its own. URLs are dealt to
    blocks by ranges of keys, a host of many URLs to several, and each rule goes to the blocks
    that its interval meets. A block is then swept in key order, so memory holds nested rules only.
    """
    spark = urls.sparkSession
    ship_package(spark)
    keyed = urls.select(F.col(id_column).alias("url_id"), url_host("url").alias("host"), url_path("url").alias("path"))
    keyed = keyed.withColumn("key", host_key(F.col("host")))
    # A tab sorts before all that continues a host, and the hash parts the URLs of one host.
    keyed = keyed.withColumn("place", F.concat("key", F.lit("\t"), F.hex(F.xxhash64("url_id", "path"))))
    known = rules.select("verdict", F.translate("host", _ASCII_UPPER, _ASCII_LOWER).alias("host"), "path").dropna().distinct()
    known = known.withColumn("key", host_key(F.col("host")))

    total = keyed.count()
    blocks = -(-total // rows_per_block)
    drawn = []
    if blocks > 1:  # as many places as even out the blocks; they decide who works on a row, not its result
        share = min(1.0, 50 * blocks / total)
        drawn = sorted(r.place for r in keyed.sample(share, seed=1).select("place").toLocalIterator())
    bounds = spark.sparkContext.broadcast(sorted({drawn[i * len(drawn) // blocks] for i in range(1, blocks)} if drawn else []))
    kind = keyed.schema["url_id"].dataType.simpleString()
    text = F.lit(None).cast("string")
    rows = keyed.select("key", "place", "url_id", "host", "path", text.alias("rule"), text.alias("rule_verdict")).unionByName(
        known.select("key", F.col("key").alias("place"), F.lit(None).cast(kind).alias("url_id"), "host", "path",
                     F.concat("host", "path").alias("rule"), F.col("verdict").alias("rule_verdict")))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, rule = batch.column("place").to_pylist(), batch.column("rule").to_pylist()
            low = [bisect_right(bounds.value, p) for p in place]
            high = [a if r is None else bisect_right(bounds.value, p + "\U0010ffff") for a, p, r in zip(low, place, rule)]
            number = np.array(high) - np.array(low) + 1
            row = np.repeat(np.arange(len(place)), number)
            block = np.array(low)[row] + np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
            out = batch.drop_columns(["place"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(block.astype(np.int32)), *out.columns], names=["block", *out.schema.names])

    dealt = rows.mapInArrow(deal, f"block int, key string, url_id {kind}, host string, path string, rule string, rule_verdict string")
    return dealt.repartition(max(1, blocks), "block").sortWithinPartitions("block", "key", F.col("rule").isNull()) \
        .mapInArrow(_sweep(default), f"url_id {kind}, host string, path string, rule string, verdict string") \
        .withColumnRenamed("url_id", id_column)


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of the standard rules on the URL of every page."""
    rules = spark.createDataFrame(STANDARD_RULES, "verdict string, host string, path string")
    return judge_urls(read_table(spark, root, "pages"), rules)
