"""Approximate summaries stay within their bounds; iterative and learned jobs against brute force."""

from __future__ import annotations

import collections
import os

import pytest
from pyspark.sql import functions as F

from adshard.plans import estimates, learning
from adshard.plans.learning import connected_groups, fit_and_predict


@pytest.fixture(scope="module")
def ad(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.01", "ad_daily.parquet"))


def test_distinct_keywords_within_five_percent(spark, data_dir, ad):
    got = estimates.approx_distinct_keywords_per_site_day(spark, os.path.join(data_dir, "sf0.01"))
    exact = ad.groupBy("Date", "Site").agg(F.countDistinct("Keyword").alias("n"), F.count(F.lit(1)).alias("r"))
    for r in got.join(exact, ["Date", "Site"]).collect():
        assert r.rows == r.r
        assert abs(r.distinct_keywords - r.n) <= 0.05 * r.n


def test_quantiles_within_rank_bound(spark, data_dir, ad):
    got = {r.Campaign: r for r in estimates.approx_cost_quantiles_per_campaign(
        spark, os.path.join(data_dir, "sf0.01")).collect()}
    costs = collections.defaultdict(list)
    for r in ad.filter("Campaign IS NOT NULL AND Cost IS NOT NULL").select("Campaign", "Cost").collect():
        costs[r.Campaign].append(r.Cost)
    for name, values in costs.items():
        values.sort()
        n = len(values)
        assert got[name].n == n
        for q, v in ((0.5, got[name].p50), (0.9, got[name].p90)):
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)
            assert lo - 0.01 * n <= q * n <= hi + 1 + 0.01 * n


def test_top_keywords_are_the_exact_heavy_hitters(spark, data_dir, ad):
    got = estimates.approx_top_keywords_by_clicks(spark, os.path.join(data_dir, "sf0.01")).collect()
    totals = collections.Counter()
    for r in ad.filter("Keyword IS NOT NULL").select("Keyword", "Clicks").collect():
        totals[r.Keyword] += r.Clicks or 0
    n_total = sum(totals.values())
    listed = {r.Keyword: r.clicks_estimate for r in got}
    assert len(listed) <= 100
    kth = sorted(totals.values(), reverse=True)[min(99, len(totals) - 1)]
    for kw, total in totals.items():
        if total > n_total / 100:
            assert kw in listed
    for kw, est in listed.items():
        assert abs(est - totals[kw]) <= n_total / 1000
        assert totals[kw] >= kth - n_total / 1000


def test_sample_size_per_day(spark, data_dir, ad):
    sample = estimates.sample_rows_per_day(spark, os.path.join(data_dir, "sf0.01"), fraction=0.2, seed=5)
    again = estimates.sample_rows_per_day(spark, os.path.join(data_dir, "sf0.01"), fraction=0.2, seed=5)
    assert sorted(map(tuple, sample.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)
    per_day = {r.Date: r["count"] for r in ad.groupBy("Date").count().collect()}
    for r in sample.groupBy("Date").count().collect():
        n = per_day[r.Date]
        assert abs(r["count"] - 0.2 * n) <= 4 * (n * 0.2 * 0.8) ** 0.5 + 1


def test_connected_groups_match_union_find(spark):
    # Made-up membership: nodes sharing a key are linked.
    pairs = [("a", "k1"), ("b", "k1"), ("b", "k2"), ("c", "k2"), ("d", "k3"), ("e", "k4"), ("f", "k4"),
             ("c", "k5"), ("g", "k5"), ("h", "k6")]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    by_key = collections.defaultdict(list)
    for n, k in pairs:
        by_key[k].append(n)
        find(n)
    for nodes in by_key.values():
        for other in nodes[1:]:
            ra, rb = find(nodes[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = collections.defaultdict(set)
    for n in parent:
        comps[find(n)].add(n)
    expected = {n: min(c) for c in comps.values() for n in c}
    got = connected_groups(spark, spark.createDataFrame(pairs, "node string, key string"))
    assert {r.node: r.group_id for r in got.collect()} == expected


def test_brand_model_held_out_accuracy(spark, data_dir):
    bm = spark.read.parquet(os.path.join(data_dir, "sf0.1", "brand_mapping.parquet")).filter(
        "Product_Name IS NOT NULL AND Brand_Name IS NOT NULL AND trim(Brand_Name) <> ''").select(
        F.col("Product_Name").alias("text"), F.col("Brand_Name").alias("brand"))
    train, test = bm.randomSplit([0.8, 0.2], seed=11)
    scored = fit_and_predict(train, test.withColumnRenamed("brand", "truth"), "text", "brand", words=True)
    total = scored.count()
    right = scored.filter("predicted = truth").count()
    assert total > 0 and right / total >= 0.8


def test_label_propagation_keeps_mapped_labels(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = learning.keyword_label_propagation(spark, root)
    counts = collections.Counter(r.Keyword for r in out.collect())
    assert all(v == 1 for v in counts.values())
    assert out.filter("source = 'mapping'").count() > 0
