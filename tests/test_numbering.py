"""Row numbers over all rows and within groups."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from adshard.operators.numbering import number_rows


def test_rows_are_numbered_within_groups(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["hot", "hot", "hot", "a", "b", None]), rng.choice([1, None]), i) for i in range(4000)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "g string, h int, x long").repartition(7)
    got = number_rows(table, [F.desc("x")], within=["g", "h"]).collect()
    want, seen = set(), {}
    for g, h, x in sorted(rows, key=lambda r: -r[2]):
        seen[g, h] = seen.get((g, h), 0) + 1
        want.add((g, h, x, seen[g, h]))
    assert {tuple(r) for r in got} == want and len(got) == len(rows)


def test_all_rows_are_numbered(spark):
    table = spark.range(1000).repartition(5)
    assert [r.place for r in number_rows(table, ["id"], name="place").orderBy("id").collect()] == list(range(1, 1001))
    assert number_rows(table.limit(0), ["id"]).count() == 0
