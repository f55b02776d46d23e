"""The whole document pipeline on a small table, stage by stage."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

import corpus_pipeline
from adshard.llm.passages import repeated_passages


def test_pipeline_runs_all_stages(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    packed = corpus_pipeline.run(spark, root)
    assert {"doc_id", "piece", "ids", "sequence_id", "offset"} <= set(packed.columns)
    total = spark.read.parquet(f"{root}/documents.parquet").count()
    assert 0.6 * total < packed.select("doc_id").distinct().count() < total


def test_each_stage_removes_what_it_should(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    # Made-up texts: an exact copy, a passage of 60 words in two texts, an e-mail address.
    good = docs.filter("n_chars > 2000").orderBy("doc_id").first()
    passage, own = (" ".join(f"{stem}{i}" for i in range(60)) for stem in ("shared", "own"))
    extra = [(10 ** 6, good.text), (10 ** 6 + 1, f"{own} {passage}"), (10 ** 6 + 2, f"{passage} and write to someone@example.com today")]
    docs = docs.unionByName(spark.createDataFrame(extra, "doc_id long, text string"), allowMissingColumns=True)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, docs, root).checkpoint()
        kept[name] = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    copies, passages, masked = kept.values()
    assert 10 ** 6 not in copies and good.doc_id in copies and {10 ** 6 + 1, 10 ** 6 + 2} <= set(copies)
    assert passage in passages[10 ** 6 + 1] and passages[10 ** 6 + 2] == "and write to someone@example.com today"
    assert masked[10 ** 6 + 2] == "and write to [EMAIL] today"
    assert not any(re.search(r"[A-Za-z0-9]@[A-Za-z0-9-]+\.[a-z]", t or "") for t in masked.values())
    assert docs.columns == spark.read.parquet(f"{root}/documents.parquet").columns
    assert set(masked) == set(copies) and repeated_passages(docs.filter(F.col("doc_id") >= 10 ** 6)).count() == 0
