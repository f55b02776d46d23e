"""Turn a folder of raw documents into packed training sequences.

Low-quality documents go, one document of each group of near copies stays, passages are
kept only where they stand first, personal data is masked, and what is left is tokenised
and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adshard.llm.ngram_join import keep_one_of_each_group
from adshard.llm.packing import training_sequences
from adshard.llm.passages import remove_repeated_passages
from adshard.llm.personal_data import redact_documents
from adshard.llm.quality import keep_good_documents
from adshard.session import work_dir
from adshard.sources.tables import read_table

# Each stage takes (spark, docs, folder of tables) and returns a table; all but the last return documents.
STAGES = [
    ("keep good documents", keep_good_documents),
    ("keep one of each group of near copies", keep_one_of_each_group),
    ("remove repeated passages", remove_repeated_passages),
    ("mask personal data", redact_documents),
    ("pack into training sequences", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's table is written and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
