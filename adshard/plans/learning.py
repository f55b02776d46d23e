"""Learned and iterative enrichments: category and brand prediction, forecasts, label spreading, grouping.

Models are Spark ML pipelines trained on the mapping tables (which grow slowly)
and applied, distributed, to the distinct unmapped values of the daily table.
Iterative graph jobs run one join-and-aggregate round per step over the
keyword-to-campaign/product and product-to-key bipartite graphs, never listing
all pairs within a group, and cut the lineage with a reliable checkpoint each step.
"""

from __future__ import annotations

import itertools

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adshard.functions import normalize_text, total
from adshard.operators.graph import connected_components
from adshard.plans.maintenance import reduce_keyword_mapping
from adshard.schema import MARKETPLACES
from adshard.session import checkpoint_root, ship_package
from adshard.sources.tables import read_table


def _char_tokens(c: Column) -> Column:
    """Characters of a lower-cased, space-free text; empty for NULL."""
    text = F.coalesce(c, F.lit(""))
    return F.filter(F.split(F.regexp_replace(F.lower(text), r"\s+", ""), ""), lambda t: t != "")


def _word_tokens(c: Column) -> Column:
    """Letter-and-digit words of a lower-cased text; empty for NULL."""
    text = F.coalesce(c, F.lit(""))
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: t != "")


def _with_tokens(df: DataFrame, text_col: str, words: bool) -> DataFrame:
    """Tokens of ``text_col``: words when ``words`` is set, else characters and character bigrams."""
    if words:
        return df.withColumn("_tokens", _word_tokens(F.col(text_col)))
    df = df.withColumn("_chars", _char_tokens(F.col(text_col)))
    bigrams = NGram(n=2, inputCol="_chars", outputCol="_bigrams").transform(df)
    return bigrams.withColumn("_tokens", F.concat(F.col("_chars"), F.col("_bigrams")))


def fit_and_predict(train: DataFrame, apply_to: DataFrame, text_col: str, label_col: str,
                    words: bool = False) -> DataFrame:
    """Fit a text classifier on ``train`` and add ``predicted`` and ``confidence`` to ``apply_to``."""
    train_t = _with_tokens(train, text_col, words)
    tf = HashingTF(inputCol="_tokens", outputCol="features", numFeatures=1 << 16)
    indexer = StringIndexer(inputCol=label_col, outputCol="label", handleInvalid="skip")
    # Light smoothing: with a large hashed vocabulary, heavy smoothing flattens every
    # class to its prior.
    nb = NaiveBayes(smoothing=0.01, modelType="multinomial")
    model = Pipeline(stages=[tf, indexer, nb]).fit(train_t)
    labels = model.stages[1].labels
    # Score with the hashing and naive Bayes stages only: the label indexer would drop
    # the rows being predicted, which have no label.
    scored = model.stages[2].transform(model.stages[0].transform(_with_tokens(apply_to, text_col, words)))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    out = to_label.transform(scored)
    return out.withColumn("confidence", F.array_max(vector_to_array("probability")))


def keyword_category_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Top-level category predicted for daily keywords with no exact keyword mapping.

    Trained on the reduced mapping (one row per keyword, level-1 maximum) from
    character unigrams and bigrams; output per unmapped keyword with its row count.
    """
    ship_package(spark)
    mapping = read_table(spark, root, "keyword_mapping")
    reduced = reduce_keyword_mapping(mapping).filter(F.col("Depth_1").isNotNull()).select(F.col("KeyWord").alias("text"), F.col("Depth_1").alias("category"))
    per_kw = (read_table(spark, root, "ad_daily").filter(F.col("Keyword").isNotNull())
              .groupBy("Keyword").agg(F.count(F.lit(1)).alias("rows")))
    unmapped = per_kw.join(mapping.select(F.col("KeyWord").alias("_k")), F.col("Keyword") == F.col("_k"), "left_anti")
    scored = fit_and_predict(reduced, unmapped.withColumn("text", F.col("Keyword")), "text", "category")
    return scored.select("Keyword", F.col("predicted").alias("predicted_d1"), "confidence", "rows")


def brand_from_product_name(spark: SparkSession, root: str) -> DataFrame:
    """Brand predicted from the product name for daily products with no brand mapping row.

    Trained on mapping rows with a brand and a name (word tokens, which include a
    bracketed brand prefix when the name has one); applied to each distinct (Product_Id, Site, Product_Name) of the
    unmapped daily rows.
    """
    ship_package(spark)
    bm = read_table(spark, root, "brand_mapping")
    train = bm.filter(F.col("Product_Name").isNotNull() & F.col("Brand_Name").isNotNull()
                      & (F.trim("Brand_Name") != "")).select(F.col("Product_Name").alias("text"),
                                                             F.col("Brand_Name").alias("brand"))
    ad = read_table(spark, root, "ad_daily").filter(
        F.col("Product_Id").isNotNull() & F.col("Site").isNotNull() & F.col("Product_Name").isNotNull())
    keys = bm.select("Product_Id", "Site").distinct()
    todo = ad.join(keys, ["Product_Id", "Site"], "left_anti").groupBy("Product_Id", "Site", "Product_Name") \
        .agg(F.count(F.lit(1)).alias("rows"))
    scored = fit_and_predict(train, todo.withColumn("text", F.col("Product_Name")), "text", "brand", words=True)
    return scored.select("Product_Id", "Site", "Product_Name", F.col("predicted").alias("predicted_brand"),
                         "confidence", "rows")


def clicks_forecast_per_campaign(spark: SparkSession, root: str, horizon: int = 7) -> DataFrame:
    """Daily clicks for the ``horizon`` days after each campaign's last day.

    The forecast for a day is the campaign's mean clicks on the same weekday from its
    first to its last day, days without rows counting as 0. A weekday that a short
    history lacks gets the mean of all days.
    """
    daily = (read_table(spark, root, "ad_daily").filter(F.col("Campaign").isNotNull())
             .groupBy("Campaign", "Date").agg(total("Clicks").alias("clicks")))
    life = daily.groupBy("Campaign").agg(F.min("Date").alias("first_day"), F.max("Date").alias("last_day"),
                                         F.count(F.lit(1)).alias("history_days"), F.sum("clicks").alias("all_clicks"))
    by_dow = daily.groupBy("Campaign", F.dayofweek("Date").alias("dow")).agg(F.sum("clicks").alias("clicks"))
    future = life.withColumn("Date", F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon))))
    future = future.withColumn("dow", F.dayofweek("Date")).join(by_dow, ["Campaign", "dow"], "left")
    days = F.datediff("last_day", "first_day") + 1
    offset = F.pmod(F.col("dow") - F.dayofweek("first_day"), F.lit(7))
    seen = F.floor((days - 1 - offset) / 7) + 1  # how often the weekday came in the campaign's life
    forecast = F.when(seen > 0, F.coalesce("clicks", F.lit(0)) / seen).otherwise(F.col("all_clicks") / days)
    return future.select("Campaign", "Date", forecast.cast("double").alias("clicks_forecast"), "history_days")


def keyword_label_propagation(spark: SparkSession, root: str) -> DataFrame:
    """Top-level categories spread from mapped to unmapped keywords through shared campaigns and products.

    Each round, every campaign and product tallies the labels of the labelled
    keywords it carries; an unlabelled keyword takes the label with the largest
    tally over its campaigns and products (ties to the larger label). Rounds stop
    when no keyword gains a label.
    """
    checkpoint_root(spark)
    ad = read_table(spark, root, "ad_daily").filter(F.col("Keyword").isNotNull())
    edges = (ad.select("Keyword", F.concat(F.lit("c:"), "Campaign").alias("entity")).filter(F.col("entity").isNotNull())
             .unionByName(ad.select("Keyword", F.concat(F.lit("p:"), "Product_Id").alias("entity"))
                          .filter(F.col("entity").isNotNull()))
             .distinct()).checkpoint()
    vocab = ad.select("Keyword").distinct()
    seed = reduce_keyword_mapping(read_table(spark, root, "keyword_mapping")).filter(F.col("Depth_1").isNotNull())
    labels = vocab.join(seed.select(F.col("KeyWord").alias("Keyword"), F.col("Depth_1").alias("label")), "Keyword") \
        .withColumn("round", F.lit(0)).withColumn("score", F.lit(None).cast("bigint")).checkpoint()
    for r in itertools.count(1):
        votes = edges.join(labels.select("Keyword", "label"), "Keyword").groupBy("entity", "label").agg(
            F.count(F.lit(1)).alias("n"))
        open_kw = edges.join(labels.select("Keyword"), "Keyword", "left_anti")
        tallies = open_kw.join(votes, "entity").groupBy("Keyword", "label").agg(F.sum("n").alias("score"))
        best = tallies.groupBy("Keyword").agg(F.max(F.struct("score", "label")).alias("_b")).select(
            "Keyword", F.col("_b.label").alias("label"), F.lit(r).alias("round"), F.col("_b.score").alias("score"))
        best = best.checkpoint()
        if best.isEmpty():
            break
        labels = labels.unionByName(best).checkpoint()
    source = F.when(F.col("round") == 0, "mapping").otherwise("propagated")
    return labels.select("Keyword", F.col("label").alias("K_Type_D1"), source.alias("source"), "round", "score")


def connected_groups(spark: SparkSession, membership: DataFrame) -> DataFrame:
    """Connected components of nodes linked by shared keys.

    ``membership`` has ``node`` and ``key``; nodes sharing a key are linked. Output:
    ``node``, ``group_id`` (the smallest node id in its component).
    """
    # Nodes sort before keys, so the smallest member of a component is a node.
    edges = membership.select(F.concat(F.lit("0"), "node").alias("src"), F.concat(F.lit("1"), "key").alias("dst"))
    lone = membership.select("node", F.col("node").alias("component"))
    found = connected_components(edges).filter(F.col("node").startswith("0")).select(
        F.expr("substr(node, 2)").alias("node"), F.expr("substr(component, 2)").alias("component"))
    return found.unionByName(lone).groupBy("node").agg(F.min("component").alias("group_id"))


def product_cross_site_groups(spark: SparkSession, root: str) -> DataFrame:
    """Products grouped across marketplaces by shared product number or normalized product name."""
    ship_package(spark)
    bm = read_table(spark, root, "brand_mapping").filter(F.col("Product_Id").isNotNull())
    node = F.concat(F.col("Product_Id"), F.lit("|"), F.col("Site"))
    by_id = bm.select(node.alias("node"), F.concat(F.lit("id:"), F.col("Product_Id")).alias("key"))
    names = bm.filter(F.col("Product_Name").isNotNull()).select(
        node.alias("node"), "Product_Name").distinct()
    by_name = names.select("node", F.concat(F.lit("nm:"), normalize_text("Product_Name", MARKETPLACES)).alias("key"))
    groups = connected_groups(spark, by_id.unionByName(by_name))
    nodes = bm.select("Product_Id", "Site", node.alias("node")).distinct()
    out = nodes.join(groups, "node")
    size = F.count(F.lit(1)).over(Window.partitionBy("group_id"))
    return out.select("Product_Id", "Site", "group_id", size.alias("group_size"))
