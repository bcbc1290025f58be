"""The corpus jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.llm import (
    alignment, article, contamination, language_model, mixing, neighbours, passages, simhash, toxicity, url_rules,
)

# (host, path, action) of the standing address rules.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """One document in five is kept from training, so that models can be judged on it."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document that shares a passage with others: what is cut, and which documents keep it."""
    found = passages.repeats_by_document(_table(spark, data_dir, "documents"))
    return found.select("doc_id", (F.size("cut") > 0).alias("is_cut"), "cut", "shared_with")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors by cosine for every fiftieth embedding."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words repeat benchmark passages, and of which items."""
    report = contamination.contamination_report(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )
    return report.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated", "item_ids",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the chance that it is toxic, learned from labels outside the held-out fifth."""
    documents = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    score = toxicity.toxicity(documents["text"], toxicity.train(documents, labels))
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, whether the standing address rules allow or block it, and the rule that decides."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return url_rules.judge_urls(_table(spark, data_dir, "pages"), rules)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the near-duplicate group it belongs to."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its place in a mix that weighs sources by the square root of their size."""
    return mixing.mixed(_table(spark, data_dir, "documents").select("doc_id", "source"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", article.extracted(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its log-probability under a network learned from the whole corpus."""
    documents = _table(spark, data_dir, "documents")
    return language_model.scored(documents, language_model.train(documents))


def token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document, how the tokens of two public vocabularies line up."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = alignment.align_tokens(
        _table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", digest=True
    )
    return found.withColumnRenamed("groups", "groups_sha256")
