"""Turn raw documents into a training corpus, one stage after the other.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps.  Its
result is written as Parquet and read again for the next stage, so a lost executor
repeats part of one stage only, and no plan grows with the number of stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from bidlake.llm import contamination, mixing, passages, simhash, toxicity
from bidlake.llm.queries import held_out


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model does not reject."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return toxicity.without_toxic(docs, labels.where(~held_out(labels["doc_id"])))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds as well."""
    return passages.without_repeats(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that do not repeat benchmark passages."""
    return contamination.without_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Order the corpus so that every stretch of it holds the target weight of each source."""
    return mixing.mixed(docs).orderBy("mix_position")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark contamination", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder.

    Intermediate results go to a new folder below spark.checkpoint.dir, which
    the whole cluster shares.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = f"{shared.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
