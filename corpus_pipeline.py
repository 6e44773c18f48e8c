"""From raw documents to balanced training shards, one stored table a stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.llm.decontamination import remove_benchmark_passages
from tillsight.llm.mixing import mix_documents
from tillsight.llm.sharding import shard_documents
from tillsight.llm.simhash import keep_one_of_each
from tillsight.llm.toxicity import drop_toxic
from tillsight.session import store_for_reuse


#: Texts that a Python worker takes at a time; any of them may be long.
BATCH_ROWS = 1000


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return drop_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut benchmark passages from contaminated documents."""
    return remove_benchmark_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of words."""
    return mix_documents(docs)


def sharding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document its shard and its slot there."""
    return shard_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each writes its result, which the next one reads."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store_for_reuse(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
