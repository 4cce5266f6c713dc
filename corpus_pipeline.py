"""From raw documents to training shards: the stages of corpus preparation.

Each stage takes the documents that the one before it kept and writes its
result, so a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from conflictlake.llm import decontaminate, mixing, quality, shards, similar
from conflictlake.session import work_dir
from conflictlake.sources.tables import read_table

SHARDS = 24


def keep_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.accepted_documents(docs, read_table(spark, tables, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return similar.one_of_each(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return decontaminate.without_leaks(docs, read_table(spark, tables, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mixing.repeated_by_mix(docs)


def deal_shards(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with their training shard and their slot in it."""
    return shards.shard_by_size(docs, SHARDS)


STAGES = [
    ("quality classifier", keep_quality),
    ("near copies", keep_one_copy),
    ("benchmark decontamination", drop_benchmark),
    ("source mix", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply every stage to the table ``documents``, each written before the next."""
    docs = read_table(spark, tables, "documents")
    for _, stage in STAGES:
        out = work_dir(spark, "corpus-stage")
        stage(spark, docs, tables).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
