"""Turn raw documents into training shards, one stage after another.

Each stage takes the session, the documents that the stage before it left,
and the folder of stored tables.  ``run`` stores every stage's result in the
shared folder, so that a failure costs one stage and not the whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.llm.decontaminate import drop_contaminated
from logloom.llm.mixing import mixed_documents
from logloom.llm.near_duplicates import drop_near_duplicates
from logloom.llm.quality_model import keep_good
from logloom.llm.sharding import with_shard
from logloom.session import fresh_dir
from logloom.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good(docs, read_table(spark, tables, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, read_table(spark, tables, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or shorten documents so that sources meet their target weights."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Add the output shard of every document."""
    return with_shard(docs)


STAGES = [
    ("filter_quality", filter_quality),
    ("deduplicate", deduplicate),
    ("decontaminate", decontaminate),
    ("mix_sources", mix_sources),
    ("shard", shard),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the stored documents; the result has a ``shard`` for each row."""
    docs, folder = read_table(spark, tables, "documents"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
