"""Runnable corpus jobs: each reads a folder of stored tables and returns a DataFrame.

``tables`` holds ``documents.parquet`` (``doc_id, text, lang, source,
n_chars``), ``pages.parquet`` (``page_id, url, html``), ``labels.parquet``
(``doc_id, quality, toxic``) and ``benchmark.parquet`` (``item_id, text``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import (credentials, decision_list, decontaminate, divergence, licences, mixing, near_duplicates,
                         page_text, phrases, quality_model, repeated_text, sharding, warc)
from logloom.llm.labelled_credentials import labelled_credentials
from logloom.llm.labelled_pages import labelled_pages
from logloom.sources.tables import read_table


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Store all pages in WARC archives and list the records read back from them."""
    return warc.archive_pages(read_table(spark, tables, "pages"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove from all documents what repeats an earlier stretch of 100 bytes."""
    return repeated_text.remove_repeats(read_table(spark, tables, "documents"), with_text=False)


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics of all documents and the verdict of rules learned from labelled ones."""
    return decision_list.judge_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in documents, with their similarity."""
    return decontaminate.find_items(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def main_text(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of all pages."""
    return page_text.extract_text(read_table(spark, tables, "pages"), page_text.fit(labelled_pages()))


def output_shards(spark: SparkSession, tables: str) -> DataFrame:
    """A shard and a place in it for every document, with shards of near equal size."""
    placed = sharding.shard_documents(read_table(spark, tables, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the mix takes from every document, beside its source's target."""
    return mixing.words_taken(read_table(spark, tables, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, learned from labelled ones."""
    return quality_model.score_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.group_documents(read_table(spark, tables, "documents"))


def licence_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Known licences that documents consist of or state."""
    return licences.find_licences(read_table(spark, tables, "documents"))


def source_audit(spark: SparkSession, tables: str) -> DataFrame:
    """How the vocabulary of each source differs from the other sources of its language."""
    return divergence.source_divergence(read_table(spark, tables, "documents"))


def collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The phrases of each language that stand out most against the frequency of their parts."""
    return phrases.collocations(read_table(spark, tables, "documents"))


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where passwords, keys and tokens stand in each document, with counts of those that fixed patterns find."""
    found = credentials.find_credentials(read_table(spark, tables, "documents"),
                                         credentials.learn_formats(labelled_credentials()))
    fixed = F.filter("spans", lambda s: s["kind"].isin(credentials.FIXED))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
                    for kind in credentials.FIXED],
        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
