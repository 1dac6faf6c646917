"""Streaming building blocks: the delivered-line stream, sinks that survive restarts, runners.

* :func:`line_stream` reads delivered lines as they land in a folder of
  Parquet files (new files are picked up in arrival order).
* Append-only results go to Spark's file sink, whose commit log makes each
  micro-batch land exactly once across restarts.
* Running aggregates go to a log of batches (:mod:`logloom.streaming.levels`):
  every micro-batch writes the rows it changed, a retried batch replaces its
  own rows, and the current state is the newest row of each key.
* Both keep their progress in a checkpoint folder; restarting a query with
  the same checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

LOG_LINES_SCHEMA = ("line_id BIGINT, source STRING, path STRING, line STRING, "
                    "received_at TIMESTAMP_NTZ")
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def line_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """Delivered lines arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(LOG_LINES_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state (seen line ids, running counts) in RocksDB, off the JVM heap.

    Applies to queries started afterwards; a query restarted from a
    checkpoint keeps the provider it was started with.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    # counting the stored keys would look each key up once more before it is written
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str,
                        query_name: str | None = None) -> StreamingQuery:
    """Process everything available now, then stop; resumes from ``checkpoint`` if it exists."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def dedupe_lines(stream: DataFrame) -> DataFrame:
    """Drop redelivered copies however far apart they arrive (line ids are kept in state)."""
    return stream.dropDuplicates(["line_id"])
