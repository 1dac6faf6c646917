"""Incremental jobs that keep stored tables up to date across runs.

Both jobs commit each run by writing a small commit record *after* its data:
readers only see data of committed runs, so a run stopped half-way leaves
nothing visible and the next run simply takes its input again.  Nothing is
ever overwritten in place; a rerun over already-merged input adds nothing.

* :func:`ingest_new_files` reads only raw files (by path and modification
  time) not ingested before into the stored line table.
* :func:`merge_daily_activity` merges a batch of delivered lines into a
  per-machine daily summary; each ``line_id`` is counted once however often
  it is delivered or merged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from logloom.operators.counts import DAILY_SOURCE_ACTIVITY_SQL, daily_activity_from
from logloom.operators.parse import unique_lines
from logloom.sources import files as raw_files


COMMITS = "run_id STRING, kind STRING, committed_at TIMESTAMP"
MANIFEST = "path STRING, modified_at TIMESTAMP_NTZ, source STRING, run_id STRING"
LEDGER = "line_id BIGINT, source STRING, is_start BOOLEAN, user_name STRING, is_error BOOLEAN, run_id STRING, day DATE"
SUMMARY = "source STRING, day DATE, n_lines BIGINT, n_starts BIGINT, n_users BIGINT, n_errors BIGINT, run_id STRING"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of this state; without rows if nothing, or nothing but empty batches, was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _committed_runs(spark: SparkSession, state: str) -> DataFrame:
    return _stored(spark, f"{state}/commits", COMMITS)


def _commit(spark: SparkSession, state: str, run_id: str, **info) -> None:
    row = {"run_id": run_id, **info}
    (spark.createDataFrame([row]).withColumn("committed_at", F.current_timestamp())
     .write.mode("append").parquet(f"{state}/commits"))


# ---------------------------------------------------------------- raw files

def ingested_manifest(spark: SparkSession, state: str) -> DataFrame:
    """Files of committed runs: ``path, modified_at, source, run_id``."""
    return _stored(spark, f"{state}/manifest", MANIFEST).join(_committed_runs(spark, state), "run_id", "left_semi")


def ingest_new_files(files: DataFrame, state: str) -> str:
    """Ingest the files of ``files`` not ingested before; returns this run's id.

    A file is identified by (path, modified_at).  The run writes its decoded
    rows under ``lines/run_id=<id>/``, then the files it took to
    ``manifest/``, then its commit record.
    """
    spark = files.sparkSession
    run_id = uuid.uuid4().hex
    todo = files.join(ingested_manifest(spark, state), ["path", "modified_at"], "left_anti").checkpoint(eager=True)
    (raw_files.decode_files(todo).hint("rebalance", "source")
     .write.partitionBy("source").parquet(f"{state}/lines/run_id={run_id}"))
    (todo.select("path", "modified_at", "source", F.lit(run_id).alias("run_id"))
     .write.mode("append").partitionBy("run_id").parquet(f"{state}/manifest"))
    _commit(spark, state, run_id, kind="files")
    return run_id


def decoded_rows(spark: SparkSession, state: str) -> DataFrame:
    """Decoded rows of all committed runs (lines plus file status rows)."""
    commits = _committed_runs(spark, state)
    rows = spark.read.schema(f"{raw_files.DECODED_SCHEMA}, run_id STRING").parquet(f"{state}/lines")
    return rows.join(commits.select("run_id"), "run_id", "left_semi")


def ingested_lines(spark: SparkSession, state: str) -> DataFrame:
    """The stored line table: ``source, path, line_no, line`` of committed runs."""
    return raw_files.file_lines(decoded_rows(spark, state))


def ingested_quarantine(spark: SparkSession, state: str) -> DataFrame:
    """Unreadable files found by committed runs, with the reason."""
    return raw_files.quarantine(decoded_rows(spark, state))


# ------------------------------------------------------- daily activity

def merge_daily_activity(batch: DataFrame, state: str) -> str:
    """Merge one batch of delivered lines into the stored daily summary.

    Lines already merged (by ``line_id``) are left out, so a repeated batch
    or a redelivered line changes nothing.  New lines are appended to a
    ledger partitioned by event day; the summary rows of the days the batch
    touches are recomputed from the ledger (distinct users cannot be added
    up) and written as the newest version of those rows.  Returns the run id.
    """
    spark = batch.sparkSession
    fresh = (unique_lines(batch, "source", "event_ts", "is_start", "user_name", "is_error")
             .where(F.col("event_ts").isNotNull())
             .select("line_id", "source", F.to_date("event_ts").alias("day"),
                     "is_start", F.when(F.col("is_start"), F.col("user_name")).alias("user_name"),
                     "is_error"))
    # only days the batch touches can hold its line ids again
    seen = merged_ledger(spark, state).join(fresh.select("day").distinct(), "day", "left_semi")
    fresh = fresh.join(seen, "line_id", "left_anti")
    run_id = uuid.uuid4().hex
    fresh = fresh.withColumn("run_id", F.lit(run_id)).checkpoint(eager=True)
    fresh.write.mode("append").partitionBy("day").parquet(f"{state}/ledger")
    touched = fresh.select("source", "day").distinct()
    ledger = merged_ledger(spark, state, extra_run=run_id)
    updated = daily_activity_from(ledger.join(touched, ["source", "day"], "left_semi"))
    updated.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(f"{state}/summary")
    _commit(spark, state, run_id, kind="daily")
    return run_id


def merged_ledger(spark: SparkSession, state: str, extra_run: str | None = None) -> DataFrame:
    """Ledger rows of committed runs (plus ``extra_run``, being committed)."""
    runs = _committed_runs(spark, state).select("run_id")
    if extra_run:
        runs = runs.unionByName(spark.createDataFrame([(extra_run,)], "run_id STRING"))
    return _stored(spark, f"{state}/ledger", LEDGER).join(runs, "run_id", "left_semi")


def daily_summary(spark: SparkSession, state: str) -> DataFrame:
    """The newest committed row of each machine and day."""
    row = F.struct("n_lines", "n_starts", "n_users", "n_errors")
    return (_stored(spark, f"{state}/summary", SUMMARY).join(_committed_runs(spark, state), "run_id")
            .groupBy("source", "day").agg(F.max_by(row, F.struct("committed_at", "run_id")).alias("row"))
            .select("source", "day", "row.*"))


# Reference SQL (DuckDB dialect): after every slice is merged, the stored
# summary is the daily summary of the whole table.
DAILY_ACTIVITY_UPSERT_SQL = DAILY_SOURCE_ACTIVITY_SQL
