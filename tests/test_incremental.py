"""The daily summary after merging slices equals the summary of the whole table."""

from __future__ import annotations

from pyspark.sql import functions as F

from logloom.operators import counts
from logloom.plans import incremental, jobs
from tests.compare import assert_same_bag, spark_rows


def test_upsert_equals_full_summary(spark, data_root):
    base = f"{data_root}/odd"
    want = spark_rows(counts.daily_source_activity(spark.read.parquet(f"{base}/log_lines.parquet")))
    assert_same_bag(jobs.daily_activity_upsert(spark, base), want)


def test_repeated_and_reordered_batches_change_nothing(spark, data_root, tmp_path):
    lines = spark.read.parquet(f"{data_root}/odd/log_lines.parquet")
    want = spark_rows(counts.daily_source_activity(lines))
    state = str(tmp_path / "daily")
    late = lines.where(F.col("received_at") >= "2026-12-20")
    early = lines.where(F.col("received_at") < "2026-12-20")
    unknown = lines.where(F.col("received_at").isNull())
    for batch in (late, early, late, unknown, early):
        incremental.merge_daily_activity(batch, state)
    assert_same_bag(incremental.daily_summary(spark, state), want)


def test_stopped_merge_is_invisible(spark, data_root, tmp_path):
    lines = spark.read.parquet(f"{data_root}/odd/log_lines.parquet")
    state = str(tmp_path / "daily")
    incremental.merge_daily_activity(lines.where(F.col("received_at") < "2026-12-10"), state)
    before = spark_rows(incremental.daily_summary(spark, state))
    # ledger rows of every line, written by a merge that stopped before its commit
    ledger = spark.read.parquet(f"{state}/ledger")
    stopped = (lines.select("line_id", "source", F.lit(None).cast("date").alias("day"))
               .dropDuplicates(["line_id"])
               .select(*[F.col(c) if c in ("line_id", "source", "day")
                         else F.lit(None).cast(t).alias(c) for c, t in ledger.dtypes
                         if c != "day"], "day")
               .withColumn("run_id", F.lit("stopped"))
               .withColumn("day", F.lit("2026-12-01").cast("date")))
    stopped.write.mode("append").partitionBy("day").parquet(f"{state}/ledger")
    assert sorted(map(str, spark_rows(incremental.daily_summary(spark, state)))) == \
        sorted(map(str, before))
    incremental.merge_daily_activity(lines, state)
    assert_same_bag(incremental.daily_summary(spark, state),
                    spark_rows(counts.daily_source_activity(lines)))


def test_batches_without_event_times_may_come_first(spark, data_root, tmp_path):
    lines = spark.read.parquet(f"{data_root}/odd/log_lines.parquet")
    state = str(tmp_path / "daily")
    for batch in (lines.where("received_at IS NULL"), lines.limit(0), lines.where("received_at IS NOT NULL")):
        incremental.merge_daily_activity(batch, state)
    assert_same_bag(incremental.daily_summary(spark, state), spark_rows(counts.daily_source_activity(lines)))


def test_an_empty_table_has_an_empty_summary(spark, data_root, tmp_path):
    spark.read.parquet(f"{data_root}/odd/log_lines.parquet").limit(0).write.parquet(str(tmp_path / "log_lines.parquet"))
    assert jobs.daily_activity_upsert(spark, str(tmp_path)).collect() == []
