"""Approximate analyses with bounded memory per group, built on Spark's mergeable sketches.

Each sketch is built per task (partial aggregation) and merged in the
shuffle, so a machine or user with a third of all rows costs one small
sketch per task.

* distinct counts use theta sketches: exact while a group holds fewer than
  ``2**lg_entries`` distinct values, and about ``1/sqrt(2**lg_entries)``
  relative error beyond;
* frequent messages use the frequent-items sketch of ``approx_top_k``;
* quantiles use ``percentile_approx`` (rank error below ``1/accuracy``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions import parsing as P

from logloom.operators.parse import parse, unique_lines

# 2**14 retained hashes: exact below 16384 distinct values, ~0.8% error above
LG_ENTRIES = 14


def approx_distinct_users(lines: DataFrame, lg_entries: int = LG_ENTRIES) -> DataFrame:
    """Estimated distinct session users per machine.

    Redelivered copies carry the same user, so distinct counting needs no
    de-duplication shuffle: the sketch is built straight from the scan.
    """
    starts = (parse(lines, ["source", "user_name", "is_start"])
              .where(F.col("is_start") & F.col("user_name").isNotNull())
              .select("source", "user_name"))
    return (starts.groupBy("source")
            .agg(F.theta_sketch_agg("user_name", lg_entries).alias("sketch"))
            .select("source", F.theta_sketch_estimate("sketch").cast("double")
                    .alias("n_users_est")))


def approx_user_source_counts(lines: DataFrame, lg_entries: int = LG_ENTRIES) -> DataFrame:
    """Estimated number of machines each user started sessions on."""
    starts = (parse(lines, ["source", "user_name", "is_start"])
              .where(F.col("is_start") & F.col("user_name").isNotNull())
              .select("source", "user_name"))
    return (starts.groupBy("user_name")
            .agg(F.theta_sketch_agg("source", lg_entries).alias("sketch"))
            .select("user_name", F.theta_sketch_estimate("sketch").cast("double")
                    .alias("n_sources_est")))


def approx_top_error_messages(lines: DataFrame, k: int = 5,
                              max_items: int = 1_000) -> DataFrame:
    """About the ``k`` most frequent error messages per machine, with estimated counts.

    Counts are per distinct line, so copies are dropped first; the sketch
    then keeps at most ``max_items`` counters per machine and task.
    """
    errors = (unique_lines(lines, "source", "message", "is_error")
              .where("is_error").select("source", "message"))
    top = (errors.groupBy("source")
           .agg(F.expr(f"approx_top_k(message, {int(k)}, {int(max_items)})").alias("top")))
    return (top.select("source", F.explode("top").alias("t"))
            .select("source", F.col("t.item").alias("message"),
                    F.col("t.count").cast("bigint").alias("n_est")))


def hourly_error_counts(lines: DataFrame) -> DataFrame:
    """Error lines per machine-hour, for every hour with at least one timed line."""
    return (unique_lines(lines, "source", "event_ts", "is_error")
            .where(F.col("event_ts").isNotNull())
            .groupBy("source", P.hour_of("event_ts").alias("hour"))
            .agg(F.count_if("is_error").cast("bigint").alias("n_errors")))


def approx_hourly_error_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of each machine's hourly error counts."""
    per_hour = hourly_error_counts(lines)
    q = F.percentile_approx("n_errors", [0.5, 0.9, 0.99], accuracy)
    return (per_hour.groupBy("source")
            .agg(F.count("*").alias("n_hours"), q.alias("q"))
            .select("source", "n_hours",
                    F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90"),
                    F.col("q")[2].cast("double").alias("p99")))
