"""Gap-free 0-based numbering of rows within groups, without one task per group.

A window ``row_number() OVER (PARTITION BY g ORDER BY ...)`` sorts each
group inside a single task; a machine holding a third of all users would
then be numbered by one task.  Here the rows are range-partitioned on
(group, order) so a large group spans many tasks, each task numbers its own
slice, and a small table of per-slice counts (one row per task and group
it touches) gives every slice its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within(df: DataFrame, group: str, order: list[Column | str],
                  out: str = "position", slices: int | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its ``group`` in ``order``.

    Rows must be unique on (group, order).  The ranged and sorted rows are
    checkpointed, so positions stay fixed if a task is recomputed after an
    executor loss.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(group)] + [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (df.repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_row_id", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    # monotonically_increasing_id keeps the task index in the upper 31 bits
    slice_of = F.shiftright(F.col("_row_id"), 33)
    slices_df = (ranged.groupBy(group, slice_of.alias("_slice"))
                 .agg(F.count("*").alias("_n"), F.min("_row_id").alias("_first_id")))
    w = (Window.partitionBy(group).orderBy("_slice")
         .rowsBetween(Window.unboundedPreceding, -1))
    offsets = slices_df.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    # one row per (task, group) pair a task touches: at most tasks + groups rows
    offsets = offsets.select(group, "_slice", "_offset", "_first_id")
    return (ranged.withColumn("_slice", slice_of)
            .join(offsets, [group, "_slice"])
            .withColumn(out, (F.col("_offset") + F.col("_row_id") - F.col("_first_id"))
                        .cast("bigint"))
            .drop("_slice", "_offset", "_first_id", "_row_id"))
