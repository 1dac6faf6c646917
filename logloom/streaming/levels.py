"""A log of micro-batches that costs the same to read after many batches as after few.

Each batch is written to a folder of its own.  Whenever MERGED batches are
full, they are merged into one folder of the next level, and so on upwards, so
a reader opens at most MERGED - 1 folders of each level.  A batch counts once
its marker is written, after all of its merges: a run that stops half-way
leaves the earlier state, and the repeated batch writes the same folders again.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Folders of a level that are merged into one.
MERGED = 10


def level_folders(batches: int) -> list[str]:
    """The folders that together hold the first ``batches`` batches."""
    folders, level = [], 0
    while batches:
        batches, rest = divmod(batches, MERGED)
        folders += [f"level-{level}/{batches * MERGED + i}" for i in range(rest)]
        level += 1
    return folders


class BatchLog:
    """The log in the folder ``path``; ``merge`` combines the rows of several batches.

    ``merge`` must give the same rows whether it is applied at once or step by
    step, as sums, maxima and the newest row of a key do.
    """

    def __init__(self, path: str, merge: Callable[[DataFrame], DataFrame]) -> None:
        self.path, self.merge = path, merge

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch, merge what is full, and let readers see it; fits ``foreachBatch``."""
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{self.path}/level-0/{batch_id}")
        number, level = batch_id, 0
        while (number + 1) % MERGED == 0:
            full = [f"{self.path}/level-{level}/{number - i}" for i in range(MERGED)]
            number, level = number // MERGED, level + 1
            self.merge(spark.read.parquet(*full)).write.mode("overwrite").parquet(f"{self.path}/level-{level}/{number}")
        spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/done/{batch_id}")

    def batches(self, spark: SparkSession) -> int:
        """How many batches count; only file names are read."""
        done = spark.read.schema("id long").parquet(f"{self.path}/done/*").inputFiles()
        return 1 + max(int(re.search(r"/done/(\d+)/", name)[1]) for name in done)

    def read(self, spark: SparkSession, batches: int | None = None) -> DataFrame:
        """The merged rows of all batches, or of the first ``batches`` ones (one at least)."""
        folders = level_folders(self.batches(spark) if batches is None else batches)
        return self.merge(spark.read.parquet(*[f"{self.path}/{f}" for f in folders]))


def newest(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Keep the row of the latest ``epoch`` for each key."""
    def merge(rows: DataFrame) -> DataFrame:
        row = F.struct("epoch", *[c for c in rows.columns if c != "epoch" and c not in keys])
        return rows.groupBy(*keys).agg(F.max_by(row, "epoch").alias("row")).select(*keys, "row.*")
    return merge


def totals(keys: list[str], sums: list[str], maxima: tuple[str, ...] = ()) -> Callable[[DataFrame], DataFrame]:
    """Add up ``sums`` and keep the largest ``maxima`` for each key."""
    return lambda rows: rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in maxima])
