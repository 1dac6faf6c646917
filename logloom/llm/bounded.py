"""Broadcast a table only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers each: some tens of MB on an executor.
BROADCAST_ROWS = 500_000


def broadcast_if_small(stored: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``stored`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged.

    Spark then picks a shuffled join.  The table should be checkpointed, so
    that counting does not compute it twice.
    """
    return F.broadcast(stored) if stored.limit(max_rows + 1).count() <= max_rows else stored
